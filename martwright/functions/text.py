"""String cleaning and value extraction. Malformed input returns null instead of raising an error."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    get,
    lit,
    lower,
    regexp_extract,
    rtrim,
    substring_index,
    when,
)

from martwright.functions.columns import any_of, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_email(address: Column | str) -> Column:
    """Trim and lowercase an email address for use as a join key across sources."""
    return lower(btrim(address, lit(WHITE_SPACE)))


def is_non_empty(text: Column | str) -> Column:
    """Return whether the text is neither null nor empty; never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def contains_any(text: Column | str, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings; false for null text."""
    text = as_column(text)
    return text.isNotNull() & any_of(
        text.contains(substring) for substring in substrings
    )


def plain_number(text: Column | str) -> Column:
    """Parse digits with an optional minus sign and decimal point; return null for ``1,50`` or ``1e3``."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def extract_url_number(url: Column | str, parameter: str) -> Column:
    """Extract the first run of digits and dots given for a URL parameter; null if it is not a valid number."""
    return regexp_extract(url, f"{re.escape(parameter)}=([0-9.]+)", 1).try_cast(
        "double"
    )


def last_path_segment(url: Column | str) -> Column:
    """Return the text after the last slash, ignoring the query string, fragment and trailing slashes."""
    path = rtrim(substring_index(substring_index(url, "?", 1), "#", 1), lit("/"))
    return when(path.contains("/"), substring_index(path, "/", -1))


def get_text_parameter(event_params: Column | str, key: str) -> Column:
    """Return the string value of the first web event parameter with this key.

    Unlike a filter with a lambda, this supports codegen and reads only the keys and string values.
    """
    event_params = as_column(event_params)
    position = array_position(event_params["key"], key).cast("int")
    return get(event_params["value"]["string_value"], position - 1)

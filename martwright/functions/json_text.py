"""Validation and parsing of JSON string columns."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    lit,
    regexp_replace,
    to_json,
    transform,
    when,
    xxhash64,
)

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
JSON_STRING = f'"{_REST_OF_STRING}'

# No valid JSON value starts with this prefix.
_MARKER = "_"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse a JSON string with the given schema; missing fields and type mismatches become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_whole_json(text: Column | str) -> Column:
    """Return whether the text is exactly one valid JSON value; never null.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore
    wrapped in an array with its own hash as a sentinel, which is parsed as the second element
    only if the text is a single complete value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    return F.slice(parse_json(wrapped_json, "array<string>"), 2, 2).eqNullSafe(
        array(sentinel)
    )


def json_list(text: Column | str, key: str) -> Column:
    """Extract the array under a top-level key, with each entry as a JSON string.

    Entries stay unparsed so that a malformed one can be rejected without affecting the others. Spark
    unquotes string entries, so a string containing JSON could be mistaken for an array or object. To
    tell them apart, every string is prefixed with a marker that is removed after parsing.
    """

    def restore_json(entry: Column) -> Column:
        quoted_entry = regexp_replace(to_json(array(entry)), r"\A.|.\z", "")
        marked_entry = when(entry.startswith(_MARKER), quoted_entry).otherwise(entry)
        return regexp_replace(marked_entry, f'"{_MARKER}({_REST_OF_STRING})', '"$1')

    marked_json = regexp_replace(text, f'"({_REST_OF_STRING})', f'"{_MARKER}$1')
    return transform(
        parse_json(marked_json, f"`{_MARKER}{key}` array<string>")[_MARKER + key],
        restore_json,
    )


def json_list_size(text: Column | str, key: str) -> Column:
    """Return the size of the array under a top-level key, or null if there is no such array."""
    return array_size(parse_json(text, f"`{key}` array<string>")[key])


def typed_literal(value: object, schema: str) -> Column:
    """Build a literal of a nested type from Python lists and dicts."""
    return from_json(lit(json.dumps(value, default=str)), schema, {"mode": "FAILFAST"})

"""Validate stored HTTP responses and explode their pages into entries."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode, when

from martwright.functions.columns import with_pushdown_barrier
from martwright.functions.json_text import is_whole_json
from martwright.operators.dedup import latest_per_key
from martwright.operators.sizes import ensure_parallelism
from martwright.sources.scratch import materialise

HTTP_OK = 200


def is_successful() -> Column:
    """Return whether the response has HTTP status 200."""
    return col("http_status") == HTTP_OK


def classify_error() -> Column:
    """Classify an invalid response as ``failed`` (request error) or ``unreadable`` (malformed body)."""
    return when(is_successful(), "unreadable").otherwise("failed")


def usable(responses: DataFrame) -> DataFrame:
    """Return successful responses whose entire body is valid JSON. Not materialised, so intended for a single pass."""
    return (
        _with_validity_flag(responses.filter(is_successful()))
        .filter("_is_usable")
        .drop("_is_usable")
    )


def split_valid_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into valid and invalid, adding an error ``kind`` to the latter. Each body is validated once."""
    flagged = materialise(_with_validity_flag(responses))
    valid, invalid = (
        flagged.filter(col("_is_usable") == is_valid).drop("_is_usable")
        for is_valid in (True, False)
    )
    return valid, invalid.withColumn("kind", classify_error())


def filter_latest_load(
    pages: DataFrame, key_column: str, key_values: Collection[str]
) -> DataFrame:
    """Return the pages from the latest load for each of the ``key_values`` in ``key_column``."""
    pages = pages.filter(col(key_column).isin(*key_values))
    # Safe to broadcast: at most one row per key value.
    latest_loads = pages.groupBy(key_column).agg(F.max("loaded_at").alias("loaded_at"))
    return pages.join(broadcast(latest_loads), [key_column, "loaded_at"], "left_semi")


def explode_page_entries(pages: DataFrame, entries: Column) -> DataFrame:
    """Explode each page into one row per ``entry`` with its ``entry_index``, and drop ``body``."""
    return pages.select("*", posexplode(entries).alias("entry_index", "entry")).drop(
        "body"
    )


def deduplicate_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate entries by ``keys``, keeping the highest ``response_id``, then the highest ``entry_index``."""
    latest = latest_per_key(entries, keys, ["response_id", "entry_index"])
    return latest.drop("response_id", "entry_index")


def _with_validity_flag(responses: DataFrame) -> DataFrame:
    is_valid = is_successful() & is_whole_json("body")
    return ensure_parallelism(responses, "response_id").withColumn(
        "_is_usable", with_pushdown_barrier(is_valid)
    )

"""Helpers for writing synthetic rows as Parquet feeds."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.schemas import FEED_SCHEMAS

# Naive timestamps in the tests are treated as UTC.
parse_timestamp = datetime.fromisoformat
DEFAULT_LOADED_AT = parse_timestamp("2026-11-01 04:00")


def write_feeds(folder: Path, **feeds: Sequence[Mapping]) -> str:
    """Append one Parquet file to each named feed in the landing directory. Missing fields are null."""
    for feed, rows in feeds.items():
        feed_dir = folder / f"{feed}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_file = feed_dir / ".draft"
        pq.write_table(_build_feed_table(feed, rows), temp_file)
        temp_file.rename(feed_dir / f"{len(list(feed_dir.iterdir())):04d}.parquet")
    return str(folder)


def create_feed_df(
    spark: SparkSession, feed: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with the feed's schema. Missing fields are null."""
    return spark.createDataFrame(_build_feed_table(feed, rows))


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_response(response_id: int, feed: str, body: object, **fields: object) -> dict:
    """Build a successful API response record, serializing the body as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": response_id,
        "feed": feed,
        "http_status": 200,
        "body": body_text,
        **fields,
    }


def _build_feed_table(feed: str, rows: Sequence[Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS[feed]))
    return pa.Table.from_pylist(
        [{"loaded_at": DEFAULT_LOADED_AT, **row} for row in rows], schema
    )

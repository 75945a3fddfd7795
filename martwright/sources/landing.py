"""Readers for the landing directory, where each feed is a file or directory named ``<feed>.<format>``.

A feed's directory may be partitioned by any column, whether or not it is in the feed's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

from martwright.sources.files import Folder
from martwright.sources.schemas import FEED_SCHEMAS

# Supported formats in order of preference, with their read options. JSON is newline-delimited, and a
# record that does not match the schema fails the read instead of becoming a row of nulls.
FORMATS = {"parquet": {}, "orc": {}, "json": {"mode": "FAILFAST", "timeZone": "UTC"}}

SOURCE_FILE = "source_file"


def read_feed(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """Read all landed rows of a feed using its declared schema."""
    return _select_declared_columns(_load(spark, landing, feed), feed)


def read_feed_with_files(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """Read a feed and add ``SOURCE_FILE``, a relative path that is stable if the landing directory moves."""
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A.*?/(?={feed}\.(?:{'|'.join(FORMATS)})(?:/|$))", ""
    )
    return _select_declared_columns(
        _load(spark, landing, feed), feed, relative_path.alias(SOURCE_FILE)
    )


def stream_feed(
    spark: SparkSession, landing: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a stream of newly landed files, using its declared schema."""
    folder = Folder(spark, landing)
    file_format = _detect_format(folder, feed)
    name = f"{feed}.{file_format}"
    if folder.is_file(name):
        # The file source requires a directory or a glob, so wrap the file name in braces to make it a glob.
        name = "{" + name + "}"
    # By default Spark ignores files over a week older than the newest; raise the limit to include late arrivals.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_declared_columns(
        reader.load(
            f"{landing}/{name}", file_format, FEED_SCHEMAS[feed], **FORMATS[file_format]
        ),
        feed,
    )


def _load(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    file_format = _detect_format(Folder(spark, landing), feed)
    return spark.read.load(
        f"{landing}/{feed}.{file_format}",
        file_format,
        FEED_SCHEMAS[feed],
        **FORMATS[file_format],
    )


def _detect_format(landing: Folder, feed: str) -> str:
    for file_format in FORMATS:
        if landing.exists(f"{feed}.{file_format}"):
            return file_format
    raise FileNotFoundError(
        f"{landing.address} has none of {', '.join(f'{feed}.{file_format}' for file_format in FORMATS)}"
    )


def _select_declared_columns(
    df: DataFrame, feed: str, *extra_columns: Column
) -> DataFrame:
    """Select the declared columns in order, as Spark moves partition columns last and appends undeclared ones."""
    return df.select(*StructType.fromDDL(FEED_SCHEMAS[feed]).names, *extra_columns)

"""Helpers for unioning DataFrames and building small metadata tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit

from martwright.functions.json_text import typed_literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def count_table_rows(
    spark: SparkSession, tables: Mapping[str, DataFrame], name_col: str
) -> DataFrame:
    """Return one row per table with its name in ``name_col`` and its ``row_count`` (0 if empty)."""
    zero_counts_df = create_literal_df(
        spark,
        [{name_col: name, "n": 0} for name in tables],
        f"{name_col} string, n int",
    )
    labelled_dfs = (
        df.select(lit(name).alias(name_col), lit(1).alias("n"))
        for name, df in tables.items()
    )
    return (
        union_by_name([zero_counts_df, *labelled_dfs])
        .groupBy(name_col)
        .agg(F.sum("n").alias("row_count"))
    )

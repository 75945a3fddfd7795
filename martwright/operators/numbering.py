"""Global row numbering without shuffling all rows to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import get, row_number

from martwright.functions.json_text import typed_literal
from martwright.operators.ranges import RANGE_COLUMN, partition_by_range


def number_rows(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers starting at 1, in ascending order of ``order_by``."""
    partitioned_df = partition_by_range(df, order_by)
    # Collects only one row per range.
    range_sizes = dict(partitioned_df.groupBy(RANGE_COLUMN).count().collect())
    offsets = list(
        accumulate(
            (range_sizes.get(index, 0) for index in range(max(range_sizes, default=0))),
            initial=0,
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy(RANGE_COLUMN).orderBy(order_by)
    )
    return partitioned_df.withColumn(
        output_col,
        get(typed_literal(offsets, "array<bigint>"), RANGE_COLUMN) + local_row_number,
    ).drop(RANGE_COLUMN)

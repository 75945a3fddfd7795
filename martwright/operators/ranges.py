"""Partition a table into ordered ranges of roughly equal size, regardless of its value distribution.

An ordered computation over a group of any size can then run in two stages: a window within each range,
and a window over one summary row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from martwright.sources.scratch import materialise

RANGE_COLUMN = "_range"


def partition_by_range(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` and add ``RANGE_COLUMN``. Rows in a lower range sort before those in a higher one.

    There are at most as many ranges as shuffle partitions. The result is checkpointed because
    Spark samples the range boundaries, so they could change on recomputation.
    """
    return materialise(
        df.repartitionByRange(*order_by).withColumn(RANGE_COLUMN, spark_partition_id())
    )

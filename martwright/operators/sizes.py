"""Optimisations based on Spark's table size estimates. They affect execution only, never results."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition by ``unique_key`` ahead of expensive processing, unless the scan already uses every core.

    Text compresses so well that a file read by a single task can take minutes to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    uses_all_cores = (
        _estimate_size_bytes(df)
        >= num_cores * _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return df if uses_all_cores else df.repartition(num_cores, unique_key)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(df: DataFrame) -> JavaObject:
    """Return the JVM ``SQLConf``, which has numeric sizes; ``spark.conf`` returns strings such as ``10MB``."""
    return df.sparkSession._jsparkSession.sessionState().conf()

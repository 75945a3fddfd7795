"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the session's warehouse if that is shared."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir.rstrip('/')}/martwright-scratch"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()

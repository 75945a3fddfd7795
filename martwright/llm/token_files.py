"""Read and write token ids as ORC files.

ORC run-length encodes the integers, splits each file into stripes that tasks read in parallel, and
keeps a row index with min/max statistics and a Bloom filter of the document ids in each row group. A
selective read can therefore skip files, stripes and row groups based on their metadata.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from martwright.functions.json_text import typed_literal
from martwright.llm.arrays import Batches
from martwright.llm.frames import map_batches, valid_utf8_text, shard_count
from martwright.llm.tokens import broadcast_encoder
from martwright.operators.ranges import RANGE_COLUMN, partition_by_range

SCHEMA = "doc_id bigint, n_tokens bigint, token_ids array<int>"

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Each row is a whole document, so the writer must check the stripe size more often than by default.
    "orc.rows.between.memory.checks": "1000",
}


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary_path: str,
    end_id: int,
    docs_per_file: int = 50_000,
    stripe_bytes: int = 16 << 20,
) -> None:
    """Tokenize ``docs`` (doc_id, text) with the given vocabulary and write them to the new directory ``output_dir``.

    Each input row produces one ``SCHEMA`` row whose token ids end in ``end_id``, regardless of text length;
    null or empty text produces only that id. Rows are sorted by document id, nulls first, across files in
    filename order; rows with duplicate ids are all written consecutively. Other columns are ignored, and empty
    input produces a readable empty dataset. If ``output_dir`` exists, the write fails without modifying it.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary_path, end_id)

    def encode(batches: Batches) -> Batches:
        for doc_ids, ids, offsets in encoder.value.encode(batches):
            token_ids = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": np.diff(offsets),
                    "token_ids": token_ids,
                }
            )

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text())
    partitioned_df = texts.repartitionByRange(
        shard_count(texts, texts.count(), docs_per_file), "doc_id"
    )
    encoded_df = map_batches(
        partitioned_df.sortWithinPartitions("doc_id"), encode, SCHEMA
    )
    encoded_df.write.options(**ORC_OPTIONS).option("orc.stripe.size", stripe_bytes).orc(
        output_dir
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of token files with ``SCHEMA``. Filters on ``doc_id`` are pushed down to the ORC indexes."""
    return spark.read.schema(SCHEMA).orc(path)


def with_token_offsets(df: DataFrame) -> DataFrame:
    """Add ``start``, the total token count of all preceding documents, to ``df`` (doc_id, n_tokens).

    Rows with the same id are ordered shortest first. ``df`` is evaluated twice.
    """
    partitioned_df = partition_by_range(df, "doc_id", "n_tokens")
    # Collects only one row per range.
    range_totals = dict(
        partitioned_df.groupBy(RANGE_COLUMN).agg(F.sum("n_tokens")).collect()
    )
    range_offsets = list(
        accumulate(
            (
                range_totals.get(index, 0)
                for index in range(max(range_totals, default=0))
            ),
            initial=0,
        )
    )
    running_window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy("doc_id", "n_tokens")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        get(typed_literal(range_offsets, "array<bigint>"), RANGE_COLUMN)
        + F.sum("n_tokens").over(running_window)
        - col("n_tokens")
    )
    return partitioned_df.withColumn("start", start).drop(RANGE_COLUMN)

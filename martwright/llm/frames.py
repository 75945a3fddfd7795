"""DataFrame helpers shared by the operators: skew-tolerant joins and filters that avoid shuffling text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from martwright.functions.columns import null_to_zero
from martwright.llm.arrays import Batches
from martwright.sources.scratch import materialise

SALT_COLUMN = "_salt"

# Only the most frequent keys are salted. Any other key accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 50_000
ROWS_PER_SALT = 200
MAX_SALTS = 8192

BROADCAST_BYTES = 16 << 20
ARROW_BATCH_BYTES = 4 << 20
_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

# A prime near 2 ** 27, so an id bitmap has at most 2 ** 21 words of 64 bits.
BITMAP_BITS = 134_217_689


def text_or_empty(column: str = "text") -> Column:
    """Return the column aliased as ``text``, with nulls replaced by empty strings."""
    return coalesce(column, lit("")).alias("text")


def valid_utf8_text(column: str = "text") -> Column:
    """Like ``text_or_empty``, but also replace invalid UTF-8 bytes so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(column)).alias("text")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``ARROW_BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is much higher, and several copies of each text batch are held off-heap.
    """
    if spark.conf.get(_BATCH_OPTION, None) is None:
        spark.conf.set(_BATCH_OPTION, str(ARROW_BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suited to large rows."""
    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(func, schema)


def shard_count(df: DataFrame, num_items: int, items_per_shard: int) -> int:
    """Return the number of shards needed for ``num_items``, at least the default parallelism so no core is idle."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        -(-num_items // items_per_shard),
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes of up to ``MAX_HOT_KEYS`` frequent keys, with the number of salts each needs."""
    counts = (
        df.groupBy(xxhash64(*keys).alias("_hot"))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
    )
    num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
    return (
        counts.orderBy(desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .select("_hot", num_salts.alias("_salts"))
    )


def with_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_by: str | None
) -> DataFrame:
    """Add ``SALT_COLUMN`` from a hash of ``salt_by``. If that is None, replicate each row once per salt of its key."""
    num_salts = coalesce("_salts", lit(1))
    salt = (
        pmod(xxhash64(salt_by), num_salts)
        if salt_by
        else explode(sequence(lit(0), num_salts - 1))
    )
    joined = df.join(broadcast(hot_keys), xxhash64(*keys) == col("_hot"), "left")
    return joined.withColumn(SALT_COLUMN, salt).drop("_hot", "_salts")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``left``, whose keys may be skewed, to ``right``, which may be any size. ``left`` is evaluated twice.

    Each hot key is salted by a hash of ``salt_by``, with the number of salts proportional to its row count.
    """
    hot_keys = materialise(find_hot_keys(left, keys))
    return (
        with_salt(left, hot_keys, keys, salt_by)
        .join(with_salt(right, hot_keys, keys, None), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def broadcast_or_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``right`` if its estimated size is small enough, otherwise fall back to ``salted_join``.

    ``right`` should be materialised and have a flat schema.
    """
    lengths = [
        null_to_zero(octet_length(name))
        for name, dtype in right.dtypes
        if dtype in ("string", "binary")
    ]
    estimated_bytes = (
        right.agg(F.sum(sum(lengths, lit(16 * len(right.columns))))).first()[0] or 0
    )
    if estimated_bytes <= BROADCAST_BYTES:
        return left.join(broadcast(right), list(keys), how)
    return salted_join(left, right, keys, salt_by, how)


def bitmap_prefilter(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return a superset of the rows whose integer ``key`` is in ``ids``, without shuffling ``df``.

    Membership is tested against a bounded-size bitmap. False positives occur when ids collide modulo
    ``BITMAP_BITS``, so use this only as an optimisation, never as an exact filter.
    """
    return _split_by_bitmap(df, ids, key)[0]


def exclude_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose ``key`` is not in ``ids``. Only rows that match the bitmap are shuffled."""
    excluded_ids = materialise(ids.select(key))
    candidates, unmatched = _split_by_bitmap(df, excluded_ids, key)
    return unmatched.unionByName(candidates.join(excluded_ids, key, "left_anti"))


def deduplicate_by_id(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep one row with the greatest ``order_by`` value per ``key``. Rows with a null key pass through."""
    duplicate_ids = materialise(
        df.groupBy(key).count().filter(col(key).isNotNull() & (col("count") > 1))
    )
    if duplicate_ids.isEmpty():
        return df
    candidates, unmatched = _split_by_bitmap(df, duplicate_ids, key)
    packed = candidates.select(
        key, struct("*").alias("row"), struct(order_by).alias("rank")
    )
    return unmatched.unionByName(
        packed.groupBy(key).agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def _split_by_bitmap(
    df: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    bit_index = pmod(col(key).cast("long"), lit(BITMAP_BITS))
    word_index = shiftright(bit_index, 6).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = ids.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined = df.select(
        struct("*").alias("row"), word_index, bit_mask.alias("bit")
    ).join(broadcast(bitmap), "word", "left")
    is_set = coalesce(col("bits").bitwiseAND(col("bit")) != 0, lit(False))
    return joined.filter(is_set).select("row.*"), joined.filter(~is_set).select("row.*")

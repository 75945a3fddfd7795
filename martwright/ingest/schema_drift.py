"""Ingest JSON whose schema is unknown and drifts between loads.

Documents are traversed breadth-first and each value is stored as a row of one long-format table, so
there is no limit on the number of keys. A catalogue, also stored as tables, maps paths to inferred tables:
objects are flattened, each array becomes a child table, and a field that appears with a different type gets
a variant column, such as ``rate__v_double``. Assigned names remain stable across later loads.
``read_inferred_table`` pivots one of these tables into its wide, typed form.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.functions.json_text import is_whole_json, typed_literal
from martwright.functions.variants import (
    COLUMN_TYPES,
    children,
    get_variant_type,
    parse_variant,
)
from martwright.ingest.responses import classify_error, is_successful
from martwright.operators.joins import skew_aware_join, with_group_measures
from martwright.operators.measures import Measure
from martwright.operators.nested import SEPARATOR
from martwright.operators.sizes import ensure_parallelism
from martwright.operators.unions import union_by_name
from martwright.sources.landing import read_feed
from martwright.sources.scratch import materialise
from martwright.sources.store import TableStore, open_store

VALUES = "drift_values"
TABLES = "drift_tables"
COLUMNS = "drift_columns"
REJECTS_TABLE = "drift_unusable_responses"

_FIELD_KEY = ["table_path", "keys", "kind"]


def load_with_schema_drift(store: TableStore, responses: DataFrame) -> None:
    """Overwrite the values table from the valid responses, and add new tables and columns to the catalogue.

    Each value has a ``table_path`` (the feed and the path to its array, as JSON), the ``_id`` of its row in
    that table, its ``keys`` path within the row, its type in ``kind`` and, for scalars, its ``value`` as a
    string. If an object has duplicate keys, the last value is kept. Numbers are exact up to 38 digits.
    """
    node = when(
        is_successful() & is_whole_json("body"), parse_variant(store.spark, "body")
    )
    parsed = ensure_parallelism(responses, "response_id").withColumn("node", node)
    parsed = materialise(parsed.withColumn("body", when(isnull("node"), col("body"))))
    values = _flatten_documents(parsed.filter(isnotnull("node")))

    fields = materialise(
        values.groupBy(*_FIELD_KEY).agg(
            F.min(struct("_loaded_at", "response_id")).alias("first_seen")
        )
    )
    tables = fields.groupBy("table_path").agg(F.min("first_seen").alias("first_seen"))
    columns = fields.filter(col("kind").isin(*COLUMN_TYPES)).withColumn(
        "is_variant", lit(None).cast("boolean")
    )
    store.replace(
        {
            VALUES: values.drop("response_id").sortWithinPartitions("table_path"),
            TABLES: _assign_table_names(
                _merge_with_catalogue(store, TABLES, tables, ["table_path"])
            ),
            COLUMNS: _assign_column_names(
                _merge_with_catalogue(store, COLUMNS, columns, _FIELD_KEY)
            ),
            REJECTS_TABLE: parsed.filter(isnull("node"))
            .drop("node")
            .withColumn("kind", classify_error()),
        }
    )


def read_inferred_table(
    store: TableStore, table: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Read an inferred table with ``_id``, ``_parent_id``, ``_list_index``, ``_loaded_at`` and its typed columns.

    For documents with dynamic keys, pass only the ``columns`` you need; ``profile_columns`` lists them all.
    """
    table_entry = store[TABLES].filter(col("name") == table).first()
    if table_entry is None:
        raise KeyError(f"no inferred table {table!r} in {store.root}")
    in_table = col("table_path") == table_entry.table_path
    selected_columns = store[COLUMNS].filter(
        in_table if columns is None else in_table & col("name").isin(*columns)
    )

    def pivot_field(keys: list[str], kind: str, name: str) -> Column:
        is_field = (col("keys") == typed_literal(keys, "array<string>")) & (
            col("kind") == kind
        )
        return F.max(when(is_field, col("value"))).cast(COLUMN_TYPES[kind]).alias(name)

    pivot_aggs = [
        pivot_field(*column)
        for column in selected_columns.select("keys", "kind", "name")
        .orderBy("name")
        .collect()
    ]
    parent_id, list_index = (
        nullif(regexp_extract("_id", r"(.*)\.(.*)", group), lit("")) for group in (1, 2)
    )
    group_keys = alias_columns(
        _id="_id",
        _parent_id=parent_id,
        _list_index=list_index.cast("int"),
        _loaded_at="_loaded_at",
    )
    return (
        store[VALUES]
        .filter(in_table)
        .groupBy(*group_keys)
        .agg(count("*").alias("_values"), *pivot_aggs)
        .drop("_values")
    )


def profile_columns(store: TableStore) -> DataFrame:
    """Return the data type and non-null count of each column in every non-empty inferred table."""
    field_counts = materialise(store[VALUES].groupBy(*_FIELD_KEY).count())
    row_counts = (
        field_counts.filter(size("keys") == 0)
        .groupBy("table_path")
        .agg(F.sum("count").alias("table_rows"))
    )
    tables = (
        store[TABLES]
        .select("table_path", col("name").alias("table_name"))
        .join(row_counts, "table_path")
    )
    data_type = typed_literal(COLUMN_TYPES, "map<string, string>")[col("kind")]
    return (
        skew_aware_join(store[COLUMNS], tables, "table_path", ["name"], "inner")
        .join(field_counts, _FIELD_KEY, "left")
        .select(
            "table_name",
            *alias_columns(
                column_name="name", data_type=data_type, is_variant="is_variant"
            ),
            *alias_columns(table_rows="table_rows", filled_rows=null_to_zero("count")),
        )
    )


def ingest_with_schema_drift(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Load all stored responses without a declared schema and return a profile of the inferred columns."""
    store = open_store(spark, target)
    responses = union_by_name(
        read_feed(spark, landing, feed) for feed in ("api_responses", "resource_pages")
    )
    load_with_schema_drift(store, responses)
    return profile_columns(store)


def _flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents into one row per value at any depth, including objects, arrays and nulls."""
    empty_keys = array().cast("array<string>")
    key = col("child.key")
    root_columns = alias_columns(
        _id=col("response_id").cast("string"),
        steps=array("feed"),
        keys=empty_keys,
        node="node",
    )
    child_columns = alias_columns(
        _id=when(key.isNull(), concat_ws(".", "_id", "place")).otherwise(col("_id")),
        steps=when(key.isNull(), concat("steps", "keys", array(key))).otherwise(
            col("steps")
        ),
        keys=when(key.isNull(), empty_keys).otherwise(array_append("keys", key)),
        node="child.value",
    )
    nodes = documents.select(
        col("loaded_at").alias("_loaded_at"), "response_id", *root_columns
    )
    levels = []
    is_scalar = col("kind").isin(*COLUMN_TYPES)
    while True:
        levels.append(materialise(nodes.withColumn("kind", get_variant_type("node"))))
        containers = levels[-1].filter(~is_scalar)
        if containers.isEmpty():
            break
        exploded = containers.select(
            "*", posexplode(children("node")).alias("place", "child")
        )
        nodes = exploded.select("_loaded_at", "response_id", *child_columns)
    output_columns = alias_columns(
        table_path=to_json("steps"), value=when(is_scalar, col("node").cast("string"))
    )
    return union_by_name(levels).select(
        "_id", "keys", "kind", *output_columns, "_loaded_at", "response_id"
    )


def _merge_with_catalogue(
    store: TableStore, table: str, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the existing catalogue entries plus any new ``incoming`` entries, which get a null name."""
    unnamed = incoming.withColumn("name", lit(None).cast("string"))
    if table not in store:
        return unnamed
    return (
        store[table]
        .select(unnamed.columns)
        .unionByName(unnamed.join(store[table], list(key), "left_anti"))
    )


def _assign_table_names(tables: DataFrame) -> DataFrame:
    segments = from_json("table_path", "array<string>")

    def format_segment(segment: Column, index: Column) -> Column:
        is_unnamed_array = (index == 1) | get(segments, index - 1).isNull()
        return when(segment.isNotNull(), _to_snake_case(segment)).when(
            is_unnamed_array, "value"
        )

    candidate_name = concat(
        lit("inferred_"), concat_ws(SEPARATOR, transform(segments, format_segment))
    )
    return _with_unique_names(tables, candidate_name, scope=[], key=["table_path"])


def _assign_column_names(columns: DataFrame) -> DataFrame:
    """Assign the base name to the first type seen at each path, and a type-suffixed name to the others."""
    # Window partitions are small: each path has at most one row per type.
    path_window = Window.partitionBy("table_path", "keys").orderBy(
        isnull("name"), "first_seen", "kind"
    )
    is_variant = coalesce("is_variant", row_number().over(path_window) > 1)
    base_name = when(
        size("keys") > 0, concat_ws(SEPARATOR, transform("keys", _to_snake_case))
    ).otherwise("value")
    candidate_name = concat_ws(
        f"{SEPARATOR}v_", base_name, when(col("is_variant"), col("kind"))
    )
    return _with_unique_names(
        columns.withColumn("is_variant", is_variant),
        candidate_name,
        ["table_path"],
        _FIELD_KEY,
    )


def _with_unique_names(
    entries: DataFrame, candidate_name: Column, scope: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Assign unique names to new entries. On a collision, such as ``Id`` and ``id``, later entries get a hash suffix."""
    candidates = entries.withColumns(
        {
            "claim": struct(*scope, coalesce("name", candidate_name).alias("name")),
            "seniority": struct(isnull("name"), "first_seen", *key),
        }
    )
    ranked = with_group_measures(
        candidates, "claim", {"eldest": Measure(F.min, "seniority")}, key
    )
    # Candidate names never contain three consecutive underscores, so suffixed names cannot collide with them.
    suffix = when(
        col("seniority") != col("eldest"), lower(F.hex(xxhash64(to_json(struct(*key)))))
    )
    return ranked.withColumn("name", concat_ws("___", "claim.name", suffix)).select(
        entries.columns
    )


def _to_snake_case(key: Column) -> Column:
    """Convert a key to snake case with no leading underscore, e.g. ``videoId`` to ``video_id``."""
    normalised = regexp_replace(
        lower(regexp_replace(key, "(?<=[a-z0-9])(?=[A-Z])", "_")), "[^a-z0-9]+", "_"
    )
    return coalesce(nullif(btrim(normalised, lit("_")), lit("")), lit("field"))

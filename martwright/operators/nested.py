"""Normalise nested records into flat parent and child tables, and join them back together."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, struct
from pyspark.sql.types import ArrayType, StructType

from martwright.functions.columns import quoted

SEPARATOR = "__"


def flatten(df: DataFrame) -> DataFrame:
    """Flatten nested struct fields into top-level columns named by their path, such as ``card__brand``."""
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(SEPARATOR.join(path))}"
            for path in _iter_leaf_paths(df.schema)
        )
    )


def split_lists(table: str, df: DataFrame, parent_key: str) -> dict[str, DataFrame]:
    """Split ``df`` into a flat parent table and one child table ``<table>__<list>`` per array column.

    Each child row has ``parent_id`` (from ``parent_key``), ``list_index`` and either the element's
    fields or, for arrays of scalars, ``value``. Duplicate and null elements are preserved.
    """
    parent_df = flatten(df)
    array_fields = [
        field for field in parent_df.schema if isinstance(field.dataType, ArrayType)
    ]
    tables = {table: parent_df.drop(*(field.name for field in array_fields))}
    for field in array_fields:
        child_df = parent_df.select(
            col(parent_key).alias("parent_id"),
            posexplode(field.name).alias("list_index", "value"),
        )
        if isinstance(field.dataType.elementType, StructType):
            child_df = flatten(child_df.select("parent_id", "list_index", "value.*"))
        tables[f"{table}{SEPARATOR}{field.name}"] = child_df
    return tables


def join_children(
    parent_df: DataFrame,
    child_df: DataFrame,
    parent_key: str,
    struct_col: str,
    how: str,
) -> DataFrame:
    """Join parent rows to their child rows, nesting the child fields in ``struct_col``.

    Equivalent to exploding the original array: ``explode`` for an inner join and
    ``explode_outer`` for a left join.
    """
    child_cols = [
        name for name in child_df.columns if name not in ("parent_id", "list_index")
    ]
    return parent_df.join(
        child_df.select(
            col("parent_id").alias(parent_key), struct(*child_cols).alias(struct_col)
        ),
        parent_key,
        how,
    )


def _iter_leaf_paths(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)

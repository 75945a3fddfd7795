"""Register a store's tables as views in the Spark catalog for dashboards and SQL users."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from martwright.functions.columns import quoted
from martwright.sources.store import TableStore


class TableDescription(NamedTuple):
    """Catalog comments for a table and any columns whose names are not self-explanatory."""

    table: str
    columns: Mapping[str, str]


def register_views(
    store: TableStore,
    database: str,
    descriptions: Mapping[str, TableDescription] | None = None,
) -> None:
    """Create the database if needed, and register one view per table over its currently published files.

    No data is copied, and running queries keep reading the files they started with. Call this again
    after the tables change.
    """
    spark = store.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{_comment_clause(store.note('description'))}"
    )
    for table in store.tables():
        description = (descriptions or {}).get(table, TableDescription("", {}))
        columns = ", ".join(
            quoted(name) + _comment_clause(description.columns.get(name))
            for name in store[table].columns
        )
        view = f"{quoted(database)}.{quoted(table)} ({columns}){_comment_clause(description.table)}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {_build_select_sql(store, table)}")


def _build_select_sql(store: TableStore, table: str) -> str:
    schema = store[table].schema
    folders = store.folders(table)
    if not folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
        return f"SELECT {null_columns} WHERE false"
    pattern = f"{_escape_glob(store.folder.full_address())}/{{{','.join(map(_escape_glob, folders))}}}"
    return (
        f"SELECT {', '.join(map(quoted, schema.names))} FROM parquet.{quoted(pattern)}"
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)


def _comment_clause(text: str | None) -> str:
    return (
        " COMMENT '" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if text
        else ""
    )

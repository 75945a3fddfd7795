"""Reference SQL for validating query results against a second engine.

Each query has a ``<query>.sql`` file in DuckDB's dialect next to its module. The SQL favours clarity over
speed, assumes the UTC time zone, and references the raw feeds and other statements by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE = Path(__file__).parent


def find_statement_files(extra_folders: Iterable[Path] = ()) -> dict[str, Path]:
    """Return a mapping of statement name to SQL file path."""
    return {
        file.stem: file
        for folder in (_PACKAGE, *extra_folders)
        for file in sorted(folder.rglob("*.sql"))
    }


def build_standalone_sql(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Return the statement with its transitive dependencies inlined as CTEs, so that it needs only the feeds."""
    files = find_statement_files(extra_folders)
    sql_by_name: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in sql_by_name:
            sql_by_name[current] = files[current].read_text(encoding="utf-8").strip()
            referenced_tables = re.findall(
                r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current]
            )
            dependencies[current] = [
                table for table in referenced_tables if table in files
            ]
            pending += dependencies[current]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]}\n)"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

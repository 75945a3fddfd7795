"""Guard against empty loads, so that silent source outages are detected."""

from __future__ import annotations

from pyspark.sql import DataFrame


class EmptyLoadError(RuntimeError):
    """Raised when a source that should have data every day returns no rows."""


def require_non_empty(df: DataFrame, source_name: str) -> None:
    """Raise ``EmptyLoadError`` if the DataFrame is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise EmptyLoadError(f"no rows came in for {source_name}")

"""Declarative column-level data quality checks and the queries that run them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.operators.joins import skew_aware_join
from martwright.operators.unions import union_by_name
from martwright.session import run_concurrently
from martwright.sources.scratch import materialise
from martwright.sources.store import Tables, TableStore

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"


class DataTestError(RuntimeError):
    """Raised when at least one check with severity ``fail`` has failures."""


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column. Failures are counted according to the test type:

    - ``not_null``: rows with a null value.
    - ``unique``: distinct values that occur more than once.
    - ``accepted_values``: distinct values not in ``values``.
    - ``relationships``: rows whose value is missing from the same column of the ``parent`` table.

    All tests except ``not_null`` ignore nulls. ``severity`` is the status reported on failure: ``fail`` or ``warn``.
    """

    table: str
    column: str
    test: str
    values: Sequence[str] = ()
    parent: str | None = None
    severity: str = "fail"
    store_failures: bool = False

    def __post_init__(self) -> None:
        if self.test not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES, RELATIONSHIPS):
            raise ValueError(f"unknown test {self.test!r}")
        if (self.test == RELATIONSHIPS) != (self.parent is not None):
            raise ValueError("a relationships test, and no other, names a parent table")
        if self.severity not in ("fail", "warn"):
            raise ValueError(f"unknown severity {self.severity!r}")

    @property
    def failure_table(self) -> str:
        """The name of the table that stores the failing rows."""
        return f"failures_{self.test}_{self.table}_{self.column}"


def run_checks(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Run all checks eagerly and return ``rows_tested``, ``failures`` and ``status`` for each.

    Every result can be derived from value counts, so checks on the same column share one table scan.
    A table's not-null checks reuse one of those scans.
    """
    scans: dict[tuple[str, str | None], list[Check]] = defaultdict(list)
    group_columns = {
        check.table: check.column for check in checks if check.test != NOT_NULL
    }
    for check in checks:
        scans[
            check.table,
            group_columns.get(check.table) if check.test == NOT_NULL else check.column,
        ].append(check)
    return union_by_name(
        run_concurrently(
            spark,
            lambda key: materialise(_run_column_checks(tables, *key, scans[key])),
            scans,
        )
    )


def get_failing_rows(tables: Tables, check: Check) -> DataFrame:
    """Return the rows that fail a check or, for a uniqueness check, the duplicate values with their ``count``."""
    df = tables[check.table]
    value = col(check.column)
    if check.test == NOT_NULL:
        return df.filter(value.isNull())
    df = df.filter(value.isNotNull())
    if check.test == UNIQUE:
        return df.groupBy(value).count().filter(col("count") > 1)
    if check.test == ACCEPTED_VALUES:
        return df.filter(~value.isin(*check.values))
    parent_keys = tables[check.parent].select(value).distinct()
    return skew_aware_join(df, parent_keys, check.column, df.columns, "left_anti")


def store_failures(tables: Tables, checks: Sequence[Check], store: TableStore) -> None:
    """Overwrite the failure table of each check with ``store_failures`` set, clearing stale failures."""
    store.replace(
        {
            check.failure_table: get_failing_rows(tables, check)
            for check in checks
            if check.store_failures
        }
    )


def read_stored_results(checks: Sequence[Check], store: TableStore) -> DataFrame:
    """Compute ``failures`` and ``status`` from the stored failure tables, without rescanning the tested tables."""

    def read_result(check: Check) -> DataFrame:
        failures = (
            countDistinct(check.column) if check.test == ACCEPTED_VALUES else count("*")
        )
        return store[check.failure_table].agg(
            *_check_id_columns(check), *_status_columns(check, failures)
        )

    return union_by_name(map(read_result, checks))


def raise_on_failures(results: DataFrame) -> None:
    """Raise ``DataTestError`` listing any failed checks. Warnings do not raise."""
    failed = results.filter(col("status") == "fail").collect()
    if failed:
        raise DataTestError(
            "; ".join(
                f"{row[0]}.{row.column_name} {row.test}: {row.failures}"
                for row in failed
            )
        )


def _run_column_checks(
    tables: Tables, table: str, column: str | None, checks: Sequence[Check]
) -> DataFrame:
    not_null_columns = {check.column for check in checks if check.test == NOT_NULL}
    null_counts = [
        count_if(isnull(name)).alias(f"_nulls_{name}")
        for name in sorted(not_null_columns)
    ]
    value_counts = (
        tables[table]
        .groupBy([column] if column else [])
        .agg(count("*").alias("_rows"), *null_counts)
    )
    for parent in {check.parent for check in checks if check.parent}:
        parent_keys = (
            tables[parent].select(column, lit(True).alias(f"_in_{parent}")).distinct()
        )
        value_counts = value_counts.join(parent_keys, column, "left")
    results = value_counts.agg(array(*map(_result_struct, checks)).alias("results"))
    return results.select(inline("results"))


def _result_struct(check: Check) -> Column:
    failures = null_to_zero(F.sum(_failure_count_per_value(check)))
    return struct(
        *_check_id_columns(check),
        null_to_zero(F.sum("_rows")).alias("rows_tested"),
        *_status_columns(check, failures),
    )


def _check_id_columns(check: Check) -> list[Column]:
    return alias_columns(
        table_name=lit(check.table), column_name=lit(check.column), test=lit(check.test)
    )


def _status_columns(check: Check, failures: Column) -> list[Column]:
    return alias_columns(
        failures=failures, status=when(failures == 0, "pass").otherwise(check.severity)
    )


def _failure_count_per_value(check: Check) -> Column:
    if check.test == NOT_NULL:
        return col(f"_nulls_{check.column}")
    value = col(check.column)
    if check.test == UNIQUE:
        return when(value.isNotNull() & (col("_rows") > 1), 1)
    if check.test == ACCEPTED_VALUES:
        return when(value.isNotNull() & ~value.isin(*check.values), 1)
    return when(value.isNotNull() & isnull(f"_in_{check.parent}"), col("_rows"))

"""Generate a data dictionary table from the stored mart schemas and their declared metadata."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from martwright.marts.glossary import GLOSSARY
from martwright.operators.unions import create_literal_df
from martwright.plans.build import build_marts
from martwright.plans.models import MARTS
from martwright.plans.warehouse import warehouse_from_landing
from martwright.quality.suites import KEY_CHECKS, value_checks
from martwright.settings import DEFAULTS, Settings
from martwright.sources.store import TableStore, open_store

TABLE = "mart_documentation"

_FIELDS = """
    mart string, column_name string, position int, data_type string, tests string, upstream_marts string,
    mart_description string, description string
"""


def write_documentation(
    mart_store: TableStore, target_store: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite and return the data dictionary: each column's type, description, tests and upstream marts.

    No mart data is scanned. Raises an error if a column is missing from the glossary.
    """
    tests_by_column = defaultdict(list)
    for check in (*KEY_CHECKS, *value_checks(settings)):
        tests_by_column[check.table, check.column].append(check.test)
    rows = [
        {
            "mart": mart,
            "column_name": column,
            "position": position,
            "data_type": data_type,
            "tests": ",".join(sorted(tests_by_column[mart, column])),
            "upstream_marts": ",".join(sorted(MARTS.keys() & model.inputs)),
            "mart_description": GLOSSARY[mart].table,
            "description": GLOSSARY[mart].columns[column],
        }
        for mart, model in MARTS.items()
        if mart in mart_store
        for position, (column, data_type) in enumerate(mart_store[mart].dtypes, start=1)
    ]
    target_store.replace({TABLE: create_literal_df(target_store.spark, rows, _FIELDS)})
    return target_store[TABLE]


def document_marts(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build any marts missing from ``target``, then write the data dictionary for all marts there and return it."""
    store = open_store(spark, target)
    build_marts(
        warehouse_from_landing(spark, landing, settings),
        store,
        [mart for mart in MARTS if mart not in store],
    )
    return write_documentation(store, store, settings)

"""Build the marts and write them to the table store."""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from martwright.functions.columns import alias_columns
from martwright.functions.dates import utc_date, year_month
from martwright.functions.json_text import typed_literal
from martwright.operators.unions import count_table_rows
from martwright.plans.models import DATED_MARTS, MARTS, find_downstream_marts
from martwright.plans.warehouse import Warehouse, warehouse_from_landing
from martwright.settings import DEFAULTS, Settings
from martwright.sources.store import TableStore, open_store


def build_marts(
    warehouse: Warehouse, store: TableStore, marts: Collection[str] = MARTS
) -> None:
    """Overwrite the given marts concurrently, starting each once its upstream marts are written.

    Each mart reads its upstream marts from the store and is committed atomically. If one fails, its
    downstream marts are skipped, the others finish, and the error is raised.
    """
    for name in MARTS:
        if name not in marts and name in store:
            warehouse[name] = store[name]
    futures: dict[str, Future] = {}

    def build_mart(name: str) -> None:
        for upstream in MARTS[name].inputs:
            if upstream in marts:
                futures[upstream].result()
        mart_df = warehouse.compose(name)
        with store.change() as txn:
            txn.replace(
                name,
                mart_df,
                (
                    _month_shard(mart_df, DATED_MARTS[name])
                    if name in DATED_MARTS
                    else None
                ),
            )
        warehouse[name] = store[name]

    with warehouse.sharing_staging(marts), ThreadPoolExecutor(len(MARTS)) as pool:
        for name in MARTS:
            if name in marts:
                futures[name] = pool.submit(
                    inheritable_thread_target(store.spark)(build_mart), name
                )
    for future in futures.values():
        future.result()


def rebuild_downstream(
    warehouse: Warehouse, store: TableStore, *selected: str
) -> DataFrame:
    """Rebuild only the selected models and everything downstream of them.

    Returns one row per stored mart with a ``rebuilt`` flag, ``rows_before`` (null for a new mart)
    and ``rows_after``.
    """
    marts = find_downstream_marts(selected)
    counts_before_df = get_mart_sizes(store).select(
        alias_columns(mart="mart", rows_before="row_count")
    )
    build_marts(warehouse, store, marts)
    report_cols = alias_columns(
        mart="mart",
        rebuilt=col("mart").isin(marts),
        rows_before="rows_before",
        rows_after="row_count",
    )
    return (
        get_mart_sizes(store).join(counts_before_df, "mart", "left").select(report_cols)
    )


def read_months(
    store: TableStore, mart: str, start_month: str, end_month: str
) -> DataFrame:
    """Read an inclusive month range (yyyy-MM) from one of the ``DATED_MARTS`` without listing other months' files."""
    if mart not in DATED_MARTS:
        raise ValueError(f"{mart} is not stored by month")
    return store.read(
        mart,
        [month for month in store.shards(mart) if start_month <= month <= end_month],
    )


def get_mart_sizes(store: TableStore) -> DataFrame:
    """Return the row and column counts of every stored mart as of this call."""
    tables = {name: store[name] for name in MARTS if name in store}
    column_counts = typed_literal(
        {name: len(df.columns) for name, df in tables.items()}, "map<string, int>"
    )
    return count_table_rows(store.spark, tables, "mart").withColumn(
        "column_count", column_counts[col("mart")]
    )


def build_warehouse(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build all fifteen marts from the landing feeds, register the staging views and return the mart sizes."""
    warehouse = warehouse_from_landing(spark, landing, settings)
    store = open_store(spark, target)
    build_marts(warehouse, store)
    warehouse.register_views()
    return get_mart_sizes(store)


def _month_shard(df: DataFrame, time_col: str) -> Column:
    date_col = (
        utc_date(time_col)
        if dict(df.dtypes)[time_col] == "timestamp"
        else col(time_col)
    )
    return coalesce(year_month(date_col), lit("undated"))

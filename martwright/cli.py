"""The commands that a scheduler calls. Each exits with 0 on success and with 1 on a failed load or test."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.catalogue import discover_queries
from martwright.ingest.guard import EmptyLoadError
from martwright.ingest.history import update_history
from martwright.ingest.side_resources import load_side_resources
from martwright.ingest.video_metrics import backfill
from martwright.marts.glossary import GLOSSARY
from martwright.plans.build import build_marts, get_mart_sizes, rebuild_downstream
from martwright.plans.documentation import write_documentation
from martwright.plans.refresh import daily_refresh
from martwright.plans.warehouse import warehouse_from_landing, warehouse_from_raw_tables
from martwright.publish.anonymise import summarise_publication, publish
from martwright.publish.pseudonyms import salted_pseudonym_map
from martwright.quality.checks import DataTestError, raise_on_failures
from martwright.quality.datasets import report_dataset_freshness
from martwright.quality.freshness import check_store_freshness
from martwright.quality.suites import (
    KEY_CHECKS,
    check_marts,
    source_data_tests,
    value_checks,
)
from martwright.session import build_session
from martwright.settings import Settings
from martwright.sources.database import register_views
from martwright.sources.landing import read_feed
from martwright.sources.store import TableStore
from martwright.streaming.runner import AVAILABLE_NOW, TriggerConfig

log = logging.getLogger(__name__)

# Read secrets from the environment to keep them out of process lists and shell history.
SCALE_FACTOR_VARIABLE = "MARTWRIGHT_SCALE_FACTOR"
SALT_VARIABLE = "MARTWRIGHT_SALT"
_SECRET_VARIABLES = {"scale_factor": SCALE_FACTOR_VARIABLE, "salt": SALT_VARIABLE}

_MAX_DISPLAY_ROWS = 100
_LOCATIONS = {
    "landing": "folder of the landed feeds",
    "raw": "store of the raw tables",
    "marts": "store of the marts",
    "target": "store to write to",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    overrides = (
        json.loads(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else {}
    )
    settings = Settings(run_day=options.run_day).updated(overrides)
    try:
        options.run(spark or build_session(), options, settings)
    except (EmptyLoadError, DataTestError) as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """Load every source, then build every mart."""
    _show(daily_refresh(spark, options.landing, options.raw, options.marts, settings))
    _register_tables(TableStore(spark, options.marts), options)


def _build(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """Build all marts, or selected models and everything downstream of them."""
    if options.raw:
        web_events = read_feed(spark, options.landing, "web_events")
        warehouse = warehouse_from_raw_tables(
            TableStore(spark, options.raw), web_events, settings
        )
    else:
        warehouse = warehouse_from_landing(spark, options.landing, settings)
    store = TableStore(spark, options.marts)
    if options.select:
        _show(rebuild_downstream(warehouse, store, *options.select))
    else:
        build_marts(warehouse, store)
        _show(get_mart_sizes(store))
    _register_tables(store, options)


def _backfill(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """Backfill the video metrics from a start date."""
    video_daily = read_feed(spark, options.landing, "video_daily")
    backfill(
        TableStore(spark, options.raw),
        video_daily,
        options.start or settings.history_start,
        settings,
    )


def _load_side_resources(
    spark: SparkSession, options: Namespace, settings: Settings
) -> None:
    """Load the payment, shop and blog resources that no mart depends on, and update their history."""
    raw_store = TableStore(spark, options.raw)
    pages = read_feed(spark, options.landing, "resource_pages")
    load_side_resources(raw_store, pages)
    update_history(raw_store, pages)


def _test_sources(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """Run the data tests on the landed feeds."""
    raise_on_failures(_show(source_data_tests(spark, options.landing, settings)))


def _test_marts(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """Run the data tests on the stored marts and store the failing rows."""
    marts = TableStore(spark, options.marts)
    checks = [*KEY_CHECKS, *value_checks(settings)]
    raise_on_failures(
        _show(check_marts(spark, marts, checks, TableStore(spark, options.target)))
    )


def _publish(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """Publish the anonymised copy of the stored marts."""
    target = TableStore(spark, options.target)
    publish(TableStore(spark, options.marts), target, **_read_secrets(publish))
    _show(summarise_publication(target))
    _register_tables(target, options)


def _map_pseudonyms(
    spark: SparkSession, options: Namespace, settings: Settings
) -> None:
    """Store the private mapping from every known email address to its salted pseudonym."""
    pseudonyms = salted_pseudonym_map(
        spark, options.landing, **_read_secrets(salted_pseudonym_map)
    )
    TableStore(spark, options.target).replace({"pseudonyms": pseudonyms})


def _sql(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """Run a Spark SQL query with each stored mart available as a view of the same name."""
    marts = TableStore(spark, options.marts)
    for name in marts.tables():
        marts[name].createOrReplaceTempView(name)
    _write_or_show(spark.sql(options.statement), options)


def _run(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """Run any load, stream, model or report by name."""
    query = discover_queries()[options.query]
    query_params = inspect.signature(query).parameters
    if options.target and "target" not in query_params:
        raise SystemExit(
            f"{options.query} takes no --target; use --output to keep its rows"
        )
    trigger = TriggerConfig(options.files_per_batch, options.every)
    if trigger != AVAILABLE_NOW and "pace" not in query_params:
        raise SystemExit(
            f"{options.query} is no stream, so it takes neither --files-per-batch nor --every"
        )
    kwargs = {
        "settings": settings,
        "target": options.target,
        "pace": trigger,
        **_read_secrets(query),
    }
    df = query(
        spark,
        options.landing,
        **{name: value for name, value in kwargs.items() if name in query_params},
    )
    _write_or_show(df, options)


def _status(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """Show when each of the stores last changed."""
    _show(check_store_freshness(spark, options.stores, datetime.now(UTC)))


def _freshness(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """Report when each source's tables and the marts last changed, and which sources are newer than the marts."""
    _show(
        report_dataset_freshness(
            options.raw, options.marts, TableStore(spark, options.target), settings
        )
    )


def _document(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """Write documentation for every column of the stored marts."""
    write_documentation(
        TableStore(spark, options.marts), TableStore(spark, options.target), settings
    )


def _list_unused(spark: SparkSession, options: Namespace, settings: Settings) -> None:
    """List the folders in a store that are no longer referenced by any table."""
    for folder in TableStore(spark, options.store).unused_folders():
        print(folder)


def _read_secrets(job: Callable) -> dict[str, str]:
    """Read the secrets that the job accepts from the environment. Exit if a required one is not set."""
    secrets = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in _SECRET_VARIABLES:
            continue
        if value := os.environ.get(_SECRET_VARIABLES[name]):
            secrets[name] = value
        elif parameter.default is parameter.empty:
            raise SystemExit(
                f"set {_SECRET_VARIABLES[name]} to the secret {name.replace('_', ' ')} of the publication"
            )
    return secrets


def _register_tables(store: TableStore, options: Namespace) -> None:
    if options.database:
        register_views(store, options.database, GLOSSARY)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)


def _show(summary: DataFrame) -> DataFrame:
    summary.orderBy(summary.columns).show(_MAX_DISPLAY_ROWS, truncate=False)
    return summary


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    today = datetime.now(UTC).date()

    def add_command(
        name: str, handler: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_LOCATIONS[location]
            )
        command.add_argument(
            "--run-day",
            type=date.fromisoformat,
            default=today,
            help="default: today in UTC",
        )
        command.add_argument(
            "--settings", type=Path, help="JSON file that overrides fields of Settings"
        )
        return command

    refresh_cmd = add_command("refresh", _refresh, "landing", "raw", "marts")
    build_cmd = add_command("build", _build, "landing", "marts")
    build_cmd.add_argument(
        "--raw", help="build from this store of raw tables instead of the landed feeds"
    )
    build_cmd.add_argument(
        "--select",
        nargs="+",
        metavar="MODEL",
        help="sources, staging views or marts that changed",
    )
    add_command("backfill", _backfill, "landing", "raw").add_argument(
        "--start", type=date.fromisoformat, help="default: the start of history"
    )
    add_command("load-side-resources", _load_side_resources, "landing", "raw")
    add_command("test-sources", _test_sources, "landing")
    add_command("test-marts", _test_marts, "marts", "target")
    publish_cmd = add_command("publish", _publish, "marts", "target")
    for cmd in (refresh_cmd, build_cmd, publish_cmd):
        cmd.add_argument(
            "--database",
            help="also offer the tables as views of this database in Spark's catalog",
        )
    add_command("map-pseudonyms", _map_pseudonyms, "landing", "target")
    sql_cmd = add_command("sql", _sql, "marts")
    sql_cmd.add_argument("statement")
    run_cmd = add_command("run", _run, "landing")
    run_cmd.add_argument(
        "query", choices=discover_queries(), metavar="QUERY", help="one of: %(choices)s"
    )
    run_cmd.add_argument(
        "--target",
        help="store for a query that keeps tables; default: a new scratch store",
    )
    run_cmd.add_argument(
        "--files-per-batch",
        type=int,
        help="for a stream: publish after so many landed files",
    )
    run_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help='for a stream: keep running, with a batch every "5 minutes"',
    )
    for cmd in (sql_cmd, run_cmd):
        cmd.add_argument(
            "--output",
            help="new folder for the result as Parquet; default: print its first rows",
        )
    add_command("freshness", _freshness, "raw", "marts", "target")
    add_command("document", _document, "marts", "target")
    add_command("status", _status).add_argument("stores", nargs="+")
    add_command("list-unused", _list_unused).add_argument("store")
    return parser

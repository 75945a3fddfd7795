"""Test the CLI commands, from refresh through publish."""

import json
from datetime import date

import pytest

from martwright import Settings
from martwright.cli import SALT_VARIABLE, SCALE_FACTOR_VARIABLE, main
from martwright.sources.store import TableStore
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.feeds import write_feeds


@pytest.fixture
def command(spark, awkward, tmp_path):
    def run_command(command_line, run_day="2026-11-01"):
        args = [
            arg.format(landing=awkward, work=tmp_path) for arg in command_line.split()
        ]
        return main([*args, "--run-day", run_day], spark)

    return run_command


def test_daily_workflow_end_to_end(
    spark, command, tmp_path, monkeypatch, capsys, caplog
):
    assert (
        command("refresh --landing {landing} --raw {work}/raw --marts {work}/marts")
        == 0
    )
    assert (
        command("backfill --landing {landing} --raw {work}/raw --start 2026-01-01") == 0
    )
    assert (
        command(
            "build --landing {landing} --raw {work}/raw --marts {work}/marts --select campaigns"
        )
        == 0
    )

    assert command("test-marts --marts {work}/marts --target {work}/failures") == 1
    assert "fct_revenue.transaction_id unique" in caplog.text
    assert len(TableStore(spark, f"{tmp_path}/failures").tables()) == 2

    monkeypatch.delenv(SCALE_FACTOR_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=SCALE_FACTOR_VARIABLE):
        command("publish --marts {work}/marts --target {work}/shared")
    # Dummy scale factor for testing.
    monkeypatch.setenv(SCALE_FACTOR_VARIABLE, "3")
    assert (
        command("publish --marts {work}/marts --target {work}/shared --database shared")
        == 0
    )
    assert "pseudonyms" in spark.catalog.getDatabase("shared").description
    assert_rows_equal(
        spark.table("shared.fct_revenue"),
        collect_sorted_rows(TableStore(spark, f"{tmp_path}/shared")["fct_revenue"]),
    )
    assert len(TableStore(spark, f"{tmp_path}/shared").tables()) == 9

    assert command("load-side-resources --landing {landing} --raw {work}/raw") == 0
    assert (
        command("run ingest_card_charges --landing {landing} --target {work}/raw") == 0
    )
    assert (
        command(
            "freshness --raw {work}/raw --marts {work}/marts --target {work}/reports"
        )
        == 0
    )
    assert command("document --marts {work}/marts --target {work}/reports") == 0
    reports = TableStore(spark, f"{tmp_path}/reports")
    assert reports["dataset_freshness"].filter("status = 'ok'").count() == 8
    assert_rows_equal(
        reports["dataset_freshness"].filter("newer_than_marts").select("dataset"),
        [("payments",)],
    )
    assert reports["mart_documentation"].count() == 148

    capsys.readouterr()
    assert command("status {work}/marts {work}/nothing") == 0
    assert capsys.readouterr().out.count("no tables") == 1
    assert command("list-unused {work}/marts") == 0
    (unused_path,) = capsys.readouterr().out.split()
    assert "/data/dim_campaigns-" in unused_path


def test_failed_loads_and_data_tests_return_exit_code_1(command):
    assert (
        command("run ingest_video_metrics --landing {landing}", run_day="2027-01-01")
        == 1
    )
    assert command("test-sources --landing {landing}") == 1


def test_query_uses_settings_file(spark, command, tmp_path):
    (tmp_path / "settings.json").write_text(json.dumps({"forms": ["manual_opt"]}))
    assert (
        command(
            "run stg_submissions --landing {landing} --settings {work}/settings.json --output {work}/out"
        )
        == 0
    )
    assert {
        row.submission_source for row in spark.read.parquet(f"{tmp_path}/out").collect()
    } == {"manual_opt"}


def test_sql_reads_stored_tables_by_name(spark, store, tmp_path):
    store.replace({"numbers": spark.range(4)})
    statement = "SELECT sum(id) AS n FROM numbers"
    assert (
        main(
            ["sql", statement, "--marts", store.root, "--output", f"{tmp_path}/n"],
            spark,
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/n"), [(6,)])


def test_map_pseudonyms_requires_salt(spark, command, tmp_path, monkeypatch):
    monkeypatch.delenv(SALT_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=SALT_VARIABLE):
        command("map-pseudonyms --landing {landing} --target {work}/private")
    # Dummy salt for testing.
    monkeypatch.setenv(SALT_VARIABLE, "pepper")
    assert command("map-pseudonyms --landing {landing} --target {work}/private") == 0
    assert not TableStore(spark, f"{tmp_path}/private")["pseudonyms"].isEmpty()


def test_files_per_batch_requires_streaming_query(command):
    assert (
        command("run stream_customer_spend --landing {landing} --files-per-batch 1")
        == 0
    )
    with pytest.raises(SystemExit, match="no stream"):
        command("run dim_videos --landing {landing} --files-per-batch 1")


def test_settings_parse_json_values_and_reject_unknown_keys():
    assert Settings().updated({"charges_start": "2024-01-01"}).charges_start == date(
        2024, 1, 1
    )
    with pytest.raises(ValueError, match="lookback"):
        Settings().updated({"lookback": 3})


def test_publishing_queries_require_secrets_and_apply_scale_factor(
    spark, command, tmp_path, monkeypatch
):
    monkeypatch.delenv(SCALE_FACTOR_VARIABLE, raising=False)
    monkeypatch.delenv(SALT_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=SCALE_FACTOR_VARIABLE):
        command("run publish_revenue --landing {landing} --target {work}/shared")
    with pytest.raises(SystemExit, match=SALT_VARIABLE):
        command("run salted_pseudonym_map --landing {landing}")
    assert not (tmp_path / "shared").exists()

    # Dummy scale factor and charge for testing.
    monkeypatch.setenv(SCALE_FACTOR_VARIABLE, "3")
    charge = {
        "id": "c",
        "created": 1_700_000_000,
        "amount": 1000,
        "paid": True,
        "refunded": False,
    }
    write_feeds(tmp_path / "landing", charges=[charge], shop_orders=[], video_daily=[])
    assert (
        command("run publish_revenue --landing {work}/landing --target {work}/shared")
        == 0
    )
    assert_rows_equal(
        TableStore(spark, f"{tmp_path}/shared")["fct_revenue"].select("amount"),
        [(30.0,)],
    )

"""Test that empty feeds produce empty results or zeros, and only queries with an empty-load guard raise."""

from functools import partial

import pytest

from martwright.ingest.guard import EmptyLoadError
from tests.queries import QUERIES

GUARDED_QUERIES = ["daily_refresh", "ingest_channel_daily", "ingest_video_metrics"]

# Reports with one row per table, test, source or month, regardless of the input data.
FIXED_ROW_COUNTS = {
    "build_warehouse": 15,
    "channel_watch_forecast": 5,
    "document_marts": 148,
    "freshness_report": 8,
    "mart_key_tests": 46,
    "mart_value_tests": 10,
    "publish_anonymised_warehouse": 9,
    "source_data_tests": 8,
}
EXPECTED_EMPTY_VALUES = {
    "row_count": 0,
    "rows_tested": 0,
    "failures": 0,
    "status": "pass",
    "n_videos": 0,
    "forecast_hours": 0.0,
    "money_total": None,
    "last_loaded": "no tables",
    "is_stale": True,
}


def assert_nothing_found(spark, landing, name):
    rows = [row.asDict() for row in QUERIES[name](spark, landing).collect()]
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert all(
        row[column] == EXPECTED_EMPTY_VALUES[column]
        for row in rows
        for column in row.keys() & EXPECTED_EMPTY_VALUES.keys()
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - GUARDED_QUERIES))
def test_result_is_empty_or_all_zeros(spark, empty, side_by_side, name):
    side_by_side(partial(assert_nothing_found, spark, empty))


@pytest.mark.parametrize("name", GUARDED_QUERIES)
def test_guarded_queries_raise_empty_load_error(spark, empty, name):
    with pytest.raises(EmptyLoadError):
        QUERIES[name](spark, empty)

"""Verify that each query with a reference SQL statement matches that statement's result in DuckDB."""

from functools import partial

import pytest

from martwright.statements import build_standalone_sql, find_statement_files
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.queries import QUERIES

QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_statement_files().keys())


def compare(spark, landing, name):
    assert_matches_sql(
        QUERIES[name](spark, landing), landing, build_standalone_sql(name)
    )


@pytest.fixture(scope="module")
def unusual_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample, side_by_side, name):
    side_by_side(partial(compare, spark, sample))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcast_in_non_utc_session(
    unusual_session, awkward, side_by_side, name
):
    side_by_side(partial(compare, unusual_session, awkward))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sql_returns_rows_on_edge_case_data(awkward, name):
    with connect_duckdb(awkward) as connection:
        assert connection.sql(build_standalone_sql(name)).fetchall()


@pytest.mark.parametrize(
    "name", ["fct_blog_performance", "post_views_exact_path", "stream_blog_performance"]
)
def test_matches_sql_above_slug_broadcast_threshold(
    unusual_session, awkward, side_by_side, monkeypatch, name
):
    monkeypatch.setattr("martwright.operators.containment.MAX_BROADCAST_SLUGS", 0)
    side_by_side(partial(compare, unusual_session, awkward))

"""Test reading feeds from the landing directory in each supported file format."""

import pytest
from pyspark.sql.functions import lit

from martwright.sources.landing import read_feed
from martwright.staging.commerce import stg_order_lines
from martwright.streaming.spend import stream_customer_spend
from tests.comparing import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize("kind", ["json", "orc"])
def test_json_and_orc_feeds_match_parquet(spark, awkward, tmp_path, kind):
    for feed in ("shop_orders", "charges"):
        writer = read_feed(spark, awkward, feed).write.option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        )
        writer.save(f"{tmp_path}/{feed}.{kind}", kind)
    for query in (stg_order_lines, stream_customer_spend):
        assert_rows_equal(
            query(spark, str(tmp_path)), collect_sorted_rows(query(spark, awkward))
        )


def test_partitioned_feed_matches_unpartitioned_feed(spark, awkward, tmp_path):
    charges = read_feed(spark, awkward, "charges")
    charges.withColumn("region", lit("eu")).write.partitionBy(
        "region", "currency"
    ).parquet(f"{tmp_path}/charges.parquet")
    assert_rows_equal(
        read_feed(spark, str(tmp_path), "charges"), collect_sorted_rows(charges)
    )
    assert_rows_equal(
        stream_customer_spend(spark, str(tmp_path)),
        collect_sorted_rows(stream_customer_spend(spark, awkward)),
    )


def test_read_fails_on_malformed_json_line(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "posts.json").write_text('{"id": 1, "slug": "a"}\n{"id": 2, "slu')
    with pytest.raises(Exception, match="posts.json"):
        read_feed(spark, str(tmp_path), "posts").collect()


def test_missing_feed_error_lists_expected_filenames(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="posts.parquet, posts.orc, posts.json"):
        read_feed(spark, str(tmp_path), "posts")

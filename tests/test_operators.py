"""Compare operators with brute-force reference implementations on random data with a hot key."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from martwright.operators import containment
from martwright.operators.asof import asof_join_forward, asof_join_backward
from martwright.operators.components import connected_components
from martwright.operators.dedup import latest_per_key
from martwright.operators.gaps import cluster_by_gap
from martwright.operators.joins import skew_aware_join, with_group_measures
from martwright.operators.measures import Measure, row_count
from martwright.operators.nested import flatten, join_children, split_lists
from martwright.operators.numbering import number_rows
from martwright.operators.percentiles import grouped_percentiles
from martwright.operators.sizes import ensure_parallelism
from martwright.operators.unions import count_table_rows
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.feeds import parse_timestamp, create_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

# Start before the Unix epoch to cover negative timestamps.
START = parse_timestamp("1969-12-31 12:00")


def skewed_key(rng):
    return rng.choice(["hot"] * 6 + [None, *"abcdefghijk"])


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_latest_per_key_returns_entire_row(spark):
    rows = [
        ("a", 1, 1, "old"),
        ("a", 2, None, None),
        ("a", 2, None, None),
        ("a", None, 9, "x"),
        (None, None, 3, "y"),
    ]
    latest_df = latest_per_key(
        create_df(spark, "key string, load int, n int, text string", rows),
        ["key"],
        ["load"],
    )
    assert_rows_equal(latest_df, [("a", 2, None, None), (None, None, 3, "y")])


@pytest.mark.parametrize("seed", range(2))
def test_cluster_by_gap(spark, seed):
    rng, gap = Random(seed), timedelta(minutes=30)
    events = [
        (
            skewed_key(rng),
            START
            + rng.randrange(150) * gap / 2
            + timedelta(microseconds=rng.randint(-1, 1)),
        )
        for _ in range(500)
    ]
    expected = []
    for key in {key for key, _ in events}:
        times = sorted(time for event_key, time in events if event_key == key)
        runs = [[times[0]]]
        for previous_time, time in pairwise(times):
            if time - previous_time > gap:
                runs.append([])
            runs[-1].append(time)
        expected += [
            (key, n, run[0], run[-1], n == len(runs), len(run))
            for n, run in enumerate(runs, start=1)
        ]
    df = create_df(spark, "key string, time timestamp", events)
    assert_rows_equal(
        cluster_by_gap(df, "key", "time", gap, {"events": row_count()}), expected
    )


@pytest.mark.parametrize("ranges", [1, 4, 60])
def test_asof_join_forward(spark, configure, ranges):
    configure("spark.sql.shuffle.partitions", ranges)
    rng = Random(0)

    def random_timestamp():
        return (
            None
            if rng.random() < 0.05
            else START + timedelta(minutes=10 * rng.randrange(150))
        )

    left_rows = [
        (row_id, skewed_key(rng), random_timestamp()) for row_id in range(300)
    ] + [(0, "hot", START)] * 2
    right_rows = [
        (skewed_key(rng), random_timestamp(), rng.randrange(9)) for _ in range(200)
    ]

    def find_next_match(key, after):
        candidates = (
            row[1:]
            for row in right_rows
            if key and row[0] == key and after and row[1] and row[1] > after
        )
        return min(candidates, default=(None, None))

    left_df = create_df(spark, "id int, key string, asked timestamp", left_rows)
    right_df = create_df(spark, "key string, offered timestamp, label int", right_rows)
    expected = [(*row, *find_next_match(*row[1:])) for row in left_rows]
    assert_rows_equal(
        asof_join_forward(left_df, right_df, ["key"], "asked", "offered"), expected
    )


def test_asof_join_backward(spark):
    rng = Random(0)
    times = [None, *(START + timedelta(hours=step) for step in range(30))]
    left_rows = [(row_id, skewed_key(rng), rng.choice(times)) for row_id in range(200)]
    right_rows = [
        (skewed_key(rng), rng.choice(times), rng.randrange(9)) for _ in range(100)
    ]

    def find_previous_match(key, before):
        key_matches = (row[1:] for row in right_rows if key and row[0] == key)
        candidates = (
            (time, label)
            for time, label in key_matches
            if time and before and time < before
        )
        return max(candidates, key=lambda row: (row[0], -row[1]), default=(None, None))

    left_df = create_df(spark, "id int, key string, asked timestamp", left_rows)
    right_df = create_df(spark, "key string, offered timestamp, label int", right_rows)
    expected = [(*row, *find_previous_match(*row[1:])) for row in left_rows]
    assert_rows_equal(
        asof_join_backward(left_df, right_df, ["key"], "asked", "offered"), expected
    )


def test_asof_join_forward_avoids_skew_on_identical_key_and_timestamp(spark, configure):
    configure("spark.sql.shuffle.partitions", 16)
    left_df = spark.range(30_000).withColumns(
        {"key": lit("hot"), "asked": timestamp_seconds(lit(0))}
    )
    right_df = create_df(
        spark,
        "key string, offered timestamp",
        [("hot", START), ("hot", parse_timestamp("1970-01-02"))],
    )
    matched_df = asof_join_forward(
        left_df, right_df, ["key"], "asked", "offered"
    ).filter(col("offered") > col("asked"))
    assert matched_df.count() == 30_000
    assert largest_partition_fraction(matched_df) < 0.4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(spark, how):
    rng = Random(0)
    df = create_df(
        spark,
        "key string, id int",
        [(skewed_key(rng), row_id) for row_id in range(300)],
    )
    lookup_df = create_df(
        spark,
        "key string, n int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    assert_rows_equal(
        skew_aware_join(df, lookup_df, "key", ["id"], how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_aware_join_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") < 20_000, hot_key).otherwise(col("id"))
    )
    lookup_df = spark.range(30_000).select(
        col("id").alias("key"), lit("x").alias("label")
    )
    assert largest_partition_fraction(df.join(lookup_df, "key", "left")) > 0.6
    assert (
        largest_partition_fraction(skew_aware_join(df, lookup_df, "key", ["id"])) < 0.4
    )


def test_skew_aware_join_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(spark.range(1), spark.range(1), "id", ["id"], "full")


def test_with_group_measures(spark):
    rng = Random(0)
    rows = [(skewed_key(rng), rng.randrange(100)) for _ in range(400)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    measures = {"size": row_count(), "least": Measure(F.min, "value")}
    result_df = with_group_measures(
        create_df(spark, "key string, value int", rows), "key", measures, ["value"]
    )
    assert_rows_equal(
        result_df,
        [(key, value, len(groups[key]), min(groups[key])) for key, value in rows],
    )


def test_with_group_measures_distributes_hot_key_across_partitions(spark):
    df = spark.range(30_000).withColumn("key", greatest("id", lit(20_000)))
    result_df = with_group_measures(df, "key", {"size": row_count()}, ["id"])
    assert largest_partition_fraction(result_df.filter(col("size") > 0)) < 0.4


@pytest.mark.parametrize("ranges", [1, 4, 150])
def test_grouped_percentiles(spark, configure, ranges):
    configure("spark.sql.shuffle.partitions", ranges)
    rng = Random(0)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(300)],
        "narrow": [1e9 + rng.random() for _ in range(101)],
        "repeats": [rng.choice([0.0, -0.0, 1.0, 2.0, None]) for _ in range(200)],
        "one": [5.0],
        None: [1.0, None, 4.0],
        "nothing": [None, None],
    }
    fractions = {"least": 0.0, "low": 0.25, "median": 0.5, "high": 0.9, "greatest": 1.0}
    expected = []
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        percentiles = (
            float(np.quantile(non_null, fraction)) if non_null else None
            for fraction in fractions.values()
        )
        expected.append((key, len(values), *percentiles))
    df = create_df(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    assert_rows_equal(
        grouped_percentiles(df, ["key"], "value", fractions, {"size": row_count()}),
        expected,
    )


@pytest.mark.parametrize("size", [0, 1, 3, 500])
def test_number_rows(spark, size):
    names = [f"{number:x}" for number in Random(0).sample(range(10**6), size)]
    numbered_df = number_rows(
        create_df(spark, "name string", [(name,) for name in names]), "name", "place"
    )
    assert_rows_equal(
        numbered_df,
        [(name, row_number) for row_number, name in enumerate(sorted(names), start=1)],
    )


@pytest.mark.parametrize(
    "shape", ["chain", "shuffled chain", "hub", "random", "no links"]
)
def test_connected_components(spark, shape):
    rng = Random(0)
    edges = {
        "chain": list(pairwise(range(70))),
        "shuffled chain": list(pairwise(rng.sample(range(200), 200))),
        "hub": [(500, spoke) for spoke in range(300)]
        + [(spoke, 500) for spoke in range(501, 600)],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(170)],
        "no links": [],
    }[shape]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components_df = connected_components(
        create_df(spark, "a int, b int", [*edges, (900, 900), (901, None)]), "a", "b"
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("broadcast_slugs", [containment.MAX_BROADCAST_SLUGS, 2])
@pytest.mark.parametrize("alphabet", ["ab", "ab-é", "ab/", "a?/"])
def test_aggregate_by_slug(spark, monkeypatch, alphabet, broadcast_slugs):
    monkeypatch.setattr(containment, "MAX_BROADCAST_SLUGS", broadcast_slugs)
    rng = Random(0)
    slugs = {"".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(40)}
    urls = [
        "".join(rng.choices(alphabet + "/", k=rng.randrange(25))) for _ in range(300)
    ]
    urls += [f"{path}?{query}" for path, query in pairwise(urls)]
    slugs_df = create_df(spark, "slug string", [(slug,) for slug in slugs])
    views_df = create_df(spark, "address string", [(url,) for url in (*urls, None)])
    counts_df = containment.aggregate_by_slug(
        views_df, "address", slugs_df, [], {"views": row_count()}
    )
    expected = Counter(slug for slug in slugs for url in urls if f"/{slug}" in url)
    assert_rows_equal(counts_df.join(slugs_df, "slug"), expected.items())


def test_aggregate_by_slug_merges_sketches_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(containment, "MAX_BROADCAST_SLUGS", 0)
    views_df = create_df(
        spark,
        "address string, visitor int",
        [("/go", 1), ("/go-on", 1), ("/x/go-on/go", 2), ("/go", None)],
    )
    slugs_df = create_df(spark, "slug string", [("go",), ("go-on",), ("go",)])
    sketch = Measure(hll_union_agg, "visitor", from_rows=hll_sketch_agg)
    result_df = containment.aggregate_by_slug(
        views_df, "address", slugs_df, [], {"views": row_count(), "sketch": sketch}
    )
    assert_rows_equal(
        result_df.withColumn("sketch", hll_sketch_estimate("sketch")),
        [("go", 4, 2), ("go-on", 2, 2)],
    )


def test_ensure_parallelism_repartitions_only_small_inputs(spark):
    small_df = spark.range(0, 1000, 1, 1)
    large_df = spark.range(10**15)
    assert (
        ensure_parallelism(small_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert ensure_parallelism(large_df, "id") is large_df


def test_flatten_names_columns_by_their_path(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, named_struct('a.b', named_struct('c', 2), 'd', array(3)) AS `x y`"
    )
    assert flatten(nested_df).first().asDict() == {
        "id": 1,
        "x y__a.b__c": 2,
        "x y__d": [3],
    }


def test_split_lists_and_join_children_match_explode_outer(spark):
    arrays = [[{"n": 1}, {"n": 1}, {"n": None}], [], None, [{"n": 2}]]
    sales_df = create_df(
        spark, "id int, lines array<struct<n: int>>", list(enumerate(arrays))
    )
    tables = split_lists("sales", sales_df, "id")
    assert_rows_equal(
        tables["sales__lines"], [(0, 0, 1), (0, 1, 1), (0, 2, None), (3, 0, 2)]
    )
    joined_df = join_children(
        tables["sales"], tables["sales__lines"], "id", "line", "left"
    )
    assert_rows_equal(
        joined_df, collect_sorted_rows(sales_df.select("id", explode_outer("lines")))
    )


def test_row_counts_include_empty_tables(spark):
    counts_df = count_table_rows(
        spark, {"some": spark.range(3), "none": spark.range(0)}, "name"
    )
    assert_rows_equal(counts_df, [("some", 3), ("none", 0)])

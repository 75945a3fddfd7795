"""Match URLs to the slugs they contain using an equi-join.

Testing every URL against every slug requires a cross join. However, a slug that follows a slash is a
prefix of the text after that slash (the "tail"), and slugs have few distinct lengths. Each tail therefore
generates one candidate prefix per slug length, and the candidates are equi-joined to the slugs.

Each row produces dozens of candidates, far too many to shuffle. If the slugs can be broadcast, candidates
are filtered during the scan. Otherwise, rows are pre-aggregated by tail and only the distinct tails are
exploded; their count scales with the number of pages on a site rather than the number of page views.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    get,
    isnull,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    sort_array,
    split,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from martwright.functions.json_text import typed_literal
from martwright.operators.joins import skew_aware_join
from martwright.operators.measures import Measure, merge_aggs, partial_aggs
from martwright.sources.scratch import materialise

# Maximum number of slugs to broadcast, as one 8-byte hash each.
MAX_BROADCAST_SLUGS = 1 << 21


class _SlugProfile(NamedTuple):
    """Summary statistics for the slugs, used to limit which URL substrings are candidates."""

    size: int
    lengths: list[int]
    most_slashes: int
    has_question_mark: bool


def aggregate_by_slug(
    rows: DataFrame,
    address: str,
    slugs: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate rows by ``group_cols`` and each candidate ``slug`` that follows a slash in their URL.

    Join the result to ``slugs`` on ``slug``: aggregates are exact for every matching slug, but the
    result may include false positives. A row counts once per slug, however often the slug occurs.
    Aggregating before that join keeps a popular page from becoming a hot key.
    """
    profile = _profile_slugs(slugs)
    tails = _tails(rows, address, profile)
    if profile.size <= MAX_BROADCAST_SLUGS:
        hashes = broadcast(slugs.select(xxhash64("slug").alias("_hash")))
        matched = _explode_candidate_slugs(tails, profile).join(
            hashes, xxhash64("slug") == col("_hash"), "left_semi"
        )
        return (
            matched.filter(_is_first_occurrence())
            .groupBy("slug", *group_cols)
            .agg(*partial_aggs(measures))
        )

    partials = materialise(
        tails.groupBy("_tail", "_previous", *group_cols).agg(*partial_aggs(measures))
    )
    candidates = _explode_candidate_slugs(
        materialise(partials.select("_tail").distinct()), profile
    )
    tail_slugs = skew_aware_join(
        candidates, slugs.select("slug").distinct(), "slug", ["_tail"], "left_semi"
    )
    matched = skew_aware_join(
        partials, tail_slugs, "_tail", ["_previous", *group_cols], "inner"
    )
    return (
        matched.filter(_is_first_occurrence())
        .groupBy("slug", *group_cols)
        .agg(*merge_aggs(measures))
    )


def _profile_slugs(slugs: DataFrame) -> _SlugProfile:
    """Collect slug statistics. The length list stays small: n distinct lengths need about n * n / 2 characters."""
    slug = col("slug")
    slug_count, lengths, max_slashes, has_question_mark = slugs.agg(
        count(slug),
        collect_set(length(slug)),
        F.max(regexp_count(slug, lit("/"))),
        bool_or(slug.contains("?")),
    ).first()
    return _SlugProfile(
        slug_count, sorted(lengths), max_slashes or 0, bool(has_question_mark)
    )


def _tails(rows: DataFrame, address: str, profile: _SlugProfile) -> DataFrame:
    """Explode to one row per slash in the URL, with its ``_tail`` and the ``_previous`` tail in sorted order.

    Both are truncated to the part a slug could match, so tracking parameters do not make every view distinct.
    """

    def truncate_tail(tail: Column | str) -> Column:
        path = tail if profile.has_question_mark else substring_index(tail, "?", 1)
        return substring(path, 1, max(profile.lengths, default=0))

    segments = col("_segments")
    previous = get("_tails", col("_place") - 1)
    tails = F.slice(segments, 2, F.size(segments))
    if profile.most_slashes:
        tails = transform(
            tails,
            lambda _, i: array_join(
                F.slice(segments, i + 2, profile.most_slashes + 1), "/"
            ),
        )
    # A previous tail with a different first character shares only the empty prefix, so normalise it to "".
    first_char_differs = substring(previous, 1, 1) != substring("_tail", 1, 1)
    return (
        rows.withColumn("_segments", split(address, "/"))
        .withColumn("_tails", sort_array(tails))
        .select("*", posexplode_outer("_tails").alias("_place", "_tail"))
        .select(
            *rows.columns,
            truncate_tail("_tail").alias("_tail"),
            when(first_char_differs, "")
            .otherwise(truncate_tail(previous))
            .alias("_previous"),
        )
        .filter(length("_tail") >= min(profile.lengths, default=0))
    )


def _explode_candidate_slugs(tails: DataFrame, profile: _SlugProfile) -> DataFrame:
    """Explode each tail into candidate ``slug`` prefixes, one per slug length that fits in the tail."""
    return (
        tails.withColumn("_room", length("_tail"))
        .withColumn("_length", explode(typed_literal(profile.lengths, "array<int>")))
        .filter(col("_length") <= col("_room"))
        .select(*tails.columns, left("_tail", "_length").alias("slug"))
    )


def _is_first_occurrence() -> Column:
    """Flag a slug's first occurrence in a URL. Sorted tails sharing a prefix are adjacent, so one check is enough."""
    return isnull("_previous") | ~col("_previous").startswith(col("slug"))

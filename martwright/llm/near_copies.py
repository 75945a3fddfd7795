"""Near-duplicate clustering with an exact Jaccard join on word shingles, using grouped prefix filtering.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Group representatives that have the same size and prefix.
3. Assign groups that share prefix tokens to the same size-bounded blocks, and self-join each block.
   This finds nearly all matches and shuffles each candidate's set about once.
4. Where a prefix token still spans several components, probe the other blocks that contain it with the
   groups outside its largest component. This finds all remaining matches.

Pairs are never materialised as rows, and an already connected component is never compared with itself,
so the cost of a near-duplicate cluster is roughly linear in its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from martwright.functions.columns import alias_columns, null_to_zero
from martwright.llm.components import connected_components
from martwright.llm.frames import (
    bitmap_prefilter,
    deduplicate_by_id,
    salted_join,
    text_or_empty,
    exclude_ids,
)
from martwright.llm.group_join import count_matches_in_blocks, verify_blocks
from martwright.llm.prefixes import (
    find_shared_prefixes,
    build_shingle_sets,
    summarise_shingle_sets,
)
from martwright.operators.unions import union_by_name
from martwright.sources.scratch import materialise

# Added to each document's shingle count when sizing blocks, which also bounds the documents per block.
DOCUMENT_OVERHEAD = 2000

_POSTING_KEYS = ["group", "block", "label"]


def find_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_load: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document in ``docs`` (doc_id, text).

    Text is split into words on ASCII whitespace, with A to Z lower-cased. A document's shingle set holds its
    distinct n-grams of ``width`` words, or one shingle of all its words if it has fewer; shingles are compared
    by 64-bit hash. Two documents match when their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the minimum id in the connected component, and that document is kept.

    Texts are never truncated. A null text, or one without words, has an empty set and matches
    nothing. Rows are deduplicated by id, keeping the text that sorts last; rows with a null id are
    dropped. Other columns are ignored, and empty input gives empty output. ``block_load`` affects
    performance only.
    """
    summaries, distinct_sets, members, shingles = _generate_candidates(
        docs, width, percent, block_load
    )
    components = connected_components(
        _find_intra_block_links(members, shingles, percent)
    )
    cross_block_links = _find_cross_block_links(
        _with_component_labels(members, components), shingles, percent
    )
    if not cross_block_links.isEmpty():
        components = connected_components(components.unionByName(cross_block_links))

    digest_labels = _with_component_labels(distinct_sets, components).select(
        "digest", "label"
    )
    component_id = coalesce("label", "doc_id")
    return salted_join(summaries, digest_labels, ["digest"], "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, one per id, with all columns. Null-id rows pass through."""
    unique_docs = deduplicate_by_id(docs, "doc_id", col("text"))
    return exclude_ids(
        unique_docs,
        find_near_duplicates(unique_docs, width, percent).filter(~col("kept")),
    )


def count_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_load: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id`` and ``n_links``, the number of direct matches, for each document in ``docs`` (doc_id, text).

    Matching and edge cases follow ``find_near_duplicates``. Identical sets are counted without comparison. Every
    other candidate pair must be verified, so the cost is quadratic in a cluster's distinct texts. The work is
    distributed over size-bounded blocks, and pairs are never materialised as rows.
    """
    summaries, distinct_sets, members, shingles = _generate_candidates(
        docs, width, percent, block_load
    )
    postings = materialise(_build_postings(members, ["group", "block"], percent))
    block_bounds = postings.groupBy("token", col("block").alias("host")).agg(
        *_posting_bound_aggs()
    )
    candidate_postings = salted_join(postings, block_bounds, ["token"], "unit").filter(
        _may_match()
    )
    candidate_blocks = candidate_postings.select("group", "block", "host").distinct()

    indexed = members.withColumns({"label": col("doc_id"), "is_visitor": lit(False)})
    probes = indexed.join(candidate_blocks, ["group", "block"]).withColumns(
        {"block": col("host"), "is_visitor": lit(True)}
    )
    block_counts = count_matches_in_blocks(
        union_by_name([indexed, probes]).join(shingles, "doc_id"), percent
    )
    totals = block_counts.groupBy(col("label").alias("doc_id")).agg(
        F.sum("links").alias("links")
    )
    n_links = (null_to_zero("links") + col("copies") - 1).alias("n_links")
    set_counts = distinct_sets.join(totals, "doc_id", "left").select("digest", n_links)
    return salted_join(summaries, set_counts, ["digest"], "doc_id", "left").select(
        "doc_id", *alias_columns(n_links=null_to_zero("n_links"))
    )


def _generate_candidates(
    docs: DataFrame, width: int, percent: int, block_load: int
) -> tuple[DataFrame, ...]:
    """Return the per-document set summaries, the distinct sets, those with a candidate match, and their shingles."""
    if width < 1 or not 1 <= percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text_or_empty()).dropna(),
        "doc_id",
        col("text"),
    )
    summaries, common_shingles = summarise_shingle_sets(texts, width)
    dedup_aggs = alias_columns(doc_id=F.min("doc_id"), copies=count("*"))
    distinct_sets = materialise(
        summaries.filter("size > 0").groupBy("digest", "size").agg(*dedup_aggs)
    )

    prefixes = find_shared_prefixes(
        texts, distinct_sets.drop("digest"), common_shingles, width, percent
    )
    grouped = materialise(
        prefixes.withColumn("group", xxhash64("size", "shared", "prefix"))
    )
    members = materialise(_assign_blocks(grouped, block_load))
    candidates = bitmap_prefilter(texts, members).join(members, "doc_id", "left_semi")
    shingles = materialise(build_shingle_sets(candidates, width))
    return summaries, distinct_sets, members, shingles


def _assign_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Return the members that have a candidate match, with ``block`` and ``second_block`` added.

    A group's anchor is the minimum group id with which it shares a prefix token. Each anchor's members are
    hash-partitioned into as many blocks as their load requires. If that is more than one, they are partitioned
    again with a different salt, so that a large cluster is connected across its blocks.
    """
    groups = materialise(
        members.groupBy("group").agg(
            first("prefix").alias("prefix"),
            count("*").alias("members"),
            F.sum(col("size") + DOCUMENT_OVERHEAD).alias("load"),
        )
    )
    postings = groups.select(
        "group", "members", "load", explode("prefix").alias("token")
    )
    token_stats = postings.groupBy("token").agg(
        F.min("group").alias("anchor"), F.sum("members").alias("holders")
    )
    shared_postings = salted_join(
        postings, token_stats.filter("holders > 1"), ["token"], "group"
    )
    group_anchors = materialise(
        shared_postings.groupBy("group", "load").agg(F.min("anchor").alias("anchor"))
    )
    blocks_per_anchor = group_anchors.groupBy("anchor").agg(
        ceil(F.sum("load") / block_load).alias("blocks")
    )
    group_blocks = salted_join(group_anchors, blocks_per_anchor, ["anchor"], "group")

    def block_id(salt: int) -> Column:
        return xxhash64(
            "anchor", lit(salt), pmod(xxhash64("doc_id", lit(salt)), col("blocks"))
        )

    return salted_join(members, group_blocks, ["group"], "doc_id").select(
        *members.columns,
        block_id(0).alias("block"),
        when(col("blocks") > 1, block_id(1)).alias("second_block"),
    )


def _find_intra_block_links(
    members: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    indexed = members.join(shingles, "doc_id").withColumns(
        {"label": col("doc_id"), "is_visitor": lit(False)}
    )
    block_rows = indexed.withColumn(
        "block", explode(array_compact(array("block", "second_block")))
    )
    return verify_blocks(block_rows, percent, among_hosts=True)


def _find_cross_block_links(
    members: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    members = materialise(members)
    candidate_blocks = materialise(_find_candidate_blocks(members, percent))
    indexed = members.join(
        candidate_blocks.select(col("host").alias("block")).distinct(),
        "block",
        "left_semi",
    )
    probes = (
        members.join(candidate_blocks, _POSTING_KEYS)
        .withColumn("block", col("host"))
        .drop("host")
    )
    block_rows = materialise(
        union_by_name([indexed, probes.withColumn("is_visitor", lit(True))]).fillna(
            {"is_visitor": False}
        )
    )
    return verify_blocks(
        block_rows.join(bitmap_prefilter(shingles, block_rows), "doc_id"),
        percent,
        among_hosts=False,
    )


def _find_candidate_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Return the other blocks (``host``) that may contain a new match for each group, block and component.

    If two unconnected documents share a prefix token, at least one is outside the token's largest
    component. Only that document needs to probe the other's block.
    """
    postings = _build_postings(members, _POSTING_KEYS, percent)
    component_sizes = postings.groupBy("token", "label").agg(
        F.sum("members").alias("members")
    )
    largest_label = F.max(struct("members", "label"))["label"].alias("largest")
    spanning_tokens = (
        component_sizes.groupBy("token")
        .agg(largest_label, count("*").alias("classes"))
        .filter("classes > 1")
    )
    spanning_postings = materialise(
        salted_join(postings, spanning_tokens, ["token"], "unit")
    )

    block_bounds = spanning_postings.groupBy("token", col("block").alias("host")).agg(
        *_posting_bound_aggs(),
        when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    return (
        salted_join(
            spanning_postings.filter("label != largest"),
            block_bounds,
            ["token"],
            "unit",
        )
        .filter("host != block AND NOT label <=> only_label")
        .filter(_may_match())
        .select(*_POSTING_KEYS, "host")
        .distinct()
    )


def _build_postings(members: DataFrame, key_cols: list[str], percent: int) -> DataFrame:
    """Build one posting per key and prefix ``token``. Each key in ``key_cols`` must lie within a single group.

    ``reach`` is the size of the largest set that can match if this is the first token in common.
    """
    prefixes = members.groupBy(*key_cols, "size", "shared").agg(
        *alias_columns(prefix=first("prefix"), members=count("*"))
    )
    max_match_size = expr(
        f"(shared - place) * {100 + percent} div {percent} - size"
    ).alias("reach")
    exploded = materialise(prefixes).select(
        "*", posexplode("prefix").alias("place", "token")
    )
    return exploded.select(
        *key_cols,
        "token",
        "members",
        "size",
        max_match_size,
        xxhash64(*key_cols).alias("unit"),
    )


def _posting_bound_aggs() -> list[Column]:
    return alias_columns(least_size=F.min("size"), most_reach=F.max("reach"))


def _may_match() -> Column:
    """Return the length and positional filter that checks a posting against a block's bounds for its token."""
    return expr("least_size <= reach AND size <= most_reach")


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``label``: the minimum id in the document's connected component, as known so far."""
    labels = components.select(col("node").alias("doc_id"), col("root").alias("label"))
    return df.join(labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )

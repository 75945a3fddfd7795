"""End-to-end tests of the queries and the pipeline on sample data, empty tables and synthetic documents."""

import html
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm import queries
from martwright.llm.license_texts import PHRASES
from martwright.llm.queries import read_table
from martwright.llm.tokens import resolve_vocabulary_path
from martwright.session import run_concurrently
from martwright.statements import build_standalone_sql
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm import test_licenses, test_near_copies
from tests.llm.corpora import documents, apply_random_edits, generate_text
from tests.llm.test_packing import validate_and_count_sequences
from tests.test_plans import explain
from tests.test_retries import simulate_executor_loss

QUERIES = {
    query.__name__: query
    for query in (
        queries.source_mix,
        queries.document_languages,
        queries.license_labels,
        queries.packed_sequences,
        queries.toxicity_scores,
        queries.page_texts,
        queries.embedding_duplicates,
        queries.near_duplicates,
        queries.exact_duplicates,
        queries.token_file_index,
        corpus_pipeline.run,
    )
}


@pytest.fixture(scope="module")
def docs(spark, sample):
    return sorted(read_table(spark, sample, "documents").collect())


@pytest.fixture(scope="module")
def first_results(spark, data_dir):
    def run_query(name):
        result_df = QUERIES[name](spark, str(data_dir / "sf0.001"))
        return name, (result_df, collect_sorted_rows(result_df))

    return dict(run_concurrently(spark, run_query, QUERIES.keys() - {"run"}))


def checksum(ids):
    return zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))


def encode_documents(docs, vocabulary, end_id):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    return [[*tokenizer.encode(doc.text).ids, end_id] for doc in docs]


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, sample, tmp_path, side_by_side, name):
    def check(name):
        for table in ("documents", "labels", "pages", "embeddings"):
            read_table(spark, sample, table).where("false").write.parquet(
                f"{tmp_path}/{name}/{table}.parquet"
            )
        assert QUERIES[name](spark, f"{tmp_path}/{name}").collect() == []

    side_by_side(check)


@pytest.mark.parametrize("name", [name for name in QUERIES if name != "run"])
def test_result_is_unchanged_after_losing_all_shuffle_output(
    spark, first_results, name
):
    result_df, expected = first_results[name]
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result_df) == expected


def test_plans_have_no_cross_joins_and_mix_has_no_python_udfs(
    spark, sample, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: plans.append(explain(df)) or checkpoint(df)
    )
    plans.append(explain(queries.source_mix(spark, sample)))
    assert not re.search("Python|Pandas|Arrow", "".join(plans))
    plans += [
        explain(query(spark, sample))
        for query in (queries.near_duplicates, queries.embedding_duplicates)
    ]
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|collect_list", "".join(plans)
    )


def test_source_mix_meets_every_target(spark, sample):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample).collect():
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= (max(row.size for row in rows) + 1) / 2
        )
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        1.5 * sum(row.source_size for row in first_rows)
    )


def test_language_detection_accuracy_on_held_out_documents(spark, sample, docs):
    predictions = sorted(queries.document_languages(spark, sample).collect())
    assert [row.held_out for row in predictions] == [
        zlib.crc32(str(doc.doc_id).encode()) % 4 == 2 for doc in docs
    ]
    is_correct = [
        row.lang_pred == doc.lang and not row.rejected
        for row, doc in zip(predictions, docs)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_license_phrases_match_brute_force(spark, sample, docs):
    expected = []
    for doc in docs:
        n_words, phrase_matches, _ = test_licenses.brute_force_license_matches(
            doc.text, PHRASES, [], 80
        )
        starts = [start for _, start in phrase_matches]
        labels = sorted({label for label, _ in phrase_matches})
        expected.append(
            (
                doc.doc_id,
                n_words,
                len(phrase_matches),
                min(starts, default=None),
                max(starts, default=None),
                ",".join(labels),
            )
        )
    labeled_df = queries.license_labels(spark, sample)
    assert_rows_equal(labeled_df.drop("labels", "score"), expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in labeled_df.collect()
    )


def test_packing_is_within_one_sequence_of_total_length_bound(spark, sample, docs):
    pieces = [
        (
            doc.doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
        )
        for doc, ids in zip(docs, encode_documents(docs, "word_bpe_49k.json", 1))
        for start in range(0, len(ids), 4096)
    ]
    packed_df = queries.packed_sequences(spark, sample)
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), pieces
    )
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= sum(piece[3] for piece in pieces) / 4096 + 2
    )


def test_toxicity_f1_score_on_held_out_documents(spark, large_sample):
    held_out_df = (
        queries.toxicity_scores(spark, large_sample)
        .where("held_out")
        .join(read_table(spark, large_sample, "labels"), "doc_id")
    )
    confusion = Counter((row.toxic, row.predicted) for row in held_out_df.collect())
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.85
    )


def test_page_texts_extracts_article_blocks(spark, sample):
    expected = []
    for page in read_table(spark, sample, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample), expected)


def test_near_duplicates_match_brute_force(spark, data_dir):
    small_sample = str(data_dir / "sf0.001")
    texts = [
        doc.text
        for doc in sorted(read_table(spark, small_sample, "documents").collect())
    ]
    assert_rows_equal(
        queries.near_duplicates(spark, small_sample),
        test_near_copies.brute_force_clusters(texts, 5, 80),
    )


def test_exact_duplicates_match_reference_sql(spark, sample):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample),
        sample,
        build_standalone_sql("exact_duplicates"),
    )


def test_token_files_round_trip_every_document(spark, sample, docs):
    encoded = encode_documents(docs, "byte_bpe_50k.json", 2)
    expected = [
        (doc.doc_id, start, len(token_ids), checksum(token_ids))
        for doc, token_ids, start in zip(
            docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert_rows_equal(queries.token_file_index(spark, sample), expected)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(0)
    clean_rows = [
        (doc_id, generate_text(rng, 200), "north", ("a", "b", None)[doc_id % 3])
        for doc_id in range(150)
    ]
    edge_case_rows = [
        (200, None, "north"),
        (201, "1 2 3"),
        (202, "совсем другой язык " * 20),
        clean_rows[3],
        (None, generate_text(rng, 9000)),
    ]
    duplicate_rows = [
        (300, clean_rows[0][1], None, "a"),
        (301, apply_random_edits(rng, clean_rows[1][1], 2) + " more", "north", "b"),
    ]
    docs = documents(spark, [*clean_rows, *edge_case_rows, *duplicate_rows])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    known_language_df, exact_deduped_df, near_deduped_df, mixed_df = (
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        known_language_df.columns
        == exact_deduped_df.columns
        == near_deduped_df.columns
        == mixed_df.columns
        == docs.columns
    )
    for stage_df, extra_ids in (
        (known_language_df, [0, 3, 301]),
        (exact_deduped_df, [301]),
        (near_deduped_df, []),
    ):
        assert_rows_equal(
            stage_df.select("doc_id"),
            [(doc_id,) for doc_id in (*range(1, 150), 300, None, *extra_ids)],
        )
    assert mixed_df.subtract(near_deduped_df).isEmpty()
    word_counts = [
        stage_df.agg(F.sum(size(split("text", " ")))).first()[0]
        for stage_df in (near_deduped_df, mixed_df)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=9000 / 2 + 200)
    assert_rows_equal(
        packed_df.where("piece = 0").select("doc_id"),
        collect_sorted_rows(mixed_df.select("doc_id")),
    )
    assert validate_and_count_sequences(packed_df, 4096) > 1

"""Test fragment-based encoding and token files against full-text tokenization."""

from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from martwright.llm.token_files import (
    read_token_files,
    with_token_offsets,
    write_token_files,
)
from martwright.llm.tokens import Encoder, resolve_vocabulary_path
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, generate_text

TEXT_FRAGMENTS = [
    *(
        "the",
        "It",
        "s",
        "'s",
        "'ll",
        "'",
        "7",
        "42",
        ".",
        ",",
        "!!",
        "$",
        "/",
        "_",
        "\0",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x85",
        "\u2003",
        "\u3000",
        "\x1c",
    ),
    *("é", "e\u0301", "\u0301", "\u0338", "İ", "ΟΣ", "日本", "🌿", "×", "\U0010ffff"),
]
SPECIAL_STRINGS = ["<|endoftext|>", "\uffff"]


def assert_matches_full_text_encoding(tokenizer):
    rng = Random(0)
    pools = [TEXT_FRAGMENTS] * 2500 + [TEXT_FRAGMENTS + SPECIAL_STRINGS] * 500
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 25))) for pool in pools]
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(
        max_chunksize=500
    )
    encoded = Encoder(Tokenizer.from_str(tokenizer.to_str()), end_id=2).encode(
        iter(batches)
    )
    tokenizer.encode_special_tokens = True
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        ids[start:end].tolist()
        for _, ids, offsets in encoded
        for start, end in pairwise(offsets)
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("remembered", [10, 500_000])
def test_fragment_encoding_matches_full_text_encoding(monkeypatch, name, remembered):
    monkeypatch.setattr("martwright.llm.tokens._REMEMBERED_FRAGMENTS", remembered)
    assert_matches_full_text_encoding(
        Tokenizer.from_file(resolve_vocabulary_path(name))
    )


@pytest.mark.parametrize(
    "options",
    [{"add_prefix_space": True}, {"add_prefix_space": False, "use_regex": False}],
)
def test_incompatible_pre_tokenizer_falls_back_to_full_text_encoding(options):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(**options)
    assert_matches_full_text_encoding(tokenizer)


def test_files_round_trip_in_ascending_order(spark, tmp_path):
    rng = Random(0)
    vocabulary_path = resolve_vocabulary_path("byte_bpe_50k.json")
    output_dir = str(tmp_path / "tokens")
    edge_case_rows = [
        (None, "no id"),
        (-3, None),
        (-2, ""),
        (-1, "twice"),
        (-1, "twice"),
        (2**40, generate_text(rng, 100_000)),
    ]
    rows = [
        *edge_case_rows[:-1],
        *((doc_id, generate_text(rng, 20)) for doc_id in range(300)),
        edge_case_rows[-1],
    ]
    write_token_files(
        documents(spark, rng.sample(rows, len(rows))),
        output_dir,
        vocabulary_path,
        end_id=2,
        docs_per_file=25,
    )

    tokenizer = Tokenizer.from_file(vocabulary_path)
    encoded = [[*tokenizer.encode(text or "").ids, 2] for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, len(token_ids), token_ids, start)
        for (doc_id, _), token_ids, start in zip(rows, encoded, starts)
    ]
    assert_rows_equal(with_token_offsets(read_token_files(spark, output_dir)), expected)
    files = sorted(Path(output_dir).glob("*.orc"))
    assert len(files) > 10
    assert [
        doc_id
        for file in files
        for doc_id in orc.ORCFile(file).read()["doc_id"].to_pylist()
    ] == [row[0] for row in rows]
    with pytest.raises(AnalysisException, match="exists"):
        write_token_files(
            documents(spark, edge_case_rows), output_dir, vocabulary_path, end_id=2
        )


def test_orc_indexes_prune_stripes_and_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("martwright.llm.token_files.shard_count", lambda *_: 1)
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_files(
        docs,
        str(tmp_path / "tokens"),
        resolve_vocabulary_path("byte_bpe_50k.json"),
        2,
        stripe_bytes=1 << 18,
    )
    (file,) = map(orc.ORCFile, tmp_path.glob("tokens/*.orc"))
    assert (
        file.nstripes > 1
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
    )

    def count_matched_and_scanned_rows(doc_id):
        filtered_df = read_token_files(spark, str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        num_matched = len(filtered_df.collect())
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return num_matched, scan.metrics().apply("numOutputRows").value()

    num_matched, num_scanned = count_matched_and_scanned_rows(20_100)
    assert num_matched == 1 and num_scanned <= 1000
    # An odd ID lies within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(20_101) == (0, 0)

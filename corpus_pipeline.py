"""From raw documents to packed training sequences in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables.
All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.exact_copies import drop_exact_duplicates
from martwright.llm.language import drop_rejected, train_language_models
from martwright.llm.mixing import count_words
from martwright.llm.near_copies import drop_near_duplicates
from martwright.llm.queries import (
    read_table,
    plan_standard_mix,
    pack_standard_sequences,
)
from martwright.session import build_session
from martwright.sources.scratch import get_scratch_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled documents and drop texts that match none of the languages.

    Null texts and texts with no letters are also dropped. Unlabelled documents are classified like any other.
    """
    return drop_rejected(docs, train_language_models(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id.

    Null text is treated as empty. Rows with a null id pass through.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by 80% five-word shingle similarity and keep one row with the smallest id per cluster.

    Rows with no words or a null id pass through.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times per the standard mix. Null counts as its own source."""
    return plan_standard_mix(count_words(docs)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a packed sequence.

    Repeated documents are included. Null text is treated as empty.
    """
    return pack_standard_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materialising each as Parquet, and return the final output.

    Outputs go to new subdirectories of ``target``, by default under the shared scratch directory. Extra
    columns of any name pass through all but the last stage. Empty input produces empty output.
    """
    target = target or f"{get_scratch_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="folder that holds documents.parquet")
    parser.add_argument("target", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.folder, options.target)

"""Small corpora for the operator tests. All texts, names and addresses are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.feeds import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row word bit bits key hash size count kept copies score label digest rank prediction _salt _hot".split()

SYLLABLES = {
    "north": "th er an ing st wh ou ea nd ly".split(),
    "south": "ci ón ra do ue ña mi os ja ll".split(),
    "east": "sch ung ke it ü pf ach ö tz ver".split(),
}


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of doc_id, text and optional lang and source, plus columns with conflicting names."""
    return with_conflicting_columns(
        create_df(
            spark, "doc_id bigint, text string, lang string, source string", list(rows)
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    """Generate random words from the language's syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by merging sets one edge at a time."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}

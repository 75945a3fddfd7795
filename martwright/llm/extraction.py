"""Main-text extraction using wrappers (page templates) inferred from all pages of each host.

Each task aggregates its pages into one partial wrapper per host. These are merged in two stages, so no
single task receives all of a large host's pages or partial wrappers. Terms are only pruned in the final
merge, so every count covers all pages. A second pass extracts each page's text using its host's wrapper.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, spark_partition_id

from martwright.llm.arrays import Batches, rebatch_by_text_size
from martwright.llm.frames import broadcast_or_salted_join, map_batches, valid_utf8_text
from martwright.llm.main_text import extract_main_blocks
from martwright.llm.markup import parse_html
from martwright.llm.wrappers import Term
from martwright.sources.scratch import materialise

WRAPPER_SCHEMA = "host string, wrapper string"

MERGE_SALTS = 64

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
_WRAPPERS_PER_BATCH = 256


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from ``pages`` (url, html), serialised with ``Term.to_json``."""

    def build_partial_wrappers(batches: Batches) -> Batches:
        rows = _rows(rebatch_by_text_size(batch.sort_by("host") for batch in batches))
        return _merge_host_wrappers(
            (host, Term.of(parse_html(html))) for host, html in rows
        )

    def merge(wrappers: DataFrame, *keys: str, is_final: bool = False) -> DataFrame:
        def merge_partition(batches: Batches) -> Batches:
            return _merge_host_wrappers(
                ((host, Term.from_json(wrapper)) for host, wrapper in _rows(batches)),
                is_final,
            )

        partitioned = wrappers.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        return map_batches(
            partitioned.select("host", "wrapper"), merge_partition, WRAPPER_SCHEMA
        )

    partial_wrappers = map_batches(
        _with_host(pages).dropna(), build_partial_wrappers, WRAPPER_SCHEMA
    )
    # A retried task may produce different partial wrappers, so the salt must not depend on their contents.
    salted = partial_wrappers.withColumn("salt", spark_partition_id() % MERGE_SALTS)
    return materialise(merge(merge(salted, "host", "salt"), "host", is_final=True))


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``pages`` (page_id, url, html).

    The text contains the headline and every article block in page order, one per line, with character
    references decoded and whitespace collapsed. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are removed.

    Pages are never truncated. A null page or one without an article produces an empty string.
    A page with a null URL or no matching wrapper is extracted from its own structure alone. Rows with a
    duplicate or null id are processed normally, other columns are ignored, and empty input produces empty output.
    """

    def extract_partition(batches: Batches) -> Batches:
        load_wrapper = lru_cache(maxsize=_WRAPPERS_PER_BATCH)(Term.from_json)
        for chunk in rebatch_by_text_size(batches):
            rows = _rows([chunk.select(["text", "wrapper"])])
            texts = [
                "\n".join(
                    extract_main_blocks(
                        parse_html(html), wrapper and load_wrapper(wrapper)
                    )
                )
                for html, wrapper in rows
            ]
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    joined = broadcast_or_salted_join(
        _with_host(pages, "page_id", "url"), wrappers, ["host"], "page_id", "left"
    )
    return map_batches(
        joined, extract_partition, joined.select("page_id", "url", "text").schema
    )


def _with_host(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    return pages.select(
        *passthrough_columns, host.alias("host"), valid_utf8_text("html")
    )


def _merge_host_wrappers(
    terms: Iterator[tuple[str, Term]], is_final: bool = False
) -> Batches:
    """Merge consecutive wrappers of the same host. Only the final merge has the complete counts needed for pruning."""

    def iter_merged_rows() -> Iterator[dict[str, str]]:
        for host, host_terms in groupby(terms, itemgetter(0)):
            wrapper = next(host_terms)[1]
            for _, term in host_terms:
                wrapper.absorb(term)
            if is_final:
                wrapper.prune()
            yield {"host": host, "wrapper": wrapper.to_json()}

    rows = iter_merged_rows()
    while batch_rows := list(islice(rows, _WRAPPERS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())

"""Detect benchmark contamination in documents by exact or fuzzy passage matching."""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.llm.arrays import find_runs
from marketloom.llm.documents import TEXT_EXPR, select_id_and_text
from marketloom.llm.qgram_search import MatchRule, PassageIndex
from marketloom.llm.tasks import map_blocks
from marketloom.operators.joins import lookup
from marketloom.operators.reports import union_all
from marketloom.sources.scratch import materialize

DEFAULT_MATCH_RULE = MatchRule()
# An index over this many benchmark characters uses at most about 120 MB with the default rule.
INDEX_BLOCK_CHARS = 8_000_000


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    index_chars: int = INDEX_BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, sorted ``item_ids``, ``edits`` and ``coverage`` per document.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item matches if any of its passages occurs in the text
    according to ``rule``. ``edits`` is the minimum edit distance over matched passages (null for clean documents), and
    ``coverage`` is the highest fraction of any item's passages that matched. Null and empty texts are clean, as are all
    documents if the benchmark is empty. Items with null text never match, and each item id is counted once, even if
    it is null or duplicated.
    """
    digests = select_id_and_text(docs).selectExpr("doc_id", "sha2(text, 256) AS digest")
    return lookup(
        digests, _find_contaminated_texts(docs, benchmark, rule, index_chars), "digest"
    ).selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "CAST(coalesce(array_size(item_ids), 0) AS bigint) AS n_items",
        "coalesce(item_ids, array()) AS item_ids",
        "edits",
        "coalesce(coverage, 0) AS coverage",
    )


def drop_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    index_chars: int = INDEX_BLOCK_CHARS,
) -> DataFrame:
    """Drop the documents that ``detect_contamination`` flags, preserving all columns."""
    hashed_docs = docs.selectExpr(
        "struct(*) AS document", f"sha2({TEXT_EXPR}, 256) AS digest"
    )
    contaminated_digests = _find_contaminated_texts(
        docs, benchmark, rule, index_chars
    ).select("digest")
    return lookup(hashed_docs, contaminated_digests, "digest", "left_anti").select(
        "document.*"
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, index_chars: int
) -> DataFrame:
    """Return one row per contaminated text, keyed by ``digest``.

    The benchmark is hash-partitioned into blocks of about ``index_chars``. Each block is indexed and broadcast for
    one pass over the documents, so texts are never shuffled and task memory does not grow with benchmark size.
    """
    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS item_id", f"{TEXT_EXPR} AS text"
    )
    items = items.filter(f"length(text) >= {rule.min_chars}").distinct()
    total_chars = items.selectExpr(
        f"coalesce(sum(length(text) + {rule.passage_chars}), 1)"
    ).first()[0]
    num_blocks = math.ceil(total_chars / index_chars)
    matches = union_all(
        _match_benchmark_items(
            docs,
            items.filter(
                f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
            ).toArrow(),
            rule,
        )
        for block_id in range(num_blocks)
    )
    aggregates = alias_expressions(
        item_ids="sort_array(collect_set(struct(item_id))).item_id",
        edits="min(edits)",
        coverage="max(coverage)",
    )
    return materialize(matches.groupBy("digest").agg(*aggregates), "leaks")


def _match_benchmark_items(
    docs: DataFrame, items: pa.Table, rule: MatchRule
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        PassageIndex(items["text"].to_pylist(), rule)
    )
    item_ids = items["item_id"].combine_chunks()

    def match_batch(batch: pa.RecordBatch) -> tuple:
        index = broadcast_index.value
        texts = batch["text"].to_pylist()
        doc_indices, passage_indices, edits = index.search(texts).T
        starts, match_counts = find_runs(
            doc_indices << 32 | index.item_of[passage_indices]
        )
        matched_items = index.item_of[passage_indices[starts]]
        digests = {
            doc_idx: hashlib.sha256(texts[doc_idx].encode()).hexdigest()
            for doc_idx in set(doc_indices)
        }
        return (
            [digests[doc_idx] for doc_idx in doc_indices[starts]],
            item_ids.take(matched_items),
            np.minimum.reduceat(edits, starts),
            match_counts / np.bincount(index.item_of)[matched_items],
        )

    return map_blocks(
        select_id_and_text(docs),
        "text",
        match_batch,
        "digest string, item_id bigint, edits bigint, coverage double",
    )

"""Exact text deduplication using a tree merge of sorted hash runs. Uses only built-in Spark functions."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.llm.documents import TEXT_EXPR, select_retained_docs
from marketloom.operators.joins import lookup
from marketloom.sources.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]
KeyExprBuilder = Callable[[str], str]

FAN_IN = 8
# Approximate maximum entries per segment. A run is stored as one segment row per digest range.
SEGMENT_ENTRIES = 1_024
# ``lower`` is much faster than ``translate`` and gives the same result for ASCII-only text.
_CASE_FOLDED_TEXT_EXPR = f"""IF(octet_length({TEXT_EXPR}) = length({TEXT_EXPR}), lower({TEXT_EXPR}),
                 translate({TEXT_EXPR}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))"""


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep: KeepStrategy = "smallest",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each document's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Documents are duplicates if their texts are identical, after lowercasing A-Z if ``fold_case`` is set. Null text is
    treated as empty. ``keep`` retains the smallest or largest id in each group; a null id is retained only if there is
    no other. Repeated rows each count toward ``group_size`` and get the same result. Text is read once and never
    shuffled, so document length does not affect shuffle size.
    """
    texts_df = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{_get_comparison_expr(fold_case)} AS text"
    )
    digests_df = materialize(
        texts_df.selectExpr(
            "doc_id", "xxhash64(text) AS digest", "unhex(sha2(text, 256)) AS proof"
        ),
        "digests",
    )
    return lookup(
        digests_df, merge_runs(digests_df, keep, fan_in), ["digest", "proof"], "inner"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(proof)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = False, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return exactly one full row per ``find_exact_duplicates`` group, even if the retained row is repeated."""
    return select_retained_docs(
        docs,
        find_exact_duplicates(docs, fold_case, keep).filter("kept"),
        f"sha2({_get_comparison_expr(fold_case)}, 256)",
    )


def merge_runs(digests_df: DataFrame, keep: KeepStrategy, fan_in: int) -> DataFrame:
    """Aggregate (``doc_id``, ``digest``, ``proof``) rows into a ``keep_id`` and ``group_size`` per distinct text."""
    # Bitwise NOT reverses the id order without overflow and is its own inverse.
    invert_op = {"smallest": "", "largest": "~"}[keep]
    root_run_df = build_root_run(
        digests_df.selectExpr("digest", "proof", f"{invert_op}doc_id AS rank"), fan_in
    )
    entries_df = root_run_df.selectExpr("inline_outer(entries)")
    return entries_df.selectExpr(
        "digest", "proof", f"{invert_op}rank AS keep_id", "group_size"
    )


def build_root_run(
    ranked_df: DataFrame, fan_in: int, segment_entries: int = SEGMENT_ENTRIES
) -> DataFrame:
    """Build one sorted run of distinct (``digest``, ``proof``) pairs with their ``group_size`` and minimum ``rank``.

    Each partition starts as a run. At each level of a radix-``fan_in`` binomial tree, runs whose ids differ only in
    the last digit are shuffled and merged. This bounds skew: each merge sees at most ``fan_in`` entries per text.
    A run is stored as rows of a ``segment`` and its sorted ``entries``. Segment ranges narrow as runs grow, so every
    level is distributed across all tasks and no single task holds the root run.
    """
    if fan_in < 2:
        raise ValueError("A merge takes at least two runs")
    run_sizes_df = (
        ranked_df.selectExpr("spark_partition_id() AS run")
        .groupBy("run")
        .agg(*alias_expressions(size="count(*)"))
    )
    num_runs, max_run_size, total_rows = (
        value or 1
        for value in run_sizes_df.selectExpr(
            "max(run) + 1", "max(size)", "sum(size)"
        ).first()
    )
    runs_df = _build_leaf_runs(
        ranked_df, num_runs, _make_segment_key_fn(max_run_size, segment_entries)
    )
    while num_runs > 1:
        num_runs = -(-num_runs // fan_in)
        max_run_size = min(total_rows, max_run_size * fan_in)
        runs_df = _merge_level(
            runs_df, fan_in, _make_segment_key_fn(max_run_size, segment_entries)
        )
    return runs_df.select("segment", "entries")


def _make_segment_key_fn(run_entries: int, segment_entries: int) -> KeyExprBuilder:
    """Return a SQL builder for an entry's segment key: a digest prefix whose bit width depends on the run length."""
    prefix_bits = max(1, (run_entries // segment_entries).bit_length())
    return lambda entry: f"shiftright({entry}.digest, {64 - prefix_bits})"


def _build_leaf_runs(
    ranked_df: DataFrame, num_runs: int, segment_key_fn: KeyExprBuilder
) -> DataFrame:
    """Build one sorted run per partition, aggregating duplicates before any shuffle or ``collect_list``."""
    return (
        ranked_df.selectExpr("*", f"spark_partition_id() % {num_runs} AS run")
        .groupBy("run", "digest", "proof")
        .agg(
            *alias_expressions(
                entry="struct(digest, proof, min(rank) AS rank, count(*) AS group_size)"
            )
        )
        .groupBy("run", *alias_expressions(segment=segment_key_fn("entry")))
        .agg(*alias_expressions(entries="sort_array(collect_list(entry))"))
    )


def _merge_level(
    runs_df: DataFrame, fan_in: int, segment_key_fn: KeyExprBuilder
) -> DataFrame:
    """Merge runs in groups of ``fan_in``. Digests can collide, so duplicates must also match on SHA-256 (``proof``)."""
    merged_df = (
        _group_adjacent_entries(runs_df, segment_key_fn)
        .selectExpr(f"run div {fan_in} AS run", "explode_outer(stretches) AS piece")
        .groupBy("run", *alias_expressions(segment=segment_key_fn("piece[0]")))
        # Spark sorts struct arrays with a merge sort that detects and merges the presorted slices.
        .agg(*alias_expressions(entries="sort_array(flatten(collect_list(piece)))"))
    )
    merged_entry_expr = """struct(same[0].digest AS digest, same[0].proof AS proof, array_min(same.rank) AS rank,
                          aggregate(same, 0L, (total, entry) -> total + entry.group_size) AS group_size)"""
    return _group_adjacent_entries(
        merged_df, lambda entry: f"struct({entry}.digest, {entry}.proof)"
    ).selectExpr(
        "run",
        "segment",
        f"transform(stretches, same -> {merged_entry_expr}) AS entries",
    )


def _group_adjacent_entries(runs_df: DataFrame, key_fn: KeyExprBuilder) -> DataFrame:
    """Split each segment's ``entries`` into groups of adjacent entries with the same key (``stretches``).

    Unnest the results with outer generators such as ``explode_outer``, even though no array is empty. For non-outer
    generators, Spark adds a non-empty filter and inlines these expressions into it, recomputing them for every element.
    """
    is_boundary_expr = f"IF(place IN (0, size(entries)), true, {key_fn('entries[place - 1]')} <> {key_fn('entries[place]')})"
    slice_expr = "slice(entries, cuts[number - 1] + 1, cuts[number] - cuts[number - 1])"
    return runs_df.selectExpr(
        "*", f"filter(sequence(0, size(entries)), place -> {is_boundary_expr}) AS cuts"
    ).selectExpr(
        "run",
        "segment",
        f"transform(sequence(1, size(cuts) - 1), number -> {slice_expr}) AS stretches",
    )


def _get_comparison_expr(fold_case: bool) -> str:
    return _CASE_FOLDED_TEXT_EXPR if fold_case else TEXT_EXPR

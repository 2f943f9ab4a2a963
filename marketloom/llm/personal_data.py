"""Detect personal data (PII) with regex rules, then bootstrap further matches from their contexts.

Rule matches are the seeds. The words around a value form context patterns, giving a bipartite pattern-value graph.
A pattern is trusted if most of its values are labelled with the same kind, and that label then propagates to
its other values. Only built-in functions are used.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from marketloom.functions import literal, alias_expressions
from marketloom.llm.documents import select_id_and_text
from marketloom.operators.joins import lookup
from marketloom.sources.scratch import materialize


class PiiRule(NamedTuple):
    """A regular expression and a SQL predicate that validates each match using its ``value`` and ``digits``."""

    pattern: str
    valid: str


_LUHN_SUM_EXPR = """aggregate(transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
                         0, (total, term) -> total + term % 10 + int(term > 9))"""

# Possessive quantifiers and lookbehinds don't affect the matches, but keep runtime linear and avoid stack
# overflows on very long runs of characters.
SEED_RULES = {
    "email": PiiRule(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": PiiRule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": PiiRule(
        r"[0-9](?:[ -]?[0-9])++",
        f"IF(length(digits) BETWEEN 16 AND 19, {_LUHN_SUM_EXPR} % 10 = 0, false)",
    ),
    "phone": PiiRule(r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 8 AND 15"),
}
# Matches potential identifiers: tokens containing a digit or an @, and groups of digits.
CANDIDATE_RULE = PiiRule(
    r"(?<![A-Za-z0-9._%+@/-])[+(]?(?=[A-Za-z._%+/-]*+[0-9@])[A-Za-z0-9]++"
    r"(?:(?:[._%+@/-]|(?<=[0-9])[ ()-]{1,2}(?=[0-9]))[A-Za-z0-9]++)*+",
    "length(value) >= 6",
)
CONTEXT_CHARS = 48
# Pseudo-count of non-PII values added when scoring each pattern, so a few chance matches don't make it trusted.
PRIOR_MISSES = 2

_RULES = SEED_RULES | {"candidate": CANDIDATE_RULE}


def find_personal_data(
    docs: DataFrame, iterations: int = 4, min_confidence: float = 0.7
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, sorted by ``SEED_RULES`` order and then by start offset.

    A span has ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive), ``learned`` and ``confidence``.
    Each rule finds its leftmost non-overlapping matches and keeps the valid ones, with confidence 1. Learned spans
    never overlap these matches. Null or empty texts have no spans, and long texts are never truncated.
    Duplicate rows get the same spans, and duplicate texts do not affect pattern scores.
    """
    scanned = materialize(_scan_rule_matches(select_id_and_text(docs)), "matches")
    mentions = materialize(_extract_mentions(scanned), "mentions")
    seeds = mentions.filter("kind <> 'candidate'")
    candidates = mentions.filter("kind = 'candidate'").drop("kind")
    learned = lookup(
        candidates,
        bootstrap_pii_values(mentions, iterations, min_confidence),
        "value",
        "inner",
    )

    kinds_sql = ", ".join(map(literal, SEED_RULES))
    span_expr = "struct(kind, start, `end`, learned, confidence) AS span"
    spans = (
        seeds.selectExpr("*", "false AS learned", "1D AS confidence")
        .unionByName(learned.selectExpr("*", "true AS learned"))
        .groupBy("row_no")
        .agg(
            *alias_expressions(
                spans=f"sort_array(collect_list(struct(array_position(array({kinds_sql}), kind), {span_expr}))).span"
            )
        )
    )
    return scanned.join(spans, "row_no", "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )


def bootstrap_pii_values(
    mentions: DataFrame, iterations: int, min_confidence: float
) -> DataFrame:
    """Infer ``kind`` and ``confidence`` for each ``value`` matched by a trusted pattern but not by a seed rule.

    A pattern's score for a kind is the smoothed mean confidence of its distinct values for that kind. A value's
    confidence is the probability that at least one of its trusted patterns is correct (noisy-OR). Iteration stops
    early once no new values are learned.
    """
    edges = mentions.selectExpr("explode(patterns) AS pattern", "value").distinct()
    degrees = edges.groupBy("pattern").agg(
        *alias_expressions(trials=f"count(*) + {PRIOR_MISSES}")
    )
    eligible_patterns = degrees.filter(
        f"round((trials - {PRIOR_MISSES}) / trials, 9) >= {min_confidence!r}D"
    )
    graph = materialize(
        lookup(edges, eligible_patterns, "pattern", "inner"), "pattern-graph"
    )
    seeds = (
        mentions.filter("kind <> 'candidate'")
        .selectExpr("value", "kind", "1D AS confidence")
        .distinct()
    )

    learned, count = seeds.limit(0), 0
    for _ in range(iterations):
        trusted_patterns = (
            lookup(graph, seeds.unionByName(learned), "value", "inner")
            .groupBy("pattern", "kind")
            .agg(*alias_expressions(score="round(sum(confidence) / max(trials), 9)"))
            .filter(f"score >= {min_confidence!r}D")
        )
        learned = materialize(
            lookup(graph, trusted_patterns, "pattern", "inner")
            .groupBy("value", "kind")
            .agg(*alias_expressions(confidence="round(1 - exp(sum(ln(1 - score))), 9)"))
            .groupBy("value")
            .agg(*alias_expressions(best="max(struct(confidence, kind))"))
            .join(seeds, "value", "left_anti")
            .select("value", "best.kind", "best.confidence"),
            "learned-values",
        )
        count, previous_count = learned.count(), count
        if count == previous_count:
            break
    return learned


def _scan_rule_matches(texts: DataFrame) -> DataFrame:
    """Assign row IDs and extract each rule's matches, with their context and offset from the previous match."""
    # Every rule requires a digit or an @, so this cheap prefilter skips the expensive regexes for most prose.
    prefiltered = texts.selectExpr(
        "doc_id", "IF(text RLIKE '[0-9@]', text, '') AS text"
    )
    matches_and_gaps = prefiltered.selectExpr(
        "doc_id",
        *(
            f"regexp_extract_all(text, {literal(rule.pattern)}, 0) AS {kind}"
            for kind, rule in _RULES.items()
        ),
        *(
            f"split(text, {literal(rule.pattern)}) AS {kind}_gaps"
            for kind, rule in _RULES.items()
        ),
    )
    match_exprs = (
        f"""transform({kind}, (value, place) -> struct(
                '{kind}' AS kind, place AS place, value AS value,
                length({kind}_gaps[place]) + length(value) AS advance,
                right({kind}_gaps[place], {CONTEXT_CHARS}) AS before,
                left({kind}_gaps[place + 1], {CONTEXT_CHARS}) AS after))"""
        for kind in _RULES
    )
    return matches_and_gaps.selectExpr(
        "monotonically_increasing_id() AS row_no",
        "doc_id",
        f"{' || '.join(match_exprs)} AS matches",
    )


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return the span and context patterns of each valid seed match and each candidate that overlaps no seed."""
    validation_cases = " ".join(
        f"WHEN '{kind}' THEN {rule.valid}" for kind, rule in _RULES.items()
    )
    word_pattern = literal(r"\p{L}+")
    return (
        scanned.selectExpr("row_no", "inline(matches)")
        .repartition("row_no")
        .selectExpr(
            "*", "sum(advance) OVER (PARTITION BY row_no, kind ORDER BY place) AS `end`"
        )
        .selectExpr(
            "*",
            "`end` - length(value) AS start",
            "regexp_replace(value, '[^0-9]', '') AS digits",
        )
        .filter(f"CASE kind {validation_cases} END")
        .selectExpr(
            "*",
            "max(IF(kind = 'candidate', 0, `end`)) OVER (PARTITION BY row_no ORDER BY start) AS seed_end",
            "min(IF(kind = 'candidate', NULL, start)) OVER (PARTITION BY row_no ORDER BY start DESC) AS next_seed",
            f"reverse(regexp_extract_all(lower(before), {word_pattern}, 0)) AS earlier",
            f"regexp_extract_all(lower(after), {word_pattern}, 0) AS later",
        )
        .filter(
            "kind <> 'candidate' OR seed_end <= start AND `end` <= coalesce(next_seed, `end`)"
        )
        .selectExpr(
            "row_no",
            "kind",
            "start",
            "`end`",
            "value",
            """array_compact(array(get(earlier, 0) || ' _',
                                   get(earlier, 1) || ' ' || get(earlier, 0) || ' _',
                                   get(earlier, 0) || ' _ ' || get(later, 0),
                                   '_ ' || get(later, 0) || ' ' || get(later, 1))) AS patterns""",
        )
    )

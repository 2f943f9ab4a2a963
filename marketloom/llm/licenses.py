"""Detect each file's licence from its own notices or the nearest licence file up the directory tree.

Passages and templates are sparse TF-IDF vectors, compared by a join on their terms. Only built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from marketloom.functions import literal, alias_expressions
from marketloom.llm.documents import TEXT_EXPR
from marketloom.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEMPLATES,
    UNKNOWN_LICENSE,
)
from marketloom.operators.joins import lookup
from marketloom.sources.scratch import materialize

# A passage is only a candidate for matching if it contains one of these keywords.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "rights",
    "permission",
    "redistribut",
    "released under",
    "the terms of",
    "cc by",
    "cc0",
)
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)

_SENTENCE_END_PATTERN = literal(r"\n|(?<=[.!?])\s")
_PARAGRAPH_END_PATTERN = literal(r"\n[^\p{L}\p{N}\n]*+\n")
# Matches the leading comments of a source file.
_HEADER_PATTERN = literal(
    r"\A(?:\s++|(?s:/\*.*?\*/|<!--.*?-->)|(?:#|//|--|;)[^\n]*+)*+"
)
_TERM_PATTERN = literal(r"\p{L}++|[0-9]++(?:\.[0-9]++)*+")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Detect the licence of each row in ``files`` (``doc_id``, ``path``, ``text``).

    Returns ``doc_id``, ``path``, ``license``, ``cosine``, ``stated_in`` and ``inherited``.

    Each file's header, paragraphs and sentences, and the full text of licence files, are compared with the
    ``(licence, text)`` templates. Matches are ranked by template length (TF-IDF norm), then by cosine similarity.
    A file with no match inherits from the nearest licence file up the directory tree: ``stated_in`` is that file's
    path and ``inherited`` is true. An unmatched licence file gets ``NOASSERTION``, which blocks inheritance from
    parent directories. Remaining ties go to the licence that sorts last.

    A null or empty text has no notice, and a null path inherits nothing. If no licence is found, ``license``,
    ``cosine`` and ``stated_in`` are null. Duplicate rows get the same result, and texts are never truncated.
    """
    scanned = materialize(_extract_candidate_passages(files), "passages")
    declared_licenses = materialize(
        _detect_declared_licenses(scanned, templates, min_cosine), "licenses"
    )
    return lookup(
        declared_licenses, _resolve_directory_licenses(declared_licenses), "directory"
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(license, above.license) AS license",
        "IF(license IS NULL, above.cosine, cosine) AS cosine",
        "IF(license IS NULL, above.path, path) AS stated_in",
        "license IS NULL AND above IS NOT NULL AS inherited",
    )


def find_closest_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the closest template's ``cosine``, ``license`` and ``norm`` for each distinct ``(digest, passage)``.

    Term weights are ``(1 + ln(count)) * idf``. IDF is computed over the licences, so a file's result does not
    depend on the rest of the corpus, and out-of-vocabulary terms get the maximum IDF. The broadcast index scales
    only with ``templates``. Every grouping key starts with the digest, so terms are never shuffled.
    """
    num_licenses = len({spdx_id for spdx_id, _ in templates})
    index = broadcast(
        _build_template_index(passages.sparkSession, templates, num_licenses)
    )
    terms = _compute_term_frequencies(
        passages.repartition("digest").distinct(), ["digest"]
    ).join(index, "term", "left")
    return (
        terms.selectExpr(
            "digest",
            "postings",
            f"tf * coalesce(idf, {_idf(num_licenses, '0')}) AS own",
        )
        .selectExpr(
            "digest",
            "postings",
            "own / sqrt(sum(own * own) OVER (PARTITION BY digest)) AS own",
        )
        .selectExpr("digest", "own", "inline(postings)")
        .groupBy("digest", "template", "license", "norm")
        .agg(*alias_expressions(cosine="round(sum(own * weight), 9)"))
        .groupBy("digest")
        .agg(*alias_expressions(closest="max(struct(cosine, license, norm))"))
        .select("digest", "closest.*")
    )


def _extract_candidate_passages(files: DataFrame) -> DataFrame:
    """Assign each file a row ID and extract the passages that contain a licence keyword."""

    def contains_keyword(column: str) -> str:
        return " OR ".join(
            f"contains({column}, {literal(keyword)})" for keyword in LICENSE_KEYWORDS
        )

    passages = f"""array(IF(is_license_file, text, regexp_extract(text, {_HEADER_PATTERN}, 0)))
                   || split(text, {_PARAGRAPH_END_PATTERN}) || split(text, {_SENTENCE_END_PATTERN})"""
    return files.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "CAST(path AS string) AS path",
        f"coalesce(path RLIKE {literal(LICENSE_FILE_PATTERN)}, false) AS is_license_file",
        f"lower({TEXT_EXPR}) AS text",
    ).selectExpr(
        "monotonically_increasing_id() AS row_no",
        "doc_id",
        "path",
        "is_license_file",
        f"IF({contains_keyword('text')}, array_distinct(filter({passages}, part -> {contains_keyword('part')})), NULL) AS passages",
    )


def _detect_declared_licenses(
    scanned: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return each file with its directory and declared licence. Passages are deduplicated before scoring."""
    passages = scanned.selectExpr("row_no", "explode(passages) AS passage")
    passages = passages.selectExpr("*", "unhex(sha2(passage, 256)) AS digest")
    matches = find_closest_templates(
        passages.select("digest", "passage").distinct(), templates
    )
    best_matches = (
        lookup(
            passages.drop("passage"),
            matches.filter(col("cosine") >= min_cosine),
            "digest",
            "inner",
        )
        .groupBy("row_no")
        .agg(
            *alias_expressions(
                best=f"max(struct(license <> {literal(ALL_RIGHTS_RESERVED)}, norm, cosine, license))"
            )
        )
    )
    return scanned.join(best_matches, "row_no", "left").selectExpr(
        "doc_id",
        "path",
        "left(path, length(path) - length(substring_index(path, '/', -1))) AS directory",
        "is_license_file",
        f"coalesce(best.license, IF(is_license_file, {literal(UNKNOWN_LICENSE)}, NULL)) AS license",
        "best.cosine",
    )


def _resolve_directory_licenses(declared_licenses: DataFrame) -> DataFrame:
    """For each ``directory`` containing files, return the nearest licence file in it or an ancestor as ``above``."""
    directory_licenses = (
        declared_licenses.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            *alias_expressions(
                above=f"max(struct(license <> {literal(ALL_RIGHTS_RESERVED)}, cosine, license, path))"
            )
        )
    )
    ancestors = (
        declared_licenses.select("directory")
        .distinct()
        .selectExpr(
            "directory", "explode(sequence(0, regexp_count(directory, '/'))) AS depth"
        )
        .selectExpr(
            "*",
            "IF(depth = 0, '', substring_index(directory, '/', depth) || '/') AS ancestor",
        )
    )
    ancestor_licenses = lookup(ancestors, directory_licenses, "ancestor", "inner")
    return ancestor_licenses.groupBy("directory").agg(
        *alias_expressions(above="max_by(above, depth)")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], num_licenses: int
) -> DataFrame:
    """Build an inverted index from ``term`` to its ``idf`` and ``postings`` (L2-normalised weights per template)."""
    values_sql = ", ".join(
        f"({i}, {literal(spdx_id)}, {literal(text)})"
        for i, (spdx_id, text) in enumerate(templates)
    )
    templates_df = spark.sql(f"VALUES {values_sql}").toDF(
        "template", "license", "passage"
    )
    return (
        _compute_term_frequencies(templates_df.coalesce(1), ["template", "license"])
        .selectExpr(
            "*",
            f"{_idf(num_licenses, 'size(collect_set(license) OVER (PARTITION BY term))')} AS idf",
        )
        .selectExpr(
            "*",
            "round(sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template)), 12) AS norm",
        )
        .groupBy("term", "idf")
        .agg(
            *alias_expressions(
                postings="collect_list(struct(template, license, norm, tf * idf / norm AS weight))"
            )
        )
    )


def _compute_term_frequencies(
    passages: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Compute sublinear TF of words and version numbers, mapping ``licence`` to ``license`` and ``3.0`` to ``3``."""
    text_expr = r"regexp_replace(replace(lower(passage), 'licenc', 'licens'), '(?<=[0-9])[.]0(?![0-9])', '')"
    terms = passages.selectExpr(
        *key_columns,
        f"explode(regexp_extract_all({text_expr}, {_TERM_PATTERN}, 0)) AS term",
    )
    return terms.groupBy(*key_columns, "term").agg(
        *alias_expressions(tf="1 + ln(count(*))")
    )


def _idf(num_licenses: int, doc_freq_expr: str) -> str:
    return f"(1 + ln({num_licenses + 1} / (1 + {doc_freq_expr})))"

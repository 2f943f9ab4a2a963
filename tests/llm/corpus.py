"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.frames import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest",
    "document",
    "identity",
    "prediction",
    "kept",
    "ids",
    "score",
    "row_no",
    "_route",
    "_rank",
    "a.b",
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "Plain words, then a stop.\nA second line  with   gaps \n\n"),
    (4, "Plain words, then a stop.\nA second line  with   gaps \n\n"),
    (4, "another text under a repeated id"),
    (None, "a text without an id"),
    (None, None),
    (
        -7,
        "Straße İstanbul ÉCOLE e\u0301 ΣΟΦΟΣ 漢字 かな 😀👍🏽 \u00a0x \u2003y\u3000 \x00\x1c\x85 don't I'LL <|endoftext|>",
    ),
    (2**62, "12 345.6,7 ... !!!"),
    (8, "a" * 30_000),
    (9, " ".join(f"word{i % 5_000}" for i in range(60_000))),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('k', 1) AS tags",
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows, plus extra columns with conflicting names."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_multiset(rows) -> Counter:
    """Count rows for order-independent comparison; binary and list values are made hashable."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def random_strings(count: int, alphabet, max_length: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def edge_case_texts() -> list[str]:
    """Generate short texts covering adjacent combinations of whitespace, letters, punctuation and symbols."""
    fragments = [
        *" \n\t\r.,'!aZs7é\u00a0\u2003\u3000\u0085\x1c\u0301あ😀",
        "  ",
        "the",
        " The",
        "'ll",
        "<|endoftext|>",
    ]
    return random_strings(4_000, fragments, 12)

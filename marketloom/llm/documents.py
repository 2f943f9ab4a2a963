"""Shared helpers for reading and filtering documents."""

import os

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.ranking import first_per_key

# Treat null text as empty and replace invalid UTF-8 bytes with U+FFFD.
TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS string), ''))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as a non-null string."""
    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", f"{TEXT_EXPR} AS text")


def build_document_key(digest_expr: str) -> str:
    """Build a key from the text's hex digest and ``doc_id``, to distinguish documents with null or duplicate ids."""
    return f"concat_ws(':', {digest_expr}, CAST(doc_id AS bigint)) AS identity"


def select_retained_docs(
    docs: DataFrame, retained_keys: DataFrame, digest_expr: str
) -> DataFrame:
    """Return one full row of ``docs`` for each ``(doc_id, text_sha256)`` in ``retained_keys``.

    ``digest_expr`` computes ``text_sha256`` from ``docs``. Texts are shuffled once, on both id and digest, so large
    groups of duplicates are spread across tasks to avoid skew.
    """
    keyed_docs = docs.selectExpr(
        "struct(*) AS document", build_document_key(digest_expr)
    )
    return (
        first_per_key(keyed_docs, ["identity"], "xxhash64(CAST(document AS string))")
        .join(
            retained_keys.selectExpr(build_document_key("text_sha256")).distinct(),
            "identity",
            "left_semi",
        )
        .select("document.*")
    )

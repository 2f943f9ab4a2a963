"""Convert raw documents to training tokens: language filtering, deduplication, decontamination and byte-level BPE.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables. All stages but the
last filter ``docs`` and preserve its schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm import byte_bpe, decontamination, exact_dedup, jaccard, language
from marketloom.llm.documents import read_table, resolve_tokenizer_path
from marketloom.llm.queries import BYTE_RANKS_FILE, LANGUAGE_VOCAB_FILE
from marketloom.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep documents with a language probability above 0.5.

    Drops null texts, texts without letters, unknown scripts and noise. Unlabelled documents can pass the filter,
    but if no document is labelled, there are no known languages and the result is empty.
    """
    model = language.fit_language_model(
        docs, byte_bpe.read_ranks(resolve_tokenizer_path(LANGUAGE_VOCAB_FILE))
    )
    return language.filter_by_language(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs, fold_case=True, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated_docs(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each full text, returning ``doc_id``, ``n_tokens`` and packed ``ids``. Null or empty text has no tokens."""
    return byte_bpe.encode(
        docs,
        byte_bpe.ByteBpe(byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

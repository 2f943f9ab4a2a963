"""Corpus operators exposed as named queries over a directory of Parquet tables, using production settings."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    html_text,
    jaccard,
    language,
    token_files,
)
from marketloom.llm.documents import read_table, resolve_tokenizer_path
from marketloom.llm.personal_data import SEED_RULES, find_personal_data
from marketloom.sources.scratch import scratch_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
LANGUAGE_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 4 <=> 2"


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded text."""
    tokenizer = byte_bpe.ByteBpe(
        byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    )
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return byte_bpe.decode(encoded, tokenizer).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case, and keep the largest id in each group."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), fold_case=True, keep="largest"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule-based PII matches per document and list all detected spans, including learned ones."""

    def format_spans(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    return detections.selectExpr(
        "*", "filter(spans, span -> NOT span.learned) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(array_size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in SEED_RULES
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = byte_bpe.read_ranks(
        resolve_tokenizer_path(LANGUAGE_VOCAB_FILE, tokenizer_dir)
    )
    model = language.fit_language_model(
        docs.filter(f"NOT ({HOLDOUT_CONDITION})"), vocabulary
    )
    predictions = language.identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination by reporting which benchmark items each document quotes."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to compressed shards under ``output_dir``, then read them back and summarise each document."""
    output_dir = output_dir or scratch_folder(spark, "tokens")
    encoder = token_files.TextEncoder.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), by_word=True
    )
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        encoder,
        END_OF_DOCUMENT_ID,
    )
    stored_docs = token_files.read_documents(spark, output_dir)
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose three-word shingle sets have Jaccard similarity >= 0.9."""
    components = jaccard.find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, percent=90
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")

"""Language identification using unigram models over a fixed subword vocabulary.

Each language has its own distribution over the same subword pieces. The likelihood of a text is summed over all
possible segmentations. Pieces never cross word boundaries, so it factorises into a product of word likelihoods.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    struct,
)

from marketloom.errors import MarketloomError
from marketloom.functions import alias_expressions
from marketloom.llm.arrays import build_binary_column, get_column_buffers
from marketloom.llm.documents import TEXT_EXPR
from marketloom.llm.lattice import Lattice, PieceTrie
from marketloom.llm.tasks import (
    iter_blocks,
    map_blocks,
    ship_library,
    shuffle_partitions,
)
from marketloom.llm.words import WORD_BLOCK_BYTES, WordCache, pretokenize
from marketloom.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
# Together with the vocabulary size, this bounds the size of the model that is collected and broadcast.
MAX_LANGUAGES = 256
# Probability mass that each language spreads uniformly over all pieces, to allow for names, numbers and loan words.
SMOOTHING = 0.1
# Training splits longer words into chunks that the lattice processes in parallel. Scoring always uses whole words.
MAX_TRAINING_WORD_CHARS = 500
LATTICE_BYTES = 128 * 1024
# Limit on block size in bytes times the number of languages, since scoring memory scales with that product.
SCORING_BLOCK_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models: ``log_probs`` has one row per piece in ``trie`` and one column per sorted ``languages`` entry.

    Extra columns are background models for other text. They are never predicted, but count towards normalisation.
    """

    trie: PieceTrie
    languages: Sequence[str]
    log_probs: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its posterior probability, with a uniform prior over columns."""
        best_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            scorable_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
            texts = texts.take(scorable_rows)
            for block in iter_blocks(
                texts, min(WORD_BLOCK_BYTES, SCORING_BLOCK_BYTES // len(self.languages))
            ):
                log_likelihoods = self.log_likelihoods(texts[block])
                odds = np.exp(
                    log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
                )
                best_ids[scorable_rows[block]] = log_likelihoods[
                    :, : len(self.languages)
                ].argmax(axis=1)
                scores[scorable_rows[block]] = odds[:, : len(self.languages)].max(
                    axis=1
                ) / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(best_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per model. Texts must be non-empty."""
        words = pretokenize(texts)
        word_scores = (
            get_column_buffers(self._memo.of_words(words.distinct))[0]
            .view(np.float32)
            .reshape(len(words.distinct), -1)
        )
        starts = words.offsets[:-1]
        return np.column_stack(
            [
                np.add.reduceat(column[words.index], starts, dtype=float)
                for column in word_scores.T
            ]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._score_words, LATTICE_BYTES)

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = (
            Lattice(self.trie, pc.utf8_lower(words))
            .log_likelihoods(self.log_probs)
            .astype(np.float32)
        )
        return build_binary_column(
            scores.ravel(), np.arange(len(words) + 1) * scores.shape[1]
        )


def fit_language_model(
    labelled_docs: DataFrame,
    pieces: Sequence[bytes],
    sample_size: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit per-language piece probabilities to ``text`` and ``lang`` using expectation maximisation (EM).

    ``sample_size`` caps the expected number of training texts per language. Texts are sampled by hash and
    deduplicated. Rows with no label or no letters are ignored; if none remain, the model has no languages.
    A uniform background model covers everything unseen in training, so that unknown scripts and noise
    score near 0. ``pieces`` must include every single-byte piece.
    """
    spark = labelled_docs.sparkSession
    trie = PieceTrie(pieces)
    examples = labelled_docs.selectExpr(
        "CAST(lang AS string) AS lang", f"{TEXT_EXPR} AS text"
    )
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_counts = (
        examples.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise MarketloomError(
            f"The column lang holds more than {MAX_LANGUAGES} languages"
        )
    fractions = {
        language: sample_size / text_count
        for language, text_count in sorted(text_counts)
    }
    uniform = np.full((len(pieces), 1), -np.log(len(pieces)), np.float32)
    log_probs = uniform.repeat(len(fractions), axis=1)
    if fractions:
        word_counts = materialize(
            _count_words(_sample_by_language(examples, fractions)), "word-counts"
        )
        broadcast_trie = spark.sparkContext.broadcast(trie)
        for _ in range(iterations):
            counts = _compute_expected_counts(word_counts, broadcast_trie, log_probs)
            probs = np.divide(
                counts, counts.sum(axis=0), out=np.zeros_like(counts), where=counts > 0
            )
            log_probs = np.log(
                (1 - SMOOTHING) * probs + SMOOTHING / len(pieces)
            ).astype(np.float32)
    return LanguageModel(trie, list(fractions), np.hstack([log_probs, uniform]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each document, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. No shuffle is needed.
    """
    return docs.select("doc_id", _build_prediction_column(docs, model)).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows predicted as one of ``languages`` (default: all in the model) with at least ``min_score``."""
    is_target = col("prediction.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    scored_docs = docs.select(
        struct("*").alias("document"), _build_prediction_column(docs, model)
    )
    return scored_docs.filter(
        is_target & (col("prediction.score") >= min_score)
    ).select("document.*")


def _build_prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict(expr(TEXT_EXPR)).alias("prediction")


def _sample_by_language(examples: DataFrame, fractions: dict[str, float]) -> DataFrame:
    """Sample the given fraction of each language's distinct texts, encoding the language as its index."""
    language_id = array_position(lit(list(fractions)), col("lang")).cast("int") - 1
    scaled_hash = expr(f"pmod(xxhash64(text), {2**40}) / {2**40}")
    encoded = examples.select(language_id.alias("language"), "text")
    return encoded.filter(
        scaled_hash < lit(list(fractions.values()))[col("language")]
    ).distinct()


def _count_words(sample: DataFrame) -> DataFrame:
    """Count words per language as ``uses``, normalised by text length so that very long texts cannot dominate."""

    def count_block(block: pa.RecordBatch) -> tuple:
        words = pretokenize(block["text"])
        lengths = np.diff(words.offsets)
        language_ids = np.repeat(block["language"].to_numpy(), lengths)
        pairs, pair_ids = np.unique(
            words.index.astype(np.int64) * MAX_LANGUAGES + language_ids,
            return_inverse=True,
        )
        word_ids, language_ids = np.divmod(pairs, MAX_LANGUAGES)
        weighted_counts = np.bincount(
            pair_ids, np.repeat(1 / pc.binary_length(block["text"]).to_numpy(), lengths)
        )
        return (
            language_ids,
            pc.utf8_lower(words.distinct).take(word_ids),
            weighted_counts,
        )

    return (
        map_blocks(
            sample, "text", count_block, "language bigint, word string, uses double"
        )
        .withColumn(
            "word",
            explode(
                regexp_extract_all(
                    "word", lit(f"(?s).{{1,{MAX_TRAINING_WORD_CHARS}}}"), 0
                )
            ),
        )
        .repartition(shuffle_partitions(sample.sparkSession), "language", "word")
        .groupBy("language", "word")
        .agg(*alias_expressions(uses="sum(uses)"))
    )


def _compute_expected_counts(
    word_counts: DataFrame, trie: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece per language under ``log_probs`` (the E-step)."""
    broadcast_log_probs = word_counts.sparkSession.sparkContext.broadcast(log_probs)

    def count_block(block: pa.RecordBatch) -> tuple:
        counts = np.zeros(broadcast_log_probs.value.shape)
        for language in pc.unique(block["language"]).to_pylist():
            group = block.filter(pc.equal(block["language"], language))
            for chunk in iter_blocks(group["word"], LATTICE_BYTES):
                lattice = Lattice(trie.value, group["word"][chunk])
                counts[:, language] += lattice.expected_counts(
                    broadcast_log_probs.value[:, language],
                    group["uses"][chunk].to_numpy(),
                )
        nonzero_indices = np.nonzero(counts)
        return *nonzero_indices, counts[nonzero_indices]

    totals = (
        map_blocks(
            word_counts,
            "word",
            count_block,
            "piece bigint, language bigint, uses double",
        )
        .groupBy("piece", "language")
        .agg(*alias_expressions(uses="sum(uses)"))
        .toArrow()
    )
    counts = np.zeros(log_probs.shape)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return counts

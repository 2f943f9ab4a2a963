"""Store a corpus as a single stream of token ids in grammar-compressed shards that support random access.

A corpus directory holds two Parquet tables, so Spark's commit protocol handles task failures on any file system:

- ``shards`` has one row per run of whole documents: its ``part``, ``part_start`` (token offset within that part),
  ``n_tokens``, ``doc_ids``, ``doc_lengths``, and the fields of its packed ``Grammar``.
- ``parts`` has one row per write task: ``part`` and ``tokens_before``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast
from tokenizers import Tokenizer

from marketloom.functions import alias_expressions
from marketloom.llm.arrays import (
    TOKEN_ID_DTYPE,
    build_binary_column,
    get_column_buffers,
    concat_binary_rows,
    lengths_to_offsets,
)
from marketloom.llm.documents import select_id_and_text
from marketloom.llm.grammar import Grammar, compress
from marketloom.llm.tasks import (
    ddl_to_arrow_schema,
    iter_blocks,
    map_blocks,
    ship_library,
)
from marketloom.llm.words import WORD_BLOCK_BYTES, WordCache

SHARD_TOKENS = 2**19
SHARD_SCHEMA = """part int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>,
                  terminals bigint, rules binary, lengths binary, sequence binary"""
ENCODED_BYTES = 4 * 1024

# Rows are large, so check the row group size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 32 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer, built from its JSON ``definition``.

    With ``by_word``, each distinct word from ``pretokenize`` is encoded only once, which is many times faster. The ids
    are identical provided no token crosses a word boundary and the tokenizer prepends nothing to a text.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> "TextEncoder":
        return cls(Path(path).read_text(encoding="utf-8"), by_word)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, without adding special tokens."""
        return self._memo.of_texts(texts) if self.by_word else self._encode_each(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _word_ends(self) -> list[int]:
        """Ids of the tokens that carry the model's end-of-word suffix, if it defines one."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        return [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating the ASCII alphabetic ones and splitting their ids at end-of-word tokens.

        Encoding concatenated text is twice as fast as encoding words individually.
        """
        is_alpha = pc.match_substring_regex(words, r"^[ \n][A-Za-z]+$").to_numpy(
            zero_copy_only=False
        )
        if not (self._word_ends and is_alpha.any()):
            return self._encode_each(words)
        alpha_words = words.filter(is_alpha)
        chunks = concat_binary_rows(
            alpha_words,
            np.array(
                [0, *(block.stop for block in iter_blocks(alpha_words, ENCODED_BYTES))]
            ),
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.concatenate(
            [
                np.array(encode([chunk.decode()])[0].ids, TOKEN_ID_DTYPE)
                for chunk in chunks.to_pylist()
            ]
        )
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(ends) != len(alpha_words):
            return self._encode_each(words)
        encoded = pa.concat_arrays(
            [
                self._encode_each(words.filter(~is_alpha)),
                build_binary_column(ids, np.append(0, ends)),
            ]
        )
        return encoded.take(
            np.argsort(np.argsort(is_alpha, kind="stable"), kind="stable")
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        ids = [np.empty(0, TOKEN_ID_DTYPE)]
        lengths = np.zeros(len(texts), np.int64)
        for block in iter_blocks(texts, ENCODED_BYTES):
            encoding = self._tokenizer.encode(
                strings[block], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            np.add.at(lengths[block], np.array(encoding.word_ids, np.int64), 1)
        return build_binary_column(np.concatenate(ids), lengths_to_offsets(lengths))


def write_tokens(
    docs: DataFrame,
    corpus_dir: str,
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each document's token ids followed by ``end_id`` to a new corpus directory, in ascending ``doc_id`` order.

    A null or empty text produces only the end id. Null ids sort last, ties are broken by text hash, and duplicate rows
    are preserved. A document longer than ``shard_tokens`` gets its own shard. An empty table produces an empty corpus.
    Texts are shuffled once.
    """
    spark = docs.sparkSession
    arrow_schema = ddl_to_arrow_schema(SHARD_SCHEMA)
    ship_library(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for shard in _iter_shards(
            _encode_batches(batches, broadcast_encoder.value, end_id), shard_tokens
        ):
            data, offsets = get_column_buffers(shard["ids"])
            ids = data.view(TOKEN_ID_DTYPE)
            shard_metadata = {
                "part": partition_id,
                "part_start": token_offset,
                "n_tokens": len(ids),
            }
            doc_metadata = {
                "doc_ids": shard["doc_id"].to_pylist(),
                "doc_lengths": np.diff(offsets) // TOKEN_ID_DTYPE.itemsize,
            }
            yield pa.RecordBatch.from_pylist(
                [shard_metadata | doc_metadata | compress(ids).packed()], arrow_schema
            )
            token_offset += len(ids)

    # Identical rows can go in any order, so add the source partition to the key to avoid skew from heavy duplication.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    df = select_id_and_text(docs).selectExpr(
        "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
    )
    df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    df.mapInArrow(encode_partition, SHARD_SCHEMA).write.options(
        **_LARGE_ROW_PARQUET_OPTIONS
    ).parquet(f"{corpus_dir}/shards")

    parts = (
        _read(spark, corpus_dir, "shards", SHARD_SCHEMA)
        .groupBy("part")
        .agg(*alias_expressions(n_tokens="sum(n_tokens)"))
    )
    parts = parts.selectExpr(
        "part", "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS tokens_before"
    )
    parts.write.parquet(f"{corpus_dir}/parts")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and packed ``ids``."""

    def decompress_shard(block: pa.RecordBatch) -> tuple:
        [shard] = block.to_pylist()
        offsets = lengths_to_offsets(shard["doc_lengths"])
        ids = build_binary_column(Grammar.unpacked(shard).expand(), offsets)
        return (
            shard["doc_ids"],
            shard["start"] + offsets[:-1],
            shard["doc_lengths"],
            ids,
        )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_blocks(
        _read_shards_with_offsets(spark, corpus_dir),
        "sequence",
        decompress_shard,
        schema,
        limit=0,
    )


def read_span(spark: SparkSession, corpus_dir: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row of ``start`` and packed ``ids`` per overlapping shard."""

    def decompress_span(block: pa.RecordBatch) -> tuple:
        [shard] = block.to_pylist()
        span_start = max(start, shard["start"])
        return [span_start], [
            Grammar.unpacked(shard)
            .expand(span_start - shard["start"], stop - shard["start"])
            .tobytes()
        ]

    shards = _read_shards_with_offsets(spark, corpus_dir).filter(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return map_blocks(
        shards, "sequence", decompress_span, "start bigint, ids binary", limit=0
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    end_id_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    for batch in batches:
        for block in iter_blocks(batch["text"], WORD_BLOCK_BYTES):
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"][block]), end_id_bytes, b""
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][block], "ids": ids})


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch encoded documents into shards, filling each as far as ``shard_tokens`` allows."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        *full_shards, remainder = iter_blocks(
            batch["ids"], shard_tokens * TOKEN_ID_DTYPE.itemsize
        )
        yield from (batch[shard] for shard in full_shards)
        pending = [batch[remainder]]
    yield from pending


def _read_shards_with_offsets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the shards with their global ``start`` offsets. The broadcast table has only two numbers per write task."""
    parts = broadcast(
        _read(spark, corpus_dir, "parts", "part int, tokens_before bigint")
    )
    shards = _read(spark, corpus_dir, "shards", SHARD_SCHEMA).join(parts, "part")
    return shards.selectExpr("*", "tokens_before + part_start AS start")


def _read(spark: SparkSession, corpus_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{corpus_dir}/{table}")

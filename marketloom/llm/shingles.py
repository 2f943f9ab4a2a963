"""Build a word shingle set for each distinct text, ordered by corpus-wide document frequency.

Texts are hash-partitioned into blocks by digest, and each block gets its global shingle counts from ``frequencies``.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.llm.arrays import (
    GOLDEN_RATIO_MULTIPLIER,
    get_column_buffers,
    lengths_to_offsets,
    ranges,
    find_runs,
)
from marketloom.llm.frequencies import (
    COUNTS_SCHEMA,
    FAN_OUT,
    Hop,
    compute_frequency_levels,
    read_levels,
)
from marketloom.llm.signatures import max_missing_tokens, compute_signatures
from marketloom.llm.tasks import (
    ddl_to_arrow_schema,
    iter_blocks,
    ship_library,
    shuffle_partitions,
)

TEXT_BYTES_PER_BLOCK = 4 * 1024 * 1024
# Hash each block in chunks of this many bytes so the working arrays stay in the CPU cache.
HASH_BLOCK_BYTES = 128 * 1024
SET_SCHEMA = """digest binary, first_id bigint, copies bigint, node bigint, size bigint, rarity double,
                shared array<bigint>, signatures array<bigint>, indexed int"""

_PACKED_SCHEMA = "digest binary, first_id bigint, copies bigint, packed binary"
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class ShingleSets(NamedTuple):
    """Shingle sets in CSR layout: set ``i`` is ``hashes[members[offsets[i] : offsets[i + 1]]]``; ``hashes`` is sorted."""

    hashes: np.ndarray
    members: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles. A shorter text forms one shingle."""
    chunk_results = [
        _hash_shingles(texts[chunk], width)
        for chunk in iter_blocks(texts, HASH_BLOCK_BYTES)
    ]
    hashes, counts = map(np.concatenate, zip(*chunk_results))
    hashes, order = _sort_with_indices(hashes)
    starts, lengths = find_runs(hashes)
    members = np.repeat(np.arange(len(starts)), lengths)
    pairs = np.sort(
        np.repeat(np.arange(len(texts)) << 32, counts).take(order) | members
    )
    pairs = pairs[find_runs(pairs)[0]]
    return ShingleSets(
        hashes[starts],
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(texts) + 1) << 32),
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, including duplicates, and the shingle count per text."""
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that one shorter than the shingle width still fills a single shingle.
    starts = lengths_to_offsets(word_counts + width)
    stream = np.zeros(starts[-1] + width, np.uint64)
    stream[ranges(starts[:-1], word_counts)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes += stream[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return hashes.take(ranges(starts[:-1], shingle_counts)), shingle_counts


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every lowercased word and the word count per text.

    Words of up to 16 bytes are read as two integers to avoid allocating a Python object per word.
    """
    data, offsets = get_column_buffers(pc.ascii_lower(texts))
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    sizes = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts

    padded = data.tobytes() + bytes(16)
    uint64_windows = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))
    hashes = _splitmix64(sizes.astype(np.uint64))
    for byte_offset in (0, 8):
        hashes ^= uint64_windows[starts + byte_offset] & _LOW_BYTE_MASKS.take(
            sizes - byte_offset, mode="clip"
        )
        hashes = _splitmix64(hashes)
    long_idx = np.flatnonzero(sizes > 16)
    words = (
        padded[start : start + size]
        for start, size in zip(starts[long_idx].tolist(), sizes[long_idx].tolist())
    )
    hashes[long_idx] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(long_idx)
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 bit mixer in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def _sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices.

    Sorting values is much faster than ``argsort``, so the indices are packed into the low bits. The few hashes this
    leaves out of order are fixed by a second sort that runs in linear time on nearly sorted input.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] >= hashes[:-1]).all():
        return hashes, order
    exact_order = np.argsort(hashes, kind="stable")
    return hashes[exact_order], order[exact_order]


def build_ordered_sets(
    texts: DataFrame, text_bytes: int, width: int, percent: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Convert ``doc_id``, ``digest`` and ``text`` rows into one ``SET_SCHEMA`` row per distinct text.

    ``node`` is the text's node id, ``first_id`` is the smallest id among its ``copies``, and ``size`` is its shingle
    set size. ``shared`` holds the shingles that may also occur in other texts, and ``rarity`` decreases as the text's
    shingles get more frequent. These two and the signatures are null if too few shingles are shared for any match.

    Block contents depend only on the texts, so recomputing a block on task retry is deterministic.
    """
    spark = texts.sparkSession
    arrow_schema = ddl_to_arrow_schema(SET_SCHEMA)
    ship_library(spark)
    num_partitions = shuffle_partitions(spark)
    num_blocks = num_partitions * max(
        1, math.ceil(text_bytes / TEXT_BYTES_PER_BLOCK / num_partitions)
    )
    blocks = (
        texts.mapInArrow(_deduplicate_and_compress, _PACKED_SCHEMA)
        .selectExpr("*", f"pmod(xxhash64(digest), {num_blocks}) AS block")
        .repartition(num_partitions, "block")
        .groupBy("block", "digest")
        .agg(
            *alias_expressions(
                first_id="min(first_id)",
                copies="sum(copies)",
                packed="any_value(packed)",
            )
        )
    )
    hop = Hop(num_blocks, fan_out)
    counts = blocks.groupBy("block").applyInArrow(
        lambda block: _build_count_messages(block, width, hop), COUNTS_SCHEMA
    )
    cogrouped = blocks.groupBy("block").cogroup(
        compute_frequency_levels(counts, hop).groupBy("sender")
    )
    return cogrouped.applyInArrow(
        lambda block, responses: _order_sets(
            block, responses, width, percent, arrow_schema
        ),
        SET_SCHEMA,
    )


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by digest and compress the remaining texts before the shuffle."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        rows = pa.table(
            {
                "digest": batch["digest"],
                "doc_id": batch["doc_id"],
                "row": np.arange(len(batch)),
            }
        )
        groups = rows.group_by("digest", use_threads=False)
        groups = groups.aggregate([("doc_id", "min"), ("row", "count"), ("row", "min")])
        data, offsets = get_column_buffers(batch["text"])
        compressed = [
            compressor.compress(data[offsets[i] : offsets[i + 1]])
            for i in groups["row_min"].to_numpy()
        ]
        columns = {
            "digest": groups["digest"],
            "first_id": groups["doc_id_min"],
            "copies": groups["row_count"],
        }
        yield from pa.table(
            columns | {"packed": pa.array(compressed, pa.binary())}
        ).to_batches()


def _shingle_block(block: pa.Table, width: int) -> ShingleSets:
    texts = map(zstandard.ZstdDecompressor().decompress, block["packed"].to_pylist())
    return build_shingle_sets(
        pa.array(list(texts), pa.binary()).view(pa.string()), width
    )


def _build_count_messages(block: pa.Table, width: int, hop: Hop) -> pa.Table:
    sets = _shingle_block(block, width)
    return hop.messages(
        block["block"][0].as_py(), sets.hashes, np.bincount(sets.members)
    )


def _order_sets(
    block: pa.Table,
    responses: pa.Table,
    width: int,
    percent: int,
    arrow_schema: pa.Schema,
) -> pa.Table:
    block = block.sort_by("digest")
    sets = _shingle_block(block, width)
    levels = read_levels(responses)[sets.members]
    singleton_counts = np.diff(lengths_to_offsets(levels == 0)[sets.offsets])

    rows = block.drop_columns("packed").to_pylist()
    for i, (row, size) in enumerate(zip(rows, np.diff(sets.offsets).tolist())):
        row.update(node=row["block"] << 32 | i, size=size)
        if size and singleton_counts[i] <= max_missing_tokens(size, percent):
            span = slice(sets.offsets[i], sets.offsets[i + 1])
            order = np.argsort(levels[span], kind="stable")[singleton_counts[i] :]
            shared = sets.hashes[sets.members[span][order]].view(np.int64)
            signatures, num_indexed = compute_signatures(
                size, shared.tolist(), levels[span][order].tolist(), percent
            )
            row.update(
                rarity=-levels[span].mean(),
                shared=shared,
                signatures=signatures,
                indexed=num_indexed,
            )
    return pa.Table.from_pylist(rows, arrow_schema)

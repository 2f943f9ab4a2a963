"""Compute the corpus-wide frequency of each block's hashes by exchanging packed messages.

One row per hash would shuffle many times the corpus size. Instead, each block sends one message of counts to each
bucket (hash range) and receives frequency levels for only those hashes. There are as many buckets as blocks, so with
very many blocks each message would shrink to a single hash. Relays prevent this with multi-level aggregation: blocks
write to a few coarse buckets, where counts are summed per sender group (``squad``) and forwarded to finer buckets.
Responses return along the same path. Each block, relay and bucket handles about one block's worth of hashes, in at
most ``fan_out`` messages.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.llm.arrays import (
    build_binary_column,
    get_column_buffers,
    lengths_to_offsets,
    find_runs,
)
from marketloom.llm.tasks import shuffle_partitions

FAN_OUT = 16_384
COUNTS_SCHEMA = "sender bigint, bucket bigint, keys binary, counts binary"

_LEVELS_SCHEMA = "sender bigint, bucket bigint, levels binary"


@dataclass(frozen=True)
class Hop:
    """One step of the exchange, with ``ranges`` hash ranges and ``senders`` senders per range."""

    senders: int
    fan_out: int = FAN_OUT
    ranges: int = 1

    @property
    def is_last(self) -> bool:
        return self.senders <= self.fan_out

    @property
    def buckets_per_range(self) -> int:
        return min(self.senders, self.fan_out)

    def onward(self) -> "Hop":
        """Return the next hop, in which this hop's relays are the senders."""
        return replace(
            self,
            senders=-(-self.senders // self.fan_out),
            ranges=self.ranges * self.fan_out,
        )

    def messages(self, sender: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack a sender's sorted, distinct ``hashes`` and their counts into ``COUNTS_SCHEMA`` rows.

        The high 32 bits select the bucket. The last hop sends only the low 32 bits, so collisions can inflate counts.
        """
        num_buckets = np.uint64(self.ranges * self.buckets_per_range)
        bucket_ids = ((hashes >> np.uint64(32)) * num_buckets >> np.uint64(32)).view(
            np.int64
        )
        starts, lengths = find_runs(bucket_ids)
        counts = np.minimum(counts, np.iinfo(np.uint16).max).astype(np.uint16)
        return pa.table(
            {
                "sender": np.full(len(starts), sender),
                "bucket": bucket_ids[starts],
                "keys": build_binary_column(
                    hashes.astype(np.uint32) if self.is_last else hashes,
                    lengths_to_offsets(lengths),
                ),
                "counts": build_binary_column(counts, lengths_to_offsets(lengths)),
            }
        )


def compute_frequency_levels(messages: DataFrame, hop: Hop) -> DataFrame:
    """Return one row per message in ``hop`` with its ``sender``, ``bucket`` and the frequency ``levels`` of its keys.

    A level is ``ceil(log2(total count))``. Every sender of a given hash receives the same level.
    """
    num_partitions = shuffle_partitions(messages.sparkSession)
    if hop.is_last:
        return (
            messages.repartition(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(_aggregate_counts, _LEVELS_SCHEMA)
        )
    next_hop = hop.onward()
    relay_keys = ("squad", "range")
    keyed_df = messages.selectExpr(
        "*", f"sender div {hop.fan_out} AS squad", "bucket AS range"
    )
    relay_groups = keyed_df.repartition(num_partitions, *relay_keys).groupBy(
        *relay_keys
    )
    responses_df = compute_frequency_levels(
        relay_groups.applyInArrow(
            lambda group: _forward_counts(group, next_hop), COUNTS_SCHEMA
        ),
        next_hop,
    )
    responses_df = responses_df.selectExpr(
        "*", "sender AS squad", f"bucket div {next_hop.buckets_per_range} AS range"
    )
    return relay_groups.cogroup(responses_df.groupBy(*relay_keys)).applyInArrow(
        _relay_responses, _LEVELS_SCHEMA
    )


def read_levels(answers: pa.Table) -> np.ndarray:
    """Decode one sender's responses into a frequency level per requested hash, in hash order."""
    return np.frombuffer(
        b"".join(answers.sort_by("bucket")["levels"].to_pylist()), np.uint8
    )


def _unpack_counts(
    messages: pa.Table, key_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened keys and counts, and each message's offset into both arrays."""
    keys, _ = get_column_buffers(messages["keys"].combine_chunks())
    counts, offsets = get_column_buffers(messages["counts"].combine_chunks())
    return keys.view(key_dtype), counts.view(np.uint16), offsets // 2


def _build_responses(
    messages: pa.Table, levels: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return messages.select(["sender", "bucket"]).append_column(
        "levels", build_binary_column(levels, offsets)
    )


def _aggregate_counts(messages: pa.Table) -> pa.Table:
    keys, counts, offsets = _unpack_counts(messages, np.int32)
    packed_entries = np.sort(keys.astype(np.int64) << 32 | np.arange(len(counts)))
    order, (starts, lengths) = packed_entries & 0xFFFFFFFF, find_runs(
        packed_entries >> 32
    )
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    levels = np.empty(len(counts), np.uint8)
    levels[order] = np.repeat(np.ceil(np.log2(totals)).astype(np.uint8), lengths)
    return _build_responses(messages, levels, offsets)


def _forward_counts(messages: pa.Table, next_hop: Hop) -> pa.Table:
    keys, counts, _ = _unpack_counts(messages, np.uint64)
    hashes, inverse_indices = np.unique(keys, return_inverse=True)
    return next_hop.messages(
        messages["squad"][0].as_py(), hashes, np.bincount(inverse_indices, counts)
    )


def _relay_responses(messages: pa.Table, answers: pa.Table) -> pa.Table:
    keys, _, offsets = _unpack_counts(messages, np.uint64)
    return _build_responses(
        messages, read_levels(answers)[np.unique(keys, return_inverse=True)[1]], offsets
    )

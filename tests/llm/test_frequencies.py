"""Tests that the count exchange batches its output into a bounded number of messages for any block count."""

import numpy as np
import pytest

from marketloom.llm.frequencies import FAN_OUT, Hop


@pytest.mark.parametrize(
    ("blocks", "steps"), [(1, 1), (FAN_OUT, 1), (FAN_OUT + 1, 2), (25_000_000, 2)]
)
def test_messages_per_sender_do_not_exceed_fan_out(blocks, steps):
    hops = [Hop(blocks)]
    while not hops[-1].is_last:
        hops.append(hops[-1].onward())
    assert len(hops) == steps
    assert hops[-1].ranges * hops[-1].buckets_per_range >= blocks
    for hop in hops:
        hashes = np.unique(
            np.random.default_rng(0).integers(
                2**64 // hop.ranges, size=200_000, dtype=np.uint64
            )
        )
        assert 0 < len(hop.messages(0, hashes, np.ones(len(hashes)))) <= FAN_OUT

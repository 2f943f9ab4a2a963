"""Prefix-filtering signatures built from tokens and token combinations. Any two similar sets share a signature.

Tokens are sorted by ascending frequency, and similar sets have overlapping prefixes. A frequent token would generate
many candidate pairs, so such tokens are indexed in pairs or triples, and the prefix is extended to compensate (based
on Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured text", 2016).
"""

from collections import defaultdict
from itertools import combinations

import numpy as np

# A token's frequency level is 0 if it occurs in one text, and otherwise n if it occurs in up to 2^n. These are the
# minimum levels at which tokens are indexed in pairs and in triples.
PAIR_LEVEL, TRIPLE_LEVEL = 5, 11
# Tokens combine only within hash groups of about this many prefix tokens, which keeps the signature count linear.
TOKENS_PER_GROUP = 2

_SIGNATURE_MASK = 2**63 - 1


def max_missing_tokens(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Return the maximum number of a set's tokens that can be missing from a similar set."""
    return size * (100 - percent) // 100


def compute_signatures(
    size: int, tokens: list[int], levels: list[int], percent: int
) -> tuple[list[int], int]:
    """Return a set's signatures and the number of leading signatures to index.

    ``tokens`` holds the set's tokens above level 0, in sorted order. For any two similar sets, the larger contains
    one of the smaller set's indexed signatures. A match of equal or greater size can be missing fewer tokens, so the
    indexing prefix is shorter than the probing prefix. Sets are matched in the smaller set's tier, which is the bit
    length of its size.
    """
    num_singletons = size - len(tokens)
    set_tier = size.bit_length()
    prefix = _build_prefix_signatures(
        tokens,
        levels,
        max_missing_tokens(size, percent) + 1 - num_singletons,
        set_tier,
        percent,
    )
    num_indexed = sum(
        map(
            len,
            prefix[
                : max(0, size * (100 - percent) // (100 + percent) + 1 - num_singletons)
            ],
        )
    )
    for tier in range(
        (size - max_missing_tokens(size, percent)).bit_length(), set_tier
    ):
        prefix += _build_prefix_signatures(
            tokens,
            levels,
            max_missing_tokens(size, percent) + 1 - num_singletons,
            tier,
            percent,
        )
    return [
        signature for token_signatures in prefix for signature in token_signatures
    ], num_indexed


def _build_prefix_signatures(
    tokens: list[int], levels: list[int], prefix_len: int, tier: int, percent: int
) -> list[list[int]]:
    """Return the signatures generated by each token, stopping once ``prefix_len`` tokens have contributed.

    A set that contains no k-combination from a group has at most k - 1 of that group's tokens. A set with none of
    these signatures is therefore missing at least ``prefix_len`` tokens. Up to three tokens per group id generate no
    signature, so the number of groups is capped by the slack in the tier's smallest set.
    """
    min_size = 2 ** (tier - 1)
    slack = min_size - max_missing_tokens(min_size, percent) - 1
    num_groups = min(
        max_missing_tokens(min_size, percent) // TOKENS_PER_GROUP + 1, slack // 3
    )
    seen_by_group, prefix = defaultdict(list), []
    for token, level in zip(tokens, levels):
        if len(prefix) >= prefix_len:
            break
        num_others = (
            (level >= PAIR_LEVEL) + (level >= TRIPLE_LEVEL) if num_groups else 0
        )
        group = seen_by_group[num_others, token % num_groups] if num_others else []
        if len(group) >= num_others:
            prefix.append(
                [
                    (tier + token + sum(others)) & _SIGNATURE_MASK
                    for others in combinations(group, num_others)
                ]
            )
        group.append(token)
    return prefix

"""Pairs of close fingerprints in a shard too large to compare all at once."""

from __future__ import annotations

import numpy as np
import pytest

from snapmart.llm import simhash


@pytest.mark.parametrize("bits", [0, 2, 3])
def test_close_pairs_of_a_large_shard(bits):
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 1 << 48, 400, dtype=np.uint64)
    for i in range(200, 400):  # neighbours of others, up to five bits away
        codes[i] = codes[i - 200] ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 48, i % 6, dtype=np.uint64))
    codes = np.unique(codes)
    assert len(codes) > 5 * simhash.LEAF
    found = {frozenset(pair) for pair in zip(*(x.tolist() for x in simhash.close_pairs(codes, bits)))}
    assert found == {
        frozenset((i, j)) for i in range(len(codes)) for j in range(i)
        if (int(codes[i]) ^ int(codes[j])).bit_count() <= bits
    }
    assert found or not bits

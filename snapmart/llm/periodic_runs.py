"""Find stretches of a text that repeat with a fixed period, and collapse them.

A run is a stretch of words in which words one period apart are equal, at least
two periods long and extended as far as that holds. Runs are found from
branching squares (Stoye and Gusfield, 2002), over an enhanced suffix array
instead of a tree: a square `ww` that its next word ends has its halves in two
different parts of one LCP interval of depth `|w|`. For every place where an
interval splits, the suffixes of the smaller part are looked up one depth ahead
and one depth behind through the inverse suffix array. Each square is then
rotated left as far as its words repeat, which gives its run.

Many texts are sorted together: words of different texts never count as equal,
so no match crosses a text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shortest run that is reported, in words.
MIN_LENGTH = 12
#: Texts are sorted together up to about this many words; a longer text alone.
WORDS_AT_ONCE = 1 << 17
#: Suffixes looked up at once, which bounds the memory of the search.
LOOKUPS_AT_ONCE = 1 << 20


class Run(NamedTuple):
    """Numbers of words; the run covers `start` to `end`, end excluded."""

    start: int
    end: int
    period: int


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of `words` by prefix doubling, and the ranks it went
    through: two suffixes with equal ranks at level k share 2**k words. The last
    ranks are the inverse suffix array. Only suffixes that are still tied are
    sorted again. Every level ends with one entry for the place after the text."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    open_ = np.arange(n)
    key = words[order]
    rank = np.full(n + 1, -1, dtype=np.int64)
    levels = []
    while True:
        first = np.ones(len(open_), dtype=bool)
        first[1:] = key[1:] != key[:-1]
        rank = rank.copy()
        rank[order[open_]] = open_[first][np.cumsum(first) - 1]
        levels.append(rank)
        last = np.append(first[1:], True)
        open_ = open_[~(first & last)]
        if not len(open_):
            return order, levels
        places = order[open_]
        ahead = np.minimum(places + (1 << (len(levels) - 1)), n)
        key = rank[places] * (n + 2) + rank[ahead] + 1
        by_key = np.argsort(key, kind="stable")
        order[open_] = places[by_key]
        key = key[by_key]


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Words that each suffix shares with the one before it in `order`."""
    n = len(order)
    common = np.zeros(n, dtype=np.int64)
    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    left, right = order[pairs - 1].copy(), order[pairs].copy()
    for level in range(len(levels) - 1, -1, -1):
        rank = levels[level]
        step = np.where(rank[left] == rank[right], 1 << level, 0)
        step[(left >= n) | (right >= n)] = 0
        left += step
        right += step
    common[pairs] = right - order[pairs]
    return common


def interval_splits(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where LCP intervals split: for every j with common[j] > 0 the part
    [low, j) and the part [j, high) of the suffix array share common[j] words,
    and no more across j."""
    values = common.tolist()
    low, high = [0] * len(values), [len(values)] * len(values)
    growing = [0]
    for j in range(1, len(values)):
        value = values[j]
        while values[growing[-1]] > value:
            high[growing.pop()] = j
        low[j] = growing[-1]
        growing.append(j)
    splits = np.flatnonzero(common)
    return np.array(low, dtype=np.int64)[splits], splits, np.array(high, dtype=np.int64)[splits]


def branching_squares(order: np.ndarray, rank: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and half lengths of all squares whose next word breaks the period."""
    n = len(order)
    low, split, high = interval_splits(common)
    left_is_small = split - low <= high - split
    small, size = np.where(left_is_small, low, split), np.minimum(split - low, high - split)
    other, other_end = np.where(left_is_small, split, low), np.where(left_is_small, high, split)
    depth = common[split]
    total = np.cumsum(size)
    at = 0
    while at < len(size):
        done = total[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(total, done + LOOKUPS_AT_ONCE, "right")))
        node = np.repeat(np.arange(at, upto), size[at:upto])
        place = order[small[node] + np.arange(len(node)) - (total[node] - size[node] - done)]
        for start, partner in ((place, place + depth[node]), (place - depth[node], place - depth[node])):
            inside = (partner >= 0) & (partner < n)
            found = np.where(inside, rank[np.where(inside, partner, n)], -1)
            hit = (found >= other[node]) & (found < other_end[node])
            yield start[hit], depth[node][hit]
        at = upto


def run_start(words: np.ndarray, start: int, period: int) -> int:
    """Rotate a square left while its words repeat; returns where that ends."""
    size = 16
    while start:
        low = max(0, start - size)
        other = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(other):
            return low + int(other[-1]) + 1
        start, size = low, 2 * size
    return 0


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> list[Run]:
    """All runs of at least `min_length` words, each with its smallest period."""
    if len(words) < 2:
        return []
    order, levels = suffix_order(words)
    squares = list(branching_squares(order, levels[-1], common_prefixes(order, levels)))
    start, half = (np.concatenate(parts) for parts in zip(*squares)) if squares else (np.empty(0, int), np.empty(0, int))
    # A short square needs some words before it to make a run of that length.
    for back in range(1, min_length - 1):
        if len(start) and back <= min_length - 2 * half.min():
            before = np.maximum(start - back, 0)
            grows = (start >= back) & (words[before] == words[before + half])
            kept = (min_length - 2 * half < back) | grows
            start, half = start[kept], half[kept]
    runs: list[Run] = []
    by_end: dict[int, list[Run]] = defaultdict(list)
    for p, q in sorted(zip(start.tolist(), half.tolist()), key=lambda s: s[1]):
        same_end = by_end[p + 2 * q]
        if any(q % run.period == 0 and run.start <= p for run in same_end):
            continue  # the same run, seen with a multiple of its period
        run = Run(run_start(words, p, q), p + 2 * q, q)
        same_end.append(run)
        runs.append(run)
    return sorted(runs)


def _text_runs(texts: list[bytes | None], min_length: int) -> Iterator[tuple[list[Run], bytes]]:
    """Runs and collapsed text of each text."""
    group: list[list[bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        group.append((text or b"").split())
        size += len(group[-1])
        if size < WORDS_AT_ONCE and i + 1 < len(texts):
            continue
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in group]
        starts = np.cumsum([0] + [len(words) for words in group])
        found = find_runs(np.concatenate([c + (k << 32) for k, c in enumerate(coded)]), min_length)
        of_text: defaultdict[int, list[Run]] = defaultdict(list)
        for run, k in zip(found, np.searchsorted(starts, [r.start for r in found], "right") - 1):
            of_text[int(k)].append(Run(run.start - int(starts[k]), run.end - int(starts[k]), run.period))
        for k, words in enumerate(group):
            runs = of_text.get(k, [])
            if runs:
                dropped = np.zeros(len(words) + 1, dtype=np.int64)
                for run in runs:
                    dropped[run.start + run.period] += 1
                    dropped[run.end] -= 1
                words = [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]
            yield runs, b" ".join(words)
        group, size = [], 0


def periodic_runs(text: Column | str, min_length: int = MIN_LENGTH) -> Column:
    """A column with the runs of each text and the text without their repeats.

    Words are split at ASCII white space and numbered from 0. The fields are
    `starts`, `lengths` and `periods` of all runs (by start, then period) and
    `collapsed`, the remaining words joined by single spaces: of a run, its first
    period stays unless another run drops it. NULL and empty texts have no runs
    and collapse to ''.
    """

    @F.arrow_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        found = list(_text_runs(texts.cast(pa.large_binary()).to_pylist(), min_length))
        numbers = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([
            pa.array([[r.start for r in runs] for runs, _ in found], numbers),
            pa.array([[r.end - r.start for r in runs] for runs, _ in found], numbers),
            pa.array([[r.period for r in runs] for runs, _ in found], numbers),
            pa.array([collapsed.decode() for _, collapsed in found], pa.string()),
        ], names=["starts", "lengths", "periods", "collapsed"])

    return search(text)

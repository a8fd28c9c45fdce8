"""Remove byte strings that occur more than once anywhere in the corpus.

Only places around repeated anchors take part (see `repeats`). Their suffixes
go through a priority queue on disk, which returns them in order together with
the length of the prefix that each shares with the one before. The order of all
other suffixes is induced from these: the suffix that starts one byte earlier
sorts by that byte, then as its successor does. So the places whose next
`length` bytes are equal are found one step to the left at a time, without
sorting or storing more than the anchors' suffixes.

An anchor that very many texts share, each with other bytes around it, would
bring all their suffixes to one task. The windows of such crowded anchors are
counted by their hashes instead, spread over all tasks.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.common import map_batches
from snapmart.llm.repeats import (
    covered, distinct_texts, repeated_anchors, runs, spread, window_anchors, with_ranges,
)


#: Suffixes looked at together. A block only ends where the next suffix can
#: share no window with it.
BLOCK = 20_000
#: Anchors that occur more often than this are crowded.
CROWD = 2_000
#: Windows of crowded anchors that are counted together before the shuffle.
HELD = 100_000


class Suffix(NamedTuple):
    """An anchor's suffix and what precedes it."""

    forward: bytes  # from the anchor on, as far as its last window reaches
    backward: bytes  # the bytes before the anchor, last one first
    key: bytes  # the text
    place: int  # of the anchor
    nearest: int  # windows that start this many ...
    farthest: int  # ... to this many bytes before the anchor belong to it


class SuffixQueue:
    """A priority queue of suffixes: sorted runs on disk, merged by a heap."""

    def __init__(self, memory: int = 64 << 20):
        self.memory, self.held, self.size = memory, [], 0
        self.spilled: list = []

    def push(self, suffix: Suffix) -> None:
        self.held.append(suffix)
        self.size += len(suffix.forward) + len(suffix.backward) + 300
        if self.size > self.memory:
            run = tempfile.TemporaryFile()
            for s in sorted(self.held):
                pickle.dump(tuple(s), run, protocol=5)
            run.seek(0)
            self.spilled.append(run)
            self.held, self.size = [], 0

    @staticmethod
    def _read(run) -> Iterator[Suffix]:
        with run:
            while True:
                try:
                    yield Suffix(*pickle.load(run))
                except EOFError:
                    return

    def __iter__(self) -> Iterator[Suffix]:
        return heapq.merge(sorted(self.held), *map(self._read, self.spilled))


def byte_hashes(data: bytes) -> np.ndarray:
    """A hash of the eight bytes from each place on."""
    grams = np.ndarray((max(0, len(data) - 7),), np.dtype("<u8"), data, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(32)
    return grams * np.uint64(0xD6E8FEB86659FD93)


def text_anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the windows of `length` bytes, each in its window's first half."""
    return window_anchors(byte_hashes(data), max(0, len(data) - length + 1), length // 2)


def induce(block: list[Suffix], length: int) -> np.ndarray:
    """Which windows of sorted suffixes occur more than once: one row per
    suffix, one column per distance of the window's start from the anchor."""
    n, reach = len(block), length // 2
    forward = np.frombuffer(b"".join([s.forward[:length].ljust(length, b"\0") for s in block]), np.uint8).reshape(n, length)
    backward = np.frombuffer(b"".join([s.backward.ljust(reach, b"\0") for s in block]), np.uint8).reshape(n, reach)
    nearest, farthest = np.array([s.nearest for s in block]), np.array([s.farthest for s in block])
    differs = forward[1:] != forward[:-1]
    shared = np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), length))

    repeated = np.zeros((n, reach), dtype=bool)
    live, name = np.arange(n), np.zeros(n, dtype=np.int64)
    for distance in range(int(farthest.max()) + 1):
        if distance:
            # One byte to the left: suffixes stay together only if it is the same.
            on = farthest[live] >= distance
            live, name = live[on], name[on]
            _, name, size = np.unique(name * 256 + backward[live, distance - 1], return_inverse=True, return_counts=True)
            on = size[name] > 1
            live, name = live[on], name[on]
        if len(live) < 2:
            break
        # What follows the anchor is equal where no shared prefix in between is too short.
        follows = np.cumsum(shared < length - distance)
        here = nearest[live] <= distance
        _, same, size = np.unique(name[here] * (n + 1) + follows[live[here]], return_inverse=True, return_counts=True)
        repeated[live[here][size[same] > 1], distance] = True
    return repeated


def anchor_hashes(data: bytes, place: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the bytes from each anchor on that lie in all its windows."""
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(data[p:p + length // 2]) for p in place.tolist()], dtype=np.uint64)


def crowded_anchors(documents: DataFrame, length: int) -> np.ndarray:
    """Hashes of the anchors that occur more than CROWD times.

    Only anchors that repeat within a batch are counted, which keeps the
    shuffle small. So an anchor that is not found occurs at most CROWD times
    and once in each other batch.
    """

    def count(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        found = [np.zeros(0, np.uint64)]
        for text in set(batch.column("text").to_pylist()):
            data = text.encode()
            found.append(anchor_hashes(data, text_anchors(data, length)[0], length))
        anchor, size = np.unique(np.concatenate(found), return_counts=True)
        return {"anchor": anchor[size > 1].view(np.int64), "size": size[size > 1]}

    counts = map_batches(documents.where("text IS NOT NULL").select("text"), count, "anchor bigint, size bigint")
    crowded = counts.groupBy("anchor").agg(F.sum("size").alias("size")).where(F.col("size") > CROWD)
    return np.array([r["anchor"] for r in crowded.select("anchor").collect()], dtype=np.int64).view(np.uint64)


def count_windows(contexts: dict[bytes, list], settled: list[tuple], length: int) -> pa.RecordBatch:
    """Rows (hash, key, start, end, weight), one for each distinct window of
    `contexts`, whose values are a key, the first window's place and the
    number of equal contexts.

    Rows of weight 2 are ranges known to be repeated. Those that need not meet
    other rows, among them all `settled` ones, have scattered hashes.
    """
    windows = [c[i:i + length] for c in contexts for i in range(len(c) - length + 1)]
    hashes = pa.array(map(xxhash.xxh3_128_digest, windows), pa.binary())
    name = hashes.dictionary_encode().indices.to_numpy()
    size = np.array([len(c) - length + 1 for c in contexts], dtype=np.int64)
    owner = np.repeat(np.arange(len(size)), size)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    keys = [key for key, _, _ in contexts.values()]
    start = np.array([first for _, first, _ in contexts.values()], dtype=np.int64)[owner] + offset
    copies = np.bincount(name, np.array([n for *_, n in contexts.values()], dtype=np.int64)[owner])

    repeated = copies[name] > 1
    begins = repeated & ((offset == 0) | ~np.append(False, repeated[:-1]))
    ends = repeated & ((offset == size[owner] - 1) | ~np.append(repeated[1:], False))
    settled = settled + [
        (keys[o], a, b + length) for o, a, b in zip(owner[begins].tolist(), start[begins].tolist(), start[ends].tolist())
    ]
    _, one = np.unique(name, return_index=True)
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([hashes.take(pa.array(one)), pa.array([xxhash.xxh3_128_digest(k, a) for k, a, _ in settled], pa.binary())]),
        pa.array([keys[o] for o in owner[one].tolist()] + [k for k, _, _ in settled], pa.binary()),
        pa.array(np.append(start[one], [a for _, a, _ in settled]).astype(np.int32)),
        pa.array(np.append(start[one] + length, [b for *_, b in settled]).astype(np.int32)),
        pa.array(np.append(1 + repeated[one], [2] * len(settled)).astype(np.int32)),
    ], ["hash", "key", "start", "end", "weight"])


def crowded_ranges(texts: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """`repeated_ranges` for the windows of crowded anchors, found by 128-bit hashes.

    Up to HELD windows are counted together before the shuffle, and one row
    speaks for those that are equal, so a common window is no hot key.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts: dict[bytes, list] = {}
        settled: list[tuple] = []
        held = 0
        for batch in batches:
            for text, key in zip(batch.column("text").to_pylist(), batch.column("key").to_pylist()):
                data = text.encode()
                place, first, last = text_anchors(data, length)
                chosen = np.isin(anchor_hashes(data, place, length), crowded)
                for f, e in zip(first[chosen].tolist(), last[chosen].tolist()):
                    same = contexts.setdefault(data[f:e + length], [key, f, 0])
                    same[2] += 1
                    if same[2] > 1:
                        settled.append((key, f, e + length))
                    held += 1 if same[2] > 1 else e - f + 1
                    if held >= HELD:
                        yield count_windows(contexts, settled, length)
                        contexts, settled, held = {}, [], 0
        if held:
            yield count_windows(contexts, settled, length)

    found = texts.mapInArrow(count, "hash binary, key binary, start int, end int, weight int")
    return found.withColumn("n", F.sum("weight").over(Window.partitionBy("hash"))).where("n > 1").select("key", "start", "end")


def repeated_ranges(texts: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """Ranges (key, start, end) of bytes covered by strings that also start
    elsewhere, but for the windows of `crowded` anchors."""
    certain = length // 2  # bytes from an anchor on that lie in all its windows

    def places(text: str) -> tuple[np.ndarray, np.ndarray]:
        data = text.encode()
        place, _, _ = text_anchors(data, length)
        hashes = anchor_hashes(data, place, length)
        other = ~np.isin(hashes, crowded)
        return place[other], hashes[other]

    def contexts(batch: pa.RecordBatch) -> dict[str, list]:
        rows: list[tuple] = []
        alike: dict[tuple[bytes, int], int] = {}  # first row with a context, or -1 once that is settled
        for text, key, known in zip(batch.column("text").to_pylist(), batch.column("key").to_pylist(), batch.column("places")):
            data = text.encode()
            place, first, last = text_anchors(data, length)
            chosen = np.isin(place, known.values.to_numpy())
            for p, f, e in zip(place[chosen].tolist(), first[chosen].tolist(), last[chosen].tolist()):
                context = data[f:e + length]
                earlier = alike.setdefault((context, p - f), len(rows))
                if earlier == len(rows):
                    anchor = xxhash.xxh3_64_intdigest(data[p:p + certain]) - (1 << 63)
                    rows.append((anchor, key, p, f, e, context))
                    continue
                # Equal contexts repeat each other in all their windows. One stays
                # to be compared with others; the ranges are settled.
                if earlier >= 0:
                    _, other, q, g, h, _ = rows[earlier]
                    rows.append((spread(other, q), other, q, g, h, None))
                    alike[context, p - f] = -1
                rows.append((spread(key, p), key, p, f, e, None))
        columns = ("anchor", "key", "place", "first", "last", "context")
        return dict(zip(columns, zip(*rows))) if rows else {c: [] for c in columns}

    def ranges_of(block: list[Suffix]) -> pa.RecordBatch:
        repeated = induce(block, length)
        flat = np.zeros((len(block), repeated.shape[1] + 1), dtype=bool)
        flat[:, :-1] = repeated[:, ::-1]  # columns in the order of the text
        begin, end = runs(flat.ravel())
        row, column = np.divmod(begin, flat.shape[1])
        base = np.array([s.place for s in block])[row] - (repeated.shape[1] - 1) + column
        return pa.RecordBatch.from_arrays([
            pa.array([block[r].key for r in row], pa.binary()), pa.array(base.astype(np.int32)),
            pa.array((base + (end - begin) + length - 1).astype(np.int32)),
        ], ["key", "start", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SuffixQueue()
        for batch in batches:
            settled = batch.filter(batch.column("context").is_null())
            yield pa.RecordBatch.from_arrays([
                settled.column("key"), settled.column("first"), pc.add(settled.column("last"), pa.scalar(length, pa.int32())),
            ], ["key", "start", "end"])
            batch = batch.filter(batch.column("context").is_valid())
            for key, place, first, last, context in zip(*(
                batch.column(c).to_pylist() for c in ("key", "place", "first", "last", "context")
            )):
                at = place - first
                queue.push(Suffix(context[at:], context[:at][::-1], key, place, place - last, at))
        block: list[Suffix] = []
        for suffix in queue:
            if len(block) >= BLOCK and suffix.forward[:certain] != block[-1].forward[:certain]:
                yield ranges_of(block)
                block = []
            block.append(suffix)
        if block:
            yield ranges_of(block)

    rows = map_batches(repeated_anchors(texts, places), contexts, "anchor bigint, key binary, place int, first int, last int, context binary")
    return rows.repartition("anchor").drop("anchor").mapInArrow(sort, "key binary, start int, end int")


def remove_repeated_bytes(documents: DataFrame, length: int = 400) -> DataFrame:
    """One row per distinct text: key, n_bytes, starts and ends (arrays of the
    removed runs) and `kept`, the remaining bytes.

    A byte goes if it lies in a string of `length` bytes that also starts
    anywhere else, in the same text or another one; all occurrences go. A text
    that several documents have is removed whole if it is long enough. NULL
    texts have no row. `kept` may cut characters apart, so it is binary.
    """
    texts = distinct_texts(documents)
    crowded = crowded_anchors(documents, length)
    ranges = repeated_ranges(texts, length, crowded)
    if len(crowded):
        ranges = ranges.union(crowded_ranges(texts, length, crowded))

    def finish(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"n_bytes": [], "starts": [], "ends": [], "kept": []}
        for text, copies, starts, ends in zip(*(
            batch.column(c).to_pylist() for c in ("text", "copies", "starts", "ends")
        )):
            data = text.encode()
            if copies > 1 and len(data) >= length:
                starts, ends = [0], [len(data)]
            begin, end = runs(covered(len(data), starts, ends)) if starts else ([], [])
            bounds = [0, *(int(x) for pair in zip(begin, end) for x in pair), len(data)]
            out["n_bytes"].append(len(data))
            out["starts"].append(bounds[1:-1:2])
            out["ends"].append(bounds[2:-1:2])
            out["kept"].append(b"".join([data[a:b] for a, b in zip(bounds[::2], bounds[1::2])]))
        return out | {"key": batch.column("key")}

    return map_batches(
        with_ranges(texts, ranges),
        finish, "key binary, n_bytes bigint, starts array<int>, ends array<int>, kept binary",
    )

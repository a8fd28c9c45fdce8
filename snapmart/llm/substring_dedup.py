"""Remove passages of words that already occurred earlier in the corpus.

Texts are recompressed: in each round, neighbouring symbols whose names fall on
the left and the right side of that round's split merge into a pair, and the
pair's name is a hash of its parts. Equal neighbours always fall on one side, so
the words of a run keep one common name. Names depend on content alone: every
task gives equal passages the same interior symbols without exchanging a
dictionary. The symbols only choose an anchor in each window; anchors with the
same words around them reveal possible repeats, whose windows are then compared
word sequence by word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import map_batches
from snapmart.llm.repeats import (
    covered, distinct_texts, repeated_anchors, runs, spread, window_anchors, with_ranges,
)

ROUNDS = 2
#: After two rounds a symbol's start and name depend on at most this many words
#: before its start and from its start on.
BEFORE, AFTER = 2, 4


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (values + np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def word_names(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def recompress(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Start and name of each symbol after some rounds of pairing."""
    starts = np.arange(len(names))
    for n in range(1, rounds + 1):
        right = (mixed(names, n) >> np.uint64(63)).astype(bool)
        head = np.append(~right[:-1] & right[1:], False)
        tail = np.append(False, head[:-1])
        merged = mixed(names[head] * np.uint64(3) + mixed(names[tail], -n), n)
        names = names.copy()
        names[head] = merged
        names, starts = names[~tail], starts[~tail]
    return starts, names


def sequence_names(names: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` words."""
    total = np.zeros(max(0, len(names) - length + 1), dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(0x5851F42D4C957F2D) + names[i:i + len(total)]
    return mixed(total, length)


def text_anchors(names: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text's windows: start of the symbol with the smallest name
    whose surroundings lie inside the window."""
    windows = len(names) - window + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 3
    starts, symbols = recompress(names)
    ranks = np.full(len(names), np.iinfo(np.uint64).max, dtype=np.uint64)
    ranks[starts] = mixed(symbols, 7) >> np.uint64(1)
    place, first, last = window_anchors(ranks[BEFORE:], windows, window - BEFORE - AFTER + 1)
    return place + BEFORE, first, last


def corpus_order(row: tuple) -> tuple:
    """Sorts rows (anchor, first_id, key, start, ...) as the corpus does, NULL ids last."""
    _, first_id, key, start, *_ = row
    return first_id is None, first_id or 0, key, start


def later_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Ranges (key, start, end) of words covered by windows that also start earlier."""

    def places(text: str) -> tuple[np.ndarray, np.ndarray]:
        names = word_names(text.encode().split())
        place, _, _ = text_anchors(names, window)
        around = sequence_names(names, BEFORE + AFTER)
        return place, around[place - BEFORE] if len(place) else around[:0]

    def sequences(batch: pa.RecordBatch) -> dict[str, list]:
        rows: list[tuple] = []
        earliest: dict[bytes, int] = {}
        columns = (batch.column(c).to_pylist() for c in ("text", "first_id", "key"))
        for text, first_id, key, known in zip(*columns, batch.column("places")):
            names = word_names(text.encode().split())
            place, first, last = text_anchors(names, window)
            hashes, around = sequence_names(names, window), sequence_names(names, BEFORE + AFTER)
            for i in np.flatnonzero(np.isin(place, known.values.to_numpy())):
                own = hashes[first[i]:last[i] + 1].tobytes()
                anchor = int(around[place[i] - BEFORE].view(np.int64))
                row = anchor, first_id, key, int(first[i]), int(last[i]) + window, own
                at = earliest.setdefault(own, len(rows))
                if at == len(rows):
                    rows.append(row)
                    continue
                # Of equal rows only the earliest is compared with other tasks'
                # rows; the others are later repeats in all their windows.
                if corpus_order(row) < corpus_order(rows[at]):
                    rows[at], row = row, rows[at]
                rows.append((spread(row[2], row[3]), *row[1:5], None))
        names = ("anchor", "first_id", "key", "start", "end", "hashes")
        return dict(zip(names, zip(*rows))) if rows else {c: [] for c in names}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by anchor, then in corpus order, so the first of equal
        # windows is the earliest. Only the last anchor can go on in the next
        # batch; its windows are remembered, never its rows.
        anchor, seen = None, np.zeros(0, np.uint64)
        for batch in batches:
            yield batch.filter(batch.column("hashes").is_null()).select(["key", "start", "end"])
            batch = batch.filter(batch.column("hashes").is_valid())
            if not batch.num_rows:
                continue
            anchors = batch.column("anchor").to_numpy()
            parts = [np.frombuffer(h, np.uint64) for h in batch.column("hashes").to_pylist()]
            sizes = np.array([len(p) for p in parts])
            hashes = np.concatenate(parts)
            later = np.ones(len(hashes), dtype=bool)
            later[np.unique(hashes, return_index=True)[1]] = False
            if anchors[0] == anchor:
                later |= np.isin(hashes, seen)
            else:
                seen = seen[:0]
            goes_on = np.repeat(anchors == anchors[-1], sizes)
            seen = np.unique(np.concatenate([seen if anchors[-1] == anchor else seen[:0], hashes[goes_on]]))
            anchor = anchors[-1]
            # A false value between rows keeps their runs apart.
            offsets = np.cumsum(sizes + 1) - sizes - 1
            row = np.repeat(np.arange(len(sizes)), sizes)
            spaced = np.zeros(len(hashes) + len(sizes), dtype=bool)
            spaced[np.arange(len(hashes)) + row] = later
            begin, end = runs(spaced)
            row = np.searchsorted(offsets, begin, side="right") - 1
            base = batch.column("start").to_numpy()[row] - offsets[row]
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(row)),
                pa.array((begin + base).astype(np.int32)), pa.array((end + base + window - 1).astype(np.int32)),
            ], ["key", "start", "end"])

    rows = map_batches(
        repeated_anchors(texts, places), sequences,
        "anchor bigint, first_id bigint, key binary, start int, end int, hashes binary",
    )
    ordered = rows.repartition("anchor").sortWithinPartitions(
        "anchor", F.asc_nulls_last("first_id"), "key", "start"
    )
    return ordered.mapInArrow(compare, "key binary, start int, end int")


def cut_words(text: str, removed: np.ndarray) -> str:
    """The text without its removed words; the white space around kept words stays as it is."""
    data, kept, at = text.encode(), [], 0
    for word, out in zip(data.split(), removed):
        begin = data.index(word, at)
        end = begin + len(word)
        if not out:
            kept.append(data[at:end])
        at = end
    return (b"".join(kept) + data[at:]).decode()


def remove_repeats(documents: DataFrame, window: int = 20, keep_layout: bool = False) -> DataFrame:
    """One row per distinct text: key, first_id, n_words, n_removed and `kept`,
    what is left of its first document.

    A word goes if it lies in a run of `window` words that also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.
    Every later document with the same text is a repeat as a whole if it has
    `window` words or more (`later_document`). `kept` joins words by single
    spaces, or keeps the text's own white space with `keep_layout`. NULL texts
    have no row; an id of NULL comes after all others.
    """
    texts = distinct_texts(documents)

    def finish(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"n_words": [], "n_removed": [], "kept": []}
        for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends"))):
            words = text.encode().split()
            removed = covered(len(words), starts, ends)
            out["n_words"].append(len(words))
            out["n_removed"].append(int(removed.sum()))
            if keep_layout:
                out["kept"].append(cut_words(text, removed) if starts else text)
            else:
                out["kept"].append(b" ".join([w for w, gone in zip(words, removed) if not gone] if starts else words).decode())
        return out | {"key": batch.column("key"), "first_id": batch.column("first_id")}

    return map_batches(
        with_ranges(texts, later_repeats(texts, window)),
        finish, "key binary, first_id bigint, n_words bigint, n_removed bigint, kept string",
    )


def later_document(window: int = 20) -> Column:
    """Whether a document repeats a text of at least `window` words from a smaller doc_id."""
    later = F.coalesce(F.col("doc_id") > F.col("first_id"), F.col("doc_id").isNull() & F.col("first_id").isNotNull())
    return later & (F.col("n_words") >= window)

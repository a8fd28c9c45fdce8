"""Finding repeated passages of a fixed length: the steps that do not depend on
how passages are compared.

Comparing every window of a corpus would shuffle many times its size. Instead
each window names an anchor, a place inside it that depends on the window's
content alone, so equal windows name the same place. Few anchors occur twice;
only the text around those is compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.common import map_batches, text_key

#: Windows of a long text that are looked at together.
SLICE = 1 << 20


def distinct_texts(documents: DataFrame) -> DataFrame:
    """One row per distinct text: key, text, its smallest doc_id and number of copies.

    Copies are combined before the shuffle, so a text that many documents
    share is no hot key. Callers read all columns each time, which lets Spark
    shuffle the texts once and reuse them.
    """
    return (
        documents.where("text IS NOT NULL").groupBy(text_key("text").alias("key"))
        .agg(F.first("text").alias("text"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .where("key IS NOT NULL")  # a join would add this to one reader only, whose plan would then differ
    )


def window_anchors(hashes: np.ndarray, windows: int, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For windows starting at 0 .. `windows` - 1, the place with the smallest
    hash (its upper 32 bits) among the `span` places from the start on, the
    first of equals. Returned once per run of windows that share it: place,
    first window, last window."""
    found = []
    for begin in range(0, windows, SLICE):
        count = min(SLICE, windows - begin)
        n = count + span - 1
        padded = np.full(-(-n // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
        padded[:n] = (hashes[begin:begin + n] & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
        blocks = padded.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:count], ahead[span - 1:span - 1 + count])
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        found.append((place[first] + begin, first + begin, np.append(first[1:], count) - 1 + begin))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def spread(key: bytes, place: int) -> int:
    """A number that depends on the row alone, for rows that need not meet others."""
    return xxhash.xxh3_64_intdigest(key, place) - (1 << 63)


def repeated_anchors(texts: DataFrame, anchors: Callable[[str], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Texts (all columns) with `places`, an array of their anchors that occur more than once.

    `anchors` gives a text's anchor places and a 64-bit hash of the content
    around each. A hash collision only adds a place to compare. Anchors that
    repeat within a batch are settled there: one row speaks for them (it
    counts twice), the others travel under scattered numbers, so a passage
    that most documents share does not gather in one task.
    """

    def run(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        found = [anchors(t) for t in batch.column("text").to_pylist()]
        text = np.repeat(np.arange(len(found)), [len(place) for place, _ in found])
        none = np.zeros(0, np.int64)
        anchor = np.concatenate([h.view(np.int64) for _, h in found] or [none])
        place = np.concatenate([place for place, _ in found] or [none])
        _, first, group, size = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
        settled = size[group] > 1
        others = settled.copy()
        others[first] = False
        keys = batch.column("key").to_pylist()
        for i in np.flatnonzero(others):
            anchor[i] = spread(keys[text[i]], int(place[i]))
        return {
            "anchor": anchor,
            "text_key": batch.column("key").take(pa.array(text)),
            "place": place.astype(np.int32), "weight": 1 + settled.astype(np.int8),
        }

    rows = map_batches(texts, run, "anchor bigint, text_key binary, place int, weight tinyint")
    places = (
        rows.withColumn("n", F.sum("weight").over(Window.partitionBy("anchor"))).where("n > 1")
        .groupBy("text_key").agg(F.collect_set("place").alias("places"))
    )
    return texts.join(places, F.col("key") == F.col("text_key")).drop("text_key")


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last index of each run of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def covered(length: int, starts: list[int] | None, ends: list[int] | None) -> np.ndarray:
    """Which of `length` places lie in any of the given ranges."""
    edges = np.zeros(length + 1, dtype=np.int32)
    if starts is not None:
        np.add.at(edges, np.asarray(starts, np.int64), 1)
        np.add.at(edges, np.asarray(ends, np.int64), -1)
    return np.cumsum(edges[:-1]) > 0


def with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct texts with the arrays `starts` and `ends` of their ranges (NULL: none)."""
    per_text = ranges.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return texts.join(per_text, "key", "left")

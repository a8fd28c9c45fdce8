"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints of 64 bits that differ in at most 3 agree on at least one of
their four quarters. Each quarter's value names a shard, so linked
fingerprints meet in some shard. Inside a shard a vantage-point tree splits the
fingerprints by their Hamming distance to one of them; by the triangle
inequality only those within 3 of the splitting radius can have partners on
the other side, so just these go down both branches. Equal fingerprints are one
row from the start, and a shard returns only as many links as connect its
groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import map_batches, stored

UPPER_TO_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
LEAF = 48


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number."""
    words = (text or "").encode().translate(UPPER_TO_LOWER).split()
    if not words:
        return 0
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, 42) for s in joined]), dtype=np.uint8).reshape(-1, 8)
    # Bit counts in slices keep a very long text's unpacked bits small.
    ones = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_key (64-bit hash of the text) and fingerprint of each document, stored."""

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        return {
            "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
            "fingerprint": [fingerprint(t, shingle) for t in batch.column("text").to_pylist()],
        }

    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return stored(map_batches(keyed, run, "doc_id bigint, text_key bigint, fingerprint bigint"), "fingerprints")


def close_pairs(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect all `codes` (distinct) within `bits` of each other.

    Each tree node links its vantage point to all that lie close to it; what
    lies near the splitting radius goes down both branches.
    """
    left, right = [], []
    open_nodes = [np.arange(len(codes))]
    while open_nodes:
        node = open_nodes.pop()
        if len(node) <= LEAF:
            a, b = np.triu_indices(len(node), 1)
            near = np.bitwise_count(codes[node[a]] ^ codes[node[b]]) <= bits
            left.append(node[a[near]])
            right.append(node[b[near]])
            continue
        vantage, rest = node[0], node[1:]
        distance = np.bitwise_count(codes[rest] ^ codes[vantage]).astype(np.int64)
        linked = rest[distance <= bits]
        left.append(np.full(len(linked), vantage))
        right.append(linked)
        radius = int(np.median(distance))
        inner, outer = rest[distance <= radius + bits], rest[distance > radius]
        if len(inner) == len(rest) or len(outer) == len(rest):
            # All lie at about one distance, so it separates nothing: compare
            # the next point with the others and go on without it.
            open_nodes.append(rest)
        else:
            open_nodes += [inner, outer]
    return np.concatenate(left), np.concatenate(right)


def spanning_links(count: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most `count` - 1 links that connect the same places as the pairs (a, b) do."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        if np.array_equal(root[a], low) and np.array_equal(root[b], low):
            linked = np.flatnonzero(root != np.arange(count))
            return linked, root[linked]
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]


def links(codes: DataFrame, bits: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect every group of
    fingerprints linked by at most `bits` (up to 3) differing bits."""
    if not 0 <= bits <= 3:
        raise ValueError("four quarters find pairs of up to 3 differing bits")
    quarter = F.posexplode(F.array(*[
        F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(4)
    ])).alias("quarter", "value")
    sharded = codes.select("fingerprint", quarter).select("fingerprint", (F.col("value") * 4 + F.col("quarter")).cast("int").alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.zeros(0, np.int32), np.zeros(0, np.int64))

        def pairs(shard: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
            cuts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(shard))
            values = code.view(np.uint64)
            found_a, found_b = [], []
            sizes = np.diff(cuts)
            # Small shards are compared all at once, row i with row i + step.
            small = np.repeat(sizes <= LEAF, sizes)
            for step in range(1, min(LEAF, int(sizes.max(initial=0)))):
                same = small[step:] & (shard[step:] == shard[:-step])
                near = np.flatnonzero(same & (np.bitwise_count(values[step:] ^ values[:-step]) <= bits))
                found_a.append(near)
                found_b.append(near + step)
            for n in np.flatnonzero(sizes > LEAF):
                a, b = close_pairs(values[cuts[n]:cuts[n + 1]], bits)
                found_a.append(a + cuts[n])
                found_b.append(b + cuts[n])
            none = [np.zeros(0, np.int64)]
            a, b = spanning_links(len(code), np.concatenate(found_a or none), np.concatenate(found_b or none))
            return pa.RecordBatch.from_arrays([pa.array(code[a]), pa.array(code[b])], ["a", "b"])

        for batch in batches:
            shard = np.concatenate([rest[0], batch.column("shard").to_numpy()])
            code = np.concatenate([rest[1], batch.column("fingerprint").to_numpy()])
            # The last shard may go on in the next batch.
            end = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            rest = shard[end:], code[end:]
            if end:
                yield pairs(shard[:end], code[:end])
        if len(rest[0]):
            yield pairs(*rest)

    return sharded.repartition("shard").sortWithinPartitions("shard", "fingerprint").mapInArrow(search, "a long, b long")


def components(pairs: DataFrame) -> DataFrame:
    """Connected groups: each `node` that has a link, with the smallest node
    reachable from it as `root`.

    Every round points each node at the smallest root seen next to it and
    then at that root's own root, which halves long chains. A round reads
    only stored tables and works on links between different roots.
    """
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both, "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "roots")
    while True:
        parent = roots.select(F.col("node").alias("p"), F.col("root").alias("grand"))
        jumped = roots.join(parent, F.col("root") == F.col("p")).select("node", "root", "grand")
        seen = both.join(roots.select(F.col("node").alias("b"), F.col("root").alias("near")), "b").groupBy("a").agg(F.min("near").alias("near"))
        moved = stored(
            jumped.join(seen, F.col("node") == F.col("a")).select(
                "node", F.least("grand", "near").alias("root"), (F.least("grand", "near") != F.col("root")).alias("moved")
            ),
            "roots",
        )
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def near_duplicates(documents: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row per document: doc_id, text_key, fingerprint, component_id and group_key.

    Documents whose fingerprints differ in at most `bits` bits are linked;
    component_id is the smallest doc_id reachable over links, the document's own
    included, and group_key the group's smallest fingerprint. Texts without
    words (NULL and empty ones) all have fingerprint 0 and are linked like
    any other. Rows without an id take the smallest id of their group, or
    NULL if it has none.
    """
    prints = fingerprints(documents, shingle)
    codes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(links(codes, bits))
    grouped = codes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("group_key")
    )
    # Groups of one fingerprint need no second look; `grouped` has one row per fingerprint.
    smallest = grouped.groupBy("group_key").agg(F.min("least").alias("component_id"))
    group_of = grouped.select("fingerprint", "group_key").join(smallest, "group_key")
    return prints.join(group_of, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "group_key")

"""Find benchmark passages in training documents with a positional index.

The index is split by document: each shard holds, for every word that the
benchmark uses, the sorted positions of that word in the shard's documents.
A passage is found by taking the positions of its rarest word, moved back to
where the passage would start, and intersecting them with the positions of its
other words from rare to common.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import map_batches, stored
from snapmart.llm.repeats import covered, runs

#: Bytes of a text that stay: digits, a-z and everything beyond ASCII. A-Z
#: become a-z, all other bytes become spaces.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
#: Text of the benchmark that is sent to every task at once. A larger benchmark
#: is dealt into blocks of about this size, each searched in a pass of its own.
BLOCK_BYTES = 4 << 20

SHARD_SCHEMA = (
    "doc_ids array<bigint>, text_keys array<bigint>, n_words array<int>, starts array<int>, "
    "terms array<int>, ends array<int>, postings array<int>"
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class Passages:
    """The benchmark's distinct windows as word numbers, with their items."""

    terms: dict[bytes, int]
    windows: dict[tuple[int, ...], list[str]]

    @classmethod
    def of(cls, items: list[tuple[object, str | None]], window: int) -> Passages:
        terms: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = tuple(terms.setdefault(w, len(terms)) for w in words_of(text))
            for s in range(max(1, len(ids) - window + 1) if ids else 0):
                windows.setdefault(ids[s:s + window], set()).add("" if item is None else str(item))
        return cls(terms, {w: sorted(found) for w, found in windows.items()})


def index_shard(batch: pa.RecordBatch, terms: dict[bytes, int], gap: int) -> dict[str, list]:
    """The positional index of one batch of documents, as one row.

    Documents lie `gap` positions apart, so no window reaches from one into
    the next.
    """
    counts, starts, found, base = [], [], [], 0
    for text in batch.column("text").to_pylist():
        ids = np.array([terms.get(w, -1) for w in words_of(text)], dtype=np.int64)
        at = np.flatnonzero(ids >= 0)
        found.append(np.stack([ids[at], at + base]))
        counts.append(len(ids))
        starts.append(base)
        base += len(ids) + gap
    term, position = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    order = np.argsort(term, kind="stable")
    present, first = np.unique(term[order], return_index=True)
    return {
        "doc_ids": [batch.column("doc_id").to_pylist()], "text_keys": [batch.column("text_key").to_pylist()],
        "n_words": [counts], "starts": [starts], "terms": [present],
        "ends": [np.append(first[1:], len(term))], "postings": [position[order]],
    }


def occurrences(window: tuple[int, ...], postings: dict[int, np.ndarray], slop: int) -> np.ndarray:
    """Positions where the window starts. With `slop`, every word but the
    rarest may stand up to that many places off (a proximity match)."""
    if any(t not in postings for t in window):
        return np.zeros(0, np.int64)
    by_rarity = sorted(range(len(window)), key=lambda k: len(postings[window[k]]))
    starts = postings[window[by_rarity[0]]] - by_rarity[0]
    for k in by_rarity[1:]:
        if not len(starts):
            break
        places = postings[window[k]]
        at = np.searchsorted(places, starts + k - slop)
        near = places[np.minimum(at, len(places) - 1)]
        starts = starts[(near >= starts + k - slop) & (near <= starts + k + slop)]
    return starts


def search_shard(shard: dict[str, pa.Array], passages: Passages, slop: int) -> dict[str, list]:
    """Per document of the shard: words, words inside a match, matched items,
    and the ranges of words that the matches cover."""
    counts, starts, positions = (
        shard[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("n_words", "starts", "postings")
    )
    postings, begin = {}, 0
    for term, end in zip(shard["terms"].to_pylist(), shard["ends"].to_pylist()):
        postings[term] = positions[begin:end]
        begin = end
    edges = np.zeros(int(starts[-1] + counts[-1]) + 2 if len(starts) else 2, dtype=np.int32)
    items: list[set[str]] = [set() for _ in counts]
    for window, found in passages.windows.items():
        at = occurrences(window, postings, slop)
        if len(at):
            documents = np.searchsorted(starts, at, side="right") - 1
            inside = (documents >= 0) & (at + len(window) <= starts[documents] + counts[documents])
            at, documents = at[inside], documents[inside]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + len(window), -1)
            for d in np.unique(documents):
                items[d].update(found)
    inside_match = np.cumsum(edges) > 0
    hit = np.append(0, np.cumsum(inside_match))
    begins, ends = runs(inside_match)
    cuts = np.searchsorted(begins, starts[1:]) if len(starts) else []
    return {
        "doc_id": shard["doc_ids"].to_pylist(), "text_key": shard["text_keys"].to_pylist(), "n_words": counts,
        "n_hit": hit[starts + counts] - hit[starts], "items": [sorted(x - {""}) for x in items],
        "begins": [b - s for b, s in zip(np.split(begins, cuts), starts)],
        "ends": [e - s for e, s in zip(np.split(ends, cuts), starts)],
    }


def find_in_blocks(keyed: DataFrame, benchmark: DataFrame, blocks: int, window: int, slop: int) -> DataFrame:
    """`find_passages` for a benchmark of any size. Each block of items gives
    the ranges it covers; these are merged before words are counted."""
    context = keyed.sparkSession.sparkContext
    items = stored(benchmark.select("item_id", "text").distinct(), "benchmark-items")

    def found_in(block: int) -> DataFrame:
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        sent = context.broadcast(Passages.of([tuple(r) for r in chosen.collect()], window))

        def search(batch: pa.RecordBatch) -> dict[str, list] | None:
            if not batch.num_rows:
                return None
            shard = index_shard(batch, sent.value.terms, window + slop)
            return search_shard({c: pa.array(v[0]) for c, v in shard.items()}, sent.value, slop)

        found = stored(map_batches(
            keyed, search,
            "doc_id bigint, text_key bigint, n_words bigint, items array<string>, begins array<int>, ends array<int>",
        ), "benchmark-block")
        sent.destroy()
        return found

    def merge(batch: pa.RecordBatch) -> dict[str, list]:
        n_words, begins, ends, names = (batch.column(c).to_pylist() for c in ("n_words", "begins", "ends", "items"))
        return {
            "id": batch.column("doc_id"), "key": batch.column("text_key"),
            "hit": [int(covered(n, b, e).sum()) for n, b, e in zip(n_words, begins, ends)],
            "found": [sorted(set(x)) for x in names],
        }

    every = found_in(0)
    hits = every.where(F.size("begins") > 0)
    for block in range(1, blocks):
        hits = hits.union(found_in(block).where(F.size("begins") > 0))
    # Copies of a document have equal rows; one is enough.
    merged = map_batches(hits.distinct().groupBy("doc_id", "text_key", "n_words").agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("begins", "ends", "items")]
    ), merge, "id bigint, key bigint, hit bigint, found array<string>")
    return every.join(merged, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("found", F.array().cast("array<string>")).alias("items"),
    )


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0) -> DataFrame:
    """One row per document: n_words, n_hit (words inside an occurrence of any
    benchmark window), items (ids of the items found, sorted as text) and
    text_key (64-bit hash of the text).

    A window is `window` consecutive words of an item; a shorter item is one
    window. NULL and empty texts have no words, so they match nothing. An item
    without an id still marks words but is not listed; repeated items count
    once.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    if size > BLOCK_BYTES:
        return find_in_blocks(keyed, benchmark, -(-size // BLOCK_BYTES), window, slop)
    passages = Passages.of([tuple(r) for r in benchmark.select("item_id", "text").collect()], window)
    sent = documents.sparkSession.sparkContext.broadcast(passages)
    index = stored(
        map_batches(keyed, lambda batch: index_shard(batch, sent.value.terms, window + slop), SHARD_SCHEMA),
        "positional-index",
    )

    def search(batch: pa.RecordBatch) -> dict[str, list]:
        parts = [
            search_shard({c: batch.column(c)[i].values for c in batch.schema.names}, sent.value, slop)
            for i in range(batch.num_rows)
        ]
        return {k: [x for part in parts for x in part[k]] for k in parts[0]} if parts else None

    return map_batches(
        index, search, "doc_id bigint, text_key bigint, n_words bigint, n_hit bigint, items array<string>"
    )


def contaminated(matches: DataFrame, share: int = 20) -> DataFrame:
    """Add `contaminated`: at least one in `share` words lies in a match."""
    return matches.withColumn("contaminated", F.expr(f"n_hit > 0 AND {int(share)} * n_hit >= n_words"))

"""Align the tokens of two tokenizers, and count which tokens meet.

Tokenizer A is a byte-level BPE tokenizer (a `.json` file), B a piece tokenizer
(a `.model` file). Both read a text after one space. Where a token of each ends
at the same byte, the two are linked, and the text is cut into groups there.

The first pass over the documents aligns them and finds the distinct linked
pairs. A minimal perfect hash numbers the pairs, so their counts fit dense
vectors, one per part of the data, which are summed in a tree. The second pass
aligns the documents again and looks up the counts of their links.

Of two linked tokens the shorter one is the end of the longer one. So there are
fewer pairs than bytes in both vocabularies, however large the corpus is: the hash and
the counts can be sent to every task.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapmart.llm.common import stored
from snapmart.llm.minimal_hash import MinimalHash
from snapmart.llm.token_counts import byte_characters

#: White space as the tokenizers' patterns see it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Both tokenizers certainly start a token at a space that follows another character.
CUT = re.compile(rf"(?<=[^{WHITE}])(?= )")
#: Spaces at which they may not.
UNSURE = re.compile(rf"[{WHITE}] ")
#: Texts are aligned together up to about this many characters; a longer text alone.
CHARACTERS_AT_ONCE = 1 << 24
#: Distinct pieces that are encoded at once: the tokenizers' results take far more room than the ids kept.
PIECES_AT_ONCE = 1 << 13
#: Count vectors that are summed at once.
FAN_IN = 16


class AlignedTexts(NamedTuple):
    """Some texts as numbers of their distinct pieces, and the pieces aligned. A
    text without tokens has no pieces.

    `links` holds the linked token pairs of all pieces, A's id in the upper and
    B's in the lower 32 bits, and `owner` the piece of each. `groups` has the
    token ids of each piece, every group ended by a semicolon.
    """

    numbers: list[np.ndarray]
    n_a: np.ndarray
    n_b: np.ndarray
    links: np.ndarray
    owner: np.ndarray
    groups: list[str]


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and how many each list has."""
    sizes = np.array([len(i) for i in ids], dtype=np.int64)
    return np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum())), sizes


class Aligner:
    """Both tokenizers, with the bytes that each token stands for."""

    def __init__(self, a_path: str, b_path: str):
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_file=b_path)
        byte = {c: b for b, c in enumerate(byte_characters())}
        names = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.a_bytes[i] = bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))
        ]
        self.sizes = [np.array([len(x) for x in known], dtype=np.int64) for known in (self.a_bytes, self.b_bytes)]
        self.space = [self.b.piece_to_id("▁")]
        # An id with each sign that may follow it in `groups`.
        self.written = [f"{i}{sign}" for i in range(max(map(len, self.sizes))) for sign in ",|;"]

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Ids of A and of B for each piece, none where the tokens do not spell it
        byte by byte, and whether they do."""
        a = [e.ids for e in self.a.encode_batch_fast([f" {p}" for p in pieces], add_special_tokens=False)]
        b = [ids if p else self.space for p, ids in zip(pieces, self.b.encode(pieces, num_threads=1))]
        whole = "".join([f" {p}" for p in pieces]).encode()
        if all(b"".join(map(known.__getitem__, chain.from_iterable(x))) == whole for x, known in ((a, self.a_bytes), (b, self.b_bytes))):
            return a, b, [True] * len(pieces)
        spelled = [
            b"".join(map(self.a_bytes.__getitem__, i)) == b"".join(map(self.b_bytes.__getitem__, j)) == f" {p}".encode()
            for p, i, j in zip(pieces, a, b)
        ]
        a, b = ([ids if good else [] for ids, good in zip(x, spelled)] for x in (a, b))
        return a, b, spelled

    def align(self, pieces: list[str], numbers: list[np.ndarray], write: bool) -> AlignedTexts:
        """Align texts, given as numbers of their `pieces`. `groups` stays empty without `write`."""
        starts = range(0, max(1, len(pieces)), PIECES_AT_ONCE)
        odd, n_a, n_b, links, owner, groups = zip(*(self.align_pieces(pieces[i:i + PIECES_AT_ONCE], write) for i in starts))
        odd = np.concatenate(odd)
        if odd.any():
            numbers = [n[:0] if odd[n].any() else n for n in numbers]
        owner = [o + i for o, i in zip(owner, starts)]
        return AlignedTexts(numbers, *map(np.concatenate, (n_a, n_b, links, owner)), list(chain.from_iterable(groups)))

    def align_pieces(self, pieces: list[str], write: bool) -> tuple:
        """Which pieces the tokens do not spell, and the fields of `AlignedTexts` from `n_a` on."""
        of_a, of_b, spelled = self.encode(pieces) if pieces else ([], [], [])
        odd = ~np.array(spelled, dtype=bool)
        (a, n_a), (b, n_b) = _flat(of_a), _flat(of_b)
        a_end, b_end = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        at = np.searchsorted(a_end, b_end)
        b_last = a_end[at] == b_end
        a_last = np.zeros(len(a), dtype=bool)
        a_last[at[b_last]] = True
        links, owner = a[at[b_last]] << 32 | b[b_last], np.repeat(np.arange(len(pieces)), n_b)[b_last]
        if not write:
            return odd, n_a, n_b, links, owner, []
        # Ids as they are written: group by group, A's before B's.
        turn = np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1])
        signed = np.concatenate([3 * a + a_last, 3 * b + 2 * b_last])[np.argsort(turn, kind="stable")]
        texts = list(map(self.written.__getitem__, signed.tolist()))
        cuts = np.append(0, np.cumsum(n_a + n_b)).tolist()
        return odd, n_a, n_b, links, owner, ["".join(texts[i:j]) for i, j in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def worker_aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of this Python worker, which has one core: no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(a_path, b_path)


def cut(text: str) -> list[str]:
    """The text in pieces that both tokenizers read alone as they do in the whole,
    each without the space before it."""
    whole = f" {text}"
    return [p[1:] for p in CUT.split(whole)] if UNSURE.search(whole) else text.split(" ")


def aligned(texts: Iterable[str | None], aligner: Aligner, write: bool = True) -> Iterator[AlignedTexts]:
    """Align texts, some at a time, in order."""
    number: defaultdict[str, int] = defaultdict(count().__next__)
    group: list[np.ndarray] = []
    size = 0
    for text in texts:
        cuts = cut(text) if text else []
        group.append(np.fromiter(map(number.__getitem__, cuts), np.int64, len(cuts)))
        size += len(text or "")
        if size >= CHARACTERS_AT_ONCE:
            yield aligner.align(list(number), group, write)
            number, group, size = defaultdict(count().__next__), [], 0
    if group:
        yield aligner.align(list(number), group, write)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their counts."""
    distinct, at = np.unique(keys, return_inverse=True)
    total = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(total, at, counts)
    return distinct, total


def linked_pairs(documents: DataFrame, a_path: str, b_path: str, text: str = "text") -> DataFrame:
    """Linked pairs (`pair`, as in `AlignedTexts.links`) and how often they occur (`n`);
    a pair has one row for each batch of texts."""

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(a_path, b_path)
        for batch in batches:
            pairs, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for part in aligned(batch.column(0).to_pylist(), aligner, write=False):
                seen = np.bincount(np.concatenate(part.numbers), minlength=len(part.n_a))
                found, n = _summed(part.links, seen[part.owner])
                pairs.append(found[n > 0])
                counts.append(n[n > 0])
            found, n = _summed(np.concatenate(pairs), np.concatenate(counts))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pair", "n"])

    return documents.select(text).mapInArrow(count_links, "pair long, n long")


def count_vector(pairs: DataFrame, numbers: MinimalHash) -> np.ndarray:
    """How often each numbered pair occurs: one dense vector for each part of
    `pairs`, then sums of up to FAN_IN vectors until one is left."""
    sent = pairs.sparkSession.sparkContext.broadcast(numbers)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value), dtype=np.int64)
        for batch in batches:
            np.add.at(total, sent.value.number(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    def add(vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v, dtype=np.int64) for v in vectors.column("counts").to_pylist())
        return pa.table({"branch": vectors.column("branch")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    parts = pairs.rdd.getNumPartitions()
    vectors = pairs.mapInArrow(fill, "counts binary").select(F.spark_partition_id().alias("branch"), "counts")
    while parts > 1:
        parts = -(-parts // FAN_IN)
        vectors = vectors.withColumn("branch", F.col("branch") % parts).groupBy("branch").applyInArrow(add, "branch int, counts binary")
    found = vectors.first()
    return np.frombuffer(found.counts, dtype=np.int64) if found else np.zeros(len(numbers), dtype=np.int64)


def alignment(documents: DataFrame, a_path: str, b_path: str, text: str = "text") -> Column:
    """A column over `documents` that tells how the tokens of both tokenizers meet.

    Fields: `n_a` and `n_b` (tokens), `n_links`, `groups` (ids like
    `a1,a2|b1;a3|b2,b3`), `n_best` (links whose pair is the most frequent one of
    its B token in all documents, ties included) and `count_sum` (over the links, how
    often their pair is linked in all documents). A text that is NULL or empty, or that
    the tokens do not spell byte by byte, has no tokens: zeros and ''.
    """
    pairs = stored(linked_pairs(documents, a_path, b_path, text), "linked-pairs")
    distinct = pairs.select("pair").distinct().toArrow().column("pair").to_numpy()
    numbers = MinimalHash(np.sort(distinct))
    counts = count_vector(pairs, numbers)
    best = np.zeros(int((numbers.keys & 0xFFFFFFFF).max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(best, numbers.keys & 0xFFFFFFFF, counts)
    sent = documents.sparkSession.sparkContext.broadcast((numbers, counts, best))

    @F.arrow_udf("n_a long, n_b long, n_links long, groups string, n_best long, count_sum long")
    def look_up(texts: pa.Array) -> pa.Array:
        numbers, counts, best = sent.value
        sums, groups = [np.empty((0, 5), dtype=np.int64)], []
        for part in aligned(texts.to_pylist(), worker_aligner(a_path, b_path)):
            found = counts[numbers.number(part.links)]
            of_piece = np.stack([part.n_a, part.n_b, *np.zeros((3, len(part.n_a)), dtype=np.int64)], axis=1)
            np.add.at(of_piece[:, 2], part.owner, 1)
            np.add.at(of_piece[:, 3], part.owner, found == best[part.links & 0xFFFFFFFF])
            np.add.at(of_piece[:, 4], part.owner, found)
            sums.append(np.array([of_piece[n].sum(axis=0) for n in part.numbers]))
            groups += ["".join(map(part.groups.__getitem__, n.tolist()))[:-1] for n in part.numbers]
        total = np.concatenate(sums)
        return pa.StructArray.from_arrays(
            [*(pa.array(total[:, k]) for k in range(3)), pa.array(groups, pa.string()), *(pa.array(total[:, k]) for k in (3, 4))],
            names=["n_a", "n_b", "n_links", "groups", "n_best", "count_sum"],
        )

    return look_up(text)

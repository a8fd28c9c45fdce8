"""Encode texts to token ids with a word-end BPE tokenizer, and decode them.

Frequent words of the corpus are compiled with their ids into a shared-suffix
automaton (`lexicon`) that every worker memory-maps. Words it lacks are merged
by the tokenizer's own rules, so the lexicon's size changes the speed but no
id.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from array import array

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapmart.llm import lexicon
from snapmart.llm.token_counts import LETTERS, NUMBERS, WHITE, byte_characters

#: Word pattern of the tokenizer, applied to lower-cased text.
WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{WHITE}{LETTERS}{NUMBERS}]+")
#: Characters that `WORDS` and `str.split` treat as the tokenizer does; it takes
#: texts with any other itself. (`str.split` also splits at U+001C to U+001F.)
SETTLED = re.compile(r"[\x00-\x1b\x20-\u024f\u2010-\u2027\u20ac\u2122]*")
#: Most frequent words compiled into the lexicon; more words, more memory.
LEXICON_WORDS = 1 << 16
#: Pieces kept per task, and the longest one worth keeping.
MAX_KEPT_WORDS = 250_000
MAX_KEPT_LENGTH = 64
#: Texts whose words or ids are held at once.
TEXTS_AT_ONCE = 1000


class WordCodec(dict):
    """Ids of the pieces between white space met so far, as little-endian
    unsigned 32-bit numbers. A missing piece is split into words, which are
    looked up in the lexicon, then merged."""

    def __init__(self, path: str, block: bytes | None = None):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.lexicon = lexicon.Lexicon(block) if block else None
        self.characters = byte_characters()
        vocabulary = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.names = [vocabulary.get(i, "") for i in range(max(vocabulary) + 1)]
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = {t.content: array("I", [i]).tobytes() for i, t in special.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def merge(self, word: str) -> list[int]:
        """Ids of one word by the tokenizer's merge rules."""
        plain = word.isascii() and word.isprintable()  # such bytes stand for themselves
        mapped = word if plain else "".join([self.characters[b] for b in word.encode()])
        return [t.id for t in self.tokenizer.model.tokenize(mapped)]

    def word_ids(self, word: str) -> list[int]:
        found = self.lexicon.get(word.encode()) if self.lexicon else None
        return self.merge(word) if found is None else found

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", [i for word in WORDS.findall(piece) for i in self.word_ids(word)]).tobytes()
        if len(piece) <= MAX_KEPT_LENGTH:
            if len(self) >= MAX_KEPT_WORDS:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a special token's string is that token."""
        if not text:
            return b""
        if self.split and "<|" in text and self.split.search(text):
            parts = self.split.split(text)
            return b"".join([self.special[p] if p in self.special else self.encode(p) for p in parts])
        if not SETTLED.fullmatch(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.lower().split()))

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces: what the tokenizer, which has no decoder, gives."""
        return " ".join(map(self.names.__getitem__, array("I", ids)))


def frequent_words(documents: DataFrame, path: str, limit: int, text: str = "text") -> dict[bytes, list[int]]:
    """The `limit` most frequent words of all texts with their ids. Words are
    counted per partition before they are shuffled."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(i, 4 * TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, 4 * TEXTS_AT_ONCE))
        for part in parts:
            pieces: Counter[str] = Counter()
            for t in part.column(0).to_pylist():
                if t:
                    pieces.update(t.lower().split())
            seen: Counter[str] = Counter()
            for piece, n in pieces.items():
                for word in WORDS.findall(piece):
                    seen[word] += n
            short = [w for w in seen if len(w) <= MAX_KEPT_LENGTH]
            yield pa.RecordBatch.from_arrays(
                [pa.array(short, pa.string()), pa.array([seen[w] for w in short], pa.int64())], ["word", "n"]
            )

    top = (
        documents.select(text).mapInArrow(count, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    )
    codec = WordCodec(path)
    return {r.word.encode(): codec.merge(r.word) for r in top.select("word").toLocalIterator()}


def token_ids(
    documents: DataFrame, path: str, text: str = "text", lexicon_words: int = LEXICON_WORDS, decoded: bool = False
) -> Column:
    """A column over `documents` with the fields `ids`, the text's token ids as
    little-endian unsigned 32-bit numbers, and `decoded`, the text decoded from
    them (NULL unless asked for). NULL and empty texts have no ids and decode
    to ''."""
    block = lexicon.build(frequent_words(documents, path, lexicon_words, text))
    sent = documents.sparkSession.sparkContext.broadcast(block)

    # One function gives both fields: Spark would run two chained ones on the
    # text twice. The codec and all it keeps go when the task ends.
    @F.pandas_udf("ids binary, decoded string")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = WordCodec(path, sent.value)
        for texts in (p[i:i + TEXTS_AT_ONCE] for p in parts for i in range(0, len(p), TEXTS_AT_ONCE)):
            ids = [codec.encode(t) for t in texts]
            back = [codec.decode(i) if decoded else None for i in ids]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(back, dtype=object)})

    return encode(F.col(text))

"""Count a byte-level BPE tokenizer's tokens without building them.

The tokenizer is compiled into a deterministic transducer that reads a text word
by word, as the tokenizer's own pattern splits it. Each transition carries the
number of tokens that its word emits and is compiled when first taken.

A long text is cut into chunks. Wherever white space follows another
character, a word boundary is certain whatever came before, so a chunk's map
from entry state to exit state and count is settled by the few characters
before its first such place. Chunk maps compose associatively; a prefix scan
over them gives the count of the whole.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters whose class no version of the Unicode tables disputes. Only texts of
#: these are split here; the tokenizer itself takes the others.
SETTLED = re.compile(r"[\x00-\u024f\u2010-\u2027\u20ac\u2122]*")
#: Letters, numbers and white space among them, spelled out since `\w` and `\s`
#: differ between pattern libraries.
LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"
NUMBERS = r"0-9\xb2\xb3\xb9\xbc-\xbe"
WHITE = r"\t-\r \x85\xa0"
#: The word pattern of byte-level BPE tokenizers of this family.
WORDS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{WHITE}{LETTERS}{NUMBERS}]+"
    rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
BOUNDARY = re.compile(rf"(?<=[^{WHITE}])(?=[{WHITE}])")
LAST_BOUNDARY = re.compile(rf"(?s).*[^{WHITE}](?=[{WHITE}])")
#: Transitions kept per Python worker, and the longest word worth keeping.
MAX_TRANSITIONS = 500_000
MAX_KEPT_WORD = 64
CHUNK = 1 << 16


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    table = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}
    return [table[b] for b in range(256)]


class ChunkMap(NamedTuple):
    """What a chunk does to any state it is entered with.

    `head` is the text up to the first certain boundary, `count` the tokens
    after it, `tail` the text since the last one. `settled` is False while
    the chunk has no certain boundary; then all of it is `head`.
    """

    head: str
    count: int
    tail: str
    settled: bool


class Transitions(dict):
    """Tokens emitted on each word; a missing one is compiled on demand."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.characters = byte_characters()

    def __missing__(self, word: str) -> int:
        emitted = len(self.model.tokenize("".join([self.characters[b] for b in word.encode()])))
        if len(word) <= MAX_KEPT_WORD:
            if len(self) >= MAX_TRANSITIONS:
                self.clear()
            self[word] = emitted
        return emitted


class CountingTransducer:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.emitted = Transitions(self.tokenizer)

    def run(self, text: str) -> int:
        """Tokens of a text that begins and ends at word boundaries."""
        return sum(map(self.emitted.__getitem__, WORDS.findall(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = BOUNDARY.search(chunk)
        if not first:
            return ChunkMap(chunk, 0, "", False)
        last = LAST_BOUNDARY.search(chunk).end()
        return ChunkMap(chunk[:first.start()], self.run(chunk[first.start():last]), chunk[last:], True)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        if not left.settled:
            return ChunkMap(left.head + right.head, right.count, right.tail, right.settled)
        if not right.settled:
            return left._replace(tail=left.tail + right.head)
        return ChunkMap(left.head, left.count + self.run(left.tail + right.head) + right.count, right.tail, True)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a special token's string counts as one."""
        if not text:
            return 0
        if any(s in text for s in self.special):
            parts = self.split.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        if not SETTLED.fullmatch(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(text) <= CHUNK:
            return self.run(text)
        pieces = (text[i:i + CHUNK] for i in range(0, len(text), CHUNK))
        whole = reduce(self.compose, map(self.chunk_map, pieces))
        return self.run(whole.head) + whole.count + self.run(whole.tail)


_compiled: dict[str, CountingTransducer] = {}


def transducer(path: str) -> CountingTransducer:
    """The tokenizer's transducer, one per Python worker."""
    if path not in _compiled:
        _compiled[path] = CountingTransducer(path)
    return _compiled[path]


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) to each document.

    NULL and empty texts have 0 of both. Columns of these names are replaced.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        count = transducer(tokenizer_path).count
        return pd.Series([count(t) for t in texts], dtype="int64")

    return documents.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_tokens": tokens(text),
    }).withColumn("over_limit", F.col("n_tokens") > limit)

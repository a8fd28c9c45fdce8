"""A minimal acyclic automaton that maps frequent words to token ids.

Words share their endings as well as their beginnings: states with equal
futures are one state. Every edge knows how many words precede it in its
state, so the sum along a word's path is the word's number, and the ids of all
words lie in one array in that order. The automaton is a flat block of bytes
that a worker maps into memory.
"""

from __future__ import annotations

import mmap
import struct
import tempfile
from array import array


def build(words: dict[bytes, list[int]]) -> bytes:
    """Compile words and their ids. Layout, as unsigned 32-bit numbers: five
    section lengths; first edge of each state (doubled, plus 1 if a word ends
    there); targets; numbers of words before each edge; first id of each
    word; ids. The edges' byte labels come last."""
    ordered = sorted(words)
    known: dict[tuple, int] = {}  # (final, edges) -> state
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    sizes: list[int] = []  # words that can be read from each state

    def freeze(final: bool, edges: list[tuple[int, int]]) -> int:
        key = final, tuple(edges)
        if key not in known:
            known[key] = len(states)
            states.append(key)
            sizes.append(final + sum(sizes[target] for _, target in edges))
        return known[key]

    # The path of the last word is open; what lies below the shared beginning
    # of the next word can no longer change and is frozen.
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], freeze(final, edges)))

    for word in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    root = freeze(*path[0])

    first, targets, before, labels = array("I"), array("I"), array("I"), bytearray()
    for final, edges in states:
        first.append(2 * len(labels) + final)
        count = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            before.append(count)
            count += sizes[target]
    first.append(2 * len(labels))
    starts, ids = array("I", [0]), array("I")
    for word in ordered:
        ids.extend(words[word])
        starts.append(len(ids))
    sections = [first, targets, before, starts, ids]
    return struct.pack("<6I", root, *map(len, sections)) + b"".join(s.tobytes() for s in sections) + bytes(labels)


ONE_BYTE = [bytes([b]) for b in range(256)]
#: Length of the beginnings whose states are kept at hand. Most words that the
#: lexicon lacks are told by theirs, without a walk.
BEGINNING = 6


class Lexicon:
    """Read-only view of a compiled lexicon in a memory-mapped temporary file,
    which disappears with the process."""

    def __init__(self, block: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(block)
            file.flush()
            self.file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, *lengths = struct.unpack_from("<6I", self.file)
        numbers, at = memoryview(self.file), 24
        views = []
        for n in lengths:
            views.append(numbers[at:at + 4 * n].cast("I"))
            at += 4 * n
        self.first, self.targets, self.before, self.starts, self.ids = views
        self.labels = at
        self.beginnings = self._beginnings()

    def _beginnings(self) -> dict[bytes, tuple[int, int]]:
        """State and word number after each beginning of `BEGINNING` bytes."""
        reached = {b"": (self.root, 0)}
        for _ in range(BEGINNING):
            reached = {
                begun + ONE_BYTE[self.file[self.labels + edge]]: (self.targets[edge], number + self.before[edge])
                for begun, (state, number) in reached.items()
                for edge in range(self.first[state] >> 1, self.first[state + 1] >> 1)
            }
        return reached

    def get(self, word: bytes) -> list[int] | None:
        """Token ids of a word, or None if the lexicon lacks it."""
        state, number = self.root, 0
        if len(word) >= BEGINNING:
            begun = self.beginnings.get(word[:BEGINNING])
            if begun is None:
                return None
            state, number = begun
            word = word[BEGINNING:]
        for label in word:
            begin, end = self.first[state] >> 1, self.first[state + 1] >> 1
            edge = self.file.find(ONE_BYTE[label], self.labels + begin, self.labels + end) - self.labels
            if edge < 0:
                return None
            number += self.before[edge]
            state = self.targets[edge]
        if not self.first[state] & 1:
            return None
        return self.ids[self.starts[number]:self.starts[number + 1]].tolist()

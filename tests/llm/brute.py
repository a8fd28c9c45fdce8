"""Plain single-machine versions of the corpus operators, to compare with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if n[t] > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated),
    )


def repeated_bytes(rows, length):
    starts = Counter(d[i:i + length] for _, t in rows for d in [(t or "").encode()] for i in range(len(d) - length + 1))
    out = []
    for doc, t in rows:
        d = (t or "").encode()
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if starts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((doc, len(d), sum(gone), runs, sha(bytes(b for b, g in zip(d, gone) if not g))))
    return out


def repeated_words(rows, window):
    first = {}
    texts = [(doc, WORD.findall(t or "")) for doc, t in rows]
    for doc, words in sorted(texts, key=lambda x: (x[0] is None, x[0] or 0)):
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), (doc, i))
    out = []
    for doc, words in texts:
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] != (doc, i):
                gone[i:i + window] = [True] * window
        out.append((doc, len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone) if not g))))
    return out


def fingerprint(text, shingle):
    words = WORD.findall(lower(text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows, shingle, bits):
    prints = [fingerprint(t, shingle) for _, t in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                parent[find(i)] = find(j)
    members = defaultdict(list)
    for i, (doc, _) in enumerate(rows):
        members[find(i)].append(doc)
    return [
        (doc, f"{prints[i]:016x}", min((m for m in members[find(i)] if m is not None), default=None))
        for i, (doc, _) in enumerate(rows)
    ]


def passages(rows, benchmark, window):
    windows = defaultdict(set)
    for item, text in benchmark:
        words = TERM.findall(lower(text or ""))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows[tuple(words[i:i + window])].add(item)
    out = []
    for doc, text in rows:
        words, hit, items = TERM.findall(lower(text or "")), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                found = windows.get(tuple(words[i:i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        out.append((doc, len(words), len(hit), len(names), sha(",".join(names)), len(hit) > 0 and 20 * len(hit) >= len(words)))
    return out

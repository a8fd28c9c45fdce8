"""Token alignment against aligning whole texts token by token, and the minimal
perfect hash against a dictionary."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapmart.llm import jobs, token_alignment
from snapmart.llm.common import read_table, tokenizer_file
from snapmart.llm.minimal_hash import MinimalHash
from snapmart.llm.token_counts import byte_characters

ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b   ", "\n", "\n a\n\n  b \n", "tab\t x \t y", "a\xa0 b", "a \xa0b　 c",
    "<|endoftext|> </s> <s> <unk>", "▁ a▁b", "x\x00y", "é à 中文 字 🙂🙂 ok", "don't WE'LL 12345 --- ...", "word " * 3000, "a\r\nb\x1c c", "﷽ ﬁ Å",
]


def plain_alignment(texts):
    """Links and groups of each text, from the tokens of the whole text."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    byte = {c: n for n, c in enumerate(byte_characters())}
    out = []
    for text in texts:
        data = f" {text}".encode()
        found = a.encode(f" {text}", add_special_tokens=False) if text else None
        ids = [found.ids, b.encode(text)] if text else [[], []]
        parts = [
            [bytes(byte[c] for c in t) for t in found.tokens] if text else [],
            [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids[1] for p in [b.id_to_piece(i)]],
        ]
        if not text or any(b"".join(p) != data for p in parts):
            out.append((0, 0, [], ""))
            continue
        ends = [dict(zip(np.cumsum([len(x) for x in p]).tolist(), range(len(p)))) for p in parts]
        links, groups, last = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end], ends[1][end]
            links.append((ids[0][i], ids[1][j]))
            groups.append(",".join(map(str, ids[0][last[0]:i + 1])) + "|" + ",".join(map(str, ids[1][last[1]:j + 1])))
            last = i + 1, j + 1
        out.append((len(ids[0]), len(ids[1]), links, ";".join(groups)))
    return out


def expected_rows(texts):
    found = plain_alignment(texts)
    count = Counter(link for _, _, links, _ in found for link in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [
        (n_a, n_b, len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), groups)
        for n_a, n_b, links, groups in found
    ]


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    rows = [*enumerate(ODD_TEXTS), (0, "a"), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(7).selectExpr("*", "1 AS n_a", "2 AS pair")
    out = token_alignment.alignment(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    got = [(r.doc_id, r.text, *[r.out[k] for k in ("n_a", "n_b", "n_links", "n_best", "count_sum", "groups")])
           for r in docs.withColumn("out", out).collect()]
    assert Counter(got) == Counter((*r, *e) for r, e in zip(rows, expected_rows([t for _, t in rows])))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    out = token_alignment.alignment(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert docs.select(out.alias("out")).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_job(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    expected = [
        (doc, n_a, n_b, n, n, n_best, total, hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
        for (doc, _), (n_a, n_b, n, n_best, total, groups) in zip(rows, expected_rows([t for _, t in rows]))
    ]
    assert Counter(map(tuple, jobs.aligned_tokens(spark, folder).collect())) == Counter(expected)


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5000, 200_000])
def test_minimal_hash(n):
    keys = np.unique(np.random.default_rng(n).integers(-(1 << 62), 1 << 62, n))
    numbers = MinimalHash(keys)
    assert len(numbers) == len(keys) and sorted(numbers.number(keys)) == list(range(len(keys)))
    assert (numbers.number(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()

"""The corpus jobs against plain versions of the same rules, over a small
corpus and over one with NULLs, repeated rows and repeated ids."""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter, defaultdict

import brute
import pytest
from tokenizers import Tokenizer

from snapmart.llm import decontamination, jobs
from snapmart.llm.common import read_table, tokenizer_file


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def rows(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def same(frame, expected):
    assert Counter(map(tuple, frame.collect())) == Counter(expected)


def test_quality_counts(spark, folder, rows):
    report = jobs.quality_report(spark, folder)
    expected = []
    for doc, text in rows:
        c = brute.counts(text)
        expected.append((doc, *c, c[0] < 50 or 100 * c[4] > 50 * c[0]))
    same(report.drop("kept"), expected)
    assert report.where("base_failed AND kept").isEmpty()


def test_repeated_bytes(spark, folder, rows):
    same(jobs.repeated_bytes(spark, folder), brute.repeated_bytes(rows, 400))


def test_repeated_words(spark, folder, rows):
    same(jobs.repeated_words(spark, folder), brute.repeated_words(rows, 20))


def test_duplicate_groups(spark, folder, rows):
    same(jobs.duplicate_groups(spark, folder), brute.groups(rows, 3, 3))


def test_benchmark_matches(spark, folder, rows):
    benchmark = [tuple(r) for r in read_table(spark, folder, "benchmark").select("item_id", "text").collect()]
    same(jobs.benchmark_matches(spark, folder), brute.passages(rows, benchmark, 13))


def test_benchmark_in_blocks(spark, folder, rows, monkeypatch):
    benchmark = [tuple(r) for r in read_table(spark, folder, "benchmark").select("item_id", "text").collect()]
    size = sum(len((text or "").encode()) for _, text in benchmark)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", size // 3 + 1)
    same(jobs.benchmark_matches(spark, folder), brute.passages(rows, benchmark, 13))


def test_encoded_documents(spark, folder, rows):
    library = Tokenizer.from_file(tokenizer_file(jobs.WORD_BPE))
    expected = []
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((doc, len(ids), brute.sha(struct.pack(f"<{len(ids)}I", *ids)), brute.sha(decoded)))
    same(jobs.encoded_documents(spark, folder), expected)


def test_token_counts(spark, folder, rows):
    library = Tokenizer.from_file(tokenizer_file(jobs.BYTE_BPE))
    counts = [len(library.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    same(
        jobs.document_token_counts(spark, folder),
        [(doc, len((t or "").encode()), n, n > 1024) for (doc, t), n in zip(rows, counts)],
    )


def test_document_shards(spark, folder, rows):
    shards = jobs.document_shards(spark, folder).collect()
    same_key, slots = defaultdict(set), defaultdict(list)
    for r in shards:
        same_key[r.doc_id].add((r.shard, r.grown_shard))
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24) and r.law == "key"
    assert all(len(s) == 1 for s in same_key.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in shards) == Counter(
        (doc, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for doc, t in rows
    )


def test_conversation_digests(spark, folder):
    table = read_table(spark, folder, "conversations")
    turns = defaultdict(list)
    for r in table.collect():
        turns[r.conv_id].append((r.turn is not None, r.turn, r.role or "", r.text or ""))
    expected = []
    for conv, said in turns.items():
        said.sort(key=lambda t: (t[0], t[1] or 0, t[2], t[3]))
        learned = "".join(text for _, _, role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, _, role, text in said)
        expected.append((conv, len(said), brute.sha(whole), len(learned), brute.sha(learned)))
    same(jobs.conversation_digests(table).drop("formatted_chars"), expected)


def test_url_verdicts(spark, folder):
    def judge(url):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
            host, rest = brute.lower(rest[:cut]), rest[cut:]
            path = rest[:min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
        fits = [
            (h + p, v) for h, p, v in jobs.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        return (host, path, *max(fits, key=lambda f: len(f[0]), default=(None, "allow")))

    pages = read_table(spark, folder, "pages").select("page_id", "url").collect()
    same(jobs.url_verdicts(spark, folder), [(r.page_id, *judge(r.url)) for r in pages])

"""Byte-level deduplication where very many texts share a passage."""

from __future__ import annotations

import random

import brute

from snapmart.llm import suffix_dedup


def test_passage_shared_by_many_different_texts(spark, monkeypatch):
    """The texts are random letters, made up for this test."""
    monkeypatch.setattr(suffix_dedup, "CROWD", 20)
    draw = random.Random(5)

    def letters(n):
        return "".join(draw.choices("abcdefgh ", k=n))

    passage, tail = letters(460), letters(150)
    rows = [(i, letters(draw.randrange(300)) + passage + (tail if i % 9 == 0 else "") + letters(200)) for i in range(120)]
    rows += [(200, letters(900)), (201, passage[:399]), (202, passage[30:430]), (203, rows[0][1]), (204, None), (205, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)

    # Anchors of the passage do not gather the texts around them in one task.
    crowded = suffix_dedup.crowded_anchors(documents, 400)
    data = passage.encode()
    place, _, _ = suffix_dedup.text_anchors(data, 400)
    assert set(suffix_dedup.anchor_hashes(data, place, 400).tolist()) <= set(crowded.tolist())

    removed = {
        r.text: (r.n_bytes, sum(r.ends) - sum(r.starts), len(r.starts), brute.sha(bytes(r.kept)))
        for r in suffix_dedup.remove_repeated_bytes(documents, 400).join(
            documents.selectExpr("unhex(md5(text)) AS key", "text").distinct(), "key"
        ).collect()
    }
    assert {(doc, *removed[text]) for doc, text in rows if text is not None} == {
        r for r in brute.repeated_bytes(rows, 400) if r[0] != 204
    }

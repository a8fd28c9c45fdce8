"""The corpus pipeline, stage by stage and as a whole."""

from __future__ import annotations

import os
import struct

import brute
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from snapmart.llm.common import read_table, tokenizer_file
from snapmart.llm.jobs import WORD_BPE


#: Names that the stages use for their own columns.
EXTRA = ["row", "kept", "base_failed", "n_words", "counts", "key", "own_key", "first_id", "n_removed", "id", "text_key", "_id", "_text"]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = read_table(spark, folder, "documents")
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in EXTRA])
    columns = docs.columns
    benchmark = [tuple(r) for r in read_table(spark, folder, "benchmark").select("item_id", "text").collect()]

    good = corpus_pipeline.keep_good_documents(spark, docs, folder).checkpoint()
    assert good.columns == columns
    kept = good.collect()
    assert kept and all(brute.counts(r.text)[0] >= 50 for r in kept)

    single = corpus_pipeline.keep_one_of_each_group(spark, good, folder).checkpoint()
    assert single.columns == columns
    rows = [(r.doc_id, r.text) for r in single.collect()]
    assert len({g for *_, g in brute.groups([(r.doc_id, r.text) for r in kept], 3, 3)}) <= len(rows)
    prints = [int(p, 16) for _, p, _ in brute.groups(rows, 3, 3)]
    assert all((a ^ b).bit_count() > 3 for i, a in enumerate(prints) for b in prints[:i])

    cut = corpus_pipeline.cut_repeated_passages(spark, single, folder).checkpoint()
    assert cut.columns == columns
    expected = {(doc, left) for doc, words, gone, left in brute.repeated_words(rows, 20) if gone < words or not words}
    got = cut.collect()
    assert {(r.doc_id, brute.sha(" ".join(brute.WORD.findall(r.text or "")))) for r in got} == expected
    assert all(r.n_chars == len(r.text) for r in got if r.text != dict(rows).get(r.doc_id))

    clean = corpus_pipeline.drop_benchmark_passages(spark, cut, folder)
    assert clean.columns == columns
    assert all(r[name] == f"{name}{r.doc_id}" for r in clean.collect() for name in EXTRA)
    bad = {p[0] for p in brute.passages([(r.doc_id, r.text) for r in got], benchmark, 13) if p[-1]}
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r.doc_id for r in got if r.doc_id not in bad)


def test_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert encoded and all(len(r.ids) == 4 * r.n_tokens for r in encoded)
    library = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    for r in encoded:
        assert r.decoded == library.decode(struct.unpack(f"<{r.n_tokens}I", r.ids), skip_special_tokens=False)

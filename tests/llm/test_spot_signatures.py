"""Spot signatures against a plain version of the same chains, and the search for
similar texts against comparing all pairs."""

import random
import re

from pyspark.sql import functions as F

from snapmart.llm.spot_signatures import COMMON_WORDS, fingerprint, likeness, signatures, similar_texts


def plain_chains(text: str | None) -> set:
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    spots = [(words[i - 1] if i else "", w) for i, w in enumerate(words) if w not in COMMON_WORDS]
    chains = {(b, w, spots[k + 1][1]) for k, (b, w) in enumerate(spots[:-1]) if b in COMMON_WORDS}
    return chains or {tuple(words)}


def random_text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "of", "and", "le", *"abcdefghij"]) for _ in range(n))


def test_likeness_is_that_of_the_chains(spark):
    rng = random.Random(5)
    texts = [None, "", "...", "the", "The Cat sat", "cat, sat!", "of the cat of sat"] + [random_text(rng, rng.randrange(40)) for _ in range(30)]
    rows = [(i, j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    # A column that the operator might also use keeps its values.
    pairs = spark.createDataFrame(rows, "i int, j int, a string, b string").withColumn("word", F.lit(1))
    got = pairs.select("*", signatures("a").alias("sa"), signatures("b").alias("sb")).select(
        "*", likeness("sa", "sb", 0.0).alias("alike"), likeness("sa", "sb", 0.5).alias("pruned"),
        fingerprint("sa").alias("fa"), fingerprint("sb").alias("fb"),
    ).collect()
    assert len(got) == len(rows)
    for r in got:
        a, b = plain_chains(r.a), plain_chains(r.b)
        alike = len(a & b) / len(a | b)
        assert abs(r.alike - alike) < 1e-12 and r.pruned == (r.alike if r.alike >= 0.5 else 0)
        assert (r.fa == r.fb) == (a == b) and len(r.fa) == 8 * len(a) and r.word == 1


def test_search_finds_every_similar_text(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(40):
        words = random_text(rng, rng.randrange(60, 200)).split()
        for _ in range(4):  # copies with up to five words changed
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [*enumerate(texts), (None, texts[0]), (500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {(r.query_key, r.doc_id): r.likeness for r in similar_texts(docs.where("doc_id % 3 = 0 OR doc_id > 499"), docs).collect()}
    sets = {i: plain_chains(t) for i, t in rows if i is not None}
    expected = {
        (i, j): len(a & b) / len(a | b) for i, a in sets.items() if i % 3 == 0 or i > 499 for j, b in sets.items()
        if len(a & b) >= 0.8 * len(a | b)
    }
    assert got.keys() == expected.keys() and len(got) > 80
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)
    assert similar_texts(docs.where("false"), docs).isEmpty()

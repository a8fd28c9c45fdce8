"""Fingerprints that compare texts by what follows their common words.

Spot signatures (Theobald, Siddharth and Paepcke, 2008): every place where a
content word follows a common word starts a chain of content words, common
words between them left out. Running text is full of such places; menus,
headings and lists have few. The set of a text's chains is its fingerprint, and
two texts are as alike as the Jaccard similarity of their sets.

To find all texts like some given ones, sets are partitioned by length: a set
can only be alike enough to sets of its own or a neighbouring length band. Inside
a band, candidates share one of the few signatures that a pair alike enough must
share, and the others are never compared. Built from DataFrame functions only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be but by for from had has have in is it not of on or that the this to was with "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une "
    "als auch auf das dem den der des die ein eine einer es für im ist mit nicht sich und von zu "
    "al como con del el lo los las más no para por su una y"
).split()
#: Likeness below this counts as none.
LEAST_LIKENESS = 0.05


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def signatures(text: Column | str) -> Column:
    """The text's signatures as a sorted array of distinct 32-bit numbers.

    Words are runs of letters and digits, lower-cased. A text without any chain
    (NULL, empty, or without common words) has one signature that stands for
    all its words, so only texts of the same words share it.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def number(word: Column) -> Column:
        """A word's hash without its sign; common words are negative."""
        h = F.shiftrightunsigned(F.xxhash64(word), 1)
        return F.when(word.isin(*COMMON_WORDS), -h - 1).otherwise(h)

    def contents(numbers: Column) -> Column:
        """The content words, each with the word before it."""
        before = F.concat(F.array(F.lit(0).cast("long")), numbers)
        pairs = F.zip_with(numbers, before, lambda w, b: F.struct(w.alias("word"), b.alias("before")))
        return F.filter(pairs, lambda p: p["word"] >= 0)

    def chains(found: Column) -> Column:
        chain = F.zip_with(
            found, F.slice(found, 2, F.size(found)),
            lambda p, then: F.when(
                (p["before"] < 0) & then["word"].isNotNull(), F.xxhash64(p["before"], p["word"], then["word"])
            ),
        )
        return F.filter(chain, lambda c: c.isNotNull())

    def short(c: Column) -> Column:
        return (F.shiftrightunsigned(c, 32) - F.lit(1 << 31)).cast("int")

    def of_words(w: Column) -> Column:
        spots = _bind(F.transform(w, number), lambda numbers: _bind(contents(numbers), chains))
        return _bind(spots, lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(F.xxhash64(w))))

    return F.array_sort(F.array_distinct(F.transform(_bind(words, of_words), short)))


def fingerprint(found: Column | str) -> Column:
    """Signatures as text: eight hexadecimal digits each."""
    digits = F.transform(found, lambda s: F.lpad(F.lower(F.hex(s.cast("long") + F.lit(1 << 31))), 8, "0"))
    return F.array_join(digits, "")


def likeness(a: Column | str, b: Column | str, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two texts' signatures, 0 if it is below `least`.

    Sets whose lengths alone rule out `least` are not compared.
    """
    def compared(common: Column) -> Column:
        alike = common / (F.size(a) + F.size(b) - common)
        return F.when(alike >= least, alike).otherwise(0.0)

    longest = F.greatest(F.size(a), F.size(b))
    return F.when(F.least(F.size(a), F.size(b)) < longest * least, 0.0).otherwise(
        _bind(F.size(F.array_intersect(a, b)), compared)
    )


def similar_texts(queries: DataFrame, documents: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents at least `least` alike to a query: query_key, key and likeness.

    Both tables have `key` and `text`. A pair with likeness `least` shares a
    signature among the first `n - ceil(least * n) + 1` of each sorted set, so
    only these are indexed, under the set's length band. Repeated keys are
    compared in all their texts and the best pair counts; rows with a NULL key
    are left out; a document that is a query itself finds itself.
    """
    def prepared(table: DataFrame, name: str) -> DataFrame:
        return table.where(F.col(key).isNotNull()).select(F.col(key).alias(name), signatures(text).alias(f"{name}_set"))

    def indexed(sets: DataFrame, name: str, reach: int) -> DataFrame:
        n = F.size(f"{name}_set")
        # A little wider than the ratio asks for, against rounding.
        band = F.floor(F.log(n.cast("double")) / (1e-9 - math.log(least)))
        first = F.slice(f"{name}_set", F.lit(1), (n - F.ceil(n * (least - 1e-9)) + 1).cast("int"))
        bands = F.explode(F.array(*[band + i for i in range(-reach, reach + 1)]))
        return sets.select(name, bands.alias("band"), first.alias("first")).select(name, "band", F.explode("first").alias("signature"))

    asked, known = prepared(queries, "query_key"), prepared(documents, "found_key")
    pairs = indexed(asked, "query_key", 1).join(indexed(known, "found_key", 0), ["band", "signature"])
    pairs = pairs.select("query_key", "found_key").distinct().join(asked, "query_key").join(known, "found_key")
    alike = pairs.withColumn("likeness", likeness("query_key_set", "found_key_set", least)).where("likeness > 0")
    return alike.groupBy("query_key", F.col("found_key").alias(key)).agg(F.max("likeness").alias("likeness"))

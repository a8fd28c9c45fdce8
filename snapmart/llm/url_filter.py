"""Allow and block pages by a list of hosts and path prefixes.

The list may be long. A blocked Bloom filter of its canonical entries (one
64-bit word per entry, a few bits set in it) is tested while pages are
scanned, so only possible hits go through the exact join that decides. Built
from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_ENTRY = 16
#: The filter never exceeds this many 64-bit words (8 MB). A longer list only
#: lets more pages through to the exact join.
MAX_WORDS = 1 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first `://`, A-Z lower-cased) and path of a URL, both
    empty for NULL or where there is no `://`."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    parts = r"^([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(rest, parts, 1), UPPER, LOWER), F.regexp_extract(rest, parts, 2)


def _word_and_bits(key: Column, words: int) -> tuple[Column, Column]:
    """The filter word of a key and the four bits it sets there."""
    h = F.xxhash64(key)
    bits = F.lit(0).cast("long")
    for k in range(4):
        position = F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    return F.pmod(F.shiftrightunsigned(h, 24), F.lit(words)).cast("int"), bits


def bloom_words(entries: DataFrame, key: str, words: int) -> DataFrame:
    """One row with the filter's words in order; its size is fixed by `words`."""
    word, bits = _word_and_bits(F.col(key), words)
    filled = entries.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits"))
    every = entries.sparkSession.range(words).select(F.col("id").cast("int").alias("word"))
    pairs = every.join(filled, "word", "left").select(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")).alias("w"))
    return pairs.agg(F.transform(F.sort_array(F.collect_list("w")), lambda w: w["bits"]).alias("words"))


def possible_hits(parsed: DataFrame, words: int) -> DataFrame:
    """Pages (page, host, path) with the keys of entries that may fit them, by the
    filter `bloom` and the entries' lengths in `shapes`; one row for a page without any."""
    fits = F.filter(
        "shapes",
        lambda s: (s["p"] <= F.length("path")) & (
            (s["h"] == F.length("host"))
            | ((s["h"] < F.length("host")) & (F.substring("host", F.length("host") - s["h"], F.lit(1)) == "."))
        ),
    )
    keys = F.transform(
        fits,
        lambda s: F.concat(
            F.substring("host", F.length("host") - s["h"] + 1, s["h"]), F.lit("\n"), F.substring("path", F.lit(1), s["p"])
        ),
    )

    def possible(key: Column) -> Column:
        word, bits = _word_and_bits(key, words)
        return F.get(F.col("bloom"), word).bitwiseAND(bits) == bits

    return (
        parsed.withColumn("hits", F.filter(keys, possible))
        .select("page", "host", "path", F.posexplode_outer("hits").alias("nth", "rule_key"))
        # Pages without a possible hit get a key of their own, so that they do not
        # gather in one task. It has no line break, so it equals no rule's key.
        .withColumn("rule_key", F.coalesce("rule_key", F.xxhash64("page", "host", "path").cast("string")))
    )


def judge_urls(pages: DataFrame, listing: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, the deciding rule and the verdict.

    `listing` has host, path and verdict ('allow' or 'block'). An entry fits
    its host and all subdomains where the page's path starts with the
    entry's; the longest entry wins (then the longer host), and of entries
    that name the same host and path differently, 'block' wins. A page that
    no entry fits is allowed, a NULL or odd URL included. Repeated pages stay
    repeated.
    """
    spark = pages.sparkSession
    rules = (
        listing.where("host IS NOT NULL AND path IS NOT NULL")
        .groupBy(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
        .agg(F.max("verdict").alias("rule_verdict"))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn("rule_key", F.concat_ws("\n", "rule_host", "rule_path"))
    )
    size = rules.count()
    words = min(MAX_WORDS, 1 << max(4, (size * BITS_PER_ENTRY // 64).bit_length()))
    shapes = rules.select(F.struct(F.length("rule_host").alias("h"), F.length("rule_path").alias("p")).alias("s"))
    # Both one-row tables are read as scalars: the filter's size is fixed, and
    # the distinct (host length, path length) pairs are bounded by URL lengths.
    bloom = bloom_words(rules, "rule_key", words).scalar()
    shapes = shapes.agg(F.collect_set("s")).scalar()

    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumns({"bloom": bloom, "shapes": shapes})
    hits = possible_hits(parsed, words)
    # Rows of one page meet again under its id and URL parts; `copies` counts
    # repeated pages so that they are all returned.
    best = (
        hits.join(rules.select("rule_key", "rule", "rule_host", "rule_verdict"), "rule_key", "left")
        .groupBy("page", "host", "path")
        .agg(
            F.max(F.when(
                F.col("rule").isNotNull(),
                F.struct(F.length("rule").alias("n"), F.length("rule_host").alias("h"), "rule", "rule_verdict"),
            )).alias("best"),
            F.count_if(F.coalesce("nth", F.lit(0)) == 0).cast("int").alias("copies"),
        )
    )
    return best.select(
        F.col("page").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit("allow")).alias("verdict"),
        F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")

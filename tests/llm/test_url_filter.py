"""The URL filter with a long list and many pages that no entry fits."""

from pyspark.sql import functions as F

from snapmart.llm.url_filter import judge_urls, possible_hits


def test_long_list_against_brute_force(spark):
    """Hosts and pages are made up for this test."""
    listing = [(f"site{i}.net", "/" if i % 3 else f"/a{i % 7}", "block" if i % 2 else "allow") for i in range(400)]
    listing += [("net", "/ads", "block"), ("SITE1.net", "/", "allow"), (None, "/", "block")]
    urls = [f"http://{'www.' * (i % 3)}site{i % 900}.net/{'ads' if i % 5 == 0 else f'a{i % 7}'}/x?q=1" for i in range(1500)]
    urls += [None, "", "no address", "http://", "http://othersite2.net/", urls[0], urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    rules: dict = {}
    for host, path, verdict in listing:
        if host is not None:
            key = host.lower(), path
            rules[key] = max(verdict, rules.get(key, ""))

    def verdict(url):
        if not url or "://" not in url:
            return None, "allow"
        host, _, path = url.split("://", 1)[1].split("?")[0].partition("/")
        labels, path = host.split("."), "/" + path if "/" in url.split("://", 1)[1] else ""
        fits = [
            (len(h + p), len(h), h + p, rules[h, p]) for h in (".".join(labels[i:]) for i in range(len(labels)))
            for p in (path[:n] for n in range(len(path) + 1)) if (h, p) in rules
        ]
        return max(fits)[2:] if fits else (None, "allow")

    found = judge_urls(pages, spark.createDataFrame(listing, "host string, path string, verdict string"))
    assert {(r.page_id, r.rule, r.verdict) for r in found.collect()} == {(i, *verdict(u)) for i, u in enumerate(urls)}


def test_pages_without_an_entry_share_no_key(spark):
    """They would all go to one task of the join otherwise."""
    pages = spark.range(4000).select(F.col("id").alias("page"), F.lit("nowhere.org").alias("host"), F.lit("/").alias("path"))
    empty = pages.withColumns({"bloom": F.array_repeat(F.lit(0).cast("long"), 16), "shapes": F.expr("array(struct(11 AS h, 1 AS p))")})
    keys = [r.rule_key for r in possible_hits(empty, 16).collect()]
    assert len(set(keys)) == 4000 and not any(k is None or "\n" in k for k in keys)

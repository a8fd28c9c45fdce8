"""Generic operators against brute-force Python versions on random inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapmart.operators.dedup import first_per_key
from snapmart.operators.history import point_in_time_lookup, scd2_versions
from snapmart.operators.ranking import top_k_with_ties

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
DAYS = [dt.date(2025, 1, 1) + dt.timedelta(days=30 * i) for i in range(6)]


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=25), k=st.integers(1, 6))
def test_top_k_with_ties_matches_rank(spark, values, k):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v int")
    got = sorted((r["id"], r["rank"]) for r in top_k_with_ties(df, "v", k).collect())
    want = sorted((i, 1 + sum(1 for w in values if w > v)) for i, v in rows if 1 + sum(1 for w in values if w > v) <= k)
    assert got == want


@SETTINGS
@given(
    histories=st.dictionaries(
        st.integers(1, 4),
        st.lists(st.tuples(st.sampled_from(DAYS), st.sampled_from(["A", "B", None])), min_size=1, max_size=6),
        min_size=1,
        max_size=4,
    )
)
def test_scd2_versions_match_brute_force(spark, histories):
    rows = []
    for key, obs in histories.items():
        seen = {}
        for day, attr in obs:
            seen.setdefault(day, attr)  # one observation per key and day
        rows += [(key, day, attr) for day, attr in seen.items()]
    df = spark.createDataFrame(rows, "k int, d date, attr string")
    got = sorted((r["k"], r["valid_from"], r["valid_to"], r["attr"]) for r in scd2_versions(df, "k", "d", ["attr"], "key").collect())
    want = []
    for key in sorted({r[0] for r in rows}):
        obs = sorted((d, a) for k, d, a in rows if k == key)
        starts = [obs[i] for i in range(len(obs)) if i == 0 or obs[i][1] != obs[i - 1][1]]
        for i, (d, a) in enumerate(starts):
            want.append((key, d, starts[i + 1][0] if i + 1 < len(starts) else None, a))
    assert got == sorted(want)
    facts = spark.createDataFrame([(k, d) for k in range(0, 6) for d in DAYS], "k int, at date")
    versions = scd2_versions(df, "k", "d", ["attr"], "key")
    looked = point_in_time_lookup(facts, versions, "k", "k", "at", ["valid_from"]).collect()
    assert len(looked) == len(DAYS) * 6
    for r in looked:
        valid = [v for v in want if v[0] == r["k"] and v[1] <= r["at"] and (v[2] is None or r["at"] < v[2])]
        assert r["valid_from"] == (valid[0][1] if valid else None)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4), st.sampled_from(["a", "b"])), min_size=1, max_size=20))
def test_first_per_key_keeps_the_first_row(spark, rows):
    data = [(k, order, tag, i) for i, (k, order, tag) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, o int, tag string, i int")
    got = sorted((r["k"], r["o"], r["tag"]) for r in first_per_key(df, ["k"], ["o", "tag", "i"]).collect())
    want = sorted(min((o, tag, i, k) for k2, o, tag, i in data if k2 == k)[:3] + (k,) for k in {d[0] for d in data})
    assert got == sorted((k, o, tag) for o, tag, i, k in want)


def test_rows_to_sort_stay_in_all_shuffle_partitions(spark):
    few = first_per_key(spark.range(100).selectExpr("id % 50 AS k", "id"), ["k"], ["id"])
    assert few.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))

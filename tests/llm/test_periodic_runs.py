"""Periodic runs against a brute-force search over all periods."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.llm.periodic_runs import find_runs, periodic_runs


def brute_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch per period, smallest period first; a stretch found
    with a smaller period is not a run of a larger one."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start >= q and i + q - start >= min_length:
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e, q) for (s, e), q in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 12))
def test_runs_equal_brute_force(words, min_length):
    assert find_runs(np.array(words, dtype=np.int64), min_length) == brute_runs(words, min_length)


@pytest.mark.parametrize("period", [1, 2, 7, 40])
def test_long_periodic_text(period):
    words = np.arange(50_000) % period
    assert find_runs(words) == [(0, 50_000, period)]


def test_column_over_odd_rows(spark):
    period = "a b c " * 5
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, "x " + period + "y"), (5, "x " + period + "y"),
        (6, "one two three"), (None, "é é " * 12), (8, "same " * 11), (9, "same " * 12),
    ]
    # The clashing column names stay as they are.
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "7 AS starts", "8 AS collapsed")
    got = {(r.doc_id, r.text): r for r in docs.withColumn("runs", periodic_runs("text")).collect()}
    assert len(got) == len(rows)
    assert all(r["starts"] == 7 and r["collapsed"] == 8 for r in got.values())
    found = {k[0]: (r.runs.starts, r.runs.lengths, r.runs.periods, r.runs.collapsed) for k, r in got.items()}
    assert found[1] == found[2] == found[3] == ([], [], [], "")
    assert found[4] == found[5] == ([1], [15], [3], "x a b c y")
    assert found[6] == ([], [], [], "one two three")
    assert found[None] == ([0], [12], [1], "é é")
    assert found[8][0] == [] and found[9] == ([0], [12], [1], "same")
    assert docs.where("false").select(periodic_runs("text").alias("runs")).count() == 0


def test_no_run_crosses_texts(spark):
    docs = spark.createDataFrame([(i, "again " * 6) for i in range(4)], "doc_id int, text string").coalesce(1)
    assert {tuple(r.runs.starts) for r in docs.select(periodic_runs("text").alias("runs")).collect()} == {()}

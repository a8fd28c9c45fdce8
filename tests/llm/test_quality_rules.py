"""The choice of cutoffs for the quality rules."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from snapmart.llm import jobs, quality_rules
from snapmart.llm.common import read_table

RULES = list(quality_rules.RULES)


def test_kept_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.text_scores(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels")
    held_out = F.col("doc_id") % 6 == 0
    cutoffs = jobs.quality_cutoffs(scores, labels.where(~held_out))
    judged = quality_rules.apply_rules(scores, cutoffs, "lang").where("NOT base_failed")
    found = {
        r.lang: r for r in judged.join(labels.where(held_out), "doc_id").groupBy("lang").agg(
            F.expr("count_if(quality = 1)").alias("good"), F.expr("count_if(quality = 1 AND NOT kept)").alias("good_rejected"),
            F.expr("count_if(quality = 0)").alias("bad"), F.expr("count_if(quality = 0 AND NOT kept)").alias("bad_rejected"),
        ).collect()
    }
    assert set(found) == {"de", "en", "es", "fr"}
    for r in found.values():
        assert r.good_rejected <= 0.02 * r.good
        assert r.bad and r.bad_rejected >= 0.9 * r.bad, r


def never() -> list[int]:
    return [len(cutoffs) for _, cutoffs in quality_rules.RULES.values()]


def test_rule_that_fits_good_documents_does_not_silence_the_others():
    """In this stratum all documents have long words; only symbols tell bad ones."""
    first = np.array([never(), never()])
    first[:, RULES.index("long_words")] = 0
    first[1, RULES.index("symbols")] = 3
    both = quality_rules.choose_setting(np.vstack([first, [never()]]), np.array([700, 0, 0]), np.array([0, 40, 1]), 0.02, 0.01)
    assert both == [3, -1, -1, -1, -1]


def test_small_strata_do_not_make_tests_stricter():
    least, share = quality_rules.testable({214: 1, 40: 500}, 0.02, 0.05)
    assert (least, share) == (214, 0.05)
    assert quality_rules.testable({100: 3}, 0.02, 0.05)[0] > 100


def test_levels_add_up_to_the_risk():
    ways = [1]
    for n in never():
        ways = [a + n * b for a, b in zip([*ways, 0], [0, *ways])]
    levels = quality_rules.levels_after_failures(0.05)
    assert sum(n * level for n, level in zip(ways, levels)) <= 0.05

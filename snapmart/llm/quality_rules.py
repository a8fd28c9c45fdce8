"""Quality rules whose cutoffs are chosen with a guarantee on labelled data.

Every document gets simple counts. Each rule turns them into a score (high is
bad) and rejects scores above a cutoff. Cutoffs are chosen per stratum (here:
language) on documents that people have labelled. The rules of a stratum are
tested together: going from lenient to strict, a setting of all cutoffs is
admissible if an exact binomial test shows that it rejects at most
`max_false_rejection` of the good documents. The tests are corrected for the
number of strata, so all guarantees hold together with probability `1 - risk`.
Even without any false rejection a test takes some 180 to 250 good documents
(2 %, one to four strata); a stratum with fewer gets no cutoffs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Score of each rule as SQL over the counts, and its cutoffs from lenient to strict.
RULES = {
    "symbols": ("n_symbols / word_chars", [0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01]),
    "repeated_words": ("n_repeat_words / n_words", [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1]),
    "repeated_lines": ("n_dup_lines / n_words", [0.1, 0.07, 0.05, 0.03, 0.02, 0.01, 0.005]),
    "long_words": ("word_chars / n_words", [40.0, 30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0]),
    "short_words": ("-word_chars / n_words", [-1.0, -1.5, -2.0, -2.5, -3.0, -3.5, -4.0]),
}
#: Tables of cutoffs up to this many strata are sent to every task; beyond it they are joined.
MAX_SENT_STRATA = 10_000


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The five COUNTS of one text; words are split at ASCII white space."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return 0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0
    spaces = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        seen: dict[tuple, int] = {}
        covered = bytearray(len(words))
        for i, triple in enumerate(triples):
            first = seen.setdefault(triple, i)
            if first != i:
                covered[i:i + 3] = covered[first:first + 3] = b"\1\1\1"
        repeated = sum(covered)
    return (
        len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated,
    )


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def count_text(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")


def base_failed(counts: str = "") -> Column:
    """The fixed rules: too few words, or over half of them in repeated three-word windows."""
    words, repeat = F.col(f"{counts}n_words"), F.col(f"{counts}n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeat > 50 * words)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), for k below the mean; otherwise 1.

    Terms are summed downwards from k, where they shrink at least
    geometrically, until they no longer matter.
    """
    if k >= n * p:
        return 1.0
    term = math.exp(
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    total = 0.0
    while k >= 0 and term > total * 1e-16:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def levels_after_failures(risk: float) -> list[float]:
    """Level of a test after 0, 1, 2, ... failed ones; see `choose_setting`.

    Half the risk is for the tests before any failure, a quarter for those
    after one, and so on. Each part is shared by all the ways in which so many
    rules can have failed, each at one of its cutoffs.
    """
    ways = np.ones(1)
    for _, cutoffs in RULES.values():
        ways = np.convolve(ways, [1, len(cutoffs)])
    return [risk / 2 ** (failed + 1) / n for failed, n in enumerate(ways)]


def choose_setting(first: np.ndarray, good: np.ndarray, bad: np.ndarray, limit: float, risk: float) -> list[int]:
    """Index of the chosen cutoff of each rule, -1 for none.

    Each row stands for `good` and `bad` documents that are alike: `first` has
    the index of the most lenient cutoff of each rule that rejects them.

    The rules are tightened in turn, where that catches more bad documents. A
    rule whose step fails the test stays as it is and the others go on. The
    steps depend on the bad documents and on earlier failures only, so one
    test for each way of failing can go wrong, and `levels_after_failures` adds up to at
    most `risk`. Loosening a cutoff never adds a false rejection; in the end
    each is loosened as far as no bad document is lost.
    """
    levels, failed = levels_after_failures(risk), set()
    setting = np.full(len(RULES), -1)

    def rejected(rule: int, cutoff: int) -> np.ndarray:
        return (first <= np.where(np.arange(len(RULES)) == rule, cutoff, setting)).any(axis=1)

    sizes = [len(cutoffs) for _, cutoffs in RULES.values()]
    for cutoff in range(max(sizes)):
        for rule, size in enumerate(sizes):
            if rule in failed or cutoff >= size:
                continue
            out = rejected(rule, cutoff)
            if bad[out].sum() == bad[rejected(rule, setting[rule])].sum():
                continue
            if binomial_tail(int(good[out].sum()), int(good.sum()), limit) > levels[len(failed)]:
                failed.add(rule)
            else:
                setting[rule] = cutoff
    for rule in reversed(range(len(RULES))):
        caught = bad[rejected(rule, setting[rule])].sum()
        setting[rule] = next(c for c in range(-1, setting[rule] + 1) if bad[rejected(rule, c)].sum() == caught)
    return setting.tolist()


def testable(sizes: dict[int, int], limit: float, risk: float) -> tuple[int, float]:
    """The number of good documents from which strata are tested, and the risk
    of each. `sizes` has the number of strata by their good documents.

    As many strata as possible are tested; those too small to pass even
    without a false rejection do not make the tests of the others stricter.
    """
    least, share, strata = max(sizes, default=0) + 1, risk, 0
    for size in sorted(sizes, reverse=True):
        strata += sizes[size]
        if binomial_tail(0, size, limit) <= levels_after_failures(risk / strata)[0]:
            least, share = size, risk / strata
    return least, share


def fit_cutoffs(
    counted: DataFrame, stratum: str, good: str, max_false_rejection: float = 0.02, risk: float = 0.05
) -> DataFrame:
    """One row per stratum with a cutoff column per rule (NULL: the rule rejects nothing there).

    `counted` holds labelled documents with their COUNTS and a boolean `good`.
    Documents that fail the fixed rules or have no label take no part.
    """
    labelled = counted.where(~base_failed() & F.col(good).isNotNull())
    first = [
        sum((F.expr(score) <= c).cast("int") for c in cutoffs).alias(rule)
        for rule, (score, cutoffs) in RULES.items()
    ]
    table = labelled.groupBy(F.coalesce(stratum, F.lit("")).alias("stratum"), *first).agg(
        F.count_if(good).alias("good"), F.count_if(~F.col(good)).alias("bad")
    ).checkpoint()
    strata = table.groupBy("stratum").agg(F.sum("good").alias("size"))
    sizes = {r["size"]: r["strata"] for r in strata.groupBy("size").agg(F.count("*").alias("strata")).collect()}
    least, share = testable(sizes, max_false_rejection, risk)

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        setting = [-1] * len(RULES)
        if frame["good"].sum() >= least:
            setting = choose_setting(
                frame[list(RULES)].to_numpy(), frame["good"].to_numpy(), frame["bad"].to_numpy(), max_false_rejection, share
            )
        chosen = {rule: [cutoffs[i] if i >= 0 else None] for i, (rule, (_, cutoffs)) in zip(setting, RULES.items())}
        return pd.DataFrame({"stratum": frame["stratum"].iloc[:1].tolist()} | chosen).astype(dict.fromkeys(RULES, "float64"))

    return table.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"{r} double" for r in RULES))


def apply_rules(counted: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add `base_failed` and `kept` to documents with their COUNTS.

    A document is kept if it passes the fixed rules and no score exceeds its
    stratum's cutoff; a stratum without cutoffs (never labelled) rejects
    nothing more. A NULL stratum is one of its own.
    """
    cutoffs = cutoffs.checkpoint()
    if cutoffs.count() <= MAX_SENT_STRATA:
        cutoffs = F.broadcast(cutoffs)
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), *[F.col(r).alias(f"_limit_{r}") for r in RULES])
    rejected = F.lit(False)
    for rule, (score, _) in RULES.items():
        # NaN stands for "no cutoff" in the pandas result; it exceeds every score.
        rejected = rejected | F.coalesce(F.expr(score) > F.col(f"_limit_{rule}"), F.lit(False))
    return (
        counted.join(limits, F.coalesce(F.col(stratum), F.lit("")) == F.col("_stratum"), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~F.when(F.col("base_failed"), F.lit(False)).otherwise(rejected))
        .drop(*limits.columns)
    )

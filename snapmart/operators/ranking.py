"""Top-k reports with ties, without a global sort of the whole input.

`rank() OVER (ORDER BY v DESC)` would move every row into one task. Instead
the k-th largest value is found with Spark's distributed take-ordered (each
task keeps its own k best), every row at or above it is kept, and ranks are
computed over the few distinct values that survive. The input is written to
the checkpoint folder once, so the expensive aggregate feeding the report is
not computed again for each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.session import checkpoint_root


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most `k`, rank = 1 + number of rows with a strictly
    larger `value`. Rows with a NULL `value` are not ranked."""
    # Floating sums can differ in the last bit between two evaluations of the
    # same plan, so the input is checkpointed once and every step below reads
    # the same stored values.
    checkpoint_root(df.sparkSession)
    ranked_input = df.where(F.col(value).isNotNull()).checkpoint(eager=True)
    best = ranked_input.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("t")).first()
    threshold = best["t"] if best is not None else None
    if threshold is None:
        return ranked_input.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    kept = ranked_input.where(F.col(value) >= F.lit(threshold))
    # At most k distinct values reach the threshold, so this table is tiny.
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    above = F.sum("__n").over(
        Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = per_value.select(value, (F.coalesce(above, F.lit(0)) + 1).cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), [value], "inner")

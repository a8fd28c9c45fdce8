"""Data-quality checks as DataFrames of violations.

Each check returns the offending rows or values; an empty result passes.
Counting checks aggregate with Spark's partial aggregation, so they cost one
scan and a small shuffle whatever the table size, and only counts reach the
driver when a report is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_counts(df: DataFrame, model: str, columns: Sequence[str], warn: Sequence[str] = ()) -> DataFrame:
    """One row per column of `df`: (model, column_name, null_rows, severity).

    All columns are counted in the same aggregate; the counts are then turned
    into rows with `stack`.
    """
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    rows = agg.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)"))
    severity = F.when(F.col("column_name").isin(*warn), F.lit("warn")).otherwise(F.lit("error")) if warn else F.lit("error")
    return rows.select(F.lit(model).alias("model"), "column_name", "null_rows", severity.alias("severity"))


def repeated_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL values of `column` occurring more than once, with their count."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1).select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("key_value"),
        "occurrences",
    )


def repeated_tuples(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row: how many tuples of `columns` repeat, and the rows beyond the
    first of each. NULLs group together."""
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(
        F.count_if(F.col("__n") > 1).alias("repeated_tuples"),
        F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n") - 1)), F.lit(0)).cast("bigint").alias("excess_rows"),
    ).select(F.lit(model).alias("model"), "repeated_tuples", "excess_rows")


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Values of `column` outside `accepted` (exact text), with row counts; NULL passes."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def missing_parents(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL keys of `child.column` with no `parent.field`, with the child
    rows holding each. The child is reduced to distinct keys before the
    anti-join, so the join sees one row per key."""
    keys = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("fact_rows"))
    parents = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    missing = keys.join(parents, [column], "left_anti")
    return missing.select(F.lit(column).alias("column_name"), F.col(column).alias("key_value"), "fact_rows")


def outside_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose `column` lies outside `[low, high]`; NULL passes."""
    return df.where((F.col(column) < F.lit(low)) | (F.col(column) > F.lit(high)))


def not_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is zero or negative; NULL passes."""
    return df.where(F.col(column) <= 0)


def share_above(df: DataFrame, predicate: Column, limit: float) -> DataFrame:
    """One row (matching, total, share) when the share of rows matching
    `predicate` exceeds `limit`; no row otherwise, also for an empty input."""
    agg = df.agg(F.count_if(predicate).alias("matching"), F.count(F.lit(1)).alias("total"))
    share = F.try_divide(F.col("matching").cast("double"), F.col("total").cast("double"))
    return agg.select("matching", "total", share.alias("share")).where(F.col("share") > F.lit(limit))


def scd2_problems(dim: DataFrame, dim_name: str, nk: str) -> DataFrame:
    """Rows (dim, nk, problem): each version whose closed window ends after the
    next version starts ('window overlap'), and each key without exactly one
    current version ('current-row count <> 1'). Rows without a key (the
    Unknown member) are skipped; gaps are not checked."""
    versions = dim.where(F.col(nk).isNotNull())
    w = Window.partitionBy(nk).orderBy(F.col("valid_from").asc_nulls_last())
    overlaps = (
        versions.withColumn("__next_from", F.lead("valid_from").over(w))
        .where(F.col("valid_to").isNotNull() & (F.col("valid_to") > F.col("__next_from")))
        .select(F.lit(dim_name).alias("dim"), F.col(nk).alias("nk"), F.lit("window overlap").alias("problem"))
    )
    currents = (
        versions.groupBy(nk)
        .agg(F.count_if(F.col("is_current")).alias("__current"))
        .where(F.col("__current") != 1)
        .select(F.lit(dim_name).alias("dim"), F.col(nk).alias("nk"), F.lit("current-row count <> 1").alias("problem"))
    )
    return overlaps.unionByName(currents)

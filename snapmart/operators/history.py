"""Type-2 history: versions from snapshots, validity windows and as-of lookups.

A version starts at an entity's first observation and at every observation
whose tracked attributes differ from the previous one (NULL counts as a
value). Change detection (`lag`) and window closing (`lead`) share one window
specification, so Spark shuffles and sorts the observations once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions import surrogate_key

UNKNOWN_KEY = "-1"
UNKNOWN_VALID_FROM = dt.date(1900, 1, 1)


def scd2_versions(
    observations: DataFrame,
    key: str,
    order: str,
    tracked: Sequence[str],
    key_name: str,
) -> DataFrame:
    """Versions of each `key` from one observation per key and `order` value.

    Every column of a version comes from its first observation. Adds
    `valid_from` (that observation's `order`), `valid_to` (the next version's
    start, NULL for the last), `is_current` and `key_name`, the MD5 key of
    (`key`, `valid_from`). Nothing detects deletion: a vanished entity stays
    current.
    """
    window = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    is_first = F.lag(F.lit(1)).over(window).isNull()
    changed = is_first
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(window))
    starts = observations.withColumn("__starts_version", changed).where("__starts_version").drop("__starts_version")
    return (
        starts.withColumn("valid_from", F.col(order))
        .withColumn("valid_to", F.lead(order).over(window))
        .withColumn("is_current", F.col("valid_to").isNull())
        .withColumn(key_name, surrogate_key(key, "valid_from"))
    )


def with_unknown_member(dim: DataFrame, key_name: str, name_col: str) -> DataFrame:
    """Append the row that stands for "no version": key '-1', name 'Unknown'."""
    spark = dim.sparkSession
    unknown = spark.createDataFrame(
        [(UNKNOWN_KEY, "Unknown", UNKNOWN_VALID_FROM, True)],
        f"{key_name} string, {name_col} string, valid_from date, is_current boolean",
    )
    return dim.unionByName(unknown, allowMissingColumns=True)


def valid_at(version: DataFrame, at: Column) -> Column:
    """Predicate: the version's window `[valid_from, valid_to)` contains `at`."""
    return (version["valid_from"] <= at) & (version["valid_to"].isNull() | (at < version["valid_to"]))


def point_in_time_lookup(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    at: str,
    take: Sequence[str],
) -> DataFrame:
    """Left as-of join: each fact row gets the columns `take` of the version of
    its key valid at `at`, or NULLs. Plans as an equi-join on the key with a
    range residual; versions never overlap, so the row count is preserved.
    """
    f = facts.alias("f")
    v = versions.select(F.col(version_key).alias("__pit_key"), "valid_from", "valid_to", *take).alias("v")
    cond = (F.col(f"f.{fact_key}") == F.col("v.__pit_key")) & valid_at(
        v, F.col(f"f.{at}")
    )
    return f.join(v, cond, "left").select("f.*", *[F.col(f"v.{c}") for c in take])


def current_versions(dim: DataFrame, nk: str) -> DataFrame:
    """The `is_current` versions of a dimension, without the Unknown row."""
    return dim.where(F.col("is_current") & F.col(nk).isNotNull())

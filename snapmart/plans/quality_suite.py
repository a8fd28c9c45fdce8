"""The model test suite: 27 checks over staging and mart models, and the report
that grades them pass, warn or error.

The report first writes each mart it tests to the checkpoint folder, so a
mart feeding several checks (and later marts) is computed once and the checks
read it back; staging views are read from the raw tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.history import UNKNOWN_KEY
from snapmart.operators.quality import (
    missing_parents,
    not_positive,
    null_counts,
    outside_range,
    repeated_tuples,
    repeated_values,
    scd2_problems,
    share_above,
    unaccepted_values,
)
from snapmart.plans.marts import OCCUPANCY_CAP

ACCEPTED_ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")
ORPHAN_SHARE_LIMIT = 0.01

# Columns that must be filled, per model; the calendar price only warns.
NOT_NULL = (
    ("stg_calendar", "listing_id"),
    ("stg_calendar", "price"),
    ("stg_listings", "listing_id"),
    ("stg_listings", "host_id"),
    ("stg_hosts", "host_id"),
    ("stg_reviews", "review_id"),
    ("stg_reviews", "listing_id"),
    ("fct_calendar_day", "calendar_day_key"),
    ("dim_host", "host_key"),
    ("dim_listing", "listing_key"),
    ("fct_reviews", "review_id"),
)
WARN_NOT_NULL = (("stg_calendar", "price"),)

UNIQUE_KEYS = (
    ("stg_reviews", "review_id"),
    ("fct_calendar_day", "calendar_day_key"),
    ("dim_host", "host_key"),
    ("dim_listing", "listing_key"),
    ("fct_reviews", "review_id"),
)

UNIQUE_COMBINATIONS = (
    ("stg_calendar", ("listing_id", "calendar_date", "snapshot_date")),
    ("stg_listings", ("listing_id", "snapshot_date")),
    ("stg_hosts", ("host_id", "snapshot_date")),
    ("est_occupancy", ("listing_id", "month_start", "review_rate")),
)

# Models the suite tests, in dependency order.
TESTED_MODELS = (
    "stg_calendar", "stg_listings", "stg_hosts", "stg_reviews", "dim_host", "dim_listing",
    "fct_calendar_day", "fct_reviews", "est_occupancy",
)
# The marts among them, stored once before the checks run; staging models are
# views and each check reads them straight from the raw tables.
STORED_MARTS = ("dim_host", "dim_listing", "fct_calendar_day", "fct_reviews", "est_occupancy")

Models = Mapping[str, DataFrame]


def not_null_checks(models: Models) -> DataFrame:
    """NULL counts of the eleven required columns, zero counts included."""
    parts = []
    for model in dict.fromkeys(m for m, _ in NOT_NULL):
        cols = [c for m, c in NOT_NULL if m == model]
        warn = [c for m, c in WARN_NOT_NULL if m == model]
        parts.append(null_counts(models[model], model, cols, warn))
    return _union(parts)


def unique_key_checks(models: Models) -> DataFrame:
    """Values repeated in columns that must be unique keys (NULLs ignored)."""
    return _union([repeated_values(models[m], m, c) for m, c in UNIQUE_KEYS])


def unique_combination_checks(models: Models) -> DataFrame:
    """Repeated key tuples per model, zero rows included."""
    return _union([repeated_tuples(models[m], m, cols) for m, cols in UNIQUE_COMBINATIONS])


def room_type_accepted_values(models: Models) -> DataFrame:
    """Listing room types outside the four accepted values."""
    return unaccepted_values(models["stg_listings"], "room_type", ACCEPTED_ROOM_TYPES)


def fact_dimension_relationships(models: Models) -> DataFrame:
    """Calendar-fact keys missing from their dimension; '-1' matches the Unknown rows."""
    fact = models["fct_calendar_day"]
    return missing_parents(fact, "listing_key", models["dim_listing"], "listing_key").unionByName(
        missing_parents(fact, "host_key", models["dim_host"], "host_key")
    )


def occupancy_bounds_check(models: Models) -> DataFrame:
    """Occupancy estimates outside the closed range 0 to the cap."""
    bad = outside_range(models["est_occupancy"], "est_occupancy", 0.0, OCCUPANCY_CAP)
    return bad.select("listing_id", "month_start", "review_rate", "est_occupancy")


def positive_price_check(models: Models) -> DataFrame:
    """Listing rows with a zero or negative price (a warning)."""
    return not_positive(models["stg_listings"], "price").select("listing_id", "snapshot_date", "price")


def orphan_share_check(models: Models) -> DataFrame:
    """One row when over 1% of calendar-fact rows lack a listing version."""
    share = share_above(models["fct_calendar_day"], F.col("listing_key") == UNKNOWN_KEY, ORPHAN_SHARE_LIMIT)
    return share.select(
        F.col("matching").alias("orphan_rows"), F.col("total").alias("total_rows"), F.col("share").alias("orphan_share")
    )


def scd2_integrity_check(models: Models) -> DataFrame:
    """Overlapping windows and keys without exactly one current version."""
    return scd2_problems(models["dim_host"], "dim_host", "host_id").unionByName(
        scd2_problems(models["dim_listing"], "dim_listing", "listing_id")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_and_null_tests(df: DataFrame, model: str, key: tuple[str, ...], repeated_test: str) -> DataFrame:
    """Report rows of a model's key test and of its NULL tests, all from one
    grouped pass (NULL counts are summed over the key groups).

    A single-column key ignores NULLs; in a combination they group together.
    """
    required = [c for m, c in NOT_NULL if m == model]
    groups = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in required]
    )
    repeated = F.col("__n") > 1
    if len(key) == 1:
        repeated = repeated & F.col(key[0]).isNotNull()
    counts = groups.agg(F.count_if(repeated).alias("__repeated"), *[F.sum(f"__null_{c}").alias(f"__null_{c}") for c in required])
    tests = [(f"{repeated_test}:{model}.{','.join(key)}", "__repeated", "error")] + [
        (f"not_null_checks:{model}.{c}", f"__null_{c}", "warn" if (model, c) in WARN_NOT_NULL else "error") for c in required
    ]
    # All counts become rows at once, so no row prunes the pass to its own columns.
    return counts.select(F.inline(F.array(*[
        F.struct(
            F.lit(name).alias("test_name"),
            F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias("failures"),
            F.lit(severity).alias("severity"),
        )
        for name, count, severity in tests
    ])))


def _test_row(name: str, failures: DataFrame, severity: str) -> DataFrame:
    """One report row from a one-row frame holding column `failures`."""
    return failures.select(
        F.lit(name).alias("test_name"),
        F.coalesce(F.col("failures").cast("bigint"), F.lit(0).cast("bigint")).alias("failures"),
        F.lit(severity).alias("severity"),
    )


def data_quality_report(models: Models) -> DataFrame:
    """All 27 tests: failure count, severity and status per test.

    Every test runs even when others fail; only counts are computed.
    """
    rows = [_key_and_null_tests(models[m], m, cols, "unique_combination_checks") for m, cols in UNIQUE_COMBINATIONS]
    rows += [_key_and_null_tests(models[m], m, (c,), "unique_key_checks") for m, c in UNIQUE_KEYS]
    n = room_type_accepted_values(models).agg(F.count(F.lit(1)).alias("failures"))
    rows.append(_test_row("room_type_accepted_values:stg_listings.room_type", n, "error"))
    fact = models["fct_calendar_day"]
    for col, dim, field in (("listing_key", "dim_listing", "listing_key"), ("host_key", "dim_host", "host_key")):
        n = missing_parents(fact, col, models[dim], field).agg(F.sum("fact_rows").alias("failures"))
        rows.append(_test_row(f"fact_dimension_relationships:fct_calendar_day.{col}", n, "error"))
    n = occupancy_bounds_check(models).agg(F.count(F.lit(1)).alias("failures"))
    rows.append(_test_row("occupancy_bounds_check:est_occupancy.est_occupancy", n, "error"))
    n = positive_price_check(models).agg(F.count(F.lit(1)).alias("failures"))
    rows.append(_test_row("positive_price_check:stg_listings.price", n, "warn"))
    n = orphan_share_check(models).agg(F.count(F.lit(1)).alias("failures"))
    rows.append(_test_row("orphan_share_check:fct_calendar_day", n, "warn"))
    n = scd2_integrity_check(models).agg(F.count(F.lit(1)).alias("failures"))
    rows.append(_test_row("scd2_integrity_check:dim_host,dim_listing", n, "error"))
    report = _union(rows)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return report.withColumn("status", status)


class QualityError(RuntimeError):
    """Raised when an error-severity test of the report fails."""


def raise_on_errors(report: DataFrame) -> None:
    """Fail the run when any error-severity test failed (warnings pass)."""
    failed = [r["test_name"] for r in report.where(F.col("status") == "error").select("test_name").collect()]
    if failed:
        raise QualityError(f"{len(failed)} data test(s) failed: {', '.join(sorted(failed))}")

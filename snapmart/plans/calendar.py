"""Calendar analytics: availability, implied bookings and weekend prices.

All of them start from one calendar row per (listing, day, snapshot), so a
listing whose block is repeated inside a file weighs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions import date_attributes, parse_date, snapshot_date_from_path
from snapmart.operators.history import UNKNOWN_KEY
from snapmart.operators.snapshots import previous_of

EMPTY_MARK = dt.date(1900, 1, 1)


def calendar_high_water_mark(stg_calendar: DataFrame, default: dt.date = EMPTY_MARK) -> DataFrame:
    """One row: the newest snapshot date (or `default`) and its row count."""
    per_snapshot = stg_calendar.where(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    mark = per_snapshot.agg(F.max("snapshot_date").alias("m"), F.max_by("n", "snapshot_date").alias("r"))
    return mark.select(
        F.coalesce("m", F.lit(default)).alias("high_water_mark"),
        F.coalesce("r", F.lit(0).cast("bigint")).alias("rows_at_mark"),
    )


def calendar_fill_counts(raw_calendar: DataFrame) -> DataFrame:
    """Rows and filled price and night columns per snapshot of the raw calendar."""
    return raw_calendar.groupBy(snapshot_date_from_path("_source_file").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("price").alias("price_filled"),
        F.count("adjusted_price").alias("adjusted_price_filled"),
        F.count("minimum_nights").alias("min_nights_filled"),
        F.count("maximum_nights").alias("max_nights_filled"),
    )


def _in_window(days: int) -> F.Column:
    return (F.col("calendar_date") >= F.col("snapshot_date")) & (
        F.col("calendar_date") < F.date_add("snapshot_date", days)
    )


def forward_availability_rate(calendar_days: DataFrame) -> DataFrame:
    """Per listing and snapshot: days listed in the next 365 days and days
    available in the next 30, 90 and 365."""
    avail = F.coalesce(F.col("is_available"), F.lit(False))
    return calendar_days.groupBy("listing_id", "snapshot_date").agg(
        F.count_if(_in_window(365)).alias("days_listed"),
        F.count_if(avail & _in_window(30)).alias("available_30"),
        F.count_if(avail & _in_window(90)).alias("available_90"),
        F.count_if(avail & _in_window(365)).alias("available_365"),
    )


def availability_reconciliation(listing_per_snapshot: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Stated 365-day availability against available calendar days, per listing and snapshot."""
    observed = calendar_days.groupBy("listing_id", "snapshot_date").agg(
        F.count_if(F.coalesce(F.col("is_available"), F.lit(False)) & _in_window(365)).alias("observed")
    )
    stated = listing_per_snapshot.select("listing_id", "snapshot_date", F.col("availability_365").alias("stated"))
    joined = stated.join(observed, ["listing_id", "snapshot_date"], "inner")
    return joined.select(
        "listing_id", "snapshot_date", "stated", "observed",
        (F.col("stated") - F.col("observed")).alias("difference"),
    )


def calendar_implied_bookings(calendar_days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Nights that turned from available to unavailable (booked) or back (freed)
    between each snapshot and the one before it. `dates` are the table's snapshots in order.

    Each (listing, day) holds at most one row per snapshot, so a `lag` over
    its rows ordered by snapshot finds the same day in the previous
    observation; it counts only when that observation is the previous
    snapshot of the table. One pass over the calendar, no self-join.
    """
    rows = calendar_days.where(F.col("snapshot_date").isNotNull()).select(
        "listing_id", "calendar_date", "snapshot_date", "is_available"
    )
    w = Window.partitionBy("listing_id", "calendar_date").orderBy("snapshot_date")
    marked = rows.select(
        "listing_id", "calendar_date", "snapshot_date", "is_available",
        F.lag("snapshot_date").over(w).alias("__prev_snapshot"),
        F.lag("is_available").over(w).alias("was_available"),
    )
    pairs = marked.where(
        (F.col("__prev_snapshot") == previous_of(dates, "snapshot_date"))
        & (F.col("calendar_date") >= F.col("snapshot_date"))
    )
    return pairs.groupBy("listing_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("nights_compared"),
        F.count_if((F.col("was_available") == F.lit(True)) & (F.col("is_available") == F.lit(False))).alias("nights_booked"),
        F.count_if((F.col("was_available") == F.lit(False)) & (F.col("is_available") == F.lit(True))).alias("nights_freed"),
    )


def weekend_price_premium(fact: DataFrame) -> DataFrame:
    """Per listing and snapshot: mean calendar price on weekend days and other
    days, and the relative premium. Weekend follows the date dimension
    (Saturday and Sunday)."""
    priced = fact.where(F.col("price").isNotNull()).withColumn(
        "__weekend", date_attributes("calendar_date")["is_weekend"]
    )
    agg = priced.groupBy("listing_id", "snapshot_date").agg(
        F.sum(F.when(F.col("__weekend"), F.col("price"))).alias("__we_sum"),
        F.count_if(F.col("__weekend")).alias("__we_n"),
        F.sum(F.when(~F.col("__weekend"), F.col("price"))).alias("__wd_sum"),
        F.count_if(~F.col("__weekend")).alias("__wd_n"),
    )
    weekend = F.when(F.col("__we_n") > 0, F.col("__we_sum").cast("double") / F.col("__we_n"))
    weekday = F.when(F.col("__wd_n") > 0, F.col("__wd_sum").cast("double") / F.col("__wd_n"))
    out = agg.select("listing_id", "snapshot_date", weekend.alias("weekend_avg"), weekday.alias("weekday_avg"))
    return out.withColumn(
        "premium",
        F.when(F.col("weekday_avg") != 0, F.col("weekend_avg") / F.col("weekday_avg") - 1),
    )


def calendar_orphan_rows(fact: DataFrame) -> DataFrame:
    """Per snapshot: fact rows without a listing or host version."""
    unknown_listing = F.col("listing_key") == UNKNOWN_KEY
    unknown_host = F.col("host_key") == UNKNOWN_KEY
    return fact.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unknown_listing).alias("unknown_listing"),
        F.count_if(unknown_host).alias("unknown_host"),
        F.count_if(unknown_host & ~unknown_listing).alias("missing_from_listings"),
        F.count_distinct("listing_id").alias("distinct_listings"),
    )


def approx_listing_nights_available(stg_calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per snapshot: estimated distinct listings with an available night
    (HyperLogLog++, fixed-size sketch per group) and the exact count of
    available rows, repeats counted."""
    available = stg_calendar.where(F.col("is_available") == F.lit(True))
    return available.groupBy("snapshot_date").agg(
        F.approx_count_distinct("listing_id", rsd).cast("double").alias("approx_listings"),
        F.count(F.lit(1)).alias("rows"),
    )


def calendar_price_coverage(calendar_days: DataFrame) -> DataFrame:
    """Per snapshot: calendar days and listings, and how many carry a price.

    Revenue estimates multiply by the calendar price, so a snapshot whose
    calendar carries no prices yields zero revenue; this report shows where.
    """
    priced = F.col("price").isNotNull()
    agg = calendar_days.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(priced).alias("priced_days"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct(F.when(priced, F.col("listing_id"))).alias("priced_listings"),
    )
    return agg.select(
        "snapshot_date", "days", "priced_days",
        (F.col("priced_days") / F.col("days")).alias("priced_share"),
        "listings", "priced_listings",
    )


def dim_date(raw_calendar: DataFrame) -> DataFrame:
    """One row per day from the first to the last date of the calendar, days
    without any row included; an empty calendar gives none."""
    span = raw_calendar.select(parse_date("date").alias("day")).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    spine = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("date_day"))
    return spine.select("date_day", *[v.alias(k) for k, v in date_attributes("date_day").items()])


def unbookable_nights(calendar_days: DataFrame) -> DataFrame:
    """Free nights per listing and snapshot that no stay can cover, because the gap
    around them is shorter than the minimum stay.

    A stay can last until its run of free nights ends. So a night can be booked
    if it, or an earlier night of its run, allows a stay that ends with the run at
    the latest. The run at the end of the calendar has no known end. A night
    without a date is not counted.
    """
    group = ["listing_id", "snapshot_date"]
    days = calendar_days.select(
        *group, "calendar_date", F.greatest(F.coalesce("minimum_nights", F.lit(1)), F.lit(1)).alias("minimum"),
        (F.coalesce("is_available", F.lit(False)) & F.col("calendar_date").isNotNull()).alias("free"),
    )
    # Free nights up to each day; the same order serves for the last date, so rows are sorted once for both.
    so_far = Window.partitionBy(*group).orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.sum(F.col("free").cast("int")).over(so_far).cast("int")
    runs = days.withColumn("run", F.when(F.col("free"), F.date_sub("calendar_date", place))).withColumn(
        "last_date", F.max("calendar_date").over(Window.partitionBy(*group))
    )
    run_end = F.max("calendar_date").over(Window.partitionBy(*group, "run"))
    fits = (run_end == F.col("last_date")) | (F.datediff(run_end, "calendar_date") + 1 >= F.col("minimum"))
    per_run = runs.withColumn("fits", fits).groupBy(*group, "run").agg(
        F.count_if("free").alias("nights"), F.min("calendar_date").alias("start"),
        F.min(F.when(F.col("fits"), F.col("calendar_date"))).alias("first_stay"),
    ).withColumn("lost", F.when(F.col("run").isNull(), 0).otherwise(F.coalesce(F.datediff("first_stay", "start"), "nights")))
    return per_run.groupBy(*group).agg(
        F.sum("nights").alias("free_nights"), F.sum("lost").alias("unbookable_nights"), F.max("lost").cast("bigint").alias("longest_unbookable")
    )

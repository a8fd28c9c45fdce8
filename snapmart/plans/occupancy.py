"""Roll-ups of the occupancy estimates and the price-fallback variant."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions import lenient_integer, strict_integer
from snapmart.operators.dedup import first_per_key
from snapmart.operators.history import current_versions
from snapmart.operators.ranking import top_k_with_ties
from snapmart.plans.marts import (
    OCCUPANCY_CAP,
    REVIEW_RATES,
    latest_calendar_month_averages,
    monthly_review_counts,
    occupancy_estimates,
)
from snapmart.plans.staging import LINEAGE, row_order, snapshot_of

MIDDLE_RATE = 0.50


def occupancy_by_neighbourhood(est: DataFrame, dim_listing: DataFrame, rate: float = MIDDLE_RATE) -> DataFrame:
    """Per neighbourhood (current listing version) and month: listings, mean
    occupancy, total nights and revenue under one review-rate scenario."""
    rows = est.where(F.col("review_rate") == F.lit(rate))
    current = current_versions(dim_listing, "listing_id").select("listing_id", "neighbourhood")
    joined = rows.join(current, ["listing_id"], "left")
    return joined.groupBy("neighbourhood", "month_start").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.avg("est_occupancy").alias("mean_occupancy"),
        F.sum("est_nights").alias("total_nights"),
        F.sum("est_revenue").alias("total_revenue"),
    )


def top_revenue_hosts(
    est: DataFrame, dim_listing: DataFrame, year: int = 2025, k: int = 10, rate: float = MIDDLE_RATE
) -> DataFrame:
    """Hosts (of each listing's current version) ranked by estimated revenue in
    `year` under one scenario; top `k` with ties."""
    rows = est.where(
        (F.col("review_rate") == F.lit(rate))
        & (F.col("month_start") >= F.lit(dt.date(year, 1, 1)))
        & (F.col("month_start") < F.lit(dt.date(year + 1, 1, 1)))
    )
    current = current_versions(dim_listing, "listing_id").where(F.col("host_id").isNotNull()).select(
        "listing_id", "host_id"
    )
    per_host = rows.join(current, ["listing_id"], "inner").groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("listing_months"),
        F.sum("est_revenue").alias("revenue"),
    )
    ranked = top_k_with_ties(per_host, "revenue", k)
    return ranked.select("host_id", "listings", "listing_months", "revenue", "rank")


def seasonal_occupancy(est: DataFrame, cap: float = OCCUPANCY_CAP) -> DataFrame:
    """Mean occupancy and share of capped estimates per month of year and rate."""
    return est.groupBy(F.month("month_start").alias("month_num"), "review_rate").agg(
        F.count(F.lit(1)).alias("listing_months"),
        F.avg("est_occupancy").alias("mean_occupancy"),
        F.avg(F.when(F.col("est_occupancy") == F.lit(cap), 1.0).otherwise(0.0)).alias("capped_share"),
    )


def est_occupancy_price_fallback(
    fct_reviews: DataFrame, fact: DataFrame, listing_per_snapshot: DataFrame
) -> DataFrame:
    """Occupancy estimates whose price falls back to the listing's advertised
    price, at the snapshot the calendar averages came from, when the calendar
    carries none."""
    counts = monthly_review_counts(fct_reviews)
    averages = latest_calendar_month_averages(fact).select(
        "listing_id", "month_start", F.col("snapshot_date").alias("__snapshot"), "avg_price", "avg_min_nights"
    )
    est = occupancy_estimates(counts, averages, REVIEW_RATES)
    listing_price = listing_per_snapshot.select(
        "listing_id", F.col("snapshot_date").alias("__snapshot"), F.col("price").cast("double").alias("__list_price")
    )
    with_price = est.join(listing_price, ["listing_id", "__snapshot"], "left")
    price_used = F.coalesce("avg_price", "__list_price")
    source = (
        F.when(F.col("avg_price").isNotNull(), F.lit("calendar"))
        .when(F.col("__list_price").isNotNull(), F.lit("listing"))
        .otherwise(F.lit("none"))
    )
    out = with_price.withColumn("price_used", price_used).withColumn("price_source", source)
    revenue = F.col("est_occupancy") * F.col("days_in_month") * F.coalesce("price_used", F.lit(0.0))
    return out.select(
        "listing_id", "month_start", "review_rate", "reviews_in_month", "avg_min_nights", "days_in_month",
        "est_occupancy", "price_used", "price_source", revenue.alias("est_revenue"),
    )


def occupancy_estimate_reconciliation(
    raw_listings: DataFrame, est: DataFrame, rates: Sequence[float] = REVIEW_RATES
) -> DataFrame:
    """Per listing, snapshot and review rate: the booked nights that the snapshot
    states for the past year, and those that the model gives for the twelve whole
    months before the snapshot's month.

    Listings and modelled months are sorted together by month, so one sliding
    frame of twelve months adds the nights up without a join.
    """
    rows = raw_listings.select(
        strict_integer("id").alias("listing_id"), snapshot_of(raw_listings).alias("snapshot_date"),
        lenient_integer("estimated_occupancy_l365d").alias("stated_nights"), *LINEAGE,
    )
    rows = first_per_key(rows, ("listing_id", "snapshot_date"), row_order()).drop(*LINEAGE)
    stated = rows.select("*", F.explode(F.array(*[F.lit(float(r)) for r in rates])).alias("review_rate"), F.lit(True).alias("asked"))
    modelled = est.select(
        "listing_id", "review_rate", F.col("month_start").alias("snapshot_date"),
        (F.col("est_occupancy") * F.col("days_in_month")).alias("nights"),
    )
    both = stated.unionByName(modelled, allowMissingColumns=True).withColumn(
        "month", F.year("snapshot_date") * 12 + F.month("snapshot_date")
    )
    past_year = Window.partitionBy("listing_id", "review_rate").orderBy("month").rangeBetween(-12, -1)
    summed = both.withColumn("modelled_nights", F.coalesce(F.sum("nights").over(past_year), F.lit(0.0))).where("asked")
    return summed.select(
        "listing_id", "snapshot_date", "review_rate", "stated_nights", "modelled_nights",
        F.round(F.col("modelled_nights") - F.col("stated_nights"), 2).alias("difference"),
    )

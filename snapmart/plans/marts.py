"""Mart models: history dimensions, facts and the occupancy and price analytics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.functions import (
    date_attributes,
    days_in_month,
    month_start,
    relative_change_4dp,
    surrogate_key,
    to_cents,
)
from snapmart.operators.history import (
    UNKNOWN_KEY,
    current_versions,
    point_in_time_lookup,
    scd2_versions,
    with_unknown_member,
)

HOST_TRACKED = (
    "is_superhost", "host_response_time", "host_response_rate", "host_acceptance_rate",
    "host_listings_count", "is_identity_verified",
)
LISTING_TRACKED = (
    "neighbourhood", "room_type", "property_type", "accommodates", "bedrooms", "beds",
    "minimum_nights",
)

DIM_HOST_COLUMNS = (
    "host_key", "host_id", "host_name", "host_since", "host_response_time", "host_response_rate",
    "host_acceptance_rate", "is_superhost", "host_listings_count", "is_identity_verified",
    "valid_from", "valid_to", "is_current",
)
DIM_LISTING_COLUMNS = (
    "listing_key", "listing_id", "listing_name", "host_id", "neighbourhood", "room_type",
    "property_type", "accommodates", "bedrooms", "beds", "minimum_nights", "valid_from",
    "valid_to", "is_current",
)
FCT_CALENDAR_COLUMNS = (
    "calendar_day_key", "listing_key", "host_key", "listing_id", "calendar_date", "is_available",
    "price", "minimum_nights", "snapshot_date",
)
EST_OCCUPANCY_COLUMNS = (
    "listing_id", "month_start", "review_rate", "reviews_in_month", "avg_price", "avg_min_nights",
    "days_in_month", "est_bookings", "est_nights", "est_occupancy", "est_revenue",
)
PRICING_GAP_COLUMNS = (
    "listing_id", "listing_key", "neighbourhood", "room_type", "current_price",
    "peer_median_price", "peer_count", "price_gap_pct",
)

# Review-rate scenarios: the share of stays that leave a review.
REVIEW_RATES = (0.305, 0.50, 0.72)
MIN_STAY_NIGHTS = 3
OCCUPANCY_CAP = 0.70
MIN_PEERS = 5
DIM_DATE_START = dt.date(2010, 1, 1)
DIM_DATE_HORIZON_DAYS = 400


def dim_host(stg_hosts: DataFrame) -> DataFrame:
    """Type-2 host history on six tracked attributes, plus the Unknown row."""
    versions = scd2_versions(stg_hosts, "host_id", "snapshot_date", HOST_TRACKED, "host_key")
    dim = with_unknown_member(versions.select(*DIM_HOST_COLUMNS), "host_key", "host_name")
    return dim.select(*DIM_HOST_COLUMNS)


def dim_listing(listing_per_snapshot: DataFrame) -> DataFrame:
    """Type-2 listing history on seven tracked attributes, plus the Unknown row.

    Input holds one row per (listing, snapshot). Price is not tracked; name and
    host come from each version's first snapshot.
    """
    versions = scd2_versions(
        listing_per_snapshot, "listing_id", "snapshot_date", LISTING_TRACKED, "listing_key"
    )
    dim = with_unknown_member(versions.select(*DIM_LISTING_COLUMNS), "listing_key", "listing_name")
    return dim.select(*DIM_LISTING_COLUMNS)


def dim_date(spark: SparkSession, as_of: dt.date, start: dt.date = DIM_DATE_START,
             horizon_days: int = DIM_DATE_HORIZON_DAYS) -> DataFrame:
    """One row per day from `start` up to `as_of + horizon_days`, end excluded."""
    end = as_of + dt.timedelta(days=horizon_days)
    days = max((end - start).days, 0)
    spine = spark.range(0, days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    return spine.select("date_day", *[v.alias(k) for k, v in date_attributes("date_day").items()])


def fct_reviews(stg_reviews: DataFrame) -> DataFrame:
    """The deduplicated reviews, as stored in the review fact."""
    return stg_reviews.select("review_id", "listing_id", "review_date", "reviewer_id", "first_seen_snapshot")


def calendar_version_keys(
    pairs: DataFrame,
    listing_per_snapshot: DataFrame,
    dim_listing_df: DataFrame,
    dim_host_df: DataFrame,
) -> DataFrame:
    """Dimension keys valid at each (listing_id, snapshot_date) pair.

    The listing version is chosen by the snapshot date. The host is the one
    named by the listing's own row of that snapshot, and its version is chosen
    the same way. A pair with no match gets '-1'. Working on the distinct
    pairs instead of every calendar day keeps the range joins small: a key's
    version depends on the snapshot, never on the calendar day.
    """
    listing_versions = current_or_all(dim_listing_df, "listing_id")
    with_listing = point_in_time_lookup(
        pairs, listing_versions, "listing_id", "listing_id", "snapshot_date", ["listing_key"]
    )
    hosts = listing_per_snapshot.select("listing_id", "snapshot_date", "host_id")
    with_host_id = with_listing.join(hosts, ["listing_id", "snapshot_date"], "left")
    host_versions = current_or_all(dim_host_df, "host_id")
    with_host = point_in_time_lookup(
        with_host_id, host_versions, "host_id", "host_id", "snapshot_date", ["host_key"]
    )
    return with_host.select(
        "listing_id",
        "snapshot_date",
        F.coalesce("listing_key", F.lit(UNKNOWN_KEY)).alias("listing_key"),
        F.coalesce("host_key", F.lit(UNKNOWN_KEY)).alias("host_key"),
    )


def current_or_all(dim: DataFrame, nk: str) -> DataFrame:
    """All real versions of a dimension (the Unknown row has no natural key)."""
    return dim.where(F.col(nk).isNotNull())


def fct_calendar_day(
    calendar_days: DataFrame,
    listing_per_snapshot: DataFrame,
    dim_listing_df: DataFrame,
    dim_host_df: DataFrame,
    calendar_rows: DataFrame | None = None,
) -> DataFrame:
    """Calendar fact: one row per (listing, day, snapshot) with the listing and
    host versions valid at that snapshot.

    `calendar_days` is already one row per key. The keys of the distinct
    (listing, snapshot) pairs are resolved first and joined back on both
    columns; that side is about 1/365 of the fact, so adaptive execution
    broadcasts it whenever its measured size allows. The pairs are taken from
    `calendar_rows` (the typed calendar before deduplication) when given:
    reading two columns with map-side aggregation is far cheaper than a second
    deduplication of every row.
    """
    source = calendar_rows if calendar_rows is not None else calendar_days
    pairs = source.select("listing_id", "snapshot_date").distinct()
    keys = calendar_version_keys(pairs, listing_per_snapshot, dim_listing_df, dim_host_df)
    fact = calendar_days.join(keys, ["listing_id", "snapshot_date"], "left")
    return fact.select(
        surrogate_key("listing_id", "calendar_date", "snapshot_date").alias("calendar_day_key"),
        F.coalesce("listing_key", F.lit(UNKNOWN_KEY)).alias("listing_key"),
        F.coalesce("host_key", F.lit(UNKNOWN_KEY)).alias("host_key"),
        "listing_id",
        "calendar_date",
        "is_available",
        "price",
        "minimum_nights",
        "snapshot_date",
    )


def monthly_review_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per listing and month of review date; empty months have no row."""
    return reviews.groupBy("listing_id", month_start("review_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("review_count")
    )


def latest_calendar_month_averages(fact: DataFrame) -> DataFrame:
    """Per listing and month, mean price and minimum nights over the fact rows of
    the newest snapshot that covers the month (even partly).

    Sums are exact (decimal and integer) and divided once as doubles, so the
    result does not depend on the order rows are added in.
    """
    per_snapshot = fact.groupBy(
        "listing_id", month_start("calendar_date").alias("month_start"), "snapshot_date"
    ).agg(
        F.count(F.lit(1)).alias("days_covered"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum("minimum_nights").alias("nights_sum"),
        F.count("minimum_nights").alias("nights_n"),
    )
    newest = F.max("snapshot_date").over(Window.partitionBy("listing_id", "month_start"))
    latest = per_snapshot.withColumn("__newest", newest).where(F.col("snapshot_date") == F.col("__newest"))
    return latest.select(
        "listing_id",
        "month_start",
        "snapshot_date",
        "days_covered",
        (F.col("price_sum").cast("double") / F.col("price_n")).alias("avg_price"),
        (F.col("nights_sum").cast("double") / F.col("nights_n")).alias("avg_min_nights"),
    )


def occupancy_estimates(
    review_counts: DataFrame,
    month_averages: DataFrame,
    rates: Sequence[float] = REVIEW_RATES,
    min_stay: int = MIN_STAY_NIGHTS,
    cap: float = OCCUPANCY_CAP,
) -> DataFrame:
    """Bookings, nights, occupancy and revenue per reviewed listing-month and rate.

    Both inputs are reduced to listing-months before they meet, and the rate
    scenarios are generated last with `explode`, not a join.
    """
    joined = review_counts.join(month_averages, ["listing_id", "month_start"], "left")
    expanded = joined.withColumn("review_rate", F.explode(F.array(*[F.lit(float(r)) for r in rates])))
    days = days_in_month("month_start")
    bookings = F.col("reviews_in_month") / F.col("review_rate")
    nights = F.col("est_bookings") * F.greatest(F.lit(float(min_stay)), F.coalesce("avg_min_nights", F.lit(float(min_stay))))
    occupancy = F.least(F.col("est_nights") / F.col("days_in_month"), F.lit(cap))
    return (
        expanded.withColumnRenamed("review_count", "reviews_in_month")
        .withColumn("days_in_month", days.cast("int"))
        .withColumn("est_bookings", bookings)
        .withColumn("est_nights", nights)
        .withColumn("est_occupancy", F.when(F.col("est_nights").isNotNull(), occupancy))
    )


def est_occupancy(fct_reviews_df: DataFrame, fact: DataFrame, rates: Sequence[float] = REVIEW_RATES) -> DataFrame:
    """Occupancy and revenue estimates under each review-rate scenario."""
    counts = monthly_review_counts(fct_reviews_df)
    averages = latest_calendar_month_averages(fact).select("listing_id", "month_start", "avg_price", "avg_min_nights")
    est = occupancy_estimates(counts, averages, rates)
    revenue = F.col("est_occupancy") * F.col("days_in_month") * F.coalesce("avg_price", F.lit(0.0))
    return est.withColumn("est_revenue", revenue).select(*EST_OCCUPANCY_COLUMNS)


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows at the table-wide newest `date_col` (one date for the whole table).

    The newest date is a one-row aggregate, broadcast into a semi-join: its
    size is fixed at one row whatever the data size.
    """
    newest = df.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(newest), [date_col], "left_semi")


def peer_price_stats(priced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact median price and row count per group of `keys`.

    The median is taken over whole cents, so an even count gives the exact mean
    of the middle pair. `median2` is twice the median in cents, an integer.
    Spark's exact percentile keeps one counter per distinct price per group,
    which bounds its memory by distinct prices, not rows.
    """
    return priced.groupBy(*keys).agg(
        (F.median(to_cents("price")) * 2).cast("bigint").alias("median2"),
        F.count(F.lit(1)).alias("peer_count"),
    )


def median_from_doubled_cents(median2: str = "median2"):
    """decimal(11,3) price from twice its value in cents."""
    return ((F.col(median2) * 5).cast("decimal(38,0)") / F.lit(1000)).cast("decimal(11,3)")


def price_gaps(priced: DataFrame, group_keys: Sequence[str], min_peers: int = MIN_PEERS) -> DataFrame:
    """Each priced row with its peer group's median, size and relative gap.

    Rows with a NULL group key have no peers and are dropped.
    """
    grouped = priced
    for k in group_keys:
        grouped = grouped.where(F.col(k).isNotNull())
    stats = peer_price_stats(grouped, group_keys)
    joined = grouped.join(stats, list(group_keys), "inner")
    gap = relative_change_4dp(to_cents("price") * 2, F.col("median2"))
    return joined.select(
        "*",
        median_from_doubled_cents().alias("peer_median_price"),
        F.when(F.col("peer_count") >= min_peers, gap).alias("price_gap_pct"),
    )


def pricing_gap(stg_listings_df: DataFrame, dim_listing_df: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Each latest-snapshot listing price against its neighbourhood and room-type peers."""
    latest = latest_snapshot(stg_listings_df).where(F.col("price").isNotNull())
    gaps = price_gaps(latest, ("neighbourhood", "room_type"), min_peers)
    current = current_versions(dim_listing_df, "listing_id").select("listing_id", "listing_key")
    return gaps.join(current, ["listing_id"], "left").select(
        "listing_id",
        "listing_key",
        "neighbourhood",
        "room_type",
        F.col("price").alias("current_price"),
        "peer_median_price",
        "peer_count",
        "price_gap_pct",
    )

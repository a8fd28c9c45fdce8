"""Listing analytics over the listing staging rows and the listing history.

Most reports work on one row per (listing, snapshot): a listing repeated in a
snapshot (a re-delivered file) uses its lowest record number, then file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions import relative_change_4dp, to_cents
from snapmart.operators.history import point_in_time_lookup
from snapmart.operators.snapshots import next_of, position_of, previous_of, snapshot_dates
from snapmart.plans.marts import HOST_TRACKED, LISTING_TRACKED, latest_snapshot, median_from_doubled_cents, price_gaps

ENTIRE_HOME = "Entire home/apt"
PRIVATE_ROOM = "Private room"


def latest_listing_snapshot(stg_listings: DataFrame) -> DataFrame:
    """Listing rows of the table-wide newest snapshot; repeats stay."""
    return latest_snapshot(stg_listings).select(
        "listing_id", "host_id", "neighbourhood", "room_type", "price", "snapshot_date"
    )


def peer_price_medians(stg_listings: DataFrame) -> DataFrame:
    """Exact median price and row count per (neighbourhood, room type), latest snapshot."""
    priced = latest_snapshot(stg_listings).where(F.col("price").isNotNull())
    stats = priced.groupBy("neighbourhood", "room_type").agg(
        (F.median(to_cents("price")) * 2).cast("bigint").alias("median2"),
        F.count(F.lit(1)).alias("peer_count"),
    )
    return stats.select("neighbourhood", "room_type", median_from_doubled_cents().alias("peer_median_price"), "peer_count")


def listing_snapshot_diff(listing_per_snapshot: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per snapshot: listings added, removed, kept and changed since the previous one.
    `dates` are the table's snapshots in order.

    Each row of snapshot P is moved forward to P's successor and full-outer
    joined on (listing, snapshot) with the rows actually seen there, so the
    comparison is one equi-join, never a pairing of whole snapshots.
    """
    rows = listing_per_snapshot.where(F.col("snapshot_date").isNotNull()).select(
        "listing_id", "snapshot_date", "price", *LISTING_TRACKED, F.lit(True).alias("__seen")
    )
    moved = rows.withColumn("snapshot_date", next_of(dates, "snapshot_date")).where(
        F.col("snapshot_date").isNotNull()
    )
    j = rows.alias("c").join(moved.alias("p"), ["listing_id", "snapshot_date"], "full_outer")
    changed = F.lit(False)
    for c in LISTING_TRACKED:
        changed = changed | ~F.col(f"c.{c}").eqNullSafe(F.col(f"p.{c}"))
    now, before = F.col("c.__seen").isNotNull(), F.col("p.__seen").isNotNull()
    both = now & before
    stats = j.groupBy("snapshot_date").agg(
        F.count_if(now & ~before).alias("added"),
        F.count_if(~now & before).alias("removed"),
        F.count_if(both).alias("kept"),
        F.count_if(both & changed).alias("changed"),
        F.count_if(both & ~F.col("c.price").eqNullSafe(F.col("p.price"))).alias("price_changed"),
    )
    return stats.select(
        "snapshot_date",
        previous_of(dates, "snapshot_date").alias("previous_snapshot"),
        "added", "removed", "kept", "changed", "price_changed",
    )


def listing_lifecycle(stg_listings: DataFrame) -> DataFrame:
    """Per listing: first and last snapshot, snapshots present and missed, activity.
    A listing that only occurs in files without a date has neither and is not active."""
    rows = stg_listings.select("listing_id", "snapshot_date")
    dates = snapshot_dates(rows)
    per = rows.groupBy("listing_id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count_distinct("snapshot_date").alias("snapshots_present"),
    )
    span = position_of(dates, "last_seen") - position_of(dates, "first_seen") + 1
    latest = dates[-1] if dates else None
    return per.select(
        "listing_id", "first_seen", "last_seen", "snapshots_present",
        F.coalesce((span - F.col("snapshots_present")).cast("bigint"), F.lit(0)).alias("snapshots_missed"),
        F.coalesce(F.col("last_seen") == F.lit(latest), F.lit(False)).alias("is_active"),
    )


def host_portfolio_by_snapshot(stg_listings: DataFrame) -> DataFrame:
    """Per host and snapshot: distinct listings, in total and by room type.

    Spark plans the distinct counts as a two-level aggregate that first
    reduces on (host, snapshot, value), so a host owning a large share of the
    listings is pre-aggregated on the map side.
    """
    rows = stg_listings.where(F.col("host_id").isNotNull())
    return rows.groupBy("host_id", "snapshot_date").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct(F.when(F.col("room_type") == ENTIRE_HOME, F.col("listing_id"))).alias("entire_homes"),
        F.count_distinct(F.when(F.col("room_type") == PRIVATE_ROOM, F.col("listing_id"))).alias("private_rooms"),
        F.count_distinct("neighbourhood").alias("neighbourhoods"),
    )


def commercial_host_share(listing_per_snapshot: DataFrame, k: int = 2) -> DataFrame:
    """Per snapshot and neighbourhood: share of listings whose host has at least
    `k` listings city-wide in that snapshot."""
    rows = listing_per_snapshot.select("listing_id", "host_id", "neighbourhood", "snapshot_date")
    hosts = (
        rows.where(F.col("host_id").isNotNull())
        .groupBy("host_id", "snapshot_date")
        .agg(F.count_distinct("listing_id").alias("__host_listings"))
        .where(F.col("__host_listings") >= k)
        .select("host_id", "snapshot_date", F.lit(True).alias("__multi"))
    )
    # Adaptive execution splits the partition of a host that owns a large
    # share of the listings when this join is not broadcast.
    flagged = rows.join(hosts, ["host_id", "snapshot_date"], "left")
    agg = flagged.groupBy("snapshot_date", "neighbourhood").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct(F.when(F.col("__multi"), F.col("listing_id"))).alias("multi_host_listings"),
    )
    return agg.withColumn("share", F.col("multi_host_listings") / F.col("listings"))


def neighbourhood_price_trend(listing_per_snapshot: DataFrame) -> DataFrame:
    """Per snapshot, neighbourhood and room type: priced listings, exact median,
    mean, minimum and maximum price."""
    priced = listing_per_snapshot.where(F.col("price").isNotNull())
    agg = priced.groupBy("snapshot_date", "neighbourhood", "room_type").agg(
        F.count(F.lit(1)).alias("priced_listings"),
        (F.median(to_cents("price")) * 2).cast("bigint").alias("median2"),
        F.sum("price").alias("__sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return agg.select(
        "snapshot_date", "neighbourhood", "room_type", "priced_listings",
        median_from_doubled_cents().alias("median_price"),
        (F.col("__sum").cast("double") / F.col("priced_listings")).alias("mean_price"),
        "min_price", "max_price",
    )


def price_change_events(listing_per_snapshot: DataFrame) -> DataFrame:
    """Each change of a listing's price between consecutive appearances."""
    w = Window.partitionBy("listing_id").orderBy(F.col("snapshot_date").asc_nulls_last())
    rows = listing_per_snapshot.select(
        "listing_id",
        F.lag("snapshot_date").over(w).alias("from_snapshot"),
        F.col("snapshot_date").alias("to_snapshot"),
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
        F.lag(F.lit(1)).over(w).alias("__has_prev"),
    )
    changes = rows.where(
        F.col("__has_prev").isNotNull()
        & F.col("old_price").isNotNull()
        & F.col("new_price").isNotNull()
        & (F.col("old_price") != F.col("new_price"))
    )
    return changes.select(
        "listing_id", "from_snapshot", "to_snapshot", "old_price", "new_price",
        relative_change_4dp(to_cents("new_price"), to_cents("old_price")).alias("pct_change"),
    )


def pricing_gap_history(stg_listings: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Peer-median price gaps at every snapshot, with the listing version valid then."""
    priced = stg_listings.where(F.col("price").isNotNull())
    gaps = price_gaps(priced, ("snapshot_date", "neighbourhood", "room_type"))
    versions = dim_listing.where(F.col("listing_id").isNotNull())
    with_key = point_in_time_lookup(gaps, versions, "listing_id", "listing_id", "snapshot_date", ["listing_key"])
    return with_key.select(
        "snapshot_date", "listing_id", "listing_key", "neighbourhood", "room_type",
        F.col("price").alias("current_price"), "peer_median_price", "peer_count", "price_gap_pct",
    )


def host_attribute_history(stg_hosts: DataFrame) -> DataFrame:
    """Per snapshot: hosts, superhosts, and superhost status gained or lost since
    each host's previous observation."""
    w = Window.partitionBy("host_id").orderBy(F.col("snapshot_date").asc_nulls_last())
    rows = stg_hosts.select(
        "snapshot_date",
        "is_superhost",
        F.lag("is_superhost").over(w).alias("__prev"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("__has_prev"),
    )
    now_true = F.coalesce(F.col("is_superhost"), F.lit(False))
    prev_true = F.coalesce(F.col("__prev"), F.lit(False))
    return rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.count_if(now_true).alias("superhosts"),
        F.count_if(F.col("__has_prev") & now_true & ~prev_true).alias("gained"),
        F.count_if(F.col("__has_prev") & ~now_true & prev_true).alias("lost"),
        F.count_if(~F.col("__has_prev")).alias("new_hosts"),
    )


def listing_version_counts(dim_listing: DataFrame) -> DataFrame:
    """Per listing: number of versions, first and current start, room-type changes."""
    versions = dim_listing.where(F.col("listing_id").isNotNull())
    w = Window.partitionBy("listing_id").orderBy(F.col("valid_from").asc_nulls_last())
    marked = versions.select(
        "listing_id", "valid_from", "is_current",
        (F.lag(F.lit(1)).over(w).isNotNull() & ~F.col("room_type").eqNullSafe(F.lag("room_type").over(w))).alias(
            "__rt_change"
        ),
    )
    return marked.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max(F.when(F.col("is_current"), F.col("valid_from"))).alias("current_valid_from"),
        F.count_if("__rt_change").alias("room_type_changes"),
    )


def approx_price_quantiles(stg_listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentile prices per (neighbourhood,
    room type) in the latest snapshot, with the exact group size.

    Spark's percentile sketch keeps a bounded summary per group (about
    `accuracy` entries), so a group holding a large share of the listings
    costs no more memory than a small one; each estimate is a price that
    occurs in the group, within 1/`accuracy` of the exact rank.
    """
    priced = latest_snapshot(stg_listings).where(F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75], accuracy)
    agg = priced.groupBy("neighbourhood", "room_type").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(
        "neighbourhood", "room_type", "n",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
    )


def host_attribute_conflicts(hosts_lineage: DataFrame) -> DataFrame:
    """Hosts whose listing rows of one snapshot disagree on the tracked host
    attributes. The host staging keeps one of those rows (the lowest record
    number), so these are the observations the host history never sees.

    The distinct count reduces each (host, snapshot) to its few distinct
    attribute tuples on the map side, so a host with many listings does not
    pile its rows into one task.
    """
    tuple_col = F.struct(*HOST_TRACKED)
    agg = hosts_lineage.groupBy("host_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_distinct(tuple_col).alias("attribute_versions"),
    )
    return agg.where(F.col("attribute_versions") > 1)

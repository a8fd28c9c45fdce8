"""Staging models: typed projections of the raw snapshot tables.

Each `*_with_lineage` function keeps `_source_file`, `_file_row` and
`_loaded_at` next to the typed columns, because later steps break ties on
them; the public staging models drop them. Only the columns a model reads are
selected, so Parquet scans read those columns and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions import (
    lenient_decimal,
    lenient_integer,
    parse_date,
    parse_flag,
    parse_money,
    parse_percent,
    snapshot_date_from_path,
    strict_integer,
)
from snapmart.operators.dedup import first_per_key

STG_CALENDAR_COLUMNS = (
    "listing_id", "calendar_date", "is_available", "price", "minimum_nights",
    "maximum_nights", "snapshot_date", "_loaded_at",
)
STG_LISTINGS_COLUMNS = (
    "listing_id", "listing_name", "neighbourhood", "room_type", "property_type", "accommodates",
    "bedrooms", "beds", "price", "minimum_nights", "availability_365", "number_of_reviews",
    "review_scores_rating", "host_id", "snapshot_date",
)
STG_HOSTS_COLUMNS = (
    "host_id", "host_name", "host_since", "host_response_time", "host_response_rate",
    "host_acceptance_rate", "is_superhost", "host_listings_count", "is_identity_verified",
    "snapshot_date",
)
STG_REVIEWS_COLUMNS = ("review_id", "listing_id", "review_date", "reviewer_id", "first_seen_snapshot")

LINEAGE = ("_source_file", "_file_row", "_loaded_at")


def row_order() -> tuple[Column, ...]:
    """Tie order "lowest record number, then file, then load time"."""
    return tuple(F.col(c).asc_nulls_last() for c in ("_file_row", "_source_file", "_loaded_at"))


def file_order() -> tuple[Column, ...]:
    """Tie order "first file, then lowest record number, then load time"."""
    return tuple(F.col(c).asc_nulls_last() for c in ("_source_file", "_file_row", "_loaded_at"))


def snapshot_of(raw: DataFrame) -> Column:
    """Snapshot date of raw rows: the stored partition column when the table is
    partitioned by it (so filters on it prune folders), else read from the path.

    Stored raw tables derive that column from the same path expression.
    """
    if "snapshot_date" in raw.columns:
        return F.col("snapshot_date")
    return snapshot_date_from_path("_source_file")


def calendar_with_lineage(raw_calendar: DataFrame) -> DataFrame:
    """Typed calendar rows plus lineage; one row per raw row."""
    return raw_calendar.select(
        strict_integer("listing_id").alias("listing_id"),
        parse_date("date").alias("calendar_date"),
        parse_flag("available").alias("is_available"),
        parse_money("price").alias("price"),
        lenient_integer("minimum_nights").alias("minimum_nights"),
        lenient_integer("maximum_nights").alias("maximum_nights"),
        snapshot_of(raw_calendar).alias("snapshot_date"),
        *LINEAGE,
    )


def stg_calendar(raw_calendar: DataFrame) -> DataFrame:
    """Typed calendar with its snapshot date; no filter or deduplication."""
    return calendar_with_lineage(raw_calendar).select(*STG_CALENDAR_COLUMNS)


def calendar_days(calendar_lineage: DataFrame) -> DataFrame:
    """One calendar row per (listing, day, snapshot): the first by file and record.

    Repeated blocks of a listing inside one file, and a file loaded twice,
    collapse here before any join, so a hot listing costs no more than others.
    Months of a listing travel together; whole listings may have too many copies.
    """
    near = F.xxhash64("listing_id", "snapshot_date", F.trunc("calendar_date", "month"))
    return first_per_key(calendar_lineage, ("listing_id", "calendar_date", "snapshot_date"), file_order(), [near])


def listings_with_lineage(raw_listings: DataFrame) -> DataFrame:
    """Typed listing rows plus lineage; one row per raw row."""
    return raw_listings.select(
        strict_integer("id").alias("listing_id"),
        F.col("name").alias("listing_name"),
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        "room_type",
        "property_type",
        lenient_integer("accommodates").alias("accommodates"),
        lenient_integer("bedrooms").alias("bedrooms"),
        lenient_integer("beds").alias("beds"),
        parse_money("price").alias("price"),
        lenient_integer("minimum_nights").alias("minimum_nights"),
        lenient_integer("availability_365").alias("availability_365"),
        lenient_integer("number_of_reviews").alias("number_of_reviews"),
        lenient_decimal("review_scores_rating", 3, 2).alias("review_scores_rating"),
        strict_integer("host_id").alias("host_id"),
        snapshot_of(raw_listings).alias("snapshot_date"),
        *LINEAGE,
    )


def stg_listings(raw_listings: DataFrame) -> DataFrame:
    """Typed listings (14 columns) with the snapshot date; repeats stay."""
    return listings_with_lineage(raw_listings).select(*STG_LISTINGS_COLUMNS)


def listing_per_snapshot(listing_lineage: DataFrame) -> DataFrame:
    """One listing row per (listing, snapshot): lowest record number, then file."""
    return first_per_key(listing_lineage, ("listing_id", "snapshot_date"), row_order())


def hosts_with_lineage(raw_listings: DataFrame) -> DataFrame:
    """Typed host attributes of every listing row with a host, plus lineage."""
    return raw_listings.where(F.col("host_id").isNotNull()).select(
        strict_integer("host_id").alias("host_id"),
        "host_name",
        parse_date("host_since").alias("host_since"),
        "host_response_time",
        parse_percent("host_response_rate").alias("host_response_rate"),
        parse_percent("host_acceptance_rate").alias("host_acceptance_rate"),
        parse_flag("host_is_superhost").alias("is_superhost"),
        lenient_integer("host_listings_count").alias("host_listings_count"),
        parse_flag("host_identity_verified").alias("is_identity_verified"),
        snapshot_of(raw_listings).alias("snapshot_date"),
        *LINEAGE,
    )


def stg_hosts(raw_listings: DataFrame) -> DataFrame:
    """One host record per (host, snapshot): its lowest record number, then file."""
    hosts = first_per_key(hosts_with_lineage(raw_listings), ("host_id", "snapshot_date"), row_order())
    return hosts.select(*STG_HOSTS_COLUMNS)


def reviews_with_lineage(raw_reviews: DataFrame, *texts: str) -> DataFrame:
    """Typed review sightings plus lineage. Names and comment text are dropped, unless named in `texts`."""
    return raw_reviews.select(
        strict_integer("id").alias("review_id"),
        strict_integer("listing_id").alias("listing_id"),
        parse_date("date").alias("review_date"),
        lenient_integer("reviewer_id").alias("reviewer_id"),
        snapshot_of(raw_reviews).alias("snapshot_date"),
        *texts,
        *LINEAGE,
    )


def first_sightings(raw_reviews: DataFrame, *texts: str) -> DataFrame:
    """The earliest sighting of each review, with the raw columns named in `texts`."""
    order = (F.col("snapshot_date").asc_nulls_last(), *file_order())
    return first_per_key(reviews_with_lineage(raw_reviews, *texts), ("review_id",), order)


def stg_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Each review once, from its earliest sighting; later edits are ignored."""
    return first_sightings(raw_reviews).select(
        "review_id", "listing_id", "review_date", "reviewer_id",
        F.col("snapshot_date").alias("first_seen_snapshot"),
    )

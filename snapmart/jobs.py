"""Job entry points: each takes a Spark session and the folder holding the raw
tables, and returns the job's result as a DataFrame.

A data team schedules these directly (see the README); each one reads the
whole raw tables of the folder, so its work grows with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators.snapshots import snapshot_dates
from snapmart.plans import (
    audit, build, calendar, drift, guests, hosts, incremental, listings, marts, occupancy, pricing, quality_suite,
    review_history, reviews, versions,
)
from snapmart.plans.models import SnapshotModels
from snapmart.session import new_work_folder
from snapmart.sources import raw_store, storage
from snapmart.sources.raw import CALENDAR, LISTINGS, REVIEWS, RawTables


def _models(spark: SparkSession, folder: str) -> SnapshotModels:
    return SnapshotModels.from_folder(spark, folder)


def stg_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Typed calendar rows with their snapshot date; no dedup."""
    return _models(spark, folder).stg_calendar


def stg_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listing rows (14 columns) with their snapshot date; no dedup."""
    return _models(spark, folder).stg_listings


def stg_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """One host record per host and snapshot."""
    return _models(spark, folder).stg_hosts


def stg_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each review once, from the earliest snapshot holding it."""
    return _models(spark, folder).stg_reviews


def dim_host(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 host history, stored (replaced in full) and read back."""
    return storage.replace_table(_models(spark, folder).dim_host, new_work_folder(spark, "dim_host"))


def dim_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 listing history, stored (replaced in full) and read back."""
    return storage.replace_table(_models(spark, folder).dim_listing, new_work_folder(spark, "dim_listing"))


def fct_calendar_day(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fact with the listing and host versions valid at each snapshot,
    stored partitioned by snapshot date and clustered by calendar date."""
    path = new_work_folder(spark, "fct_calendar_day")
    incremental.write_fact(_models(spark, folder).fct_calendar_day, path)
    return spark.read.parquet(path).select(*marts.FCT_CALENDAR_COLUMNS)


def est_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy and revenue estimates per reviewed listing-month and scenario."""
    return _models(spark, folder).est_occupancy


def pricing_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Latest listing prices against their peer-group medians."""
    return _models(spark, folder).pricing_gap


# Reports that grade data against a clock use this fixed time when run as
# scheduled jobs from a folder, so their results are reproducible.
REPORT_AS_OF = dt.datetime(2026, 10, 1, 0, 0, 0)
# The load history covers the fourteen days before the newest snapshot's loads were done.
LOAD_HISTORY_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def fct_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The review fact, stored in full under the checkpoint folder and read back."""
    path = new_work_folder(spark, "fct_reviews")
    return storage.replace_table(_models(spark, folder).fct_reviews, path)


def monthly_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per listing and month of review date."""
    return marts.monthly_review_counts(_models(spark, folder).fct_reviews)


def latest_calendar_month_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing and month, calendar means from the newest covering snapshot."""
    return marts.latest_calendar_month_averages(_models(spark, folder).calendar_fact_days)


def peer_price_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median price per neighbourhood and room type, latest snapshot."""
    return listings.peer_price_medians(_models(spark, folder).stg_listings)


def latest_listing_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows of the newest snapshot of the whole table."""
    return listings.latest_listing_snapshot(_models(spark, folder).stg_listings)


def calendar_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Newest calendar snapshot date and its row count."""
    return calendar.calendar_high_water_mark(_models(spark, folder).stg_calendar)


def room_type_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing rows per snapshot and room_type text."""
    return audit.room_type_frequencies(_raw(spark, folder).listings)


def calendar_fill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw calendar rows and filled columns per snapshot."""
    return calendar.calendar_fill_counts(_raw(spark, folder).calendar)


def rows_per_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per table and source file."""
    raw = _raw(spark, folder)
    return audit.rows_per_source_file(raw.listings, raw.calendar, raw.reviews)


def file_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Successful loads against the raw rows they wrote."""
    raw = _raw(spark, folder)
    return audit.file_load_reconciliation(raw.copy_history, raw.listings, raw.calendar, raw.reviews)


def snapshot_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, which entities arrived and their raw row counts."""
    raw = _raw(spark, folder)
    return audit.snapshot_completeness(raw.listings, raw.calendar, raw.reviews)


def duplicate_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews repeated inside one snapshot."""
    return reviews.duplicate_review_rows(_raw(spark, folder).reviews)


def duplicate_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Listings repeated inside one snapshot."""
    return audit.duplicate_listing_rows(_raw(spark, folder).listings)


def listing_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Listings added, removed, kept and changed per snapshot."""
    models = _models(spark, folder)
    return listings.listing_snapshot_diff(models.listing_per_snapshot, snapshot_dates(models.stg_listings))


def listing_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """First, last and missed snapshots per listing."""
    return listings.listing_lifecycle(_models(spark, folder).stg_listings)


def host_portfolio_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per host and snapshot, by room type."""
    return listings.host_portfolio_by_snapshot(_models(spark, folder).stg_listings)


def commercial_host_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of listings run by multi-listing hosts per snapshot and neighbourhood."""
    return listings.commercial_host_share(_models(spark, folder).listing_per_snapshot)


def neighbourhood_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Price statistics per snapshot, neighbourhood and room type."""
    return listings.neighbourhood_price_trend(_models(spark, folder).listing_per_snapshot)


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of a listing's price between consecutive appearances."""
    return listings.price_change_events(_models(spark, folder).listing_per_snapshot)


def calendar_implied_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Nights booked or freed between consecutive calendar snapshots."""
    models = _models(spark, folder)
    return calendar.calendar_implied_bookings(models.calendar_days, snapshot_dates(models.stg_calendar))


def forward_availability_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Available days in the next 30, 90 and 365 days per listing and snapshot."""
    return calendar.forward_availability_rate(_models(spark, folder).calendar_days)


def availability_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stated against observed 365-day availability."""
    m = _models(spark, folder)
    return calendar.availability_reconciliation(m.listing_per_snapshot, m.calendar_days)


def review_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stated review counts against reviews in the same snapshot."""
    m = _models(spark, folder)
    return reviews.review_count_reconciliation(m.listing_per_snapshot, m.raw_reviews)


def late_arriving_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews first seen later than expected."""
    m = _models(spark, folder)
    return reviews.late_arriving_reviews(m.stg_reviews, m.raw_reviews)


def edited_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose text changed between sightings."""
    return reviews.edited_reviews(_raw(spark, folder).reviews)


def top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Top twenty reviewers by distinct reviews, ties included."""
    return reviews.top_reviewers(_models(spark, folder).stg_reviews)


def neighbourhood_review_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and reviewed listings per neighbourhood and month."""
    m = _models(spark, folder)
    return reviews.neighbourhood_review_activity(m.fct_reviews, m.dim_listing)


def occupancy_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy and revenue per neighbourhood and month, middle scenario."""
    m = _models(spark, folder)
    return occupancy.occupancy_by_neighbourhood(m.est_occupancy, m.dim_listing)


def top_revenue_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten hosts by estimated 2025 revenue, ties included."""
    m = _models(spark, folder)
    return occupancy.top_revenue_hosts(m.est_occupancy, m.dim_listing)


def seasonal_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean occupancy per month of year and scenario."""
    return occupancy.seasonal_occupancy(_models(spark, folder).est_occupancy)


def weekend_price_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend against weekday calendar prices per listing and snapshot."""
    return calendar.weekend_price_premium(_models(spark, folder).calendar_fact_days)


def pricing_gap_history(spark: SparkSession, folder: str) -> DataFrame:
    """Peer-median price gaps at every snapshot."""
    m = _models(spark, folder)
    return listings.pricing_gap_history(m.stg_listings, m.dim_listing)


def host_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts, superhosts, gains and losses per snapshot."""
    return listings.host_attribute_history(_models(spark, folder).stg_hosts)


def listing_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """History versions per listing."""
    return listings.listing_version_counts(_models(spark, folder).dim_listing)


def calendar_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fact rows without a listing or host version, per snapshot."""
    return calendar.calendar_orphan_rows(_models(spark, folder).fct_calendar_day)


def reviews_with_listing_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each review with the listing version valid on its date."""
    m = _models(spark, folder)
    return reviews.reviews_with_listing_version(m.fct_reviews, m.dim_listing)


def est_occupancy_price_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy estimates with the listing price as fallback."""
    m = _models(spark, folder)
    return occupancy.est_occupancy_price_fallback(m.fct_reviews, m.calendar_fact_days, m.listing_per_snapshot)


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per month."""
    return reviews.approx_distinct_reviewers(_models(spark, folder).stg_reviews)


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing objects with entity, snapshot date and loadability."""
    return audit.list_landing_files(_raw(spark, folder).landing_files)


def load_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load attempts of the fourteen days before the report time."""
    return audit.load_history_report(_raw(spark, folder).copy_history, LOAD_HISTORY_AS_OF)


def ingest_backlog_status(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files loaded, failed and pending per entity."""
    raw = _raw(spark, folder)
    return audit.ingest_backlog_status(raw.landing_files, raw.copy_history)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age grade of each raw table's newest load at the report time."""
    raw = _raw(spark, folder)
    return audit.source_freshness(raw.listings, raw.calendar, raw.reviews, REPORT_AS_OF)


def not_null_checks(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the required columns of staging and mart models."""
    return quality_suite.not_null_checks(_models(spark, folder))


def unique_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values in unique-key columns."""
    return quality_suite.unique_key_checks(_models(spark, folder))


def unique_combination_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated key tuples per model."""
    return quality_suite.unique_combination_checks(_models(spark, folder))


def room_type_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Room types outside the accepted values."""
    return quality_suite.room_type_accepted_values(_models(spark, folder))


def fact_dimension_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-fact keys missing from their dimensions."""
    return quality_suite.fact_dimension_relationships(_models(spark, folder))


def occupancy_bounds_check(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy estimates outside 0 to 0.70."""
    return quality_suite.occupancy_bounds_check(_models(spark, folder))


def positive_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows with a zero or negative price."""
    return quality_suite.positive_price_check(_models(spark, folder))


def orphan_share_check(spark: SparkSession, folder: str) -> DataFrame:
    """Warning row when over 1% of fact rows lack a listing version."""
    return quality_suite.orphan_share_check(_models(spark, folder))


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping windows and current-version counts in both dimensions."""
    return quality_suite.scd2_integrity_check(_models(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 27 model tests with failure counts and status.

    The tested marts are written once to a fresh folder under the checkpoint
    root and every test reads them from there.
    """
    models = _models(spark, folder)
    models.stored(quality_suite.STORED_MARTS, new_work_folder(spark, "quality"))
    return quality_suite.data_quality_report({name: models[name] for name in quality_suite.TESTED_MODELS})


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles per neighbourhood and room type, latest snapshot."""
    return listings.approx_price_quantiles(_models(spark, folder).stg_listings)


def approx_listing_nights_available(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated listings with an available night per snapshot."""
    return calendar.approx_listing_nights_available(_models(spark, folder).stg_calendar)


# Snapshot removed by the delete job, and first snapshot rebuilt by the
# reprocess job: the calendar snapshot that was loaded twice, and the one
# whose files arrived after a newer snapshot.
DELETED_SNAPSHOT = dt.date(2025, 6, 15)
REPROCESS_FROM = dt.date(2025, 12, 19)


def raw_snapshot_repartition(spark: SparkSession, folder: str) -> DataFrame:
    """The raw calendar rewritten partitioned by snapshot date."""
    path = new_work_folder(spark, "calendar_by_snapshot")
    return raw_store.store_by_snapshot(_raw(spark, folder).calendar, path)


def delete_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Remove one snapshot from a stored raw calendar; rows per remaining snapshot."""
    path = new_work_folder(spark, "calendar_raw")
    raw_store.store_by_snapshot(_raw(spark, folder).calendar, path)
    raw_store.delete_snapshot(spark, path, DELETED_SNAPSHOT)
    return raw_store.rows_per_snapshot(spark.read.parquet(path))


def fct_calendar_day_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The stored calendar fact after an incremental run (the first run builds it)."""
    path = new_work_folder(spark, "fct_calendar_day")
    out = incremental.fct_calendar_day_incremental(_models(spark, folder), path)
    return out.select(*marts.FCT_CALENDAR_COLUMNS)


def replay_snapshots_in_load_order(spark: SparkSession, folder: str) -> DataFrame:
    """Which snapshots an incremental fact fed in load order ends up holding."""
    path = new_work_folder(spark, "fct_calendar_day")
    return incremental.replay_snapshots_in_load_order(_models(spark, folder), path)


def fct_calendar_reprocess_from(spark: SparkSession, folder: str) -> DataFrame:
    """A fact fed in load order (missing the late snapshot), then rebuilt from
    the late snapshot's date on, so late and repaired snapshots reach it."""
    path = new_work_folder(spark, "fct_calendar_day")
    models = _models(spark, folder)
    incremental.replay_snapshots_in_load_order(models, path)
    out = incremental.reprocess_fact_from(models, path, REPROCESS_FROM)
    return out.select(*marts.FCT_CALENDAR_COLUMNS)


def dim_listing_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Listing history folded in one snapshot at a time."""
    work = new_work_folder(spark, "dim_listing_steps")
    return incremental.dim_listing_incremental(_models(spark, folder).listing_per_snapshot, work)


def build_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish every model; row counts per model."""
    warehouse = new_work_folder(spark, "warehouse")
    return build.build_all_models(_models(spark, folder), warehouse, REPORT_AS_OF.date())


def host_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts whose listing rows disagree on tracked attributes within a snapshot."""
    return listings.host_attribute_conflicts(_models(spark, folder).hosts_lineage)


def calendar_price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days and listings with a price, per snapshot."""
    return calendar.calendar_price_coverage(_models(spark, folder).calendar_days)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every day that the calendar spans, with its weekday, month and quarter."""
    return calendar.dim_date(_raw(spark, folder).calendar)


def nearest_comparable_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest listings of the same room type and size, with their prices."""
    return pricing.nearest_comparable_listings(_raw(spark, folder).listings)


def amenity_price_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Median prices with and without each amenity, per room type."""
    return pricing.amenity_price_premium(_raw(spark, folder).listings)


def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast prices of the newest snapshot's listings, learned from earlier ones."""
    return pricing.price_forecast(_models(spark, folder).listing_per_snapshot)


def occupancy_estimate_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stated against modelled booked nights of the past year, per listing and snapshot."""
    models = _models(spark, folder)
    return occupancy.occupancy_estimate_reconciliation(models.raw_listings, models.est_occupancy)


def raw_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every raw column per snapshot; columns that appear or vanish are flagged."""
    raw = _raw(spark, folder)
    listing, days, review = (drift.column_profile(raw.table(t), t) for t in (LISTINGS, CALENDAR, REVIEWS))
    return listing.unionByName(days).unionByName(review)


def unbookable_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Free nights that no guest can book, per listing and snapshot."""
    return calendar.unbookable_nights(_models(spark, folder).calendar_days)


def competing_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten listings that share most guests with each listing."""
    return guests.competing_listings(_models(spark, folder).fct_reviews)


def linked_host_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts grouped into operators by the licences they share."""
    return hosts.linked_host_accounts(_raw(spark, folder).listings)


def publish_anonymous_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """All reviews with pseudonyms for guests and masked names, stored and read back."""
    raw = _raw(spark, folder)
    return storage.replace_table(guests.anonymous_reviews(raw.reviews, raw.listings), new_work_folder(spark, "anonymous_reviews"))


def compact_review_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each review text once per run of snapshots that held it, stored and checked."""
    return review_history.compact_review_history(_raw(spark, folder).reviews, new_work_folder(spark, "review_history"))


NEWEST_LOADS_FROM = dt.datetime(2026, 3, 28)


def compare_mart_versions(spark: SparkSession, folder: str) -> DataFrame:
    """What the newest loads changed in every mart, by key and column."""
    return versions.compare_mart_versions(_models(spark, folder), NEWEST_LOADS_FROM, new_work_folder(spark, "mart_versions"))

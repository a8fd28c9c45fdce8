"""Repairing a snapshot that was loaded with the wrong column mapping.

The repair reloads the snapshot's landed files bound by header name (even though
the load log lists them as loaded), deletes the rows loaded before, and offers
the verification counts used to confirm the fix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.sources import loader, raw_store
from snapmart.sources.raw import ENTITY_OF_TABLE, LISTINGS, CALENDAR


def snapshot_files(spark: SparkSession, landing_root: str, table: str, day: dt.date) -> list[str]:
    """Landed files of one table's snapshot, relative to the landing root."""
    prefix = f"{ENTITY_OF_TABLE[table]}/"
    marker = f"dt={day.isoformat()}"
    landed = loader.list_landed(spark, landing_root)
    rows = landed.where(F.col("file_name").startswith(prefix) & F.col("file_name").contains(marker)).collect()
    return sorted(r["file_name"] for r in rows)


def backfill_snapshot(
    spark: SparkSession, landing_root: str, store: loader.RawStore, table: str, day: dt.date
) -> DataFrame:
    """Reload the snapshot's files by header name, then delete its older rows.

    The old rows stay until every file has loaded. A snapshot without landed
    files, or with a bad one, raises an error and keeps them. A run that stops
    between the two steps leaves both versions; running it again keeps one.
    """
    files = snapshot_files(spark, landing_root, table, day)
    if not files:
        raise ValueError(f"no landed files for {table} of {day}; its stored rows are kept")
    load_id = loader.new_load_id()
    result = loader.load_files(spark, landing_root, files, store, loader.ABORT, load_id=load_id)
    failed = result.where(F.col("status") != loader.LOADED).first()
    if failed:
        raise ValueError(f"{failed['file_name']}: {failed['first_error_message']}; stored rows of {day} are kept")
    raw_store.delete_snapshot(
        spark, store.table_path(table), day, loader.RAW_PARTITIONS, keep=F.col("_load_id") == load_id
    )
    return result


def room_type_counts(spark: SparkSession, store: loader.RawStore, day: dt.date) -> DataFrame:
    """Rows per room_type text (NULL a value) among the snapshot's listing rows:
    shifted columns show up as prices or numbers here."""
    rows = store.table(spark, LISTINGS).where(F.col("_source_file").contains(f"dt={day.isoformat()}"))
    return rows.groupBy("room_type").agg(F.count(F.lit(1)).alias("row_count"))


def calendar_fill_by_vintage(spark: SparkSession, store: loader.RawStore, day: dt.date) -> DataFrame:
    """Rows and filled night and price columns of the repaired snapshot
    ('2026' layout) against all other snapshots ('2025' layout)."""
    rows = store.table(spark, CALENDAR)
    vintage = F.when(F.col("_source_file").contains(day.isoformat()), F.lit("2026")).otherwise(F.lit("2025"))
    return rows.groupBy(vintage.alias("vintage")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("minimum_nights").alias("min_nights_filled"),
        F.count("price").alias("price_filled"),
    )

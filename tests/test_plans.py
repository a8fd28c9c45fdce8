"""Physical plans: the work stays in the JVM, joins are equi-joins, scans read
only the columns a model needs, and snapshot filters prune partitions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from snapmart.plans.calendar import unbookable_nights
from snapmart.plans.models import SnapshotModels
from snapmart.sources import raw_store

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_plans_stay_in_the_jvm_without_loop_joins(spark, sf0001):
    m = SnapshotModels.from_folder(spark, sf0001)
    for name in ("stg_calendar", "stg_hosts", "stg_reviews", "dim_host", "dim_listing", "fct_calendar_day",
                 "est_occupancy", "pricing_gap"):
        text = plan_text(m[name])
        assert not any(n in text for n in PYTHON_NODES), name
        assert not any(n in text for n in LOOP_JOINS), name


def test_calendar_dedup_is_limited_before_the_shuffle(spark, sf0001):
    text = plan_text(SnapshotModels.from_folder(spark, sf0001).calendar_days)
    assert "WindowGroupLimit" in text


def test_rows_are_shuffled_before_they_are_sorted(spark, sf0001):
    """A task may read very many rows of a compressed file, and should not have to sort them."""
    text = plan_text(SnapshotModels.from_folder(spark, sf0001).calendar_days)
    below_the_shuffle = text.split("Exchange", 1)[1]
    assert "Sort" not in below_the_shuffle


def test_unbookable_nights_sorts_twice_after_the_dedup(spark, sf0001):
    """Once for the places of free nights and the last date, once for the ends of runs."""
    days = SnapshotModels.from_folder(spark, sf0001).calendar_days
    windows = [plan_text(df).count("Sort [") for df in (unbookable_nights(days), days)]
    assert windows[0] - windows[1] == 2


def test_scans_read_only_needed_columns(spark, sf0001):
    m = SnapshotModels.from_folder(spark, sf0001)
    text = plan_text(m.pricing_gap)
    assert "ReadSchema" in text
    for unused in ("description", "amenities", "host_about", "price_quote_raw", "picture_url"):
        assert unused not in text


def test_snapshot_filter_prunes_stored_raw_partitions(spark, odd, scratch):
    path = os.path.join(scratch, "raw")
    raw_store.store_by_snapshot(spark.read.parquet(os.path.join(odd, "calendar_scrapes.parquet")), path)
    stored = spark.read.parquet(path)
    models = SnapshotModels(stored.limit(0), stored, stored.limit(0))
    since = models.calendar_lineage.where(F.col("snapshot_date") >= F.lit(dt.date(2026, 3, 21)))
    text = plan_text(since)
    assert "PartitionFilters: [isnotnull(snapshot_date" in text

"""Stored-table jobs: incremental laws, reprocessing, replay, deletes and builds."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from snapmart import jobs
from snapmart.plans import marts
from snapmart.plans.models import SnapshotModels
from snapmart.sources import raw_store

from oracle import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.select(*marts.FCT_CALENDAR_COLUMNS).collect()])


def test_delete_snapshot_twice_equals_once(spark, odd, scratch):
    path = os.path.join(scratch, "raw")
    raw = spark.read.parquet(os.path.join(odd, "calendar_scrapes.parquet"))
    raw_store.store_by_snapshot(raw, path)
    before = {r[0]: r[1] for r in raw_store.rows_per_snapshot(raw).collect()}
    d = dt.date(2025, 6, 15)
    raw_store.delete_snapshot(spark, path, d)
    once = {r[0]: r[1] for r in raw_store.rows_per_snapshot(spark.read.parquet(path)).collect()}
    raw_store.delete_snapshot(spark, path, d)
    twice = {r[0]: r[1] for r in raw_store.rows_per_snapshot(spark.read.parquet(path)).collect()}
    assert d not in once and once == twice
    assert once == {k: v for k, v in before.items() if k != d}


def test_repartitioned_raw_prunes_to_one_snapshot(spark, odd):
    stored = jobs.raw_snapshot_repartition(spark, odd)
    one = stored.where(F.col("snapshot_date") == F.lit(dt.date(2025, 9, 22)))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    raw = spark.read.parquet(os.path.join(odd, "calendar_scrapes.parquet"))
    assert stored.count() == raw.count()
    assert normalized(stored.drop("snapshot_date").collect()) == normalized(raw.collect())


def test_build_all_models_counts_are_stable(spark, odd):
    first = {r["model"]: (r["materialization"], r["row_count"]) for r in jobs.build_all_models(spark, odd).collect()}
    assert len(first) == 11 and all(v[1] is not None for v in first.values())
    assert first["stg_calendar"][0] == "view" and first["fct_calendar_day"][0] == "incremental"
    models = SnapshotModels.from_folder(spark, odd)
    assert first["dim_listing"][1] == models.dim_listing.count()
    assert first["pricing_gap"][1] == models.pricing_gap.count()


def test_raw_rows_are_dealt_by_record_before_they_are_written(spark, scratch, monkeypatch):
    dealt = []
    shuffle = DataFrame.repartitionByRange
    monkeypatch.setattr(DataFrame, "repartitionByRange", lambda df, *c: dealt.append(c) or shuffle(df, *c))
    raw = spark.range(9).selectExpr("id AS _file_row", "concat('calendar/dt=2025-01-0', 1 + id % 3, '/a.csv.gz') AS _source_file")
    stored = raw_store.store_by_snapshot(raw, os.path.join(scratch, "raw"))
    assert dealt == [(8, "snapshot_date", "_file_row")] and stored.count() == 9

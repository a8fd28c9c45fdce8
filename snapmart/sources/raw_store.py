"""Raw tables stored partitioned by snapshot date, and snapshot removal.

Partitioning raw rows by the snapshot date of their file lets every job that
filters on a snapshot (a backfill, an incremental build) read only that
snapshot's folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions import snapshot_date_from_path
from snapmart.session import shuffle_tasks
from snapmart.sources import storage

SNAPSHOT_PARTITION = "snapshot_date"
#: Rows are dealt to the writing tasks by snapshot and record number, so that none has to sort all it has read.
RECORD = ("_file_row",)


def with_snapshot_date(raw: DataFrame) -> DataFrame:
    """Raw rows plus the snapshot date of their source file (NULL without one)."""
    return raw.withColumn(SNAPSHOT_PARTITION, snapshot_date_from_path("_source_file"))


def store_by_snapshot(raw: DataFrame, path: str) -> DataFrame:
    """Write raw rows to `path` partitioned by snapshot date and read them back.

    Each snapshot partition present in `raw` is replaced on its own (dynamic
    partition overwrite); snapshots not in `raw` keep their stored rows.
    """
    tasks = shuffle_tasks(raw.sparkSession)
    storage.overwrite_partitions(with_snapshot_date(raw), path, [SNAPSHOT_PARTITION], RECORD, tasks=tasks)
    return raw.sparkSession.read.parquet(path)


def delete_snapshot(
    spark: SparkSession,
    path: str,
    snapshot: dt.date,
    partition_cols: Sequence[str] = (SNAPSHOT_PARTITION,),
    keep: Column | None = None,
) -> None:
    """Remove from the stored raw table every row whose `_source_file` contains
    `dt=<snapshot>`, but for rows that fit `keep`.

    Partitions whose rows all match are dropped whole; a partition that holds
    matching and other rows (a path naming two dates) is rewritten without the
    matching rows. Deleting twice equals deleting once.
    """
    if not storage.table_exists(spark, path):
        return
    pattern = f"dt={snapshot.isoformat()}"
    table = spark.read.parquet(path)
    matches = F.col("_source_file").contains(pattern)
    if keep is not None:
        matches = matches & ~keep
    per_partition = (
        table.groupBy(*partition_cols)
        .agg(F.count_if(matches).alias("hit"), F.count(F.lit(1)).alias("n"))
        .where(F.col("hit") > 0)
        .collect()
    )
    whole = [tuple(r[c] for c in partition_cols) for r in per_partition if r["hit"] == r["n"]]
    partial = [r for r in per_partition if r["hit"] < r["n"]]
    if partial:
        touched = F.lit(False)
        for r in partial:
            same = F.lit(True)
            for c in partition_cols:
                same = same & F.col(c).eqNullSafe(F.lit(r[c]))
            touched = touched | same
        storage.overwrite_partitions(table.where(touched & ~matches), path, list(partition_cols), RECORD, tasks=shuffle_tasks(spark))
    storage.drop_partitions(spark, path, list(partition_cols), whole)


def rows_per_snapshot(table: DataFrame) -> DataFrame:
    """Row count per snapshot date of the source path (NULL a group of its own)."""
    return table.groupBy(snapshot_date_from_path("_source_file").alias(SNAPSHOT_PARTITION)).agg(
        F.count(F.lit(1)).alias("row_count")
    )

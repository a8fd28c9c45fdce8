"""Profile of every raw column per snapshot, to notice a changed file layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.plans.staging import LINEAGE, snapshot_of


def column_profile(raw: DataFrame, table_name: str) -> DataFrame:
    """One row per payload column and snapshot of a raw table: how many rows are
    filled, with how many distinct texts, the longest one, and whether the column
    appeared or vanished since the table's snapshot before.

    The table is read once: its columns become rows, equal texts are combined
    before the shuffle, and a second grouping counts them. Long texts travel as
    their digest. Rows without a snapshot date are left out.
    """
    payload = [c for c in raw.columns if c not in (*LINEAGE, "snapshot_date", "_load_id")]
    cells = raw.select(
        snapshot_of(raw).alias("snapshot_date"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in payload])),
    ).where("snapshot_date IS NOT NULL")
    # A digest has 32 characters, so no short text can equal one.
    short = F.when(F.octet_length("value") < 32, F.col("value")).otherwise(F.md5("value"))
    values = cells.groupBy("column_name", "snapshot_date", short.alias("text")).agg(
        F.count("*").alias("n"), F.max(F.length("value")).alias("length")
    )
    profile = values.groupBy("column_name", "snapshot_date").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("text").alias("distinct_values"), F.max("length").cast("bigint").alias("max_length"),
    )
    before = F.lag("filled").over(Window.partitionBy("column_name").orderBy("snapshot_date"))
    change = F.when((before == 0) & (F.col("filled") > 0), "appeared").when((before > 0) & (F.col("filled") == 0), "vanished")
    return profile.select(F.lit(table_name).alias("table_name"), "*", change.alias("change"))

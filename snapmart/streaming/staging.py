"""Streamed staging and running review counts over delivered raw rows.

Both read raw rows as a stream (any streaming source with the raw table's
columns) and reuse the batch staging expressions, which are plain column
expressions and work unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapmart.functions import month_start
from snapmart.plans.staging import LINEAGE, STG_CALENDAR_COLUMNS, reviews_with_lineage, stg_calendar
from snapmart.sources import storage


def stage_calendar_stream(raw_calendar: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Type streamed calendar rows and append them to a staged table
    partitioned by snapshot date.

    The file sink commits each micro-batch in its metadata log together with
    the checkpoint, so a restart neither loses nor repeats a delivery; readers
    of `sink_path` see committed batches only.
    """
    typed = stg_calendar(raw_calendar)
    writer = (
        typed.writeStream.format("parquet")
        .partitionBy("snapshot_date")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_staged_calendar(spark, sink_path: str) -> DataFrame:
    """The staged calendar in model column order."""
    return spark.read.parquet(sink_path).select(*STG_CALENDAR_COLUMNS)


def review_month_counts_stream(raw_reviews: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of distinct reviews per listing and month as review rows
    stream in.

    Each review counts in the month of its earliest sighting so far. The table at
    `sink_path` is the state: it has a row for each review whose earliest sighting
    changed in a delivery, so an older snapshot that arrives late moves a count to
    another month. After any delivery the counts equal the batch computation over
    the rows delivered so far.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        record_first_sightings(batch, batch_id, sink_path)

    writer = raw_reviews.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def record_first_sightings(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write the reviews whose earliest sighting lies in this batch, with the one
    known `before`. The batch has a partition of its own and is compared with
    earlier batches only, so a batch that runs again replaces its own rows."""
    order = F.struct(F.coalesce("snapshot_date", F.lit("9999-12-31").cast("date")).alias("snapshot_date"), *LINEAGE)
    sighting = F.struct(order.alias("at"), "listing_id", month_start("review_date").alias("month_start"))
    first = reviews_with_lineage(batch).groupBy("review_id").agg(F.min(sighting).alias("now"))
    known = _sightings(batch.sparkSession, path).where(F.col("batch") < batch_id).groupBy("review_id").agg(F.min("now").alias("before"))
    changed = first.join(known, "review_id", "left").where("before IS NULL OR now.at < before.at")
    changed.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _sightings(spark: SparkSession, path: str) -> DataFrame:
    sighting = (
        "struct<at: struct<snapshot_date: date, _source_file: string, _file_row: bigint, _loaded_at: timestamp_ntz>, "
        "listing_id: bigint, month_start: date>"
    )
    schema = spark.createDataFrame([], f"review_id bigint, now {sighting}, before {sighting}, batch int").schema
    return storage.read_or_empty(spark, path, schema)


def read_review_month_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current counts: a changed sighting adds a review to its new month and
    takes it from the one before."""
    moves = F.array(F.struct("now.listing_id", "now.month_start", F.lit(1).alias("n")), F.when(
        F.col("before").isNotNull(), F.struct("before.listing_id", "before.month_start", F.lit(-1).alias("n"))
    ))
    counted = _sightings(spark, sink_path).select(F.explode(moves).alias("move")).where("move IS NOT NULL").select("move.*")
    return counted.groupBy("listing_id", "month_start").agg(F.sum("n").alias("review_count")).where("review_count > 0")

"""Streams on small deliveries built here: after each delivery and restart the
published result equals the batch answer over the rows delivered so far."""

import datetime as dt
import os

from pyspark.sql import functions as F

from snapmart.plans.marts import monthly_review_counts
from snapmart.plans.staging import stg_calendar, stg_reviews
from snapmart.streaming import staging

RAW_REVIEW_SCHEMA = (
    "listing_id string, id string, date string, reviewer_id string, reviewer_name string, comments string, "
    "_source_file string, _file_row bigint, _loaded_at timestamp_ntz"
)

# Made-up review sightings for the test: later snapshots repeat earlier
# reviews, one review is repeated inside a file.
DELIVERIES = [
    [("1", "10", "2025-01-05", "7", "A", "x", "reviews/dt=2025-03-18/r.csv.gz", 1),
     ("1", "11", "2025-02-05", "8", "B", "y", "reviews/dt=2025-03-18/r.csv.gz", 2),
     ("1", "11", "2025-02-05", "8", "B", "y", "reviews/dt=2025-03-18/r.csv.gz", 3)],
    [("1", "10", "2025-01-05", "7", "A", "x!", "reviews/dt=2025-06-15/r.csv.gz", 1),
     ("2", "12", "2025-05-01", None, "C", None, "reviews/dt=2025-06-15/r.csv.gz", 2)],
    [("2", "13", "2025-05-20", "9", "D", "z", "reviews/dt=2025-09-22/r.csv.gz", 1),
     ("2", "12", "2025-05-01", None, "C", None, "reviews/dt=2025-09-22/r.csv.gz", 2)],
    # An older snapshot arrives late and dates two reviews differently.
    [("2", "12", "2025-03-30", None, "C", None, "reviews/dt=2025-04-01/r.csv.gz", 1),
     ("3", "13", "2025-05-20", "9", "D", "z", "reviews/dt=2025-04-01/r.csv.gz", 2)],
]


def test_review_counts_after_every_delivery(spark, scratch):
    inbox, sink, ckpt = (os.path.join(scratch, n) for n in ("inbox", "sink", "ckpt"))
    delivered = []
    for i, rows in enumerate(DELIVERIES):
        stamp = dt.datetime(2025, 1, 1) + dt.timedelta(days=i)
        batch = [(*r, stamp) for r in rows]
        delivered += batch
        spark.createDataFrame(batch, RAW_REVIEW_SCHEMA).write.parquet(os.path.join(inbox, f"d{i}"))
        stream = spark.readStream.schema(RAW_REVIEW_SCHEMA).option("recursiveFileLookup", "true").parquet(inbox)
        staging.review_month_counts_stream(stream, sink, ckpt).awaitTermination()
        got = sorted(tuple(r) for r in staging.read_review_month_counts(spark, sink).collect())
        so_far = spark.createDataFrame(delivered, RAW_REVIEW_SCHEMA)
        want = sorted(tuple(r) for r in monthly_review_counts(stg_reviews(so_far)).collect())
        assert got == want, i


def test_staged_calendar_stream_equals_batch(spark, scratch):
    schema = (
        "listing_id string, date string, available string, price string, adjusted_price string, "
        "minimum_nights string, maximum_nights string, _source_file string, _file_row bigint, "
        "_loaded_at timestamp_ntz"
    )
    stamp = dt.datetime(2025, 3, 20)
    # Made-up calendar rows for the test, including a repeated row and odd text.
    rows = [
        ("1", "2025-03-18", "t", "$1,200.00", None, "2.0", "30", "calendar/dt=2025-03-18/c.csv.gz", 1, stamp),
        ("1", "2025-03-18", "t", "$1,200.00", None, "2.0", "30", "calendar/dt=2025-03-18/c.csv.gz", 1, stamp),
        ("2", "2025-03-19", "f", "free", None, "x", None, "calendar/dt=2025-03-18/c.csv.gz", 2, stamp),
    ]
    inbox, sink, ckpt = (os.path.join(scratch, n) for n in ("inbox", "sink", "ckpt"))
    for i in range(2):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(inbox, f"d{i}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(inbox)
        staging.stage_calendar_stream(stream, sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in staging.read_staged_calendar(spark, sink).collect())
    batch = spark.createDataFrame(rows + rows, schema)
    assert got == sorted(tuple(r) for r in stg_calendar(batch).collect())
    assert spark.read.parquet(sink).where(F.col("snapshot_date") == F.lit(dt.date(2025, 3, 18))).count() == 6

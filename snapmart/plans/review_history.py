"""Reviews of all snapshots without their repetition.

Every snapshot repeats the reviews of earlier ones. Here each record is stored
once for each unbroken run of snapshots that held it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.operators.snapshots import snapshot_dates
from snapmart.plans.staging import snapshot_of
from snapmart.sources import storage
from snapmart.sources.raw import REVIEW_COLUMNS


def _date_list(dates: list[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in dates]).cast("array<date>")


def runs_of_snapshots(raw_reviews: DataFrame) -> DataFrame:
    """Distinct records with the first and last snapshot of each run that held them.

    A record without a date has one row with both dates NULL.
    """
    rows = raw_reviews.select(*REVIEW_COLUMNS, snapshot_of(raw_reviews).alias("snapshot"))
    dates = snapshot_dates(rows, "snapshot")
    records = rows.groupBy(*REVIEW_COLUMNS).agg(
        F.collect_set("snapshot").alias("held"), F.max(F.col("snapshot").isNull()).alias("undated")
    )

    def ends(neighbours: list[dt.date | None]) -> Column:
        """Snapshots that held the record while the neighbour of each did not."""
        steps = F.arrays_zip(_date_list(dates).alias("day"), _date_list(neighbours).alias("next"))
        last = F.filter(steps, lambda s: F.array_contains("held", s["day"]) & ~F.coalesce(F.array_contains("held", s["next"]), F.lit(False)))
        return F.transform(last, lambda s: s["day"])

    runs = F.arrays_zip(ends([None, *dates[:-1]] if dates else []).alias("first_snapshot"), ends([*dates[1:], None] if dates else []).alias("last_snapshot"))
    none = F.array(F.struct(F.lit(None).cast("date").alias("first_snapshot"), F.lit(None).cast("date").alias("last_snapshot")))
    return records.select(*REVIEW_COLUMNS, F.inline(F.when(F.col("undated"), F.concat(runs, none)).otherwise(runs)))


def restore_snapshot(history: DataFrame, snapshot: dt.date) -> DataFrame:
    """The distinct records of one snapshot."""
    return history.where(F.lit(snapshot).between(F.col("first_snapshot"), F.col("last_snapshot"))).select(*REVIEW_COLUMNS)


def _contents(records: DataFrame) -> dict:
    """Per snapshot, the number of distinct records and a sum over their hashes."""
    marked = [x for c in REVIEW_COLUMNS for x in (F.col(c), F.col(c).isNull())]
    hashes = records.select("snapshot", F.xxhash64(*marked).alias("a"), F.xxhash64(F.lit("second"), *marked).alias("b"))
    totals = hashes.distinct().groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("a", "b")]
    )
    return {r["snapshot"]: (r["n"], r["a"], r["b"]) for r in totals.collect()}


def check_restorable(raw_reviews: DataFrame, history: DataFrame) -> None:
    """Raise an error if any snapshot restored from `history` differs from its raw records."""
    rows = raw_reviews.select(*REVIEW_COLUMNS, snapshot_of(raw_reviews).alias("snapshot"))
    held = F.filter(_date_list(snapshot_dates(rows, "snapshot")), lambda d: d.between(F.col("first_snapshot"), F.col("last_snapshot")))
    dated = history.where(F.col("first_snapshot").isNotNull()).select(*REVIEW_COLUMNS, F.explode(held).alias("snapshot"))
    undated = history.where(F.col("first_snapshot").isNull()).select(*REVIEW_COLUMNS, F.col("first_snapshot").alias("snapshot"))
    expected, found = _contents(rows), _contents(dated.unionByName(undated))
    wrong = sorted(str(s) for s in expected.keys() | found.keys() if expected.get(s) != found.get(s))
    if wrong:
        raise ValueError(f"the compacted reviews do not restore these snapshots: {', '.join(wrong)}")


def compact_review_history(raw_reviews: DataFrame, path: str) -> DataFrame:
    """Write the compacted reviews to `path`, check that they restore every snapshot, and read them back."""
    history = storage.replace_table(runs_of_snapshots(raw_reviews), path)
    check_restorable(raw_reviews, history)
    return history

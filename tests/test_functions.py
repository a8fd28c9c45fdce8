"""Hand-computed cases for the column functions and the model rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapmart.functions import (
    date_attributes,
    lenient_decimal,
    lenient_integer,
    parse_flag,
    parse_money,
    parse_percent,
    relative_change_4dp,
    snapshot_date_from_path,
    strict_integer,
    surrogate_key,
)
from snapmart.operators.history import point_in_time_lookup, scd2_versions
from snapmart.plans import marts


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_integer_parsing(spark):
    assert one(spark, strict_integer("v"), "1234567890123456789") == 1234567890123456789
    assert one(spark, strict_integer("v"), "2.0") == 2
    assert one(spark, strict_integer("v"), None) is None
    with pytest.raises(Exception):
        one(spark, strict_integer("v"), "abc")
    assert [one(spark, lenient_integer("v"), v) for v in ("2.0", "1.5", "-1.5", "abc", " 7 ")] == [2, 2, -2, None, 7]


def test_decimal_money_percent_flag(spark):
    assert one(spark, lenient_decimal("v", 3, 2), "4.87") == Decimal("4.87")
    assert one(spark, lenient_decimal("v", 3, 2), "10") is None
    assert one(spark, parse_money("v"), "$1,234.50") == Decimal("1234.50")
    assert one(spark, parse_money("v"), "free") is None
    assert [one(spark, parse_percent("v"), v) for v in ("95%", "92.5%", "N/A")] == [
        Decimal("0.95"), Decimal("0.93"), None,
    ]
    assert [one(spark, parse_flag("v"), v) for v in ("t", "f", "T", None)] == [True, False, False, None]


def test_snapshot_date_and_keys(spark):
    assert one(spark, snapshot_date_from_path("v"), "listings/dt=2025-09-22/a.csv.gz") == dt.date(2025, 9, 22)
    assert one(spark, snapshot_date_from_path("v"), "listings/a.csv.gz") is None
    assert one(spark, snapshot_date_from_path("v"), "x/dt=2025-13-45/a.csv.gz") is None
    key = spark.range(1).select(surrogate_key(F.lit(1), F.lit(dt.date(2024, 1, 1))).alias("k")).first()["k"]
    assert key == "d2afed6a3e5464dbae36f8b61325a982"


def test_date_attributes_sunday_is_zero(spark):
    row = spark.range(1).select(
        *[v.alias(k) for k, v in date_attributes(F.lit(dt.date(2024, 1, 7))).items()]
    ).first()
    assert (row["month_name"], row["day_of_week"], row["is_weekend"]) == ("January", 0, True)


@pytest.mark.parametrize(
    "new,base,expected",
    [(161, 160, "0.0063"), (80, 100, "-0.2000"), (200, 100, "1.0000"), (100, 100, "0.0000"),
     (-1, 160, "-1.0063"), (5, 0, None)],
)
def test_relative_change_rounds_half_away_from_zero(spark, new, base, expected):
    got = spark.createDataFrame([(new, base)], "n bigint, b bigint").select(
        relative_change_4dp("n", "b").alias("r")
    ).first()["r"]
    assert (str(got) if got is not None else None) == expected


def test_scd2_worked_cases(spark):
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    obs = spark.createDataFrame(
        [
            (1, "A", "n1", d1), (1, "A", "n2", d2), (1, "A", "n3", d3),  # renamed, not tracked
            (2, "A", "x", d1), (2, "B", "x", d2), (2, "A", "x", d3),  # A, B, A: three versions
            (3, "A", "x", d1), (3, None, "x", d2), (3, None, "x", d3),  # to NULL counts
            (4, "A", "x", d1),  # vanished after d1: stays current
        ],
        "id bigint, attr string, name string, snapshot_date date",
    )
    v = scd2_versions(obs, "id", "snapshot_date", ["attr"], "k").collect()
    by = {}
    for r in v:
        by.setdefault(r["id"], []).append((r["valid_from"], r["valid_to"], r["is_current"], r["name"]))
    assert sorted(by[1]) == [(d1, None, True, "n1")]
    assert sorted(by[2]) == [(d1, d2, False, "x"), (d2, d3, False, "x"), (d3, None, True, "x")]
    assert sorted(by[3]) == [(d1, d2, False, "x"), (d2, None, True, "x")]
    assert sorted(by[4]) == [(d1, None, True, "x")]
    facts = spark.createDataFrame([(2, d2), (4, d3), (5, d2)], "id bigint, at date")
    looked = point_in_time_lookup(facts, spark.createDataFrame(v), "id", "id", "at", ["valid_from"]).collect()
    got = {(r["id"], r["at"]): r["valid_from"] for r in looked}
    assert got == {(2, d2): d2, (4, d3): d1, (5, d2): None}


def test_occupancy_worked_rows(spark):
    counts = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), 2), (2, dt.date(2025, 1, 1), 2), (3, dt.date(2025, 2, 1), 10)],
        "listing_id bigint, month_start date, review_count bigint",
    )
    avgs = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), 100.0, 5.0), (3, dt.date(2025, 2, 1), 100.0, 2.0)],
        "listing_id bigint, month_start date, avg_price double, avg_min_nights double",
    )
    est = marts.occupancy_estimates(counts, avgs).withColumn(
        "est_revenue", F.col("est_occupancy") * F.col("days_in_month") * F.coalesce("avg_price", F.lit(0.0))
    )
    rows = {(r["listing_id"], r["review_rate"]): r for r in est.collect()}
    r = rows[(1, 0.305)]
    assert round(r["est_bookings"], 4) == 6.5574 and r["est_occupancy"] == 0.70 and round(r["est_revenue"], 2) == 2170.0
    r = rows[(1, 0.5)]
    assert (r["est_bookings"], r["est_nights"], round(r["est_occupancy"], 4), round(r["est_revenue"], 2)) == (
        4.0, 20.0, 0.6452, 2000.0,
    )
    r = rows[(1, 0.72)]
    assert round(r["est_nights"], 4) == 13.8889 and round(r["est_revenue"], 2) == 1388.89
    r = rows[(2, 0.5)]
    assert (r["est_nights"], round(r["est_occupancy"], 4), r["est_revenue"]) == (12.0, 0.3871, 0.0)
    r = rows[(3, 0.5)]
    assert (r["days_in_month"], r["est_nights"], r["est_occupancy"], round(r["est_revenue"], 2)) == (28, 60.0, 0.7, 1960.0)


@pytest.mark.parametrize(
    "prices,median,gaps",
    [
        (["80", "90", "100", "110", "200"], "100.000", ["-0.2000", "-0.1000", "0.0000", "0.1000", "1.0000"]),
        (["80", "90", "100", "110"], "95.000", [None] * 4),
        (["0", "0", "0", "10", "20"], "0.000", [None] * 5),
        (["160", "160", "160", "160", "161"], "160.000", ["0.0000"] * 4 + ["0.0063"]),
        (["1.01", "1.02"], "1.015", [None, None]),
    ],
)
def test_peer_gaps_worked_groups(spark, prices, median, gaps):
    rows = [("n", "r", Decimal(p)) for p in prices]
    df = spark.createDataFrame(rows, "neighbourhood string, room_type string, price decimal(10,2)")
    out = marts.price_gaps(df, ("neighbourhood", "room_type")).orderBy("price").collect()
    assert {str(r["peer_median_price"]) for r in out} == {median}
    assert [str(r["price_gap_pct"]) if r["price_gap_pct"] is not None else None for r in out] == gaps

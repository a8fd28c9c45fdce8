"""The model test suite: each check against its SQL, and each check catching
violations seeded into small frames built here."""

import datetime as dt

import pytest

from snapmart import jobs
from snapmart.operators import quality
from snapmart.plans import quality_sql as sql
from snapmart.plans import quality_suite
from snapmart.plans.models import SnapshotModels

from oracle import assert_same_rows

CASES = [
    ("not_null_checks", jobs.not_null_checks, sql.NOT_NULL_CHECKS_SQL),
    ("unique_key_checks", jobs.unique_key_checks, sql.UNIQUE_KEY_CHECKS_SQL),
    ("unique_combination_checks", jobs.unique_combination_checks, sql.UNIQUE_COMBINATION_CHECKS_SQL),
    ("room_type_accepted_values", jobs.room_type_accepted_values, sql.ROOM_TYPE_ACCEPTED_VALUES_SQL),
    ("fact_dimension_relationships", jobs.fact_dimension_relationships, sql.FACT_DIMENSION_RELATIONSHIPS_SQL),
    ("occupancy_bounds_check", jobs.occupancy_bounds_check, sql.OCCUPANCY_BOUNDS_CHECK_SQL),
    ("positive_price_check", jobs.positive_price_check, sql.POSITIVE_PRICE_CHECK_SQL),
    ("orphan_share_check", jobs.orphan_share_check, sql.ORPHAN_SHARE_CHECK_SQL),
    ("scd2_integrity_check", jobs.scd2_integrity_check, sql.SCD2_INTEGRITY_CHECK_SQL),
    ("data_quality_report", jobs.data_quality_report, sql.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_check_matches_sql(spark, request, which, name, job, statement):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, statement)


def test_report_has_27_tests_and_warnings_fire(spark, odd):
    rows = {r["test_name"]: r for r in jobs.data_quality_report(spark, odd).collect()}
    assert len(rows) == 27
    assert rows["not_null_checks:stg_calendar.price"]["status"] in ("warn", "pass")
    assert {r["severity"] for r in rows.values()} == {"warn", "error"}


def test_report_reads_the_calendar_once_for_its_keys_and_nulls(spark, odd):
    models = SnapshotModels.from_folder(spark, odd)
    tests = quality_suite._key_and_null_tests(
        models["stg_calendar"], "stg_calendar", ("listing_id", "calendar_date", "snapshot_date"), "unique"
    )
    tests.collect()
    plan = tests._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert tests.count() == 3 and plan.count("FileScan") == 1


def test_checks_catch_seeded_violations(spark):
    d = dt.date
    dim = spark.createDataFrame(
        [
            (1, d(2025, 1, 1), d(2025, 3, 1), False),
            (1, d(2025, 2, 1), None, True),  # overlaps the version before it
            (2, d(2025, 1, 1), None, True),
            (2, d(2025, 2, 1), None, True),  # second current version; open windows are not overlaps
            (None, d(1900, 1, 1), None, True),  # the Unknown member is skipped
        ],
        "nk bigint, valid_from date, valid_to date, is_current boolean",
    )
    problems = sorted((r["nk"], r["problem"]) for r in quality.scd2_problems(dim, "dim_x", "nk").collect())
    assert problems == [(1, "window overlap"), (2, "current-row count <> 1")]

    rows = spark.createDataFrame(
        [(1, "a", 0.5), (1, "a", 0.71), (2, None, -0.1), (None, "b", None)], "k bigint, t string, v double"
    )
    assert quality.outside_range(rows, "v", 0.0, 0.70).count() == 2
    assert quality.not_positive(rows, "v").count() == 1
    tuples = quality.repeated_tuples(rows, "m", ["k", "t"]).collect()[0]
    assert (tuples["repeated_tuples"], tuples["excess_rows"]) == (1, 1)
    assert [r["key_value"] for r in quality.repeated_values(rows, "m", "k").collect()] == ["1"]
    nulls = {r["column_name"]: r["null_rows"] for r in quality.null_counts(rows, "m", ["k", "t"]).collect()}
    assert nulls == {"k": 1, "t": 1}
    bad = quality.unaccepted_values(rows, "t", ["a"]).collect()
    assert [(r["t"], r["row_count"]) for r in bad] == [("b", 1)]
    parent = spark.createDataFrame([(1,)], "k bigint")
    missing = quality.missing_parents(rows, "k", parent, "k").collect()
    assert [(r["key_value"], r["fact_rows"]) for r in missing] == [(2, 1)]


def test_share_above_limit_and_empty_input(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("-1",), ("a",), ("a",)], "k string")
    out = quality.share_above(rows, F.col("k") == "-1", 0.01).collect()
    assert [(r["matching"], r["total"]) for r in out] == [(1, 3)]
    assert quality.share_above(rows.limit(0), F.col("k") == "-1", 0.01).count() == 0
    assert quality.share_above(rows.where("k = 'a'"), F.col("k") == "-1", 0.01).count() == 0

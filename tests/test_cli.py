"""The command-line runner."""

import os

from snapmart.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "pricing_gap" in listed and "data_quality_report" in listed
    assert len(available_jobs()) >= 70


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "gap")
    assert main(["peer_price_medians", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_quality_report_passes_or_fails_the_run(spark, sf0001):
    import pytest

    from snapmart.plans import quality_suite

    ok = spark.createDataFrame([("a", 0, "error", "pass"), ("b", 3, "warn", "warn")],
                               "test_name string, failures bigint, severity string, status string")
    quality_suite.raise_on_errors(ok)
    bad = spark.createDataFrame([("a", 2, "error", "error")],
                                "test_name string, failures bigint, severity string, status string")
    with pytest.raises(quality_suite.QualityError):
        quality_suite.raise_on_errors(bad)
    assert main(["data_quality_report", sf0001, "--report-only", "--show", "1"]) == 0

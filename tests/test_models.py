"""Staging and mart models against their SQL statements of the same rules."""

import pytest

from snapmart import jobs


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_history_has_no_overlaps_and_one_current_version(spark, request, which):
    from snapmart.plans import quality_suite
    from snapmart.plans.models import SnapshotModels

    models = SnapshotModels.from_folder(spark, request.getfixturevalue(which))
    assert quality_suite.scd2_integrity_check(models).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_point_in_time_joins_keep_every_fact_row(spark, request, which):
    from snapmart.plans.models import SnapshotModels

    models = SnapshotModels.from_folder(spark, request.getfixturevalue(which))
    days = models.calendar_days.count()
    assert models.fct_calendar_day.count() == days
    assert models.fct_calendar_day.select("calendar_day_key").distinct().count() == days
    reviews = jobs.reviews_with_listing_version(spark, request.getfixturevalue(which)).count()
    assert reviews == models.fct_reviews.count()

"""Analytics, audit and report jobs against their SQL statements of the same rules."""

import pytest

from snapmart import jobs
from snapmart.plans import analytics_sql as sql


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_ordered_reports_keep_their_order(spark, request, which):
    folder = request.getfixturevalue(which)
    # Rows that tie on the sort columns may come in any order.
    types = [(r.snapshot_date is None, str(r.snapshot_date), -r.row_count) for r in jobs.room_type_frequencies(spark, folder).collect()]
    assert types and types == sorted(types)
    loads = [r.last_load_time for r in jobs.load_history_report(spark, folder).collect()]
    assert loads == sorted(loads, reverse=True)

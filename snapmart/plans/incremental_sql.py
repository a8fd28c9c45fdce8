"""Stored-table jobs whose results can be stated as plain SQL for DuckDB."""

from __future__ import annotations

from snapmart.plans.models_sql import FACT, SNAPSHOT_OF_PATH, with_ctes

RAW_SNAPSHOT_REPARTITION_SQL = f"SELECT *, {SNAPSHOT_OF_PATH} AS snapshot_date FROM calendar_scrapes"

# Rows left per snapshot after removing the 2025-06-15 snapshot.
DELETE_SNAPSHOT_SQL = f"""
SELECT {SNAPSHOT_OF_PATH} AS snapshot_date, CAST(count(*) AS BIGINT) AS row_count
FROM calendar_scrapes WHERE NOT contains(_source_file, 'dt=2025-06-15') GROUP BY ALL"""

# A snapshot reaches the incrementally fed fact when one of its loads comes at
# or above the newest snapshot date loaded before it.
REPLAY_SNAPSHOTS_IN_LOAD_ORDER_SQL = with_ctes(
    """SELECT p.snapshot_date, CAST(row_number() OVER (ORDER BY p.first_load, p.snapshot_date) AS INTEGER) AS arrival_rank,
       p.in_fact, CASE WHEN p.in_fact THEN COALESCE(f.n, 0) ELSE 0 END AS fact_rows
FROM per p LEFT JOIN (SELECT snapshot_date, CAST(count(*) AS BIGINT) AS n FROM fct_calendar_day GROUP BY ALL) f
  USING (snapshot_date)""",
    FACT,
    {
        "loads": "SELECT DISTINCT _loaded_at, snapshot_date FROM calendar_lineage",
        "ordered": """SELECT *, max(snapshot_date) OVER (ORDER BY _loaded_at, snapshot_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM loads""",
        "per": """SELECT snapshot_date, min(_loaded_at) AS first_load,
       bool_or(prior_max IS NULL OR snapshot_date >= prior_max) AS in_fact FROM ordered GROUP BY snapshot_date""",
    },
)

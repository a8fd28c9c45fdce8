"""The model test suite written as plain SQL for DuckDB."""

from __future__ import annotations

from snapmart.plans.models_sql import OCCUPANCY, with_ctes

_NOT_NULL = [
    ("stg_calendar", "listing_id", "error"), ("stg_calendar", "price", "warn"),
    ("stg_listings", "listing_id", "error"), ("stg_listings", "host_id", "error"),
    ("stg_hosts", "host_id", "error"), ("stg_reviews", "review_id", "error"),
    ("stg_reviews", "listing_id", "error"), ("fct_calendar_day", "calendar_day_key", "error"),
    ("dim_host", "host_key", "error"), ("dim_listing", "listing_key", "error"),
    ("fct_reviews", "review_id", "error"),
]
_UNIQUE = [
    ("stg_reviews", "review_id"), ("fct_calendar_day", "calendar_day_key"), ("dim_host", "host_key"),
    ("dim_listing", "listing_key"), ("fct_reviews", "review_id"),
]
_COMBOS = [
    ("stg_calendar", "listing_id, calendar_date, snapshot_date"),
    ("stg_listings", "listing_id, snapshot_date"),
    ("stg_hosts", "host_id, snapshot_date"),
    ("est_occupancy", "listing_id, month_start, review_rate"),
]

NULL_COUNTS = {
    f"{m}.{c}": f"SELECT '{m}' AS model, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS null_rows, '{s}' AS severity FROM {m}"
    for m, c, s in _NOT_NULL
}

REPEATED_VALUES = {
    f"{m}.{c}": f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in _UNIQUE
}

REPEATED_TUPLES = {
    f"{m}.{cols.replace(' ', '')}": f"SELECT '{m}' AS model, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_tuples, "
    f"CAST(COALESCE(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS excess_rows "
    f"FROM (SELECT count(*) AS n FROM {m} GROUP BY {cols})"
    for m, cols in _COMBOS
}

ROOM_TYPES = """
SELECT room_type, CAST(count(*) AS BIGINT) AS row_count FROM stg_listings
WHERE room_type IS NOT NULL AND room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')
GROUP BY room_type"""

RELATIONSHIPS = """
SELECT 'listing_key' AS column_name, listing_key AS key_value, CAST(count(*) AS BIGINT) AS fact_rows
FROM fct_calendar_day f WHERE listing_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_listing d WHERE d.listing_key = f.listing_key) GROUP BY listing_key
UNION ALL
SELECT 'host_key', host_key, CAST(count(*) AS BIGINT)
FROM fct_calendar_day f WHERE host_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_host d WHERE d.host_key = f.host_key) GROUP BY host_key"""

BOUNDS = """
SELECT listing_id, month_start, review_rate, est_occupancy FROM est_occupancy
WHERE est_occupancy < 0 OR est_occupancy > 0.70"""

POSITIVE = "SELECT listing_id, snapshot_date, price FROM stg_listings WHERE price <= 0"

ORPHANS = """
SELECT orphan_rows, total_rows, orphan_share FROM (
  SELECT CAST(count(*) FILTER (WHERE listing_key = '-1') AS BIGINT) AS orphan_rows, CAST(count(*) AS BIGINT) AS total_rows,
         CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE listing_key = '-1') / count(*) END AS orphan_share
  FROM fct_calendar_day
) WHERE orphan_share > 0.01"""

SCD2 = """
SELECT dim, nk, 'window overlap' AS problem FROM (
  SELECT 'dim_host' AS dim, host_id AS nk, valid_to, lead(valid_from) OVER (PARTITION BY host_id ORDER BY valid_from) AS nf
  FROM dim_host WHERE host_id IS NOT NULL
  UNION ALL
  SELECT 'dim_listing', listing_id, valid_to, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from)
  FROM dim_listing WHERE listing_id IS NOT NULL
)
WHERE valid_to IS NOT NULL AND valid_to > nf
UNION ALL
SELECT 'dim_host', host_id, 'current-row count <> 1' FROM dim_host WHERE host_id IS NOT NULL
GROUP BY host_id HAVING count(*) FILTER (WHERE is_current) <> 1
UNION ALL
SELECT 'dim_listing', listing_id, 'current-row count <> 1' FROM dim_listing WHERE listing_id IS NOT NULL
GROUP BY listing_id HAVING count(*) FILTER (WHERE is_current) <> 1"""

_ALL = OCCUPANCY

NOT_NULL_CHECKS_SQL = with_ctes(" UNION ALL ".join(NULL_COUNTS.values()), _ALL)
UNIQUE_KEY_CHECKS_SQL = with_ctes(" UNION ALL ".join(REPEATED_VALUES.values()), _ALL)
UNIQUE_COMBINATION_CHECKS_SQL = with_ctes(" UNION ALL ".join(REPEATED_TUPLES.values()), _ALL)
ROOM_TYPE_ACCEPTED_VALUES_SQL = with_ctes(ROOM_TYPES, _ALL)
FACT_DIMENSION_RELATIONSHIPS_SQL = with_ctes(RELATIONSHIPS, _ALL)
OCCUPANCY_BOUNDS_CHECK_SQL = with_ctes(BOUNDS, _ALL)
POSITIVE_PRICE_CHECK_SQL = with_ctes(POSITIVE, _ALL)
ORPHAN_SHARE_CHECK_SQL = with_ctes(ORPHANS, _ALL)
SCD2_INTEGRITY_CHECK_SQL = with_ctes(SCD2, _ALL)


def _report_rows() -> str:
    rows = []
    for key, sql in NULL_COUNTS.items():
        sev = "warn" if key == "stg_calendar.price" else "error"
        rows.append(f"SELECT 'not_null_checks:{key}' AS test_name, (SELECT null_rows FROM ({sql})) AS failures, '{sev}' AS severity")
    for key, sql in REPEATED_VALUES.items():
        rows.append(f"SELECT 'unique_key_checks:{key}', (SELECT count(*) FROM ({sql})), 'error'")
    for key, sql in REPEATED_TUPLES.items():
        rows.append(f"SELECT 'unique_combination_checks:{key}', (SELECT repeated_tuples FROM ({sql})), 'error'")
    rows.append(f"SELECT 'room_type_accepted_values:stg_listings.room_type', (SELECT count(*) FROM ({ROOM_TYPES})), 'error'")
    for col in ("listing_key", "host_key"):
        rows.append(
            f"SELECT 'fact_dimension_relationships:fct_calendar_day.{col}', "
            f"(SELECT COALESCE(sum(fact_rows), 0) FROM ({RELATIONSHIPS}) WHERE column_name = '{col}'), 'error'"
        )
    rows.append(f"SELECT 'occupancy_bounds_check:est_occupancy.est_occupancy', (SELECT count(*) FROM ({BOUNDS})), 'error'")
    rows.append(f"SELECT 'positive_price_check:stg_listings.price', (SELECT count(*) FROM ({POSITIVE})), 'warn'")
    rows.append(f"SELECT 'orphan_share_check:fct_calendar_day', (SELECT count(*) FROM ({ORPHANS})), 'warn'")
    rows.append(f"SELECT 'scd2_integrity_check:dim_host,dim_listing', (SELECT count(*) FROM ({SCD2})), 'error'")
    return "\nUNION ALL\n".join(rows)


DATA_QUALITY_REPORT_SQL = with_ctes(
    f"""SELECT test_name, CAST(failures AS BIGINT) AS failures, severity,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM ({_report_rows()})""",
    _ALL,
)

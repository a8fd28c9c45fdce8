"""Reports on guests, host accounts, free nights and review history written as plain SQL for DuckDB."""

from __future__ import annotations

from snapmart.plans.models_sql import SNAPSHOT_OF_PATH, with_ctes
from snapmart.sources.raw import REVIEW_COLUMNS

UNBOOKABLE_NIGHTS_SQL = with_ctes("""
SELECT d.listing_id, d.snapshot_date, count(*) FILTER (d.is_available) AS free_nights,
       CAST(coalesce(any_value(g.lost), 0) AS BIGINT) AS unbookable_nights,
       CAST(coalesce(any_value(g.longest), 0) AS BIGINT) AS longest_unbookable
FROM calendar_days d LEFT JOIN (
  SELECT listing_id, snapshot_date, sum(n) AS lost, max(n) AS longest
  FROM (SELECT listing_id, snapshot_date, run, count(*) AS n FROM lost GROUP BY ALL) GROUP BY ALL
) g ON d.listing_id IS NOT DISTINCT FROM g.listing_id AND d.snapshot_date IS NOT DISTINCT FROM g.snapshot_date
GROUP BY d.listing_id, d.snapshot_date""", ["calendar_lineage", "calendar_days"], {
    "free": """
SELECT *, calendar_date - CAST(row_number() OVER (PARTITION BY listing_id, snapshot_date ORDER BY calendar_date) AS INTEGER) AS run
FROM (SELECT *, max(calendar_date) OVER (PARTITION BY listing_id, snapshot_date) AS last_date FROM calendar_days)
WHERE is_available""",
    "nights": "SELECT *, max(calendar_date) OVER (PARTITION BY listing_id, snapshot_date, run) AS run_end FROM free",
    "lost": """
SELECT * FROM nights n WHERE NOT EXISTS (
  SELECT 1 FROM nights s
  WHERE s.listing_id IS NOT DISTINCT FROM n.listing_id AND s.snapshot_date IS NOT DISTINCT FROM n.snapshot_date
    AND s.run = n.run AND s.calendar_date <= n.calendar_date
    AND (s.run_end = s.last_date OR s.run_end - s.calendar_date + 1 >= greatest(coalesce(s.minimum_nights, 1), 1)))""",
})

COMPETING_LISTINGS_SQL = with_ctes("""
SELECT listing_id, CAST(row_number() OVER best AS INTEGER) AS position, competitor_id, shared_guests, similarity
FROM pairs
WINDOW best AS (PARTITION BY listing_id ORDER BY similarity DESC, shared_guests DESC, competitor_id)
QUALIFY position <= 10""", ["review_sightings", "stg_reviews", "fct_reviews"], {
    "stays": "SELECT DISTINCT listing_id, reviewer_id FROM fct_reviews WHERE listing_id IS NOT NULL AND reviewer_id IS NOT NULL",
    "sizes": "SELECT listing_id, count(*) AS guests FROM stays GROUP BY listing_id",
    "shared": """
SELECT a.listing_id, b.listing_id AS competitor_id, count(*) AS shared_guests
FROM stays a JOIN stays b USING (reviewer_id) WHERE a.listing_id <> b.listing_id GROUP BY ALL""",
    "pairs": """
SELECT s.*, round(shared_guests / sqrt(CAST(a.guests AS DOUBLE) * b.guests), 6) AS similarity
FROM shared s JOIN sizes a ON a.listing_id = s.listing_id JOIN sizes b ON b.listing_id = s.competitor_id""",
})

LINKED_HOST_ACCOUNTS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT CAST(CAST(host_id AS DECIMAL(38,0)) AS BIGINT) AS host_id, CAST(CAST(id AS DECIMAL(38,0)) AS BIGINT) AS listing_id,
         {SNAPSHOT_OF_PATH} AS snapshot_date, upper(regexp_replace(license, '[\\s\\p{{Z}}]', '', 'g')) AS number
  FROM listing_scrapes WHERE host_id IS NOT NULL
), held AS (
  SELECT DISTINCT host_id, number FROM r WHERE length(regexp_replace(number, '[^0-9]', '', 'g')) >= 5
), reached(host_id, other) AS (
  SELECT DISTINCT host_id, host_id FROM r
  UNION SELECT x.host_id, b.host_id FROM reached x JOIN held a ON a.host_id = x.other JOIN held b USING (number)
), current AS (
  SELECT host_id, listing_id FROM r WHERE snapshot_date = (SELECT max({SNAPSHOT_OF_PATH}) FROM listing_scrapes)
)
SELECT x.host_id, min(x.other) AS operator_id, count(DISTINCT x.other) AS operator_hosts,
       count(DISTINCT c.listing_id) AS operator_listings
FROM reached x LEFT JOIN current c ON c.host_id = x.other GROUP BY x.host_id"""

_RECORD = ", ".join(f'"{c}"' for c in REVIEW_COLUMNS)

COMPACT_REVIEW_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT {_RECORD}, {SNAPSHOT_OF_PATH} AS snapshot FROM review_scrapes),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY snapshot) AS n FROM r WHERE snapshot IS NOT NULL),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY {_RECORD} ORDER BY n) AS run FROM numbered)
SELECT {_RECORD}, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot FROM runs GROUP BY {_RECORD}, run
UNION ALL SELECT {_RECORD}, NULL, NULL FROM r WHERE snapshot IS NULL"""

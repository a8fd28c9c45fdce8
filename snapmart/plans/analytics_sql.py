"""Analytics and audit reports written as plain SQL for DuckDB.

Each constant restates one report's rules over the raw tables registered as
views under their own names; the tests compare it with the Spark job.
"""

from __future__ import annotations

from snapmart.plans.models_sql import (
    CTE,
    FACT,
    MEDIAN2,
    MEDIAN_PRICE,
    OCCUPANCY,
    SNAPSHOT_OF_PATH,
    STAGING,
    relative_change_sql,
    with_ctes,
)


def _int(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,0)) AS BIGINT)"


CTE["listing_snapshots"] = """
SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS pos
FROM (SELECT DISTINCT snapshot_date FROM listing_first WHERE snapshot_date IS NOT NULL)"""

CTE["calendar_snapshots"] = """
SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_snapshot
FROM (SELECT DISTINCT snapshot_date FROM calendar_days WHERE snapshot_date IS NOT NULL)"""

CTE["review_snapshots"] = f"""
SELECT DISTINCT {SNAPSHOT_OF_PATH} AS snapshot_date FROM review_scrapes"""

CTE["current_listing"] = """
SELECT listing_id, listing_key, neighbourhood, host_id FROM dim_listing
WHERE is_current AND listing_id IS NOT NULL"""

MONTHLY_REVIEW_COUNTS_SQL = with_ctes("SELECT * FROM monthly_review_counts", STAGING + ["monthly_review_counts"])

LATEST_CALENDAR_MONTH_AVERAGES_SQL = with_ctes("SELECT * FROM calendar_month_averages", OCCUPANCY)

PEER_PRICE_MEDIANS_SQL = with_ctes(
    f"""SELECT neighbourhood, room_type, {MEDIAN_PRICE} AS peer_median_price, peer_count
FROM (SELECT neighbourhood, room_type, {MEDIAN2} AS median2, CAST(count(*) AS BIGINT) AS peer_count
      FROM latest_listings WHERE price IS NOT NULL GROUP BY ALL)""",
    ["listings_lineage", "stg_listings", "latest_listings"],
)

LATEST_LISTING_SNAPSHOT_SQL = with_ctes(
    "SELECT listing_id, host_id, neighbourhood, room_type, price, snapshot_date FROM latest_listings",
    ["listings_lineage", "stg_listings", "latest_listings"],
)

CALENDAR_HIGH_WATER_MARK_SQL = with_ctes(
    """SELECT COALESCE(max(snapshot_date), DATE '1900-01-01') AS high_water_mark,
       CAST(COALESCE(count(*) FILTER (WHERE snapshot_date = (SELECT max(snapshot_date) FROM stg_calendar)), 0) AS BIGINT)
         AS rows_at_mark
FROM stg_calendar""",
    ["calendar_lineage", "stg_calendar"],
)

ROOM_TYPE_FREQUENCIES_SQL = f"""
SELECT {SNAPSHOT_OF_PATH} AS snapshot_date, room_type, CAST(count(*) AS BIGINT) AS row_count
FROM listing_scrapes GROUP BY ALL
ORDER BY snapshot_date NULLS LAST, row_count DESC"""

CALENDAR_FILL_COUNTS_SQL = f"""
SELECT {SNAPSHOT_OF_PATH} AS snapshot_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(price) AS BIGINT) AS price_filled,
       CAST(count(adjusted_price) AS BIGINT) AS adjusted_price_filled,
       CAST(count(minimum_nights) AS BIGINT) AS min_nights_filled,
       CAST(count(maximum_nights) AS BIGINT) AS max_nights_filled
FROM calendar_scrapes GROUP BY ALL"""

_RAW_UNION = """
SELECT 'listing_scrapes' AS table_name, 'LISTINGS' AS log_name, _source_file, _file_row, _loaded_at FROM listing_scrapes
UNION ALL SELECT 'calendar_scrapes', 'CALENDAR', _source_file, _file_row, _loaded_at FROM calendar_scrapes
UNION ALL SELECT 'review_scrapes', 'REVIEWS', _source_file, _file_row, _loaded_at FROM review_scrapes"""

ROWS_PER_SOURCE_FILE_SQL = f"""
SELECT table_name, _source_file, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT _loaded_at) AS BIGINT) AS loads, max(_file_row) AS max_file_row
FROM ({_RAW_UNION}) GROUP BY ALL"""

FILE_LOAD_RECONCILIATION_SQL = f"""
WITH written AS (
  SELECT log_name AS table_name, _source_file AS file_name, _loaded_at AS last_load_time,
         CAST(count(*) AS BIGINT) AS table_rows
  FROM ({_RAW_UNION}) GROUP BY ALL
), logged AS (
  SELECT table_name, file_name, last_load_time, row_count AS logged_rows FROM copy_history WHERE status = 'Loaded'
)
SELECT l.file_name, l.last_load_time, l.logged_rows, COALESCE(w.table_rows, 0) AS table_rows,
       l.logged_rows = COALESCE(w.table_rows, 0) AS matches
FROM logged l LEFT JOIN written w USING (table_name, file_name, last_load_time)
UNION ALL
SELECT w.file_name, w.last_load_time, NULL, w.table_rows, FALSE
FROM written w ANTI JOIN logged l USING (table_name, file_name, last_load_time)"""

SNAPSHOT_COMPLETENESS_SQL = f"""
WITH l AS (SELECT {SNAPSHOT_OF_PATH} AS snapshot_date, count(*) AS n, count(DISTINCT id) AS d FROM listing_scrapes GROUP BY ALL),
c AS (SELECT {SNAPSHOT_OF_PATH} AS snapshot_date, count(*) AS n FROM calendar_scrapes GROUP BY ALL),
r AS (SELECT {SNAPSHOT_OF_PATH} AS snapshot_date, count(*) AS n FROM review_scrapes GROUP BY ALL),
s AS (SELECT snapshot_date FROM l UNION SELECT snapshot_date FROM c UNION SELECT snapshot_date FROM r)
SELECT s.snapshot_date,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS listing_rows,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS calendar_rows,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS review_rows,
       CAST(COALESCE(l.d, 0) AS BIGINT) AS distinct_listings,
       COALESCE(l.n, 0) > 0 AND COALESCE(c.n, 0) > 0 AND COALESCE(r.n, 0) > 0 AS complete
FROM s
LEFT JOIN l ON l.snapshot_date IS NOT DISTINCT FROM s.snapshot_date
LEFT JOIN c ON c.snapshot_date IS NOT DISTINCT FROM s.snapshot_date
LEFT JOIN r ON r.snapshot_date IS NOT DISTINCT FROM s.snapshot_date"""

DUPLICATE_REVIEW_ROWS_SQL = f"""
SELECT review_id, snapshot_date, rows, files, texts <= 1 AS same_text
FROM (
  SELECT {_int('id')} AS review_id, {SNAPSHOT_OF_PATH} AS snapshot_date,
         CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT _source_file) AS BIGINT) AS files,
         count(DISTINCT comments) + max(CASE WHEN comments IS NULL THEN 1 ELSE 0 END) AS texts
  FROM review_scrapes GROUP BY ALL
) WHERE rows > 1"""

DUPLICATE_LISTING_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {_int('id')} AS listing_id, {SNAPSHOT_OF_PATH} AS snapshot_date,
         CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT _source_file) AS BIGINT) AS files,
         CAST(count(DISTINCT host_response_rate) + max(CASE WHEN host_response_rate IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS host_values,
         CAST(count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS price_values
  FROM listing_scrapes GROUP BY ALL
) WHERE rows > 1"""

_TRACKED = ["neighbourhood", "room_type", "property_type", "accommodates", "bedrooms", "beds", "minimum_nights"]
_CHANGED = " OR ".join(f"c.{t} IS DISTINCT FROM p.{t}" for t in _TRACKED)

LISTING_SNAPSHOT_DIFF_SQL = with_ctes(
    """SELECT s.snapshot_date, prev.snapshot_date AS previous_snapshot,
       CAST(count(*) FILTER (WHERE now AND NOT before) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE before AND NOT now) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE now AND before) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE now AND before AND changed) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE now AND before AND price_changed) AS BIGINT) AS price_changed
FROM pairs JOIN listing_snapshots s USING (pos) LEFT JOIN listing_snapshots prev ON prev.pos = s.pos - 1
GROUP BY s.snapshot_date, prev.snapshot_date""",
    ["listings_lineage", "listing_first", "listing_snapshots"],
    {
        "cur": "SELECT l.*, s.pos FROM listing_first l JOIN listing_snapshots s USING (snapshot_date)",
        "pairs": f"""
SELECT COALESCE(c.pos, p.pos + 1) AS pos, c.listing_id IS NOT NULL AS now, p.listing_id IS NOT NULL AS before,
       ({_CHANGED}) AS changed, c.price IS DISTINCT FROM p.price AS price_changed
FROM cur c FULL OUTER JOIN (SELECT * FROM cur WHERE pos < (SELECT max(pos) FROM listing_snapshots)) p
  ON c.listing_id = p.listing_id AND c.pos = p.pos + 1""",
    },
)

LISTING_LIFECYCLE_SQL = with_ctes(
    """SELECT listing_id, first_seen, last_seen, snapshots_present,
       COALESCE(CAST(lp.pos - fp.pos + 1 - snapshots_present AS BIGINT), 0) AS snapshots_missed,
       COALESCE(last_seen = (SELECT max(snapshot_date) FROM snaps), false) AS is_active
FROM (
  SELECT listing_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
         CAST(count(DISTINCT snapshot_date) AS BIGINT) AS snapshots_present
  FROM stg_listings GROUP BY listing_id
) x
LEFT JOIN snaps fp ON fp.snapshot_date = x.first_seen
LEFT JOIN snaps lp ON lp.snapshot_date = x.last_seen""",
    ["listings_lineage", "stg_listings"],
    {
        "snaps": """SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS pos
FROM (SELECT DISTINCT snapshot_date FROM stg_listings WHERE snapshot_date IS NOT NULL)""",
    },
)

HOST_PORTFOLIO_BY_SNAPSHOT_SQL = with_ctes(
    """SELECT host_id, snapshot_date,
       CAST(count(DISTINCT listing_id) AS BIGINT) AS listings,
       CAST(count(DISTINCT CASE WHEN room_type = 'Entire home/apt' THEN listing_id END) AS BIGINT) AS entire_homes,
       CAST(count(DISTINCT CASE WHEN room_type = 'Private room' THEN listing_id END) AS BIGINT) AS private_rooms,
       CAST(count(DISTINCT neighbourhood) AS BIGINT) AS neighbourhoods
FROM stg_listings WHERE host_id IS NOT NULL GROUP BY ALL""",
    ["listings_lineage", "stg_listings"],
)

COMMERCIAL_HOST_SHARE_SQL = with_ctes(
    """SELECT snapshot_date, neighbourhood, listings, multi_host_listings,
       multi_host_listings / listings AS share
FROM (
  SELECT l.snapshot_date, l.neighbourhood,
         CAST(count(DISTINCT l.listing_id) AS BIGINT) AS listings,
         CAST(count(DISTINCT CASE WHEN h.n >= 2 THEN l.listing_id END) AS BIGINT) AS multi_host_listings
  FROM listing_first l
  LEFT JOIN (SELECT host_id, snapshot_date, count(DISTINCT listing_id) AS n FROM listing_first
             WHERE host_id IS NOT NULL GROUP BY ALL) h
    ON h.host_id = l.host_id AND h.snapshot_date IS NOT DISTINCT FROM l.snapshot_date
  GROUP BY ALL
)""",
    ["listings_lineage", "listing_first"],
)

NEIGHBOURHOOD_PRICE_TREND_SQL = with_ctes(
    f"""SELECT snapshot_date, neighbourhood, room_type, priced_listings,
       CAST(CAST(median2 * 5 AS DECIMAL(38,0)) / 1000 AS DECIMAL(11,3)) AS median_price,
       mean_price, min_price, max_price
FROM (
  SELECT snapshot_date, neighbourhood, room_type, CAST(count(*) AS BIGINT) AS priced_listings,
         {MEDIAN2} AS median2, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price,
         min(price) AS min_price, max(price) AS max_price
  FROM listing_first WHERE price IS NOT NULL GROUP BY ALL
)""",
    ["listings_lineage", "listing_first"],
)

PRICE_CHANGE_EVENTS_SQL = with_ctes(
    f"""SELECT listing_id, from_snapshot, to_snapshot, old_price, new_price,
       {relative_change_sql('CAST(new_price * 100 AS BIGINT)', 'CAST(old_price * 100 AS BIGINT)')} AS pct_change
FROM (
  SELECT listing_id, lag(snapshot_date) OVER w AS from_snapshot, snapshot_date AS to_snapshot,
         lag(price) OVER w AS old_price, price AS new_price, lag(1) OVER w AS has_prev
  FROM listing_first WINDOW w AS (PARTITION BY listing_id ORDER BY snapshot_date NULLS LAST)
) WHERE has_prev IS NOT NULL AND old_price IS NOT NULL AND new_price IS NOT NULL AND old_price <> new_price""",
    ["listings_lineage", "listing_first"],
)

PRICING_GAP_HISTORY_SQL = with_ctes(
    f"""SELECT l.snapshot_date, l.listing_id, d.listing_key, l.neighbourhood, l.room_type, l.price AS current_price,
       {MEDIAN_PRICE} AS peer_median_price, p.peer_count,
       CASE WHEN p.peer_count >= 5
            THEN {relative_change_sql('CAST(l.price * 100 AS BIGINT) * 2', 'p.median2')} END AS price_gap_pct
FROM stg_listings l
JOIN (
  SELECT snapshot_date, neighbourhood, room_type, {MEDIAN2} AS median2, CAST(count(*) AS BIGINT) AS peer_count
  FROM stg_listings
  WHERE price IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL AND snapshot_date IS NOT NULL
  GROUP BY ALL
) p USING (snapshot_date, neighbourhood, room_type)
LEFT JOIN dim_listing d
  ON d.listing_id = l.listing_id AND d.valid_from <= l.snapshot_date
 AND (d.valid_to IS NULL OR l.snapshot_date < d.valid_to)
WHERE l.price IS NOT NULL""",
    ["listings_lineage", "stg_listings", "listing_first", "dim_listing"],
)

HOST_ATTRIBUTE_HISTORY_SQL = with_ctes(
    """SELECT snapshot_date, CAST(count(*) AS BIGINT) AS hosts,
       CAST(count(*) FILTER (WHERE COALESCE(is_superhost, FALSE)) AS BIGINT) AS superhosts,
       CAST(count(*) FILTER (WHERE has_prev AND COALESCE(is_superhost, FALSE) AND NOT COALESCE(prev, FALSE)) AS BIGINT) AS gained,
       CAST(count(*) FILTER (WHERE has_prev AND NOT COALESCE(is_superhost, FALSE) AND COALESCE(prev, FALSE)) AS BIGINT) AS lost,
       CAST(count(*) FILTER (WHERE NOT has_prev) AS BIGINT) AS new_hosts
FROM (
  SELECT snapshot_date, is_superhost, lag(is_superhost) OVER w AS prev, lag(1) OVER w IS NOT NULL AS has_prev
  FROM stg_hosts WINDOW w AS (PARTITION BY host_id ORDER BY snapshot_date NULLS LAST)
) GROUP BY snapshot_date""",
    ["stg_hosts"],
)

LISTING_VERSION_COUNTS_SQL = with_ctes(
    """SELECT listing_id, CAST(count(*) AS BIGINT) AS versions, min(valid_from) AS first_valid_from,
       max(CASE WHEN is_current THEN valid_from END) AS current_valid_from,
       CAST(count(*) FILTER (WHERE rt_change) AS BIGINT) AS room_type_changes
FROM (
  SELECT listing_id, valid_from, is_current,
         lag(1) OVER w IS NOT NULL AND room_type IS DISTINCT FROM lag(room_type) OVER w AS rt_change
  FROM dim_listing WHERE listing_id IS NOT NULL
  WINDOW w AS (PARTITION BY listing_id ORDER BY valid_from NULLS LAST)
) GROUP BY listing_id""",
    ["listings_lineage", "listing_first", "dim_listing"],
)

CALENDAR_IMPLIED_BOOKINGS_SQL = with_ctes(
    """SELECT c.listing_id, c.snapshot_date, CAST(count(*) AS BIGINT) AS nights_compared,
       CAST(count(*) FILTER (WHERE p.is_available AND NOT c.is_available) AS BIGINT) AS nights_booked,
       CAST(count(*) FILTER (WHERE NOT p.is_available AND c.is_available) AS BIGINT) AS nights_freed
FROM calendar_days c
JOIN calendar_snapshots s ON s.snapshot_date = c.snapshot_date
JOIN calendar_days p
  ON p.listing_id = c.listing_id AND p.calendar_date = c.calendar_date AND p.snapshot_date = s.prev_snapshot
WHERE c.calendar_date >= c.snapshot_date
GROUP BY c.listing_id, c.snapshot_date""",
    ["calendar_lineage", "calendar_days", "calendar_snapshots"],
)


def _window(days: int) -> str:
    return f"calendar_date >= snapshot_date AND calendar_date < snapshot_date + INTERVAL {days} DAY"


FORWARD_AVAILABILITY_RATE_SQL = with_ctes(
    f"""SELECT listing_id, snapshot_date,
       CAST(count(*) FILTER (WHERE {_window(365)}) AS BIGINT) AS days_listed,
       CAST(count(*) FILTER (WHERE is_available AND {_window(30)}) AS BIGINT) AS available_30,
       CAST(count(*) FILTER (WHERE is_available AND {_window(90)}) AS BIGINT) AS available_90,
       CAST(count(*) FILTER (WHERE is_available AND {_window(365)}) AS BIGINT) AS available_365
FROM calendar_days GROUP BY ALL""",
    ["calendar_lineage", "calendar_days"],
)

AVAILABILITY_RECONCILIATION_SQL = with_ctes(
    f"""SELECT l.listing_id, l.snapshot_date, l.availability_365 AS stated, o.observed,
       l.availability_365 - o.observed AS difference
FROM listing_first l
JOIN (SELECT listing_id, snapshot_date,
             CAST(count(*) FILTER (WHERE is_available AND {_window(365)}) AS BIGINT) AS observed
      FROM calendar_days GROUP BY ALL) o
  ON o.listing_id = l.listing_id AND o.snapshot_date = l.snapshot_date""",
    ["calendar_lineage", "calendar_days", "listings_lineage", "listing_first"],
)

WEEKEND_PRICE_PREMIUM_SQL = with_ctes(
    """SELECT listing_id, snapshot_date, weekend_avg, weekday_avg,
       CASE WHEN weekday_avg <> 0 THEN weekend_avg / weekday_avg - 1 END AS premium
FROM (
  SELECT listing_id, snapshot_date,
         CAST(sum(price) FILTER (WHERE dayofweek(calendar_date) IN (0, 6)) AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE dayofweek(calendar_date) IN (0, 6)), 0) AS weekend_avg,
         CAST(sum(price) FILTER (WHERE dayofweek(calendar_date) NOT IN (0, 6)) AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE dayofweek(calendar_date) NOT IN (0, 6)), 0) AS weekday_avg
  FROM fct_calendar_day WHERE price IS NOT NULL GROUP BY ALL
)""",
    FACT,
)

CALENDAR_ORPHAN_ROWS_SQL = with_ctes(
    """SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE listing_key = '-1') AS BIGINT) AS unknown_listing,
       CAST(count(*) FILTER (WHERE host_key = '-1') AS BIGINT) AS unknown_host,
       CAST(count(*) FILTER (WHERE host_key = '-1' AND listing_key <> '-1') AS BIGINT) AS missing_from_listings,
       CAST(count(DISTINCT listing_id) AS BIGINT) AS distinct_listings
FROM fct_calendar_day GROUP BY ALL""",
    FACT,
)

REVIEW_COUNT_RECONCILIATION_SQL = with_ctes(
    f"""SELECT l.listing_id, l.snapshot_date, l.number_of_reviews AS stated,
       COALESCE(o.observed, 0) AS observed, l.number_of_reviews - COALESCE(o.observed, 0) AS difference
FROM listing_first l
LEFT JOIN (SELECT {_int('listing_id')} AS listing_id, {SNAPSHOT_OF_PATH} AS snapshot_date,
                  CAST(count(DISTINCT {_int('id')}) AS BIGINT) AS observed
           FROM review_scrapes GROUP BY ALL) o
  ON o.listing_id = l.listing_id AND o.snapshot_date = l.snapshot_date""",
    ["listings_lineage", "listing_first"],
)

LATE_ARRIVING_REVIEWS_SQL = with_ctes(
    """SELECT r.review_id, r.listing_id, r.review_date, r.expected_snapshot, r.first_seen_snapshot,
       CAST((SELECT count(*) FROM review_snapshots s
             WHERE s.snapshot_date >= r.expected_snapshot AND s.snapshot_date < r.first_seen_snapshot) AS BIGINT)
         AS snapshots_late
FROM (
  SELECT *, (SELECT min(snapshot_date) FROM review_snapshots s WHERE s.snapshot_date > stg_reviews.review_date)
              AS expected_snapshot
  FROM stg_reviews
) r
WHERE r.first_seen_snapshot > r.expected_snapshot""",
    ["review_sightings", "stg_reviews", "review_snapshots"],
)

EDITED_REVIEWS_SQL = f"""
WITH s AS (
  SELECT {_int('id')} AS review_id, {SNAPSHOT_OF_PATH} AS snapshot_date, _source_file, _file_row, comments
  FROM review_scrapes
), f AS (
  SELECT *, first_value(comments) OVER (PARTITION BY review_id ORDER BY snapshot_date NULLS LAST,
              _source_file NULLS LAST, _file_row NULLS LAST
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_text
  FROM s
)
SELECT * FROM (
  SELECT review_id,
         CAST(count(DISTINCT comments) + max(CASE WHEN comments IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS text_versions,
         min(snapshot_date) AS first_seen_snapshot,
         min(snapshot_date) FILTER (WHERE comments IS DISTINCT FROM first_text) AS first_change_snapshot
  FROM f GROUP BY review_id
) WHERE text_versions > 1"""

TOP_REVIEWERS_SQL = with_ctes(
    """SELECT * FROM (
  SELECT reviewer_id, reviews, listings, first_review, last_review,
         CAST(rank() OVER (ORDER BY reviews DESC) AS INTEGER) AS rank
  FROM (SELECT reviewer_id, CAST(count(DISTINCT review_id) AS BIGINT) AS reviews,
               CAST(count(DISTINCT listing_id) AS BIGINT) AS listings,
               min(review_date) AS first_review, max(review_date) AS last_review
        FROM stg_reviews WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id)
) WHERE rank <= 20""",
    ["review_sightings", "stg_reviews"],
)

NEIGHBOURHOOD_REVIEW_ACTIVITY_SQL = with_ctes(
    """SELECT c.neighbourhood, CAST(date_trunc('month', r.review_date) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT r.listing_id) AS BIGINT) AS listings
FROM fct_reviews r LEFT JOIN current_listing c USING (listing_id)
GROUP BY ALL""",
    ["review_sightings", "stg_reviews", "fct_reviews", "listings_lineage", "listing_first", "dim_listing",
     "current_listing"],
)

REVIEWS_WITH_LISTING_VERSION_SQL = with_ctes(
    """SELECT r.review_id, r.listing_id, r.review_date, COALESCE(d.listing_key, '-1') AS listing_key,
       d.room_type, d.neighbourhood, d.minimum_nights
FROM fct_reviews r
LEFT JOIN dim_listing d
  ON d.listing_id = r.listing_id AND d.valid_from <= r.review_date
 AND (d.valid_to IS NULL OR r.review_date < d.valid_to)""",
    ["review_sightings", "stg_reviews", "fct_reviews", "listings_lineage", "listing_first", "dim_listing"],
)

OCCUPANCY_BY_NEIGHBOURHOOD_SQL = with_ctes(
    """SELECT c.neighbourhood, e.month_start, CAST(count(DISTINCT e.listing_id) AS BIGINT) AS listings,
       avg(e.est_occupancy) AS mean_occupancy, sum(e.est_nights) AS total_nights, sum(e.est_revenue) AS total_revenue
FROM est_occupancy e LEFT JOIN current_listing c USING (listing_id)
WHERE e.review_rate = 0.50
GROUP BY ALL""",
    OCCUPANCY + ["current_listing"],
)

TOP_REVENUE_HOSTS_SQL = with_ctes(
    """SELECT * FROM (
  SELECT host_id, listings, listing_months, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM (
    SELECT c.host_id, CAST(count(DISTINCT e.listing_id) AS BIGINT) AS listings,
           CAST(count(*) AS BIGINT) AS listing_months, sum(e.est_revenue) AS revenue
    FROM est_occupancy e JOIN current_listing c USING (listing_id)
    WHERE e.review_rate = 0.50 AND e.month_start >= DATE '2025-01-01' AND e.month_start < DATE '2026-01-01'
      AND c.host_id IS NOT NULL
    GROUP BY c.host_id
  )
) WHERE rank <= 10""",
    OCCUPANCY + ["current_listing"],
)

SEASONAL_OCCUPANCY_SQL = with_ctes(
    """SELECT CAST(month(month_start) AS INTEGER) AS month_num, review_rate, CAST(count(*) AS BIGINT) AS listing_months,
       avg(est_occupancy) AS mean_occupancy,
       avg(CASE WHEN est_occupancy = 0.70 THEN 1.0 ELSE 0.0 END) AS capped_share
FROM est_occupancy GROUP BY ALL""",
    OCCUPANCY,
)

EST_OCCUPANCY_PRICE_FALLBACK_SQL = with_ctes(
    """SELECT e.listing_id, e.month_start, e.review_rate, e.reviews_in_month, e.avg_min_nights, e.days_in_month,
       e.est_occupancy, COALESCE(e.avg_price, CAST(l.price AS DOUBLE)) AS price_used,
       CASE WHEN e.avg_price IS NOT NULL THEN 'calendar' WHEN l.price IS NOT NULL THEN 'listing' ELSE 'none' END
         AS price_source,
       e.est_occupancy * e.days_in_month * COALESCE(e.avg_price, CAST(l.price AS DOUBLE), 0.0) AS est_revenue
FROM est_occupancy e
LEFT JOIN calendar_month_averages a USING (listing_id, month_start)
LEFT JOIN listing_first l ON l.listing_id = e.listing_id AND l.snapshot_date = a.snapshot_date""",
    OCCUPANCY,
)

LANDING_NAME = "CASE WHEN starts_with(name, 's3://example-landing/raw/') THEN substr(name, 26) ELSE name END"

CTE["landing"] = f"""
SELECT file_name,
       CASE WHEN split_part(file_name, '/', 1) IN ('listings', 'calendar', 'reviews')
            THEN split_part(file_name, '/', 1) END AS entity,
       TRY_CAST(NULLIF(regexp_extract(file_name, 'dt=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '') AS DATE) AS snapshot_date,
       size,
       CAST(try_strptime(last_modified, '%a, %d %b %Y %H:%M:%S GMT') AS TIMESTAMP) AS modified_at
FROM (SELECT {LANDING_NAME} AS file_name, size, last_modified FROM landing_files)"""

LIST_LANDING_FILES_SQL = with_ctes(
    """SELECT *, entity IS NOT NULL AND snapshot_date IS NOT NULL AND ends_with(file_name, '.csv.gz') AS loadable
FROM landing""",
    ["landing"],
)

INGEST_BACKLOG_STATUS_SQL = with_ctes(
    """SELECT f.entity, CAST(count(*) AS BIGINT) AS files_landed,
       CAST(count(*) FILTER (WHERE loaded > 0) AS BIGINT) AS files_loaded,
       CAST(count(*) FILTER (WHERE attempts > 0 AND loaded = 0) AS BIGINT) AS files_failed,
       CAST(count(*) FILTER (WHERE attempts IS NULL) AS BIGINT) AS files_pending,
       max(t.last_load_time) AS last_load_time
FROM files f
LEFT JOIN (SELECT lower(table_name) AS entity, max(last_load_time) AS last_load_time
           FROM copy_history WHERE status = 'Loaded' GROUP BY ALL) t USING (entity)
GROUP BY f.entity""",
    ["landing"],
    {
        "files": """
SELECT l.file_name, l.entity, h.loaded, h.attempts
FROM landing l
LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE status = 'Loaded') AS loaded, count(*) AS attempts
           FROM copy_history GROUP BY file_name) h USING (file_name)
WHERE l.entity IS NOT NULL AND l.snapshot_date IS NOT NULL AND ends_with(l.file_name, '.csv.gz')""",
    },
)

# Fixed report time of the scheduled audit jobs (see `snapmart.jobs.REPORT_AS_OF`).
REPORT_AS_OF_SQL = "TIMESTAMP '2026-10-01 00:00:00'"

LOAD_HISTORY_REPORT_SQL = """
SELECT file_name, table_name, status, row_count, row_parsed, first_error_message, last_load_time
FROM copy_history WHERE last_load_time >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 14 DAY
ORDER BY last_load_time DESC"""

SOURCE_FRESHNESS_SQL = f"""
SELECT table_name, max_loaded_at,
       CAST((epoch_us({REPORT_AS_OF_SQL}) - epoch_us(max_loaded_at)) // 86400000000 AS BIGINT) AS age_days,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN epoch_us({REPORT_AS_OF_SQL}) - epoch_us(max_loaded_at) > 130 * 86400000000 THEN 'error'
            WHEN epoch_us({REPORT_AS_OF_SQL}) - epoch_us(max_loaded_at) > 100 * 86400000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM (
  SELECT 'listing_scrapes' AS table_name, max(_loaded_at) AS max_loaded_at FROM listing_scrapes
  UNION ALL SELECT 'calendar_scrapes', max(_loaded_at) FROM calendar_scrapes
  UNION ALL SELECT 'review_scrapes', max(_loaded_at) FROM review_scrapes
)"""

HOST_ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT {_int('host_id')} AS host_id, {SNAPSHOT_OF_PATH} AS snapshot_date, CAST(count(*) AS BIGINT) AS listing_rows,
         CAST(count(DISTINCT (host_is_superhost = 't', host_response_time,
              CAST(TRY_CAST(replace(host_response_rate, '%', '') AS DECIMAL(38,0)) / 100 AS DECIMAL(38,6)),
              CAST(TRY_CAST(replace(host_acceptance_rate, '%', '') AS DECIMAL(38,0)) / 100 AS DECIMAL(38,6)),
              TRY_CAST(TRY_CAST(host_listings_count AS DECIMAL(38,0)) AS BIGINT),
              host_identity_verified = 't')) AS BIGINT) AS attribute_versions
  FROM listing_scrapes WHERE host_id IS NOT NULL GROUP BY ALL
) WHERE attribute_versions > 1"""

CALENDAR_PRICE_COVERAGE_SQL = with_ctes(
    """SELECT snapshot_date, CAST(count(*) AS BIGINT) AS days, CAST(count(price) AS BIGINT) AS priced_days,
       count(price) / count(*) AS priced_share, CAST(count(DISTINCT listing_id) AS BIGINT) AS listings,
       CAST(count(DISTINCT listing_id) FILTER (WHERE price IS NOT NULL) AS BIGINT) AS priced_listings
FROM calendar_days GROUP BY snapshot_date""",
    ["calendar_lineage", "calendar_days"],
)

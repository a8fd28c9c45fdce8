"""Reports on prices, occupancy and raw columns written as plain SQL for DuckDB.

They state the rules the direct way, comparing all pairs where needed.
"""

from __future__ import annotations

from snapmart.plans.models_sql import (
    FIRST_BY_ROW, MEDIAN2, OCCUPANCY, SNAPSHOT_OF_PATH, relative_change_sql, with_ctes,
)
from snapmart.sources.raw import CALENDAR_COLUMNS, LISTING_COLUMNS, REVIEW_COLUMNS

DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month_num, monthname(d) AS month_name,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(min(CAST("date" AS DATE)), max(CAST("date" AS DATE)), INTERVAL 1 DAY)) AS d
      FROM calendar_scrapes)"""

_CURRENT = f"""
SELECT * FROM (
  SELECT CAST(CAST(id AS DECIMAL(38,0)) AS BIGINT) AS listing_id, room_type, amenities,
         TRY_CAST(TRY_CAST(accommodates AS DECIMAL(38,0)) AS BIGINT) AS accommodates,
         TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(10,2)) AS price,
         TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon,
         {SNAPSHOT_OF_PATH} AS snapshot_date, _file_row, _source_file, _loaded_at
  FROM listing_scrapes)
WHERE snapshot_date = (SELECT max({SNAPSHOT_OF_PATH}) FROM listing_scrapes)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY {FIRST_BY_ROW}) = 1"""

NEAREST_COMPARABLE_LISTINGS_SQL = f"""
WITH l AS ({_CURRENT}), pairs AS (
  SELECT a.listing_id, b.listing_id AS comparable_id, b.price AS comparable_price,
         CAST(round(2 * 6371000 * asin(sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS BIGINT) AS distance_m
  FROM l a JOIN l b USING (room_type, accommodates)
  WHERE a.listing_id <> b.listing_id AND b.price IS NOT NULL
    AND abs(a.lat) <= 90 AND abs(b.lat) <= 90 AND abs(a.lon) <= 180 AND abs(b.lon) <= 180
)
SELECT listing_id, CAST(position AS INTEGER) AS position, comparable_id, distance_m, comparable_price
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY distance_m, comparable_id) AS position FROM pairs)
WHERE position <= 10"""

_MEDIAN = "CAST(CAST({m} * 5 AS DECIMAL(38,0)) / 1000 AS DECIMAL(11,3))"

AMENITY_PRICE_PREMIUM_SQL = f"""
WITH l AS (
  SELECT listing_id, room_type, price,
         list_distinct(list_filter(list_transform(TRY_CAST(TRY_CAST(amenities AS JSON) AS VARCHAR[]), lambda x: lower(trim(x))), lambda x: x <> '')) AS names
  FROM ({_CURRENT}) WHERE price IS NOT NULL
), rooms AS (SELECT DISTINCT room_type, unnest(names) AS amenity FROM l), medians AS (
  SELECT r.room_type, r.amenity, count(*) FILTER (WHERE has) AS n_with, count(*) FILTER (WHERE NOT has) AS n_without,
         {MEDIAN2.replace("median(CAST(price * 100 AS BIGINT))", "median(CAST(price * 100 AS BIGINT)) FILTER (WHERE has)")} AS m_with,
         {MEDIAN2.replace("median(CAST(price * 100 AS BIGINT))", "median(CAST(price * 100 AS BIGINT)) FILTER (WHERE NOT has)")} AS m_without
  FROM (SELECT r.room_type, r.amenity, l.price, COALESCE(list_contains(l.names, r.amenity), false) AS has
        FROM rooms r JOIN l ON l.room_type IS NOT DISTINCT FROM r.room_type) r
  GROUP BY ALL
)
SELECT room_type, amenity, CAST(n_with AS BIGINT) AS listings_with, CAST(n_without AS BIGINT) AS listings_without,
       {_MEDIAN.format(m="m_with")} AS median_with, {_MEDIAN.format(m="m_without")} AS median_without,
       {relative_change_sql("m_with", "m_without")} AS premium
FROM medians"""

OCCUPANCY_ESTIMATE_RECONCILIATION_SQL = with_ctes(
    """SELECT listing_id, snapshot_date, review_rate, stated_nights, modelled_nights,
       round(modelled_nights - stated_nights, 2) AS difference
FROM (
  SELECT l.listing_id, l.snapshot_date, r.review_rate, l.stated_nights,
         COALESCE(sum(e.est_occupancy * e.days_in_month), 0.0) AS modelled_nights
  FROM stated l CROSS JOIN (VALUES (CAST(0.305 AS DOUBLE)), (0.5), (0.72)) r(review_rate)
  LEFT JOIN est_occupancy e ON e.listing_id = l.listing_id AND e.review_rate = r.review_rate
   AND e.month_start < date_trunc('month', l.snapshot_date)
   AND e.month_start >= date_trunc('month', l.snapshot_date) - INTERVAL 12 MONTH
  GROUP BY ALL
)""",
    OCCUPANCY,
    {"stated": f"""
SELECT CAST(CAST(id AS DECIMAL(38,0)) AS BIGINT) AS listing_id, {SNAPSHOT_OF_PATH} AS snapshot_date,
       TRY_CAST(TRY_CAST(estimated_occupancy_l365d AS DECIMAL(38,0)) AS BIGINT) AS stated_nights
FROM listing_scrapes
QUALIFY row_number() OVER (PARTITION BY CAST(CAST(id AS DECIMAL(38,0)) AS BIGINT), {SNAPSHOT_OF_PATH} ORDER BY {FIRST_BY_ROW}) = 1"""},
)


def _profile(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {SNAPSHOT_OF_PATH} AS snapshot_date, count(*) AS row_count,
count("{column}") AS filled, count(DISTINCT "{column}") AS distinct_values, max(length("{column}")) AS max_length FROM {table} GROUP BY ALL"""


RAW_COLUMN_DRIFT_SQL = f"""
SELECT table_name, column_name, snapshot_date, row_count, filled, distinct_values, CAST(max_length AS BIGINT) AS max_length,
       CASE WHEN filled > 0 AND lag(filled) OVER w = 0 THEN 'appeared' WHEN filled = 0 AND lag(filled) OVER w > 0 THEN 'vanished' END AS change
FROM ({" UNION ALL ".join(
    _profile(table, column)
    for table, columns in (("listing_scrapes", LISTING_COLUMNS), ("calendar_scrapes", CALENDAR_COLUMNS), ("review_scrapes", REVIEW_COLUMNS))
    for column in columns
)}) WHERE snapshot_date IS NOT NULL
WINDOW w AS (PARTITION BY table_name, column_name ORDER BY snapshot_date)"""

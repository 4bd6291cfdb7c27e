-- Reference answer of late_row_impact over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
), lagged AS (
  SELECT *, CAST(floor(epoch(landed_at) / 86400) AS INTEGER) - (CAST(ts AS DATE) - DATE '1970-01-01') AS lag_days
  FROM timed WHERE ts IS NOT NULL
)
SELECT region, CAST(date_trunc('week', ts) AS DATE) AS week_start,
       count(*) FILTER (WHERE lag_days <= 1) AS on_time, count(*) FILTER (WHERE lag_days > 1) AS late
FROM lagged GROUP BY ALL

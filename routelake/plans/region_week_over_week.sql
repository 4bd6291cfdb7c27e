-- Reference answer of region_week_over_week over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
), weekly AS (
  SELECT region, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS trips
  FROM timed WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT a.region, a.week_start, a.trips, coalesce(b.trips, 0) AS prev_trips,
       a.trips - coalesce(b.trips, 0) AS change
FROM weekly a LEFT JOIN weekly b
  ON a.region IS NOT DISTINCT FROM b.region AND b.week_start = a.week_start - 7

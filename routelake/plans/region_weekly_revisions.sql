-- Reference answer of region_weekly_revisions over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
), dated AS (
  SELECT region, CAST(date_trunc('week', ts) AS DATE) AS week_start,
         DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER) AS load_date, count(*) AS added
  FROM timed WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT region, week_start, load_date, added,
       CAST(sum(added) OVER (PARTITION BY region, week_start ORDER BY load_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_known
FROM dated

-- Reference answer of dominant_source over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
), top AS (
  SELECT region FROM trips GROUP BY region ORDER BY count(*) DESC, region ASC NULLS LAST LIMIT 2
), pairs AS (
  SELECT region, datasource, count(*) AS n, date_trunc('minute', max(ts)) AS latest_datetime
  FROM timed WHERE region IN (SELECT region FROM top) GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (ORDER BY n DESC, latest_datetime DESC NULLS FIRST) AS r FROM pairs
)
SELECT region, datasource, latest_datetime FROM ranked WHERE r = 1

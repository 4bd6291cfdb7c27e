-- Reference answer of active_weeks over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
)
SELECT count(*) AS weeks FROM (SELECT DISTINCT year(ts) AS y, weekofyear(ts) AS w FROM timed)

-- Reference answer of run_daily_load over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
), groups AS (
  SELECT source_file, region, origin_coord, destination_coord, strftime(ts, '%H:%M') AS time_of_day,
         count(datasource) AS trips, min(landed_at) AS created_at
  FROM timed GROUP BY ALL
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END AS origin, CASE WHEN regexp_full_match(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END AS destination FROM groups
)
SELECT sha256('{"source_file":' || to_json(source_file) || ',"region":' || to_json(region)
         || ',"origin_coord":' || to_json(origin_coord) || ',"destination_coord":' || to_json(destination_coord)
         || ',"time_of_day":' || to_json(time_of_day) || '}') AS id, region, origin, destination, time_of_day, trips, created_at,
       DATE '1970-01-01' + CAST(floor(epoch(created_at) / 86400) AS INTEGER) AS load_date, source_file AS batch_id
FROM parsed
WHERE region IS NOT NULL AND time_of_day IS NOT NULL AND coalesce(origin.lon BETWEEN -180 AND 180 AND origin.lat BETWEEN -90 AND 90, false) AND coalesce(destination.lon BETWEEN -180 AND 180 AND destination.lat BETWEEN -90 AND 90, false)

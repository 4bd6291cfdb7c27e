-- Reference answer of landing_file_report over the input tables, for DuckDB.
WITH deliveries AS (
  SELECT source_file, landed_at FROM trip_landing GROUP BY ALL
), files AS (
  SELECT source_file, count(*) AS deliveries, min(landed_at) AS first_landed_at,
         max(landed_at) AS last_landed_at
  FROM deliveries GROUP BY 1
), firstrows AS (
  SELECT t.* FROM trip_landing t JOIN files f
    ON t.source_file = f.source_file AND t.landed_at = f.first_landed_at
), distinct_lines AS (
  SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM firstrows) GROUP BY 1
), checked AS (
  SELECT source_file, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN regexp_full_match(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END IS NULL OR CASE WHEN regexp_full_match(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END IS NULL AS bad_point
  FROM firstrows
), stats AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE ts IS NULL) AS bad_time_lines,
         count(*) FILTER (WHERE bad_point) AS bad_point_lines, min(ts) AS first_trip, max(ts) AS last_trip
  FROM checked GROUP BY 1
)
SELECT f.source_file, f.deliveries, f.first_landed_at, f.last_landed_at, s.lines,
       s.lines - d.n AS repeated_lines, s.bad_time_lines, s.bad_point_lines, s.first_trip, s.last_trip
FROM files f JOIN stats s USING (source_file) JOIN distinct_lines d USING (source_file)

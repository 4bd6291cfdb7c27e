-- Reference answer of source_overlap over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
), pts AS (
  SELECT *, CASE WHEN regexp_full_match(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END AS o, CASE WHEN regexp_full_match(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END AS d FROM timed
), typed AS (
  SELECT row_number() OVER () AS trip, lower(regexp_replace(datasource, '^\s+|\s+$', '', 'g')) AS datasource, CAST(epoch(ts) AS BIGINT) AS clock,
         radians(o.lon) AS ox, radians(o.lat) AS oy, radians(d.lon) AS dx, radians(d.lat) AS dy
  FROM pts WHERE datasource IS NOT NULL AND ts IS NOT NULL AND o.lon BETWEEN -180 AND 180 AND o.lat BETWEEN -90 AND 90 AND d.lon BETWEEN -180 AND 180 AND d.lat BETWEEN -90 AND 90
), slots AS (
  SELECT *, unnest([clock // 120 - 1, clock // 120, clock // 120 + 1]) AS slot FROM typed
), matches AS (
  SELECT DISTINCT a.trip, a.datasource, b.datasource AS other
  FROM slots a JOIN typed b ON a.slot = b.clock // 120 AND a.datasource <> b.datasource AND abs(a.clock - b.clock) <= 120
  WHERE 2 * 6371.0088 * asin(sqrt(least(1, sin((b.oy - a.oy) / 2) ** 2 + cos(a.oy) * cos(b.oy) * sin((b.ox - a.ox) / 2) ** 2))) <= 0.1
    AND 2 * 6371.0088 * asin(sqrt(least(1, sin((b.dy - a.dy) / 2) ** 2 + cos(a.dy) * cos(b.dy) * sin((b.dx - a.dx) / 2) ** 2))) <= 0.1
), totals AS (
  SELECT datasource, count(*) AS trips FROM typed GROUP BY 1
)
SELECT datasource, other, trips, count(*) AS matched FROM matches JOIN totals USING (datasource) GROUP BY ALL

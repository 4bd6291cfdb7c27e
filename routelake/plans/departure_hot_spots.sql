-- Reference answer of departure_hot_spots over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
), pts AS (
  SELECT *, CASE WHEN regexp_full_match(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END AS o, CASE WHEN regexp_full_match(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END AS d FROM timed
), cells AS (
  SELECT CAST(floor(o.lon * 64) AS BIGINT) AS x, CAST(floor(o.lat * 64) AS BIGINT) AS y, count(*) AS trips
  FROM pts WHERE o.lon BETWEEN -180 AND 180 AND o.lat BETWEEN -90 AND 90 GROUP BY ALL
), every AS (
  SELECT count(*) AS n, avg(trips) AS m, stddev_pop(trips) AS s FROM cells
), around AS (
  SELECT a.x, a.y, a.trips, count(*) AS k, sum(b.trips) AS t
  FROM cells a JOIN cells b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 GROUP BY ALL
)
SELECT x, y, trips, (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) AS score
FROM around, every WHERE n > 1 AND s > 0 AND n > k AND (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) >= 2.576

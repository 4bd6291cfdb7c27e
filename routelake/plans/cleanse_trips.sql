-- Reference answer of cleanse_trips over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
), pts AS (
  SELECT *, CASE WHEN regexp_full_match(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END AS o, CASE WHEN regexp_full_match(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END AS d FROM timed
), valid AS (
  SELECT regexp_replace(region, '^\s+|\s+$', '', 'g') AS region, regexp_replace(datasource, '^\s+|\s+$', '', 'g') AS datasource, o, d, ts
  FROM pts WHERE region IS NOT NULL AND ts IS NOT NULL AND o.lon BETWEEN -180 AND 180 AND o.lat BETWEEN -90 AND 90 AND d.lon BETWEEN -180 AND 180 AND d.lat BETWEEN -90 AND 90
), regions AS (
  SELECT lower(region) AS label, first(region ORDER BY n DESC, region) AS usual FROM (SELECT region, count(*) AS n FROM valid GROUP BY 1) GROUP BY 1
), sources AS (
  SELECT lower(datasource) AS label, first(datasource ORDER BY n DESC, datasource) AS usual
  FROM (SELECT datasource, count(*) AS n FROM valid WHERE datasource IS NOT NULL GROUP BY 1) GROUP BY 1
)
SELECT r.usual AS region, s.usual AS datasource, o AS origin, d AS destination, ts AS datetime, count(*) AS lines
FROM valid v JOIN regions r ON r.label = lower(v.region) LEFT JOIN sources s ON s.label = lower(v.datasource)
GROUP BY ALL

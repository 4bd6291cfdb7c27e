-- Reference answer of staging_batch_report over the input tables, for DuckDB.
WITH checked AS (
  SELECT batch_id, region IS NULL AS bad_region,
         NOT coalesce(CASE WHEN regexp_full_match(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END.lon BETWEEN -180 AND 180 AND CASE WHEN regexp_full_match(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END.lat BETWEEN -90 AND 90, false) AS bad_origin,
         NOT coalesce(CASE WHEN regexp_full_match(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END.lon BETWEEN -180 AND 180 AND CASE WHEN regexp_full_match(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END.lat BETWEEN -90 AND 90, false) AS bad_destination,
         NOT coalesce(regexp_full_match(trim(time_of_day), '\d{1,2}:\d{2}')
             AND TRY_CAST(split_part(trim(time_of_day), ':', 1) AS INTEGER) <= 23
             AND TRY_CAST(split_part(trim(time_of_day), ':', 2) AS INTEGER) <= 59, false) AS bad_time,
         trips IS NULL AS bad_trips
  FROM route_staging
)
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE NOT (bad_region OR bad_origin OR bad_destination OR bad_time OR bad_trips)) AS valid,
       count(*) FILTER (WHERE bad_region) AS bad_region, count(*) FILTER (WHERE bad_origin) AS bad_origin,
       count(*) FILTER (WHERE bad_destination) AS bad_destination, count(*) FILTER (WHERE bad_time) AS bad_time,
       count(*) FILTER (WHERE bad_trips) AS bad_trips
FROM checked GROUP BY batch_id

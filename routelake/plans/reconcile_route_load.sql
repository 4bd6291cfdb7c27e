-- Reference answer of reconcile_route_load over the input tables, for DuckDB.
WITH texts AS (
  SELECT batch_id, region, trips, trim(time_of_day) AS clock,
         regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', ['lon', 'lat']) AS o,
         regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', ['lon', 'lat']) AS d
  FROM route_staging
), typed AS (
  SELECT batch_id, region, trips, {'lon': TRY_CAST(o.lon AS DOUBLE), 'lat': TRY_CAST(o.lat AS DOUBLE)} AS origin,
         {'lon': TRY_CAST(d.lon AS DOUBLE), 'lat': TRY_CAST(d.lat AS DOUBLE)} AS destination,
         CASE WHEN regexp_full_match(clock, '\d{1,2}:\d{2}') THEN lpad(clock, 5, '0') END AS time_of_day
  FROM texts
), staged AS (
  SELECT batch_id, region, origin, destination, time_of_day, sum(trips) AS trips FROM typed
  WHERE region IS NOT NULL AND trips IS NOT NULL AND time_of_day < '24' AND substr(time_of_day, 4) < '60'
    AND origin.lon BETWEEN -180 AND 180 AND origin.lat BETWEEN -90 AND 90
    AND destination.lon BETWEEN -180 AND 180 AND destination.lat BETWEEN -90 AND 90
  GROUP BY ALL
), loaded AS (
  SELECT batch_id, region, origin, destination, time_of_day, sum(trips) AS trips FROM route_store GROUP BY ALL
), routes AS (
  SELECT batch_id, s.trips AS staged, l.trips AS loaded
  FROM staged s FULL JOIN loaded l USING (batch_id, region, origin, destination, time_of_day)
  UNION ALL SELECT DISTINCT batch_id, NULL, NULL FROM route_staging
)
SELECT batch_id, count(*) FILTER (WHERE staged = loaded) AS matched, count(*) FILTER (WHERE staged <> loaded) AS changed,
       count(*) FILTER (WHERE staged IS NOT NULL AND loaded IS NULL) AS missing,
       count(*) FILTER (WHERE staged IS NULL AND loaded IS NOT NULL) AS surplus,
       coalesce(sum(staged), 0)::BIGINT AS staged_trips, coalesce(sum(loaded), 0)::BIGINT AS loaded_trips
FROM routes GROUP BY batch_id

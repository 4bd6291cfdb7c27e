-- Reference answer of preview_corrections over the input tables, for DuckDB.
WITH versions AS (
  SELECT DISTINCT * FROM route_changes
), accepted AS (
  SELECT * FROM versions WHERE id IN (SELECT id FROM versions GROUP BY id HAVING count(*) = 1)
), merged AS (
  SELECT * FROM route_store WHERE id NOT IN (SELECT id FROM accepted) UNION ALL SELECT * FROM accepted
), before AS (
  SELECT region, CAST(date_trunc('week', load_date) AS DATE) AS load_week, count(*) AS routes, sum(coalesce(trips, 0)) AS trips
  FROM route_store GROUP BY ALL
), after AS (
  SELECT region, CAST(date_trunc('week', load_date) AS DATE) AS load_week, count(*) AS routes, sum(coalesce(trips, 0)) AS trips
  FROM merged GROUP BY ALL
)
SELECT coalesce(b.region, a.region) AS region, coalesce(b.load_week, a.load_week) AS load_week,
       coalesce(b.routes, 0) AS routes_before, coalesce(a.routes, 0) AS routes_after,
       CAST(coalesce(b.trips, 0) AS BIGINT) AS trips_before, CAST(coalesce(a.trips, 0) AS BIGINT) AS trips_after
FROM before b FULL JOIN after a ON b.region IS NOT DISTINCT FROM a.region AND b.load_week = a.load_week
WHERE coalesce(b.routes, 0) <> coalesce(a.routes, 0) OR coalesce(b.trips, 0) <> coalesce(a.trips, 0)

-- Reference answer of change_conflicts over the input tables, for DuckDB.
WITH versions AS (
  SELECT id, region, origin, destination, time_of_day, trips, created_at, load_date, batch_id,
         count(*) AS copies
  FROM route_changes GROUP BY ALL
)
SELECT id, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS rows,
       id IN (SELECT id FROM route_store) AS in_store
FROM versions GROUP BY id HAVING count(*) > 1

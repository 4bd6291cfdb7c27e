-- Reference answer of route_history over the input tables, for DuckDB.
WITH every AS (
  SELECT * FROM route_store UNION SELECT * FROM route_changes
), rivals AS (
  SELECT *, count(*) OVER (PARTITION BY id, created_at) AS versions FROM every
)
SELECT id, row_number() OVER life AS version, region, origin, destination, time_of_day, trips, batch_id,
       created_at AS valid_from, lead(created_at) OVER life AS valid_to
FROM rivals WHERE versions = 1
WINDOW life AS (PARTITION BY id ORDER BY created_at)

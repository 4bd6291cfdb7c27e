-- Reference answer of upsert_routes over the input tables, for DuckDB.
WITH versions AS (
  SELECT DISTINCT * FROM route_changes
), single AS (
  SELECT id FROM versions GROUP BY id HAVING count(*) = 1
), accepted AS (
  SELECT * FROM versions WHERE id IN (SELECT id FROM single)
)
SELECT * FROM route_store WHERE id NOT IN (SELECT id FROM accepted)
UNION ALL
SELECT * FROM accepted

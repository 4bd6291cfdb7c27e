-- Reference answer of rows_since over the input tables, for DuckDB.
SELECT * FROM route_changes
WHERE (SELECT max(created_at) FROM route_store) IS NULL
   OR created_at > (SELECT max(created_at) FROM route_store)

-- Reference answer of write_clustered_routes over the input tables, for DuckDB.
SELECT * FROM route_store

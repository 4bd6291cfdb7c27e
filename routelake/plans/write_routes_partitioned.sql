-- Reference answer of write_routes_partitioned over the input tables, for DuckDB.
SELECT * FROM route_store

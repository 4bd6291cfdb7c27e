-- Reference answer of gold_batch_summary over the input tables, for DuckDB.
SELECT load_date, batch_id, count(*) AS routes, CAST(sum(trips) AS BIGINT) AS trips,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM route_store GROUP BY ALL

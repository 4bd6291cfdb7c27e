-- Reference answer of gold_key_collisions over the input tables, for DuckDB.
SELECT batch_id, region, origin, destination, time_of_day, count(*) AS copies,
       CAST(sum(trips) AS BIGINT) AS trips
FROM route_store GROUP BY ALL HAVING count(*) >= 2

-- Reference answer of regroup_routes over the input tables, for DuckDB.
SELECT origin, destination, time_of_day, count(*) AS num_trips,
       CAST(sum(trips) AS BIGINT) AS total_trips
FROM route_store GROUP BY ALL

-- Reference answer of route_time_profile over the input tables, for DuckDB.
WITH per_minute AS (
  SELECT region, origin, destination, time_of_day, sum(trips) AS t FROM route_store GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region, origin, destination ORDER BY t DESC, time_of_day) AS rn,
         sum(t) OVER (PARTITION BY region, origin, destination) AS total,
         count(*) OVER (PARTITION BY region, origin, destination) AS minutes
  FROM per_minute
)
SELECT region, origin, destination, time_of_day AS busiest_minute, CAST(t AS BIGINT) AS busiest_trips,
       CAST(total AS BIGINT) AS total_trips, minutes
FROM ranked WHERE rn = 1

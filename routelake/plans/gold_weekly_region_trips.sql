-- Reference answer of gold_weekly_region_trips over the input tables, for DuckDB.
SELECT region, CAST(date_trunc('week', load_date) AS DATE) AS load_week, count(*) AS routes,
       CAST(sum(trips) AS BIGINT) AS trips
FROM route_store GROUP BY ALL

-- Reference answer of region_source_switches over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
), counts AS (
  SELECT region, CAST(date_trunc('week', ts) AS DATE) AS week_start, datasource, count(*) AS leader_trips
  FROM timed WHERE ts IS NOT NULL AND datasource IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region, week_start ORDER BY leader_trips DESC, datasource) AS rn
  FROM counts
), leaders AS (
  SELECT region, week_start, datasource AS leader, leader_trips FROM ranked WHERE rn = 1
)
SELECT a.region, a.week_start, a.leader, a.leader_trips, b.leader AS prev_leader,
       coalesce(a.leader <> b.leader, false) AS switched
FROM leaders a LEFT JOIN leaders b
  ON a.region IS NOT DISTINCT FROM b.region AND b.week_start = a.week_start - 7

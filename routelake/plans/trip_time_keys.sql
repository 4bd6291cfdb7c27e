-- Reference answer of trip_time_keys over the input tables, for DuckDB.
WITH texts AS (
  SELECT DISTINCT datetime FROM trip_landing WHERE datetime IS NOT NULL
), timed AS (
  SELECT datetime, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM texts
)
SELECT datetime, date_trunc('minute', ts) AS minute, strftime(ts, '%H:%M') AS time_of_day,
       CAST(year(ts) AS INTEGER) AS year, CAST(weekofyear(ts) AS INTEGER) AS iso_week,
       CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(date_trunc('week', ts) AS DATE) AS week_start
FROM timed

-- Reference answer of normalize_time_of_day over the input tables, for DuckDB.
WITH raw AS (
  SELECT DISTINCT time_of_day AS raw FROM route_staging WHERE time_of_day IS NOT NULL
), parts AS (
  SELECT raw, trim(raw) AS t FROM raw
)
SELECT raw,
  CASE WHEN regexp_full_match(t, '\d{1,2}:\d{2}')
        AND TRY_CAST(split_part(t, ':', 1) AS INTEGER) <= 23
        AND TRY_CAST(split_part(t, ':', 2) AS INTEGER) <= 59
       THEN lpad(split_part(t, ':', 1), 2, '0') || ':' || split_part(t, ':', 2) END AS time_of_day
FROM parts

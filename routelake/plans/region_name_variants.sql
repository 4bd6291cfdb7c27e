-- Reference answer of region_name_variants over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
), spellings AS (
  SELECT region AS spelling, count(*) AS rows FROM trips WHERE region IS NOT NULL GROUP BY 1
), normalized AS (
  SELECT *, lower(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS normalized FROM spellings
)
SELECT normalized, spelling, rows FROM normalized
WHERE normalized IN (SELECT normalized FROM normalized GROUP BY 1 HAVING count(*) >= 2)

-- Reference answer of area_flows over the input tables, for DuckDB.
WITH firsts AS (
  SELECT source_file, min(landed_at) AS landed_at FROM trip_landing GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_landing t JOIN firsts f USING (source_file, landed_at)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(substr(datetime, 18, 2) AS INTEGER) < 60 THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts FROM trips
), pts AS (
  SELECT *, CASE WHEN regexp_full_match(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(origin_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END AS o, CASE WHEN regexp_full_match(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$') THEN {'lon': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 1) AS DOUBLE), 'lat': CAST(regexp_extract(destination_coord, '(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$', 2) AS DOUBLE)} END AS d FROM timed
), shapes AS (
  SELECT area_id, kind, xmin, ymin, xmax, ymax,
    CASE WHEN regexp_full_match(polygon_wkt, '(?i)^\s*POLYGON\s*\(\s*\(([^()]*)\)\s*\)\s*$') THEN
      list_transform(string_split(regexp_extract(polygon_wkt, '(?i)^\s*POLYGON\s*\(\s*\(([^()]*)\)\s*\)\s*$', 1), ','),
        lambda p: CASE WHEN regexp_full_match(p, '^\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*$') THEN
          {'x': CAST(regexp_extract(p, '^\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*$', 1) AS DOUBLE), 'y': CAST(regexp_extract(p, '^\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*$', 2) AS DOUBLE)} END)
    END AS verts
  FROM areas
), valid_areas AS (
  SELECT area_id, kind, xmin, ymin, xmax, ymax,
    CASE WHEN kind = 'polygon' THEN verts END AS ring,
    CASE WHEN kind = 'polygon' THEN list_transform(range(1, len(verts)),
      lambda i: {'ax': verts[i].x, 'ay': verts[i].y, 'bx': verts[i + 1].x, 'by': verts[i + 1].y}) END AS edges
  FROM shapes
  WHERE (kind = 'box' AND xmin IS NOT NULL AND ymin IS NOT NULL AND xmax IS NOT NULL AND ymax IS NOT NULL
         AND NOT isnan(xmin) AND NOT isnan(ymin) AND NOT isnan(xmax) AND NOT isnan(ymax)
         AND xmin <= xmax AND ymin <= ymax)
     OR (kind = 'polygon' AND verts IS NOT NULL AND len(verts) >= 4
         AND len(list_filter(verts, lambda v: v IS NULL)) = 0 AND verts[1] = verts[len(verts)])
)
SELECT a.area_id AS origin_area, b.area_id AS destination_area, count(*) AS trips,
       count(t.datasource) AS sourced_trips
FROM pts t JOIN valid_areas a ON (t.o IS NOT NULL AND CASE WHEN a.kind = 'box' THEN t.o.lon BETWEEN a.xmin AND a.xmax AND t.o.lat BETWEEN a.ymin AND a.ymax ELSE len(list_filter(a.edges, lambda e: ((e.bx - e.ax) * (t.o.lat - e.ay) - (e.by - e.ay) * (t.o.lon - e.ax)) = 0 AND t.o.lon BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) AND t.o.lat BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))) = 0 AND len(list_filter(a.edges, lambda e: ((e.ay > t.o.lat) <> (e.by > t.o.lat)) AND ((((e.bx - e.ax) * (t.o.lat - e.ay) - (e.by - e.ay) * (t.o.lon - e.ax)) > 0) = (e.by > e.ay)))) % 2 = 1 END) JOIN valid_areas b ON (t.d IS NOT NULL AND CASE WHEN b.kind = 'box' THEN t.d.lon BETWEEN b.xmin AND b.xmax AND t.d.lat BETWEEN b.ymin AND b.ymax ELSE len(list_filter(b.edges, lambda e: ((e.bx - e.ax) * (t.d.lat - e.ay) - (e.by - e.ay) * (t.d.lon - e.ax)) = 0 AND t.d.lon BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) AND t.d.lat BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))) = 0 AND len(list_filter(b.edges, lambda e: ((e.ay > t.d.lat) <> (e.by > t.d.lat)) AND ((((e.bx - e.ax) * (t.d.lat - e.ay) - (e.by - e.ay) * (t.d.lon - e.ax)) > 0) = (e.by > e.ay)))) % 2 = 1 END)
GROUP BY ALL

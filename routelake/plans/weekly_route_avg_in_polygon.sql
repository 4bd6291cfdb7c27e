-- Reference answer of weekly_route_avg_in_polygon over the input tables, for DuckDB.
WITH routes AS (SELECT *, origin AS o FROM route_store), shapes AS (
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
SELECT a.area_id,
       CAST(weekofyear(DATE '1970-01-01' + CAST(floor(epoch(r.created_at) / 86400) AS INTEGER)) AS INTEGER) AS week,
       avg(r.trips) AS avg_trips
FROM valid_areas a JOIN routes r ON a.kind = 'polygon' AND (r.o IS NOT NULL AND CASE WHEN a.kind = 'box' THEN r.o.lon BETWEEN a.xmin AND a.xmax AND r.o.lat BETWEEN a.ymin AND a.ymax ELSE len(list_filter(a.edges, lambda e: ((e.bx - e.ax) * (r.o.lat - e.ay) - (e.by - e.ay) * (r.o.lon - e.ax)) = 0 AND r.o.lon BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) AND r.o.lat BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))) = 0 AND len(list_filter(a.edges, lambda e: ((e.ay > r.o.lat) <> (e.by > r.o.lat)) AND ((((e.bx - e.ax) * (r.o.lat - e.ay) - (e.by - e.ay) * (r.o.lon - e.ax)) > 0) = (e.by > e.ay)))) % 2 = 1 END)
GROUP BY ALL

"""Points and areas in plain Column arithmetic.

Points are ``struct<lon:double, lat:double>`` in degrees, longitude first.
Tests are planar and exact on doubles: a box keeps its boundary, a polygon
keeps only points strictly inside its ring (even-odd rule), so a point on an
edge or vertex is outside.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from routelake.functions._util import as_col

EARTH_RADIUS_KM = 6371.0088

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"

# WKT point, case-insensitive, spaces allowed around every token.
POINT_PATTERN = rf"(?i)^\s*POINT\s*\(\s*({NUMBER})\s+({NUMBER})\s*\)\s*$"

# WKT polygon with exactly one ring (no holes): POLYGON ((x y, x y, ...)).
POLYGON_PATTERN = r"(?i)^\s*POLYGON\s*\(\s*\(([^()]*)\)\s*\)\s*$"
VERTEX_PATTERN = rf"^\s*({NUMBER})\s+({NUMBER})\s*$"


def parse_point(text: Column | str) -> Column:
    """WKT ``POINT (lon lat)`` text as a point; NULL as a whole on any other text.

    ``POINT EMPTY``, comma separators, one or three numbers and empty text all
    give NULL. Values are not range-checked (see :func:`valid_point`).
    """
    c = as_col(text)
    # A number group is never empty, so an empty first group means no match.
    lon = F.regexp_extract(c, POINT_PATTERN, 1)
    lat = F.regexp_extract(c, POINT_PATTERN, 2)
    return F.when(lon != "", F.struct(lon.try_cast("double").alias("lon"), lat.try_cast("double").alias("lat")))


def valid_point(point: Column | str) -> Column:
    """True for a parsed point with longitude in [-180, 180] and latitude in [-90, 90]."""
    p = as_col(point)
    return (p.isNotNull()
            & p["lon"].between(-180.0, 180.0)
            & p["lat"].between(-90.0, 90.0))


def in_box(point: Column | str, xmin, ymin, xmax, ymax) -> Column:
    """Point within the box, boundary included."""
    p = as_col(point)
    return p["lon"].between(xmin, xmax) & p["lat"].between(ymin, ymax)


def great_circle_km(a: Column | str, b: Column | str) -> Column:
    """Distance of two points in kilometres on a sphere with the Earth's mean radius; the same both ways."""
    a, b = as_col(a), as_col(b)

    def half_sine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(b[axis] - a[axis]) / 2), 2)

    chord = half_sine("lat") + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * half_sine("lon")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def parse_ring(wkt: Column | str) -> Column:
    """Vertices of a one-ring WKT polygon as ``array<struct<x,y>>``.

    NULL unless the text holds exactly one ring of four or more parsable
    vertices whose first and last vertex are equal (a closed ring).
    """
    c = as_col(wkt)
    parts = F.split(F.regexp_extract(c, POLYGON_PATTERN, 1), ",")
    vertices = F.transform(parts, lambda p: F.when(p.rlike(VERTEX_PATTERN), F.struct(
        F.regexp_extract(p, VERTEX_PATTERN, 1).try_cast("double").alias("x"),
        F.regexp_extract(p, VERTEX_PATTERN, 2).try_cast("double").alias("y"))))
    closed = vertices[0] == F.element_at(vertices, -1)
    ok = (c.rlike(POLYGON_PATTERN)
          & (F.size(vertices) >= 4)
          & F.forall(vertices, lambda v: v.isNotNull())
          & closed)
    return F.when(ok, vertices)


def _edges(ring: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.size(ring) - 1),
        lambda i: F.struct(F.element_at(ring, i).alias("a"), F.element_at(ring, i + 1).alias("b")))


def point_in_ring(point: Column | str, ring: Column | str) -> Column:
    """Point strictly inside a closed ring by the even-odd rule.

    For an edge a->b, ``c = (bx-ax)(y-ay) - (by-ay)(x-ax)``. The point lies on
    the edge when ``c = 0`` inside the edge's box; a rightward ray crosses the
    edge when the edge straddles y and ``c > 0`` exactly when ``by > ay``.
    """
    p, r = as_col(point), as_col(ring)
    x, y = p["lon"], p["lat"]

    def cross(e):
        return ((e.b.x - e.a.x) * (y - e.a.y)) - ((e.b.y - e.a.y) * (x - e.a.x))

    def on_edge(e):
        return ((cross(e) == 0)
                & x.between(F.least(e.a.x, e.b.x), F.greatest(e.a.x, e.b.x))
                & y.between(F.least(e.a.y, e.b.y), F.greatest(e.a.y, e.b.y)))

    def crosses(e):
        return ((e.a.y > y) != (e.b.y > y)) & ((cross(e) > 0) == (e.b.y > e.a.y))

    edges = _edges(r)
    return (~F.exists(edges, on_edge)) & (F.size(F.filter(edges, crosses)) % 2 == 1)


def grid_index(value: Column | str, cell: float) -> Column:
    """Grid cell index ``floor(value / cell)`` as bigint (so -0.125 / 0.25 gives -1)."""
    return F.floor(as_col(value) / F.lit(cell)).cast("bigint")

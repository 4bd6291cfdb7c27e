"""Matching points to named areas through a grid-cell equi-join.

Each valid area is expanded into the grid cells its bounding box covers, of a
size that suits its extent; each point gets the one cell of each size it falls in. Joining on the cell key replaces a
point x area product with a hash join, and the exact box or ring test then
runs only on candidate pairs. Cell edges are multiples of a power of two, so
``floor(coord / cell)`` is exact and a point on a box edge lands in a cell the
box covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from routelake.functions.spatial import in_box, parse_ring, point_in_ring
from routelake.operators.relational import checked_broadcast

DEFAULT_CELL = 0.25
# An area covers at most about so many cells along either axis; wider ones use cells twice, four times, ... the size.
CELLS_ACROSS = 32
# Cell index of points without a usable position; far outside any cell of a valid area.
NO_CELL = -(2 ** 62)
MAX_BROADCAST_CELLS = 5_000_000   # rows of (area id, cell x, cell y): about 120 MB at the bound
MAX_BROADCAST_AREAS = 100_000     # shapes, one row per area with its ring


def _set(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def area_shapes(areas: DataFrame) -> DataFrame:
    """Valid areas with a bounding box and, for polygons, their ring.

    Boxes need all four bounds with ``xmin <= xmax`` and ``ymin <= ymax``;
    polygons need one closed ring of four or more points. Others are dropped.
    Columns: area_id, kind, xmin, ymin, xmax, ymax, ring.
    """
    ring = parse_ring("polygon_wkt")
    shaped = areas.select(
        "area_id", "kind",
        F.col("xmin").cast("double").alias("bx0"), F.col("ymin").cast("double").alias("by0"),
        F.col("xmax").cast("double").alias("bx1"), F.col("ymax").cast("double").alias("by1"),
        ring.alias("ring"))
    is_box = ((F.col("kind") == "box") & _set(F.col("bx0")) & _set(F.col("by0"))
              & _set(F.col("bx1")) & _set(F.col("by1"))
              & (F.col("bx0") <= F.col("bx1")) & (F.col("by0") <= F.col("by1")))
    is_polygon = (F.col("kind") == "polygon") & F.col("ring").isNotNull()
    xs = F.transform("ring", lambda v: v["x"])
    ys = F.transform("ring", lambda v: v["y"])
    return (shaped.where(is_box | is_polygon)
            .select("area_id", "kind",
                    F.when(is_box, F.col("bx0")).otherwise(F.array_min(xs)).alias("xmin"),
                    F.when(is_box, F.col("by0")).otherwise(F.array_min(ys)).alias("ymin"),
                    F.when(is_box, F.col("bx1")).otherwise(F.array_max(xs)).alias("xmax"),
                    F.when(is_box, F.col("by1")).otherwise(F.array_max(ys)).alias("ymax"),
                    F.when(is_polygon, F.col("ring")).alias("ring")))


def cell_index(value: Column, cell: float, level: Column) -> Column:
    """Index of the cell of size ``cell * 2 ** level`` that holds a coordinate."""
    return F.floor(value / (F.lit(cell) * F.pow(F.lit(2.0), level))).cast("bigint")


def area_cells(shapes: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """One row per (area, covered grid cell), with the level of the cell's size; a bounded number for each area."""
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    level = F.greatest(F.lit(0.0), F.ceil(F.log2(F.greatest(extent, F.lit(cell)) / (cell * CELLS_ACROSS))).cast("double"))

    def covered(axis: str) -> Column:
        return F.explode(F.sequence(*[cell_index(F.col(f"{axis}{end}"), cell, F.col("_level")) for end in ("min", "max")]))

    return shapes.withColumn("_level", level).withColumn("_cx", covered("x")).withColumn("_cy", covered("y"))


def area_contains(point: Column, prefix: str = "") -> Column:
    """Exact containment test against joined area columns (named ``<prefix>kind`` and so on)."""
    c = lambda name: F.col(f"{prefix}{name}")
    return F.when(c("kind") == "box",
                  in_box(point, c("xmin"), c("ymin"), c("xmax"), c("ymax"))
                  ).otherwise(point_in_ring(point, c("ring")))


def match_areas(points: DataFrame, point_col: str, shapes: DataFrame, cell: float = DEFAULT_CELL,
                max_broadcast_cells: int = MAX_BROADCAST_CELLS,
                max_broadcast_areas: int = MAX_BROADCAST_AREAS) -> DataFrame:
    """Rows of ``points`` paired with each area their point lies in, plus ``area_id``.

    A point in several areas appears once per area; a point in none, or with
    a NULL point, does not appear; coordinates may lie past 180 degrees. Two broadcasts, each after
    a size check: the cell keys (area id and two cell indexes, a few dozen
    bytes a row) find candidate areas, and the shapes (one row per area, with
    its ring) give the exact test. A hot cell therefore adds no shuffle skew,
    and no polygon is copied once per cell. Joined columns carry a private
    prefix, so the same areas can be matched twice (origin and destination)
    in one plan.
    """
    p = F.col(point_col)
    prefix = "_m_"
    cells = checked_broadcast(
        area_cells(shapes, cell).select(F.col("area_id").alias("_c_area"), F.col("_level").alias("_c_level"),
                                        F.col("_cx").alias("_c_x"), F.col("_cy").alias("_c_y")),
        max_broadcast_cells)
    shaped = checked_broadcast(shapes.select(*[F.col(c).alias(f"{prefix}{c}") for c in shapes.columns]),
                               max_broadcast_areas)
    # Cell keys are never NULL (a point without a usable position gets a cell no
    # area covers), so the planner infers no not-null filter on them. Such a
    # filter would be pushed below the projection that parses the point and
    # re-run the parse for every reference.
    levels = sorted(row[0] for row in cells.select("_c_level").distinct().collect()) or [0.0]
    level = F.explode(F.array(*map(F.lit, levels))) if len(levels) > 1 else F.lit(levels[0])
    keyed = (points.withColumn("_plevel", level)
             .withColumn("_px", F.coalesce(cell_index(p["lon"], cell, F.col("_plevel")), F.lit(NO_CELL)))
             .withColumn("_py", F.coalesce(cell_index(p["lat"], cell, F.col("_plevel")), F.lit(NO_CELL))))
    candidates = keyed.join(cells, (F.col("_px") == F.col("_c_x")) & (F.col("_py") == F.col("_c_y"))
                            & (F.col("_plevel") == F.col("_c_level")))
    joined = candidates.join(shaped, F.col("_c_area") == F.col(f"{prefix}area_id"))
    return (joined.where(area_contains(p, prefix))
            .select(*[F.col(c) for c in points.columns], F.col(f"{prefix}area_id").alias("area_id")))


AREAS_SCHEMA = ("area_id bigint, name string, kind string, xmin double, ymin double, "
                "xmax double, ymax double, polygon_wkt string")


def areas_frame(spark, boxes: dict | None = None, polygons: dict | None = None) -> DataFrame:
    """An areas table from literal definitions, for questions about one box or polygon.

    ``boxes`` maps an id to ``(xmin, ymin, xmax, ymax)``; ``polygons`` maps an id
    to one-ring WKT. The result feeds every area question like a stored
    ``areas`` table.
    """
    rows = [(int(i), f"box_{i}", "box", *map(float, b), None) for i, b in (boxes or {}).items()]
    rows += [(int(i), f"polygon_{i}", "polygon", None, None, None, None, wkt) for i, wkt in (polygons or {}).items()]
    return spark.createDataFrame(rows, AREAS_SCHEMA)


def within_box(df: DataFrame, point_col: str, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Rows whose point lies in a literal box, boundary included."""
    return df.where(F.coalesce(in_box(F.col(point_col), F.lit(xmin), F.lit(ymin), F.lit(xmax), F.lit(ymax)),
                               F.lit(False)))


def within_polygon(df: DataFrame, point_col: str, wkt: str) -> DataFrame:
    """Rows whose point lies strictly inside a literal one-ring polygon; an invalid ring keeps nothing.

    The ring is parsed once, ahead of the plan, and the point is a generated column
    while it is tested: both would else be parsed again for every edge of every row.
    """
    found = df.sparkSession.range(1).select(parse_ring(F.lit(wkt)).alias("ring")).first()["ring"]
    if found is None:
        return df.where(F.lit(False))
    ring = F.array(*[F.struct(F.lit(vertex["x"]).alias("x"), F.lit(vertex["y"]).alias("y")) for vertex in found])
    held = df.select("*", F.explode(F.array(F.col(point_col))).alias("_point"))
    return held.where(F.col("_point").isNotNull() & point_in_ring("_point", ring)).drop("_point")

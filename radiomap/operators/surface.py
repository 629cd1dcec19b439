"""Interpolated coverage surface over a regular mesh.

The surface is the piecewise-linear interpolant of the cell means over a
Delaunay triangulation of the cell centres, evaluated at the nodes of a
regular mesh.  Cell centres lie on a lattice, which makes most of the work
a pair of equi-joins:

1. A node inside a grid rectangle whose corners are cells takes its value
   from that rectangle: with all four corners, from the SW-NE split; with
   three, from the triangle they form.  The circle through a rectangle's
   corners holds no other lattice point, so these triangles are Delaunay.
2. Nodes outside the convex hull of the cells are NULL.  The hull depends
   only on the first and last cell of each grid row.
3. The remaining nodes lie in gaps of the grid.  For each of them, the tasks
   search the cells at the edges of gaps for the Delaunay triangle around it.

The driver holds the mesh nodes that lie in gaps and the corners of the hull, never the cells.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiomap.operators.delaunay import Triangle, first_triangle, plane, tightened, weights
from radiomap.operators.grid import LAT_RATIO, STEP
from radiomap.session import cut_lineage

# Distance in degrees within which a node on the hull counts as inside it.
HULL_TOLERANCE = 1e-9


def regular_mesh(extent: DataFrame, nx: int = 20, ny: int = 20) -> DataFrame:
    """Nodes ``(j, i, y, x)`` evenly spaced over the extent, both ends included.

    The nodes are generated from the single extent row; the last node on
    each axis is exactly the maximum.
    """
    def axis(lo: str, hi: str, k: Column, count: int) -> Column:
        step = (F.col(hi) - F.col(lo)) / F.lit(count - 1)
        return F.when(k == count - 1, F.col(hi)).otherwise(F.col(lo) + k * step)

    nodes = extent.where(F.col("n_cells") > 0).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(ny - 1))).alias("j")
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(nx - 1))).alias("i"))
    return nodes.select(
        F.col("j").cast("int").alias("j"),
        F.col("i").cast("int").alias("i"),
        axis("lat_min", "lat_max", F.col("j"), ny).cast("double").alias("y"),
        axis("lon_min", "lon_max", F.col("i"), nx).cast("double").alias("x"),
    )


def convex_hull(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Counter-clockwise hull vertices (monotone chain); collinear points dropped."""
    pts = sorted(set(points))
    if len(pts) < 3:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return lower[:-1] + upper[:-1]


def hull_of_cells(points: DataFrame, ratio: int) -> list[tuple[float, float]]:
    """The hull of the cells in lattice coordinates, which are exact, from each grid row's first and last cell."""
    rows = points.groupBy("iy").agg(F.min("ix").alias("first"), F.max("ix").alias("last"))
    ends = rows.select(F.explode(F.array(*[(F.col(c) * ratio).cast("double") for c in ("first", "last")])).alias("x"), F.col("iy").cast("double").alias("y"))

    def outermost(batches):
        for batch in batches:
            yield pd.DataFrame(convex_hull(list(zip(batch["x"], batch["y"]))), columns=["x", "y"], dtype=float)

    # Each task keeps the corners of its own part.
    return convex_hull([(r["x"], r["y"]) for r in ends.mapInPandas(outermost, "x double, y double").collect()])


def inside_hull(hull: list[tuple[float, float]], x: Column, y: Column) -> Column:
    """True where ``(x, y)`` lies inside the hull or within the tolerance of it."""
    if len(hull) < 3:
        return F.lit(False)
    cond = F.lit(True)
    for k in range(len(hull)):
        (ax, ay), (bx, by) = hull[k], hull[(k + 1) % len(hull)]
        length = math.hypot(bx - ax, by - ay)
        cross = (F.lit(bx - ax) * (y - F.lit(ay)) - F.lit(by - ay) * (x - F.lit(ax))) / F.lit(length)
        cond = cond & (cross >= -HULL_TOLERANCE)
    return cond


def _rectangle_value() -> Column:
    """Value of a node from its grid rectangle's corners, or NULL when they do not decide it."""
    u, v = F.col("u"), F.col("v")
    sw, se, nw, ne = (F.col(c) for c in ("sw", "se", "nw", "ne"))
    eps = 1e-9
    full = sw.isNotNull() & se.isNotNull() & nw.isNotNull() & ne.isNotNull()
    lower_right = sw + u * (se - sw) + v * (ne - se)
    upper_left = sw + v * (nw - sw) + u * (ne - nw)
    return (
        F.when(full & (u >= v), lower_right)
        .when(full, upper_left)
        .when(ne.isNull() & sw.isNotNull() & se.isNotNull() & nw.isNotNull() & (u + v <= 1 + eps),
              sw + u * (se - sw) + v * (nw - sw))
        .when(sw.isNull() & se.isNotNull() & ne.isNotNull() & nw.isNotNull() & (u + v >= 1 - eps),
              ne + (F.lit(1) - u) * (nw - ne) + (F.lit(1) - v) * (se - ne))
        .when(se.isNull() & sw.isNotNull() & nw.isNotNull() & ne.isNotNull() & (v >= u - eps), upper_left)
        .when(nw.isNull() & sw.isNotNull() & se.isNotNull() & ne.isNotNull() & (u >= v - eps), lower_right)
        .when((u <= eps) & (v <= eps) & sw.isNotNull(), sw)
        .when((v <= eps) & sw.isNotNull() & se.isNotNull(), sw + u * (se - sw))
        .when((u <= eps) & sw.isNotNull() & nw.isNotNull(), sw + v * (nw - sw))
    )


def interpolate(cells: DataFrame, mesh: DataFrame, value: str = "rssi", step: float = STEP,
                lat_ratio: float = LAT_RATIO) -> DataFrame:
    """``(j, i, y, x, z)``: the linear interpolant of the cell means at each mesh node."""
    spark = cells.sparkSession
    unit = step * lat_ratio
    # Lattice coordinates: X = 2 ix and Y = iy in units of the latitude step.
    ratio = round(1 / lat_ratio)
    points = cut_lineage(cells.where(F.col(value).isNotNull()).select(
        "iy", "ix", F.col("lon_mod").alias("x"), F.col("lat_mod").alias("y"), F.col(value).alias("z")
    ))
    hull = hull_of_cells(points, ratio)
    if len(hull) < 3:
        return cut_lineage(mesh.select("j", "i", "y", "x", F.lit(None).cast("double").alias("z")))

    eps = 1e-9
    gx, gy = F.col("x") / F.lit(step), F.col("y") / F.lit(unit)
    located = mesh.withColumns(
        {"ix0": F.floor(gx + eps).cast("long"), "iy0": F.floor(gy + eps).cast("long")}
    ).withColumns(
        {"u": F.greatest(gx - F.col("ix0"), F.lit(0.0)), "v": F.greatest(gy - F.col("iy0"), F.lit(0.0)),
         "in_hull": inside_hull([(x * unit, y * unit) for x, y in hull], F.col("x"), F.col("y"))}
    )
    corners = located.select(
        "j", "i",
        F.explode(F.array(
            F.struct(F.lit("sw").alias("c"), F.col("iy0").alias("iy"), F.col("ix0").alias("ix")),
            F.struct(F.lit("se").alias("c"), F.col("iy0").alias("iy"), (F.col("ix0") + 1).alias("ix")),
            F.struct(F.lit("nw").alias("c"), (F.col("iy0") + 1).alias("iy"), F.col("ix0").alias("ix")),
            F.struct(F.lit("ne").alias("c"), (F.col("iy0") + 1).alias("iy"), (F.col("ix0") + 1).alias("ix")),
        )).alias("k"),
    ).select("j", "i", "k.c", "k.iy", "k.ix")
    found = corners.join(points.select("iy", "ix", "z"), ["iy", "ix"]).groupBy("j", "i").agg(
        *[F.max(F.when(F.col("c") == c, F.col("z"))).alias(c) for c in ("sw", "se", "nw", "ne")]
    )
    valued = located.join(found, ["j", "i"], "left").withColumn("z", F.when(F.col("in_hull"), _rectangle_value()))
    # The mesh is small and read several times below; materialise it once.
    valued = cut_lineage(valued)
    done = valued.where(~F.col("in_hull") | F.col("z").isNotNull()).select("j", "i", "y", "x", "z")
    pending = valued.where(F.col("in_hull") & F.col("z").isNull()).select("j", "i", "y", "x").collect()
    if not pending:
        return cut_lineage(done)
    nodes = [(r["x"] / unit, r["y"] / unit) for r in pending]
    triangles = gap_triangles(edge_cells(points), nodes, hull, ratio)
    shares = [
        (r["j"], r["i"], r["y"], r["x"], round(t[2 * k + 1]), round(t[2 * k] / ratio), float(share))
        for r, node, t in zip(pending, nodes, triangles) for k, share in enumerate(weights(node, t))
    ]
    shares = spark.createDataFrame(shares, "j int, i int, y double, x double, iy long, ix long, share double")
    parts = F.array_sort(F.collect_list(F.col("share") * F.col("z")))
    filled = shares.join(points.select("iy", "ix", "z"), ["iy", "ix"]).groupBy("j", "i", "y", "x").agg(
        F.aggregate(parts, F.lit(0.0), lambda total, part: total + part).alias("z")
    )
    return cut_lineage(done.unionByName(filled))


def edge_cells(points: DataFrame) -> DataFrame:
    """The cells that lack one of their eight neighbours. Only these can be corners of a triangle in a gap."""
    around = F.sequence(F.lit(-1), F.lit(1))
    reached = points.select("iy", "ix", F.explode(around).alias("up")).select("iy", "ix", "up", F.explode(around).alias("right"))
    reached = reached.select((F.col("iy") + F.col("up")).alias("iy"), (F.col("ix") + F.col("right")).alias("ix"), ((F.col("up") == 0) & (F.col("right") == 0)).alias("own"))
    near = reached.groupBy("iy", "ix").agg(F.count("*").alias("cells"), F.max("own").alias("own"))
    return cut_lineage(near.where("own and cells < 9").select("iy", "ix"))


def gap_triangles(cells: DataFrame, nodes: list[tuple[float, float]], hull: list[tuple[float, float]], ratio: int) -> list[Triangle]:
    """The Delaunay triangle of the cells around each node, in lattice coordinates.

    Every task improves the triangles with its own cells; the best of each node goes into the next round, until no task finds
    a better one. No task needs more than one batch of cells at a time.
    """
    triangles = [first_triangle(node, hull) for node in nodes]
    while True:
        def improve(batches):
            better = {}
            for batch in batches:
                x, y = batch["ix"].to_numpy(float) * ratio, batch["iy"].to_numpy(float)
                for k, node in enumerate(nodes):
                    old = better.get(k, triangles[k])
                    new = tightened(node, old, x, y)
                    if new != old:
                        better[k] = new
            if better:
                heights = [plane(nodes[k], t)[0] for k, t in better.items()]
                yield pd.DataFrame({"node": list(better), "height": heights, "triangle": [list(t) for t in better.values()]})

        found = cells.mapInPandas(improve, "node int, height double, triangle array<double>")
        found = found.groupBy("node").agg(F.min_by("triangle", F.struct("height", "triangle")).alias("triangle")).collect()
        if not found:
            return triangles
        for r in found:
            triangles[r["node"]] = tuple(r["triangle"])

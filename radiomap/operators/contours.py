"""Filled contours of a raster: band edges, band membership, areas and polygons.

A raster is a long table ``(j, i, y, x, z)`` of nodes on a rectangular mesh.
Band edges are round numbers: the band width is the smallest ``m * 10^k``
(``m`` in 1, 1.5, 2, 2.5, 3, 4, 5, 6, 8) that cuts the value range into at
most ``levels + 1`` bands.  A band holds the values in ``(lower, upper]``;
band 0 also holds its lower edge.

Each quad of four valued nodes is split on its SW-NE diagonal into two
linear triangles.  A triangle meets only the bands between its smallest and
largest value, so the (triangle, band) pairs are generated arithmetically
with ``sequence`` and ``explode``: no join against the band table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Multipliers of a power of ten allowed as band widths.
NICE_STEPS = (1.0, 1.5, 2.0, 2.5, 3.0, 4.0, 5.0, 6.0, 8.0)
FUZZ = 1e-9


@dataclass(frozen=True)
class Bands:
    """Band edges ``(first + b) * width`` for ``b = 0 .. count``."""

    first: int
    width: float
    count: int
    constant: float | None = None

    def lower(self, b: int) -> float:
        return self.constant if self.constant is not None else (self.first + b) * self.width

    def upper(self, b: int) -> float:
        return self.constant if self.constant is not None else (self.first + b + 1) * self.width


def nice_width(lo: float, hi: float, levels: int) -> float:
    """The smallest allowed width that is at least ``(hi - lo) / (levels + 1)``."""
    raw = (hi - lo) / (levels + 1)
    k = math.floor(math.log10(raw))
    candidates = [m * 10.0 ** e for e in (k - 1, k, k + 1) for m in NICE_STEPS]
    return min(c for c in candidates if c >= raw * (1 - FUZZ))


def band_scheme(raster: DataFrame, levels: int = 30, value: str = "z") -> Bands | None:
    """Band edges for the raster's value range; None when it has no values.

    Only the smallest and largest value reach the driver.
    """
    row = raster.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return None
    if lo == hi:
        return Bands(0, 0.0, 1, constant=float(lo))
    width = nice_width(lo, hi, levels)
    first = math.floor(lo / width + FUZZ)
    last = math.ceil(hi / width - FUZZ)
    return Bands(first, width, max(last - first, 1))


def band_table(spark, bands: Bands | None) -> DataFrame:
    """``(band, lower, upper)``: one row per band."""
    if bands is None:
        return spark.createDataFrame([], "band int, lower double, upper double")
    rows = [(b, float(bands.lower(b)), float(bands.upper(b))) for b in range(bands.count)]
    return spark.createDataFrame(rows, "band int, lower double, upper double")


def band_of(z: Column, bands: Bands) -> Column:
    """The band holding ``z``: ``(lower, upper]``, band 0 closed below."""
    if bands.constant is not None:
        return F.lit(0)
    b = F.ceil((z / F.lit(bands.width)) - F.lit(bands.first) - F.lit(FUZZ)) - 1
    return F.least(F.greatest(b, F.lit(0)), F.lit(bands.count - 1)).cast("int")


def band_lower(b: Column, bands: Bands) -> Column:
    if bands.constant is not None:
        return F.lit(bands.constant)
    return ((F.lit(bands.first) + b) * F.lit(bands.width)).cast("double")


def band_upper(b: Column, bands: Bands) -> Column:
    if bands.constant is not None:
        return F.lit(bands.constant)
    return ((F.lit(bands.first) + b + 1) * F.lit(bands.width)).cast("double")


def assign_bands(raster: DataFrame, bands: Bands) -> DataFrame:
    """Each valued node with its band and the band's edges."""
    valued = raster.where(F.col("z").isNotNull()).withColumn("band", band_of(F.col("z"), bands))
    return valued.select(
        "j", "i", "z", "band", band_lower(F.col("band"), bands).alias("lower"),
        band_upper(F.col("band"), bands).alias("upper"),
    )


def quads(raster: DataFrame) -> DataFrame:
    """Quads of four valued nodes: ``(j, i)`` of the SW corner and the corner values and positions."""
    corner = {"sw": (0, 0), "se": (0, 1), "nw": (1, 0), "ne": (1, 1)}
    valued = raster.where(F.col("z").isNotNull())
    spread = valued.select(
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("c"), (F.col("j") - dj).alias("qj"), (F.col("i") - di).alias("qi"))
            for name, (dj, di) in corner.items()
        ])).alias("k"), "x", "y", "z",
    ).select("k.c", "k.qj", "k.qi", "x", "y", "z")
    aggs = []
    for name in corner:
        sel = F.col("c") == name
        aggs += [F.max(F.when(sel, F.col(f))).alias(f"{name}_{f}") for f in ("x", "y", "z")]
    grouped = spread.groupBy("qj", "qi").agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return grouped.where(F.col("_n") == 4).drop("_n").withColumnsRenamed({"qj": "j", "qi": "i"})


def triangles(quad_table: DataFrame) -> DataFrame:
    """The two triangles of each quad, split on the SW-NE diagonal: corners a, b, c."""
    def corner(name: str, alias: str) -> list[Column]:
        return [F.col(f"{name}_{f}").alias(f"{alias}{f}") for f in ("x", "y", "z")]

    lower = quad_table.select("j", "i", F.lit(0).alias("t"), *corner("sw", "a"), *corner("se", "b"), *corner("ne", "c"))
    upper = quad_table.select("j", "i", F.lit(1).alias("t"), *corner("sw", "a"), *corner("ne", "b"), *corner("nw", "c"))
    return lower.unionByName(upper)


def _zmin(*cs: str) -> Column:
    return F.least(*[F.col(c) for c in cs])


def _zmax(*cs: str) -> Column:
    return F.greatest(*[F.col(c) for c in cs])


def present_bands(raster: DataFrame, bands: Bands) -> DataFrame:
    """Bands met by some filled quad, numbered ``id`` from 0 in level order.

    A quad meets a band when its smallest corner is below the band's upper
    edge and its largest above the lower edge, or when its four equal
    corners hold a value of the band.
    """
    q = quads(raster)
    lo = _zmin("sw_z", "se_z", "nw_z", "ne_z")
    hi = _zmax("sw_z", "se_z", "nw_z", "ne_z")
    if bands.constant is not None:
        first, last = F.lit(0), F.lit(0)
    else:
        w, f0 = F.lit(bands.width), F.lit(bands.first)
        first = F.floor(lo / w - f0 + F.lit(FUZZ))
        last = F.ceil(hi / w - f0 - F.lit(FUZZ)) - 1
        flat = band_of(lo, bands)
        first = F.when(lo == hi, flat).otherwise(F.greatest(first, F.lit(0)))
        last = F.when(lo == hi, flat).otherwise(F.least(last, F.lit(bands.count - 1)))
    hit = q.select(F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("band")).distinct()
    numbered = hit.select(
        (F.row_number().over(Window.orderBy("band")) - 1)
        .cast("int").alias("id"),
        "band",
    )
    return numbered.select(
        "id", "band", band_lower(F.col("band"), bands).alias("lower"), band_upper(F.col("band"), bands).alias("upper")
    )


def band_values(present: DataFrame) -> DataFrame:
    """``(id, rssi, lower, upper, title)``: each present band's lower edge and its title."""
    title = F.format_string("%.2f-%.2f", F.col("lower"), F.col("upper"))
    return present.select("id", F.col("lower").alias("rssi"), "lower", "upper", title.alias("title"))


def _below(t: Column) -> Column:
    """Area of the triangle where z <= t (non-flat triangles), from sorted corner values."""
    z0, z1, z2, area = F.col("_z0"), F.col("_z1"), F.col("_z2"), F.col("_area")
    rising = area * (t - z0) * (t - z0) / ((z2 - z0) * (z1 - z0))
    falling = area * (F.lit(1.0) - (z2 - t) * (z2 - t) / ((z2 - z0) * (z2 - z1)))
    return (
        F.when(t <= z0, F.lit(0.0))
        .when(t >= z2, area)
        .when(t <= z1, rising)
        .otherwise(falling)
    )


def area_by_band(raster: DataFrame, bands: Bands) -> DataFrame:
    """``(band, lower, upper, area)``: area of the filled surface in each band."""
    spark = raster.sparkSession
    tri = triangles(quads(raster))
    tri = tri.withColumns(
        {
            "_area": F.abs((F.col("bx") - F.col("ax")) * (F.col("cy") - F.col("ay"))
                           - (F.col("cx") - F.col("ax")) * (F.col("by") - F.col("ay"))) / 2,
            "_z0": _zmin("az", "bz", "cz"),
            "_z2": _zmax("az", "bz", "cz"),
        }
    ).withColumn("_z1", F.col("az") + F.col("bz") + F.col("cz") - F.col("_z0") - F.col("_z2"))
    if bands.constant is not None:
        per = tri.select(F.lit(0).alias("band"), F.col("_area").alias("area"))
    else:
        first = band_of(F.col("_z0"), bands)
        last = band_of(F.col("_z2"), bands)
        pairs = tri.withColumns({"_first": first, "_last": last}).withColumn("band", F.explode(F.sequence("_first", "_last")))
        # The outer bands of a triangle take all that is left, so its parts always add up to its area.
        upto = F.when(F.col("band") == F.col("_last"), F.col("_area")).otherwise(_below(band_upper(F.col("band"), bands)))
        before = F.when(F.col("band") == F.col("_first"), F.lit(0.0)).otherwise(_below(band_lower(F.col("band"), bands)))
        part = upto - before
        per = pairs.select("band", part.alias("area"))
    sums = per.groupBy("band").agg(F.sum("area").alias("area"))
    table = band_table(spark, bands)
    return table.join(sums, "band", "left").select(
        "band", "lower", "upper", F.coalesce(F.col("area"), F.lit(0.0)).alias("area")
    )


def _clip(df: DataFrame, level: str, keep_above: bool) -> DataFrame:
    """Clip the polygon ``poly``, whose z is linear, to z >= ``level`` (or z <= ``level``).

    The one-row generator keeps Spark from clipping again wherever the result is used.
    """
    border = F.col(level)
    # Each corner with the next one; the last is followed by the first.
    following = F.concat(F.slice("poly", F.lit(2), F.size("poly")), F.slice("poly", 1, 1))
    inside = lambda p: p["z"] >= border if keep_above else p["z"] <= border

    def crossing(p: Column, q: Column) -> Column:
        # Computed from the endpoint with the smaller (y, x), so neighbouring triangles produce identical vertices.
        ordered = F.struct(p["y"], p["x"]) <= F.struct(q["y"], q["x"])
        at = lambda axis, first: F.when(ordered == F.lit(first), p[axis]).otherwise(q[axis])
        t = (border - at("z", True)) / (at("z", False) - at("z", True))
        move = lambda axis: at(axis, True) + t * (at(axis, False) - at(axis, True))
        return F.struct(move("x").alias("x"), move("y").alias("y"), border.alias("z"))

    def kept(edge: Column) -> Column:
        p, q = edge["p"], edge["q"]
        return F.array(F.when(inside(p), p), F.when(inside(p) != inside(q), crossing(p, q)))

    corners = F.array_compact(F.flatten(F.transform(F.arrays_zip(F.col("poly").alias("p"), following.alias("q")), kept)))
    return df.select(*[c for c in df.columns if c != "poly"], F.explode(F.array(corners)).alias("poly"))


def band_pieces(raster: DataFrame, bands: Bands) -> DataFrame:
    """Convex pieces of each triangle within each band: ``(band, ring)``.

    A piece has at most five vertices, with exact coordinates; pieces that collapse are dropped.
    """
    tri = triangles(quads(raster)).withColumns(
        {"_lo": _zmin("az", "bz", "cz"), "_hi": _zmax("az", "bz", "cz")}
    )
    tri = tri.withColumns({"_first": band_of(F.col("_lo"), bands), "_last": band_of(F.col("_hi"), bands)})
    tri = tri.withColumn("band", F.explode(F.sequence("_first", "_last")))
    # The outer bands of a triangle take all that is left, so its pieces always fill it.
    lower = F.when(F.col("band") > F.col("_first"), band_lower(F.col("band"), bands)).otherwise(F.lit(float("-inf")))
    upper = F.when(F.col("band") < F.col("_last"), band_upper(F.col("band"), bands)).otherwise(F.lit(float("inf")))
    poly = F.array(*[F.struct(*[F.col(corner + axis).cast("double").alias(axis) for axis in "xyz"]) for corner in "abc"])
    tri = tri.select("band", lower.alias("lower"), upper.alias("upper"), poly.alias("poly"))
    pieces = _clip(_clip(tri, "lower", True), "upper", False)
    points = F.transform("poly", lambda p: F.array(p["x"], p["y"]))
    before = F.concat(F.slice(points, -1, 1), F.slice(points, F.lit(1), F.size("poly") - 1))
    # Of equal neighbours, the last and the first included, one stays.
    distinct = F.filter(F.arrays_zip(points.alias("p"), before.alias("q")), lambda e: e["p"] != e["q"])
    pieces = pieces.where(F.size("poly") > 2).select("band", F.explode(F.array(F.transform(distinct, lambda e: e["p"]))).alias("ring"))
    return pieces.where(F.size("ring") > 2).select(F.col("band").cast("int"), F.concat("ring", F.slice("ring", 1, 1)).alias("ring"))


def jet_color(level: Column) -> Column:
    """A ``#rrggbb`` colour on the jet colour scale for ``level`` in [0, 1]."""
    def channel(shift: float) -> Column:
        v = F.least(F.greatest(F.lit(1.5) - F.abs(F.lit(4.0) * level - F.lit(shift)), F.lit(0.0)), F.lit(1.0))
        return F.lpad(F.hex(F.round(v * 255).cast("int")), 2, "0")

    return F.lower(F.concat(F.lit("#"), channel(3.0), channel(2.0), channel(1.0)))


def band_features(pieces: DataFrame, present: DataFrame, bands: Bands) -> DataFrame:
    """One MultiPolygon per present band: ``(id, title, fill, lower, upper, coordinates)``."""
    polys = dissolve(pieces)
    span = max(bands.count - 1, 1)
    info = band_values(present).join(present.select("id", "band"), "id")
    return info.join(polys, "band").select(
        "id", "title", jet_color(F.col("band") / F.lit(float(span))).alias("fill"), "lower", "upper", "coordinates"
    )


def band_feature_json(features: DataFrame) -> Column:
    return F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.col("id").alias("id"),
            F.struct(F.col("title").alias("title"), F.col("fill").alias("fill"),
                     F.col("lower").alias("lower"), F.col("upper").alias("upper")).alias("properties"),
            F.struct(F.lit("MultiPolygon").alias("type"), F.col("coordinates").alias("coordinates")).alias("geometry"),
        )
    )


def _ring_area(ring: list[list[float]]) -> float:
    return 0.5 * sum(ring[k][0] * ring[k + 1][1] - ring[k + 1][0] * ring[k][1] for k in range(len(ring) - 1))


def _contains(ring: list[list[float]], pt: list[float]) -> bool:
    x, y = pt
    inside = False
    for k in range(len(ring) - 1):
        (x1, y1), (x2, y2) = ring[k], ring[k + 1]
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def _chain(edges: list[tuple[tuple[float, float], tuple[float, float]]]) -> list[list[list[float]]]:
    """Chain directed boundary edges into closed rings."""
    outgoing: dict[tuple[float, float], list[tuple[float, float]]] = {}
    for a, b in edges:
        outgoing.setdefault(a, []).append(b)
    rings = []
    for start in sorted(outgoing):
        while outgoing.get(start):
            ring = [start]
            cur = outgoing[start].pop()
            while cur != start and outgoing.get(cur):
                ring.append(cur)
                cur = outgoing[cur].pop()
            if cur == start and len(ring) >= 3:
                rings.append([list(p) for p in ring] + [list(start)])
    return rings


def _rounded(ring: list[list[float]], digits: int) -> list[list[float]]:
    pts = []
    for x, y in ring[:-1]:
        pt = [round(x, digits), round(y, digits)]
        if not pts or pts[-1] != pt:
            pts.append(pt)
    if len(pts) > 1 and pts[0] == pts[-1]:
        pts.pop()
    return pts + [pts[0]] if len(pts) >= 3 else []


def dissolve(pieces: DataFrame, digits: int = 3) -> DataFrame:
    """Merge each band's pieces into polygons with holes: ``(band, coordinates)``.

    Edges shared by two pieces of a band cancel (they run in opposite
    directions); this is a group-by on the undirected edge.  The remaining
    boundary edges of each band, whose number is bounded by the mesh, are
    chained into rings in one task per band; clockwise rings become holes of
    the smallest shell that contains them.  Pieces meet exactly because
    neighbours compute shared vertices alike; coordinates are rounded to
    ``digits`` decimals only once the rings are built.
    """
    seg = pieces.select(
        "band",
        F.explode(F.arrays_zip(
            F.slice("ring", 1, F.size("ring") - 1).alias("a"), F.slice("ring", 2, F.size("ring") - 1).alias("b")
        )).alias("e"),
    ).select("band", F.col("e.a").alias("a"), F.col("e.b").alias("b"))
    counted = seg.groupBy("band", F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).agg(
        F.count(F.lit(1)).alias("n"), F.first("a").alias("a"), F.first("b").alias("b")
    )
    boundary = counted.where(F.col("n") == 1).select("band", "a", "b")

    def assemble(pdf: pd.DataFrame) -> pd.DataFrame:
        band = int(pdf["band"].iloc[0])
        edges = [((float(a[0]), float(a[1])), (float(b[0]), float(b[1]))) for a, b in zip(pdf["a"], pdf["b"])]
        rings = [r for r in _chain(edges) if abs(_ring_area(r)) > 0]
        shells = sorted((r for r in rings if _ring_area(r) > 0), key=_ring_area)
        polygons = [[s] for s in shells]
        for hole in (r for r in rings if _ring_area(r) < 0):
            # Rings can touch at corners, but never share an edge: the middle of an edge lies clearly inside or outside.
            middle = [(hole[0][axis] + hole[1][axis]) / 2 for axis in (0, 1)]
            polygons[min(k for k, s in enumerate(shells) if _contains(s, middle))].append(hole)
        rounded = [[_rounded(r, digits) for r in polygon] for polygon in polygons]
        # A ring that collapses in rounding has no area left; with a shell go the holes inside it.
        polygons = [[r for r in polygon if r and _ring_area(r)] for polygon in rounded if polygon[0] and _ring_area(polygon[0])]
        return pd.DataFrame({"band": [band], "coordinates": [polygons]})

    schema = "band int, coordinates array<array<array<array<double>>>>"
    return boundary.groupBy("band").applyInPandas(assemble, schema)

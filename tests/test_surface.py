"""Surface and contour laws on small hand-built grids."""

import json
import random

import pytest
from pyspark.sql import functions as F

from radiomap.operators import contours as ct
from radiomap.operators.delaunay import weights
from radiomap.operators.grid import grid_extent
from radiomap.operators.surface import convex_hull, gap_triangles, interpolate, regular_mesh
from radiomap.plans import surface


def cells_of(spark, pts):
    rows = [(iy, ix, round(iy * 0.0075, 4), round(ix * 0.015, 4), float(z)) for iy, ix, z in pts]
    return spark.createDataFrame(rows, "iy long, ix long, lat_mod double, lon_mod double, rssi double")


def plane(iy, ix):
    return -120 + 2 * (ix - 400) + 3 * (iy - 6200)


FULL = [(6200 + a, 400 + b, plane(6200 + a, 400 + b)) for a in range(5) for b in range(5)]


def surf(spark, pts, n=9):
    cells = cells_of(spark, pts)
    return {(r["j"], r["i"]): r for r in interpolate(cells, regular_mesh(grid_extent(cells), n, n)).collect()}


@pytest.mark.parametrize("pts", [FULL, [p for p in FULL if not (1 <= p[0] - 6200 <= 3 and 1 <= p[1] - 400 <= 3)]])
def test_plane_is_reproduced(spark, pts):
    for r in surf(spark, pts).values():
        assert r["z"] is not None
        assert abs(r["z"] - (-120 + 2 * (r["x"] / 0.015 - 400) + 3 * (r["y"] / 0.0075 - 6200))) < 1e-6


def test_convex_hull(spark):
    got = surf(spark, [(6200, 400, plane(6200, 400)), (6200, 404, plane(6200, 404)), (6204, 400, plane(6204, 400))])
    assert abs(got[(2, 2)]["z"] + 115) < 1e-6
    assert abs(got[(4, 4)]["z"] + 110) < 1e-6
    assert got[(6, 6)]["z"] is None


def test_diagonal_split(spark):
    got = surf(spark, [(6200, 400, -100), (6201, 401, -100), (6200, 401, -80), (6201, 400, -80)], 3)
    assert abs(got[(1, 1)]["z"] + 100) < 1e-6


@pytest.mark.parametrize("pts", [[(6200, 400, -100), (6201, 401, -90)],
                                 [(6200, 400, -100), (6201, 400, -90), (6202, 400, -80)]])
def test_degenerate_input_gives_nulls(spark, pts):
    assert all(r["z"] is None for r in surf(spark, pts, 3).values())


def test_mesh_ends_exactly_on_extent(spark, sf001):
    mesh = surface.regular_mesh(spark, sf001)
    ext = surface.grid.grid_extent(surface.coverage_cells(spark, sf001)).first()
    assert mesh.count() == 400
    assert mesh.agg(F.max("x")).first()[0] == ext["lon_max"] and mesh.agg(F.min("y")).first()[0] == ext["lat_min"]


def raster(spark, values):
    """A unit-spaced raster from rows of z values, ``values[j][i]``."""
    rows = [(j, i, float(j), float(i), None if z is None else float(z))
            for j, row in enumerate(values) for i, z in enumerate(row)]
    return spark.createDataFrame(rows, "j int, i int, y double, x double, z double")


def test_levels_rule(spark):
    r = raster(spark, [[-120, -60]])
    bands = ct.band_scheme(r, 30)
    assert bands.width == 2 and bands.count == 30
    got = {row["z"]: row["band"] for row in ct.assign_bands(raster(spark, [[-120, -100, -60]]), bands).collect()}
    assert got == {-120.0: 0, -100.0: 9, -60.0: 29}


def test_band_areas_cover_the_surface(spark):
    r = raster(spark, [[-100, -90], [-100, -90]])
    table = ct.area_by_band(r, ct.band_scheme(r, 30)).collect()
    assert abs(sum(row["area"] for row in table) - 1.0) < 1e-9


def test_band_area_split_is_exact(spark):
    # z = -100 + 10 x on the unit square; bands (-100, -96] and (-96, -90] by a width of 2 from -100.
    r = raster(spark, [[-100, -90], [-100, -90]])
    bands = ct.Bands(first=-50, width=2.0, count=5)
    areas = {row["band"]: row["area"] for row in ct.area_by_band(r, bands).collect()}
    assert abs(areas[0] + areas[1] - 0.4) < 1e-9
    assert abs(sum(areas.values()) - 1.0) < 1e-9


def test_hole_areas(spark):
    r = raster(spark, [[-100, -100, -100], [-100, -80, -100], [-100, -100, -100]])
    bands = ct.Bands(first=-10, width=10.0, count=2)
    areas = {row["band"]: row["area"] for row in ct.area_by_band(r, bands).collect()}
    assert abs(areas[1] - 0.75) < 1e-9 and abs(areas[0] - 3.25) < 1e-9


def test_titles_and_values(spark):
    present = spark.createDataFrame([(0, 0, -120.0, -118.0), (1, 1, -2.0, 0.0)], "id int, band int, lower double, upper double")
    got = {r["id"]: (r["rssi"], r["title"]) for r in ct.band_values(present).collect()}
    assert got == {0: (-120.0, "-120.00--118.00"), 1: (-2.0, "-2.00-0.00")}


def test_band_collection_parses(spark, sf001):
    doc = json.loads(surface.band_feature_collection(spark, sf001).first()["geojson"])
    assert doc["type"] == "FeatureCollection"
    for f in doc["features"]:
        assert f["geometry"]["type"] == "MultiPolygon"
        for poly in f["geometry"]["coordinates"]:
            for ring in poly:
                assert ring[0] == ring[-1] and len(ring) >= 4


def test_areas_sum_to_filled_quads(spark, sf001):
    s = surface.interpolate_surface(spark, sf001)
    bands = ct.band_scheme(s, 30)
    total = sum(r["area"] for r in ct.area_by_band(s, bands).collect())
    quads = ct.quads(s).collect()
    filled = sum(abs((q["se_x"] - q["sw_x"]) * (q["nw_y"] - q["sw_y"])) for q in quads)
    assert abs(total - filled) < 1e-12 + 1e-9 * filled


def test_dissolved_hole(spark):
    r = raster(spark, [[-100, -100, -100], [-100, -80, -100], [-100, -100, -100]])
    bands = ct.Bands(first=-10, width=10.0, count=2)
    present = ct.present_bands(r, bands)
    feats = {f["lower"]: f["coordinates"] for f in ct.band_features(ct.band_pieces(r, bands), present, bands).collect()}
    low = feats[-100.0]
    assert len(low) == 1 and len(low[0]) == 2
    shell, hole = low[0]
    assert abs(ct._ring_area(shell) - 4.0) < 1e-9 and abs(ct._ring_area(hole) + 0.75) < 1e-9
    high = feats[-90.0]
    assert len(high) == 1 and len(high[0]) == 1 and abs(ct._ring_area(high[0][0]) - 0.75) < 1e-9


def circle_is_empty(corners, points):
    """Whether no point lies inside the circle through three corners, in exact integers."""
    (ax, ay), (bx, by), (cx, cy) = corners
    turn = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)

    def inside(px, py):
        rows = [(x - px, y - py, (x - px) ** 2 + (y - py) ** 2) for x, y in corners]
        (a, b, c), (d, e, f), (g, h, i) = rows
        return (a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)) * (1 if turn > 0 else -1) > 0

    return turn != 0 and not any(inside(x, y) for x, y in points)


@pytest.mark.parametrize("partitions", [1, 7])
def test_gap_triangles_are_delaunay(spark, partitions):
    draw = random.Random(5)
    cells = sorted({(draw.randrange(60), draw.randrange(30)) for _ in range(150)} | {(0, 0), (0, 29), (59, 0), (59, 29)})
    df = spark.createDataFrame(cells, "iy long, ix long").repartition(partitions)
    nodes = [(draw.uniform(0, 58), draw.uniform(0, 59)) for _ in range(60)]
    points = [(2 * ix, iy) for iy, ix in cells]
    for node, triangle in zip(nodes, gap_triangles(df, nodes, convex_hull([(float(x), float(y)) for x, y in points]), 2)):
        corners = [(round(triangle[k]), round(triangle[k + 1])) for k in (0, 2, 4)]
        assert set(corners) <= set(points) and circle_is_empty(corners, points)
        assert weights(node, triangle).min() > -1e-9


def test_large_grid_with_gaps(spark):
    side = spark.range(320).select(F.col("id").alias("a"))
    cells = side.crossJoin(side.select(F.col("a").alias("b"))).where("not (a between 100 and 220 and b between 90 and 200) and (a * 7 + b * 13) % 11 > 0")
    cells = cells.select((F.col("a") + 6200).alias("iy"), (F.col("b") + 400).alias("ix"))
    cells = cells.select("iy", "ix", (F.col("iy") * 0.0075).alias("lat_mod"), (F.col("ix") * 0.015).alias("lon_mod"), (2.0 * F.col("ix") + 3.0 * F.col("iy")).alias("rssi"))
    got = interpolate(cells, regular_mesh(grid_extent(cells), 20, 20)).collect()
    assert len(got) == 400 and sum(r["z"] is not None for r in got) > 390
    assert all(r["z"] is None or abs(r["z"] - 2 * r["x"] / 0.015 - 3 * r["y"] / 0.0075) < 1e-5 for r in got)

"""Fields that lie flat on a band's edge keep their whole area."""

import pytest

from radiomap.operators import contours


def test_flat_quad_on_an_edge(spark):
    rows = [(j, i, float(i), float(j), -90.3 if i < 2 else -89.9) for j in range(2) for i in range(4)]
    raster = spark.createDataFrame(rows, "j int, i int, x double, y double, z double")
    bands = contours.Bands(-904, 0.1, 6)
    assert sum(r.area for r in contours.area_by_band(raster, bands).collect()) == pytest.approx(3.0)
    rings = [r.ring for r in contours.band_pieces(raster, bands).collect()]
    cross = lambda ring: sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))
    assert sum(abs(cross(ring)) / 2 for ring in rings) == pytest.approx(3.0)

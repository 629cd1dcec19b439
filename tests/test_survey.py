"""Survey jobs over the CSV exports, compared with their reference SQL."""

import pytest

from radiomap.plans import survey, survey_sql
from tests.compare import assert_same_rows, rows_of_sql

CASES = {
    "load_export_readings": (survey_sql.LOAD_EXPORT_READINGS, ["file_name", "line_no"]),
    "filter_study_area": (survey_sql.FILTER_STUDY_AREA, ["file_name", "line_no"]),
    "snap_to_grid": (survey_sql.SNAP_TO_GRID, ["file_name", "line_no"]),
    "coverage_cells": (survey_sql.COVERAGE_CELLS, ["iy", "ix"]),
    "gateway_reach": (survey_sql.GATEWAY_REACH, ["gateway_id"]),
    "dense_cells": (survey_sql.DENSE_CELLS, ["iy", "ix"]),
    "cell_signal_means": (survey_sql.CELL_SIGNAL_MEANS, ["iy", "ix"]),
    "cell_matrix": (survey_sql.CELL_MATRIX, ["row_index", "col_index"]),
    "grid_extent": (survey_sql.GRID_EXTENT, []),
    "table_shapes": (survey_sql.TABLE_SHAPES, ["name"]),
    "fine_coverage_grid": (survey_sql.FINE_COVERAGE_GRID, ["iy", "ix"]),
    "gateway_counts": (survey_sql.GATEWAY_COUNTS, ["gateway_id"]),
    "top_gateways": (survey_sql.TOP_GATEWAYS, ["rank"]),
    "reading_markers": (survey_sql.READING_MARKERS, ["file_name", "line_no"]),
    "cell_markers": (survey_sql.CELL_MARKERS, ["geo_id"]),
    "cell_polygons": (survey_sql.CELL_POLYGONS, ["id"]),
    "cell_choropleth": (survey_sql.CELL_CHOROPLETH, ["id"]),
}

MORE = {
    "regular_mesh": (survey_sql.REGULAR_MESH, ["j", "i"]),
}


@pytest.mark.parametrize("name", sorted(MORE))
def test_mesh_matches_reference_sql(spark, sf001, name):
    from radiomap.plans import surface

    sql, key = MORE[name]
    got = [r.asDict() for r in getattr(surface, name)(spark, sf001).collect()]
    assert_same_rows(got, rows_of_sql(sf001, sql), key)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    sql, key = CASES[name]
    got = [r.asDict() for r in getattr(survey, name)(spark, data_dir).collect()]
    want = rows_of_sql(data_dir, sql)
    assert_same_rows(got, want, key)

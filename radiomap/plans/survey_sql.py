"""Reference SQL (DuckDB dialect) for the survey jobs, used to test them.

Each constant is a complete query over a table named ``export_lines``.  The
texts restate the jobs' definitions independently of the Spark code: CSV
fields are cut with a regular expression, numbers converted leniently, the
grid computed in doubles with ties to even.
"""

# Typed readings of the CSV exports: one row per non-empty data line.
EXPORT_READINGS = r"""
export_clean AS (
  SELECT file_name, line_no,
         CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS text
  FROM (SELECT file_name, line_no,
               CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
        FROM export_lines)
),
export_split AS (
  SELECT file_name, line_no, text,
         list_transform(regexp_extract_all(',' || text, ',[ \t]*("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND suffix(f, '"')
                     THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
  FROM export_clean
),
export_head AS (
  SELECT file_name, list_transform(f, lambda h: trim(h)) AS names FROM export_split WHERE line_no = 1
),
export_raw AS (
  SELECT s.file_name, s.line_no,
         NULLIF(regexp_replace(s.f[list_position(h.names, 'id')], '^[ \t]+|[ \t]+$', '', 'g'), '') AS id_t,
         NULLIF(regexp_replace(s.f[list_position(h.names, 'gateway_id')], '^[ \t]+|[ \t]+$', '', 'g'), '') AS gateway_id,
         NULLIF(regexp_replace(s.f[list_position(h.names, 'datarate')], '^[ \t]+|[ \t]+$', '', 'g'), '') AS datarate_t,
         NULLIF(regexp_replace(s.f[list_position(h.names, 'snr')], '^[ \t]+|[ \t]+$', '', 'g'), '') AS snr_t,
         NULLIF(regexp_replace(s.f[list_position(h.names, 'rssi')], '^[ \t]+|[ \t]+$', '', 'g'), '') AS rssi_t,
         NULLIF(regexp_replace(s.f[list_position(h.names, 'freq')], '^[ \t]+|[ \t]+$', '', 'g'), '') AS freq_t,
         NULLIF(regexp_replace(s.f[list_position(h.names, 'latitude')], '^[ \t]+|[ \t]+$', '', 'g'), '') AS lat_t,
         NULLIF(regexp_replace(s.f[list_position(h.names, 'longitude')], '^[ \t]+|[ \t]+$', '', 'g'), '') AS lon_t
  FROM export_split s JOIN export_head h USING (file_name)
  WHERE s.line_no > 1 AND s.text <> ''
),
export_num AS (
  SELECT file_name, line_no, gateway_id,
         CASE WHEN isnan(TRY_CAST(id_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(id_t AS DOUBLE) END AS id_d,
         CASE WHEN isnan(TRY_CAST(datarate_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(datarate_t AS DOUBLE) END AS datarate_d,
         CASE WHEN isnan(TRY_CAST(snr_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(snr_t AS DOUBLE) END AS snr_d,
         CASE WHEN isnan(TRY_CAST(rssi_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(rssi_t AS DOUBLE) END AS rssi_d,
         CASE WHEN isnan(TRY_CAST(freq_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(freq_t AS DOUBLE) END AS frequency,
         CASE WHEN isnan(TRY_CAST(lat_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(lat_t AS DOUBLE) END AS latitude,
         CASE WHEN isnan(TRY_CAST(lon_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(lon_t AS DOUBLE) END AS longitude
  FROM export_raw
),
readings AS (
  SELECT file_name, line_no,
         TRY_CAST(trunc(id_d) AS BIGINT) AS id, gateway_id,
         TRY_CAST(trunc(datarate_d) AS INTEGER) AS datarate,
         TRY_CAST(trunc(snr_d) AS INTEGER) AS snr,
         TRY_CAST(trunc(rssi_d) AS INTEGER) AS rssi,
         frequency, latitude, longitude
  FROM export_num
),
study AS (
  SELECT * FROM readings
  WHERE latitude > 46.75 AND latitude < 46.81 AND longitude > 6.50 AND longitude < 6.71
),
snapped AS (
  SELECT *, CAST(round_even(latitude / 0.0075::DOUBLE, 0) AS BIGINT) AS iy,
            CAST(round_even(longitude / 0.015::DOUBLE, 0) AS BIGINT) AS ix
  FROM study
),
cells AS (
  SELECT iy, ix,
         round_even(iy * 0.0075::DOUBLE, 4) AS lat_mod, round_even(ix * 0.015::DOUBLE, 4) AS lon_mod,
         avg(rssi) AS rssi,
         coalesce(arg_min(gateway_id, {'f': file_name, 'l': line_no}) FILTER (WHERE gateway_id IS NOT NULL), 'Other') AS gateway_id,
         count(id) AS sample_size
  FROM snapped GROUP BY iy, ix
),
coverage AS (
  SELECT row_number() OVER (ORDER BY iy, ix) - 1 AS geo_id, * FROM cells
)
"""

LOAD_EXPORT_READINGS = "WITH " + EXPORT_READINGS + " SELECT * FROM readings"

FILTER_STUDY_AREA = "WITH " + EXPORT_READINGS + " SELECT * FROM study"

SNAP_TO_GRID = (
    "WITH " + EXPORT_READINGS
    + " SELECT file_name, line_no, iy, ix, round_even(iy * 0.0075::DOUBLE, 4) AS lat_mod,"
    " round_even(ix * 0.015::DOUBLE, 4) AS lon_mod FROM snapped"
)

COVERAGE_CELLS = (
    "WITH " + EXPORT_READINGS
    + " SELECT geo_id, iy, ix, lat_mod, lon_mod, rssi, gateway_id, sample_size FROM coverage"
)

# In the tables this is compared on, no gateway is called 'Other'.
GATEWAY_REACH = (
    "WITH " + EXPORT_READINGS
    + " SELECT gateway_id, count(*) AS n_cells, list(geo_id ORDER BY geo_id) AS geo_ids, avg(rssi) AS rssi"
    " FROM coverage WHERE gateway_id <> 'Other' GROUP BY gateway_id"
)

DENSE_CELLS = (
    "WITH " + EXPORT_READINGS
    + " SELECT row_number() OVER (ORDER BY iy, ix) - 1 AS geo_id, iy, ix, lat_mod, lon_mod, rssi,"
    " gateway_id, sample_size FROM coverage WHERE sample_size > 3"
)

CELL_SIGNAL_MEANS = (
    "WITH " + EXPORT_READINGS
    + " SELECT iy, ix, round_even(iy * 0.0075::DOUBLE, 4) AS lat_mod, round_even(ix * 0.015::DOUBLE, 4) AS lon_mod,"
    " avg(rssi) AS rssi, avg(snr) AS snr, avg(frequency) AS frequency, avg(datarate) AS datarate,"
    " count(*) AS n_rows FROM snapped GROUP BY iy, ix"
)

CELL_MATRIX = (
    "WITH " + EXPORT_READINGS + """,
  valued AS (SELECT iy, ix, avg(rssi) AS rssi FROM snapped WHERE rssi IS NOT NULL GROUP BY iy, ix),
  lat_axis AS (SELECT iy, row_number() OVER (ORDER BY iy) - 1 AS row_index FROM (SELECT DISTINCT iy FROM valued)),
  lon_axis AS (SELECT ix, row_number() OVER (ORDER BY ix) - 1 AS col_index FROM (SELECT DISTINCT ix FROM valued))
SELECT CAST(row_index AS INTEGER) AS row_index, CAST(col_index AS INTEGER) AS col_index,
       round_even(a.iy * 0.0075::DOUBLE, 4) AS lat_mod, round_even(b.ix * 0.015::DOUBLE, 4) AS lon_mod, v.rssi
FROM lat_axis a CROSS JOIN lon_axis b LEFT JOIN valued v ON v.iy = a.iy AND v.ix = b.ix"""
)

GRID_EXTENT = (
    "WITH " + EXPORT_READINGS
    + " SELECT min(lat_mod) AS lat_min, max(lat_mod) AS lat_max, min(lon_mod) AS lon_min,"
    " max(lon_mod) AS lon_max, count(*) AS n_cells FROM coverage"
)

TABLE_SHAPES = (
    "WITH " + EXPORT_READINGS
    + " SELECT 'readings' AS name, count(*) AS n_rows, 8 AS n_columns FROM readings"
    " UNION ALL SELECT 'study_area', count(*), 8 FROM study"
    " UNION ALL SELECT 'cells', count(*), 8 FROM coverage"
)

FINE_COVERAGE_GRID = (
    "WITH " + EXPORT_READINGS + """,
  fine AS (SELECT *, CAST(round_even(latitude / 0.00075::DOUBLE, 0) AS BIGINT) AS iy,
                     CAST(round_even(longitude / 0.0015::DOUBLE, 0) AS BIGINT) AS ix
           FROM readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT iy, ix, round_even(iy * 0.00075::DOUBLE, 6) AS lat_mod, round_even(ix * 0.0015::DOUBLE, 6) AS lon_mod,
       avg(rssi) AS rssi, count(id) AS sample_size, count(*) AS n_rows
FROM fine GROUP BY iy, ix"""
)

GATEWAY_COUNTS = (
    "WITH " + EXPORT_READINGS
    + " SELECT gateway_id, count(id) AS n FROM study WHERE gateway_id IS NOT NULL GROUP BY gateway_id"
)

TOP_GATEWAYS = (
    "WITH " + EXPORT_READINGS + """,
  counts AS (SELECT gateway_id, count(id) AS n FROM study WHERE gateway_id IS NOT NULL GROUP BY gateway_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, gateway_id) AS INTEGER) AS rank, gateway_id, n
FROM counts ORDER BY n DESC, gateway_id LIMIT 10"""
)

READING_MARKERS = (
    "WITH " + EXPORT_READINGS
    + " SELECT file_name, line_no, latitude, longitude, rssi,"
    " CASE WHEN rssi > -60 THEN -60 ELSE rssi END AS color FROM study"
)

CELL_MARKERS = (
    "WITH " + EXPORT_READINGS
    + " SELECT geo_id, lat_mod, lon_mod, rssi,"
    " CASE WHEN rssi > -80 THEN -80.0 ELSE rssi END AS color FROM coverage"
)

CELL_POLYGONS = (
    "WITH " + EXPORT_READINGS
    + """ SELECT geo_id AS id, gateway_id,
  [[lon_mod + 0.0075::DOUBLE, lat_mod + 0.00375::DOUBLE], [lon_mod - 0.0075::DOUBLE, lat_mod + 0.00375::DOUBLE],
   [lon_mod - 0.0075::DOUBLE, lat_mod - 0.00375::DOUBLE], [lon_mod + 0.0075::DOUBLE, lat_mod - 0.00375::DOUBLE],
   [lon_mod + 0.0075::DOUBLE, lat_mod + 0.00375::DOUBLE]] AS coordinates
FROM coverage"""
)

CELL_CHOROPLETH = (
    "WITH " + EXPORT_READINGS
    + """ SELECT geo_id AS id, gateway_id,
  [[lon_mod + 0.0075::DOUBLE, lat_mod + 0.00375::DOUBLE], [lon_mod - 0.0075::DOUBLE, lat_mod + 0.00375::DOUBLE],
   [lon_mod - 0.0075::DOUBLE, lat_mod - 0.00375::DOUBLE], [lon_mod + 0.0075::DOUBLE, lat_mod - 0.00375::DOUBLE],
   [lon_mod + 0.0075::DOUBLE, lat_mod + 0.00375::DOUBLE]] AS coordinates, rssi
FROM coverage"""
)

REGULAR_MESH = (
    "WITH " + EXPORT_READINGS + """,
  extent AS (SELECT min(lat_mod) AS lat_min, max(lat_mod) AS lat_max, min(lon_mod) AS lon_min,
                    max(lon_mod) AS lon_max, count(*) AS n FROM coverage)
SELECT CAST(j AS INTEGER) AS j, CAST(i AS INTEGER) AS i,
       CASE WHEN j = 19 THEN lat_max ELSE lat_min + j * ((lat_max - lat_min) / 19.0::DOUBLE) END AS y,
       CASE WHEN i = 19 THEN lon_max ELSE lon_min + i * ((lon_max - lon_min) / 19.0::DOUBLE) END AS x
FROM extent, range(0, 20) r1(j), range(0, 20) r2(i)
WHERE n > 0"""
)

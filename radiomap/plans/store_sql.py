"""Reference SQL (DuckDB dialect) for the store jobs, used to test them."""

STORE_WIDE = r"""
distinct_records AS (SELECT DISTINCT * FROM store_records),
kept AS (
  SELECT * FROM distinct_records
  WHERE field IN ('data_rate', 'frequency', 'gateway_id', 'id', 'latitude', 'longitude', 'rssi', 'snr')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY measurement, point_time, field ORDER BY record_id DESC) AS r FROM kept
),
wide AS (
  SELECT measurement, point_time AS time,
    CAST(trunc(max(value_num) FILTER (WHERE field = 'id')) AS BIGINT) AS id,
    max(value_str) FILTER (WHERE field = 'gateway_id') AS gateway_id,
    CAST(trunc(max(value_num) FILTER (WHERE field = 'data_rate')) AS INTEGER) AS datarate,
    max(value_num) FILTER (WHERE field = 'frequency') AS frequency,
    CAST(trunc(max(value_num) FILTER (WHERE field = 'rssi')) AS INTEGER) AS rssi,
    CAST(trunc(max(value_num) FILTER (WHERE field = 'snr')) AS INTEGER) AS snr,
    max(value_num) FILTER (WHERE field = 'latitude') AS latitude,
    max(value_num) FILTER (WHERE field = 'longitude') AS longitude
  FROM ranked WHERE r = 1 GROUP BY measurement, point_time
)
"""

SCAN_RECENT_POINTS = """
SELECT DISTINCT * FROM store_records
WHERE point_time >= TIMESTAMPTZ '2026-05-17 14:00:00+00' AND point_time < TIMESTAMPTZ '2026-05-18 00:00:00+00'
"""

POINTS_TO_WIDE = "WITH " + STORE_WIDE + " SELECT * FROM wide"

POINTS_TO_WIDE_BY_POSITION = r"""
WITH distinct_records AS (SELECT DISTINCT * FROM store_records),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY field ORDER BY record_id) - 1 AS pos FROM distinct_records
  WHERE field IN ('data_rate', 'frequency', 'gateway_id', 'id', 'latitude', 'longitude', 'rssi', 'snr')
)
SELECT pos,
  CAST(trunc(max(value_num) FILTER (WHERE field = 'id')) AS BIGINT) AS id,
  max(value_str) FILTER (WHERE field = 'gateway_id') AS gateway_id,
  CAST(trunc(max(value_num) FILTER (WHERE field = 'data_rate')) AS INTEGER) AS datarate,
  max(value_num) FILTER (WHERE field = 'frequency') AS frequency,
  CAST(trunc(max(value_num) FILTER (WHERE field = 'rssi')) AS INTEGER) AS rssi,
  CAST(trunc(max(value_num) FILTER (WHERE field = 'snr')) AS INTEGER) AS snr,
  max(value_num) FILTER (WHERE field = 'latitude') AS latitude,
  max(value_num) FILTER (WHERE field = 'longitude') AS longitude
FROM kept GROUP BY pos
"""

RECENT_READINGS = STORE_WIDE.replace(
    "distinct_records AS (SELECT DISTINCT * FROM store_records)",
    "distinct_records AS (SELECT DISTINCT * FROM store_records WHERE point_time >= TIMESTAMPTZ '2026-05-17 14:00:00+00'"
    " AND point_time < TIMESTAMPTZ '2026-05-18 00:00:00+00')",
) + r""",
recent_study AS (
  SELECT * FROM wide WHERE latitude > 46.75 AND latitude < 46.81 AND longitude > 6.50 AND longitude < 6.71
)
"""

RECENT_COVERAGE_CELLS = "WITH " + RECENT_READINGS + r""",
  snapped AS (
    SELECT *, CAST(round_even(latitude / 0.0075::DOUBLE, 0) AS BIGINT) AS iy,
              CAST(round_even(longitude / 0.015::DOUBLE, 0) AS BIGINT) AS ix FROM recent_study
  ),
  cells AS (
    SELECT iy, ix, round_even(iy * 0.0075::DOUBLE, 4) AS lat_mod, round_even(ix * 0.015::DOUBLE, 4) AS lon_mod,
           avg(rssi) AS rssi,
           coalesce(arg_min(gateway_id, {'t': time, 'm': measurement}) FILTER (WHERE gateway_id IS NOT NULL), 'Other') AS gateway_id,
           count(id) AS sample_size
    FROM snapped GROUP BY iy, ix
  )
SELECT row_number() OVER (ORDER BY iy, ix) - 1 AS geo_id, * FROM cells"""

RECENT_TOP_GATEWAYS = "WITH " + RECENT_READINGS + r""",
  counts AS (SELECT gateway_id, count(id) AS n FROM recent_study WHERE gateway_id IS NOT NULL GROUP BY gateway_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, gateway_id) AS INTEGER) AS rank, gateway_id, n
FROM counts ORDER BY n DESC, gateway_id LIMIT 10"""


ROLLUP_STORE_HOURLY = """
WITH latest AS (
  SELECT measurement, field, point_time, arg_max_null(value_num, record_id) AS value FROM store_records GROUP BY ALL
)
SELECT measurement, field, date_trunc('hour', point_time) AS hour, count(*) AS n, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM latest WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL"""

COVERAGE_CHANGE = "WITH " + STORE_WIDE + r""",
  periods AS (
    SELECT *, time < TIMESTAMPTZ '2026-05-11 00:00:00+00' AS early FROM wide
    WHERE time >= TIMESTAMPTZ '2026-05-04 00:00:00+00' AND time < TIMESTAMPTZ '2026-05-18 00:00:00+00'
      AND latitude > 46.75 AND latitude < 46.81 AND longitude > 6.50 AND longitude < 6.71
  ),
  cells AS (
    SELECT CAST(round_even(latitude / 0.0075::DOUBLE, 0) AS BIGINT) AS iy, CAST(round_even(longitude / 0.015::DOUBLE, 0) AS BIGINT) AS ix,
           avg(rssi) FILTER (WHERE early) AS rssi_before, avg(rssi) FILTER (WHERE NOT early) AS rssi_after,
           count(rssi) FILTER (WHERE early) AS n_before, count(rssi) FILTER (WHERE NOT early) AS n_after
    FROM periods GROUP BY 1, 2
  )
SELECT *, round_even(iy * 0.0075::DOUBLE, 4) AS lat_mod, round_even(ix * 0.015::DOUBLE, 4) AS lon_mod,
       rssi_after - rssi_before AS rssi_change FROM cells"""

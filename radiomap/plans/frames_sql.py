"""Reference SQL (DuckDB dialect) for the tracker-frame jobs, used to test them."""

# Bytes are read from the payload's hexadecimal text: byte k is the two hex
# digits at 2k+1, nibble i of byte k the digit at 2k+1+i.
DECODED_FRAMES = r"""
fr0 AS (
  SELECT f.*, hex(payload) AS h, octet_length(payload) AS n FROM tracker_frames f
),
fr1 AS (
  SELECT *, CASE WHEN n > 0 THEN TRY_CAST(('0x' || substr(h, 1, 2)) AS INTEGER) END AS st FROM fr0
),
fr2 AS (
  SELECT *, (st & 128) <> 0 AND 2 < n AS has_t,
         CASE WHEN (st & 128) <> 0 AND 2 < n THEN 2 ELSE 1 END AS o2 FROM fr1
),
fr3 AS (
  SELECT *, (st & 16) <> 0 AND o2 + 9 <= n AS has_g,
         CASE WHEN (st & 16) <> 0 AND o2 + 9 <= n THEN o2 + 9 ELSE o2 END AS o3 FROM fr2
),
fr4 AS (
  SELECT *, (st & 8) <> 0 AND o3 + 1 <= n AS has_u,
         CASE WHEN (st & 8) <> 0 AND o3 + 1 <= n THEN o3 + 1 ELSE o3 END AS o4 FROM fr3
),
fr5 AS (
  SELECT *, (st & 4) <> 0 AND o4 + 1 <= n AS has_d,
         CASE WHEN (st & 4) <> 0 AND o4 + 1 <= n THEN o4 + 1 ELSE o4 END AS o5 FROM fr4
),
fr6 AS (
  SELECT *, (st & 2) <> 0 AND o5 + 2 <= n AS has_b,
         CASE WHEN (st & 2) <> 0 AND o5 + 2 <= n THEN o5 + 2 ELSE o5 END AS o6 FROM fr5
),
fr7 AS (
  SELECT *, (st & 1) <> 0 AND o6 + 2 <= n AS has_s,
         list_transform(range(0, 8), lambda k: TRY_CAST(('0x' || substr(h, 2 * o2 + 1 + k, 1)) AS INTEGER)) AS la,
         list_transform(range(0, 8), lambda k: TRY_CAST(('0x' || substr(h, 2 * o2 + 9 + k, 1)) AS INTEGER)) AS lo
  FROM fr6
),
decoded AS (
  SELECT frame_id, dev_eui, gateway_id, received_at, spreading_factor, frequency_hz,
    CASE WHEN has_t THEN (TRY_CAST(('0x' || substr(h, 3, 2)) AS INTEGER) + 128) % 256 - 128 END AS temperature,
    CASE WHEN (st & 32) <> 0 THEN 'pushbutton' WHEN (st & 64) <> 0 THEN 'accelerometer' END AS trigger,
    CASE WHEN has_g THEN (CASE WHEN la[8] % 2 = 1 THEN -1 ELSE 1 END)
         * ((la[1] * 10 + la[2]) + ((la[3] * 10 + la[4]) + (la[5] * 100 + la[6] * 10 + la[7]) / 1000.0::DOUBLE) / 60.0::DOUBLE) END AS latitude,
    CASE WHEN has_g THEN (CASE WHEN lo[8] % 2 = 1 THEN -1 ELSE 1 END)
         * ((lo[1] * 100 + lo[2] * 10 + lo[3]) + ((lo[4] * 10 + lo[5]) + (lo[6] * 10 + lo[7]) / 100.0::DOUBLE) / 60.0::DOUBLE) END AS longitude,
    CASE WHEN has_g THEN 0 END AS altitude,
    CASE WHEN has_g THEN TRY_CAST(('0x' || substr(h, 2 * (o2 + 8) + 2, 1)) AS INTEGER) END AS sats,
    CASE WHEN has_u THEN TRY_CAST(('0x' || substr(h, 2 * o3 + 1, 2)) AS INTEGER) END AS uplink,
    CASE WHEN has_d THEN TRY_CAST(('0x' || substr(h, 2 * o4 + 1, 2)) AS INTEGER) END AS downlink,
    CASE WHEN has_b THEN TRY_CAST(('0x' || substr(h, 2 * o5 + 1, 4)) AS INTEGER) END AS battery,
    CASE WHEN has_s THEN -TRY_CAST(('0x' || substr(h, 2 * o6 + 1, 2)) AS INTEGER) END AS rssi,
    CASE WHEN has_s THEN (TRY_CAST(('0x' || substr(h, 2 * o6 + 3, 2)) AS INTEGER) + 128) % 256 - 128 END AS snr
  FROM fr7
),
frame_readings AS (
  SELECT frame_id, received_at AS time, CAST(uplink AS BIGINT) AS id, gateway_id,
         CAST(spreading_factor AS INTEGER) AS datarate, frequency_hz / 1e6 AS frequency,
         rssi, snr, latitude, longitude
  FROM decoded
  WHERE gateway_id IS NOT NULL AND uplink IS NOT NULL AND rssi IS NOT NULL AND snr IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
)
"""

DECODE_TRACKER_FRAMES = (
    "WITH " + DECODED_FRAMES
    + " SELECT frame_id, temperature, trigger, latitude, longitude, altitude, sats, uplink, downlink,"
    " battery, rssi, snr FROM decoded"
)

FRAMES_TO_READINGS = "WITH " + DECODED_FRAMES + " SELECT * FROM frame_readings"

FRAME_COVERAGE_CELLS = (
    "WITH " + DECODED_FRAMES + """,
  snapped AS (
    SELECT *, CAST(round_even(latitude / 0.0075::DOUBLE, 0) AS BIGINT) AS iy,
              CAST(round_even(longitude / 0.015::DOUBLE, 0) AS BIGINT) AS ix
    FROM frame_readings
    WHERE latitude > 46.75 AND latitude < 46.81 AND longitude > 6.50 AND longitude < 6.71
  ),
  cells AS (
    SELECT iy, ix, round_even(iy * 0.0075::DOUBLE, 4) AS lat_mod, round_even(ix * 0.015::DOUBLE, 4) AS lon_mod,
           avg(rssi) AS rssi,
           coalesce(arg_min(gateway_id, {'t': time, 'f': frame_id}) FILTER (WHERE gateway_id IS NOT NULL), 'Other') AS gateway_id,
           count(id) AS sample_size
    FROM snapped GROUP BY iy, ix
  )
SELECT row_number() OVER (ORDER BY iy, ix) - 1 AS geo_id, * FROM cells"""
)

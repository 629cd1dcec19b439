"""Reference SQL (DuckDB dialect) for the uplink ingest, used to test it.

Text that is not valid UTF-8 is read through DuckDB's escaped form of the
bytes: bytes above 0x7F become '?', escaped quotes and backslashes are
restored.  This only changes text the readings never use.
"""

UPLINK_CLASSIFIED = r"""
msgs AS (
  SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM uplink_log WHERE topic = 'coverage.uplinks'
),
txt AS (
  SELECT "partition", "offset", "timestamp",
         COALESCE(TRY(decode(value)),
                  replace(replace(replace(
                    regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '?', 'g'),
                    '\x22', '"'), '\x27', ''''), '\x5C', '\')) AS t
  FROM msgs
),
env AS (
  SELECT *, COALESCE(TRY(json_valid(t) AND json_type(t) = 'OBJECT'), false) AS env_ok FROM txt
),
fields AS (
  SELECT *,
    json_extract_string(CASE WHEN env_ok THEN t END, '$.rxInfo[0].gatewayID') AS gateway_id,
    json_extract_string(CASE WHEN env_ok THEN t END, '$.txInfo.frequency') AS freq_t,
    json_extract_string(CASE WHEN env_ok THEN t END, '$.txInfo.loRaModulationInfo.spreadingFactor') AS sf_t,
    json_extract_string(CASE WHEN env_ok THEN t END, '$.objectJSON') AS obj
  FROM env
),
tele AS (
  SELECT *, COALESCE(TRY(json_valid(obj) AND json_type(obj) = 'OBJECT'), false) AS obj_ok FROM fields
),
raw AS (
  SELECT *,
    COALESCE(json_extract_string(CASE WHEN obj_ok THEN obj END, '$._rssi'), json_extract_string(CASE WHEN obj_ok THEN obj END, '$.rssi')) AS rssi_t,
    COALESCE(json_extract_string(CASE WHEN obj_ok THEN obj END, '$._snr'), json_extract_string(CASE WHEN obj_ok THEN obj END, '$.snr')) AS snr_t,
    COALESCE(json_extract_string(CASE WHEN obj_ok THEN obj END, '$._latitude'), json_extract_string(CASE WHEN obj_ok THEN obj END, '$.latitude')) AS lat_t,
    COALESCE(json_extract_string(CASE WHEN obj_ok THEN obj END, '$._longitude'), json_extract_string(CASE WHEN obj_ok THEN obj END, '$.longitude')) AS lon_t,
    json_extract_string(CASE WHEN obj_ok THEN obj END, '$.uplink') AS up_t
  FROM tele
),
num AS (
  SELECT *,
    CASE WHEN isnan(TRY_CAST(freq_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(freq_t AS DOUBLE) END AS freq_d,
    CASE WHEN isnan(TRY_CAST(sf_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(sf_t AS DOUBLE) END AS sf_d,
    CASE WHEN isnan(TRY_CAST(rssi_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(rssi_t AS DOUBLE) END AS rssi_d,
    CASE WHEN isnan(TRY_CAST(snr_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(snr_t AS DOUBLE) END AS snr_d,
    CASE WHEN isnan(TRY_CAST(lat_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(lat_t AS DOUBLE) END AS latitude,
    CASE WHEN isnan(TRY_CAST(lon_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(lon_t AS DOUBLE) END AS longitude,
    CASE WHEN isnan(TRY_CAST(up_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(up_t AS DOUBLE) END AS up_d
  FROM raw
),
typed AS (
  SELECT "partition", "offset", "timestamp", env_ok, obj_ok, gateway_id, latitude, longitude,
    freq_d / 1e6 AS frequency,
    TRY_CAST(trunc(sf_d) AS INTEGER) AS datarate,
    TRY_CAST(trunc(rssi_d) AS INTEGER) AS rssi,
    TRY_CAST(trunc(snr_d) AS INTEGER) AS snr,
    TRY_CAST(trunc(up_d) AS BIGINT) AS id
  FROM num
),
classified AS (
  SELECT *,
    CASE WHEN NOT env_ok THEN 'bad_envelope'
         WHEN gateway_id IS NULL THEN 'missing_gateway'
         WHEN frequency IS NULL OR datarate IS NULL THEN 'missing_radio_params'
         WHEN NOT obj_ok THEN 'bad_telemetry'
         WHEN rssi IS NULL OR snr IS NULL OR latitude IS NULL OR longitude IS NULL OR id IS NULL
           THEN 'missing_telemetry'
    END AS reject_reason
  FROM typed
)
"""

INGEST_UPLINKS = (
    "WITH " + UPLINK_CLASSIFIED
    + """ SELECT "partition", "offset", "timestamp" AS time, id, gateway_id, datarate, frequency, rssi, snr,
             latitude, longitude FROM classified WHERE reject_reason IS NULL"""
)

INGEST_REJECTS = (
    "WITH " + UPLINK_CLASSIFIED
    + """ SELECT "partition", "offset", "timestamp", reject_reason FROM classified WHERE reject_reason IS NOT NULL"""
)

UPLINK_READINGS = "WITH " + UPLINK_CLASSIFIED + """,
readings AS (
  SELECT "partition", "offset", "timestamp" AS time, id, gateway_id, datarate, frequency, rssi, snr,
         latitude, longitude FROM classified WHERE reject_reason IS NULL
)"""

WRITE_READINGS_STORE = (
    UPLINK_READINGS + """ SELECT "partition", "offset", CAST(timezone('UTC', time) AS DATE) AS date, time, id,
    gateway_id, datarate, frequency, rssi, snr, latitude, longitude FROM readings"""
)

EXPORT_LINE_PROTOCOL = (
    UPLINK_READINGS + """ SELECT "partition", "offset",
    'mem data_rate=' || datarate || 'i,frequency=' || CAST(frequency AS VARCHAR)
    || ',gateway_id="' || replace(replace(gateway_id, '\\', '\\\\'), '"', '\\"') || '",id=' || id
    || 'i,latitude=' || CAST(latitude AS VARCHAR) || ',longitude=' || CAST(longitude AS VARCHAR)
    || ',rssi=' || rssi || 'i,snr=' || snr || 'i ' || CAST(epoch_us(time) * 1000 AS VARCHAR) AS line
    FROM readings"""
)

READINGS_TO_LONG = (
    UPLINK_READINGS + """
    SELECT "partition", "offset", time, 'mem' AS measurement, 'data_rate' AS field, CAST(datarate AS DOUBLE) AS value_num, NULL AS value_str FROM readings
    UNION ALL SELECT "partition", "offset", time, 'mem', 'frequency', frequency, NULL FROM readings
    UNION ALL SELECT "partition", "offset", time, 'mem', 'gateway_id', NULL, gateway_id FROM readings
    UNION ALL SELECT "partition", "offset", time, 'mem', 'id', CAST(id AS DOUBLE), NULL FROM readings
    UNION ALL SELECT "partition", "offset", time, 'mem', 'latitude', latitude, NULL FROM readings
    UNION ALL SELECT "partition", "offset", time, 'mem', 'longitude', longitude, NULL FROM readings
    UNION ALL SELECT "partition", "offset", time, 'mem', 'rssi', CAST(rssi AS DOUBLE), NULL FROM readings
    UNION ALL SELECT "partition", "offset", time, 'mem', 'snr', CAST(snr AS DOUBLE), NULL FROM readings"""
)

_LIVE_AREA = """,
study AS (
  SELECT *, CAST(round_even(latitude / 0.0075::DOUBLE, 0) AS BIGINT) AS iy,
            CAST(round_even(longitude / 0.015::DOUBLE, 0) AS BIGINT) AS ix
  FROM readings WHERE latitude > 46.75 AND latitude < 46.81 AND longitude > 6.50 AND longitude < 6.71
)"""

STREAMING_COVERAGE_CELLS = (
    UPLINK_READINGS + _LIVE_AREA + """,
cells AS (
  SELECT iy, ix, round_even(iy * 0.0075::DOUBLE, 4) AS lat_mod, round_even(ix * 0.015::DOUBLE, 4) AS lon_mod,
         avg(rssi) AS rssi,
         coalesce(arg_min(gateway_id, {'t': time, 'p': "partition", 'o': "offset"}) FILTER (WHERE gateway_id IS NOT NULL),
                  'Other') AS gateway_id,
         count(id) AS sample_size
  FROM study GROUP BY iy, ix
)
SELECT row_number() OVER (ORDER BY iy, ix) - 1 AS geo_id, * FROM cells"""
)

STREAMING_TOP_GATEWAYS = (
    UPLINK_READINGS + _LIVE_AREA + """,
counts AS (SELECT gateway_id, count(id) AS n FROM study WHERE gateway_id IS NOT NULL GROUP BY gateway_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, gateway_id) AS INTEGER) AS rank, gateway_id, n
FROM counts ORDER BY n DESC, gateway_id LIMIT 10"""
)

# Route the inbox by exact topic, keep what reaches the uplink topic, and
# classify it like the log; (msg_id, rule_no) ride in the key columns.
_ROUTED = r"""
msgs AS (
  SELECT m.msg_id AS "partition", r.rule_no AS "offset", m.payload AS value, m.arrived_at AS "timestamp"
  FROM mqtt_inbox m JOIN (
    SELECT rule_no, substr(rule, 1, strpos(rule, '>>>') - 1) AS source_topic,
           split_part(substr(rule, strpos(rule, '>>>') + 3), '>>>', 1) AS target_topic
    FROM route_rules WHERE strpos(rule, '>>>') > 0
  ) r ON m.topic = r.source_topic
  WHERE r.target_topic = 'coverage.uplinks'
),"""

ROUTE_THEN_INGEST = (
    "WITH " + _ROUTED + UPLINK_CLASSIFIED.split("),", 1)[1]
    + """ SELECT "partition" AS msg_id, CAST("offset" AS INTEGER) AS rule_no, "timestamp" AS time, id, gateway_id,
             datarate, frequency, rssi, snr, latitude, longitude FROM classified WHERE reject_reason IS NULL"""
)

"""Reference SQL (DuckDB dialect) for the legacy record parsers, used to test them."""

_DECODED = r"""
inbox AS (
  SELECT msg_id,
         COALESCE(TRY(decode(payload)),
                  replace(replace(replace(
                    regexp_replace(CAST(payload AS VARCHAR), '\\x[89A-F][0-9A-F]', '?', 'g'),
                    '\x22', '"'), '\x27', ''''), '\x5C', '\')) AS t
  FROM mqtt_inbox WHERE topic = '{topic}'
),
checked AS (
  SELECT msg_id, t, COALESCE(TRY(json_valid(t) AND json_type(t) = 'OBJECT'), false) AS ok FROM inbox
),
parsed AS (
  SELECT msg_id, ok, CASE WHEN ok THEN t END AS t FROM checked
)
"""

PARSE_LEGACY_POINTS = "WITH " + _DECODED.replace("{topic}", "legacy/mem") + r""",
raw AS (
  SELECT msg_id, ok,
    json_extract_string(t, '$.id') AS id_t, json_extract_string(t, '$.gateway_id') AS gw_t,
    json_extract_string(t, '$.dataRate') AS dr_t, json_extract_string(t, '$.frequency') AS fr_t,
    json_extract_string(t, '$.rssi') AS rssi_t, json_extract_string(t, '$.snr') AS snr_t,
    json_extract_string(t, '$.latitude') AS lat_t, json_extract_string(t, '$.longitude') AS lon_t,
    json_extract_string(t, '$.time') AS time_t
  FROM parsed
),
conv AS (
  SELECT *,
    CASE WHEN isnan(TRY_CAST(dr_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(dr_t AS DOUBLE) END AS dr,
    CASE WHEN isnan(TRY_CAST(fr_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(fr_t AS DOUBLE) END AS fr,
    TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(rssi_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(rssi_t AS DOUBLE) END) AS INTEGER) AS rssi,
    TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(snr_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(snr_t AS DOUBLE) END) AS INTEGER) AS snr,
    CASE WHEN isnan(TRY_CAST(lat_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(lat_t AS DOUBLE) END AS lat,
    CASE WHEN isnan(TRY_CAST(lon_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(lon_t AS DOUBLE) END AS lon,
    TRY_CAST(time_t AS TIMESTAMPTZ) AS ts
  FROM raw
),
judged AS (
  SELECT *, ok AND (dr_t IS NULL OR dr IS NOT NULL) AND (fr_t IS NULL OR fr IS NOT NULL)
            AND (rssi_t IS NULL OR rssi IS NOT NULL) AND (snr_t IS NULL OR snr IS NOT NULL)
            AND (lat_t IS NULL OR lat IS NOT NULL) AND (lon_t IS NULL OR lon IS NOT NULL)
            AND (time_t IS NULL OR ts IS NOT NULL) AS keep
  FROM conv
)
SELECT msg_id,
  CASE WHEN keep THEN id_t END AS id, CASE WHEN keep THEN gw_t END AS gateway_id,
  CASE WHEN keep THEN dr END AS "dataRate", CASE WHEN keep THEN fr END AS frequency,
  CASE WHEN keep THEN rssi END AS rssi, CASE WHEN keep THEN snr END AS snr,
  CASE WHEN keep THEN lat END AS latitude, CASE WHEN keep THEN lon END AS longitude,
  CASE WHEN keep THEN ts END AS time
FROM judged
"""

PARSE_SIGNAL_RECORDS = "WITH " + _DECODED.replace("{topic}", "legacy/signal") + r""",
raw AS (
  SELECT msg_id, ok, t FROM parsed
)
SELECT msg_id,
  CASE WHEN ok THEN json_extract_string(t, '$.gatewayID') END AS "gatewayID",
  CASE WHEN ok THEN json_extract_string(t, '$.uplinkID') END AS "uplinkID",
  CASE WHEN ok THEN json_extract_string(t, '$.latitude') END AS latitude,
  CASE WHEN ok THEN json_extract_string(t, '$.longitude') END AS longitude,
  CASE WHEN ok THEN TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(json_extract_string(t, '$.spreadingFactor') AS DOUBLE)) THEN NULL
       ELSE TRY_CAST(json_extract_string(t, '$.spreadingFactor') AS DOUBLE) END) AS INTEGER) END AS "spreadingFactor",
  CASE WHEN ok THEN json_extract_string(t, '$.codeRate') END AS "codeRate",
  CASE WHEN ok THEN json_extract_string(t, '$._latitude') END AS _latitude,
  CASE WHEN ok THEN json_extract_string(t, '$._longitude') END AS _longitude,
  CASE WHEN ok AND regexp_full_match(json_extract_string(t, '$.timestamp'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN TRY_CAST(json_extract_string(t, '$.timestamp') || '+05:30' AS TIMESTAMPTZ) END AS "timestamp",
  CASE WHEN ok THEN TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(json_extract_string(t, '$._rssi') AS DOUBLE)) THEN NULL
       ELSE TRY_CAST(json_extract_string(t, '$._rssi') AS DOUBLE) END) AS INTEGER) END AS _rssi,
  CASE WHEN ok THEN TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(json_extract_string(t, '$._snr') AS DOUBLE)) THEN NULL
       ELSE TRY_CAST(json_extract_string(t, '$._snr') AS DOUBLE) END) AS INTEGER) END AS _snr
FROM raw
"""

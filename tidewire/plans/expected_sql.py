"""DuckDB SQL stating what several jobs return, over the same tables.

Each constant is a query over views named after the tables
(``decoded_reports``, ``code_rules``, ...).  The SQL is written from the
rules, independently of the Spark plans, and the tests compare both.
Timestamps are computed in UTC.
"""

COORDS = "source_topic, source_partition, source_offset"

# Expanded code tables: single codes and inclusive lo-hi ranges; other specs give nothing.
CODE_TABLES_SQL = """
WITH s AS (SELECT enum_name, trim(code_spec) AS spec, label FROM code_rules),
e AS (
  SELECT enum_name, CAST(spec AS INTEGER) AS code, label FROM s WHERE regexp_full_match(spec, '[+-]?[0-9]+')
  UNION ALL
  SELECT enum_name,
         UNNEST(generate_series(CAST(split_part(spec, '-', 1) AS INTEGER), CAST(split_part(spec, '-', 2) AS INTEGER))) AS code,
         label
  FROM s WHERE regexp_full_match(spec, '[0-9]+-[0-9]+'))
SELECT enum_name, code, min(label) AS label FROM e GROUP BY enum_name, code
"""

_EMPTY = "CAST([] AS VARCHAR[])"
_SOG_BAD = "(sog IS NOT NULL AND NOT (sog BETWEEN 0 AND 102.2 OR sog = 102.3))"

_KNOWN = f"""
codes AS ({CODE_TABLES_SQL}),
r AS (
  SELECT d.*,
    EXISTS (SELECT 1 FROM codes c WHERE c.enum_name = 'nav_status' AND c.code = d.nav_status) AS nav_known,
    EXISTS (SELECT 1 FROM codes c WHERE c.enum_name = 'maneuver_indicator' AND c.code = d.maneuver_indicator) AS man_known,
    EXISTS (SELECT 1 FROM codes c WHERE c.enum_name = 'ship_type' AND c.code = d.ship_type) AS ship_known
  FROM decoded_reports d)
"""

CHECK_EXPRESSIONS = {
    "check_mmsi": f"""CASE WHEN mmsi IS NULL OR NOT regexp_full_match(CAST(mmsi AS VARCHAR), '[0-9]{{9}}') THEN ['MMSI_FORMAT']
      WHEN mmsi NOT BETWEEN 100000000 AND 999999999 THEN ['MMSI_RANGE'] ELSE {_EMPTY} END""",
    "check_position": """list_filter([
      CASE WHEN latitude IS NOT NULL AND latitude NOT BETWEEN -90 AND 90 THEN 'LAT_RANGE' END,
      CASE WHEN longitude IS NOT NULL AND longitude NOT BETWEEN -180 AND 180 THEN 'LON_RANGE' END], lambda x: x IS NOT NULL)""",
    "check_motion": f"""list_filter([
      CASE WHEN {_SOG_BAD} THEN 'SOG_RANGE' END,
      CASE WHEN cog IS NOT NULL AND NOT (cog BETWEEN 0 AND 359.9 OR cog = 360) THEN 'COG_RANGE' END,
      CASE WHEN true_heading IS NOT NULL AND NOT (true_heading BETWEEN 0 AND 359 OR true_heading = 511) THEN 'HDG_RANGE' END],
      lambda x: x IS NOT NULL)""",
    "check_class_a": f"""CASE WHEN message_id IN (1, 2, 3) THEN list_filter([
      CASE WHEN rate_of_turn_raw NOT BETWEEN -128 AND 127 THEN 'ROT_RAW_RANGE' END,
      CASE WHEN nav_status IS NOT NULL AND NOT nav_known THEN 'NAV_STATUS_ENUM' END,
      CASE WHEN maneuver_indicator IS NOT NULL AND NOT man_known THEN 'MANEUVER_ENUM' END,
      CASE WHEN utc_second NOT BETWEEN 0 AND 63 THEN 'TIMESTAMP_RANGE' END], lambda x: x IS NOT NULL) ELSE {_EMPTY} END""",
    "check_imo": f"""CASE WHEN message_id = 5 AND imo_number > 0 AND (imo_number > 9999999 OR
      (7 * (imo_number // 1000000 % 10) + 6 * (imo_number // 100000 % 10) + 5 * (imo_number // 10000 % 10)
       + 4 * (imo_number // 1000 % 10) + 3 * (imo_number // 100 % 10) + 2 * (imo_number // 10 % 10)) % 10
       <> imo_number % 10) THEN ['IMO_CHECKSUM'] ELSE {_EMPTY} END""",
    "check_voyage": f"""CASE WHEN message_id = 5 THEN list_filter([
      CASE WHEN draught NOT BETWEEN 0 AND 25.5 THEN 'DRAUGHT_RANGE' END,
      CASE WHEN ship_type IS NOT NULL AND NOT ship_known THEN 'SHIP_TYPE_ENUM' END], lambda x: x IS NOT NULL) ELSE {_EMPTY} END""",
    "check_class_b": f"""CASE WHEN message_id = 18 THEN list_filter([
      CASE WHEN {_SOG_BAD} THEN 'SOG_RANGE' END,
      CASE WHEN utc_second NOT BETWEEN 0 AND 63 THEN 'TIMESTAMP_RANGE' END], lambda x: x IS NOT NULL) ELSE {_EMPTY} END""",
    "check_ship_type": f"""CASE WHEN (message_id = 19 OR (message_id = 24 AND part_number = 1))
      AND ship_type IS NOT NULL AND NOT ship_known THEN ['SHIP_TYPE_ENUM'] ELSE {_EMPTY} END""",
    "check_long_range": f"""CASE WHEN message_id = 27 AND nav_status IS NOT NULL AND NOT nav_known
      THEN ['NAV_STATUS_ENUM'] ELSE {_EMPTY} END""",
}

CHECK_SQL = {name: f"WITH {_KNOWN} SELECT {COORDS}, {expr} AS codes FROM r" for name, expr in CHECK_EXPRESSIONS.items()}

_VIOLATIONS = "list_concat(" + ", ".join(f"({e})" for e in CHECK_EXPRESSIONS.values()) + ")"

# Every decoded record with its violations and grade.
GRADED_CTE = f"""
{_KNOWN},
v AS (SELECT r.*, {_VIOLATIONS} AS violations FROM r),
g AS (SELECT v.*, CASE
    WHEN list_has_any(violations, ['MSG_ID_CONST', 'MMSI_FORMAT', 'MMSI_RANGE', 'LAT_RANGE', 'LON_RANGE']) THEN 'ERROR'
    WHEN len(violations) > 0 THEN 'WARN' ELSE 'GOOD' END AS record_quality FROM v),
rt AS (SELECT g.*,
    CASE WHEN received_timestamp BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(received_timestamp)
         ELSE arrival_ts END AS rec_time,
    CASE WHEN received_timestamp BETWEEN -62135596800 AND 253402300799 THEN received_timestamp
         ELSE CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) END AS event_sec
  FROM g),
kept AS (SELECT * FROM rt WHERE record_quality <> 'ERROR' AND NOT list_contains(violations, 'SOG_RANGE')),
pos AS (SELECT * FROM kept WHERE message_id IN (1, 2, 3, 18, 19, 27) AND latitude IS NOT NULL AND longitude IS NOT NULL)
"""

GRADE_RECORDS_SQL = f"WITH {GRADED_CTE} SELECT {COORDS}, message_id, mmsi, violations, record_quality FROM g"

QUALITY_FILTER_SQL = f"WITH {GRADED_CTE} SELECT {COORDS}, message_id, mmsi, record_quality, violations FROM kept"

ROUTE_BY_TYPE_SQL = f"""
SELECT {COORDS}, message_id, CASE
  WHEN message_id IN (1, 2, 3) THEN 'ais.type1' WHEN message_id = 5 THEN 'ais.type5'
  WHEN message_id IN (18, 19) THEN 'ais.type18' WHEN message_id = 24 THEN 'ais.type24'
  WHEN message_id = 27 THEN 'ais.type27' ELSE 'ais.router.dlq' END AS route
FROM decoded_reports
"""

HOUR_PARTITIONS_SQL = f"""
WITH t AS (SELECT {COORDS}, CASE WHEN received_timestamp BETWEEN -62135596800 AND 253402300799
    THEN to_timestamp(received_timestamp) ELSE arrival_ts END AS ts FROM decoded_reports)
SELECT {COORDS}, lpad(CAST(year(ts) AS VARCHAR), 4, '0') AS year, lpad(CAST(month(ts) AS VARCHAR), 2, '0') AS month,
  lpad(CAST(day(ts) AS VARCHAR), 2, '0') AS day, lpad(CAST(hour(ts) AS VARCHAR), 2, '0') AS hour FROM t
"""


def _share(cols):
    return "(" + " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in cols) + f") / {float(len(cols))}"


_CLASS_A = ["nav_status", "rate_of_turn_raw", "sog", "position_accuracy", "longitude", "latitude", "cog",
            "true_heading", "utc_second", "maneuver_indicator", "raim_flag"]
_STATIC = ["imo_number", "call_sign", "vessel_name", "ship_type", "dimension_to_bow", "dimension_to_stern",
           "dimension_to_port", "dimension_to_starboard", "position_fix_type", "eta_month", "eta_day", "eta_hour",
           "eta_minute", "draught", "destination", "dte_flag"]
_CLASS_B = ["sog", "position_accuracy", "longitude", "latitude", "cog", "true_heading", "utc_second", "cs_unit",
            "display_flag", "dsc_flag", "band_flag", "message22_flag", "assigned_mode", "raim_flag"]
_EXT = ["sog", "position_accuracy", "longitude", "latitude", "cog", "true_heading", "vessel_name", "ship_type"]
_AID = ["type_of_aids_to_nav", "vessel_name", "position_accuracy", "longitude", "latitude", "off_position"]
_PART_B = ["ship_type", "vendor_id", "call_sign", "dimension_to_bow", "dimension_to_stern", "dimension_to_port",
           "dimension_to_starboard"]
_LONG = ["position_accuracy", "raim_flag", "nav_status", "longitude", "latitude", "sog", "cog", "gnss_position_status"]

COMPLETENESS_EXPR = f"""CASE
  WHEN message_id = 24 AND part_number = 0 THEN {_share(["vessel_name"])}
  WHEN message_id = 24 THEN {_share(_PART_B)}
  WHEN message_id IN (1, 2, 3) THEN {_share(_CLASS_A)}
  WHEN message_id = 4 THEN {_share(["longitude", "latitude"])}
  WHEN message_id = 5 THEN {_share(_STATIC)}
  WHEN message_id IN (6, 8) THEN {_share(["asm_dac", "asm_fid", "binary_data"])}
  WHEN message_id = 9 THEN {_share(["sog", "cog", "longitude", "latitude"])}
  WHEN message_id IN (12, 14) THEN {_share(["safety_text"])}
  WHEN message_id = 17 THEN {_share(["longitude", "latitude"])}
  WHEN message_id = 18 THEN {_share(_CLASS_B)}
  WHEN message_id = 19 THEN {_share(_EXT)}
  WHEN message_id = 21 THEN {_share(_AID)}
  WHEN message_id = 27 THEN {_share(_LONG)}
  ELSE 1.0 END"""

COMPLETENESS_SCORE_SQL = f"""
SELECT * FROM (SELECT {COORDS}, message_id, mmsi, {COMPLETENESS_EXPR} AS completeness FROM decoded_reports)
WHERE completeness >= 0.7
"""

_ORDER = "arrival_ts, source_topic, source_partition, source_offset"

LATEST_VESSEL_STATE_SQL = f"""
WITH {GRADED_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY event_sec DESC, arrival_ts DESC,
    source_topic DESC, source_partition DESC, source_offset DESC) AS rn,
  count(*) OVER (PARTITION BY mmsi) AS reports FROM pos)
SELECT mmsi, to_timestamp(event_sec) AS event_ts, message_id, latitude, longitude, sog, cog, true_heading, nav_status,
  source_topic, reports FROM ranked WHERE rn = 1
"""

TRACK_DOWNSAMPLE_SQL = f"""
WITH {GRADED_CTE},
b AS (SELECT *, CAST(floor(event_sec / 300) * 300 AS BIGINT) AS bucket FROM pos),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mmsi, bucket ORDER BY event_sec, {_ORDER}) AS rn,
  count(*) OVER (PARTITION BY mmsi, bucket) AS reports FROM b)
SELECT mmsi, to_timestamp(bucket) AS bucket_start, to_timestamp(event_sec) AS event_ts, latitude, longitude, sog, cog, reports
FROM ranked WHERE rn = 1
"""

VOYAGE_SESSIONS_SQL = f"""
WITH {GRADED_CTE},
o AS (SELECT *, lag(event_sec) OVER (PARTITION BY mmsi ORDER BY event_sec, {_ORDER}) AS prev FROM pos),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_sec - prev >= 1800 THEN 1 ELSE 0 END)
    OVER (PARTITION BY mmsi ORDER BY event_sec, {_ORDER} ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT mmsi, to_timestamp(min(event_sec)) AS session_start, to_timestamp(max(event_sec)) AS session_end,
  count(*) AS reports,
  arg_min(latitude, (event_sec, arrival_ts, source_topic, source_partition, source_offset)) AS start_latitude,
  arg_min(longitude, (event_sec, arrival_ts, source_topic, source_partition, source_offset)) AS start_longitude,
  arg_max(latitude, (event_sec, arrival_ts, source_topic, source_partition, source_offset)) AS end_latitude,
  arg_max(longitude, (event_sec, arrival_ts, source_topic, source_partition, source_offset)) AS end_longitude
FROM s GROUP BY mmsi, sid
"""

REPORTING_GAPS_SQL = """
WITH e AS (SELECT DISTINCT mmsi, CASE WHEN received_timestamp BETWEEN -62135596800 AND 253402300799 THEN received_timestamp
    ELSE CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) END AS ev
  FROM decoded_reports WHERE mmsi IS NOT NULL AND message_id IN (1, 2, 3, 18, 19, 27)),
l AS (SELECT mmsi, ev, lag(ev) OVER (PARTITION BY mmsi ORDER BY ev) AS prev FROM e)
SELECT mmsi, to_timestamp(prev) AS gap_start, to_timestamp(ev) AS gap_end, ev - prev AS gap_seconds
FROM l WHERE ev - prev >= 21600
"""

_TEXT = "nullif(trim(regexp_replace(trim({c}, ' '), '@+$', ''), ' '), '')"

VESSEL_STATIC_PROFILE_SQL = f"""
WITH r AS (SELECT mmsi, arrival_ts, source_topic, source_partition, source_offset,
    {_TEXT.format(c="vessel_name")} AS vessel_name, {_TEXT.format(c="call_sign")} AS call_sign, imo_number, ship_type,
    dimension_to_bow, dimension_to_stern, dimension_to_port, dimension_to_starboard,
    {_TEXT.format(c="destination")} AS destination
  FROM decoded_reports WHERE mmsi IS NOT NULL AND message_id IN (5, 19, 24))
SELECT mmsi,
  {", ".join(f"arg_max({c}, ({_ORDER})) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in
             ["vessel_name", "call_sign", "imo_number", "ship_type", "dimension_to_bow", "dimension_to_stern",
              "dimension_to_port", "dimension_to_starboard", "destination"])},
  max(arrival_ts) AS last_static_ts
FROM r GROUP BY mmsi
"""

CHATTY_VESSELS_TOPK_SQL = """
WITH d AS (SELECT CAST(CASE WHEN received_timestamp BETWEEN -62135596800 AND 253402300799
      THEN to_timestamp(received_timestamp) ELSE arrival_ts END AS DATE) AS day, mmsi
    FROM decoded_reports WHERE mmsi IS NOT NULL),
c AS (SELECT day, mmsi, count(*) AS records FROM d GROUP BY day, mmsi),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY records DESC, mmsi) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, mmsi, records FROM r WHERE rank <= 10
"""

VIOLATION_COUNTS_DAILY_SQL = f"""
WITH {GRADED_CTE},
x AS (SELECT CAST(rec_time AS DATE) AS day, message_id, {COORDS}, UNNEST(violations) AS code FROM rt)
SELECT day, message_id, code, count(*) AS occurrences,
  count(DISTINCT (source_topic, source_partition, source_offset)) AS records
FROM x GROUP BY day, message_id, code
"""

DENSITY_GRID_HOURLY_SQL = f"""
WITH {GRADED_CTE}
SELECT date_trunc('hour', rec_time) AS hour_start, floor(latitude * 10) / 10 AS cell_lat,
  floor(longitude * 10) / 10 AS cell_lon, count(*) AS records, count(DISTINCT mmsi) AS vessels
FROM kept WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2, 3
"""

IDENTITY_CONFLICTS_SQL = """
WITH r AS (SELECT mmsi, nullif(upper(regexp_replace(trim(regexp_replace(vessel_name, '@+$', ''), ' '), '\\s+', ' ', 'g')), '') AS n
  FROM decoded_reports WHERE mmsi IS NOT NULL AND message_id IN (5, 19, 24) AND vessel_name IS NOT NULL)
SELECT mmsi, CAST(count(DISTINCT n) AS BIGINT) AS name_count, list_sort(list_distinct(list(n))) AS names, count(*) AS reports
FROM r GROUP BY mmsi HAVING count(DISTINCT n) >= 2
"""

UPSERT_GOLD_SQL = f"""
WITH {GRADED_CTE},
cand AS (SELECT mmsi, to_timestamp(event_sec) AS event_ts, message_id, latitude, longitude, sog, cog, true_heading,
    nav_status, source_topic, source_station, record_quality, {COMPLETENESS_EXPR} AS completeness,
    arrival_ts AS updated_at, 1 AS is_new, source_partition, source_offset FROM pos),
newrows AS (SELECT * FROM cand WHERE completeness >= 0.7),
allrows AS (SELECT mmsi, event_ts, message_id, latitude, longitude, sog, cog, true_heading, nav_status, source_topic,
    source_station, record_quality, completeness, updated_at, 0 AS is_new, NULL AS source_partition,
    NULL AS source_offset FROM gold_positions
  UNION ALL SELECT * FROM newrows),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mmsi, event_ts ORDER BY updated_at DESC, is_new DESC,
    source_topic DESC, source_partition DESC NULLS LAST, source_offset DESC NULLS LAST) AS rn FROM allrows)
SELECT mmsi, event_ts, message_id, latitude, longitude, sog, cog, true_heading, nav_status, source_topic,
  source_station, record_quality, completeness, updated_at FROM ranked WHERE rn = 1
"""

ENRICH_VESSELS_SQL = f"""
WITH r AS (SELECT {COORDS}, mmsi, CASE WHEN received_timestamp BETWEEN -62135596800 AND 253402300799
    THEN to_timestamp(received_timestamp) ELSE arrival_ts END AS t FROM decoded_reports),
m AS (SELECT r.*, v.registration_id, trim(v.vessel_name, ' ') AS registered_name, v.imo, v.call_sign, v.flag_state,
    v.ship_type, v.length_m, v.beam_m, v.owner_name,
    row_number() OVER (PARTITION BY r.source_topic, r.source_partition, r.source_offset
                       ORDER BY v.valid_from DESC, v.registration_id) AS rn
  FROM r LEFT JOIN vessel_registry v ON v.mmsi = r.mmsi AND v.valid_from <= r.t AND (v.valid_to IS NULL OR r.t < v.valid_to))
SELECT {COORDS}, mmsi, registration_id, registered_name, imo, call_sign, flag_state, ship_type, length_m, beam_m,
  owner_name FROM m WHERE rn = 1
"""

FEED_GAPS_SQL = """
WITH h AS (SELECT DISTINCT source_topic, date_trunc('hour', CASE WHEN received_timestamp BETWEEN -62135596800 AND 253402300799
    THEN to_timestamp(received_timestamp) ELSE arrival_ts END) AS hour_start FROM decoded_reports),
b AS (SELECT min(hour_start) AS lo, max(hour_start) AS hi FROM h),
grid AS (SELECT t.source_topic, UNNEST(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS hour_start
  FROM (SELECT DISTINCT source_topic FROM h) t, b)
SELECT g.source_topic, g.hour_start FROM grid g ANTI JOIN h USING (source_topic, hour_start)
"""

# Class B static parts in runs of alternating sides; odd run positions
# (1-based even) complete a pair with the part before them.
_PART_RUNS = """
p AS (SELECT *, coalesce(mmsi, 0) AS k, CASE WHEN part_number = 0 THEN 'A' ELSE 'B' END AS side
  FROM decoded_reports WHERE message_id = 24 AND part_number IS NOT NULL),
l AS (SELECT *, lag(side) OVER w AS prev_side, lag(epoch_us(arrival_ts)) OVER w AS prev_t,
    lead(side) OVER w AS next_side, lead(epoch_us(arrival_ts)) OVER w AS next_t,
    lag(source_topic) OVER w AS p_topic, lag(source_partition) OVER w AS p_partition,
    lag(source_offset) OVER w AS p_offset, lag(vessel_name) OVER w AS p_name, lag(mmsi) OVER w AS p_mmsi,
    lag(repeat_indicator) OVER w AS p_repeat, lag(source_station) OVER w AS p_station,
    lag(received_timestamp) OVER w AS p_received, lag(ship_type) OVER w AS p_ship_type,
    lag(call_sign) OVER w AS p_call_sign, lag(vendor_id) OVER w AS p_vendor, lag(dimension_to_bow) OVER w AS p_bow,
    lag(dimension_to_stern) OVER w AS p_stern, lag(dimension_to_port) OVER w AS p_port,
    lag(dimension_to_starboard) OVER w AS p_starboard
  FROM p WINDOW w AS (PARTITION BY k ORDER BY arrival_ts, source_topic, source_partition, source_offset)),
r AS (SELECT *, sum(CASE WHEN prev_side IS NOT NULL AND prev_side <> side AND epoch_us(arrival_ts) - prev_t < 300000000
      THEN 0 ELSE 1 END) OVER (PARTITION BY k ORDER BY arrival_ts, source_topic, source_partition, source_offset
      ROWS UNBOUNDED PRECEDING) AS run FROM l),
q AS (SELECT *, row_number() OVER (PARTITION BY k, run ORDER BY arrival_ts, source_topic, source_partition,
    source_offset) AS pos, count(*) OVER (PARTITION BY k, run) AS run_len FROM r)
"""

PAIR_STATIC_PARTS_SQL = f"""
WITH {_PART_RUNS}
SELECT {COORDS}, k AS mmsi,
  CASE WHEN side = 'A' THEN source_topic ELSE p_topic END AS a_topic,
  CASE WHEN side = 'A' THEN source_partition ELSE p_partition END AS a_partition,
  CASE WHEN side = 'A' THEN source_offset ELSE p_offset END AS a_offset,
  CASE WHEN side = 'A' THEN p_topic ELSE source_topic END AS b_topic,
  CASE WHEN side = 'A' THEN p_partition ELSE source_partition END AS b_partition,
  CASE WHEN side = 'A' THEN p_offset ELSE source_offset END AS b_offset
FROM q WHERE pos % 2 = 0
"""

UNPAIRED_STATIC_PARTS_SQL = f"""
WITH {_PART_RUNS}
SELECT {COORDS}, k AS mmsi, side, CASE WHEN next_t IS NULL THEN 'open'
  WHEN next_t - epoch_us(arrival_ts) >= 300000000 THEN 'expired' ELSE 'replaced' END AS reason
FROM q WHERE pos % 2 = 1 AND pos = run_len
"""

MERGE_STATIC_PARTS_SQL = f"""
WITH {_PART_RUNS},
m AS (SELECT *, side = 'A' AS this_a FROM q WHERE pos % 2 = 0)
SELECT {COORDS},
  CASE WHEN this_a THEN source_topic ELSE p_topic END AS topic, 24 AS message_id, true AS type24_joined,
  CAST(NULL AS INTEGER) AS part_number,
  CASE WHEN this_a THEN mmsi ELSE p_mmsi END AS mmsi,
  CASE WHEN this_a THEN repeat_indicator ELSE p_repeat END AS repeat_indicator,
  CASE WHEN this_a THEN vessel_name ELSE p_name END AS vessel_name,
  CASE WHEN this_a THEN coalesce(source_station, p_station) ELSE coalesce(p_station, source_station) END AS source_station,
  CASE WHEN this_a THEN coalesce(received_timestamp, p_received) ELSE coalesce(p_received, received_timestamp) END
    AS received_timestamp,
  CASE WHEN this_a THEN p_ship_type ELSE ship_type END AS ship_type,
  CASE WHEN this_a THEN p_call_sign ELSE call_sign END AS call_sign,
  CASE WHEN this_a THEN p_vendor ELSE vendor_id END AS vendor_id,
  CASE WHEN this_a THEN p_bow ELSE dimension_to_bow END AS dimension_to_bow,
  CASE WHEN this_a THEN p_stern ELSE dimension_to_stern END AS dimension_to_stern,
  CASE WHEN this_a THEN p_port ELSE dimension_to_port END AS dimension_to_port,
  CASE WHEN this_a THEN p_starboard ELSE dimension_to_starboard END AS dimension_to_starboard
FROM m
"""

DEAD_LETTER_ERROR_MIX_SQL = """
WITH d AS (SELECT value, arg_min(published_ts, dlq_offset) AS published_ts FROM dead_letter_log GROUP BY value),
p AS (SELECT *, CASE WHEN value IS NULL OR NOT json_valid(value) THEN false
    WHEN json_type(value) <> 'OBJECT' THEN false
    ELSE coalesce(json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT'), false) END AS ok FROM d)
SELECT
  CASE WHEN ok THEN coalesce(json_extract_string(value, '$.topic'), '(none)') ELSE '(unreadable)' END AS topic,
  CASE WHEN ok THEN CAST(to_timestamp(CAST(json_extract(value, '$.ts') AS BIGINT) / 1000.0) AS DATE)
       ELSE CAST(published_ts AS DATE) END AS day,
  CASE WHEN ok THEN coalesce(json_extract_string(value, '$.error'), '(none)') ELSE '(unreadable)' END AS error,
  count(*) AS letters,
  sum(CASE WHEN ok AND json_type(value, '$.lines') = 'ARRAY' THEN json_array_length(value, '$.lines') ELSE 0 END) AS lines
FROM p GROUP BY 1, 2, 3
"""

# Query name -> SQL stating its result.
EXPECTED_SQL = {
    "code_tables": CODE_TABLES_SQL,
    **CHECK_SQL,
    "grade_records": GRADE_RECORDS_SQL,
    "quality_filter": QUALITY_FILTER_SQL,
    "route_by_type": ROUTE_BY_TYPE_SQL,
    "hour_partitions": HOUR_PARTITIONS_SQL,
    "completeness_score": COMPLETENESS_SCORE_SQL,
    "latest_vessel_state": LATEST_VESSEL_STATE_SQL,
    "track_downsample": TRACK_DOWNSAMPLE_SQL,
    "voyage_sessions": VOYAGE_SESSIONS_SQL,
    "reporting_gaps": REPORTING_GAPS_SQL,
    "vessel_static_profile": VESSEL_STATIC_PROFILE_SQL,
    "chatty_vessels_topk": CHATTY_VESSELS_TOPK_SQL,
    "violation_counts_daily": VIOLATION_COUNTS_DAILY_SQL,
    "density_grid_hourly": DENSITY_GRID_HOURLY_SQL,
    "identity_conflicts": IDENTITY_CONFLICTS_SQL,
    "upsert_gold": UPSERT_GOLD_SQL,
    "enrich_vessels": ENRICH_VESSELS_SQL,
    "feed_gaps": FEED_GAPS_SQL,
    "pair_static_parts": PAIR_STATIC_PARTS_SQL,
    "unpaired_static_parts": UNPAIRED_STATIC_PARTS_SQL,
    "merge_static_parts": MERGE_STATIC_PARTS_SQL,
    "dead_letter_error_mix": DEAD_LETTER_ERROR_MIX_SQL,
}

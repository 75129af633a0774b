"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is a complete query over the landed tables, registered as
views named ``event_messages``, ``result_messages``, ``feed_lines``,
``event_results`` and ``lot_layout``.  The SQL is written independently of the Spark operators:
the state machine here is a plain single-level window per plate (and per
location for the boards), so comparing the two checks the chunked scans.
Times are returned as UTC timestamps without zone.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-03-29 00:00:00'"
SINCE = "TIMESTAMP '2025-03-01 00:00:00'"

# Camera events: one row per message, the five fields of JSON objects only.
_DECODED = r"""
msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_messages
),
txt AS (
  SELECT "partition", "offset", value, timezone('UTC', "timestamp") AS arrival_time,
         try(decode(value)) AS t
  FROM msgs
),
obj AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM txt
),
decoded AS (
  SELECT "partition", "offset", arrival_time, value, j,
         j->>'$.timestamp' AS "timestamp",
         CASE WHEN json_type(j, '$.timestamp_unix') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j->>'$.timestamp_unix' AS BIGINT) END AS timestamp_unix,
         j->>'$.license_plate' AS license_plate,
         j->>'$.location' AS location,
         j->>'$.status_code' AS status_code
  FROM obj
),
timed AS (
  SELECT *,
         CASE WHEN timestamp_unix >= 946684800 AND timestamp_unix < 4102444800
                THEN make_timestamp(timestamp_unix * 1000000)
              WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') - INTERVAL 7 HOUR
         END AS event_time
  FROM decoded
),
valid AS (
  SELECT "partition", "offset", event_time, CAST(epoch(event_time) AS BIGINT) AS timestamp_unix,
         license_plate, location, status_code, "timestamp", arrival_time
  FROM timed
  WHERE license_plate IS NOT NULL AND location IS NOT NULL AND status_code IS NOT NULL
    AND event_time IS NOT NULL
)"""

DECODE_EVENTS = f"""WITH {_DECODED}
SELECT "partition", "offset", "timestamp", timestamp_unix, license_plate, location, status_code FROM decoded
"""

VALID_EVENTS = f"""WITH {_DECODED}
SELECT "partition", "offset", event_time, timestamp_unix, license_plate, location, status_code, "timestamp"
FROM valid
"""

REJECTED_EVENTS = f"""WITH {_DECODED}
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN j IS NULL THEN 'bad_json'
            WHEN license_plate IS NULL OR location IS NULL OR status_code IS NULL THEN 'missing_field'
            ELSE 'no_time' END AS reason,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS raw
FROM timed
WHERE NOT (license_plate IS NOT NULL AND location IS NOT NULL AND status_code IS NOT NULL
           AND event_time IS NOT NULL)
"""

# The state machine as single-level windows over each plate's ordered events.
_LIFECYCLE = _DECODED + r""",
seq AS (
  SELECT *, row_number() OVER (PARTITION BY license_plate ORDER BY event_time, "offset", "partition") AS rn
  FROM valid
),
pre AS (
  SELECT *,
    max(CASE WHEN status_code = 'EXITING' THEN rn END) OVER wb AS last_x,
    max(CASE WHEN status_code IN ('ENTERING', 'PARKED') THEN rn END) OVER wb AS last_ep,
    last_value(CASE WHEN status_code IN ('PARKED', 'MOVING', 'EXITING') THEN status_code END IGNORE NULLS)
      OVER wb AS prev_pmx
  FROM seq
  WINDOW wb AS (PARTITION BY license_plate ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
act AS (
  SELECT *,
    CASE WHEN status_code = 'ENTERING' AND NOT is_open THEN 'vehicle_entered'
         WHEN status_code = 'PARKED' AND is_rs THEN 'vehicle_parked'
         WHEN status_code = 'PARKED' THEN 'parking_updated'
         WHEN status_code = 'MOVING' AND is_open THEN 'vehicle_moving'
         WHEN status_code = 'EXITING' AND is_open THEN 'vehicle_exiting' END AS action
  FROM (
    SELECT *,
      coalesce(last_ep > coalesce(last_x, 0), false) AS is_open,
      status_code = 'PARKED' AND coalesce(prev_pmx, '') <> 'PARKED' AS is_rs
    FROM pre)
),
st AS (
  SELECT *,
    max(CASE WHEN is_rs THEN rn END) OVER wu AS rs_rn,
    last_value(CASE WHEN is_rs THEN event_time END IGNORE NULLS) OVER wu AS rs_t
  FROM act
  WINDOW wu AS (PARTITION BY license_plate ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
priced AS (
  SELECT *,
    CASE WHEN rs_rn > coalesce(last_x, 0) THEN rs_t END AS start_t,
    CASE WHEN status_code = 'PARKED' THEN
      CASE WHEN is_rs THEN 1 ELSE CAST(ceil((epoch(event_time) - epoch(rs_t)) / 600.0) AS INTEGER) END END AS p_blocks
  FROM st
),
moved AS (
  SELECT *,
    max(CASE WHEN status_code = 'PARKED' THEN rn END) OVER wb AS lp_rn,
    last_value(p_blocks IGNORE NULLS) OVER wb AS lp_blocks
  FROM priced
  WINDOW wb AS (PARTITION BY license_plate ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
lifecycle AS (
  SELECT "partition", "offset", event_time AS "timestamp", timestamp_unix, license_plate, location,
         status_code AS status, action,
         CASE WHEN action IN ('vehicle_entered', 'vehicle_parked') OR start_t IS NULL THEN 0.0
              ELSE (epoch(event_time) - epoch(start_t)) / 60.0 END AS parked_duration_minutes,
         CAST(CASE WHEN action = 'vehicle_entered' THEN 0
              WHEN action IN ('vehicle_parked', 'parking_updated') THEN p_blocks
              WHEN action = 'vehicle_moving' THEN CASE WHEN lp_rn > coalesce(last_x, 0) THEN lp_blocks ELSE 0 END
              WHEN start_t IS NULL THEN 0
              ELSE CAST(ceil((epoch(event_time) - epoch(start_t)) / 600.0) AS INTEGER) END AS INTEGER)
           AS parked_blocks,
         'vehicle_event' AS event_type,
         rn, last_x, start_t, event_time, status_code
  FROM moved
  WHERE action IS NOT NULL
)"""

VEHICLE_LIFECYCLE = f"""WITH {_LIFECYCLE}
SELECT "partition", "offset", "timestamp", timestamp_unix, license_plate, location, status, action,
       parked_duration_minutes, parked_blocks, CAST(parked_blocks AS BIGINT) * 10000 AS total_cost, event_type
FROM lifecycle
"""


def _action_rows(action: str) -> str:
    return f"""WITH {_LIFECYCLE}
SELECT "partition", "offset", "timestamp", license_plate, location, status, action, parked_duration_minutes,
       parked_blocks, CAST(parked_blocks AS BIGINT) * 10000 AS total_cost
FROM lifecycle WHERE action = '{action}'
"""


VEHICLE_ENTRIES = _action_rows("vehicle_entered")
PARKING_STARTS = _action_rows("vehicle_parked")
PARKING_UPDATES = _action_rows("parking_updated")
VEHICLE_MOVES = _action_rows("vehicle_moving")
EXIT_CHARGES = _action_rows("vehicle_exiting")

COMPLETED_VISIT_COSTS = f"""WITH {_LIFECYCLE}
SELECT "partition", "offset", license_plate, "timestamp" AS exit_time, location,
       parked_duration_minutes AS parked_minutes, parked_blocks AS blocks,
       CAST(parked_blocks AS BIGINT) * 10000 AS cost
FROM lifecycle WHERE action = 'vehicle_exiting'
"""

DAILY_REVENUE = f"""WITH {_LIFECYCLE}
SELECT CAST("timestamp" + INTERVAL 7 HOUR AS DATE) AS day, count(*) AS exits,
       count(*) FILTER (WHERE parked_blocks > 0) AS paid_exits,
       CAST(sum(CAST(parked_blocks AS BIGINT) * 10000) AS BIGINT) AS revenue,
       count(DISTINCT license_plate) AS plates
FROM lifecycle WHERE action = 'vehicle_exiting' GROUP BY 1
"""

REVENUE_BY_ZONE = f"""WITH {_LIFECYCLE}
SELECT coalesce(l.zone, 'unknown') AS zone, count(*) AS exits,
       CAST(sum(CAST(parked_blocks AS BIGINT) * 10000) AS BIGINT) AS revenue,
       avg(parked_duration_minutes) AS avg_minutes
FROM lifecycle x LEFT JOIN lot_layout l ON x.location = l.location
WHERE action = 'vehicle_exiting' GROUP BY 1
"""

TOP_PLATES_BY_CHARGES = f"""WITH {_LIFECYCLE},
per AS (
  SELECT license_plate, count(*) AS exits, CAST(sum(CAST(parked_blocks AS BIGINT) * 10000) AS BIGINT) AS total_cost
  FROM lifecycle WHERE action = 'vehicle_exiting' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, exits DESC, license_plate COLLATE "C" ASC) AS INTEGER)
         AS rank, license_plate, exits, total_cost
FROM per ORDER BY rank LIMIT 10
"""

VEHICLE_STATE = f"""WITH {_LIFECYCLE.replace("FROM valid\n),", f"FROM valid WHERE event_time <= {AS_OF}\n),", 1)},
last AS (
  SELECT license_plate, arg_max(action, rn) AS action, arg_max(status, rn) AS status,
         arg_max(start_t, rn) AS parked_start_time, max("timestamp") AS last_update_time,
         arg_max(parked_blocks, rn) AS parked_blocks,
         arg_max(location, CASE WHEN action IN ('vehicle_entered', 'vehicle_parked', 'parking_updated')
                                THEN rn END) AS location
  FROM lifecycle GROUP BY 1
)
SELECT license_plate, location, status, parked_start_time, last_update_time, parked_blocks,
       CAST(parked_blocks AS BIGINT) * 10000 AS total_cost
FROM last WHERE action <> 'vehicle_exiting'
"""

IGNORED_EVENTS = _LIFECYCLE.replace("lifecycle AS (", "lifecycle_unused AS (", 1)
IGNORED_EVENTS = f"""WITH {IGNORED_EVENTS}
SELECT "partition", "offset", license_plate, event_time, status_code,
       CASE WHEN status_code NOT IN ('ENTERING', 'PARKED', 'MOVING', 'EXITING') THEN 'unknown_status'
            WHEN status_code = 'ENTERING' THEN 'repeated_entry' ELSE 'no_open_visit' END AS reason
FROM moved WHERE action IS NULL
"""

VISIT_SUMMARIES = f"""WITH {_LIFECYCLE},
v AS (
  SELECT license_plate, coalesce(last_x, 0) AS visit_key, min(rn) AS first_rn,
         min(CASE WHEN action = 'vehicle_entered' THEN "timestamp" END) AS entered_at,
         min(CASE WHEN action = 'vehicle_parked' THEN "timestamp" END) AS first_parked_at,
         max(CASE WHEN action = 'vehicle_exiting' THEN "timestamp" END) AS exited_at,
         max(CASE WHEN action = 'vehicle_exiting' THEN location END) AS exit_location,
         count(*) AS "rows",
         count(*) FILTER (WHERE action = 'vehicle_parked') AS parking_starts,
         max(CASE WHEN action = 'vehicle_exiting' THEN parked_blocks END) AS blocks
  FROM lifecycle GROUP BY 1, 2
)
SELECT license_plate, CAST(row_number() OVER (PARTITION BY license_plate ORDER BY first_rn) AS INTEGER) AS visit_no,
       entered_at, first_parked_at, exited_at, exit_location, "rows", parking_starts, blocks,
       CAST(blocks AS BIGINT) * 10000 AS cost
FROM v
"""

SLOT_CHANGES = f"""WITH {_LIFECYCLE},
prev AS (
  SELECT *, lag(location) OVER (PARTITION BY license_plate ORDER BY rn) AS from_location FROM lifecycle
)
SELECT "partition", "offset", license_plate, "timestamp", from_location, location AS to_location
FROM prev WHERE action = 'parking_updated' AND from_location <> location
"""

PLATE_ACTIVITY = f"""WITH {_LIFECYCLE},
ev AS (
  SELECT license_plate, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
  FROM valid_once GROUP BY 1
),
lc AS (
  SELECT license_plate, count(*) AS acting,
         count(*) FILTER (WHERE action = 'vehicle_exiting') AS exits,
         coalesce(sum(CAST(parked_blocks AS BIGINT) * 10000) FILTER (WHERE action = 'vehicle_exiting'), 0) AS charged,
         count(DISTINCT coalesce(last_x, 0)) AS visits
  FROM lifecycle GROUP BY 1
)
SELECT ev.license_plate, events, coalesce(acting, 0) AS acting, coalesce(visits, 0) AS visits,
       coalesce(exits, 0) AS exits, CAST(coalesce(charged, 0) AS BIGINT) AS charged, first_seen, last_seen
FROM ev LEFT JOIN lc USING (license_plate)
""".replace("FROM valid_once", "FROM valid")

STATUS_MIX_DAILY = f"""WITH {_DECODED}
SELECT CAST(event_time + INTERVAL 7 HOUR AS DATE) AS day, status_code, count(*) AS events,
       status_code IN ('ENTERING', 'PARKED', 'MOVING', 'EXITING') AS known
FROM valid GROUP BY 1, 2
"""

UNKNOWN_LOCATIONS = f"""WITH {_DECODED}
SELECT location, count(*) AS events, count(DISTINCT license_plate) AS plates,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM valid WHERE location NOT IN (SELECT location FROM lot_layout) GROUP BY 1
"""

FEED_STATS = f"""WITH {_DECODED}
SELECT total, valid, total - valid AS rejected, first_time, last_time, span_seconds,
       CASE WHEN span_seconds > 0 THEN valid * 60.0 / span_seconds END AS events_per_minute
FROM (
  SELECT (SELECT count(*) FROM msgs) AS total, count(*) AS valid, min(event_time) AS first_time,
         max(event_time) AS last_time, CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS span_seconds
  FROM valid)
"""

PARTITION_COUNTS = """SELECT topic, "partition", count(DISTINCT "offset") AS messages, min("offset") AS first_offset,
       max("offset") + 1 AS high_water
FROM (SELECT topic, "partition", "offset" FROM event_messages
      UNION ALL SELECT topic, "partition", "offset" FROM result_messages)
GROUP BY 1, 2
"""

DUPLICATE_MESSAGES = """WITH msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_messages
)
SELECT key, decode(value) AS value_text, count(*) AS copies,
       min({'p': "partition", 'o': "offset"}).p AS first_partition,
       min({'p': "partition", 'o': "offset"}).o AS first_offset
FROM msgs WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY key, value HAVING count(*) >= 2
""".replace("decode(value) AS value_text", "try(decode(value)) AS value_text")

STALE_PLATE_EVENTS = f"""WITH {_DECODED},
m AS (
  SELECT *, max(event_time) OVER (PARTITION BY license_plate ORDER BY arrival_time, "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM valid
)
SELECT "partition", "offset", license_plate, event_time, newest_before FROM m WHERE newest_before > event_time
"""

LATE_EVENTS = f"""WITH {_DECODED},
m AS (
  SELECT *, max(event_time) OVER (ORDER BY epoch_us(arrival_time)
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM valid
)
SELECT "partition", "offset", license_plate, event_time, arrival_time, newest - INTERVAL 10 MINUTE AS watermark
FROM m WHERE event_time < newest - INTERVAL 10 MINUTE
"""

LATEST_PER_VEHICLE = f"""WITH {_DECODED}
SELECT date_trunc('minute', arrival_time) AS bucket, license_plate,
       arg_max("partition", {{'t': event_time, 'a': arrival_time, 'p': "partition", 'o': "offset"}}) AS "partition",
       arg_max("offset", {{'t': event_time, 'a': arrival_time, 'p': "partition", 'o': "offset"}}) AS "offset",
       max(event_time) AS event_time,
       arg_max(location, {{'t': event_time, 'a': arrival_time, 'p': "partition", 'o': "offset"}}) AS location,
       arg_max(status_code, {{'t': event_time, 'a': arrival_time, 'p': "partition", 'o': "offset"}}) AS status_code
FROM valid GROUP BY 1, 2
"""

FEED_LINE_EVENTS = r"""WITH lines AS (
  SELECT source_file, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS t
  FROM feed_lines
),
kept AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM lines WHERE NOT regexp_full_match(t, '\s*')
),
decoded AS (
  SELECT source_file, line_no, j->>'$.timestamp' AS "timestamp",
         CASE WHEN json_type(j, '$.timestamp_unix') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j->>'$.timestamp_unix' AS BIGINT) END AS timestamp_unix,
         j->>'$.license_plate' AS license_plate, j->>'$.location' AS location, j->>'$.status_code' AS status_code
  FROM kept
),
timed AS (
  SELECT *,
         CASE WHEN timestamp_unix >= 946684800 AND timestamp_unix < 4102444800
                THEN make_timestamp(timestamp_unix * 1000000)
              WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') - INTERVAL 7 HOUR
         END AS event_time
  FROM decoded
)
SELECT source_file, line_no, event_time, CAST(epoch(event_time) AS BIGINT) AS timestamp_unix, license_plate,
       location, status_code, "timestamp"
FROM timed
WHERE license_plate IS NOT NULL AND location IS NOT NULL AND status_code IS NOT NULL AND event_time IS NOT NULL
"""

# Result messages as the boards read them.
_RESULTS = r"""
rtxt AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS message_time, try(decode(value)) AS t
  FROM result_messages
),
robj AS (
  SELECT * FROM rtxt WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
),
rdec AS (
  SELECT "partition", "offset", message_time, t->>'$.timestamp' AS raw_timestamp,
    CASE WHEN regexp_full_match(t->>'$.timestamp',
                '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})')
           THEN timezone('UTC', TRY_CAST(t->>'$.timestamp' AS TIMESTAMPTZ))
         WHEN regexp_full_match(t->>'$.timestamp', '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
           THEN TRY_CAST(t->>'$.timestamp' AS TIMESTAMP) - INTERVAL 7 HOUR END AS "timestamp",
    CASE WHEN json_type(t, '$.timestamp_unix') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(t->>'$.timestamp_unix' AS BIGINT) ELSE 0 END AS timestamp_unix,
    CASE WHEN t->>'$.license_plate' IN ('None', 'nan', 'NaN') THEN '' ELSE coalesce(t->>'$.license_plate', '') END
      AS license_plate,
    CASE WHEN t->>'$.location' IN ('None', 'nan', 'NaN') THEN '' ELSE coalesce(t->>'$.location', '') END AS location,
    CASE WHEN t->>'$.status' IN ('None', 'nan', 'NaN') THEN '' ELSE coalesce(t->>'$.status', '') END AS status,
    CASE WHEN t->>'$.action' IN ('None', 'nan', 'NaN') THEN '' ELSE coalesce(t->>'$.action', '') END AS action,
    CASE WHEN json_type(t, '$.parked_duration_minutes') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              AND NOT isnan(CAST(t->>'$.parked_duration_minutes' AS DOUBLE))
         THEN CAST(t->>'$.parked_duration_minutes' AS DOUBLE) ELSE 0.0 END AS parked_duration_minutes,
    CASE WHEN json_type(t, '$.parked_blocks') IN ('BIGINT', 'UBIGINT')
         THEN coalesce(TRY_CAST(t->>'$.parked_blocks' AS INTEGER), 0) ELSE 0 END AS parked_blocks,
    CASE WHEN json_type(t, '$.total_cost') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(t->>'$.total_cost' AS BIGINT) ELSE 0 END AS total_cost,
    CASE WHEN t->>'$.event_type' IN ('None', 'nan', 'NaN') THEN '' ELSE coalesce(t->>'$.event_type', '') END
      AS event_type
  FROM robj
),
rclean AS (
  SELECT *,
    coalesce(nullif(regexp_extract(license_plate, '''([^''"]+)''|"([^''"]+)"', 1), ''),
             nullif(regexp_extract(license_plate, '''([^''"]+)''|"([^''"]+)"', 2), ''),
             regexp_replace(license_plate, '^[()''",]+|[()''",]+$', '', 'g')) AS clean_plate
  FROM rdec
),
vres AS (
  SELECT "partition", "offset", coalesce("timestamp", message_time) AS result_time, clean_plate AS license_plate,
         location, status, action, parked_duration_minutes, parked_blocks, total_cost,
         CASE WHEN event_type = '' THEN 'vehicle_event' ELSE event_type END AS event_type
  FROM rclean WHERE clean_plate <> '' AND location <> ''
),
vres2 AS (
  SELECT *, event_type IN ('vehicle_event', 'timer_event') AS applies FROM vres
)"""

CONFORM_RESULTS = f"""WITH {_RESULTS}
SELECT "partition", "offset", "timestamp", timestamp_unix, license_plate, location, status, action,
       parked_duration_minutes, parked_blocks, total_cost, event_type FROM rdec
"""

CLEAN_PLATES = f"""WITH {_RESULTS}
SELECT "partition", "offset", license_plate AS raw_plate, clean_plate AS license_plate FROM rclean
"""

PARSE_RESULT_TIME = f"""WITH {_RESULTS}
SELECT "partition", "offset", raw_timestamp, coalesce("timestamp", message_time) AS result_time,
       "timestamp" IS NULL AS from_message FROM rdec
"""

VALID_RESULTS = f"""WITH {_RESULTS}
SELECT "partition", "offset", result_time, license_plate, location, status, action, parked_duration_minutes,
       parked_blocks, total_cost, event_type, applies FROM vres2
"""

MESSAGES_PROCESSED = f"""WITH {_RESULTS}
SELECT count(*) AS messages_processed FROM vres2 WHERE result_time <= {AS_OF}
"""

# The board fold per location in view order.
_BOARD = _RESULTS + f""",
acting AS (
  SELECT *, row_number() OVER (PARTITION BY location
              ORDER BY result_time, CASE WHEN event_type = 'vehicle_event' THEN 0 ELSE 1 END, "offset", "partition")
              AS rn
  FROM vres2
  WHERE applies AND result_time <= {AS_OF}
    AND action IN ('vehicle_entered', 'vehicle_parked', 'parking_updated', 'periodic_update', 'vehicle_exiting')
),
withpred AS (
  SELECT *, lag(action) OVER w AS pred_action, lag(license_plate) OVER w AS pred_plate,
         lead(result_time) OVER w AS next_t
  FROM acting WINDOW w AS (PARTITION BY location ORDER BY rn)
),
opened AS (
  SELECT *, (action = 'vehicle_entered'
             OR (action <> 'vehicle_exiting' AND (pred_action IS NULL OR pred_action = 'vehicle_exiting'))) AS opens
  FROM withpred
),
sess AS (
  SELECT *, last_value(CASE WHEN opens THEN result_time END IGNORE NULLS)
              OVER (PARTITION BY location ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS session_start,
         max(rn) OVER (PARTITION BY location) AS last_rn
  FROM opened
),
slots AS (
  SELECT location, license_plate, CASE WHEN action = 'vehicle_entered' THEN 'ENTERING' ELSE 'PARKED' END AS status,
         session_start AS parked_start_time,
         CASE WHEN action = 'vehicle_entered' THEN 0.0 ELSE parked_duration_minutes END AS parked_duration_minutes,
         CASE WHEN action = 'vehicle_entered' THEN 0 ELSE parked_blocks END AS parked_blocks,
         CASE WHEN action = 'vehicle_entered' THEN 0 ELSE total_cost END AS total_cost,
         result_time AS last_update
  FROM sess WHERE rn = last_rn AND action <> 'vehicle_exiting'
),
fees AS (
  SELECT location, license_plate, status, parked_start_time,
    CASE WHEN status = 'PARKED' AND parked_start_time IS NOT NULL
         THEN (epoch({AS_OF}) - epoch(parked_start_time)) / 60.0 ELSE 0.0 END AS parked_duration_minutes,
    CAST(CASE WHEN status = 'PARKED' AND parked_start_time IS NOT NULL
         THEN CASE WHEN epoch({AS_OF}) - epoch(parked_start_time) > 0
                   THEN ceil((epoch({AS_OF}) - epoch(parked_start_time)) / 600.0) ELSE 1 END
         ELSE 0 END AS INTEGER) AS parked_blocks,
    last_update
  FROM slots
),
receipts AS (
  SELECT "partition", "offset", pred_plate AS license_plate, location, result_time AS exit_time,
         (epoch(result_time) - epoch(session_start)) / 60.0 AS final_duration_minutes,
         CAST(CASE WHEN epoch(result_time) - epoch(session_start) > 0
                   THEN ceil((epoch(result_time) - epoch(session_start)) / 600.0) ELSE 1 END AS INTEGER)
           AS final_blocks,
         license_plate AS exit_plate, total_cost AS reported_cost
  FROM sess WHERE action = 'vehicle_exiting' AND pred_action IS NOT NULL AND pred_action <> 'vehicle_exiting'
)"""

SLOT_SESSIONS = f"""WITH {_BOARD}
SELECT location, license_plate, status, parked_start_time, parked_duration_minutes, parked_blocks, total_cost,
       last_update FROM slots
"""

SLOT_MAP = f"""WITH {_BOARD}
SELECT location, license_plate, status, parked_duration_minutes, parked_blocks, total_cost FROM slots
"""

LIVE_FEES = f"""WITH {_BOARD}
SELECT location, license_plate, status, parked_start_time, parked_duration_minutes, parked_blocks,
       CAST(parked_blocks AS BIGINT) * 10000 AS total_cost, last_update FROM fees
"""

EXIT_RECEIPTS = f"""WITH {_BOARD}
SELECT "partition", "offset", license_plate, location, exit_time, final_duration_minutes, final_blocks,
       CAST(final_blocks AS BIGINT) * 10000 AS final_cost FROM receipts
"""

BILL_RECONCILIATION = f"""WITH {_BOARD}
SELECT "partition", "offset", location, exit_plate, license_plate AS occupant, exit_plate = license_plate
         AS same_vehicle, reported_cost, CAST(final_blocks AS BIGINT) * 10000 AS receipt_cost,
       CAST(final_blocks AS BIGINT) * 10000 - reported_cost AS difference FROM receipts
"""

VEHICLE_DIRECTORY = f"""WITH {_RESULTS},
pacting AS (
  SELECT *, row_number() OVER (PARTITION BY license_plate
              ORDER BY result_time, CASE WHEN event_type = 'vehicle_event' THEN 0 ELSE 1 END, "offset", "partition")
              AS rn,
         count(*) OVER (PARTITION BY license_plate) AS n
  FROM vres2
  WHERE applies AND result_time <= {AS_OF}
    AND action IN ('vehicle_entered', 'vehicle_parked', 'parking_updated', 'periodic_update', 'vehicle_exiting')
)
SELECT license_plate, location, CASE WHEN action = 'vehicle_entered' THEN 'ENTERING' ELSE 'PARKED' END AS status,
       CASE WHEN action = 'vehicle_entered' THEN 0.0 ELSE parked_duration_minutes END AS parked_duration_minutes,
       CASE WHEN action = 'vehicle_entered' THEN 0 ELSE parked_blocks END AS parked_blocks,
       CASE WHEN action = 'vehicle_entered' THEN 0 ELSE total_cost END AS total_cost,
       result_time AS last_update
FROM pacting WHERE rn = n AND action <> 'vehicle_exiting'
"""

OCCUPANCY = f"""WITH {_BOARD}
SELECT (SELECT count(*) FROM lot_layout) AS total_locations, count(*) AS occupied_count,
       (SELECT count(*) FROM lot_layout) - count(*) AS available_count FROM slots
"""

FREE_SLOTS = f"""WITH {_BOARD}
SELECT location, floor, slot, zone FROM lot_layout WHERE location NOT IN (SELECT location FROM slots)
"""

FLOOR_OCCUPANCY = f"""WITH {_BOARD}
SELECT l.floor, count(*) AS slots, count(s.location) AS occupied,
       count(*) FILTER (WHERE s.status = 'ENTERING') AS entering,
       count(*) FILTER (WHERE s.status = 'PARKED') AS parked,
       count(*) - count(s.location) AS free
FROM lot_layout l LEFT JOIN slots s ON l.location = s.location GROUP BY 1
"""

REPORTED_REVENUE = f"""WITH {_BOARD}
SELECT CAST(coalesce(sum(total_cost), 0) AS BIGINT) AS total_revenue FROM slots
"""

LIVE_REVENUE = f"""WITH {_BOARD}
SELECT CAST(coalesce(sum(CAST(parked_blocks AS BIGINT) * 10000) FILTER (WHERE status = 'PARKED'), 0) AS BIGINT)
         AS total_revenue FROM fees
"""

SLOT_TURNOVER = f"""WITH {_BOARD}
SELECT location,
       count(*) FILTER (WHERE action <> 'vehicle_exiting'
                        AND (pred_action IS NULL OR pred_action = 'vehicle_exiting')) AS sessions,
       count(*) FILTER (WHERE action = 'vehicle_entered') AS entries,
       count(*) FILTER (WHERE action = 'vehicle_exiting' AND pred_action IS NOT NULL
                        AND pred_action <> 'vehicle_exiting') AS receipts,
       CAST(coalesce(sum(CASE WHEN action = 'vehicle_exiting' AND pred_action IS NOT NULL
                               AND pred_action <> 'vehicle_exiting'
                          THEN CASE WHEN epoch(result_time) - epoch(session_start) > 0
                                    THEN ceil((epoch(result_time) - epoch(session_start)) / 600.0) ELSE 1 END
                               * 10000 END), 0) AS BIGINT) AS billed,
       arg_max(action, rn) <> 'vehicle_exiting' AS occupied_now
FROM sess GROUP BY 1
"""

HOURLY_OCCUPANCY = f"""WITH {_BOARD},
hours AS (
  SELECT unnest(generate_series({SINCE}, {AS_OF} - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour
),
held AS (
  SELECT h.hour, s.location, s.action
  FROM hours h JOIN sess s
    ON s.result_time <= h.hour AND (s.next_t IS NULL OR s.next_t > h.hour)
  WHERE s.action <> 'vehicle_exiting'
)
SELECT h.hour, count(held.location) AS occupied,
       count(*) FILTER (WHERE held.action = 'vehicle_entered') AS entering,
       count(*) FILTER (WHERE held.action IN ('vehicle_parked', 'parking_updated', 'periodic_update')) AS parked,
       count(*) FILTER (WHERE held.location IS NOT NULL
                        AND held.location NOT IN (SELECT location FROM lot_layout)) AS outside
FROM hours h LEFT JOIN held ON h.hour = held.hour GROUP BY 1
"""

HOURLY_REVENUE_PROFILE = f"""WITH {_LIFECYCLE}
SELECT CAST(hour("timestamp" + INTERVAL 7 HOUR) AS INTEGER) AS hour_of_day, count(*) AS exits,
       CAST(sum(CAST(parked_blocks AS BIGINT) * 10000) AS BIGINT) AS revenue,
       avg(parked_duration_minutes) AS avg_minutes
FROM lifecycle WHERE action = 'vehicle_exiting' GROUP BY 1
"""

BILLED_BLOCKS_HISTOGRAM = f"""WITH {_LIFECYCLE}
SELECT parked_blocks AS blocks, count(*) AS exits, CAST(sum(CAST(parked_blocks AS BIGINT) * 10000) AS BIGINT) AS revenue
FROM lifecycle WHERE action = 'vehicle_exiting' GROUP BY 1
"""

PLATE_ALIASES = f"""WITH {_DECODED}, plates AS (
  SELECT upper(rtrim(replace(replace(license_plate, '-', ''), '–', ''), ' ')) AS plate_form, license_plate, count(*) AS events
  FROM valid GROUP BY license_plate),
totals AS (SELECT plate_form, count(*) AS group_plates, CAST(sum(events) AS BIGINT) AS group_events FROM plates GROUP BY plate_form)
SELECT plate_form, license_plate, events, group_plates, group_events
FROM plates JOIN totals USING (plate_form) WHERE group_plates > 1"""

PLATE_FORMAT_ISSUES = f"""WITH {_DECODED}
SELECT CASE WHEN license_plate = '' THEN 'empty'
            WHEN regexp_matches(license_plate, '\\s$') THEN 'trailing_space'
            WHEN contains(license_plate, '–') THEN 'en_dash'
            WHEN regexp_matches(license_plate, '[a-z]') THEN 'lower_case'
            WHEN regexp_full_match(license_plate, '[0-9]{{2}}[A-Z]{{1,2}}[0-9]{{5}}') THEN 'no_dash'
            ELSE 'other' END AS issue,
       count(*) AS events, count(DISTINCT license_plate) AS plates, min(license_plate) AS example
FROM valid WHERE NOT regexp_full_match(license_plate, '[0-9]{{2}}[A-Z]{{1,2}}-[0-9]{{5}}')
GROUP BY 1
"""

DURATION_LABELS = f"""WITH {_BOARD}
SELECT location, parked_duration_minutes,
       CASE WHEN parked_duration_minutes < 60
            THEN CAST(CAST(floor(parked_duration_minutes + 0.5) AS BIGINT) AS VARCHAR) || ' phút'
            ELSE CAST(CAST(floor(parked_duration_minutes / 60) AS BIGINT) AS VARCHAR) || 'h '
                 || CAST(CAST(floor(parked_duration_minutes - 60 * floor(parked_duration_minutes / 60) + 0.5)
                              AS BIGINT) AS VARCHAR) || ' phút' END AS duration_label
FROM fees
"""

MONEY_LABELS = f"""WITH {_BOARD}
SELECT location, CAST(parked_blocks AS BIGINT) * 10000 AS total_cost,
       replace(format('{{:,}}', CAST(parked_blocks AS BIGINT) * 10000), ',', '.') AS dots_label,
       format('{{:,}}', CAST(parked_blocks AS BIGINT) * 10000) AS commas_label
FROM fees
"""

OCCUPIED_TABLE = f"""WITH {_BOARD}
SELECT CAST(row_number() OVER (ORDER BY location COLLATE "C") AS INTEGER) AS rank, location, license_plate,
       parked_duration_minutes, parked_blocks, total_cost
FROM slots
"""

PARKED_TABLE = f"""WITH {_BOARD}
SELECT CAST(row_number() OVER (ORDER BY location COLLATE "C") AS INTEGER) AS rank, location, license_plate,
       parked_start_time, parked_duration_minutes, parked_blocks, CAST(parked_blocks AS BIGINT) * 10000 AS total_cost
FROM fees WHERE status = 'PARKED'
"""

LOT_GRID = f"""WITH {_BOARD}
SELECT l.location, l.floor, l.slot, CAST(row_number() OVER (ORDER BY l.floor, l.slot) AS INTEGER) AS grid_order,
       f.location IS NOT NULL AS occupied, f.license_plate, f.status, f.parked_duration_minutes, f.parked_blocks,
       CAST(f.parked_blocks AS BIGINT) * 10000 AS total_cost
FROM lot_layout l LEFT JOIN fees f ON l.location = f.location
"""

SLOT_LABELS = f"""WITH {_BOARD}
SELECT l.location,
       CASE WHEN s.location IS NOT NULL THEN coalesce(substr(s.license_plate, 1, 10), 'N/A') END AS plate_label,
       CASE WHEN s.location IS NOT NULL THEN printf('%.1f', s.parked_duration_minutes) || ' phút' END
         AS minutes_label,
       CASE WHEN s.location IS NOT NULL THEN format('{{:,}}', s.total_cost) || ' đ' END AS cost_label,
       CASE WHEN s.location IS NULL THEN 'TRỐNG' END AS marker
FROM lot_layout l LEFT JOIN slots s ON l.location = s.location
"""

ACTIVITY_LOG = f"""WITH {_BOARD}
SELECT "partition", "offset", result_time,
       '[' || strftime(result_time + INTERVAL 7 HOUR, '%H:%M:%S') || '] ' ||
       CASE WHEN action = 'vehicle_entered' THEN 'Xe ' || license_plate || ' vào tại ' || location
            WHEN action IN ('vehicle_parked', 'parking_updated', 'periodic_update')
              THEN 'Cập nhật: ' || license_plate || ' tại ' || location || ' - '
                   || printf('%.1f', parked_duration_minutes) || ' phút - ' || format('{{:,}}', total_cost) || ' VNĐ'
            ELSE 'Xe ' || pred_plate || ' ra khỏi ' || location END AS line
FROM sess
WHERE action <> 'vehicle_exiting' OR (pred_action IS NOT NULL AND pred_action <> 'vehicle_exiting')
"""

PERIODIC_UPDATES = f"""WITH {_LIFECYCLE},
nxt AS (
  SELECT *, lead(event_time) OVER (PARTITION BY license_plate ORDER BY rn) AS next_t FROM lifecycle
),
spans AS (
  SELECT license_plate, location, epoch(start_t) AS s,
         greatest(epoch(event_time), epoch({SINCE})) AS lo,
         least(coalesce(epoch(next_t), epoch({AS_OF})), epoch({AS_OF})) AS hi
  FROM nxt WHERE action IN ('vehicle_parked', 'parking_updated')
),
ticks AS (
  SELECT license_plate, location, s, unnest(generate_series(
           CAST(greatest(1, ceil((lo - s) / 60.0)) AS BIGINT), CAST(ceil((hi - s) / 60.0) - 1 AS BIGINT))) AS k
  FROM spans WHERE greatest(1, ceil((lo - s) / 60.0)) <= ceil((hi - s) / 60.0) - 1
)
SELECT make_timestamp(CAST((s + k * 60) * 1000000 AS BIGINT)) AS "timestamp", license_plate, location,
       'PARKED' AS status, 'periodic_update' AS action, k * 60 / 60.0 AS parked_duration_minutes,
       CAST(ceil(k * 60 / 600.0) AS INTEGER) AS parked_blocks, CAST(ceil(k * 60 / 600.0) AS BIGINT) * 10000 AS total_cost,
       'timer_event' AS event_type
FROM ticks
"""

LIFECYCLE_WITH_TICKS = f"""WITH {_LIFECYCLE},
nxt AS (
  SELECT *, lead(event_time) OVER (PARTITION BY license_plate ORDER BY rn) AS next_t FROM lifecycle
),
spans AS (
  SELECT *, epoch(start_t) AS s,
         greatest(epoch(event_time), epoch({SINCE})) AS lo,
         least(coalesce(epoch(next_t), epoch({AS_OF})), epoch({AS_OF})) AS hi
  FROM nxt WHERE action IN ('vehicle_parked', 'parking_updated')
),
ticks AS (
  SELECT "partition", "offset", license_plate, location, s, unnest(generate_series(
           CAST(greatest(1, ceil((lo - s) / 60.0)) AS BIGINT), CAST(ceil((hi - s) / 60.0) - 1 AS BIGINT))) AS k
  FROM spans WHERE greatest(1, ceil((lo - s) / 60.0)) <= ceil((hi - s) / 60.0) - 1
),
last_p AS (
  SELECT *,
    last_value(CASE WHEN action IN ('vehicle_parked', 'parking_updated')
                    THEN {{'rn': rn, 's': epoch(start_t), 't': epoch(event_time),
                          'n': coalesce(epoch(next_t), epoch({AS_OF})), 'b': parked_blocks}} END IGNORE NULLS)
      OVER (PARTITION BY license_plate ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lp
  FROM nxt
),
events AS (
  SELECT "partition", "offset", 'event' AS kind, "timestamp", license_plate, location, status, action,
         parked_duration_minutes,
         CAST(CASE WHEN action <> 'vehicle_moving' THEN parked_blocks
                   WHEN lp IS NULL OR lp.rn <= coalesce(last_x, 0) THEN 0
                   WHEN greatest(1, ceil((greatest(lp.t, epoch({SINCE})) - lp.s) / 60.0))
                        <= ceil((least(lp.n, epoch({AS_OF})) - lp.s) / 60.0) - 1
                     THEN ceil((ceil((least(lp.n, epoch({AS_OF})) - lp.s) / 60.0) - 1) * 60 / 600.0)
                   ELSE lp.b END AS INTEGER) AS parked_blocks,
         event_type
  FROM last_p
)
SELECT "partition", "offset", kind, "timestamp", license_plate, location, status, action, parked_duration_minutes,
       parked_blocks, CAST(parked_blocks AS BIGINT) * 10000 AS total_cost, event_type
FROM events
UNION ALL
SELECT "partition", "offset", 'tick', make_timestamp(CAST((s + k * 60) * 1000000 AS BIGINT)), license_plate, location,
       'PARKED', 'periodic_update', k * 60 / 60.0, CAST(ceil(k * 60 / 600.0) AS INTEGER),
       CAST(ceil(k * 60 / 600.0) AS BIGINT) * 10000, 'timer_event'
FROM ticks
"""

LOT_STATISTICS = f"""WITH {_BOARD}
SELECT (SELECT count(*) FROM lot_layout) AS total_locations, (SELECT count(*) FROM slots) AS occupied_count,
       (SELECT count(*) FROM lot_layout) - (SELECT count(*) FROM slots) AS available_count,
       (SELECT CAST(coalesce(sum(CAST(parked_blocks AS BIGINT) * 10000) FILTER (WHERE status = 'PARKED'), 0)
               AS BIGINT) FROM fees) AS total_revenue,
       (SELECT count(*) FROM vres2 WHERE result_time <= {AS_OF}) AS messages_processed
"""

STALE_VEHICLE_STATE = VEHICLE_STATE.replace(
    "FROM last WHERE action <> 'vehicle_exiting'",
    f"FROM last WHERE action <> 'vehicle_exiting' AND last_update_time <= {AS_OF} - INTERVAL 24 HOUR").replace(
    "CAST(parked_blocks AS BIGINT) * 10000 AS total_cost\n",
    f"CAST(parked_blocks AS BIGINT) * 10000 AS total_cost,\n       (epoch({AS_OF}) - epoch(last_update_time)) / 3600.0 AS idle_hours\n")

FULL_LOT_ALERTS = f"""WITH {_BOARD},
changes AS (
  SELECT result_time,
         sum(CASE WHEN action <> 'vehicle_exiting' THEN 1 ELSE 0 END
             - CASE WHEN pred_action IS NOT NULL AND pred_action <> 'vehicle_exiting' THEN 1 ELSE 0 END) AS d
  FROM sess WHERE location IN (SELECT location FROM lot_layout) GROUP BY 1
),
counted AS (SELECT result_time, sum(d) OVER (ORDER BY result_time) AS c FROM changes),
flags AS (
  SELECT result_time, c = (SELECT count(*) FROM lot_layout) AS is_full,
         coalesce(lag(c) OVER (ORDER BY result_time), 0) = (SELECT count(*) FROM lot_layout) AS was_full
  FROM counted
),
flips AS (SELECT result_time, is_full FROM flags WHERE is_full <> was_full),
paired AS (SELECT *, lead(result_time) OVER (ORDER BY result_time) AS end_time FROM flips)
SELECT result_time AS start_time, end_time, (SELECT count(*) FROM lot_layout) AS slots FROM paired WHERE is_full
"""

RESULTS_ARCHIVE = f"""WITH {_RESULTS}
SELECT "partition", "offset", CAST(coalesce("timestamp", message_time) + INTERVAL 7 HOUR AS DATE) AS result_date,
       coalesce("timestamp", message_time) AS result_time, timestamp_unix, clean_plate AS license_plate, location,
       status, action, parked_duration_minutes, parked_blocks, total_cost, event_type
FROM rclean
"""

# The streaming lifecycle skips events older than one the plate already received.
_KEPT = """valid_kept AS (
  SELECT * FROM (
    SELECT *, max(event_time) OVER (PARTITION BY license_plate ORDER BY arrival_time, "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM valid)
  WHERE newest_before IS NULL OR newest_before <= event_time
),
seq AS ("""

VEHICLE_LIFECYCLE_STREAM = LIFECYCLE_WITH_TICKS.replace("seq AS (", _KEPT, 1).replace(
    "  FROM valid\n),\npre AS (", "  FROM valid_kept\n),\npre AS (", 1)

VEHICLE_STATE_MERGE = VEHICLE_STATE.replace("seq AS (", _KEPT, 1).replace(
    "  FROM valid WHERE event_time", "  FROM valid_kept WHERE event_time", 1)

# The results recorded from the event feed's own visits.
_RECORDED_BOARD = _BOARD.replace("FROM result_messages", "FROM event_results")

SLOT_UTILISATION = f"""WITH {_LIFECYCLE},
holds AS (
  SELECT location, action, greatest(timestamp_unix, epoch({SINCE})) AS a,
         least(coalesce(lead(timestamp_unix) OVER (PARTITION BY license_plate ORDER BY rn), epoch({AS_OF})), epoch({AS_OF})) AS b
  FROM lifecycle
),
held AS (SELECT * FROM holds WHERE action IN ('vehicle_parked', 'parking_updated') AND a < b),
marks AS (SELECT DISTINCT location, t FROM (SELECT location, a AS t FROM held UNION ALL SELECT location, b FROM held)),
pieces AS (SELECT location, t, lead(t) OVER (PARTITION BY location ORDER BY t) AS u FROM marks),
counted AS (
  SELECT p.location, p.u - p.t AS s, count(*) AS n
  FROM pieces p JOIN held h ON h.location = p.location AND h.a <= p.t AND h.b >= p.u GROUP BY p.location, p.t, p.u
)
SELECT l.location, CAST(coalesce(sum(s), 0) AS BIGINT) AS used_seconds,
       CAST(coalesce(sum(s) FILTER (WHERE n > 1), 0) AS BIGINT) AS shared_seconds,
       CAST(coalesce(sum(s * n), 0) AS BIGINT) AS vehicle_seconds, coalesce(max(n), 0) AS peak_vehicles,
       coalesce(sum(s), 0) / (epoch({AS_OF}) - epoch({SINCE})) AS used_share
FROM lot_layout l LEFT JOIN counted c ON c.location = l.location GROUP BY l.location
"""

BOARD_DRIFT = f"""WITH {_LIFECYCLE}, {_RECORDED_BOARD},
reports AS (
  SELECT location, license_plate, result_time, total_cost AS reported FROM vres2
  WHERE applies AND action IN ('vehicle_parked', 'parking_updated', 'periodic_update')
),
latest AS (
  SELECT license_plate, "timestamp", arg_max(action, rn) AS action, arg_max(start_t, rn) AS start_t,
         arg_max(CAST(parked_blocks AS BIGINT) * 10000, rn) AS total_cost
  FROM lifecycle GROUP BY 1, 2
),
costed AS (
  SELECT r.location, reported,
         CASE WHEN l.action IN ('vehicle_parked', 'parking_updated')
              THEN greatest(l.total_cost, CAST(ceil((epoch_us(result_time) - epoch_us(start_t)) / 6e8) AS BIGINT) * 10000)
              WHEN l.action <> 'vehicle_exiting' THEN l.total_cost END AS cost
  FROM reports r ASOF LEFT JOIN latest l ON r.license_plate = l.license_plate AND r.result_time >= l."timestamp"
)
SELECT location, count(*) AS reports, count(*) - count(cost) AS unmatched, count(*) FILTER (WHERE cost <> reported) AS drifted,
       CAST(coalesce(sum(reported) FILTER (WHERE cost IS NOT NULL), 0) AS BIGINT) AS reported_cost,
       CAST(coalesce(sum(cost), 0) AS BIGINT) AS lifecycle_cost,
       CAST(coalesce(sum(reported) FILTER (WHERE cost IS NOT NULL), 0) - coalesce(sum(cost), 0) AS BIGINT) AS drift
FROM costed GROUP BY location
"""

EXIT_BILLING_AUDIT = f"""WITH {_LIFECYCLE}, {_RECORDED_BOARD},
a AS (
  SELECT license_plate, "timestamp" AS exit_time, count(*) AS exits, sum(CAST(parked_blocks AS BIGINT) * 10000) AS charged
  FROM lifecycle WHERE action = 'vehicle_exiting' AND "timestamp" <= {AS_OF} GROUP BY 1, 2
),
b AS (
  SELECT exit_plate AS license_plate, date_trunc('second', exit_time) AS exit_time, count(*) AS receipts,
         sum(CAST(final_blocks AS BIGINT) * 10000) AS billed, count(*) FILTER (WHERE exit_plate <> license_plate) AS other_vehicle
  FROM receipts GROUP BY 1, 2
)
SELECT license_plate, exit_time, coalesce(exits, 0) AS exits, CAST(coalesce(charged, 0) AS BIGINT) AS charged,
       coalesce(receipts, 0) AS receipts, CAST(coalesce(billed, 0) AS BIGINT) AS billed, coalesce(other_vehicle, 0) AS other_vehicle,
       CAST(coalesce(billed, 0) - coalesce(charged, 0) AS BIGINT) AS difference
FROM a FULL JOIN b USING (license_plate, exit_time)
"""

_FORM = "upper(rtrim(translate(license_plate, '-–', ''), ' '))"
_EXIT_SUMS = """SELECT {form} AS plate_form, count(*) AS exits, sum(CAST(parked_blocks AS BIGINT) * 10000) AS charged
  FROM ({bills}) WHERE action = 'vehicle_exiting' GROUP BY 1"""
MERGED_PLATE_BILLS = f"""WITH {_DECODED},
p AS (SELECT {_FORM} AS plate_form, count(DISTINCT license_plate) AS plates FROM valid GROUP BY 1),
a AS ({_EXIT_SUMS.format(form=_FORM, bills=f"WITH {_LIFECYCLE} SELECT * FROM lifecycle")}),
b AS ({_EXIT_SUMS.format(form="license_plate", bills="WITH " + _LIFECYCLE.replace(
    "license_plate, location, status_code, \"timestamp\", arrival_time", f"{_FORM} AS license_plate, location, status_code, \"timestamp\", arrival_time",
    1) + " SELECT * FROM lifecycle")})
SELECT plate_form, plates, coalesce(a.exits, 0) AS exits, CAST(coalesce(a.charged, 0) AS BIGINT) AS charged,
       coalesce(b.exits, 0) AS merged_exits, CAST(coalesce(b.charged, 0) AS BIGINT) AS merged_charged,
       CAST(coalesce(b.charged, 0) - coalesce(a.charged, 0) AS BIGINT) AS difference
FROM p LEFT JOIN a USING (plate_form) LEFT JOIN b USING (plate_form)
"""

_LIVE_LIFECYCLE = _LIFECYCLE.replace("seq AS (", _KEPT, 1).replace("  FROM valid\n),\npre AS (", "  FROM valid_kept\n),\npre AS (", 1)
LATE_BILL_CORRECTIONS = f"""WITH
a AS (WITH {_LIVE_LIFECYCLE} SELECT * FROM lifecycle WHERE action = 'vehicle_exiting'),
b AS (WITH {_LIFECYCLE} SELECT * FROM lifecycle WHERE action = 'vehicle_exiting'),
bills AS (
  SELECT "partition", "offset", coalesce(a.license_plate, b.license_plate) AS license_plate,
         coalesce(a."timestamp", b."timestamp") AS exit_time, coalesce(a.location, b.location) AS location,
         CAST(a.parked_blocks AS BIGINT) * 10000 AS live_cost, CAST(b.parked_blocks AS BIGINT) * 10000 AS final_cost
  FROM a FULL JOIN b USING ("partition", "offset")
)
SELECT "partition", "offset", license_plate, exit_time, location,
       CASE WHEN live_cost IS NULL THEN 'missed' WHEN final_cost IS NULL THEN 'withdrawn' ELSE 'changed' END AS correction,
       live_cost, final_cost, coalesce(final_cost, 0) - coalesce(live_cost, 0) AS difference
FROM bills WHERE live_cost IS DISTINCT FROM final_cost
"""

PARKING_HISTORY_EXPORT = f"""SELECT CAST(exited_at + INTERVAL 7 HOUR AS DATE) AS exit_date, license_plate, visit_no,
       strftime(entered_at + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS entered_at,
       strftime(first_parked_at + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS first_parked_at,
       strftime(exited_at + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS exited_at, exit_location, blocks, cost
FROM ({VISIT_SUMMARIES}) WHERE exited_at IS NOT NULL
"""

ORACLE_SQL = {
    "slot_utilisation": SLOT_UTILISATION,
    "board_drift": BOARD_DRIFT,
    "exit_billing_audit": EXIT_BILLING_AUDIT,
    "merged_plate_bills": MERGED_PLATE_BILLS,
    "lot_statistics": LOT_STATISTICS,
    "stale_vehicle_state": STALE_VEHICLE_STATE,
    "full_lot_alerts": FULL_LOT_ALERTS,
    "duration_labels": DURATION_LABELS,
    "money_labels": MONEY_LABELS,
    "occupied_table": OCCUPIED_TABLE,
    "parked_table": PARKED_TABLE,
    "lot_grid": LOT_GRID,
    "slot_labels": SLOT_LABELS,
    "activity_log": ACTIVITY_LOG,
    "hourly_revenue_profile": HOURLY_REVENUE_PROFILE,
    "billed_blocks_histogram": BILLED_BLOCKS_HISTOGRAM,
    "plate_aliases": PLATE_ALIASES,
    "plate_format_issues": PLATE_FORMAT_ISSUES,
    "decode_events": DECODE_EVENTS,
    "valid_events": VALID_EVENTS,
    "feed_line_events": FEED_LINE_EVENTS,
    "vehicle_lifecycle": VEHICLE_LIFECYCLE,
    "vehicle_entries": VEHICLE_ENTRIES,
    "parking_starts": PARKING_STARTS,
    "parking_updates": PARKING_UPDATES,
    "vehicle_moves": VEHICLE_MOVES,
    "exit_charges": EXIT_CHARGES,
    "daily_revenue": DAILY_REVENUE,
    "revenue_by_zone": REVENUE_BY_ZONE,
    "top_plates_by_charges": TOP_PLATES_BY_CHARGES,
    "vehicle_state": VEHICLE_STATE,
    "ignored_events": IGNORED_EVENTS,
    "visit_summaries": VISIT_SUMMARIES,
    "slot_changes": SLOT_CHANGES,
    "plate_activity": PLATE_ACTIVITY,
    "conform_results": CONFORM_RESULTS,
    "clean_plates": CLEAN_PLATES,
    "parse_result_time": PARSE_RESULT_TIME,
    "valid_results": VALID_RESULTS,
    "messages_processed": MESSAGES_PROCESSED,
    "slot_sessions": SLOT_SESSIONS,
    "slot_map": SLOT_MAP,
    "live_fees": LIVE_FEES,
    "exit_receipts": EXIT_RECEIPTS,
    "bill_reconciliation": BILL_RECONCILIATION,
    "vehicle_directory": VEHICLE_DIRECTORY,
    "occupancy": OCCUPANCY,
    "free_slots": FREE_SLOTS,
    "floor_occupancy": FLOOR_OCCUPANCY,
    "reported_revenue": REPORTED_REVENUE,
    "live_revenue": LIVE_REVENUE,
    "slot_turnover": SLOT_TURNOVER,
    "hourly_occupancy": HOURLY_OCCUPANCY,
}

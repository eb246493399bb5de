"""Reference SQL of the named queries, for DuckDB over the landed tables.

Each constant states one query of :mod:`heatwindow.plans.tables` in plain SQL,
written for clarity rather than speed: window functions over whole groups,
no splitting. The tables are views named ``queue_messages``,
``topic_records``, ``max_messages`` and ``max_records``. The tests run both
and compare the rows.

Differences between the engines that the SQL works around:

- DuckDB's ``TRY_CAST`` rounds ``'23.5'`` to 24 and accepts surrounding
  spaces, so every parse is guarded by the full-match pattern first.
- DuckDB's integer ``%`` keeps the sign of the dividend, so epoch-aligned
  window starts use ``x - ((x % n) + n) % n``.
"""

def strict_int_sql(text: str) -> str:
    """A payload as a reading: the full-match pattern first, then a 32-bit cast."""
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END)"


def floor_us(us: str, size: int, offset: int = 0) -> str:
    """Epoch microseconds floored to a multiple of ``size`` after ``offset``."""
    return f"({us} - ((({us} - {offset}) % {size}) + {size}) % {size})"


def ts_sql(us: str) -> str:
    """A timestamp from epoch microseconds."""
    return f"make_timestamptz({us})"


SECOND = 1_000_000
FIVE_SECONDS = 5 * SECOND
FIVE_THOUSAND_SECONDS = 5000 * SECOND
DAY = 86_400 * SECOND

# Distinct queue messages and their readings (body_type kept for rejects).
QUEUE_CTE = f"""
queue AS (
    SELECT DISTINCT * FROM queue_messages WHERE address = 'temperature'
),
queue_payloads AS (
    SELECT *,
           CASE WHEN body_type = 'value' THEN body_value
                WHEN body_type = 'data' THEN TRY(decode(body_data)) END AS payload
    FROM queue
),
queue_decoded AS (
    SELECT CAST(NULL AS VARCHAR) AS "key", 0 AS part, seq, arrival_ts AS ts, payload,
           {strict_int_sql('payload')} AS temperature,
           CASE WHEN body_type IS NULL OR body_type NOT IN ('value', 'data') THEN 'unsupported'
                WHEN {strict_int_sql('payload')} IS NULL THEN 'malformed'
                ELSE 'ok' END AS status,
           body_type
    FROM queue_payloads
)"""

# Distinct topic records and their readings (raw value kept for rejects).
TOPIC_CTE = f"""
topic AS (
    SELECT DISTINCT * FROM topic_records WHERE topic = 'kafka.temperature'
),
topic_payloads AS (
    SELECT TRY(decode("key")) AS "key", "partition" AS part, "offset" AS seq, "timestamp" AS ts,
           TRY(decode("value")) AS payload, "value" AS raw_value
    FROM topic
),
topic_decoded AS (
    SELECT "key", part, seq, ts, payload,
           {strict_int_sql('payload')} AS temperature,
           CASE WHEN {strict_int_sql('payload')} IS NULL THEN 'malformed' ELSE 'ok' END AS status,
           raw_value
    FROM topic_payloads
)"""

_READING_COLUMNS = '"key", part, seq, ts, payload, temperature, status'

READ_QUEUE_SQL = """
SELECT DISTINCT seq, address, arrival_ts, body_type, body_value, body_data
FROM queue_messages WHERE address = 'temperature'
"""

READ_TOPIC_SQL = """
SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp"
FROM topic_records WHERE topic = 'kafka.temperature'
"""

DECODE_MESSAGES_SQL = f"WITH {QUEUE_CTE} SELECT {_READING_COLUMNS} FROM queue_decoded"

QUEUE_REJECTS_SQL = f"""
WITH {QUEUE_CTE}
SELECT seq, ts, body_type, payload, status AS reason
FROM queue_decoded
WHERE status <> 'ok' AND body_type IS DISTINCT FROM 'heartbeat'
"""

DECODE_RECORDS_SQL = f"WITH {TOPIC_CTE} SELECT {_READING_COLUMNS} FROM topic_decoded"

TOPIC_REJECTS_SQL = f"""
WITH {TOPIC_CTE}
SELECT part, seq, ts, "key", raw_value AS "value", status AS reason
FROM topic_decoded WHERE status <> 'ok'
"""

REKEY_CONSTANT_SQL = f"""
WITH {TOPIC_CTE}
SELECT 'temp' AS "key", part, seq, ts, payload, temperature, status FROM topic_decoded
"""


def window_max_sql(starts: str, length: int) -> str:
    """Maximum per window; ``starts`` yields (ws, temperature) rows in microseconds."""
    return f"""
    SELECT {ts_sql('ws')} AS window_start, {ts_sql(f'ws + {length}')} AS window_end,
           max(temperature) AS max_temperature
    FROM ({starts}) GROUP BY ws"""


TUMBLING_STARTS = (
    f"SELECT {floor_us('epoch_us(ts)', FIVE_SECONDS)} AS ws, temperature FROM queue_decoded WHERE status = 'ok'"
)
_OFFSET_STARTS = (
    f"SELECT {floor_us('epoch_us(ts)', FIVE_SECONDS, 2 * SECOND)} AS ws, temperature "
    "FROM queue_decoded WHERE status = 'ok'"
)
# Every whole-second start in (ts - 5 s, ts]: the second of ts and the four before it.
_SLIDING_STARTS = (
    f"SELECT {floor_us('epoch_us(ts)', SECOND)} - k * {SECOND} AS ws, temperature "
    "FROM queue_decoded, range(5) AS r(k) WHERE status = 'ok'"
)

WINDOW_MAX_SQL = f"WITH {QUEUE_CTE} {window_max_sql(TUMBLING_STARTS, FIVE_SECONDS)}"
WINDOW_MAX_SLIDING_SQL = f"WITH {QUEUE_CTE} {window_max_sql(_SLIDING_STARTS, FIVE_SECONDS)}"
WINDOW_MAX_OFFSET_SQL = f"WITH {QUEUE_CTE} {window_max_sql(_OFFSET_STARTS, FIVE_SECONDS)}"

_LAST_ARRIVAL = "(SELECT max(arrival_ts) FROM queue)"

FINAL_WINDOW_MAX_STREAM_SQL = f"""
WITH {QUEUE_CTE}, w AS ({window_max_sql(TUMBLING_STARTS, FIVE_SECONDS)})
SELECT * FROM w WHERE window_end <= {_LAST_ARRIVAL}
"""

FINAL_WINDOW_MAX_SLIDING_STREAM_SQL = f"""
WITH {QUEUE_CTE}, w AS ({window_max_sql(_SLIDING_STARTS, FIVE_SECONDS)})
SELECT * FROM w WHERE window_end <= {_LAST_ARRIVAL}
"""


def messages_sql(window_max: str) -> str:
    """Result messages for the 'max' address from rows of window maxima."""
    return f"""
    SELECT 'max' AS address, 'data' AS body_type, CAST(NULL AS VARCHAR) AS body_value,
           encode(CAST(max_temperature AS VARCHAR)) AS body_data, window_start
    FROM ({window_max})"""


ENCODE_MESSAGES_SQL = f"WITH {QUEUE_CTE} {messages_sql(window_max_sql(TUMBLING_STARTS, FIVE_SECONDS))}"
QUEUE_MAX_BACKFILL_SQL = ENCODE_MESSAGES_SQL
QUEUE_MAX_JOB_SQL = f"""
WITH {QUEUE_CTE}, w AS ({window_max_sql(TUMBLING_STARTS, FIVE_SECONDS)})
{messages_sql(f"SELECT * FROM w WHERE window_end <= {_LAST_ARRIVAL}")}
"""

QUEUE_LATE_MESSAGES_SQL = f"""
WITH {QUEUE_CTE},
ordered AS (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM queue_decoded
)
SELECT seq, ts, {ts_sql(floor_us('epoch_us(ts)', FIVE_SECONDS))} AS window_start, temperature,
       (epoch_us(latest_before) - epoch_us(ts)) // 1000 AS lag_ms
FROM ordered
WHERE status = 'ok' AND {floor_us('epoch_us(ts)', FIVE_SECONDS)} + {FIVE_SECONDS} <= epoch_us(latest_before)
"""


def topic_readings_sql(constant: bool, length: int) -> str:
    """Valid topic readings with a key (constant or their own) and a window start."""
    key = "'temp'" if constant else '"key"'
    return f"""
    SELECT {key} AS "key", {floor_us('epoch_us(ts)', length)} AS ws, temperature, payload, part, seq
    FROM topic_decoded WHERE status = 'ok' AND {key} IS NOT NULL"""


def keyed_window_max_sql(constant: bool, length: int) -> str:
    """Per key and window, the winning reading: greatest temperature, then offset, then partition."""
    return f"""
    SELECT "key", {ts_sql('ws')} AS window_start, {ts_sql(f'ws + {length}')} AS window_end,
           temperature AS max_temperature, payload AS max_payload, part, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY "key", ws ORDER BY temperature DESC, seq DESC, part DESC) AS rn
        FROM ({topic_readings_sql(constant, length)})
    ) WHERE rn = 1"""


def running_max_sql(constant: bool, length: int) -> str:
    """Per reading, its window's winner so far, in offset then partition order."""
    frame = 'PARTITION BY "key", ws ORDER BY seq, part ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW'
    return f"""
    SELECT "key", {ts_sql('ws')} AS window_start, {ts_sql(f'ws + {length}')} AS window_end,
           max(temperature) OVER ({frame}) AS max_temperature,
           arg_max(payload, struct_pack(t := temperature, s := seq, p := part)) OVER ({frame}) AS max_payload,
           part, seq
    FROM ({topic_readings_sql(constant, length)})"""


def records_sql(keyed: str) -> str:
    """Output-topic records (windowed key, value text) from keyed rows."""
    start_ms = "(epoch_us(window_start) // 1000)"
    return f"""
    SELECT encode("key") || unhex(lpad(hex({start_ms}), 16, '0')) AS "key",
           encode(max_payload) AS "value", 'kafka.max' AS topic, part, seq
    FROM ({keyed})"""


KEYED_WINDOW_MAX_SQL = f"WITH {TOPIC_CTE} {keyed_window_max_sql(True, FIVE_THOUSAND_SECONDS)}"
KEYED_WINDOW_MAX_5S_SQL = f"WITH {TOPIC_CTE} {keyed_window_max_sql(True, FIVE_SECONDS)}"
SENSOR_WINDOW_MAX_SQL = f"WITH {TOPIC_CTE} {keyed_window_max_sql(False, FIVE_THOUSAND_SECONDS)}"
SENSOR_WINDOW_MAX_5S_SQL = f"WITH {TOPIC_CTE} {keyed_window_max_sql(False, FIVE_SECONDS)}"
RUNNING_MAX_SQL = f"WITH {TOPIC_CTE} {running_max_sql(True, FIVE_THOUSAND_SECONDS)}"
RUNNING_MAX_5S_SQL = f"WITH {TOPIC_CTE} {running_max_sql(True, FIVE_SECONDS)}"
SENSOR_RUNNING_MAX_SQL = f"WITH {TOPIC_CTE} {running_max_sql(False, FIVE_THOUSAND_SECONDS)}"

ENCODE_RECORDS_SQL = f"WITH {TOPIC_CTE} {records_sql(keyed_window_max_sql(True, FIVE_THOUSAND_SECONDS))}"
TOPIC_MAX_BACKFILL_SQL = f"WITH {TOPIC_CTE} {records_sql(running_max_sql(True, FIVE_THOUSAND_SECONDS))}"
TOPIC_MAX_JOB_SQL = TOPIC_MAX_BACKFILL_SQL
TOPIC_MAX_JOB_5S_SQL = f"WITH {TOPIC_CTE} {records_sql(running_max_sql(True, FIVE_SECONDS))}"
TOPIC_MAX_JOB_UPDATE_SQL = ENCODE_RECORDS_SQL
TOPIC_MAX_JOB_SPLIT_SQL = TOPIC_MAX_BACKFILL_SQL
SENSOR_TOPIC_MAX_JOB_SQL = f"WITH {TOPIC_CTE} {records_sql(running_max_sql(False, FIVE_THOUSAND_SECONDS))}"

_LATENESS = f"""
logged AS (
    SELECT DISTINCT "partition" AS part, "offset" AS seq, "timestamp" AS ts
    FROM topic_records WHERE topic = 'kafka.temperature'
),
ordered AS (
    SELECT *, {floor_us('epoch_us(ts)', FIVE_THOUSAND_SECONDS)} AS ws,
           max(ts) OVER (PARTITION BY part ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM logged
),
labelled AS (
    SELECT part, seq, ts, {ts_sql('ws')} AS window_start, m,
           CASE WHEN m IS NOT NULL AND ws + {FIVE_THOUSAND_SECONDS} <= epoch_us(m) - {DAY} THEN 'expired'
                WHEN ts < m THEN 'late'
                ELSE 'on_time' END AS lateness
    FROM ordered
)"""

CLASSIFY_LATENESS_SQL = f"WITH {_LATENESS} SELECT part, seq, ts, window_start, lateness FROM labelled"

LATENESS_SUMMARY_SQL = f"""
WITH {_LATENESS}
SELECT part,
       count(*) FILTER (WHERE lateness = 'on_time') AS n_on_time,
       count(*) FILTER (WHERE lateness = 'late') AS n_late,
       count(*) FILTER (WHERE lateness = 'expired') AS n_expired,
       max((epoch_us(m) - epoch_us(ts)) // 1000) FILTER (WHERE lateness <> 'on_time') AS max_lag_ms
FROM labelled GROUP BY part
"""

_RESULTS = f"""
published AS (
    SELECT DISTINCT * FROM max_messages WHERE address = 'max'
),
results AS (
    SELECT seq, arrival_ts, window_start,
           CASE WHEN body_type = 'value' THEN body_value
                WHEN body_type = 'data' THEN CAST({strict_int_sql('TRY(decode(body_data))')} AS VARCHAR) END AS max_text,
           CASE WHEN body_type = 'value' THEN CASE WHEN body_value IS NULL THEN 'malformed' ELSE 'ok' END
                WHEN body_type = 'data' THEN
                    CASE WHEN {strict_int_sql('TRY(decode(body_data))')} IS NULL THEN 'malformed' ELSE 'ok' END
                ELSE 'unsupported' END AS status
    FROM published
)"""

READ_RESULTS_SQL = f"WITH {_RESULTS} SELECT * FROM results"

DEDUPE_QUEUE_RESULTS_SQL = """
WITH published AS (
    SELECT DISTINCT * FROM max_messages WHERE address = 'max'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY seq) AS rn,
           count(*) OVER (PARTITION BY window_start) AS copies
    FROM published WHERE window_start IS NOT NULL
)
SELECT seq, arrival_ts, window_start, body_type, body_value, body_data, copies AS n_copies
FROM ranked WHERE rn = 1
UNION ALL
SELECT seq, arrival_ts, window_start, body_type, body_value, body_data, 1 AS n_copies
FROM published WHERE window_start IS NULL
"""

RECONCILE_QUEUE_RESULTS_SQL = f"""
WITH {QUEUE_CTE}, {_RESULTS},
recomputed AS ({window_max_sql(TUMBLING_STARTS, FIVE_SECONDS)}),
per_window AS (
    SELECT window_start, count(*) AS n_published,
           max({strict_int_sql('max_text')}) AS published_max,
           min({strict_int_sql('max_text')}) AS published_min
    FROM results WHERE window_start IS NOT NULL GROUP BY window_start
)
SELECT p.window_start, p.n_published, p.published_max, r.max_temperature AS recomputed_max,
       CASE WHEN r.max_temperature IS NULL THEN 'no_readings'
            WHEN p.published_max IS NULL THEN 'unreadable'
            WHEN p.published_max = r.max_temperature AND p.published_min = r.max_temperature THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM per_window p LEFT JOIN recomputed r ON p.window_start = r.window_start
"""

# Windowed keys: the hex of the key splits into the group key and the window start.
_WINDOWED = f"""
updates AS (
    SELECT DISTINCT * FROM max_records WHERE topic = 'kafka.max'
),
split AS (
    SELECT *, hex("key") AS h, octet_length("key") AS n FROM updates
),
parts AS (
    SELECT *,
           CASE WHEN n >= 8 THEN TRY(decode(unhex(left(h, 2 * n - 16)))) END AS lead,
           CASE WHEN n >= 8 THEN CAST(('0x' || right(h, 16)) AS UBIGINT) END AS tail
    FROM split
),
signed AS (
    SELECT *, CASE WHEN tail >= 9223372036854775808 THEN CAST(tail AS HUGEINT) - 18446744073709551616
                   ELSE CAST(tail AS HUGEINT) END AS start_ms
    FROM parts
),
windowed AS (
    SELECT "partition" AS part, "offset" AS seq, "timestamp",
           lead IS NOT NULL AND start_ms % 5000000 = 0 AS ok,
           lead, start_ms, TRY(decode("value")) AS max_payload
    FROM signed
),
decoded AS (
    SELECT part, seq,
           CASE WHEN ok THEN lead END AS "key",
           CASE WHEN ok THEN {ts_sql('CAST(start_ms AS BIGINT) * 1000')} END AS window_start,
           CASE WHEN ok THEN {ts_sql(f'CAST(start_ms AS BIGINT) * 1000 + {FIVE_THOUSAND_SECONDS}')} END AS window_end,
           max_payload,
           CASE WHEN ok THEN 'ok' ELSE 'malformed' END AS status,
           "timestamp"
    FROM windowed
)"""

DECODE_WINDOWED_RECORDS_SQL = f"""
WITH {_WINDOWED}
SELECT part, seq, "key", window_start, window_end, max_payload, status FROM decoded
"""

_COMPACT = """
compacted AS (
    SELECT "key", window_start, window_end, max_payload, part, seq, n_updates
    FROM (
        SELECT *, row_number() OVER (PARTITION BY "key", window_start
                                     ORDER BY "timestamp" DESC, seq DESC, part DESC) AS rn,
               count(*) OVER (PARTITION BY "key", window_start) AS n_updates
        FROM decoded WHERE status = 'ok'
    ) WHERE rn = 1
)"""

COMPACT_TOPIC_RESULTS_SQL = f"WITH {_WINDOWED}, {_COMPACT} SELECT * FROM compacted"

RECONCILE_TOPIC_RESULTS_SQL = f"""
WITH {_WINDOWED}, {_COMPACT}, {TOPIC_CTE},
constant AS ({keyed_window_max_sql(True, FIVE_THOUSAND_SECONDS)}),
sensor AS ({keyed_window_max_sql(False, FIVE_THOUSAND_SECONDS)}),
judged AS (
    SELECT c."key", c.window_start, {strict_int_sql('c.max_payload')} AS published_max,
           CASE WHEN c."key" = 'temp' THEN k.max_temperature ELSE s.max_temperature END AS recomputed_max
    FROM compacted c
    LEFT JOIN constant k ON c."key" = 'temp' AND k.window_start = c.window_start
    LEFT JOIN sensor s ON c."key" <> 'temp' AND s."key" = c."key" AND s.window_start = c.window_start
)
SELECT "key", window_start, published_max, recomputed_max,
       CASE WHEN recomputed_max IS NULL THEN 'no_readings'
            WHEN published_max IS NULL THEN 'unreadable'
            WHEN published_max = recomputed_max THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM judged
"""

CHANGELOG_REGRESSIONS_SQL = f"""
WITH {_WINDOWED},
parsed AS (
    SELECT "key", window_start, part, seq, "timestamp", {strict_int_sql('max_payload')} AS "value"
    FROM decoded WHERE status = 'ok'
),
ordered AS (
    SELECT *, max("value") OVER (PARTITION BY "key", window_start ORDER BY "timestamp", seq, part
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
    FROM parsed WHERE "value" IS NOT NULL
)
SELECT "key", window_start, part, seq, previous_max, "value" FROM ordered WHERE "value" < previous_max
"""

REJECT_COUNTS_SQL = f"""
WITH {QUEUE_CTE}, {TOPIC_CTE},
inputs AS (
    SELECT 'queue' AS source, ts, status FROM queue_decoded WHERE body_type IS DISTINCT FROM 'heartbeat'
    UNION ALL
    SELECT 'topic' AS source, ts, status FROM topic_decoded
)
SELECT source, {ts_sql(floor_us('epoch_us(ts)', 3600 * SECOND))} AS hour_start, status, count(*) AS n
FROM inputs GROUP BY ALL
"""

STREAM_RUNNING_MAX_SQL = RUNNING_MAX_SQL
SENSOR_STREAM_RUNNING_MAX_SQL = SENSOR_RUNNING_MAX_SQL
KEYED_WINDOW_MAX_STREAM_SQL = KEYED_WINDOW_MAX_SQL
SENSOR_WINDOW_MAX_STREAM_SQL = SENSOR_WINDOW_MAX_SQL

QUEUE_OUTAGES_SQL = f"""
WITH landed AS (
    SELECT DISTINCT seq, arrival_ts AS ts FROM queue_messages WHERE address = 'temperature'
),
ordered AS (
    SELECT *, max(ts) OVER (ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
    FROM landed
)
SELECT gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(gap_start)) // 1000 AS gap_ms,
       greatest(({floor_us('epoch_us(ts)', FIVE_SECONDS)} - {floor_us('epoch_us(gap_start)', FIVE_SECONDS)})
                // {FIVE_SECONDS} - 1, 0) AS empty_windows,
       seq AS resumed_seq
FROM ordered WHERE epoch_us(ts) - epoch_us(gap_start) >= {60 * SECOND}
"""

STUCK_READINGS_SQL = f"""
WITH {TOPIC_CTE}
SELECT "key", {ts_sql(floor_us('epoch_us(ts)', 3600 * SECOND))} AS hour_start,
       count(*) AS n_readings, count(*) FILTER (WHERE temperature IN (85, 127, -40, -128)) AS n_stuck
FROM topic_decoded WHERE status = 'ok' AND "key" IS NOT NULL
GROUP BY ALL HAVING count(*) FILTER (WHERE temperature IN (85, 127, -40, -128)) > 0
"""

SENSOR_KEY_VARIANTS_SQL = f"""
WITH {TOPIC_CTE},
spellings AS (
    SELECT "key", count(*) AS n_records FROM topic_decoded WHERE "key" IS NOT NULL GROUP BY "key"
),
named AS (
    SELECT *, regexp_replace(lower(trim(nfc_normalize("key"), ' ')), '/diag/[0-9a-f]*$', '') AS sensor FROM spellings
),
counted AS (SELECT sensor, count(*) AS n_spellings FROM named GROUP BY sensor HAVING count(*) > 1)
SELECT sensor, "key", n_records, n_spellings FROM named JOIN counted USING (sensor)
"""

HOUR = 3600 * SECOND

# Queue readings with the greatest arrival time of earlier messages of the same lander run.
WATERMARK_DELAY_REPORT_SQL = f"""
WITH {QUEUE_CTE},
late AS (
    SELECT temperature, status, {floor_us('epoch_us(ts)', FIVE_SECONDS)} AS ws,
           epoch_us(max(ts) OVER (PARTITION BY seq >> 40 ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS latest
    FROM queue_decoded
),
readings AS (SELECT temperature, ws, coalesce(latest - ws - {FIVE_SECONDS}, -1) AS behind FROM late WHERE status = 'ok'),
delays AS (SELECT unnest(range(coalesce((SELECT max(behind) FROM readings WHERE behind >= 0) // {SECOND} + 2, 1))) AS delay_s),
suspects AS (SELECT * FROM readings WHERE ws IN (SELECT ws FROM readings WHERE behind >= 0)),
per_window AS (
    SELECT delay_s, ws, count(*) FILTER (behind >= delay_s * {SECOND}) AS n_lost, count(*) AS n,
           max(temperature) AS highest, max(temperature) FILTER (behind < delay_s * {SECOND}) AS left_over
    FROM delays, suspects GROUP BY delay_s, ws
)
SELECT delay_s, coalesce(sum(n_lost), 0)::BIGINT AS n_lost, count(*) FILTER (n_lost = n) AS n_missing,
       count(*) FILTER (left_over < highest) AS n_too_low
FROM delays LEFT JOIN per_window USING (delay_s) GROUP BY delay_s
"""

# Every second at every rate; what a second leaves waiting is its running sum above the lowest one so far.
QUEUE_READ_RATE_REPORT_SQL = f"""
WITH messages AS (SELECT DISTINCT seq, arrival_ts, body_type FROM queue_messages WHERE address = 'temperature'),
arrivals AS (
    SELECT epoch_us(date_trunc('second', arrival_ts)) // {SECOND} AS second, count(*) AS n
    FROM messages WHERE body_type IS DISTINCT FROM 'heartbeat' GROUP BY second
),
rates AS (SELECT unnest(range(1, max(n) + 1)) AS rate FROM arrivals),
seconds AS (SELECT unnest(range(min(second), max(second) + 1)) AS second FROM arrivals),
sums AS (
    SELECT rate, second, sum(coalesce(n, 0) - rate) OVER (PARTITION BY rate ORDER BY second) AS total
    FROM rates, seconds LEFT JOIN arrivals USING (second)
),
queue AS (SELECT rate, second, total - least(0, min(total) OVER (PARTITION BY rate ORDER BY second)) AS waiting FROM sums)
SELECT rate, max(waiting)::BIGINT AS max_waiting, count(*) FILTER (waiting > 0) AS n_seconds, arg_max(waiting, second)::BIGINT AS end_waiting
FROM queue GROUP BY rate
"""

_DUE = f"windows AS ({window_max_sql(TUMBLING_STARTS, FIVE_SECONDS)}), due AS (SELECT * FROM windows WHERE window_end <= {_LAST_ARRIVAL})"

QUEUE_MAX_CORRECTIONS_SQL = f"""
WITH {QUEUE_CTE}, {_DUE}, {_RESULTS},
latest AS (
    SELECT window_start, {strict_int_sql('max_text')} AS value FROM results WHERE window_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY arrival_ts DESC, seq DESC) = 1
)
SELECT 'max' AS address, 'data' AS body_type, NULL::VARCHAR AS body_value, encode(max_temperature::VARCHAR) AS body_data, due.window_start,
       CASE WHEN latest.window_start IS NULL THEN 'missing' WHEN value IS NULL THEN 'unreadable' ELSE 'wrong' END AS reason
FROM due LEFT JOIN latest USING (window_start)
WHERE value IS DISTINCT FROM max_temperature
"""

RESULT_LATENCY_REPORT_SQL = f"""
WITH {QUEUE_CTE}, {_DUE},
delays AS (
    SELECT window_start, floor((epoch_us(min(arrival_ts)) - epoch_us(window_start) - {FIVE_SECONDS}) / 1000)::BIGINT AS delay
    FROM max_messages WHERE address = 'max' AND window_start IS NOT NULL GROUP BY window_start
),
ranked AS (
    SELECT *, {ts_sql(floor_us('epoch_us(window_start)', HOUR))} AS hour_start FROM due LEFT JOIN delays USING (window_start)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY delay NULLS LAST) AS place, count(delay) OVER (PARTITION BY hour_start) AS m FROM ranked
)
SELECT hour_start, count(*) AS n_due, count(delay) AS n_published, count(*) FILTER (delay <= 5000) AS n_in_time,
       max(delay) FILTER (place = ceil(m / 2)) AS median_ms, max(delay) FILTER (place = ceil(19 * m / 20)) AS p95_ms, max(delay) AS max_ms
FROM placed GROUP BY hour_start
"""

_SENSORS = """
named AS (
    SELECT *, regexp_replace(lower(trim(nfc_normalize("key"), ' ')), '/diag/[0-9a-f]*$', '') AS sensor,
           trim(split_part(lower(nfc_normalize("key")), '/diag/', 1), ' ') AS stem,
           date_trunc('day', ts AT TIME ZONE 'UTC')::DATE AS day
    FROM topic_decoded
)"""

IMPLAUSIBLE_MAXIMA_SQL = f"""
WITH {TOPIC_CTE}, {_SENSORS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY sensor, day ORDER BY temperature) AS place, count(*) OVER (PARTITION BY sensor, day) AS n
    FROM named WHERE status = 'ok'
),
judged AS (
    SELECT *, abs(temperature::BIGINT - max(temperature) FILTER (place = (n + 1) // 2) OVER (PARTITION BY sensor, day)) <= 20 AS plausible,
           {floor_us('epoch_us(ts)', FIVE_THOUSAND_SECONDS)} AS ws
    FROM placed
),
won AS (
    SELECT *, max(temperature) FILTER (plausible) OVER (PARTITION BY ws) AS plausible_max FROM judged
    QUALIFY row_number() OVER (PARTITION BY ws ORDER BY temperature DESC, seq DESC, part DESC) = 1
)
SELECT {ts_sql('ws')} AS window_start, temperature AS max_temperature, part, seq, sensor, plausible_max
FROM won WHERE plausible_max IS DISTINCT FROM temperature
"""

SENSOR_DAILY_REPORT_SQL = f"""
WITH {TOPIC_CTE}, {_SENSORS},
gaps AS (
    SELECT *, epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY sensor, day ORDER BY ts) AS gap,
           max(temperature) OVER (PARTITION BY sensor, day) AS highest
    FROM named WHERE "key" IS NOT NULL
)
SELECT sensor, day, count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status <> 'ok') AS n_malformed,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, sum(temperature) / count(temperature) AS mean_temperature,
       min(ts) FILTER (temperature = highest) AS max_at, max(gap) AS longest_silence_ms
FROM gaps GROUP BY sensor, day
"""

SENSOR_HOURLY_MEANS_SQL = f"""
WITH {TOPIC_CTE}, {_SENSORS},
held AS (
    SELECT stem AS sensor, temperature, epoch_us(ts) AS a,
           least(lead(epoch_us(ts)) OVER (PARTITION BY stem ORDER BY ts, seq, part), epoch_us(ts) + {HOUR}) AS b
    FROM named WHERE status = 'ok' AND "key" IS NOT NULL
),
shares AS (
    SELECT sensor, temperature, h, least(b, h + {HOUR}) - greatest(a, h) AS us
    FROM (SELECT *, {floor_us('a', HOUR)} + k * {HOUR} AS h FROM held, range(2) AS r(k))
    WHERE least(b, h + {HOUR}) > greatest(a, h)
),
summed AS (
    SELECT *, sum(us) OVER (PARTITION BY sensor, h ORDER BY temperature) AS up_to, sum(us) OVER (PARTITION BY sensor, h) AS covered FROM shares
)
SELECT sensor, {ts_sql('h')} AS hour_start, sum(us) / {SECOND} AS covered_s,
       sum(temperature::HUGEINT * us) / sum(us) AS mean_temperature, min(temperature) FILTER (2 * up_to >= covered) AS median_temperature
FROM summed GROUP BY sensor, h
"""

SENSOR_RANGE_ALARMS_SQL = f"""
WITH {TOPIC_CTE}, {_SENSORS},
timed AS (
    SELECT part, seq, stem AS sensor, ts, temperature, CASE WHEN temperature < 20 THEN 'low' WHEN temperature > 24 THEN 'high' ELSE 'normal' END AS state,
           max(ts) OVER (PARTITION BY part, stem ORDER BY seq) AS latest
    FROM named WHERE status = 'ok' AND "key" IS NOT NULL
),
compared AS (
    SELECT * EXCLUDE latest, lag(state, 1, 'normal') OVER (PARTITION BY part, sensor ORDER BY seq) AS previous_state FROM timed WHERE ts = latest
)
SELECT * FROM compared WHERE state <> previous_state
"""

"""DuckDB common table expressions and SQL fragments shared across queries."""

_INTEGER_PATTERN = "[+-]?[0-9]+"
_EPOCH_MS_PATTERN = "[0-9]{1,13}"
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def _parse_lines_sql(
    table: str, delimiter: str, time_pattern: str, n_fields: int
) -> str:
    """Return SQL that parses ``line`` into ``id``, ``ts``, ``temperature`` and ``outcome``."""
    return f"""(
    SELECT *, f[1] AS id,
        CASE WHEN regexp_full_match(f[2], '{time_pattern}') THEN try_cast(f[2] AS BIGINT) END AS ts,
        CASE WHEN regexp_full_match(f[3], '{_DECIMAL_PATTERN}')
             THEN try_cast(trim(f[3]) AS DOUBLE) END AS temperature,
        CASE WHEN line = '' THEN 'blank'
             WHEN len(f) < {n_fields} THEN 'too_few_fields'
             WHEN ts IS NULL THEN 'bad_time'
             WHEN {n_fields} = 3 AND NOT coalesce(isfinite(temperature), false)
             THEN 'bad_temperature'
             ELSE 'ok' END AS outcome
    FROM (SELECT *, string_split(line, '{delimiter}') AS f FROM {table}))"""


def parse_sensor_lines_sql(table: str) -> str:
    """Return SQL that parses and validates each comma-separated ``line`` in ``table``."""
    return _parse_lines_sql(table, ",", _INTEGER_PATTERN, 3)


PARSED_SENSOR_LINES = parse_sensor_lines_sql("sensor_lines")
PARSED_PROBE_LINES = _parse_lines_sql("probe_lines", "_", _EPOCH_MS_PATTERN, 3)
PARSED_KEY_LINES = _parse_lines_sql("key_lines", "-", _EPOCH_MS_PATTERN, 2)
PARSED_LETTER_LINES = _parse_lines_sql("letter_lines", "_", _EPOCH_MS_PATTERN, 2)
PARSED_FILE_LINES = _parse_lines_sql(
    r"(SELECT unnest(regexp_split_to_array(line, '[\r\n]')) AS line FROM sensor_lines)",
    ",",
    _INTEGER_PATTERN,
    3,
)
PARSED_MESSAGES = _parse_lines_sql(
    "(SELECT DISTINCT *, try(decode(payload)) AS line FROM sensor_topic)",
    ",",
    _INTEGER_PATTERN,
    3,
)

READINGS = """readings AS (
    SELECT * FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND isfinite(temperature))"""

LINE_READINGS = f"""line_readings AS (
    SELECT seq, arrived_at, file_name, id AS sensor_id, ts, temperature
    FROM {PARSED_SENSOR_LINES} WHERE outcome = 'ok')"""

MESSAGE_READINGS = f"""message_readings AS (
    SELECT msg_partition, msg_offset, appended_at, id AS sensor_id, ts AS ts_ms, temperature
    FROM {PARSED_MESSAGES} WHERE outcome = 'ok')"""

PROBE_READINGS = f"""probe_readings AS (
    SELECT seq, id AS probe_id, ts AS ts_ms, temperature
    FROM {PARSED_PROBE_LINES} WHERE outcome = 'ok')"""

KEY_EVENTS = f"""key_events AS (
    SELECT seq, arrived_at, id AS event_key, ts AS ts_ms, ts // 5000 * 5000 AS start_ms,
        max(ts) OVER earlier AS front,
        max(CASE WHEN id = 'A' THEN ts END) OVER earlier AS marker_front
    FROM {PARSED_KEY_LINES} WHERE outcome = 'ok'
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

WORDS = """words AS (
    SELECT seq, arrived_at, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS word_index
    FROM (SELECT *, [w FOR w IN string_split(line, ' ') IF w <> ''] AS pieces FROM text_lines))"""

BY_ARRIVAL = "by_arrival AS (PARTITION BY sensor_id ORDER BY seq)"
BY_TIME = "by_time AS (PARTITION BY sensor_id ORDER BY ts_ms, seq)"
ARRIVAL_MS = "(epoch_us(arrived_at) // 1000)"
TAG = "CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END"

_SHORTEST_SCIENTIFIC = """[text FOR text IN [
        printf('%.' || places || 'e', temperature) FOR places IN range(1, 17)
    ] IF text::DOUBLE = temperature][1]"""
TEMPERATURE_TEXT = rf"""CASE
    WHEN temperature = 0 OR (abs(temperature) >= 0.001 AND abs(temperature) < 1e7)
    THEN temperature::VARCHAR
    ELSE regexp_replace({_SHORTEST_SCIENTIFIC}, 'e\+?(-?)0*', 'E\1') END"""


def floor_to_interval(ms_expr: str, interval_ms: int) -> str:
    """Return SQL that rounds ``ms_expr`` down to a multiple of ``interval_ms``."""
    return f"({ms_expr} - ({ms_expr} % {interval_ms} + {interval_ms}) % {interval_ms})"


def to_utc_date(ms_expr: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"epoch_ms(({ms_expr})::BIGINT)::DATE"

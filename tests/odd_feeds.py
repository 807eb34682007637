"""Small test feeds covering the edge cases that their schemas allow.

All rows, including the corrupted lines and payloads, are synthetic. The data is skewed, with one
sensor holding a third of the rows. Timestamps include ties, exact threshold values and times before
the Unix epoch, and arrival times are not always in ``seq`` order.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 2, 28, 23, 50, tzinfo=timezone.utc)
START_MS = int(START.timestamp()) * 1000
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

COLUMN_TYPES = {
    "arrived_at": TIMESTAMP_TYPE,
    "appended_at": TIMESTAMP_TYPE,
    "temperature": pa.float64(),
    "payload": pa.binary(),
    **dict.fromkeys(
        ["seq", "ts_ms", "msg_partition", "msg_offset", "next_offset"], pa.int64()
    ),
    **dict.fromkeys(["doc_id", "event_id", "user_id"], pa.int64()),
    "ts": pa.timestamp("us"),
    "value": pa.float64(),
}

SENSOR_IDS = ["sensor_14"] * 4 + [
    "sensor_1",
    "sensorX1",
    "SENSOR_14",
    " sensor_1",
    "",
    'q"\\é',
    "😀",
    "￮",
]
STEPS_MS = [
    0,
    0,
    1,
    499,
    500,
    501,
    5_000,
    10_000,
    10_001,
    60_000,
    119_999,
    120_000,
    120_001,
]
TEMPERATURE_TEXTS = [
    "39",
    " 30 ",
    "-4.50",
    ".5",
    "5.",
    "+3.1e+1",
    "5e-4",
    "1.25E7",
    "-0.0",
    ".001",
]
BAD_TEMPERATURES = [
    "",
    "ERR",
    "NaN",
    "Infinity",
    "1e999",
    "21.5°C",
    "1d",
    "0x1p3",
    "1\t",
    ".",
    "٣",
]
BAD_TIMES = ["", " 7", "7 ", "7.0", "x", "9223372036854775808", "٣", "1e3"]
JSON_ITEMS = [
    None,
    "",
    " ",
    "null",
    "true",
    "7",
    " -8\n",
    "-7",
    "0",
    "07",
    "+7",
    "7.0",
    "2.5e3",
    "1.",
    "NaN",
    "9007199254740993",
    "9223372036854775807",
    "-9223372036854775808",
    "9223372036854775808",
    "1 2",
    '"42"',
    '""',
    r'"café \"x\" \\ \/ \n"',
    '"open',
    '"a" x',
    "'a'",
    r'"\x"',
    '{"a": 1}',
    "[]",
    '["a", 1]',
    '[ "a,\\"]" ,\t-2 ]',
    '["a", "1"]',
    '["a", 1.0]',
    '["a", 1, 2]',
    '[1, "a"]',
    '["a", ',
    '["a", 9223372036854775808]',
    '"' + "ab\\n" * 20_000 + '"',
]


def write_rows(path: Path | str, columns: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file. Columns not listed in `COLUMN_TYPES` default to string."""
    schema = pa.schema(
        [(name, COLUMN_TYPES.get(name, pa.string())) for name in columns.split()]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, path, row_group_size=250)


def generate_random_walk_readings(
    n: int, seed: int, steps=STEPS_MS, ids=SENSOR_IDS
) -> list[tuple[str, int, float]]:
    """Return ``(sensor_id, ts_ms, temperature)`` rows, in event-time order within each sensor."""
    rng = random.Random(seed)
    state = {
        sensor_id: (START_MS, rng.choice([-1.0, 0.0, 29.5]))
        for sensor_id in dict.fromkeys(ids)
    }
    rows = []
    for _ in range(n):
        sensor_id = rng.choice(ids)
        ts_ms, temperature = state[sensor_id]
        state[sensor_id] = ts_ms + rng.choice(steps), temperature + rng.choice(
            [-1, 0, 0.5, 0.5]
        )
        rows.append((sensor_id, *state[sensor_id]))
    return rows


def write_all_tables(data_dir: Path, keep_rows: bool = True) -> None:
    """Write every table to ``data_dir``. If ``keep_rows`` is false, write only the schemas."""
    rng = random.Random(1)
    tables = {
        "sensor_readings": (
            "seq arrived_at sensor_id ts_ms temperature",
            _generate_device_rows(rng),
        ),
        "sensor_lines": ("seq arrived_at file_name line", _generate_file_rows(rng)),
        "sensor_topic": (
            "msg_partition msg_offset appended_at payload",
            _generate_messages(rng),
        ),
        "topic_offsets": (
            "consumer_group msg_partition next_offset",
            [("a", 0, 0), ("a", 1, 301), ("a", 2, 10**9), ("b", 1, 300), ("c", 7, 5)],
        ),
        "sensor_state": (
            "sensor_id temperature",
            [
                ("sensor_14", None),
                ("", 1.0),
                ("retired", None),
                ("sensor_1 ", 2.0),
                ("lone", 30.0),
            ],
        ),
        "probe_lines": (
            "seq arrived_at line",
            _add_arrival_columns(rng, zip(_generate_sensor_lines(rng, "_", 1))),
        ),
        "key_lines": ("seq arrived_at line", _generate_event_rows(rng, "-")),
        "letter_lines": ("seq arrived_at line", _generate_event_rows(rng, "_")),
        "text_lines": (
            "seq arrived_at line",
            _add_arrival_columns(rng, zip(_generate_texts(rng, " "))),
        ),
        "mixed_values": ("seq item_json", list(enumerate(JSON_ITEMS * 2, -9))),
        "documents": (
            "doc_id text",
            list(enumerate([None, *_generate_texts(rng, " \r\n")])),
        ),
        "events": ("event_id ts user_id value", _generate_user_events(rng)),
    }
    for name, (columns, rows) in tables.items():
        write_rows(data_dir / f"{name}.parquet", columns, rows if keep_rows else [])


def _add_arrival_columns(rng: random.Random, rows) -> list[tuple]:
    """Prepend ``seq`` and ``arrived_at`` to each row and return the rows in random order."""
    seq, arrived_at, sequenced_rows = -500, START, []
    for row in rows:
        seq += rng.choice([1, 2, 10**12])
        gap = timedelta(days=1) if rng.random() < 0.005 else timedelta()
        arrived_at += gap + timedelta(milliseconds=rng.choice(STEPS_MS + [0.4] * 20))
        sequenced_rows.append(
            (seq, arrived_at - timedelta(days=rng.random() < 0.02), *row)
        )
    rng.shuffle(sequenced_rows)
    return sequenced_rows


def _perturb_order(rng: random.Random, rows: list) -> list:
    sort_keys = [i + rng.choice([0] * 8 + [5, 200]) for i in range(len(rows))]
    return [rows[i] for i in sorted(range(len(rows)), key=sort_keys.__getitem__)]


def _generate_device_rows(rng: random.Random) -> list[tuple]:
    rows = generate_random_walk_readings(900, seed=2)
    rows += [("sensor_14", ms, 31.0) for ms in (-120_001, -5_000, -1, 0, 1, 4_999)]
    rows += [("resender", START_MS, 29.0 + rng.randrange(4)) for _ in range(60)]
    rows += [("lone", START_MS, 30.0), (None, START_MS, 1.0), ("broken", None, 1.0)]
    rows += [
        ("sensor_1", START_MS, invalid)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    return _add_arrival_columns(rng, _perturb_order(rng, rows))


def _generate_sensor_lines(
    rng: random.Random, delimiter: str, unit_ms: int
) -> list[str]:
    valid_rows = [
        (s, ms // unit_ms, t)
        for s, ms, t in generate_random_walk_readings(500, rng.random())
    ]
    start_ts = START_MS // unit_ms
    edge_cases = [
        ("sensor_1", start_ts, text) for text in TEMPERATURE_TEXTS + BAD_TEMPERATURES
    ]
    edge_cases += [
        (f"only{i}", start_ts, text) for i, text in enumerate(TEMPERATURE_TEXTS)
    ]
    edge_cases += [
        ("sensor_14", text, 1)
        for text in BAD_TIMES + ["+7", "-7", "007", "0", 2**63 - 1]
    ]
    edge_cases += [
        ("",),
        ("  ",),
        ("a",),
        ("a", start_ts),
        ("", "", ""),
        ("a", start_ts, 2, "extra", ""),
    ]
    return [
        delimiter.join(map(str, fields))
        for fields in _perturb_order(rng, valid_rows + edge_cases)
    ]


def _generate_file_rows(rng: random.Random) -> list[tuple]:
    lines = ["", *_generate_sensor_lines(rng, ",", 1000)]
    file_names = [
        f"gate-{(i + rng.randrange(80)) // 70}.txt" for i in range(len(lines))
    ]
    repairable = [
        "a;1;2",
        "a; 1 ;2°C;x",
        "a,1,2°C°C",
        "a;1,2",
        "a, ,2",
        "a, 1 2 ,3",
        "a,1,2 °C",
    ]
    edge_cases = [("empty.txt", ""), ("joined.txt", "a,1,2\r\nb,3,4\rc,5,6")]
    return _add_arrival_columns(
        rng,
        [*zip(file_names, lines), *edge_cases, *[("old.txt", x) for x in repairable]],
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    payloads = [line.encode() for line in _generate_sensor_lines(rng, ",", 1)]
    payloads += [None, b"s\xff,1,2", b"s\xed\xa0\x80,1,2", b"huge,1,2e23", b"\xc3"]
    arrivals = sorted(_add_arrival_columns(rng, zip(payloads)))
    rows = [
        (i % 3, i // 3 * 3, appended_at, payload)
        for i, (_, appended_at, payload) in enumerate(arrivals)
    ]
    return rows + rng.sample(rows, 40) + rows[-5:]


def _generate_event_rows(rng: random.Random, delimiter: str) -> list[tuple]:
    lines = [f"B{delimiter}{START_MS + 90_000}"]
    ts_ms = START_MS
    for _ in range(600):
        ts_ms += rng.choice([0, 1, 999, 1_000, 4_000, 5_000])
        skew_ms = rng.choice(
            [0] * 12 + [1_000, 6_000, 60_000, 65_000, 5_005_000, -3_000]
        )
        lines.append(
            f"{rng.choice(['A', 'A', 'B', 'a', 'A ', ''])}{delimiter}{ts_ms - skew_ms}"
        )
    edge_case_times = [*BAD_TIMES, "0", "+7", "1" * 14, f"{ts_ms}{delimiter}extra"]
    return _add_arrival_columns(
        rng,
        zip([*lines, "", "A", *[f"A{delimiter}{time}" for time in edge_case_times]]),
    )


def _generate_texts(rng: random.Random, separators: str) -> list[str]:
    words = ["tiu"] * 5 + ["", "Tiu", "tiu,", "a\tb", "a b", "é", "é", "😀", "￮"]
    return ["broken\nin\rthree lines\r\n"] + [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(length))[:-1]
        for length in rng.choices([0, 1, 3, 8, 200], k=120)
    ]


def _generate_user_events(rng: random.Random) -> list[tuple]:
    event_time, rows = datetime(1969, 12, 20), []
    for _ in range(500):
        event_time += timedelta(
            milliseconds=rng.choice([0, 0, 0.4, 3_600_000, 21_600_000, 21_600_001])
        )
        value = rng.choice([-1.0, 0.0, 1.5, 2.5, 2.5, 7.0, math.nan, math.inf, None])
        rows.append(
            (rng.randrange(3), event_time, rng.choice([1, 1, 1, 2, 3, None]), value)
        )
    return [*rows, *rows[:40], (9, None, 1, 1.0)]

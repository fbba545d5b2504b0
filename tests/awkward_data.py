"""Small synthetic tables with frequent edge cases and intentionally malformed records."""

import random
from datetime import datetime, timedelta

from tests.helpers import at, log_line

NAN, INFINITY = float("nan"), float("inf")
OVERLONG = "7" * 101

# Sensor "3" is the hot key. The last two IDs sort differently by code point and UTF-16 code unit.
SENSORS = ["3"] * 10 + [
    "1",
    "2",
    "4",
    "5",
    "6",
    "7",
    "8",
    "9",
    "10",
    "010",
    "10 ",
    " 04",
    "000",
]
SENSORS += ["77", "88", "99", "", None, OVERLONG, "\uff5e", "\U0001f527"]

SENSOR_MAP = [
    *[("1", sensor) for sensor in ("1", "2", "3", "3", "10", "\uff5e", "\U0001f527")],
    *[
        ("2", "4"),
        ("2", "2"),
        ("3", "5"),
        ("3", "6"),
        ("4", "6"),
        ("4", "7"),
        ("10", "6"),
    ],
    *[
        ("10", "8"),
        ("01", "9"),
        ("5", "10 "),
        ("5", ""),
        ("5", "50"),
        ("6", None),
        ("7", "51"),
    ],
    *[(None, "1"), (None, "88"), (None, None), ("unlisted", "99"), (OVERLONG, "52")],
]
EQUIPMENT = [
    *[
        ("1", "AA", "north"),
        ("1", "AA", "north"),
        ("2", "BB", "North"),
        ("2", None, "north"),
    ],
    *[
        ("3", "AA", None),
        ("4", "00000012", "north "),
        ("10", None, "\U0001f527"),
        ("8", "ZZ", ""),
    ],
    *[
        ("5", "aa", "\uff5e"),
        ("6", "CC", "south"),
        ("7", None, None),
        (None, "AA", "nowhere"),
    ],
]

MAP_FILES = [
    "equipment_id;sensor_id\r\n1;1\r\n1;3\r\n1;3\r\n\r\n2;2\r\n3\r\nNA;5\r\n;\r\n4;10 \r\n",
    '\ufeff  \n "x";sensor _id; equipment_id\n"a;b";"6";"3"\n"""";"";"NULL"\n;7;"4""";extra',
    f"sensor_id;equipment_id\n{OVERLONG};1\n{OVERLONG[1:]};1\n\t\n8;10\r",
    "equipment_id,sensor_id\r\n1,9\r\n",
    "equipment_id;sensor_id;sensor_id\n1;9;9\n",
    "Equipment_ID;sensor_id\n1;9\n",
    "equipment_id;sensor_id",
    "",
]
LIST_FILES = [
    '[{"equipment_id": 1, "code": "AA", "group_name": "north"},\r\n {"equipment_id": "2"}, {}]',
    '[{"equipment_id": 1, "code": null, "group_name": "s\\u00e3o \\"x\\" "}, {"equipment_id": 3, '
    '"code": "00123456", "site": {"code": "inner"}, "Group_name": "x"}, {"equipment_id": 3}]',
    f'[{{"equipment_id": 4, "code": "", "group_name": "{"🔧" * 100}"}},'
    f' {{"equipment_id": 1, "code": true, "group_name": "{OVERLONG}"}}]',
    ' [{"equipment_id": 7, "code": null}, {"equipment_id": 11, "code": 12, "group_name": ""}] ',
    '[{"equipment_id": 9, "code": "cut"}, {"equipm',
    '[{"equipment_id": 9}] trailing',
    '[{"equipment_id": 9}, null]',
    '[{"equipment_id": 9}, 5]',
    '{"equipment_id": 9}',
    "[]",
    "",
]

EDGE_CASE_LINES = [
    *[
        "",
        "   ",
        "\t",
        "\t\t\t\t\t",
        "no tabs",
        '"quoted\ttext',
        "# 链路恢复",
        "\ufeffNA\tNA\tNone",
    ],
    *[
        log_line(ts)
        for ts in ("2020-1-5 9:1:2", "2020/01/05 09:01:02", "2020-01-05", "NA")
    ],
    *[
        log_line(ts)
        for ts in ("2020-02-30 00:00:00", "2020-01-05T24:00:00", "1582-10-10")
    ],
    *[
        log_line(ts)
        for ts in ("0000-01-01 00:00:00", "2020-01-05 23:59:60", "２０２０-01-05")
    ],
    *[log_line(ts) for ts in ("2020-01-05 01:02:03.456", "0001-01-01", "12020-01-055")],
    *[
        log_line("2020-01-06 00:00:00", t=t, v=t)
        for t in (".5", "36,57", "+4.", "--", "1-2", "")
    ],
    log_line("2020-01-07 00:00:00", t="-0.00", v=OVERLONG) + "\textra" * 3,
    log_line("2020-01-07 00:00:00", level="warnıng"),
    log_line("2020-01-07 00:00:00")[:40],
]

# Month and year boundaries, both DST transitions, and a week of consecutive days.
_ANCHORS = [
    *map(
        at, ["2019-10-01", "2019-11-03 01:00", "2020-01-01", "2020-02-01", "2020-03-01"]
    ),
    *map(at, ["2020-03-08 02:00", "2020-03-18", "2020-04-01"]),
    *[at("2019-12-26") + timedelta(days=day) for day in range(9)],
    *[at("2019-11-29") + timedelta(days=day) for day in range(4)],
]


def _random_time(rng: random.Random) -> datetime:
    """Return a timestamp on or near a ten-minute boundary, where all job thresholds fall."""
    jitter = rng.choice([0] * 5 + [1e-6, 1, -1, -0.25])
    return rng.choice(_ANCHORS) + timedelta(
        minutes=10 * rng.randint(-9, 9), seconds=jitter
    )


def _random_reading(rng: random.Random, mean: float) -> float | None:
    if rng.random() < 0.2:
        return rng.choice(
            [None, None, NAN, INFINITY, -INFINITY, 0.0, -0.0, 999.0, -999.99, 1e6]
        )
    return round(rng.gauss(mean, 3), 1)


def _failures(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(2500):
        ts = _random_time(rng)
        sensor = rng.choice(SENSORS)
        delay = rng.choice(
            [0, 0.5, 3600, 3600, 90_000, 172_800, 172_800.5, 172_801, -0.5]
        )
        is_stuck = sensor in ("8", "9") and rng.random() < 0.85
        readings = (
            (5.0, 0.0)
            if is_stuck
            else (_random_reading(rng, 40), _random_reading(rng, -2))
        )
        log_date = rng.choice(
            [ts] * 40 + [None, at("2000-01-01"), at("2009-12-31 23:50")]
        )
        row = (log_date, sensor, *readings, ts + timedelta(seconds=delay))
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    files = [(at("2020-01-08"), EDGE_CASE_LINES), (at("2020-02-01"), ["", " "])]
    levels = [
        "ERROR",
        "ERROR",
        "WARNING",
        "WARNING",
        " error ",
        "Warning",
        "FATAL",
        "",
        "NA",
    ]
    lines = []
    for _ in range(900):
        ts = _random_time(rng).replace(microsecond=0)
        readings = rng.choice(
            [("5.0", "0"), ("5.00", "-0.0"), ("err", "1.5"), ("61.25", "-3")]
        )
        lines.append(
            (ts, log_line(ts, rng.choice(SENSORS), rng.choice(levels), *readings))
        )
    for anchor in _ANCHORS:
        nearby = [text for ts, text in lines if abs(ts - anchor) < timedelta(hours=2)]
        for hours in (1, 72, 168):
            files.append(
                (anchor + timedelta(hours=hours), rng.sample(nearby, len(nearby) // 2))
            )
    resent_at = at("2020-01-09")
    files += [
        (resent_at, EDGE_CASE_LINES),
        (resent_at, EDGE_CASE_LINES[::-1]),
        (resent_at, EDGE_CASE_LINES * 2),
    ]
    files += [
        (resent_at, ["a", "b", "a"]),
        (resent_at, ["a", "a", "b"]),
        (resent_at, ["a", "a", "b"]),
    ]
    return [
        (file_id, 1 + line_index * (1 + file_id % 3), received_at, text)
        for file_id, (received_at, file_lines) in enumerate(files, start=-1)
        for line_index, text in enumerate(file_lines)
    ]


def _generate_sensor_moves(rng: random.Random) -> list[tuple]:
    rows = []
    for move_id in range(150):
        sensor = rng.choice(["3", "3", "3", "1", "6", "77", "new", None])
        ts = rng.choice([_random_time(rng)] * 9 + [None])
        row = (
            move_id,
            sensor,
            rng.choice(["1", "1", "2", "unlisted", None]),
            ts,
            _random_time(rng),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "failures": _failures(rng),
        "log_lines": _generate_log_lines(rng),
        "sensor_moves": _generate_sensor_moves(rng),
        "equipment_sensors": SENSOR_MAP,
        "equipment": EQUIPMENT,
        "sensor_map_files": list(enumerate(MAP_FILES, start=-1)),
        "equipment_files": list(enumerate(LIST_FILES, start=2**40)),
    }

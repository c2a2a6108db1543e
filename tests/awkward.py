"""Generate a small edge-case dataset for tests. All people, devices and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER, Feed
from stridelake.functions.clock import DAY_MS
from stridelake.operators.timeline import CHUNK_BITS
from stridelake.sources.archive import ARCHIVE_DDL
from tests.support import arrow_table, make_customer

MAX_LONG = 2**63 - 1
NAN, INF = float("nan"), float("inf")

EMAILS = [
    "a@x.test",
    "A@x.test",
    "a@x.test ",
    "",
    "é@x.test",
    "é@x.test",
    "～@x.test",
    "\U0001f600@x.test",
]
SERIALS = ["s1", "S1", " s1", "", "s2", "s3", "0000"]
NAMES = ["Ann", "", None, ' "q" \\ \t\n\r  ', "名", "n" * 5000]
AXIS_VALUES = [0.0, -0.0, 0.1, -0.25, 1.0, 7.999, 8.0, -8.0, 1e30, NAN, INF, -INF, None]
DISTANCES = [None, -1, 0, 100, 149, 150, 275, 275, 8189, 8190, 2**31 - 1]

# Timestamps cluster around day and chunk boundaries and at both ends of the bigint range.
BASE_TIMESTAMPS = [
    0,
    -DAY_MS,
    19_810 * DAY_MS,
    407_000 << CHUNK_BITS,
    1_711_324_800_000,
]
TIME_OFFSETS_MS = [-60_001, -60_000, -1001, -1000, -501, -500, -250, -1, 0]
TIME_OFFSETS_MS += [0, 1, 250, 499, 500, 1000, 4999, 5000, 60_000, 120_001]
EXTREME_TIMESTAMPS = [None, MAX_LONG, MAX_LONG - 300, -MAX_LONG - 1, -MAX_LONG + 200]

EDGE_CASE_LINES = [
    "",
    " \t",
    "{}",
    " { } \r",
    "null",
    "7",
    '"text"',
    '[{"user": "a@x.test"}]',
    '{"user": "a@x.test"} trailing',
    '{"user": "a@x.test"}{"user": "A@x.test"}',
    '{"user": "a@x.test"},{"end":null}]',
    '{"user": "a@x.test",}',
    "{'user': 'a@x.test'}",
    '{"x": NaN}',
    '{"timestamp": 01}',
    '{"email": "cut off \\',
    '{"user": "raw\ttab"}',
    '{"USER": "first", "user": "a@x.test", "x": 1, "X": "2", "y": "2", "Y": 2e0, "z": -0.0,'
    ' "timestamp": 5, "timestamp": 0}',
    '{"\\u0075ser": "\\u0022 a\\" \\\\", "timestamp": 1e3, "x": [1], "y": {"x": 1}, "z": true,'
    ' "app": {"user": "inner"}}',
    '{"user": 12, "serialNumber": true, "phone": 5550001111, "email": ["a", {"b": " c"}],'
    ' "timestamp": 9223372036854775808}',
    '{"sensorReadingTime": 1.0, "distanceFromObject": 2147483648, "batteryLevel": "9",'
    ' "shareWithResearchAsOfDate": "1"}',
    '{"sensorReadingTime": -0, "distanceFromObject": -2147483648, "BatteryLevel": 9, "serialnumber": "s1", "": null}',
    '{" user": "spaced key", "user": null, "shareWithResearchAsOfDate": 0, "lastUpdateDate": " 7", "email": "7"}',
    '{"user":"null","x":1,"X":null,"y":null,"Y":2,"app":{"z":3,"user":"inner"},"timestamp":999999999999999999}',
    '{"user":":1,","serialNumber":":\\"x\\"}","email":"}","distanceFromObject":999999999}',
    '{"user":":1,",":2.5}":"","distanceFromObject":1000000000}',
    '}\t"a@x.test"\t1\t2\t3\t4',
]

FOLDERS = ["", "east/", "west/deep/", "a b+c%20=é*/", "/", "long/" * 60]
ARRIVAL_TIMES = [
    datetime(2024, 3, day, tzinfo=timezone.utc) + timedelta(microseconds=offset)
    for day in (4, 18, 26)
    for offset in (-1, 0, 1, 1000)
]


def generate_landing_rows(seed: int) -> dict[Feed, list[tuple]]:
    """Generate rows for all three feeds with nulls, duplicates, hot keys, extreme timestamps and non-finite values."""
    choice = random.Random(seed).choice

    def random_timestamp() -> int | None:
        return (
            choice(EXTREME_TIMESTAMPS)
            if choice(range(12)) == 0
            else choice(BASE_TIMESTAMPS) + choice(TIME_OFFSETS_MS)
        )

    def random_date() -> int | None:
        return choice([None, 0, random_timestamp(), random_timestamp()])

    emails = [*EMAILS, None]
    serials = [*SERIALS, None]
    customers = [
        (
            choice(NAMES),
            choice(emails),
            None,
            choice(["", None]),
            choice(serials),
            MAX_LONG,
            random_date(),
            random_date(),
            random_date(),
            random_date(),
        )
        for _ in range(30)
    ]
    customers += [
        *customers[:5],
        (None,) * 10,
        make_customer("silent@x.test", "s4"),
        make_customer("no@x.test", "s5", None),
    ]
    users = [*emails, " A@X.TEST", "É@x.test", "no@x.test", "fleet@x.test"]
    motion = [
        (
            choice(users),
            random_timestamp(),
            *(choice([0.5, choice(AXIS_VALUES)]) for _ in "xyz"),
        )
        for _ in range(400)
    ]
    steps = [
        (
            random_timestamp(),
            choice([*serials, "s4", "s5", "S2 ", "s9", "link-3"]),
            choice(DISTANCES),
        )
        for _ in range(400)
    ]

    # Add a chain of resold trainers whose owners have readings at the same timestamps, and an account with many trainers.
    for link in range(40):
        owner = f"owner-{link * 17 % 40}@x.test"
        customers += [
            make_customer(owner, f"link-{link}"),
            make_customer(owner, f"link-{link + 1}", None, 2),
        ]
        motion += [
            (owner, ts, 0.0, 0.0, 1.0)
            for ts in (77, choice([78, 79, 79]), choice(range(80, 99)))
        ]
        steps += [
            (ts, f"link-{link}", 200)
            for ts in (77, choice([78, 79]), choice(range(80, 99)))
        ]
    customers += [
        make_customer("fleet@x.test", serial)
        for serial in (*SERIALS, *(f"spare-{n}" for n in range(20)))
    ]
    steps += [
        (base_ts + 70_000 * n, "frozen", 8190 + n // 9)
        for base_ts in BASE_TIMESTAMPS
        for n in range(-12, 12)
    ]
    steps += [((n - 5) << CHUNK_BITS, "asleep", 3) for n in range(10)]

    # Add two trainers with a clock skew of +130 ms, one with only a few readings to estimate it from.
    for serial, timestamps in (
        ("ahead", range(9000, 12_000, 200)),
        ("briefly ahead", range(9000, 10_000, 200)),
    ):
        customers.append(make_customer(f"{serial}@x.test", serial))
        motion += [(f"{serial}@x.test", ts, 0.0, 0.0, ts / 10_000) for ts in timestamps]
        steps += [(ts + 130, serial, ts // 100) for ts in timestamps]
    return {
        CUSTOMER: customers,
        ACCELEROMETER: motion + motion[:30],
        STEP_TRAINER: steps + steps[:30],
    }


def generate_archive_lines(feed: Feed, rows: list[tuple], seed: int) -> list[tuple]:
    """Serialize rows as JSON with mixed-case keys, add edge-case lines and assign random paths and arrival times."""
    choice = random.Random(seed).choice
    lines = [
        json.dumps(
            {
                choice([name, name.upper(), name.title()]): value
                for name, value in zip(feed.columns, row)
            },
            ensure_ascii=choice([True, False]),
        )
        for row in rows
    ]
    return [
        (f"{choice(FOLDERS)}{choice('bB')}.json", line_no, choice(ARRIVAL_TIMES), line)
        for line_no, line in enumerate([*lines, *EDGE_CASE_LINES, *EDGE_CASE_LINES], 1)
    ]


def write_data_folder(
    folder: Path, tables: dict[Feed, list[tuple]], archives: dict[Feed, list[tuple]]
) -> Path:
    for feed in FEEDS:
        pq.write_table(
            arrow_table(feed.ddl, tables.get(feed, [])),
            folder / f"{feed.landing_table}.parquet",
        )
        pq.write_table(
            arrow_table(ARCHIVE_DDL, archives.get(feed, [])),
            folder / f"{feed.name}_json.parquet",
        )
    return folder


def write_edge_case_folder(folder: Path, seed: int = 1) -> Path:
    archives = {
        feed: generate_archive_lines(feed, rows, seed)
        for feed, rows in generate_landing_rows(-seed).items()
    }
    return write_data_folder(folder, generate_landing_rows(seed), archives)

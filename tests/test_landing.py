"""Tests for parsing raw lines and reading landing folders. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import numpy as np
import pytest

from stridelake.analytics.deliveries import discover_keys
from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER, Feed
from stridelake.functions import json_plain
from stridelake.operators.zones import trusted_customers
from stridelake.plans.ingest import create_landing_view, load_feed
from stridelake.quality.results import LOAD_RESULTS
from stridelake.sources.archive import archive_lines
from stridelake.sources.dataset import Dataset
from stridelake.sources.folders import read_feed, read_lines
from stridelake.sources.parsing import validate_lines, parse_rows
from tests.awkward import EDGE_CASE_LINES
from tests.support import assert_same_rows, make_df, local_folder, collect_sorted_rows

STEP_LINES = [
    '{"sensorReadingTime": 1, "serialNumber": "a", "distanceFromObject": 10}',
    '{"SERIALNUMBER": "b", "sensorreadingtime": 2, "distanceFromObject": "7"}',
    "",
    '{"sensorReadingTime": 3, "seri',
]
STEP_ROWS = [(1, "a", 10), (2, "b", None)]


class JsonInteger(str):
    """The source text of a JSON integer."""


class JsonDecimal(str):
    """The source text of a JSON number with a fraction or an exponent."""


def json_text(value: object) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(key)}:{json_text(item)}" for key, item in value.items()
            )
            + "}"
        )
    return (
        str(value)
        if isinstance(value, (JsonInteger, JsonDecimal))
        else json.dumps(value, ensure_ascii=False)
    )


def parse_json_members(line: str) -> list[tuple] | None:
    """Return a line's key-value pairs using Python's JSON parser, or None if it is not a single JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def record_members(members: list[tuple]) -> dict:
        objects.append(members)
        return dict(members)

    objects = []
    try:
        parsed = json.loads(
            line,
            parse_int=JsonInteger,
            parse_float=JsonDecimal,
            parse_constant=reject_constant,
            object_pairs_hook=record_members,
        )
    except ValueError:
        return None
    return objects[-1] if isinstance(parsed, dict) else None


def cast_json_value(value: object, sql_type: str) -> object:
    if value is None or (sql_type == "string" and type(value) is str):
        return value
    if sql_type == "string":
        return json_text(value)
    if sql_type == "float":
        with np.errstate(over="ignore"):
            return (
                float(np.float32(value))
                if type(value) in (JsonInteger, JsonDecimal)
                else None
            )
    limit = 2**63 if sql_type == "bigint" else 2**31
    return (
        int(value)
        if type(value) is JsonInteger and -limit <= int(value) < limit
        else None
    )


def reference_parse_line(line: str, feed: Feed) -> tuple:
    """Return the expected row for a line: its raw text, schema columns and validation result."""
    members = parse_json_members(line)
    if members is None:
        return (
            line,
            *[None] * len(feed.fields),
            False,
            "broken" if line.strip() else None,
            None,
        )
    raw_values = {key.lower(): value for key, value in members}
    values = {
        name: cast_json_value(raw_values.get(name), sql_type)
        for name, sql_type in feed.fields
    }
    invalid_columns = ",".join(
        name
        for name, value in values.items()
        if value is None and raw_values.get(name) is not None
    )
    return (
        line,
        *values.values(),
        True,
        "misfit" if invalid_columns else None,
        invalid_columns or None,
    )


@pytest.fixture(scope="module")
def damaged_lines() -> list[str]:
    rng = random.Random(5)
    escaped = [
        '{"user":"a\\"b\\\\","timeStamp":17,"x":-0.5,"y":1,"z":2e-3}',
        '{ "Z": 1e999, "app": {"user": [1, "]"]}, "User": " \\u00e9\\n", "user": "é", "x": null }',
        '{"phone":5550001111.0,"eMail":"\\u007a#1","birthDay":[1.50,-2E+3],"lastUpdateDate":-10}',
    ]
    plain = [
        '{"User":"é, b:","timeStamp":170,"x":-10.5,"y":1,"z":2e-3,"X":null,"app":{"y":7,"os":"a"}}',
        '{"sensorReadingTime": 922337203685477580, "serialNumber": "s", "distanceFromObject": 214748365, "on": true}',
        '{"phone": 12345678901234567890.50, "customerName": "#7", "shareWithResearchAsOfDate": 10}',
    ]

    def mutate_line(line: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", "", *'{}[]",:\\ \t0.-ntu'])
                + line[pos + rng.randint(0, 2) :]
            )
        return line

    lines = [*escaped, *plain, *EDGE_CASE_LINES]
    return lines + [
        mutate_line(rng.choice(corpus))
        for corpus in (lines, escaped, plain)
        for _ in range(3000)
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_validation_matches_strict_parser_on_fuzzed_lines(spark, damaged_lines, feed):
    validated = validate_lines(
        make_df(spark, "json_line string", [(line,) for line in damaged_lines]), feed
    )
    assert_same_rows(
        validated, [reference_parse_line(line, feed) for line in damaged_lines]
    )


def test_discovered_keys_and_types_match_strict_parser_on_fuzzed_lines(
    spark, damaged_lines
):
    type_names = {
        str: "string",
        JsonInteger: "integer",
        JsonDecimal: "decimal",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    objects = [dict(parse_json_members(line) or []) for line in damaged_lines]
    expected = Counter(
        (key, type_names.get(type(value), "null"))
        for members in objects
        for key, value in members.items()
    )
    lines = make_df(
        spark,
        "json_line string, landed_at timestamp",
        [(line, None) for line in damaged_lines],
    )
    actual = discover_keys(lines, ACCELEROMETER).select(
        "json_key", "json_type", "line_count"
    )
    assert_same_rows(actual, [(*member, count) for member, count in expected.items()])


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_most_typical_lines_use_fast_path(spark, test_data, feed):
    lines = Dataset(spark, str(test_data / "sf0.01")).archive(feed)
    is_plain = json_plain.is_plain(json_plain.capture_fields("json_line", feed.columns))
    assert lines.selectExpr(f"avg(int({is_plain}))").first()[0] > 0.8


def test_long_lines_and_many_keys_are_parsed_without_truncation(spark):
    many_keys = {f"key{i}": i for i in range(50_000)}
    records = [
        {"user": "u" * 1_000_000, "x": 1},
        {**many_keys, "user": "plain"},
        {**many_keys, "user": "\n" * 100_000},
    ]
    lines = make_df(
        spark, "json_line string", [(json.dumps(record),) for record in records]
    )
    assert_same_rows(
        parse_rows(lines, ACCELEROMETER).select("user"),
        [(record["user"],) for record in records],
    )


def test_parsed_value_is_independent_of_surrounding_json(spark):
    numbers = [
        "5550001111",
        "5550001111.0",
        "1.50",
        "1E3",
        "-0",
        "1e999",
        "12345678901234567890.5",
    ]
    templates = [
        '{{"{}":{}}}',
        '{{"{}":\t{}}}',
        '{{"a":"\\u005a 1","{}":{}}}',
        '{{"{}": {} ,"a":[1]}}',
    ]
    lines = [
        (number, template.format(key, number))
        for number in numbers
        for template in templates
        for key in ("phone", "x")
    ]
    lines = make_df(spark, "number string, json_line string", lines)
    phones = (
        parse_rows(lines, CUSTOMER, "number")
        .filter("phone IS NOT NULL")
        .select("number", "phone")
    )
    assert_same_rows(phones, [(number, number) for number in numbers] * len(templates))
    x_values = (
        parse_rows(lines, ACCELEROMETER, "number")
        .filter("x IS NOT NULL")
        .selectExpr("number", "string(x)")
    )
    assert Counter(Counter(collect_sorted_rows(x_values)).values()) == {
        len(templates): len(numbers)
    }
    nested = make_df(
        spark, "json_line string", [('{"phone": [1.50, {"#1": "#2 \\"#3\\""}]}',)]
    )
    assert parse_rows(nested, CUSTOMER).first().phone == '[1.50,{"#1":"#2 \\"#3\\""}]'


def test_consent_accepts_any_integer_and_ignores_key_case(spark):
    consents = {
        "absent": "",
        "null": "null",
        "zero": "0",
        "dated": "17",
        "quoted": '"17"',
        "true": "true",
    }
    lines = [
        (
            f'{{"eMail": "{name}"'
            + (f', "shareWithResearchAsOfDate": {value}}}' if value else "}"),
        )
        for name, value in consents.items()
    ]
    trusted = trusted_customers(
        parse_rows(make_df(spark, "json_line string", lines), CUSTOMER)
    )
    assert collect_sorted_rows(
        trusted.select("email", "sharewithresearchasofdate")
    ) == [("dated", 17), ("zero", 0)]


def test_filters_do_not_duplicate_json_parsing(spark, tmp_path):
    df = read_feed(spark, CUSTOMER, [str(tmp_path)]).filter(
        "email > 'a' AND lastupdatedate > 0"
    )
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("split(regexp_replace("), plan.count("from_json(")) == (1, 1)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_empty_folder_returns_declared_schema_and_no_rows(spark, tmp_path, feed):
    df = read_feed(spark, feed, [str(tmp_path)])
    assert (tuple(df.dtypes), collect_sorted_rows(df)) == (feed.fields, [])


def test_read_feed_reads_folders_recursively_and_deduplicates_paths(spark, tmp_path):
    (tmp_path / "east" / "day=1").mkdir(parents=True)
    (tmp_path / "west").mkdir()
    (tmp_path / "east" / "day=1" / "a.json").write_text(STEP_LINES[0] + "\r\n")
    (tmp_path / "west" / "b.json").write_text("\n".join(STEP_LINES[1:]))
    folders = [str(tmp_path / name) for name in ("west", "east", "west")]
    assert collect_sorted_rows(read_feed(spark, STEP_TRAINER, folders)) == STEP_ROWS


def test_load_quarantines_and_counts_invalid_lines_and_is_rerunnable(
    spark, lake, tmp_path
):
    assert (
        load_feed(lake, STEP_TRAINER, read_lines(spark, [str(tmp_path)])).row_count == 0
    )
    (tmp_path / "a.json").write_text("\n".join(STEP_LINES))
    for _ in range(2):
        result = load_feed(lake, STEP_TRAINER, read_lines(spark, [str(tmp_path)]))
    assert (result.row_count, result.broken_lines, result.misfit_lines) == (2, 1, 1)
    assert (
        collect_sorted_rows(spark.table(f"{lake.database}.step_trainer_loaded"))
        == STEP_ROWS
    )
    quarantined = lake.read(result.quarantine).selectExpr(
        "reason", "misfit_columns", "json_line", "right(file_path, 7)"
    )
    assert collect_sorted_rows(quarantined) == [
        ("broken", None, STEP_LINES[3], "/a.json"),
        ("misfit", "distancefromobject", STEP_LINES[1], "/a.json"),
    ]
    load_metrics = lake.read(LOAD_RESULTS).select(
        "feed", "row_count", "broken_lines", "misfit_lines"
    )
    assert collect_sorted_rows(load_metrics) == [
        ("step_trainer", 0, 0, 0),
        ("step_trainer", 2, 1, 1),
        ("step_trainer", 2, 1, 1),
    ]


def test_landing_view_includes_files_added_after_creation(lake):
    landing = create_landing_view(lake, STEP_TRAINER)
    assert collect_sorted_rows(lake.read(landing)) == []
    (local_folder(lake, landing.folder) / "a.json").write_text("\n".join(STEP_LINES))
    lake.refresh(landing)
    assert collect_sorted_rows(lake.read(landing)) == STEP_ROWS


def test_archived_lines_are_numbered_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    for name, count in (("a.json", 500), ("b.json", 3)):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, count + 1))
        )
    numbered = archive_lines(session, [str(tmp_path)]).selectExpr(
        "line_no", "bigint(json_line)"
    )
    assert_same_rows(
        numbered, [(line_no, line_no) for line_no in (*range(1, 501), 1, 2, 3)]
    )

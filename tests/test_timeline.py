"""Compare the chunked operators with per-key Python references, using tiny chunks to exercise chunk boundaries."""

from __future__ import annotations

from itertools import groupby

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stridelake.operators.timeline import (
    join_as_of,
    merge_spans,
    find_value_runs,
    with_nearest,
    with_previous,
)
from tests.support import assert_same_rows, make_df

BITS, REACH = 3, 5
POINT = "key int, time bigint, value int"
EVENT = "key int, time bigint"

time_key_strategy = st.tuples(st.integers(0, 5), st.integers(-40, 40))
points_strategy = st.dictionaries(
    time_key_strategy, st.integers(0, 1), min_size=60, max_size=200
)
events_strategy = st.sets(time_key_strategy, min_size=30, max_size=100)
fast_settings = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def to_sorted_rows(points: dict) -> list[tuple]:
    return sorted((*time_key, value) for time_key, value in points.items())


@fast_settings
@given(points=points_strategy)
def test_with_previous_returns_previous_value_within_lookback(spark, points):
    def get_previous_value(key, time):
        return next(
            (
                points[key, time - lag]
                for lag in range(1, REACH + 1)
                if (key, time - lag) in points
            ),
            None,
        )

    actual_df = with_previous(
        make_df(spark, POINT, to_sorted_rows(points)),
        "key",
        "time",
        "value",
        REACH,
        BITS,
    )
    assert_same_rows(
        actual_df,
        [
            (key, time, value, get_previous_value(key, time))
            for key, time, value in to_sorted_rows(points)
        ],
    )


@fast_settings
@given(points=points_strategy, probes=events_strategy)
def test_with_nearest_matches_nearest_point_within_tolerance(spark, points, probes):
    expected = []
    for key, time in probes:
        offsets = [
            offset
            for offset in range(-REACH, REACH + 1)
            if (key, time + offset) in points
        ]
        if offsets:
            offset = min(offsets, key=abs)
            expected.append((key, time, points[key, time + offset], offset))
    probes_df = make_df(spark, EVENT, probes)
    points_df = make_df(spark, POINT, to_sorted_rows(points))
    assert_same_rows(
        with_nearest(probes_df, points_df, "key", "time", "value", REACH, BITS),
        expected,
    )


@fast_settings
@given(versions=points_strategy, events=events_strategy)
@example(
    versions={(0, -1000): 1},
    events={(0, None), (0, -1001), (0, -1000), (0, 10**15), (1, 0)},
)
def test_join_as_of_returns_version_effective_at_event_time(spark, versions, events):
    def get_value_as_of(key, time):
        candidates = [
            value
            for version_key, valid_from, value in to_sorted_rows(versions)
            if version_key == key and time is not None and valid_from <= time
        ]
        return candidates[-1] if candidates else None

    actual_df = join_as_of(
        make_df(spark, EVENT, events),
        make_df(spark, POINT, to_sorted_rows(versions)),
        "key",
        "time",
        "value",
        BITS,
    )
    assert_same_rows(actual_df, [(*event, get_value_as_of(*event)) for event in events])


@fast_settings
@given(points=points_strategy, min_points=st.sampled_from([1, 3]))
@example(points={(0, time): time // 7 % 2 for time in range(-30, 30)}, min_points=3)
def test_find_value_runs_groups_consecutive_equal_values(spark, points, min_points):
    runs = [
        list(rows)
        for _, rows in groupby(to_sorted_rows(points), key=lambda row: (row[0], row[2]))
    ]
    expected = []
    for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
        key, start, value = run[0]
        if len(run) >= min_points:
            next_start = next_run[0][1] if next_run[0][0] == key else None
            expected.append((key, value, start, run[-1][1], len(run), next_start))
    actual_df = find_value_runs(
        make_df(spark, POINT, to_sorted_rows(points)),
        "key",
        "time",
        "value",
        min_points,
        BITS,
    )
    assert_same_rows(actual_df, expected)


def test_merge_spans_merges_nested_spans_and_spans_within_max_gap(spark):
    spans = [
        (1, 0, 100),
        (1, 10, 20),
        (1, 50, 50),
        (1, 105, 106),
        (1, 112, 112),
        (2, 107, 111),
    ]
    merged_df = merge_spans(
        make_df(spark, "key int, a bigint, b bigint", spans),
        "key",
        "a",
        "b",
        5,
        [F.count("*")],
    )
    assert_same_rows(merged_df, [(1, 0, 106, 4), (1, 112, 112, 1), (2, 107, 111, 1)])

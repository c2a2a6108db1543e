"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from stridelake.feeds import ACCELEROMETER, STEP_TRAINER
from stridelake.functions.clock import DAY_MS
from stridelake.queries import reports
from tests.awkward import write_edge_case_folder, write_data_folder
from tests.support import collect_sorted_rows


@pytest.fixture(
    scope="module",
    params=["ordinary", "awkward", "empty", "more keys than a sketch holds"],
)
def folder(request, test_data, tmp_path_factory):
    if request.param == "ordinary":
        return test_data / "sf0.01"
    if request.param == "awkward":
        return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))
    # In these 100,000 rows, key -1 is just frequent enough that it must be reported as hot, and -2 just rare enough that it must not.
    row_indices = range(0 if request.param == "empty" else 100_000)
    keys = [-1 if n % 500 == 0 else -2 if n % 1011 == 1 else n for n in row_indices]
    landing_rows = {
        ACCELEROMETER: [
            (f"user-{key}", key * 9000, key % 977, -key, None) for key in keys
        ],
        STEP_TRAINER: [(key, f"serial-{key}", key) for key in keys],
    }
    return write_data_folder(tmp_path_factory.mktemp("keys"), landing_rows, {})


def columns(data_dir, feed) -> dict[str, list]:
    return pq.read_table(data_dir / f"{feed.landing_table}.parquet").to_pydict()


def test_active_users(spark, folder):
    readings = columns(folder, ACCELEROMETER)
    users_by_day = defaultdict(list)
    for user, time in zip(readings["user"], readings["timestamp"]):
        if user is not None and time is not None:
            users_by_day[time // DAY_MS].append(user)
    estimates = collect_sorted_rows(reports.approx_active_users(spark, str(folder)))
    assert [row[:2] for row in estimates] == sorted(
        (day, len(users)) for day, users in users_by_day.items()
    )
    for day, _, *estimated_counts in estimates:
        for estimate, window_days in zip(estimated_counts, (1, 7)):
            exact_count = len(
                {
                    user
                    for lag in range(window_days)
                    for user in users_by_day.get(day - lag, [])
                }
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_quantiles(spark, folder):
    groups = defaultdict(list)
    for feed, measures in (
        (ACCELEROMETER, "xyz"),
        (STEP_TRAINER, ["distancefromobject"]),
    ):
        table = columns(folder, feed)
        for measure in measures:
            for time, value in zip(table[feed.time_column], table[measure]):
                if time is not None and value is not None and math.isfinite(value):
                    groups[measure, time // DAY_MS].append(value)
    estimates = collect_sorted_rows(reports.approx_sensor_quantiles(spark, str(folder)))
    assert [row[:3] for row in estimates] == sorted(
        (*group, len(values)) for group, values in groups.items()
    )
    for measure, day, count, *quantiles in estimates:
        values = sorted(groups[measure, day])
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.01, 0.5, 0.99), quantiles):
            assert quantile in values
            assert bisect_left(values, quantile) <= (probability + 0.002) * count + 1
            assert bisect_right(values, quantile) >= (probability - 0.002) * count - 1


def test_hot_keys(spark, folder):
    estimates = collect_sorted_rows(reports.approx_hot_keys(spark, str(folder)))
    values_by_column = columns(folder, ACCELEROMETER) | columns(folder, STEP_TRAINER)
    for column in ("user", "timestamp", "serialnumber", "sensorreadingtime"):
        exact_counts = Counter(
            str(value) for value in values_by_column[column] if value is not None
        )
        total = exact_counts.total()
        hot_keys = {
            value: (estimate, row_count)
            for name, value, estimate, row_count in estimates
            if name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.002 * total
        } <= hot_keys.keys()
        for value, (estimate, row_count) in hot_keys.items():
            assert row_count == total and exact_counts[value] >= 0.001 * total
            assert abs(estimate - exact_counts[value]) <= 0.001 * total

"""Tests for stride detection from step trainer data and cadence estimation from phone accelerometer data."""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pytest

from stridelake.analytics.cadence import estimate_cadences
from stridelake.analytics.strides import detect_strides
from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.operators.timeline import CHUNK_BITS
from stridelake.queries import learning
from tests.awkward import write_edge_case_folder
from tests.support import make_customer, connect_duckdb, make_df, collect_sorted_rows

MAGNITUDES_SQL = """
    SELECT "user", "timestamp", max(sqrt(x::DOUBLE ** 2 + y::DOUBLE ** 2 + z::DOUBLE ** 2)) FROM accelerometer_landing
    WHERE "timestamp" IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(z)
      AND "user" IN (SELECT email FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL)
    GROUP BY ALL ORDER BY ALL
"""


def reference_segments(samples):
    for user, user_samples in groupby(samples, key=lambda sample: sample[0]):
        segments, prev_time = {}, None
        for _, time, magnitude in user_samples:
            if prev_time is None or time - prev_time > 2000:
                bout_start = time
            segments.setdefault((bout_start, (time - bout_start) // 30_000), []).append(
                (time, magnitude)
            )
            prev_time = time
        yield from (
            ((user, points[0][0], points[-1][0], len(points)), points)
            for points in segments.values()
        )


def compute_amplitudes(points, frequencies):
    seconds, magnitudes = np.array(
        [((time - points[0][0]) / 1000, magnitude) for time, magnitude in points]
    ).T
    fourier_basis = np.exp(-2j * np.pi * np.outer(frequencies, seconds))
    return np.abs(fourier_basis @ (magnitudes - magnitudes.mean())) * 2 / len(points)


@pytest.mark.parametrize("data", ["ordinary", "awkward"])
def test_cadence_strength_matches_dense_grid_search_peak(
    shuffling_spark, test_data, tmp_path, data
):
    folder = (
        test_data / "sf0.001"
        if data == "ordinary"
        else write_edge_case_folder(tmp_path)
    )
    expected = dict(
        reference_segments(connect_duckdb(folder).sql(MAGNITUDES_SQL).fetchall())
    )
    actual = collect_sorted_rows(learning.phone_cadence(shuffling_spark, str(folder)))
    assert [row[:4] for row in actual] == sorted(expected)
    for *segment, cadence, strength in actual:
        points = expected[tuple(segment)]
        if np.ptp([magnitude for _, magnitude in points]) < 0.0001:
            assert cadence is strength is None
        else:
            assert 0.3 <= cadence <= 2 and strength == pytest.approx(
                compute_amplitudes(points, [cadence])[0]
            )
            assert (
                strength
                >= 0.995 * compute_amplitudes(points, np.linspace(0.3, 2, 3000)).max()
            )


def test_cadence_is_recovered_in_every_segment_of_long_unevenly_sampled_bout(spark):
    times = (
        (1 << CHUNK_BITS)
        - 40_000
        + np.cumsum(np.random.default_rng(0).integers(50, 400, 370))
    )
    motion = [
        (
            "ann",
            int(time),
            0.0,
            0.0,
            1 + 0.3 * math.sin(2 * math.pi * 1.23 * time / 1000),
        )
        for time in times
    ]
    cadences = estimate_cadences(
        make_df(spark, ACCELEROMETER, motion),
        make_df(spark, CUSTOMER, [make_customer("ann")]),
    )
    assert (
        collect_sorted_rows(
            cadences.selectExpr("round(cadence_hz, 2)", "round(strength, 1)")
        )
        == [(1.23, 0.3)] * 3
    )


def test_strides_span_chunk_boundaries_and_last_at_most_three_seconds(spark):
    step_times = [-2000, -1, 2999, 6000, 6500]
    readings = [
        (time + offset, "s", distance)
        for time in step_times
        for offset, distance in ((-100, 275), (0, 120), (50, 90))
    ]
    assert collect_sorted_rows(
        detect_strides(make_df(spark, STEP_TRAINER, readings))
    ) == [
        ("s", -2000, 1999, 90),
        ("s", -1, 3000, 90),
        ("s", 6000, 500, 90),
    ]

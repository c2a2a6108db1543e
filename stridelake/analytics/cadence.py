"""Step cadence estimation from phone accelerometer readings.

Phones sample at irregular intervals, so the spectrum is computed with a non-uniform DFT instead of an FFT.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.clock import floor_div
from stridelake.functions.readings import has_finite_axes, magnitude
from stridelake.operators.timeline import join_as_of, with_previous
from stridelake.operators.zones import filter_by_trusted_users, trusted_customers
from stridelake.storage.workspace import materialize

BOUT_GAP_MS, SEGMENT_MS = 2000, 30_000
SLOWEST_HZ, FASTEST_HZ = 0.3, 2.0

# A phone is considered stationary if the range of its magnitudes is below this threshold.
STATIONARY_THRESHOLD_G = 0.0001

# Frequency grid oversampling factor. A spectral peak's width is the inverse of the segment duration. With this
# many points per peak, the nearest grid point underestimates the peak height by less than 0.1%.
_POINTS_PER_PEAK = 50


def estimate_cadences(motion: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the dominant frequency (``cadence_hz``) per consenting user and 30-second segment of an activity bout.

    ``strength`` is its amplitude in g. Both are null when the phone is stationary. A segment has at most one
    reading per millisecond, so even a very long bout is distributed across many tasks.
    """
    valid_motion = filter_by_trusted_users(
        motion.filter(F.isnotnull("timestamp") & has_finite_axes()),
        trusted_customers(customers),
    )
    readings = valid_motion.groupBy("user", "timestamp").agg(
        F.max(magnitude()).alias("magnitude")
    )
    readings = materialize(
        with_previous(readings, "user", "timestamp", "timestamp", BOUT_GAP_MS)
    )
    bout_starts = readings.filter("previous IS NULL").withColumn(
        "bout_start", F.col("timestamp")
    )
    segments = (
        join_as_of(
            readings.drop("previous"), bout_starts, "user", "timestamp", "bout_start"
        )
        .groupBy(
            "user",
            "bout_start",
            floor_div(F.col("timestamp") - F.col("bout_start"), SEGMENT_MS),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("timestamp", "magnitude"))).alias(
                "points"
            )
        )
        .selectExpr(
            "`user`",
            "points[0].timestamp AS segment_start",
            "element_at(points, -1).timestamp AS segment_end",
            "bigint(size(points)) AS instants",
            "points",
        )
    )
    return _with_dominant_frequency(segments)


def _with_dominant_frequency(segments: DataFrame) -> DataFrame:
    """Replace each segment's ``points`` with its dominant frequency and amplitude.

    The helpers are nested so that they are serialized with the task, and executors do not need this package.
    """

    def find_spectral_peak(
        times: np.ndarray, magnitudes: np.ndarray
    ) -> tuple[float | None, float | None]:
        if np.ptp(magnitudes) < STATIONARY_THRESHOLD_G:
            return None, None
        seconds = (times - times[0]) / 1000
        # Split each frequency into a coarse value and a fine offset, so one product of two small matrices covers the grid.
        grid_side = (
            math.isqrt(int((FASTEST_HZ - SLOWEST_HZ) * seconds[-1] * _POINTS_PER_PEAK))
            + 4
        )
        frequencies = np.linspace(SLOWEST_HZ, FASTEST_HZ, grid_side * grid_side)
        coarse = np.exp(-2j * np.pi * np.outer(frequencies[::grid_side], seconds))
        fine = np.exp(
            -2j * np.pi * np.outer(frequencies[:grid_side] - frequencies[0], seconds)
        )
        amplitudes = (
            np.abs((coarse * (magnitudes - magnitudes.mean())) @ fine.T)
            * 2
            / len(times)
        )
        return frequencies[amplitudes.argmax()], amplitudes.max()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            times, magnitudes = (
                field.to_numpy() for field in batch["points"].values.flatten()
            )
            segment_bounds = pairwise(batch["points"].offsets.to_numpy())
            peak_columns = zip(
                *(
                    find_spectral_peak(times[start:end], magnitudes[start:end])
                    for start, end in segment_bounds
                )
            )
            result = batch.drop_columns("points")
            for name, values in zip(("cadence_hz", "strength"), peak_columns):
                result = result.append_column(name, pa.array(values, pa.float64()))
            yield result

    segment_ddl = segments.drop("points").schema.toNullable().toDDL()
    return segments.mapInArrow(
        process_batches, f"{segment_ddl}, cadence_hz double, strength double"
    )

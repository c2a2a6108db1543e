"""Compute motion features for each exercise session.

Features derive from sums, which are pre-aggregated per user and minute and then merged into
sessions. This distributes even an arbitrarily long session across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.clock import floor_div
from stridelake.functions.readings import (
    SESSION_GAP_MS,
    STEP_DISTANCE_MM,
    has_finite_axes,
    has_valid_distance,
    magnitude,
)
from stridelake.operators.clocks import align_to_phone_clocks
from stridelake.operators.frames import union_all
from stridelake.operators.lanes import (
    aggregate_readings,
    join_in_buckets,
    estimate_num_partitions,
)
from stridelake.operators.ownership import (
    CLOCK_ERROR_MS,
    motion_by_trainer,
    get_ownership_pairs,
)
from stridelake.operators.timeline import merge_spans, with_previous
from stridelake.operators.zones import filter_by_trusted_users, trusted_customers
from stridelake.storage.workspace import materialize

# A value repeated after a longer gap is treated as coincidence rather than a frozen sensor.
MAX_FROZEN_GAP_MS = 2000

# Variance below this threshold is floating-point noise on a constant signal.
_STATIONARY_EPSILON = 1e-9


def compute_session_features(
    motion: DataFrame, steps: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per consenting user and session, using all timestamped readings, even those with invalid axes.

    ``instants`` counts timestamps, and ``missing_share`` is the fraction with no valid reading. The rest are
    ``measured_instants``, used for the magnitude's mean, standard deviation and peak, and for ``frozen_share``,
    the fraction that repeat the previous value.

    ``trainer_instants`` counts matches with the user's trainers after clock correction, and
    ``trainer_error_share`` is the fraction with no valid distance. ``paired_instants`` counts matches valid on
    both sensors, and ``near_instants`` those within step distance. ``trainer_correlation`` is the Pearson
    correlation of magnitude and distance, or 0 if either is constant. Features with no samples are null.
    """
    sums = _aggregate_sessions(motion, steps, trusted_customers(customers)).fillna(
        0, ["reports", "pairs", "near"]
    )
    mean, mean_square = (F.try_divide(name, "measured") for name in ("m", "mm"))
    m, d, mm, dd, md = (
        F.try_divide(f"paired_{name}", "pairs") for name in ("m", "d", "mm", "dd", "md")
    )
    m_variance, d_variance = mm - m * m, dd - d * d
    correlation = F.when(
        F.least(m_variance, d_variance) <= _STATIONARY_EPSILON, 0.0
    ).otherwise((md - m * d) / F.sqrt(m_variance * d_variance))
    return sums.select(
        "user",
        "session_start",
        "session_end",
        "instants",
        F.col("measured").alias("measured_instants"),
        F.col("reports").alias("trainer_instants"),
        F.col("pairs").alias("paired_instants"),
        F.col("near").alias("near_instants"),
        mean.alias("mean_magnitude"),
        F.sqrt(F.abs(mean_square - mean * mean)).alias("magnitude_spread"),
        "peak_magnitude",
        (F.col("peak_magnitude") - mean).alias("peak_above_mean"),
        (1 - F.col("measured") / F.col("instants")).alias("missing_share"),
        F.try_divide("frozen", "measured").alias("frozen_share"),
        F.try_divide("errors", "reports").alias("trainer_error_share"),
        correlation.alias("trainer_correlation"),
    )


def _aggregate_sessions(
    motion: DataFrame, steps: DataFrame, trusted: DataFrame
) -> DataFrame:
    """Sum the magnitude (m), trainer distance (d) and their products per user and session."""
    magnitudes = motion.select(
        "user", "timestamp", F.when(has_finite_axes(), magnitude()).alias("m")
    )
    readings = filter_by_trusted_users(
        magnitudes.filter("timestamp IS NOT NULL"), trusted
    )
    lagged = with_previous(
        readings, "user", "timestamp", "m", MAX_FROZEN_GAP_MS, prefer=F.desc_nulls_last
    )
    is_repeat = F.when(F.col("m") == F.col("previous"), 1).otherwise(0)
    samples = materialize(lagged.select(*readings.columns, is_repeat.alias("frozen")))
    phone_readings = samples.drop("frozen")
    join_keys = ["timestamp", "serialnumber"]
    min_distance = (
        F.min(F.when(has_valid_distance(), F.col("distancefromobject")))
        .cast("double")
        .alias("d")
    )
    distances = aggregate_readings(
        align_to_phone_clocks(steps, phone_readings, trusted),
        join_keys,
        "timestamp",
        min_distance,
    )
    owner_motion = motion_by_trainer(
        phone_readings, get_ownership_pairs(trusted), steps, CLOCK_ERROR_MS
    )
    # Partition the join by minute and trainer so that partial aggregation reduces each group to one row.
    partition_keys = [floor_div("timestamp", SESSION_GAP_MS), "serialnumber"]
    paired = join_in_buckets(
        owner_motion,
        distances,
        join_keys,
        partition_keys,
        estimate_num_partitions(owner_motion, distances),
    )

    m = F.col("m")
    d = F.col("d")
    frozen = F.col("frozen")
    one = F.lit(1)
    phone_terms = {
        "instants": one,
        "measured": m.isNotNull().cast("int"),
        "m": m,
        "mm": m * m,
        "frozen": frozen,
    }
    products = {
        "pairs": one,
        "paired_m": m,
        "paired_d": d,
        "paired_mm": m * m,
        "paired_dd": d * d,
        "paired_md": m * d,
    }
    paired_terms = {
        "reports": one,
        "errors": d.isNull().cast("int"),
        "near": (d < STEP_DISTANCE_MM).cast("int"),
        **{
            name: F.when(m.isNotNull() & d.isNotNull(), product)
            for name, product in products.items()
        },
    }
    minute_aggs = [
        _aggregate_per_minute(samples, phone_terms),
        _aggregate_per_minute(paired, paired_terms),
    ]
    totals = [F.sum(name).alias(name) for name in (*phone_terms, *paired_terms)]
    peak = F.max("peak_magnitude").alias("peak_magnitude")
    return merge_spans(
        union_all(minute_aggs),
        "user",
        "session_start",
        "session_end",
        SESSION_GAP_MS,
        [*totals, peak],
    )


def _aggregate_per_minute(samples: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    return samples.groupBy(
        "user", floor_div("timestamp", SESSION_GAP_MS).alias("minute")
    ).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.max("m").alias("peak_magnitude"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    )

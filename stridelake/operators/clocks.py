"""Estimate step trainer clock offsets and join readings on the corrected timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import STEP_TRAINER
from stridelake.functions.clock import time_bucket, time_buckets_in_range
from stridelake.operators.frames import union_all
from stridelake.operators.joins import lookup, pair_on
from stridelake.operators.lanes import repartition_by_keys
from stridelake.operators.ownership import (
    CLOCK_ERROR_MS,
    motion_by_trainer,
    get_ownership_pairs,
)
from stridelake.operators.zones import PAIR_COLUMNS, trusted_customers
from stridelake.storage.workspace import materialize

# Timestamps are compared in time buckets (cells) of about four seconds.
_CELL_BITS = 12

# Two-stage aggregation: count matches per chunk of 1,024 cells, then sum the counts in bands of 128 offsets.
_CELLS_PER_CHUNK_BITS, _BAND_BITS = 10, 7


def estimate_clock_offsets(
    steps: DataFrame,
    motion: DataFrame,
    customers: DataFrame,
    max_offset_ms: int = CLOCK_ERROR_MS,
) -> DataFrame:
    """Find each trainer's offset within ``max_offset_ms`` that matches the most timestamps to its owners' phones.

    Ties go to the smaller absolute offset, then to the negative one. Each trainer timestamp yields one candidate
    offset per phone timestamp in range, plus a null offset used to count the trainer's timestamps.
    """
    owner_motion = motion_by_trainer(
        motion.select("user", "timestamp"),
        get_ownership_pairs(customers),
        steps,
        max_offset_ms,
    )
    return _find_best_offsets(steps, owner_motion, max_offset_ms)


def _find_best_offsets(
    steps: DataFrame, owner_motion: DataFrame, max_offset_ms: int
) -> DataFrame:
    """Implement :func:`estimate_clock_offsets` for phone readings that already have their trainer's ``serialnumber``."""
    offset = F.col("shift")
    match_count = F.col("count")
    has_offset = offset.isNotNull()
    times_in_range = F.filter(
        "phone_times", lambda time: F.abs(F.col("step_time") - time) <= max_offset_ms
    )
    chunk_counts = (
        _collect_times_per_cell(steps, owner_motion, max_offset_ms)
        .withColumn("step_time", F.explode("step_times"))
        .withColumn(
            "phone_time",
            F.explode(F.array_append(times_in_range, F.lit(None).cast("bigint"))),
        )
        .select(
            "chunk",
            "serialnumber",
            (F.col("step_time") - F.col("phone_time")).cast("int").alias("shift"),
        )
        .groupBy("chunk", "serialnumber", "shift")
        .count()
    )
    banded_counts = chunk_counts.drop("chunk").withColumn(
        "band", F.shiftright(offset, _BAND_BITS)
    )
    return (
        repartition_by_keys(banded_counts, "serialnumber", "band")
        .groupBy("serialnumber", "band", "shift")
        .agg(F.sum(match_count).alias("count"))
        .groupBy("serialnumber")
        .agg(
            F.max_by(
                offset,
                F.when(has_offset, F.struct(match_count, -F.abs(offset), -offset)),
            ).alias("offset_ms"),
            F.max(F.when(has_offset, match_count)).alias("matches_at_offset"),
            F.sum(F.when(offset == 0, match_count).otherwise(0)).alias(
                "matches_at_zero"
            ),
            F.sum(F.when(~has_offset, match_count)).alias("step_instants"),
        )
        .filter("offset_ms IS NOT NULL")
    )


def pairs_on_corrected_clocks(
    steps: DataFrame, motion: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join trainer readings to consenting owners' phone readings at ``sensorreadingtime`` minus ``offset_ms``.

    With clock skew, a nearest-timestamp join would match a different phase of the stride and mislabel the
    training data. Subtracting the offset first matches simultaneous readings. Every trainer's best offset
    is applied, and its match counts are included in the output; see :func:`align_to_phone_clocks`.
    """
    # Both sides come from lookup joins. Materialize them to avoid repeating the shuffles on every pass.
    owner_motion = materialize(
        motion_by_trainer(
            motion,
            get_ownership_pairs(trusted_customers(customers)),
            steps,
            CLOCK_ERROR_MS,
        )
    )
    corrected_steps = materialize(
        _apply_offsets(steps, _find_best_offsets(steps, owner_motion, CLOCK_ERROR_MS))
    )
    pairs = pair_on(
        corrected_steps, owner_motion, ["timestamp", "serialnumber"], time="timestamp"
    )
    return pairs.select(
        *PAIR_COLUMNS, "offset_ms", "matches_at_offset", "step_instants"
    )


def align_to_phone_clocks(
    steps: DataFrame, motion: DataFrame, owners: DataFrame
) -> DataFrame:
    """Add a ``timestamp`` aligned to the owner's phone clock, dropping trainers with no phone readings in range.

    ``matches_at_offset`` is the number of the trainer's ``step_instants`` that match after applying ``offset_ms``.
    """
    return _apply_offsets(steps, estimate_clock_offsets(steps, motion, owners))


def _apply_offsets(steps: DataFrame, offsets: DataFrame) -> DataFrame:
    with_offsets = lookup(
        steps.select(STEP_TRAINER.columns),
        materialize(offsets.drop("matches_at_zero")),
        "serialnumber",
    )
    return with_offsets.withColumn(
        "timestamp", F.try_subtract("sensorreadingtime", "offset_ms")
    )


def _collect_times_per_cell(
    steps: DataFrame, owner_motion: DataFrame, max_offset_ms: int
) -> DataFrame:
    """Collect the distinct ``step_times`` and in-range ``phone_times`` per serial number and time bucket.

    Array sizes are bounded by the bucket width in milliseconds, regardless of the number of readings or owners.
    """
    phone_times = owner_motion.select(
        "serialnumber",
        "timestamp",
        F.explode(
            time_buckets_in_range("timestamp", _CELL_BITS, max_offset_ms, max_offset_ms)
        ).alias("cell"),
    )
    step_times = steps.select(
        "serialnumber",
        "sensorreadingtime",
        time_bucket("sensorreadingtime", _CELL_BITS).alias("cell"),
    )
    times = union_all([phone_times, step_times.dropna()]).withColumn(
        "chunk", time_bucket("cell", _CELLS_PER_CHUNK_BITS)
    )
    return (
        repartition_by_keys(times, "chunk", "serialnumber")
        .groupBy("chunk", "serialnumber", "cell")
        .agg(
            F.collect_set("sensorreadingtime").alias("step_times"),
            F.collect_set("timestamp").alias("phone_times"),
        )
    )

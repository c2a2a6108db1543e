"""Detect strides from trainer readings and compute stride features from the owners' phone motion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.analytics.trainers import mark_steps, filter_trusted_trainers
from stridelake.feeds import ACCELEROMETER
from stridelake.functions.clock import time_bucket, time_buckets_in_range
from stridelake.functions.readings import AXES, has_finite_axes, magnitude
from stridelake.operators.lanes import (
    assign_buckets,
    repartition_by_keys,
    estimate_num_partitions,
)
from stridelake.operators.ownership import motion_by_trainer, get_ownership_pairs
from stridelake.operators.timeline import SHORT_CHUNK_BITS
from stridelake.operators.zones import trusted_customers

MAX_STRIDE_MS = 3000

# Sway below this threshold is treated as rounding noise.
MIN_SWAY_G = 0.0001

# The range join between strides and readings uses time bins of about two seconds.
_CELL_BITS = 11


def detect_strides(steps: DataFrame) -> DataFrame:
    """Return each stride's start time, duration and minimum distance.

    A stride spans two consecutive steps at most ``MAX_STRIDE_MS`` apart. Readings at the start of a time
    chunk are replicated to the previous chunk, because they may end its last stride.
    """
    window = Window.partitionBy("chunk", "serialnumber").orderBy("sensorreadingtime")
    step_time = F.when(F.col("is_step"), F.col("sensorreadingtime"))
    chunks = time_buckets_in_range(
        "sensorreadingtime", SHORT_CHUNK_BITS, before=MAX_STRIDE_MS, after=0
    )
    return (
        repartition_by_keys(
            mark_steps(steps).withColumn("chunk", F.explode(chunks)),
            "chunk",
            "serialnumber",
        )
        .withColumns(
            {
                "stride_start": F.max(step_time).over(window),
                "ends_at": F.lead(step_time).over(window),
            }
        )
        .filter(F.col("chunk") == time_bucket("stride_start", SHORT_CHUNK_BITS))
        .groupBy("chunk", "serialnumber", "stride_start")
        .agg(
            (F.max("ends_at") - F.col("stride_start")).alias("duration_ms"),
            F.min("distancefromobject").alias("min_distance"),
        )
        .filter(F.col("duration_ms") <= MAX_STRIDE_MS)
        .drop("chunk")
    )


def stride_features(
    steps: DataFrame, motion: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the reading count, ``peak_magnitude`` and ``sway`` per stride and consenting owner.

    Only distinct valid readings are used, and an owner with none during a stride gets no row for it.
    Sway is the square root of the summed variances of the three axes.
    """
    trusted = trusted_customers(customers)
    start = F.col("stride_start")
    duration = F.col("duration_ms")
    time_bins = F.sequence(
        time_bucket(start, _CELL_BITS), time_bucket(start + (duration - 1), _CELL_BITS)
    )
    strides = detect_strides(filter_trusted_trainers(steps, trusted)).withColumn(
        "chunk", time_bucket(start, SHORT_CHUNK_BITS)
    )
    valid_motion = motion.select(ACCELEROMETER.columns).filter(has_finite_axes())
    readings = motion_by_trainer(
        valid_motion, get_ownership_pairs(trusted), steps, MAX_STRIDE_MS
    )
    # Replicate each reading to every chunk in which its stride may have started, so that deduplication,
    # the join and the aggregation share a single shuffle.
    chunks = time_buckets_in_range(
        "timestamp", SHORT_CHUNK_BITS, before=MAX_STRIDE_MS, after=0
    )
    partition_keys = ["chunk", "serialnumber"]
    num_partitions = estimate_num_partitions(readings, strides)
    readings = assign_buckets(
        readings.withColumn("chunk", F.explode(chunks)), partition_keys, num_partitions
    ).distinct()
    strides = assign_buckets(strides, partition_keys, num_partitions).withColumn(
        "cell", F.explode(time_bins)
    )
    sway = F.sqrt(sum(F.var_pop(axis) for axis in AXES))
    return (
        readings.withColumn("cell", time_bucket("timestamp", _CELL_BITS))
        .join(strides.hint("merge"), ["cell", *partition_keys, "_lane"])
        .filter((F.col("timestamp") >= start) & (F.col("timestamp") < start + duration))
        .groupBy(
            "serialnumber",
            "user",
            "stride_start",
            "duration_ms",
            "min_distance",
            "_lane",
        )
        .agg(
            F.count("*").alias("readings"),
            F.max(magnitude()).alias("peak_magnitude"),
            F.when(sway >= MIN_SWAY_G, sway).otherwise(0.0).alias("sway"),
        )
        .drop("_lane")
    )

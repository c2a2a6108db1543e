"""Step counting and stuck-sensor detection from trainer readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.clock import epoch_day
from stridelake.functions.readings import STEP_DISTANCE_MM, has_valid_distance
from stridelake.operators.joins import lookup
from stridelake.operators.timeline import find_value_runs, with_previous
from stridelake.operators.zones import trusted_customers

MAX_STEP_GAP_MS = 1000
MIN_STUCK_INSTANTS = 10


def filter_trusted_trainers(steps: DataFrame, trusted: DataFrame) -> DataFrame:
    """Keep readings whose serial belongs to a trusted customer, without duplicating rows."""
    return lookup(
        steps, trusted.select("serialnumber").distinct(), "serialnumber", "semi"
    )


def deduplicate_readings(steps: DataFrame) -> DataFrame:
    """Drop rows containing nulls and deduplicate by serial and timestamp, keeping the minimum distance."""
    min_distance = F.min("distancefromobject").alias("distancefromobject")
    return steps.dropna().groupBy("serialnumber", "sensorreadingtime").agg(min_distance)


def mark_steps(steps: DataFrame) -> DataFrame:
    """Return the valid readings with an ``is_step`` flag.

    A step is a distance below ``STEP_DISTANCE_MM`` where the previous reading, at most one second
    earlier, was at or above that threshold.
    """
    valid_readings = steps.filter(has_valid_distance()).dropna()
    distances = valid_readings.select(
        "serialnumber", "sensorreadingtime", "distancefromobject"
    )
    lagged = with_previous(
        distances, *distances.columns, MAX_STEP_GAP_MS, prefer=F.asc_nulls_last
    )
    crosses_threshold = (F.col("distancefromobject") < STEP_DISTANCE_MM) & (
        F.col("previous") >= STEP_DISTANCE_MM
    )
    return lagged.select(
        *distances.columns, crosses_threshold.eqNullSafe(True).alias("is_step")
    )


def aggregate_daily_steps(steps: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the daily timestamp count, step count and mean distance for each trainer with a consenting owner."""
    return (
        mark_steps(filter_trusted_trainers(steps, trusted_customers(customers)))
        .groupBy("serialnumber", epoch_day("sensorreadingtime").alias("day"))
        .agg(
            F.count("*").alias("instants"),
            F.count_if("is_step").alias("steps"),
            F.avg("distancefromobject").alias("mean_distance"),
        )
    )


def find_stuck_runs(
    steps: DataFrame, min_run_length: int = MIN_STUCK_INSTANTS
) -> DataFrame:
    """Find runs of at least ``min_run_length`` timestamps where a trainer reported the same distance or error code."""
    runs = find_value_runs(
        deduplicate_readings(steps),
        "serialnumber",
        "sensorreadingtime",
        "distancefromobject",
        min_run_length,
    )
    return runs.select(
        "serialnumber",
        "run_start",
        "run_end",
        "distancefromobject",
        F.col("points").alias("instants"),
    )

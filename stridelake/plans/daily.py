"""The trusted accelerometer zone, partitioned by day so that each day can be read or reprocessed independently."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from stridelake.feeds import ACCELEROMETER
from stridelake.functions.clock import epoch_day, is_on_day
from stridelake.operators.joins import repeat_rows
from stridelake.operators.zones import trusted_motion, weighted_motion
from stridelake.plans.tables import ACCELEROMETER_TRUSTED
from stridelake.storage.lake import Lake

MOTION_BY_DAY = replace(ACCELEROMETER_TRUSTED, partition_keys=("day",))


def write_daily_partitions(lake: Lake, motion: DataFrame, trusted: DataFrame) -> None:
    """Overwrite the whole table. Readings without a timestamp get a null ``day``."""
    # Rebalance to write few files per partition while still splitting days that are too large for one task.
    daily_df = (
        weighted_motion(motion, trusted)
        .withColumn("day", epoch_day("timestamp"))
        .hint("rebalance", "day")
    )
    lake.replace(MOTION_BY_DAY, repeat_rows(daily_df))


def overwrite_day_partition(
    lake: Lake, motion: DataFrame, trusted: DataFrame, day: int
) -> None:
    """Overwrite one day's partition from ``motion``, even if the result is empty. Other partitions are unchanged."""
    lake.declare(MOTION_BY_DAY, f"{ACCELEROMETER.ddl}, day bigint")
    lake.put_partition(
        MOTION_BY_DAY,
        trusted_motion(motion.filter(is_on_day("timestamp", day)), trusted),
        day=day,
    )


def list_day_partitions(lake: Lake) -> list[int]:
    """Return the days that have a partition, in ascending order."""
    return sorted(
        int(partition["day"])
        for partition in lake.partitions(MOTION_BY_DAY)
        if partition["day"]
    )

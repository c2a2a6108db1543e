"""Join step trainer readings only to the accelerometer readings of that trainer's owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, STEP_TRAINER
from stridelake.functions.clock import time_bucket, time_buckets_in_range
from stridelake.functions.readings import AXES
from stridelake.operators.joins import SAMPLE_FRACTION, lookup, lookup_large, pair_on
from stridelake.operators.timeline import with_nearest
from stridelake.operators.zones import (
    PAIR_COLUMNS,
    get_distinct_senders,
    trusted_customers,
)

CLOCK_ERROR_MS = 500

# An account with more trainers than this is a fleet; their activity is tracked in time buckets of about 4 seconds.
FLEET_SIZE = 16
_ACTIVITY_BITS = 12


def get_ownership_pairs(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``user`` and ``serialnumber`` in the customer records."""
    return (
        customers.select(F.col("email").alias("user"), "serialnumber")
        .dropna()
        .distinct()
    )


def motion_by_trainer(
    motion: DataFrame, owners: DataFrame, steps: DataFrame, reach: int = 0
) -> DataFrame:
    """Return each accelerometer reading once per ``serialnumber`` its user owns, for joining to step readings.

    Joining from user to serial avoids fan-out on placeholder serials, which many customers share.
    A fleet account's readings would fan out to all its trainers, so they are matched only to
    trainers that have a reading in ``steps`` within about ``reach`` milliseconds.
    """
    timestamped_motion = motion.filter("timestamp IS NOT NULL")
    fleet_users = (
        owners.groupBy("user")
        .count()
        .filter(F.col("count") > FLEET_SIZE)
        .select("user")
    )
    if fleet_users.isEmpty():
        return lookup(timestamped_motion, owners, "user")

    step_buckets = time_buckets_in_range(
        "sensorreadingtime", _ACTIVITY_BITS, before=reach, after=reach
    )
    activity = steps.select(
        "serialnumber", F.explode(step_buckets).alias("chunk")
    ).distinct()
    active_trainers = pair_on(
        activity, lookup(owners, fleet_users, "user", "semi"), ["serialnumber"]
    )
    bucketed_motion = timestamped_motion.withColumn(
        "chunk", time_bucket("timestamp", _ACTIVITY_BITS)
    )
    fleet_motion = lookup_large(
        bucketed_motion, active_trainers, ["user", "chunk"]
    ).drop("chunk")
    return lookup(
        timestamped_motion, lookup(owners, fleet_users, "user", "anti"), "user"
    ).unionByName(fleet_motion)


def steps_of_curated_serials(
    steps: DataFrame, motion: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the trusted-zone step readings, keeping source duplicates but without fan-out from shared serials."""
    trusted_owners = trusted_customers(customers).select("email", "serialnumber")
    serials = (
        lookup_large(trusted_owners, get_distinct_senders(motion), "email", "semi")
        .select("serialnumber")
        .distinct()
    )
    return lookup(steps, serials, "serialnumber", "semi")


def pairs_of_one_owner(
    steps: DataFrame, motion: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join step and accelerometer readings on exact timestamp where the user is a consenting owner of the trainer."""
    owners = get_ownership_pairs(trusted_customers(customers))
    time_col = STEP_TRAINER.time_column

    def key_by_trainer(readings: DataFrame) -> DataFrame:
        return motion_by_trainer(readings, owners, steps).withColumnRenamed(
            "timestamp", time_col
        )

    # Sample before the lookup, so its full result is needed only once and does not have to be materialized.
    samples = [
        steps.sample(SAMPLE_FRACTION, 0),
        key_by_trainer(motion.sample(SAMPLE_FRACTION, 1)),
    ]
    return pair_on(
        steps,
        key_by_trainer(motion),
        [time_col, "serialnumber"],
        samples=samples,
        time=time_col,
    ).select(PAIR_COLUMNS)


def pairs_nearest_in_time(
    steps: DataFrame,
    motion: DataFrame,
    customers: DataFrame,
    reach: int = CLOCK_ERROR_MS,
) -> DataFrame:
    """Join each step reading to a consenting owner's nearest accelerometer reading within ``reach``, adding ``gap_ms``.

    Ties are broken by earliest timestamp, then by user, then by axis values, ascending with nulls last.
    """
    axes_nulls_last = [
        sort_key for axis in AXES for sort_key in (F.isnull(axis), F.col(axis))
    ]
    time_col = STEP_TRAINER.time_column
    tie_breaker = F.min(F.struct("user", *axes_nulls_last))
    owners = get_ownership_pairs(trusted_customers(customers))
    owner_motion = motion_by_trainer(
        motion.select(ACCELEROMETER.columns), owners, steps, reach
    )
    probes = steps.select(STEP_TRAINER.columns)
    candidates = owner_motion.withColumnRenamed("timestamp", time_col)
    nearest = with_nearest(
        probes,
        candidates,
        "serialnumber",
        time_col,
        "reading",
        reach,
        merge=tie_breaker,
    )
    reading_cols = [f"reading.{name}" for name in ("user", *AXES)]
    return nearest.select(
        *STEP_TRAINER.columns, *reading_cols, F.col("gap").alias("gap_ms")
    )

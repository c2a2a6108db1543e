"""Transformations that define the five zone tables.

The consent filters on the sensor feeds are inner joins: a reading appears once for every matching
customer row, including old versions and duplicates. Customers are therefore counted per join key first,
and the count is attached to each reading as ``copies``. The zone tables expand it into rows; reports use
it as a weight and never materialize the copies. Join keys must match exactly, and null keys never match.

The trusted customer and step tables preserve columns added to their feed; the other three have a fixed schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.functions.readings import AXES, has_research_consent
from stridelake.operators.joins import (
    COPIES_PER_TASK,
    SAMPLE_FRACTION,
    lookup,
    lookup_large,
    pair_on,
    repeat_matches,
    repeat_rows,
    split_copies,
)
from stridelake.operators.lanes import aggregate_readings, sum_per_time

PAIR_COLUMNS = [*STEP_TRAINER.columns, "user", *AXES]
PAIR_DDL = f"{STEP_TRAINER.ddl}, user string, x float, y float, z float"


def trusted_customers(customers: DataFrame) -> DataFrame:
    """Return the customer rows with research consent. Each row is evaluated independently."""
    return customers.filter(has_research_consent())


def trusted_motion(motion: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return each accelerometer reading once per trusted customer row whose email matches its ``user``."""
    readings = motion.select([motion[name] for name in ACCELEROMETER.columns])
    return repeat_matches(readings, _count_rows_per_user(trusted), "user")


def curated_customers(trusted: DataFrame, motion: DataFrame) -> DataFrame:
    """Return the deduplicated trusted rows of customers with at least one accelerometer reading."""
    return filter_customers_with_readings(
        trusted.select(CUSTOMER.columns), motion
    ).distinct()


def trusted_steps(steps: DataFrame, curated: DataFrame) -> DataFrame:
    """Return each step-trainer reading once per curated customer row with the same serial number."""
    # Use positional aliases so that a column added to the feed cannot collide with ``copies``.
    aliases = (
        name if name.lower() == "serialnumber" else f"_{i}"
        for i, name in enumerate(steps.columns)
    )
    return repeat_matches(
        steps.toDF(*aliases), _count_rows_per_serial(curated), "serialnumber"
    ).toDF(*steps.columns)


def paired_readings(
    steps: DataFrame, motion: DataFrame, samples: Sequence[DataFrame] = ()
) -> DataFrame:
    """Join step and accelerometer readings on timestamp only, regardless of customer."""
    return join_on_time(steps.select(STEP_TRAINER.columns), motion, samples).select(
        PAIR_COLUMNS
    )


def paired_copies(steps: DataFrame, motion: DataFrame) -> DataFrame:
    """Compute :func:`paired_readings` from weighted readings, balancing the join by ``copies``, not row count."""
    samples = [
        repeat_rows(df).sample(SAMPLE_FRACTION, seed)
        for seed, df in enumerate((steps, motion))
    ]
    steps, motion = split_copies(steps, COPIES_PER_TASK), split_copies(
        motion, COPIES_PER_TASK
    )
    pairs = join_on_time(
        steps.withColumnRenamed("copies", "step_copies"), motion, samples
    )
    return repeat_rows(
        pairs.select(
            *PAIR_COLUMNS, (F.col("step_copies") * F.col("copies")).alias("copies")
        )
    )


def join_on_time(
    steps: DataFrame, motion: DataFrame, samples: Sequence[DataFrame] = ()
) -> DataFrame:
    """Join like :func:`paired_readings`, keeping all columns from both sides and a single time column."""
    time_column = STEP_TRAINER.time_column
    key_samples = [
        df.select(F.col(name).alias(time_column))
        for df, name in zip(samples, (time_column, "timestamp"))
    ]
    return pair_on(
        steps,
        motion.withColumnRenamed("timestamp", time_column),
        [time_column],
        samples=key_samples,
        time=time_column,
    )


def get_distinct_senders(motion: DataFrame) -> DataFrame:
    """Return the distinct ``email`` values of users with an accelerometer reading."""
    return motion.select(motion["user"].alias("email")).distinct()


def filter_customers_with_readings(
    customers: DataFrame, motion: DataFrame
) -> DataFrame:
    """Return the customer rows whose ``email`` has an accelerometer reading, preserving duplicates."""
    return lookup_large(customers, get_distinct_senders(motion), "email", "semi")


def filter_by_trusted_users(df: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the rows whose ``user`` matches a trusted customer, without join fan-out."""
    return lookup(
        df, trusted.select(F.col("email").alias("user")).distinct(), "user", "semi"
    )


def weighted_motion(motion: DataFrame, trusted: DataFrame) -> DataFrame:
    """Compute :func:`trusted_motion` with a ``copies`` weight column instead of duplicated rows."""
    return lookup(motion, _count_rows_per_user(trusted), "user")


def weighted_steps(steps: DataFrame, curated: DataFrame) -> DataFrame:
    """Compute :func:`trusted_steps` with a ``copies`` weight column instead of duplicated rows."""
    return lookup(steps, _count_rows_per_serial(curated), "serialnumber")


def weighted_times(
    customers: DataFrame, motion: DataFrame, steps: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Derive the sender, time and ``copies`` of trusted step and accelerometer readings from the landing tables."""
    trusted = trusted_customers(customers)
    return (
        weighted_steps(
            steps.select("serialnumber", "sensorreadingtime").dropna(),
            curated_customers(trusted, motion),
        ),
        weighted_motion(motion.select("user", "timestamp").dropna(), trusted),
    )


def count_copies_per_timestamp(
    steps: DataFrame, motion: DataFrame, *group_by: str
) -> DataFrame:
    """Sum each input's ``copies`` as ``step_rows`` and ``motion_rows`` per non-null ``instant`` and ``group_by``."""
    step_df = steps.selectExpr(
        *group_by,
        "sensorreadingtime AS instant",
        "copies AS step_rows",
        "0L AS motion_rows",
    )
    motion_df = motion.selectExpr(
        *group_by, "timestamp AS instant", "0L AS step_rows", "copies AS motion_rows"
    )
    union_df = step_df.union(motion_df).filter("instant IS NOT NULL")
    count_columns = ("step_rows", "motion_rows")
    if not group_by:
        return sum_per_time(union_df, "instant", *count_columns)
    return aggregate_readings(
        union_df,
        [*group_by, "instant"],
        "instant",
        *(F.sum(name).alias(name) for name in count_columns),
    )


def _count_rows_per_user(trusted: DataFrame) -> DataFrame:
    return trusted.groupBy(F.col("email").alias("user")).agg(
        F.count("*").alias("copies")
    )


def _count_rows_per_serial(curated: DataFrame) -> DataFrame:
    return curated.groupBy("serialnumber").agg(F.count("*").alias("copies"))

"""Scalable feed statistics, mostly computed from mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.clock import epoch_day
from stridelake.functions.readings import is_finite
from stridelake.operators.zones import count_copies_per_timestamp, weighted_times

# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL sketch of this size has a normalized rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# A frequent-items sketch of this size overcounts by at most 0.05% of the rows, and never undercounts.
TRACKED_KEYS = 6000
HOT_KEY_MIN_SHARE = 0.0016

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def estimate_active_users(motion: DataFrame) -> DataFrame:
    """Return daily reading counts with approximate distinct users for the day and its trailing 7-day window."""
    # Hash the user first, because the HLL sketch ignores empty strings.
    daily_sketches = (
        _with_merge_group(
            motion.dropna(subset=["user", "timestamp"]),
            "user",
            epoch_day("timestamp").alias("own_day"),
        )
        .groupBy("own_day", "merge_group")
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64("user"), HLL_PRECISION).alias("users"),
        )
        .groupBy("own_day")
        .agg(
            F.sum("readings").alias("readings"), F.hll_union_agg("users").alias("users")
        )
    )
    event_day = F.col("own_day")
    is_event_day = F.col("day") == event_day
    return (
        daily_sketches.withColumn(
            "day", F.explode(F.sequence(event_day, event_day + 6))
        )
        .groupBy("day")
        .agg(
            F.max(F.when(is_event_day, F.col("readings"))).alias("readings"),
            F.max(F.when(is_event_day, F.hll_sketch_estimate("users"))).alias(
                "users_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_week"),
        )
        .filter("readings IS NOT NULL")
    )


def estimate_daily_quantiles(
    readings: DataFrame, time_column: str, measures: Sequence[str]
) -> DataFrame:
    """Return the count and approximate ``QUANTILES`` of finite values per ``measure`` and day."""
    double_columns = {name: F.col(name).cast("double") for name in measures}
    finite_columns = [
        F.when(is_finite(value), value).alias(name)
        for name, value in double_columns.items()
    ]
    quantiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
        for name, q in QUANTILES.items()
    ]
    return (
        _with_merge_group(
            readings.dropna(subset=[time_column]),
            epoch_day(time_column).alias("day"),
            *finite_columns,
        )
        .groupBy("day", "merge_group")
        .agg(
            *(
                F.kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)
                for name in measures
            )
        )
        .groupBy("day")
        .agg(
            *(
                F.kll_merge_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)
                for name in measures
            )
        )
        .unpivot("day", list(measures), "measure", "sketch")
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter("value_count > 0")
        .select("measure", "day", "value_count", *quantiles)
    )


def find_hot_keys(readings: DataFrame, key_column: str) -> DataFrame:
    """Find the values that would skew a join on ``key_column``, without shuffling the column.

    Values in at least 0.2% of the non-null rows are always returned, and those below 0.1% never are.
    """

    def call_top_k(phase: str, input_column: str) -> Column:
        return F.call_function(
            f"approx_top_k_{phase}", input_column, F.lit(TRACKED_KEYS)
        )

    return (
        _with_merge_group(readings.dropna(subset=[key_column]), key_column)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            call_top_k("accumulate", key_column).alias("sketch"),
        )
        .groupBy(F.lit(key_column).alias("key_column"))
        .agg(
            F.sum("rows").alias("total_rows"),
            call_top_k("combine", "sketch").alias("sketch"),
        )
        .select(
            "key_column",
            F.inline(call_top_k("estimate", "sketch")).alias(
                "key_value", "estimated_rows"
            ),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * HOT_KEY_MIN_SHARE)
        .withColumn("key_value", F.col("key_value").cast("string"))
    )


def estimate_pairing_size(
    customers: DataFrame, motion: DataFrame, steps: DataFrame
) -> DataFrame:
    """Return the paired table's expected row count and the number of timestamped rows in its two inputs.

    Sampling could miss the few hot timestamps that may produce most pairs, so rows are counted at every
    timestamp. The result is exact, and the cost is linear in the readings regardless of the pair count.
    """
    step_rows = F.col("step_rows")
    motion_rows = F.col("motion_rows")
    metrics = {
        "step_rows": step_rows,
        "motion_rows": motion_rows,
        "estimated_pairs": step_rows * motion_rows,
    }
    timestamp_counts = count_copies_per_timestamp(
        *weighted_times(customers, motion, steps)
    )
    return timestamp_counts.select(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )


def _with_merge_group(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select(
        *columns, (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    )

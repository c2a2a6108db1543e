"""Partition readings by time bucket, with a partition count based on input size.

Shuffling by exact timestamp scatters a session, so the sender ID is stored again for every row. Co-located
rows compress to a fraction of that size. Nearly every reading is its own group, so map-side aggregation
would save nothing and would hold a whole input split in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stridelake.functions.clock import time_bucket
from stridelake.operators.frames import (
    get_advisory_partition_bytes,
    get_shuffle_partitions,
    source_bytes,
)

# Time buckets of about four seconds, or about a minute when also partitioning by sender.
STRETCH_BITS, SENDER_STRETCH_BITS = 12, 16

# Assumed ratio of the readings' uncompressed size to their compressed file size.
_EXPANSION = 8

# Maximum partition count, unless ``spark.sql.shuffle.partitions`` is set higher.
_MAX_TASKS = 4096


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Return a partition count that scales with source file size, keeping the data per task roughly constant."""
    spark = dfs[0].sparkSession
    size_based_partitions = math.ceil(
        sum(map(source_bytes, dfs)) * _EXPANSION / get_advisory_partition_bytes(spark)
    )
    shuffle_partitions = get_shuffle_partitions(spark)
    return max(
        min(size_based_partitions, max(shuffle_partitions, _MAX_TASKS)),
        min(shuffle_partitions, spark.sparkContext.defaultParallelism),
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition so that aggregations and windows whose keys include ``keys`` need no further shuffle."""
    return df.repartition(estimate_num_partitions(df), *keys)


def aggregate_readings(
    df: DataFrame, keys: Sequence[str], time_col: str, *agg_exprs: Column
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(*agg_exprs)`` where ``keys`` includes ``time_col``. String keys count as sender IDs."""
    return (
        _group_by_time_bucket(df, keys, time_col)
        .agg(*agg_exprs)
        .select(*keys, *df.agg(*agg_exprs).columns)
    )


def deduplicate_readings(df: DataFrame, time_col: str) -> DataFrame:
    """Remove duplicate readings like ``df.distinct()``, shuffling by the time bucket of ``time_col``."""
    return aggregate_readings(
        df, df.columns, time_col, F.count("*").alias("_copies")
    ).drop("_copies")


def sum_per_time(df: DataFrame, time_col: str, *count_cols: str) -> DataFrame:
    """Sum ``count_cols`` per ``time_col`` across all senders.

    Timestamps can be arbitrarily skewed, so each input partition's rows are pre-aggregated separately.
    """
    sums = [F.sum(name).alias(name) for name in count_cols]
    salted = df.select(
        time_col,
        *count_cols,
        F.xxhash64(time_bucket(time_col, STRETCH_BITS), F.spark_partition_id()).alias(
            "_lot"
        ),
    )
    partial_sums = (
        repartition_by_keys(salted, "_lot")
        .groupBy("_lot", time_col)
        .agg(*sums)
        .drop("_lot")
    )
    return aggregate_readings(partial_sums, [time_col], time_col, *sums)


def assign_buckets(
    df: DataFrame, partition_keys: Sequence[Column | str], num_partitions: int
) -> DataFrame:
    """Hash-partition by ``partition_keys``, adding the bucket ID as ``_lane``.

    Joins and aggregations whose keys include ``_lane`` need no further shuffle.
    """
    bucket_id = F.pmod(F.xxhash64(*partition_keys), F.lit(num_partitions)).cast("int")
    return df.withColumn("_lane", bucket_id).repartitionById(num_partitions, "_lane")


def join_in_buckets(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    partition_keys: Sequence[Column | str],
    num_partitions: int,
) -> DataFrame:
    """Inner join with both sides co-partitioned by ``partition_keys``, which must be derived from the join keys."""
    left, right = (
        assign_buckets(side, partition_keys, num_partitions) for side in (left, right)
    )
    return left.join(right.hint("merge"), [*on, "_lane"]).drop("_lane")


def _group_by_time_bucket(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> GroupedData:
    dtypes = dict(df.dtypes)
    sender_keys = [key for key in keys if dtypes[key] == "string"]
    other_keys = [key for key in keys if key not in sender_keys]
    # Spread a hot sender's undated readings by hashing their values. Adding zero normalizes -0.0 so it hashes as 0.0.
    hash_inputs = [
        F.col(key) + 0.0 if dtypes[key] in ("float", "double") else key
        for key in other_keys
    ]
    bucket = F.coalesce(
        time_bucket(time_col, SENDER_STRETCH_BITS if sender_keys else STRETCH_BITS),
        F.xxhash64(*hash_inputs),
    )
    return repartition_by_keys(
        df.withColumn("_stretch", bucket), "_stretch", *sender_keys
    ).groupBy("_stretch", *sender_keys, *other_keys)

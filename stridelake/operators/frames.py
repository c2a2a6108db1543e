"""Utility functions for the DataFrame API."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Create a small, single-partition DataFrame that can be read without a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its file sizes. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def source_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of a DataFrame's sources. Unlike the optimizer's estimate, this is not inflated by joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size != unknown_size)


def is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether the plan only projects, filters or samples a Parquet scan, making one column cheap to re-read."""
    if rows.isStreaming:
        return False
    node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter", "Sample"):
        node = node.child()
    return (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """``spark.sql.adaptive.advisoryPartitionSizeInBytes`` in bytes."""
    advisory_size = (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) or "64m"
    )
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame, expansion_factor: int = 1) -> bool:
    """Return whether the estimated size times ``expansion_factor`` is within :func:`get_broadcast_threshold`."""
    return estimate_size_bytes(rows) * expansion_factor <= get_broadcast_threshold(
        rows.sparkSession
    )

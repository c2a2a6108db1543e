"""Streaming queries that process all available input in a data directory and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.operators.zones import curated_customers, trusted_customers
from stridelake.plans import tables
from stridelake.queries.lakes import create_empty_lake
from stridelake.sources.dataset import Dataset
from stridelake.streaming import summaries, zones


def stream_accelerometer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trusted accelerometer table by joining streaming readings to static customer data."""
    dataset = Dataset(spark, data_dir)
    lake = create_empty_lake(spark)
    trusted_df = trusted_customers(dataset.customers)
    zones.stream_trusted_motion(
        lake, dataset.table_stream(ACCELEROMETER), trusted_df
    ).awaitTermination()
    return lake.read(tables.ACCELEROMETER_TRUSTED)


def stream_customer_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated customer table, emitting each row once it and the customer's first reading have arrived."""
    dataset = Dataset(spark, data_dir)
    lake = create_empty_lake(spark)
    customer_stream = dataset.table_stream(CUSTOMER)
    motion_stream = dataset.table_stream(ACCELEROMETER)
    zones.stream_curated_customers(
        lake, customer_stream, motion_stream
    ).awaitTermination()
    return lake.read(tables.CUSTOMER_CURATED)


def stream_machine_learning_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated machine learning table from both sensor streams and precomputed customer tables."""
    dataset = Dataset(spark, data_dir)
    lake = create_empty_lake(spark)
    trusted_df = lake.replace(
        tables.CUSTOMER_TRUSTED, trusted_customers(dataset.customers)
    )
    curated_df = lake.replace(
        tables.CUSTOMER_CURATED, curated_customers(trusted_df, dataset.motion)
    )
    step_stream = dataset.table_stream(STEP_TRAINER)
    motion_stream = dataset.table_stream(ACCELEROMETER)
    zones.stream_paired_readings(
        lake, step_stream, motion_stream, trusted_df, curated_df
    ).awaitTermination()
    return lake.read(tables.MACHINE_LEARNING_CURATED).drop("run_no")


def stream_step_trainer_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of step trainer readings."""
    lake = create_empty_lake(spark)
    zones.stream_distinct_steps(
        lake, Dataset(spark, data_dir).table_stream(STEP_TRAINER)
    ).awaitTermination()
    return lake.read(zones.STEP_TRAINER_DISTINCT).select(STEP_TRAINER.columns)


def stream_motion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute motion intensity per consenting user over sliding ten-second windows."""
    dataset = Dataset(spark, data_dir)
    lake = create_empty_lake(spark)
    trusted_df = trusted_customers(dataset.customers)
    summaries.stream_motion_intensity(
        lake, dataset.table_stream(ACCELEROMETER), trusted_df
    ).awaitTermination()
    return lake.read(summaries.MotionWindows.table)


def stream_trainer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each trainer's readings using a one-minute inactivity gap."""
    lake = create_empty_lake(spark)
    summaries.stream_sessions(
        lake, Dataset(spark, data_dir).table_stream(STEP_TRAINER)
    ).awaitTermination()
    return lake.read(summaries.TrainerSessions.table)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, malformed lines, type mismatches, and late or future-dated readings per raw sensor feed."""
    dataset = Dataset(spark, data_dir)
    lake = create_empty_lake(spark)
    streams_by_feed = {
        feed: dataset.archive_stream(feed) for feed in (ACCELEROMETER, STEP_TRAINER)
    }
    summaries.stream_health(lake, streams_by_feed).awaitTermination()
    return lake.read(summaries.FeedHealth.table)

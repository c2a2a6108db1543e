"""Queries that replay the archived feeds on a schedule through incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.feeds import ACCELEROMETER, CUSTOMER
from stridelake.plans import tables
from stridelake.plans.upserts import (
    LatestCustomers,
    LatestMotion,
    upsert_customers,
    upsert_motion,
)
from stridelake.queries.deliveries import (
    FORTNIGHTLY,
    Schedule,
    deliver,
    get_run_filters,
    run_scheduled_refreshes,
    stream_landing_feeds,
)
from stridelake.queries.lakes import create_empty_lake
from stridelake.sources.dataset import Dataset
from stridelake.streaming.incremental import (
    append_trusted_customers,
    update_trusted_zone,
)


def incremental_customer_trusted(
    spark: SparkSession, data_dir: str, runs: Schedule = FORTNIGHTLY
) -> DataFrame:
    """Return trusted customers with the ``run_no`` that appended each row. Each run reads only new files."""
    dataset = Dataset(spark, data_dir)
    lake = create_empty_lake(spark)
    streams = stream_landing_feeds(lake, [CUSTOMER])
    for run_filter in get_run_filters(runs):
        deliver(dataset, lake, streams, run_filter)
        append_trusted_customers(lake, streams[CUSTOMER]).awaitTermination()
    return lake.read(tables.CUSTOMER_TRUSTED)


def incremental_accelerometer_trusted(
    spark: SparkSession, data_dir: str, runs: Schedule = FORTNIGHTLY
) -> DataFrame:
    """Return trusted readings with their ``run_no``, each matched against the customers known as of that run."""
    dataset = Dataset(spark, data_dir)
    lake = create_empty_lake(spark)
    streams = stream_landing_feeds(lake, [CUSTOMER, ACCELEROMETER])
    for run_filter in get_run_filters(runs):
        deliver(dataset, lake, streams, run_filter)
        update_trusted_zone(lake, streams[CUSTOMER], streams[ACCELEROMETER])
    return lake.read(tables.ACCELEROMETER_TRUSTED)


def incremental_lake_refresh(
    spark: SparkSession, data_dir: str, runs: Schedule = FORTNIGHTLY
) -> DataFrame:
    """Append incrementally to the paired table so it matches a full rebuild, tagging each row with its ``run_no``."""
    lake = create_empty_lake(spark)
    list(run_scheduled_refreshes(Dataset(spark, data_dir), lake, runs))
    return lake.read(tables.MACHINE_LEARNING_CURATED)


def customer_latest_upsert(
    spark: SparkSession, data_dir: str, runs: Schedule = FORTNIGHTLY
) -> DataFrame:
    """Return the latest record per customer, upserting late-arriving and duplicate versions on each run."""
    archive_df = Dataset(spark, data_dir).archive(CUSTOMER)
    lake = create_empty_lake(spark)
    for run_no, run_filter in enumerate(get_run_filters(runs), 1):
        upsert_customers(lake, archive_df.filter(run_filter), run_no)
    return lake.read(LatestCustomers.table)


def accelerometer_resend_merge(
    spark: SparkSession, data_dir: str, runs: Schedule = FORTNIGHTLY
) -> DataFrame:
    """Return one reading per user and timestamp, upserting duplicate and corrected uploads on each run."""
    archive_df = Dataset(spark, data_dir).archive(ACCELEROMETER)
    lake = create_empty_lake(spark)
    for run_no, run_filter in enumerate(get_run_filters(runs), 1):
        upsert_motion(lake, archive_df.filter(run_filter), run_no)
    return lake.read(LatestMotion.table)

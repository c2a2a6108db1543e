"""Queries that share tables between jobs through JSON directories and the catalog."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import STEP_TRAINER
from stridelake.operators.zones import trusted_customers
from stridelake.plans import daily
from stridelake.queries.lakes import create_empty_lake
from stridelake.sources.dataset import Dataset
from stridelake.sources.parsing import parse_rows
from stridelake.storage.lake import Table

CUSTOMER_SNAPSHOT = Table("customer_snapshot", "customer/snapshot")
STEP_TRAINER_READINGS = Table("step_trainer_readings", "step_trainer/readings")

BATTERY_LEVEL_SINCE = datetime(2024, 3, 18, tzinfo=timezone.utc)


def catalog_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers to a JSON table, overwrite it, and read it back by name with all values unchanged."""
    customers_df = Dataset(spark, data_dir).customers
    lake = create_empty_lake(spark)
    lake.replace(CUSTOMER_SNAPSHOT, customers_df)
    lake.replace(CUSTOMER_SNAPSHOT, customers_df)
    return lake.read(CUSTOMER_SNAPSHOT)


def catalog_evolution(
    spark: SparkSession, data_dir: str, since: datetime = BATTERY_LEVEL_SINCE
) -> DataFrame:
    """Build a step-trainer table whose schema evolves to add ``batterylevel`` when trainers start sending it."""
    archive_df = Dataset(spark, data_dir).archive(STEP_TRAINER)
    lake = create_empty_lake(spark)
    is_before_cutoff = F.col("landed_at") < since
    evolved_feed = STEP_TRAINER.with_field("batterylevel", "int")
    lake.append(
        STEP_TRAINER_READINGS,
        parse_rows(archive_df.filter(is_before_cutoff), STEP_TRAINER),
    )
    lake.append(
        STEP_TRAINER_READINGS,
        parse_rows(archive_df.filter(~is_before_cutoff), evolved_feed),
    )
    return lake.read(STEP_TRAINER_READINGS)


def zone_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trusted accelerometer zone partitioned by day, then overwrite only the latest partition."""
    dataset = Dataset(spark, data_dir)
    lake = create_empty_lake(spark)
    motion_df = dataset.motion
    trusted_df = trusted_customers(dataset.customers)
    daily.write_daily_partitions(lake, motion_df, trusted_df)
    days = daily.list_day_partitions(lake)
    if days:
        daily.overwrite_day_partition(lake, motion_df, trusted_df, days[-1])
    return lake.read(daily.MOTION_BY_DAY)

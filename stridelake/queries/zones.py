"""Queries that run the five zone jobs, individually or as a full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.frames import union_all
from stridelake.operators.views import run_sql
from stridelake.operators.zones import trusted_customers
from stridelake.plans import tables
from stridelake.plans.jobs import resolve_jobs
from stridelake.plans.run import RunAttempt, run_jobs, zone_report
from stridelake.queries.lakes import (
    build_lake_from_files,
    build_lake_from_tables,
    create_empty_lake,
)
from stridelake.sources.dataset import Dataset
from stridelake.storage.lake import Table

# Pre-aggregate both sides so that the join produces one row per serial number, avoiding many-to-many fan-out.
PAIRS_PER_SERIAL = """
    SELECT serialnumber, readings * owners AS pair_count
    FROM (SELECT serialnumber, count(*) AS readings FROM trainer_data GROUP BY serialnumber)
    JOIN (SELECT serialnumber, count(*) AS owners FROM customer_data GROUP BY serialnumber) USING (serialnumber)
"""


def customer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer rows with research consent from JSON files into the trusted zone."""
    return _build_zone_table(spark, data_dir, tables.CUSTOMER_TRUSTED)


def accelerometer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON accelerometer readings into the trusted zone, once per matching trusted customer row."""
    return _build_zone_table(spark, data_dir, tables.ACCELEROMETER_TRUSTED)


def customer_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trusted rows of customers who have accelerometer readings."""
    return _build_zone_table(spark, data_dir, tables.CUSTOMER_CURATED)


def step_trainer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON step readings into the trusted zone, once per curated customer row with the same serial number."""
    return _build_zone_table(spark, data_dir, tables.STEP_TRAINER_TRUSTED)


def machine_learning_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table from JSON files by joining trusted step and accelerometer readings on timestamp."""
    return _build_zone_table(spark, data_dir, tables.MACHINE_LEARNING_CURATED)


def lake_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five jobs from JSON files, and report row and column counts for each output table."""
    return zone_report(build_lake_from_files(Dataset(spark, data_dir))).drop(
        "committed_by"
    )


def lake_rebuild_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five jobs from the declared landing tables, and return the curated machine learning table."""
    return build_lake_from_tables(Dataset(spark, data_dir)).read(
        tables.MACHINE_LEARNING_CURATED
    )


def lake_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the fourth job's write and its commit, then resume the run.

    Returns a summary of each table, including which attempt committed it.
    """
    landing_tables = Dataset(spark, data_dir).tables()
    lake = create_empty_lake(spark)
    *upstream_jobs, interrupted_job = resolve_jobs(tables.STEP_TRAINER_TRUSTED)
    with RunAttempt(lake, landing_tables, "recovery_drill") as first_attempt:
        first_attempt.run(upstream_jobs)
        first_attempt.stage(interrupted_job)
    run_jobs(lake, landing_tables, "recovery_drill", run_id=first_attempt.run_id)
    return zone_report(lake).drop("job_no", "column_count")


def named_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reading-customer pairs per serial number, running one SQL query on all and then on trusted customers."""
    dataset = Dataset(spark, data_dir)
    results = {
        binding: run_sql(
            spark,
            PAIRS_PER_SERIAL,
            {"trainer_data": dataset.steps, "customer_data": customers_df},
        )
        for binding, customers_df in (
            ("all", dataset.customers),
            ("trusted", trusted_customers(dataset.customers)),
        )
    }
    return union_all(
        counts_df.select(F.lit(binding).alias("binding"), "*")
        for binding, counts_df in results.items()
    )


def _build_zone_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return build_lake_from_files(Dataset(spark, data_dir), table).read(table)

"""Queries for consent history, and tables that enforce consent more strictly than the five zone tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import consent
from stridelake.plans import tables
from stridelake.plans.purge import purge_withdrawn
from stridelake.queries.lakes import build_lake_from_tables
from stridelake.sources.dataset import Dataset
from stridelake.storage.lake import Table


def consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each customer's periods with and without research consent."""
    return _build_companion_table(spark, data_dir, tables.CONSENT_HISTORY)


def consent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by their current research, public and friends consent settings, with all subtotals."""
    return consent.summarize_consent(Dataset(spark, data_dir).customers)


def consent_in_force_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trusted user's readings that were recorded while consent was active."""
    dataset = Dataset(spark, data_dir)
    return consent.count_readings_by_consent_status(dataset.motion, dataset.customers)


def consent_withdrawal_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zones, purge customers who have withdrawn consent, and report the rows deleted per table."""
    dataset = Dataset(spark, data_dir)
    return purge_withdrawn(build_lake_from_tables(dataset), dataset.customers)


def accelerometer_after_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trusted accelerometer table that excludes readings recorded before the user first consented."""
    return _build_companion_table(spark, data_dir, tables.ACCELEROMETER_AFTER_CONSENT)


def step_trainer_trusted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trusted step table without join fan-out from shared serial numbers or customer versions."""
    return _build_companion_table(spark, data_dir, tables.STEP_TRAINER_TRUSTED_ONCE)


def machine_learning_same_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a paired table joined on owner and timestamp, so readings from different customers never match."""
    return _build_companion_table(spark, data_dir, tables.MACHINE_LEARNING_SAME_OWNER)


def machine_learning_nearest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a paired table using the owner's nearest reading in time, which retains trainers with clock skew."""
    return _build_companion_table(spark, data_dir, tables.MACHINE_LEARNING_NEAREST_TIME)


def machine_learning_clock_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a paired table joined on owner and timestamp after correcting each trainer's estimated clock offset."""
    return _build_companion_table(
        spark, data_dir, tables.MACHINE_LEARNING_CLOCK_CORRECTED
    )


def _build_companion_table(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    return build_lake_from_tables(Dataset(spark, data_dir), table).read(table)

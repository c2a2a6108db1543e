"""Audits, device reports and estimates on the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.analytics import audits, devices, estimates, trainers
from stridelake.functions.readings import AXES
from stridelake.operators.clocks import estimate_clock_offsets
from stridelake.operators.frames import union_all
from stridelake.sources.dataset import Dataset


def zone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all landing rows with the zones, reporting why they were dropped or how many rows they produced."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_zones(dataset.customers, dataset.motion, dataset.steps)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the emails and serial numbers that cause join fan-out in the trusted zone, and its size."""
    dataset = Dataset(spark, data_dir)
    return audits.find_fanout_keys(dataset.customers, dataset.motion, dataset.steps)


def time_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of unmatched readings and cross-customer pairs from the timestamp join."""
    dataset = Dataset(spark, data_dir)
    return audits.compute_daily_pairing_stats(
        dataset.customers, dataset.motion, dataset.steps
    )


def shared_serial_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trainers with multiple owners, and flag those that leak a non-consenting owner's readings."""
    dataset = Dataset(spark, data_dir)
    return audits.find_shared_serials(dataset.customers, dataset.motion, dataset.steps)


def unregistered_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and trainers with no matching customer, and suggest the likely intended customer value."""
    dataset = Dataset(spark, data_dir)
    return audits.find_orphan_senders(dataset.customers, dataset.motion, dataset.steps)


def customer_data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sensor data volume per consenting customer, including customers with no data."""
    dataset = Dataset(spark, data_dir)
    return audits.summarize_customer_data(
        dataset.customers, dataset.motion, dataset.steps
    )


def serial_owner_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trainer's actual user from matching reading timestamps."""
    dataset = Dataset(spark, data_dir)
    return devices.infer_device_users(dataset.steps, dataset.motion, dataset.customers)


def customer_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers linked by shared or resold trainers, whose readings may be misattributed."""
    return devices.find_device_groups(Dataset(spark, data_dir).customers)


def trainer_daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily step counts for each consenting customer's trainer."""
    dataset = Dataset(spark, data_dir)
    return trainers.aggregate_daily_steps(dataset.steps, dataset.customers)


def trainer_stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a trainer's sensor was stuck on a single value."""
    return trainers.find_stuck_runs(Dataset(spark, data_dir).steps)


def trainer_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trainer's clock offset relative to its owners' phones."""
    dataset = Dataset(spark, data_dir)
    return estimate_clock_offsets(dataset.steps, dataset.motion, dataset.customers)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users who send readings, per day and per trailing week."""
    return estimates.estimate_active_users(Dataset(spark, data_dir).motion)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of every sensor measurement for drift monitoring."""
    dataset = Dataset(spark, data_dir)
    motion_quantiles_df = estimates.estimate_daily_quantiles(
        dataset.motion, "timestamp", AXES
    )
    return motion_quantiles_df.union(
        estimates.estimate_daily_quantiles(
            dataset.steps, "sensorreadingtime", ["distancefromobject"]
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot join keys: users, trainers and timestamps with a disproportionate share of the readings."""
    dataset = Dataset(spark, data_dir)
    motion_df = dataset.motion
    steps_df = dataset.steps
    join_keys = [
        (motion_df, "user"),
        (motion_df, "timestamp"),
        (steps_df, "serialnumber"),
        (steps_df, "sensorreadingtime"),
    ]
    return union_all(
        estimates.find_hot_keys(readings_df, column)
        for readings_df, column in join_keys
    )


def approx_pairing_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the paired table without building it."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_pairing_size(
        dataset.customers, dataset.motion, dataset.steps
    )

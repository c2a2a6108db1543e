"""Upsert each run's archived lines into tables that hold the latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER
from stridelake.functions.readings import AXES
from stridelake.sources.parsing import parse_rows
from stridelake.storage.lake import Lake, Table
from stridelake.storage.merged import MergedTable

# Tie-breaker columns, stored with each row so that the merge result never depends on run order.
DELIVERY_ORDER = ("landed_at", "file_path", "line_no")

_ATTRIBUTE_COLUMNS = [
    name for name in CUSTOMER.columns if name not in ("email", "lastupdatedate")
]


class LatestCustomers(MergedTable):
    """The latest version per ``email`` by ``lastupdatedate``, with ties broken by most recent delivery."""

    table = Table("customer_latest", "customer/latest")
    shown = CUSTOMER.columns
    combined = f"""
        SELECT email, newest.* FROM (
            SELECT email, max(struct(lastupdatedate, {", ".join([*DELIVERY_ORDER, *_ATTRIBUTE_COLUMNS])})) AS newest
            FROM {{rows}} GROUP BY email
        )"""


class LatestMotion(MergedTable):
    """The most recently delivered reading per user and timestamp, with its number of ``deliveries``."""

    table = Table("accelerometer_latest", "accelerometer/latest")
    shown = (*ACCELEROMETER.columns, "landed_at", "deliveries")
    combined = f"""
        SELECT `user`, `timestamp`, newest.*, deliveries FROM (
            SELECT `user`, `timestamp`, sum(deliveries) AS deliveries,
                   max(struct({", ".join([*DELIVERY_ORDER, *AXES])})) AS newest
            FROM {{rows}} GROUP BY `timestamp`, `user`
        )"""


def upsert_customers(lake: Lake, lines: DataFrame, run_no: int) -> None:
    """Merge customer versions into ``customer_latest``. Late-arriving older versions are ignored."""
    versions = parse_rows(lines, CUSTOMER, *DELIVERY_ORDER)
    LatestCustomers(lake).merge(versions.filter("email IS NOT NULL"), run_no)


def upsert_motion(lake: Lake, lines: DataFrame, run_no: int) -> None:
    """Merge readings into ``accelerometer_latest``. A redelivered reading replaces the earlier one."""
    readings = parse_rows(lines, ACCELEROMETER, *DELIVERY_ORDER).dropna(
        subset=["user", "timestamp"]
    )
    LatestMotion(lake).merge(
        readings.withColumn("deliveries", F.lit(1).cast("bigint")), run_no
    )

"""Consent history. The zone tables evaluate each customer row independently; these operators work across versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.clock import time_bucket
from stridelake.functions.readings import has_research_consent
from stridelake.operators.joins import lookup, lookup_large
from stridelake.operators.timeline import CHUNK_BITS, join_as_of, find_value_runs
from stridelake.operators.zones import filter_by_trusted_users, trusted_customers
from stridelake.storage.workspace import materialize

CONSENT_COLUMNS = {
    "share_research": "sharewithresearchasofdate",
    "share_public": "sharewithpublicasofdate",
    "share_friends": "sharewithfriendsasofdate",
}

# Versions are far sparser than readings, so they use time buckets of about three days.
_VERSION_BUCKET_BITS = 28

CONSENT_STATUSES = ("undated", "before_record", "with_consent", "without_consent")


def get_latest_consent(customers: DataFrame) -> DataFrame:
    """Return the consent flags from the latest version of each ``email``.

    An undated version counts as the oldest. Among versions with the same date, an opt-out takes precedence.
    """

    def latest_consent_flag(date_col: str) -> Column:
        return ~F.max(F.struct("lastupdatedate", F.isnull(date_col).alias("refuses")))[
            "refuses"
        ]

    with_email = customers.filter("email IS NOT NULL")
    return with_email.groupBy("email").agg(
        *(
            latest_consent_flag(date_col).alias(flag)
            for flag, date_col in CONSENT_COLUMNS.items()
        )
    )


def summarize_consent(customers: DataFrame) -> DataFrame:
    """Count customers per combination of consent flags, each 'yes', 'no' or 'all'."""
    labels = [
        F.when(F.col(flag), "yes").otherwise("no").alias(flag)
        for flag in CONSENT_COLUMNS
    ]
    totals = (
        get_latest_consent(customers)
        .select(labels)
        .cube(*CONSENT_COLUMNS)
        .agg(F.count("*").alias("customers"))
    )
    return totals.filter("customers > 0").fillna("all", list(CONSENT_COLUMNS))


def find_withdrawn_emails(customers: DataFrame) -> DataFrame:
    """Return the distinct ``email`` values of customers whose latest version has no research consent."""
    return get_latest_consent(customers).filter("NOT share_research").select("email")


def without_withdrawn(customers: DataFrame) -> DataFrame:
    """Filter out every version of the customers who have withdrawn research consent."""
    return lookup_large(customers, find_withdrawn_emails(customers), "email", "anti")


def consent_periods(customers: DataFrame) -> DataFrame:
    """Return each customer's alternating periods with and without research consent.

    ``valid_to`` is exclusive and null for the current period. Among versions with the same date,
    an opt-out takes precedence. Undated versions are excluded.
    """
    periods = find_value_runs(
        _consent_versions(customers),
        "email",
        "lastupdatedate",
        "consenting",
        bits=_VERSION_BUCKET_BITS,
    )
    return periods.selectExpr(
        "email", "run_start AS valid_from", "next_start AS valid_to", "consenting"
    )


def motion_since_consent(motion: DataFrame, customers: DataFrame) -> DataFrame:
    """Return readings taken at or after their user's first consent, adding ``consent_since`` without join fan-out."""
    first_consents = (
        trusted_customers(customers)
        .groupBy(F.col("email").alias("user"))
        .agg(F.min("sharewithresearchasofdate").alias("consent_since"))
    )
    return lookup(motion, first_consents, "user").filter("timestamp >= consent_since")


def count_readings_by_consent_status(
    motion: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count each trusted-zone user's readings by consent status as of the reading time.

    A reading has consent if every row of the version then in effect has a consent date at or before the reading.
    """
    versions = _consent_versions(customers).selectExpr(
        "email AS user",
        "lastupdatedate AS timestamp",
        "struct(consenting, since) AS record",
    )
    consent_status = (
        F.when(F.isnull("timestamp"), "undated")
        .when(F.isnull("record"), "before_record")
        .when(
            F.col("record.consenting") & (F.col("record.since") <= F.col("timestamp")),
            "with_consent",
        )
        .otherwise("without_consent")
    )
    status_counts = [
        F.sum(F.when(F.col("verdict") == status, F.col("count")).otherwise(0)).alias(
            status
        )
        for status in CONSENT_STATUSES
    ]
    user_counts = (
        join_as_of(
            _count_readings_by_interval(motion, versions),
            versions,
            "user",
            "timestamp",
            "record",
        )
        .withColumn("verdict", consent_status)
        .groupBy("user")
        .agg(F.sum("count").alias("readings"), *status_counts)
    )
    return filter_by_trusted_users(user_counts, trusted_customers(customers))


def _consent_versions(customers: DataFrame) -> DataFrame:
    """Aggregate per email and version date: ``consenting`` if all rows consent, ``since`` as the latest consent date."""
    return (
        customers.dropna(subset=["email", "lastupdatedate"])
        .groupBy("email", "lastupdatedate")
        .agg(
            F.bool_and(has_research_consent()).alias("consenting"),
            F.max("sharewithresearchasofdate").alias("since"),
        )
    )


def _count_readings_by_interval(motion: DataFrame, versions: DataFrame) -> DataFrame:
    """Pre-aggregate readings into a ``count`` per user and representative ``timestamp``.

    Consent status is constant within a time bucket that contains none of the user's version or
    consent dates, so the readings in such a bucket are counted together at its start time.
    """
    change_dates = versions.select(
        "user", F.explode(F.array("timestamp", "record.since")).alias("date")
    )
    change_buckets = change_dates.select(
        "user",
        time_bucket("date", CHUNK_BITS).alias("chunk"),
        F.lit(True).alias("eventful"),
    )
    readings = motion.filter("user IS NOT NULL").select(
        "user", "timestamp", time_bucket("timestamp", CHUNK_BITS).alias("chunk")
    )
    representative_time = F.when(F.col("eventful"), F.col("timestamp")).otherwise(
        F.shiftleft("chunk", CHUNK_BITS)
    )
    flagged_readings = lookup(
        readings, change_buckets.distinct(), ["user", "chunk"], "left"
    )
    return materialize(
        flagged_readings.groupBy("user", representative_time.alias("timestamp")).count()
    )

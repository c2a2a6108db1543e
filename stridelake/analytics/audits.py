"""Audits of rows that the zone joins drop, duplicate or misattribute.

Readings are aggregated per user or serial before joining to customers, so these reports shuffle about
one row per customer rather than per reading, and hot keys do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER, Feed
from stridelake.functions.clock import epoch_day
from stridelake.functions.readings import has_research_consent
from stridelake.functions.text import normalize_text
from stridelake.operators.frames import union_all
from stridelake.operators.joins import lookup_large
from stridelake.operators.ownership import motion_by_trainer, get_ownership_pairs
from stridelake.operators.zones import (
    count_copies_per_timestamp,
    curated_customers,
    get_distinct_senders,
    trusted_customers,
    weighted_motion,
    weighted_times,
)
from stridelake.storage.workspace import materialize


def reconcile_zones(
    customers: DataFrame, motion: DataFrame, steps: DataFrame
) -> DataFrame:
    """Count landing rows and the resulting zone rows per feed and outcome (``fate``).

    The outcome is 'kept' or a drop reason: 'null_key', 'unknown' (no such customer), 'no_consent' or 'no_motion'.
    """
    user_counts = motion.groupBy(F.col("user").alias("email")).agg(
        F.count("*").alias("readings")
    )
    serial_counts = steps.groupBy("serialnumber").agg(F.count("*").alias("readings"))
    customer_versions = lookup_large(
        customers.groupBy(CUSTOMER.columns).count(), user_counts, "email", "left"
    ).withColumns(
        {
            "trusted": has_research_consent(),
            "curated": has_research_consent() & F.isnotnull("readings"),
        }
    )
    accounts = customers.groupBy("email").agg(
        F.bool_or(has_research_consent()).alias("trusted"),
        F.count_if(has_research_consent()).alias("matches"),
    )
    devices = customer_versions.groupBy("serialnumber").agg(
        F.bool_or("trusted").alias("trusted"), F.count_if("curated").alias("matches")
    )
    customer_outcomes = customer_versions.select(
        F.lit(CUSTOMER.name).alias("feed"),
        F.when(~F.col("trusted"), "no_consent")
        .when(~F.col("curated"), "no_motion")
        .otherwise("kept")
        .alias("fate"),
        F.col("count").alias("landing_rows"),
        F.col("curated").cast("bigint").alias("zone_rows"),
    )
    outcomes = [
        customer_outcomes,
        _count_reading_outcomes(ACCELEROMETER, user_counts, accounts, "email"),
        _count_reading_outcomes(STEP_TRAINER, serial_counts, devices, "serialnumber"),
    ]
    totals = [F.sum(name).alias(name) for name in ("landing_rows", "zone_rows")]
    return union_all(outcomes).groupBy("feed", "fate").agg(*totals)


def _count_reading_outcomes(
    feed: Feed, readings_per_key: DataFrame, customers_per_key: DataFrame, join_key: str
) -> DataFrame:
    outcome = (
        F.when(F.isnull(join_key), "null_key")
        .when(F.isnull("trusted"), "unknown")
        .when(~F.col("trusted"), "no_consent")
        .when(F.col("matches") == 0, "no_motion")
        .otherwise("kept")
    )
    return readings_per_key.join(customers_per_key, join_key, "left").select(
        F.lit(feed.name).alias("feed"),
        outcome.alias("fate"),
        F.col("readings").alias("landing_rows"),
        (F.col("readings") * F.zeroifnull("matches")).alias("zone_rows"),
    )


def find_fanout_keys(
    customers: DataFrame, motion: DataFrame, steps: DataFrame
) -> DataFrame:
    """Find duplicate customer emails and serials that cause join fan-out, and count the ``extra_rows`` they add."""

    def compute_fanout(
        join_key: str, customer_rows: DataFrame, readings: DataFrame, sender_column: str
    ) -> DataFrame:
        duplicate_keys = (
            customer_rows.groupBy(join_key)
            .count()
            .filter("count > 1")
            .toDF("key_value", "customer_rows")
        )
        reading_counts = (
            readings.groupBy(sender_column).count().toDF("key_value", "reading_rows")
        )
        extra_rows = F.col("reading_rows") * (F.col("customer_rows") - 1)
        return reading_counts.join(duplicate_keys, "key_value").select(
            F.lit(join_key).alias("join_key"), "*", extra_rows.alias("extra_rows")
        )

    trusted = trusted_customers(customers)
    email_fanout = compute_fanout("email", trusted, motion, "user")
    return email_fanout.union(
        compute_fanout(
            "serialnumber", curated_customers(trusted, motion), steps, "serialnumber"
        )
    )


def find_shared_serials(
    customers: DataFrame, motion: DataFrame, steps: DataFrame
) -> DataFrame:
    """Find serials with multiple owners.

    A serial is ``exposed`` if one owner's consent admits its readings to the trusted zone even though
    they may belong to another owner who has not consented.
    """
    owners = (
        customers.dropna(subset=["email", "serialnumber"])
        .groupBy("serialnumber", "email")
        .agg(F.bool_or(has_research_consent()).alias("consents"))
    )
    shared_serials = (
        lookup_large(
            owners,
            get_distinct_senders(motion).withColumn("sends", F.lit(True)),
            "email",
            "left",
        )
        .groupBy("serialnumber")
        .agg(
            F.count("*").alias("owners"),
            F.count_if("consents").alias("consenting_owners"),
            F.count_if(F.col("consents") & F.col("sends")).alias("curated_owners"),
        )
        .filter("owners > 1")
    )
    return (
        shared_serials.join(
            steps.groupBy("serialnumber").agg(F.count("*").alias("step_rows")),
            "serialnumber",
            "left",
        )
        .fillna(0, ["step_rows"])
        .withColumn(
            "exposed",
            F.expr(
                "step_rows > 0 AND curated_owners > 0 AND consenting_owners < owners"
            ),
        )
    )


def find_orphan_senders(
    customers: DataFrame, motion: DataFrame, steps: DataFrame
) -> DataFrame:
    """Find users and serials that have readings but no matching customer.

    ``near_match`` is the smallest customer key that matches when surrounding spaces and ASCII case are ignored.
    """

    def find_unmatched(
        feed: Feed, readings: DataFrame, sender_column: str, customer_key: str
    ) -> DataFrame:
        normalized_key = normalize_text("sender").alias("loose")
        known_senders = customers.select(F.col(customer_key).alias("sender")).distinct()
        near_matches = known_senders.groupBy(normalized_key).agg(
            F.min("sender").alias("near_match")
        )
        sender_stats = readings.groupBy(F.col(sender_column).alias("sender")).agg(
            F.count("*").alias("readings"),
            F.min(feed.time_column).alias("first_time"),
            F.max(feed.time_column).alias("last_time"),
        )
        unmatched = (
            sender_stats.filter("sender IS NOT NULL")
            .join(known_senders, "sender", "anti")
            .select("*", normalized_key)
        )
        return unmatched.join(near_matches, "loose", "left").select(
            F.lit(feed.name).alias("feed"), *sender_stats.columns, "near_match"
        )

    orphan_users = find_unmatched(ACCELEROMETER, motion, "user", "email")
    return orphan_users.union(
        find_unmatched(STEP_TRAINER, steps, "serialnumber", "serialnumber")
    )


def summarize_customer_data(
    customers: DataFrame, motion: DataFrame, steps: DataFrame
) -> DataFrame:
    """Summarize serials and readings per consenting customer. A shared trainer counts in full for each owner."""
    ownership = (
        trusted_customers(customers)
        .filter("email IS NOT NULL")
        .select("email", "serialnumber")
        .distinct()
    )
    serial_stats = steps.groupBy("serialnumber").agg(
        F.count("*").alias("step_rows"),
        F.max("sensorreadingtime").alias("last_step_time"),
    )
    user_stats = motion.groupBy(F.col("user").alias("email")).agg(
        F.count("*").alias("motion_rows"), F.max("timestamp").alias("last_motion_time")
    )
    return (
        lookup_large(ownership, serial_stats, "serialnumber", "left")
        .groupBy("email")
        .agg(
            F.count("serialnumber").alias("serials"),
            F.sum("step_rows").alias("step_rows"),
            F.max("last_step_time").alias("last_step_time"),
        )
        .join(user_stats, "email", "left")
        .fillna(0, ["motion_rows", "step_rows"])
        .select(
            "email",
            "serials",
            "motion_rows",
            "step_rows",
            "last_motion_time",
            "last_step_time",
        )
    )


def compute_daily_pairing_stats(
    customers: DataFrame, motion: DataFrame, steps: DataFrame
) -> DataFrame:
    """Return daily counts of unpaired trusted readings, pairs, and pairs whose user does not own the trainer.

    Pairs are counted by multiplying the row counts at each timestamp, without materializing them.
    """
    step_times, motion_times = weighted_times(customers, motion, steps)
    trusted = trusted_customers(customers)
    # Attach copy counts to the ownership pairs so that one lookup gives each reading its trainers and weight.
    weighted_owners = weighted_motion(get_ownership_pairs(trusted), trusted)
    owner_motion = motion_by_trainer(
        motion.select("user", "timestamp"), materialize(weighted_owners), steps
    )

    day = epoch_day("instant").alias("day")
    step_rows = F.col("step_rows")
    motion_rows = F.col("motion_rows")
    pair_count = F.sum(step_rows * motion_rows)
    all_by_day = count_copies_per_timestamp(step_times, motion_times).groupBy(day)
    owners_by_day = count_copies_per_timestamp(
        step_times, owner_motion, "serialnumber"
    ).groupBy(day)
    return (
        all_by_day.agg(
            F.sum(step_rows).alias("step_rows"),
            F.sum(motion_rows).alias("motion_rows"),
            F.sum(F.when(motion_rows == 0, step_rows).otherwise(0)).alias(
                "unpaired_step_rows"
            ),
            F.sum(F.when(step_rows == 0, motion_rows).otherwise(0)).alias(
                "unpaired_motion_rows"
            ),
            pair_count.alias("pairs"),
        )
        .join(owners_by_day.agg(pair_count.alias("own_pairs")), "day", "left")
        .withColumn("stranger_pairs", F.col("pairs") - F.zeroifnull("own_pairs"))
        .drop("own_pairs")
    )

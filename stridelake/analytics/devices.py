"""Group customers linked by shared trainers and infer each trainer's actual user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.components import connected_components
from stridelake.operators.frames import union_all
from stridelake.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    lookup,
    lookup_large,
    pair_on,
)
from stridelake.operators.lanes import deduplicate_readings, sum_per_time
from stridelake.operators.ownership import get_ownership_pairs
from stridelake.session import run_concurrently
from stridelake.storage.workspace import materialize

# A timestamp is a hot key if more than this many trainers report it.
HOT_INSTANT_THRESHOLD = 32

# Extra rare timestamps to join per trainer beyond the minimum prefix length. Each one prunes more candidates.
_SPARE_INSTANTS = 5

_COHORTS = ["trainer_cohort", "phone_cohort"]


def find_device_groups(customers: DataFrame) -> DataFrame:
    """Assign each ``email`` to a connected component of customers linked by shared or resold trainers.

    ``group_id`` is the smallest email in the group. A serial's owners are linked only to the owner with
    the smallest email (the anchor), so the number of edges is linear in the number of owners.
    """
    ownership = get_ownership_pairs(customers)
    anchors = ownership.groupBy("serialnumber").agg(F.min("user").alias("anchor"))
    components = connected_components(
        lookup_large(ownership, anchors, "serialnumber").select("user", "anchor")
    )

    # Attribute each serial to its anchor so that it is counted once per group.
    members = (
        union_all(
            [
                customers.select("email"),
                anchors.toDF("serialnumber", "email"),
                components.toDF("email", "least"),
            ]
        )
        .filter("email IS NOT NULL")
        .groupBy("email")
        .agg(
            F.coalesce(F.min("least"), "email").alias("group_id"),
            F.count("serialnumber").alias("serials"),
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_emails"), F.sum("serials").alias("group_serials")
    )
    return lookup_large(members.drop("serials"), group_sizes, "group_id")


def infer_device_users(
    steps: DataFrame,
    motion: DataFrame,
    customers: DataFrame,
    hot_threshold: int = HOT_INSTANT_THRESHOLD,
) -> DataFrame:
    """Match each serial to the customer whose phone shares the most reading timestamps with it.

    ``on_record`` indicates whether that customer is a registered owner. Ties are broken by the smallest ``user``.
    """
    accounts = customers.select(F.col("email").alias("user")).distinct()
    phone_times = lookup(
        motion.select("user", F.col("timestamp").alias("instant")),
        accounts,
        "user",
        "semi",
    )
    trainer_times = steps.select(
        "serialnumber", F.col("sensorreadingtime").alias("instant")
    )
    phones, trainers = run_concurrently(
        steps.sparkSession,
        lambda: materialize(deduplicate_readings(phone_times.dropna(), "instant")),
        lambda: materialize(deduplicate_readings(trainer_times.dropna(), "instant")),
    )

    best_matches = _select_best_match(
        _find_candidate_pairs(
            trainers, phones, get_ownership_pairs(customers), hot_threshold
        ),
        "serialnumber",
    )
    registered_owners = get_ownership_pairs(customers).withColumn(
        "recorded", F.lit(True)
    )
    return (
        best_matches.join(trainers.groupBy("serialnumber").count(), "serialnumber")
        .join(registered_owners, ["serialnumber", "user"], "left")
        .select(
            "serialnumber",
            F.col("user").alias("likely_user"),
            F.col("shared").alias("shared_instants"),
            F.col("count").alias("serial_instants"),
            F.isnotnull("recorded").alias("on_record"),
        )
    )


def _select_best_match(pairs: DataFrame, key: str) -> DataFrame:
    best_user = F.min_by("user", F.struct(-F.col("shared"), "user"))
    return pairs.groupBy(key).agg(
        best_user.alias("user"), F.max("shared").alias("shared")
    )


def _find_candidate_pairs(
    trainers: DataFrame, phones: DataFrame, owners: DataFrame, hot_threshold: int
) -> DataFrame:
    """Return candidate (serial, user) pairs with their ``shared`` timestamp counts.

    The count is exact for each serial's best match and a lower bound otherwise.

    Cold timestamps produce at most ``hot_threshold`` pairs per reading and are joined directly. Joining on a
    hot one, such as the default time of unset clocks, would produce a Cartesian product. Instead, a few seed
    candidates set a lower bound on each serial's best overlap, and users who cannot reach it are pruned.
    """
    trainer_counts = sum_per_time(
        trainers.withColumn("count", F.lit(1)), "instant", "count"
    )
    hot_times = materialize(
        trainer_counts.filter(F.col("count") > hot_threshold).select("instant")
    )
    cold_pairs = pair_on(
        lookup(trainers, hot_times, "instant", "anti"),
        phones,
        ["instant"],
        ROWS_PER_SALT_BUCKET,
        (),
        "instant",
    )
    cold_overlaps = cold_pairs.groupBy("serialnumber", "user").agg(
        F.count("*").alias("shared")
    )
    if hot_times.isEmpty():
        return cold_overlaps

    cold_overlaps, cohorts = run_concurrently(
        trainers.sparkSession,
        lambda: materialize(cold_overlaps),
        lambda: _HotInstantCohorts(trainers, phones, hot_times),
    )
    registered_owners = owners.groupBy("serialnumber").agg(
        F.min("user").alias("user"), F.lit(0).alias("shared")
    )
    seeds = union_all(
        [
            _select_best_match(cold_overlaps, "serialnumber"),
            registered_owners,
            cohorts.guesses(),
        ]
    )
    best_seeds = materialize(
        _select_best_match(cohorts.added_to(seeds), "serialnumber")
    )
    lower_bounds = best_seeds.select("serialnumber", F.col("shared").alias("bar")).join(
        cohorts.trainer_members, "serialnumber"
    )
    viable_pairs = (
        lookup_large(cold_overlaps, lower_bounds, "serialnumber")
        .filter("shared + attended >= bar")
        .select(cold_overlaps.columns)
    )
    other_candidates = run_concurrently(
        trainers.sparkSession,
        lambda: cohorts.added_to(viable_pairs),
        lambda: cohorts.favourites(lower_bounds),
    )
    return union_all([best_seeds, *other_candidates]).filter("shared > 0")


class _HotInstantCohorts:
    """Cohorts of trainers or phones with identical sets of hot timestamps, each identified by its smallest member."""

    def __init__(self, trainers: DataFrame, phones: DataFrame, crowded: DataFrame):
        self._phone_members, self._phones = _build_cohorts(
            phones, crowded, "user", "phone_cohort"
        )
        phone_cohort_counts = self._phones.groupBy("instant").count()
        self.trainer_members, cohort_times = _build_cohorts(
            trainers, phone_cohort_counts, "serialnumber", "trainer_cohort"
        )

        # Rank each cohort's timestamps from rare to common using a bounded number of buckets to limit window size.
        frequency_bucket = F.floor(4 * F.log2("count")) * 256 + F.pmod(
            F.xxhash64("instant"), 256
        )
        bucketed = lookup_large(cohort_times, phone_cohort_counts, "instant").select(
            "trainer_cohort", "instant", frequency_bucket.alias("level")
        )
        rarer_count = F.sum("count").over(
            Window.partitionBy("trainer_cohort").orderBy("level")
        ) - F.col("count")
        ranks = (
            bucketed.groupBy("trainer_cohort", "level")
            .count()
            .withColumn("rarer", rarer_count)
            .drop("count")
        )
        self._trainers = materialize(
            bucketed.join(ranks, ["trainer_cohort", "level"]).drop("level")
        )

    def guesses(self) -> DataFrame:
        """Return a seed candidate per serial: the user with the largest overlap on its rarest hot timestamps."""
        overlaps = self._meetings(
            self._trainers.filter(F.col("rarer") <= _SPARE_INSTANTS)
        )
        return self._best_per_serial(overlaps).withColumn("shared", F.lit(0))

    def added_to(self, pairs: DataFrame) -> DataFrame:
        """Increase each pair's ``shared`` count by the number of hot timestamps common to its serial and user."""
        with_cohorts = lookup_large(
            pairs, self.trainer_members.drop("attended"), "serialnumber", "left"
        )
        with_cohorts = materialize(
            lookup_large(
                with_cohorts, self._phone_members.drop("attended"), "user", "left"
            )
        )
        hot_overlaps = self._common(
            with_cohorts.select(_COHORTS).dropna().distinct(), self._trainers
        )
        totals = lookup_large(
            with_cohorts, hot_overlaps.toDF(*_COHORTS, "in_crowds"), _COHORTS, "left"
        )
        return totals.select(
            "serialnumber",
            "user",
            (F.col("shared") + F.zeroifnull("in_crowds")).alias("shared"),
        )

    def favourites(self, lower_bounds: DataFrame) -> DataFrame:
        """Return the best match on hot timestamps for each serial whose lower bound (``bar``) they alone can reach.

        Uses prefix filtering: a user can miss only a limited number of the serial's timestamps and still
        reach the bound, so users who miss more than that among the rarest ones are pruned.
        """
        allowed_misses = lower_bounds.groupBy("trainer_cohort").agg(
            F.max(F.col("attended") - F.col("bar")).alias("misses")
        )
        ranked = lookup_large(
            self._trainers, allowed_misses.filter("misses >= 0"), "trainer_cohort"
        )
        ranked = materialize(
            ranked.withColumn(
                "is_rare", F.col("rarer") <= 2 * F.col("misses") + _SPARE_INSTANTS
            )
        )
        min_overlaps = ranked.groupBy("trainer_cohort").agg(
            (F.count_if("is_rare") - F.max("misses")).alias("needed")
        )
        prefix_overlaps = lookup_large(
            self._meetings(ranked.filter("is_rare")), min_overlaps, "trainer_cohort"
        )
        candidates = materialize(
            prefix_overlaps.filter("shared >= needed").drop("needed")
        )
        partial_overlaps = candidates.union(
            self._common(candidates.select(_COHORTS), ranked.filter("NOT is_rare"))
        )
        return self._best_per_serial(
            partial_overlaps.groupBy(_COHORTS).agg(F.sum("shared").alias("shared"))
        )

    def _meetings(self, instants: DataFrame) -> DataFrame:
        """Count how many of each trainer cohort's timestamps in ``instants`` each phone cohort shares."""
        matches = pair_on(
            instants.select("trainer_cohort", "instant"), self._phones, ["instant"]
        )
        return matches.groupBy(_COHORTS).agg(F.count("*").alias("shared"))

    def _common(self, pairs: DataFrame, instants: DataFrame) -> DataFrame:
        """Count shared timestamps as in :meth:`_meetings`, but only for the given cohort pairs."""
        pair_times = pair_on(
            pairs, instants.select("trainer_cohort", "instant"), ["trainer_cohort"]
        )
        matches = lookup_large(
            pair_times, self._phones, ["phone_cohort", "instant"], "semi"
        )
        return matches.groupBy(_COHORTS).agg(F.count("*").alias("shared"))

    def _best_per_serial(self, overlaps: DataFrame) -> DataFrame:
        best_matches = _select_best_match(
            overlaps.withColumnRenamed("phone_cohort", "user"), "trainer_cohort"
        )
        return lookup_large(
            self.trainer_members, best_matches, "trainer_cohort"
        ).select("serialnumber", "user", "shared")


def _build_cohorts(
    times: DataFrame, crowded: DataFrame, member_column: str, cohort_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return each member's cohort and hot timestamp count (``attended``), and each cohort's timestamps.

    Each timestamp set is fingerprinted with two sums of 60-bit hashes, so it never has to be collected.
    """
    hot_readings = lookup(times, crowded, "instant", "semi")
    digest = F.sha2(F.col("instant").cast("string"), 256)
    high, low = (
        F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(20)")
        for start in (1, 16)
    )
    hash_sums = F.sum(high).alias("high"), F.sum(low).alias("low")
    fingerprints = hot_readings.groupBy(member_column).agg(
        *hash_sums, F.count("*").alias("attended")
    )
    cohort_ids = fingerprints.groupBy("high", "low").agg(
        F.min(member_column).alias(cohort_column)
    )
    members = materialize(
        lookup_large(fingerprints, cohort_ids, ["high", "low"]).select(
            member_column, cohort_column, "attended"
        )
    )
    cohort_times = lookup(
        hot_readings,
        members.filter(F.col(member_column) == F.col(cohort_column)),
        member_column,
    )
    return members, materialize(cohort_times.select(cohort_column, "instant"))

"""Tests that skew-resistant joins match plain joins and distribute hot keys across tasks."""

from __future__ import annotations

import pytest

from stridelake.feeds import ACCELEROMETER, STEP_TRAINER
from stridelake.operators.joins import (
    lookup,
    lookup_large,
    lookup_sparse,
    pair_on,
    prefilter_by_key,
    repeat_rows,
    salted_join,
    find_new_rows,
)
from stridelake.operators.views import run_sql
from stridelake.operators.zones import paired_copies, trusted_steps
from tests.support import (
    assert_same_rows,
    make_df,
    largest_task_share,
    collect_sorted_rows,
)

SKEWED_ROWS = [
    (key, i) for i, key in enumerate(["hot"] * 40 + ["a", "A", "b", "", None])
] + [("hot", 0)] * 5
LOOKUP_ROWS = [("hot", 1), ("a", 2), ("a", 3), ("", 4), ("c", 5), (None, 6)]


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("join", [lookup, lookup_large])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(shuffling_spark, join, how):
    df = make_df(shuffling_spark, "key string, n int", SKEWED_ROWS)
    lookup_df = make_df(shuffling_spark, "key string, v int", LOOKUP_ROWS)
    assert_same_rows(join(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


def test_duplicate_rows_are_distributed_across_partitions_deterministically(
    shuffling_spark,
):
    def build_join():
        duplicates = shuffling_spark.range(999, numPartitions=32).selectExpr(
            "id div 1000 AS id"
        )
        return lookup(duplicates, shuffling_spark.range(1), "id")

    assert largest_task_share(build_join()) < 0.6
    assert_same_rows(
        *(build_join().selectExpr("spark_partition_id()") for _ in range(2))
    )


def test_lookup_large_does_not_broadcast_table_just_under_threshold(spark):
    df = spark.range(10)
    lookup_df = spark.range(500_000)
    assert "BroadcastHashJoin" in get_executed_plan(lookup(df, lookup_df, "id", "left"))
    assert "Broadcast" not in get_executed_plan(
        lookup_large(df, lookup_df, "id", "left")
    )


def test_lookup_broadcasts_only_within_threshold(spark, shuffling_spark):
    for session, expect_broadcast in ((spark, True), (shuffling_spark, False)):
        joined = lookup(session.range(100), session.range(10), "id")
        assert ("BroadcastHashJoin" in get_executed_plan(joined)) == expect_broadcast


def test_salted_join_on_aggregate_lets_aqe_split_remaining_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    df = session.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    counts = session.range(200).selectExpr("id div 2 AS key").groupBy("key").count()
    assert "skew=true" not in get_executed_plan(df.join(counts, "key"))
    assert "skew=true" in get_executed_plan(salted_join(df, counts, "key", salts=2))


def test_tiled_join_matches_plain_join(shuffling_spark):
    left = make_df(
        shuffling_spark, "key string, n int", SKEWED_ROWS + [("one-sided", 1)] * 9
    )
    right = make_df(
        shuffling_spark,
        "key string, v int",
        SKEWED_ROWS[20:] + LOOKUP_ROWS + [("one-sided", 1)],
    )
    assert_same_rows(
        pair_on(left, right, ["key"], stripe_rows=4), left.join(right, "key")
    )


def test_tiled_join_stays_parallel_on_inputs_small_enough_to_coalesce_or_broadcast(
    spark,
):
    left, right = (
        spark.range(4000, numPartitions=1).selectExpr(
            "id div 3999 AS key", f"id AS {name}"
        )
        for name in "ab"
    )
    assert largest_task_share(left.join(right, "key")) > 0.99
    assert largest_task_share(pair_on(left, right, ["key"])) < 0.5


def test_hot_key_pairs_are_distributed_across_tasks(shuffling_spark):
    left, right = (
        shuffling_spark.range(300).selectExpr("id div 299 AS key", f"id AS {name}")
        for name in "ab"
    )
    assert largest_task_share(left.join(right, "key")) > 0.99
    assert largest_task_share(pair_on(left, right, ["key"], stripe_rows=30)) < 0.4


@pytest.mark.parametrize(
    ("rows", "keys"),
    [(3000, 1), (100_000, 200)],
    ids=["identical rows", "many fairly busy keys"],
)
def test_pairs_from_single_partition_inputs_are_distributed_across_tasks(
    spark, rows, keys
):
    left, right = (
        spark.range(rows, numPartitions=1).selectExpr(
            f"id % {keys} AS key", f"0 AS {name}"
        )
        for name in "ab"
    )
    assert largest_task_share(pair_on(left, right, ["key"])) <= 0.5


def test_fanout_of_trainer_with_many_owners_is_distributed_across_tasks(spark):
    steps = make_df(spark, STEP_TRAINER, [(1, "club", 100)] * 1000).coalesce(1)
    owners = spark.range(5000).selectExpr("'club' AS serialnumber")
    assert largest_task_share(trusted_steps(steps, owners)) < 0.5
    step = steps.limit(1).selectExpr("*", "3000L AS copies")
    reading = make_df(spark, ACCELEROMETER, [("ann", 1, 0.0, 0.0, 1.0)]).selectExpr(
        "*", "3000L AS copies"
    )
    assert (
        largest_task_share(paired_copies(step, reading)) <= 0.5
        and paired_copies(step, reading).count() == 9_000_000
    )


def test_sparse_lookup_matches_plain_left_join(cramped_spark):
    df = make_df(cramped_spark, "key string, n int", SKEWED_ROWS)
    lookup_df = make_df(cramped_spark, "key string, v int", LOOKUP_ROWS)
    assert_same_rows(
        lookup_sparse(df, lookup_df, "key"), df.join(lookup_df, "key", "left")
    )


def test_prefilter_keeps_all_matches_with_few_false_positives_for_any_key_count(
    cramped_spark,
):
    df = cramped_spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    filtered_rows = collect_sorted_rows(
        prefilter_by_key(
            df, "key", df.filter("key IS NULL OR key % 1000 = 0").toDF("other"), "other"
        )
    )
    assert {(None,), *((key,) for key in range(1000, 20_000, 1000))} <= set(
        filtered_rows
    ) and len(filtered_rows) < 1000
    assert prefilter_by_key(df, "key", df, "key").count() == 20_000


def test_rows_are_repeated_across_block_boundaries(spark):
    counts = [(count, count) for count in (1, 2, 4096, 4097, 10_000)]
    assert (
        collect_sorted_rows(
            repeat_rows(make_df(spark, "key bigint, copies bigint", counts))
            .groupBy("key")
            .count()
        )
        == counts
    )


def test_find_new_rows_treats_nulls_as_equal(spark):
    incoming = make_df(
        spark, "a string, b int", [(None, 1), (None, 1), (None, None), ("x", 1)]
    )
    existing = make_df(spark, "a string, b int", [(None, None), ("y", 1)])
    assert collect_sorted_rows(find_new_rows(incoming, existing)) == [
        ("x", 1),
        (None, 1),
    ]


def test_rebinding_view_affects_only_later_queries(spark):
    first = run_sql(
        spark, "SELECT count(*), '{braces}' FROM numbers", {"numbers": spark.range(3)}
    )
    second = run_sql(spark, "SELECT count(*) FROM numbers", {"numbers": spark.range(5)})
    assert (collect_sorted_rows(first), collect_sorted_rows(second)) == (
        [(3, "{braces}")],
        [(5,)],
    )

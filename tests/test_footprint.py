"""Tests for shuffle volume, storage size and per-task load. All customers and readings are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from stridelake.analytics import audits, devices, estimates, strides, trainers
from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER, Feed
from stridelake.models.sessions import compute_session_features
from stridelake.operators import clocks, ownership, zones
from stridelake.operators.joins import lookup
from stridelake.operators.lanes import deduplicate_readings, sum_per_time
from stridelake.operators.ranges import ValueRanges
from stridelake.plans import tables
from stridelake.quality.profile import profile_zones
from stridelake.queries import landing
from stridelake.queries import zones as zone_queries
from stridelake.sources.archive import ARCHIVE_DDL
from stridelake.sources.parsing import parse_rows
from stridelake.storage.kept import IncrementalTable
from stridelake.storage.lake import Lake, Table
from stridelake.storage.workspace import materialize
from stridelake.streaming import pairing
from stridelake.streaming.pairing import PENDING_MOTION, PENDING_STEPS
from stridelake.streaming.runs import Run
from stridelake.streaming.zones import stream_trusted_motion
from tests.support import (
    FileStreamSource,
    assert_same_rows,
    make_customer,
    data_files,
    make_df,
    largest_task_share,
)

NUM_READINGS = 2000
TIMES = range(1000, 1000 + 100 * NUM_READINGS, 100)
STEPS = [(time, "trainer", 100 + time % 3 * 80) for time in TIMES]
MOTION = [("ann", time, 0.0, 0.5, 1.0) for time in TIMES]


def make_workout_dfs(
    spark: SparkSession, strangers: int = 0
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build step, motion and customer DataFrames for one workout, adding motion from ``strangers`` non-customers."""
    non_customer_rows = [
        (f"stranger {i}", *reading[1:]) for i in range(strangers) for reading in MOTION
    ]
    feed_rows = {
        STEP_TRAINER: STEPS,
        ACCELEROMETER: MOTION + non_customer_rows,
        CUSTOMER: [make_customer("ann", "trainer")] * 20,
    }
    return tuple(make_df(spark, feed, rows) for feed, rows in feed_rows.items())


def make_archive_df(spark: SparkSession, feed: Feed, rows: list[tuple]) -> DataFrame:
    lines = [
        ("file", line_no, None, json.dumps(dict(zip(feed.columns, row))))
        for line_no, row in enumerate(rows, 1)
    ]
    return make_df(spark, ARCHIVE_DDL, lines)


def plan_nodes(df: DataFrame) -> Iterator:
    """Execute a DataFrame and yield the nodes of its physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
            yield node


def count_shuffled_rows(df: DataFrame) -> int:
    exchanges = (node for node in plan_nodes(df) if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def max_shuffle_partitions(df: DataFrame) -> int:
    return max(
        node.numPartitions() for node in plan_nodes(df) if node.nodeName() == "Exchange"
    )


@pytest.mark.parametrize("crowded_readings", [0, 2])
def test_high_fanout_serial_does_not_shuffle_other_trainers_readings(
    spark, crowded_readings
):
    owners = [
        make_customer("ann", "trainer"),
        *(make_customer(f"member {i}", "club") for i in range(300)),
    ]
    club_steps = [(time, "club", 100) for time in range(crowded_readings)]
    trusted = zones.trusted_steps(
        make_df(spark, STEP_TRAINER, STEPS + club_steps),
        make_df(spark, CUSTOMER, owners),
    )
    assert count_shuffled_rows(trusted) < NUM_READINGS / 10
    assert_same_rows(trusted, STEPS + club_steps * 300)


def test_resumed_run_stores_readings_compactly(spark, tmp_path, monkeypatch):
    for feed, df in zip(
        (STEP_TRAINER, ACCELEROMETER, CUSTOMER), make_workout_dfs(spark)
    ):
        df.distinct().write.parquet(str(tmp_path / f"{feed.landing_table}.parquet"))
    report_spy = Mock(wraps=zone_queries.zone_report)
    monkeypatch.setattr(zone_queries, "zone_report", report_spy)
    zone_queries.lake_resume_after_stop(spark, str(tmp_path))
    (lake,), table = report_spy.call_args.args, tables.MACHINE_LEARNING_CURATED
    assert_same_rows(
        lake.read(table), [(*step, "ann", 0.0, 0.5, 1.0) for step in STEPS]
    )
    assert (
        sum(path.stat().st_size for path in data_files(lake, table)) < 20 * NUM_READINGS
    )


@pytest.fixture(scope="module")
def sifting_spark(spark: SparkSession) -> SparkSession:
    """Return a session whose broadcast threshold fits a single bitmap word but no table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "24")
    return session


def test_readings_without_consent_are_filtered_before_shuffle(sifting_spark):
    _, motion, customers = make_workout_dfs(sifting_spark, strangers=5)
    weighted = zones.weighted_motion(motion, customers)
    assert count_shuffled_rows(weighted) < 2 * NUM_READINGS
    assert_same_rows(weighted, [(*reading, 20) for reading in MOTION])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("types", [("string", "string"), ("int", "bigint")])
def test_prefiltered_lookup_matches_plain_join(sifting_spark, types, how):
    df = sifting_spark.range(400).selectExpr(
        f"{types[0]}(nullif(id % 200, 7)) AS key", "id"
    )
    lookup_df = sifting_spark.range(0, 300, 7).selectExpr(
        f"{types[1]}(nullif(id, 14)) AS key", "-id AS value"
    )
    assert_same_rows(lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


def test_frozen_value_detection_adds_no_shuffle_of_readings(spark):
    steps, motion, customers = make_workout_dfs(spark)
    features = compute_session_features(motion, steps, customers)
    assert count_shuffled_rows(features) < 3.5 * NUM_READINGS
    assert_same_rows(
        features.select("paired_instants", "frozen_share"),
        [(NUM_READINGS, 1 - 1 / NUM_READINGS)],
    )


def test_clock_correction_joins_motion_to_trainers_once(spark, monkeypatch):
    lookup_spy = Mock(wraps=ownership.motion_by_trainer)
    monkeypatch.setattr(clocks, "motion_by_trainer", lookup_spy)
    steps, motion, customers = make_workout_dfs(spark)
    shifted_steps = steps.withColumn("sensorreadingtime", steps.sensorreadingtime + 30)
    pairs = clocks.pairs_on_corrected_clocks(shifted_steps, motion, customers)
    assert_same_rows(
        pairs.select("sensorreadingtime", "offset_ms"),
        [(time + 30, 30) for time in TIMES],
    )
    assert lookup_spy.call_count == 1


def test_pairing_by_nearest_time_shuffles_each_reading_once(spark):
    pairs = ownership.pairs_nearest_in_time(*make_workout_dfs(spark))
    assert count_shuffled_rows(pairs) < 2.1 * NUM_READINGS
    assert_same_rows(pairs, [(*step, "ann", 0.0, 0.5, 1.0, 0) for step in STEPS])


@pytest.fixture(scope="module")
def small_task_spark(spark: SparkSession) -> SparkSession:
    """Return a session whose advisory partition size fits only a few thousand readings."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128k")
    return session


def test_compaction_does_not_sort_whole_table_in_one_task(small_task_spark):
    lake = Lake.fresh(small_task_spark)
    readings = small_task_spark.range(20_000, numPartitions=16).selectExpr(
        "xxhash64(id) AS timestamp"
    )
    table = IncrementalTable(lake, PENDING_MOTION)
    run = Run(lake, "readings", 1)
    table.declare(readings.schema)
    run.add(PENDING_MOTION, readings)
    run.deliver(PENDING_MOTION)
    report = table.compact(128 * 2**20)
    assert 4 <= report.files_after < report.files_before
    assert_same_rows(lake.read(PENDING_MOTION), readings)


@pytest.fixture(scope="module")
def long_workout(
    small_task_spark: SparkSession,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like :func:`make_workout_dfs`, but file-backed and too large for the session's four shuffle partitions."""
    times = small_task_spark.range(40_000).selectExpr(
        "id * 900 + pmod(xxhash64(id), 100) AS time"
    )
    steps = times.selectExpr(
        "time AS sensorreadingtime",
        "'trainer' AS serialnumber",
        "200 AS distancefromobject",
    )
    motion = times.selectExpr(
        "'ann' AS user", "time AS timestamp", "0F AS x", "0F AS y", "1F AS z"
    )
    return (
        materialize(steps),
        materialize(motion),
        make_df(small_task_spark, CUSTOMER, [make_customer("ann", "trainer")]),
    )


def test_device_user_inference_scales_partitions_with_input_size(
    long_workout, monkeypatch
):
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(devices, "materialize", materialize_spy)
    assert_same_rows(
        devices.infer_device_users(*long_workout),
        [("trainer", "ann", 40_000, 40_000, True)],
    )
    assert all(
        max_shuffle_partitions(call.args[0]) > 8
        for call in materialize_spy.call_args_list
    )


def test_pairing_size_estimate_scales_partitions_with_input_size(long_workout):
    estimate = estimates.estimate_pairing_size(*reversed(long_workout))
    assert max_shuffle_partitions(estimate) > 8
    assert_same_rows(estimate, [(40_000, 40_000, 40_000)])


def test_daily_step_aggregation_scales_partitions_with_input_size(long_workout):
    steps, _, customers = long_workout
    daily_steps = trainers.aggregate_daily_steps(steps, customers)
    assert max_shuffle_partitions(daily_steps) > 8
    assert_same_rows(daily_steps, [("trainer", 0, 40_000, 0, 200.0)])


def test_pairing_audit_scales_partitions_with_input_size(long_workout):
    daily_stats = audits.compute_daily_pairing_stats(*reversed(long_workout))
    assert max_shuffle_partitions(daily_stats) > 8
    assert_same_rows(daily_stats, [(0, 40_000, 40_000, 0, 0, 40_000, 0)])


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_on_materialized_input_replicates_only_hot_keys(shuffling_spark, how):
    ids = shuffling_spark.range(4000, numPartitions=4)
    df = materialize(ids.selectExpr("IF(id % 4 = 0, string(id), '0') AS key", "id"))
    joined = lookup(df, ids.selectExpr("string(id) AS key"), "key", how)
    assert count_shuffled_rows(joined) < 2.1 * 4000
    assert largest_task_share(joined) < 0.6
    assert_same_rows(joined, df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_on_materialized_input_matches_plain_join(sifting_spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id % 200) END AS key"
    df = materialize(
        sifting_spark.range(3000).selectExpr(key_expr, "id % 500 AS number")
    )
    lookup_df = sifting_spark.range(0, 600, 7).selectExpr(
        "string(nullif(id % 301, 14)) AS key", "-id AS value"
    )
    joined = lookup(df, lookup_df, "key", how)
    assert "ShuffledHashJoin" in {node.nodeName() for node in plan_nodes(joined)}
    assert_same_rows(joined, df.join(lookup_df, "key", how))


def test_pending_readings_use_under_two_bytes_per_timestamp(spark, lake):
    readings = spark.range(50_000, numPartitions=1).selectExpr(
        "id * 200 + pmod(xxhash64(id), 8) AS timestamp"
    )
    run = Run(lake, "readings", 1)
    IncrementalTable(lake, PENDING_MOTION).declare(readings.schema)
    run.add(PENDING_MOTION, readings)
    run.deliver(PENDING_MOTION)
    assert (
        sum(path.stat().st_size for path in data_files(lake, PENDING_MOTION))
        < 2 * 50_000
    )
    assert_same_rows(lake.read(PENDING_MOTION), readings)


def test_weighted_times_scales_partitions_with_input_size(long_workout, tmp_path):
    session = long_workout[0].sparkSession.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128k")
    paths = [str(tmp_path / name) for name in ("steps", "motion", "customers")]
    for df, path in zip(long_workout, paths):
        df.write.parquet(path)
    for times in zones.weighted_times(
        *(session.read.parquet(path) for path in reversed(paths))
    ):
        assert times.rdd.getNumPartitions() > 8 and times.count() == 40_000


def test_sum_per_time_keeps_adjacent_timestamps_in_one_partition(spark):
    sums = sum_per_time(
        spark.range(3000).selectExpr("id % 1000 AS time", "1L AS count"),
        "time",
        "count",
    )
    assert largest_task_share(sums) == 1
    assert_same_rows(sums, [(time, 3) for time in range(1000)])


def test_mark_steps_uses_one_sort_and_no_hash_aggregate(spark):
    boundary = 2**18
    readings = [
        (boundary - 100, 300),
        (boundary - 100, 200),
        (boundary, 400),
        (boundary, 100),
        (boundary, 100),
        (boundary + 100, 90),
    ]
    marked = trainers.mark_steps(
        make_df(spark, STEP_TRAINER, [(time, "trainer", mm) for time, mm in readings])
    )
    node_names = [node.nodeName() for node in plan_nodes(marked)]
    assert node_names.count("Sort") == 1 and "HashAggregate" not in node_names
    expected = [
        (boundary - 100, 200, False),
        (boundary, 100, True),
        (boundary + 100, 90, False),
    ]
    assert_same_rows(marked.drop("serialnumber"), expected)


def test_stride_features_across_chunk_boundary_shuffle_readings_once(spark):
    start = 2**18 - 1500
    steps = [
        (start + ms, "trainer", mm)
        for ms, mm in ((-100, 275), (0, 100), (2900, 275), (3000, 120))
    ]
    motion = [
        ("ann", start + ms, 0.0, 0.0, z)
        for ms, z in ((-1, 9.0), (0, 1.0), (2999, 3.0), (3000, 9.0))
    ] * 2
    feed_rows = {
        STEP_TRAINER: steps,
        ACCELEROMETER: motion,
        CUSTOMER: [make_customer("ann", "trainer")],
    }
    features = strides.stride_features(
        *(make_df(spark, feed, rows) for feed, rows in feed_rows.items())
    )
    exchange_columns = [
        set(node.schema().fieldNames())
        for node in plan_nodes(features)
        if node.nodeName() == "Exchange"
    ]
    assert (
        sum("user" in columns and len(columns) > 2 for columns in exchange_columns) == 1
    )
    assert_same_rows(features, [("trainer", "ann", start, 3000, 100, 2, 3.0, 1.0)])


def test_deduplication_keeps_short_session_in_one_partition(spark):
    readings = MOTION[:600]
    deduplicated = deduplicate_readings(
        make_df(spark, ACCELEROMETER, readings * 2), "timestamp"
    )
    assert largest_task_share(deduplicated) == 1
    assert_same_rows(deduplicated, readings)


def test_pairing_audit_does_not_reshuffle_weighted_readings_by_user(shuffling_spark):
    daily_stats = audits.compute_daily_pairing_stats(
        *reversed(make_workout_dfs(shuffling_spark))
    )
    exchange_columns = [
        set(node.schema().fieldNames())
        for node in plan_nodes(daily_stats)
        if node.nodeName() == "Exchange"
    ]
    assert not any(
        {"user", "timestamp", "copies"} <= columns for columns in exchange_columns
    )
    assert_same_rows(
        daily_stats, [(0, NUM_READINGS, 20 * NUM_READINGS, 0, 0, 20 * NUM_READINGS, 0)]
    )


def test_multi_range_filter_is_pushed_down_but_excluded_from_codegen(spark, capsys):
    times = materialize(spark.range(6400).toDF("time"))
    filtered = times.filter(
        ValueRanges.of(times.filter("time % 100 = 0"), "time").holds("time")
    )
    filtered.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(time,6300)" in plan and "* Filter" not in plan
    assert_same_rows(filtered, [(time,) for time in range(0, 6400, 100)])


def test_incremental_run_joins_each_new_motion_reading_once(spark, lake, monkeypatch):
    join_spy = Mock(wraps=zones.paired_copies)
    monkeypatch.setattr(pairing, "paired_copies", join_spy)
    steps, motion = (
        df.selectExpr("*", "1L AS copies") for df in make_workout_dfs(spark)[:2]
    )
    run = Run(lake, "readings", 2)
    run.add(PENDING_STEPS, steps.filter("sensorreadingtime > 5000"))
    run.add(PENDING_MOTION, motion)
    pairing.add_pairs(run, steps.filter("sensorreadingtime <= 5000"), motion.limit(0))
    assert sum(call.args[1].count() for call in join_spy.call_args_list) == NUM_READINGS
    assert_same_rows(
        run.added(tables.MACHINE_LEARNING_CURATED),
        [(*step, "ann", 0.0, 0.5, 1.0, 2) for step in STEPS],
    )


def test_pairing_by_owner_does_not_materialize_readings(shuffling_spark):
    pairs = ownership.pairs_of_one_owner(
        *make_workout_dfs(shuffling_spark, strangers=1)
    )
    assert not pairs.inputFiles()
    assert_same_rows(pairs, [(*step, "ann", 0.0, 0.5, 1.0) for step in STEPS])


def test_zone_profiling_counts_timestamps_without_extra_shuffle(shuffling_spark):
    profile = profile_zones(*reversed(make_workout_dfs(shuffling_spark)))
    assert count_shuffled_rows(profile) < 4.5 * NUM_READINGS
    time_stats = profile.filter(
        "column_name IN ('timestamp', 'sensorreadingtime')"
    ).drop("column_name")
    fanouts = {
        "accelerometer_trusted": 20,
        "step_trainer_trusted": 1,
        "machine_learning_curated": 20,
    }
    expected = [
        (name, fanout * NUM_READINGS, 0, NUM_READINGS, TIMES[0], TIMES[-1])
        for name, fanout in fanouts.items()
    ]
    assert_same_rows(time_stats, expected)


def test_high_fanout_serial_does_not_shuffle_other_readings_twice(sifting_spark):
    owners = [
        make_customer("ann", "trainer"),
        *(make_customer(f"member {i}", "club") for i in range(300)),
    ]
    club_steps = [(time, "club", 100) for time in range(2)]
    steps = parse_rows(
        materialize(make_archive_df(sifting_spark, STEP_TRAINER, STEPS + club_steps)),
        STEP_TRAINER,
    )
    trusted = zones.trusted_steps(
        steps, materialize(make_df(sifting_spark, CUSTOMER, owners))
    )
    assert count_shuffled_rows(trusted) < 1.5 * NUM_READINGS
    assert_same_rows(trusted, STEPS + club_steps * 300)


def test_many_null_emails_do_not_cause_second_scan_of_readings(sifting_spark):
    _, motion, _ = make_workout_dfs(sifting_spark)
    customers = make_df(
        sifting_spark, CUSTOMER, [make_customer("ann"), *[make_customer(None)] * 300]
    )
    trusted = zones.trusted_motion(motion, customers)
    assert "Union" not in trusted._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(trusted, MOTION)


def test_quarantine_replay_comparison_shuffles_each_pair_once(
    spark, tmp_path, monkeypatch
):
    mistyped_step = (str(TIMES[0]), *STEPS[0][1:])
    feed_rows = {
        STEP_TRAINER: [*STEPS, mistyped_step],
        ACCELEROMETER: MOTION,
        CUSTOMER: [make_customer("ann", "trainer")],
    }
    for feed, rows in feed_rows.items():
        make_archive_df(spark, feed, rows).write.parquet(
            str(tmp_path / f"{feed.name}_json.parquet")
        )
    shuffled_row_counts = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(landing, "materialize", materialize_spy)
    comparison = landing.landing_quarantine_replay(spark, str(tmp_path))
    assert (
        sum(shuffled_row_counts) + count_shuffled_rows(comparison)
        == 2 * NUM_READINGS + 1
    )
    assert_same_rows(
        comparison,
        [
            (*step, "ann", 0.0, 0.5, 1.0, 1, 2 if step == STEPS[0] else 1)
            for step in STEPS
        ],
    )


def test_inactive_customers_do_not_cause_stream_to_shuffle_readings(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    inactive_customers = [
        *(make_customer(f"member {i}") for i in range(20_000)),
        *[make_customer(None)] * 300,
    ]
    trusted = materialize(
        make_df(
            session,
            CUSTOMER,
            [make_customer("ann"), make_customer("ann"), *inactive_customers],
        ).select("email")
    )
    lake = Lake.fresh(session)
    source = FileStreamSource(session, tmp_path / "inbox", ACCELEROMETER)
    source.deliver([*MOTION, ("stranger", *MOTION[0][1:]), (None, *MOTION[0][1:])])
    shuffled_columns, original_add = set(), Run.add

    def add_spy(run: Run, table: Table, df: DataFrame) -> DataFrame:
        exchanges = (node for node in plan_nodes(df) if node.nodeName() == "Exchange")
        shuffled_columns.update(
            name for node in exchanges for name in node.schema().fieldNames()
        )
        return original_add(run, table, df)

    monkeypatch.setattr(Run, "add", add_spy)
    query = stream_trusted_motion(lake, source.stream, trusted)
    query.awaitTermination()
    assert "Exchange" not in query._jsq.explainInternal(False)
    assert shuffled_columns and "timestamp" not in shuffled_columns
    assert_same_rows(lake.read(tables.ACCELEROMETER_TRUSTED), MOTION * 2)

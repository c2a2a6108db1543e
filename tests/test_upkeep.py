"""Test incremental lake maintenance: withdrawals, schema evolution, quality logs, compaction, recovery and scan cost."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER
from stridelake.operators.ranges import MAX_CHUNKS, ValueRanges
from stridelake.plans import tables
from stridelake.plans.run import register_tables, run_jobs
from stridelake.quality.written import QUALITY_LOG
from stridelake.sources.folders import read_feed, stream_feed
from stridelake.storage.kept import IncrementalTable
from stridelake.storage.lake import Lake, Table
from stridelake.streaming import runs
from stridelake.streaming.growth import SENDER_SLOT, TableDelta, sender_slot
from stridelake.streaming.pairing import PENDING_MOTION
from stridelake.streaming.refresh import LANDED as LANDED_TABLES
from stridelake.streaming.refresh import compact_lake, refresh_zones
from tests.household import (
    ROW_COUNTS_AFTER_BUILD,
    LANDING_ROWS,
    ROW_COUNTS_AFTER_PURGE,
    count_zone_rows,
)
from tests.support import (
    FileStreamSource,
    assert_same_rows,
    make_customer,
    data_files,
    reopen_lake,
    collect_sorted_rows,
    count_node_output_rows,
)

NOTES_TABLE = Table("notes", "some/notes")
FAILING_ROW = "named_struct('n', row.n, 's', string(raise_error('stopped')))"


def commit_run(lake: Lake, run_no: int, table: Table, df) -> None:
    IncrementalTable(lake, table).declare(df.schema)
    run = runs.Run(lake, "by_hand", run_no)
    run.add(table, df)
    run.commit()
    run.deliver(table)


def test_withdrawal_and_reconsent_survive_failures_before_and_after_commit(
    spark, lake, tmp_path, monkeypatch
):
    sources = {
        feed: FileStreamSource(spark, tmp_path / feed.name, feed) for feed in FEEDS
    }

    def refresh(without_withdrawn=True):
        streams = {feed: source.stream for feed, source in sources.items()}
        refresh_zones(
            lake, streams, without_withdrawn=without_withdrawn
        ).awaitTermination()

    def refresh_and_fail_after(target):
        def call_then_fail(*args):
            original(*args)
            raise RuntimeError("stopped")

        original = getattr(*target)
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patched.setattr(*target, call_then_fail)
            refresh()

    withdrawal = make_customer("bob", "shared", consent=None, updated=2)
    for feed, rows in LANDING_ROWS.items():
        sources[feed].deliver([row for row in rows if row != withdrawal])
    refresh(without_withdrawn=False)
    assert count_zone_rows(lake) == ROW_COUNTS_AFTER_BUILD

    sources[CUSTOMER].deliver(
        [
            withdrawal,
            make_customer("bob", "shared", consent=99, updated=1),
            make_customer("eve"),
        ]
    )
    refresh_and_fail_after((runs, "publish_inspections"))
    lake = reopen_lake(lake)
    register_tables(lake)
    assert count_zone_rows(lake) == ROW_COUNTS_AFTER_BUILD

    refresh_and_fail_after((IncrementalTable, "remove"))
    refresh()
    assert count_zone_rows(lake) == [
        ROW_COUNTS_AFTER_PURGE[0] + 1,
        *ROW_COUNTS_AFTER_PURGE[1:],
    ]
    assert not any(
        "bob" in path.read_text()
        for table in tables.ZONE_TABLES
        for path in data_files(lake, table)
    )

    compact_lake(lake)
    sources[CUSTOMER].deliver([make_customer("bob", "elsewhere", consent=5, updated=3)])
    refresh(without_withdrawn=False)
    assert count_zone_rows(lake) == [8, 8, 3, 4, 10]
    assert collect_sorted_rows(lake.read(QUALITY_LOG).groupBy("run_no").count()) == [
        (1, 35),
        (2, 35),
        (3, 35),
    ]


def test_incremental_schema_evolution_matches_batch_without_rewriting_files(
    spark, lake, tmp_path
):
    def write_landing_record(feed, **fields):
        (tmp_path / feed.name).mkdir(exist_ok=True)
        (tmp_path / feed.name / f"{len(fields)}.json").write_text(json.dumps(fields))

    def refresh():
        streams = {
            feed: stream_feed(spark, feed, [str(tmp_path / feed.name)], new_keys=True)
            for feed in FEEDS
        }
        refresh_zones(lake, streams).awaitTermination()

    write_landing_record(
        CUSTOMER, email="ann", serialNumber="s", shareWithResearchAsOfDate=1
    )
    write_landing_record(ACCELEROMETER, user="ann", timestamp=1, app={})
    write_landing_record(STEP_TRAINER, serialNumber="s", sensorReadingTime=1)
    refresh()
    initial_files = data_files(lake, tables.STEP_TRAINER_TRUSTED)
    write_landing_record(CUSTOMER, email="untrusted", Locale="de")
    write_landing_record(
        STEP_TRAINER,
        serialNumber="s",
        sensorReadingTime=1,
        batteryLevel=80,
        copies=[1.5, "é"],
        **{"a.`b": None},
    )
    refresh()

    batch_lake = Lake.fresh(spark)
    landing = {
        feed: read_feed(spark, feed, [str(tmp_path / feed.name)], new_keys=True)
        for feed in FEEDS
    }
    run_jobs(batch_lake, landing, "nightly", observe=True)
    for table in tables.ZONE_TABLES:
        assert lake.read(table).drop("run_no").dtypes == batch_lake.read(table).dtypes
        assert_same_rows(lake.read(table).drop("run_no"), batch_lake.read(table))
    assert [len(batch_lake.read(table).columns) for table in tables.ZONE_TABLES] == [
        11,
        5,
        10,
        6,
        7,
    ]
    step_rows = collect_sorted_rows(lake.read(tables.STEP_TRAINER_TRUSTED))
    assert step_rows == [
        (1, "s", None, None, "80", '[1.5,"é"]'),
        (1, "s", None, None, None, None),
    ]
    assert (
        initial_files.items() <= data_files(lake, tables.STEP_TRAINER_TRUSTED).items()
    )
    metrics_df = batch_lake.read(QUALITY_LOG).filter("column_name = 'batterylevel'")
    assert collect_sorted_rows(
        metrics_df.select("outcome", "row_count", "null_count", "max_value")
    ) == [("Passed", 2, 1, 2.0)]


def test_compaction_preserves_rows_meets_target_size_and_skips_full_segments(
    spark, lake
):
    def add_runs(run_numbers, row_count):
        notes_df = spark.range(row_count, numPartitions=3).selectExpr(
            "id % 7 AS n", "'a\\rb' AS s"
        )
        for run_no in run_numbers:
            commit_run(lake, run_no, NOTES_TABLE, notes_df)

    incremental_table = IncrementalTable(lake, NOTES_TABLE)
    target_bytes = 20_000
    add_runs([1, 2, 3], 900)
    rows_before = collect_sorted_rows(lake.read(NOTES_TABLE))
    report = incremental_table.compact(target_bytes)
    compacted_files = data_files(lake, NOTES_TABLE)
    assert (report.files_before, report.files_after) == (9, 3) and collect_sorted_rows(
        lake.read(NOTES_TABLE)
    ) == rows_before
    assert all(
        target_bytes / 2 <= path.stat().st_size <= target_bytes
        for path in compacted_files
    )

    add_runs([4, 5], 10)
    assert (
        incremental_table.compact(target_bytes).files_after == 4
        and compacted_files.items() <= data_files(lake, NOTES_TABLE).items()
    )
    with pytest.raises(Exception, match="stopped"):
        incremental_table.remove(
            lambda df: df.withColumn("goes", F.expr("row.n = 0")).withColumn(
                "row", F.expr(FAILING_ROW)
            )
        )
    assert lake.read(NOTES_TABLE).count() == 2720
    incremental_table.remove(
        lambda df: df.withColumn("goes", F.expr("file_segment = 1"))
    )
    assert (
        collect_sorted_rows(lake.read(NOTES_TABLE)) == rows_before
        and compacted_files.items() <= data_files(lake, NOTES_TABLE).items()
    )


def test_compaction_interrupted_during_file_swap_loses_no_rows(spark, lake):
    commit_run(lake, 1, NOTES_TABLE, spark.range(10))
    staging = lake.folder(f"{NOTES_TABLE.folder}/.spark-staging-1")
    lake.folder(f"{NOTES_TABLE.folder}/file_segment=0").move_to(
        staging, "file_segment=0"
    )
    IncrementalTable(lake, NOTES_TABLE).compact(1000)
    assert_same_rows(lake.read(NOTES_TABLE), spark.range(10))


def test_small_late_batch_scans_small_fraction_of_stored_readings(spark, lake):
    readings_df = spark.range(300_000, numPartitions=2).selectExpr(
        "'user' || id % 1000 AS user", "pmod(xxhash64(id), 3600000000) AS timestamp"
    )
    late_df = readings_df.filter("user = 'user7'").orderBy("timestamp").limit(3)
    landed_table = LANDED_TABLES[ACCELEROMETER]
    commit_run(lake, 1, PENDING_MOTION, readings_df)
    commit_run(
        lake, 2, landed_table, readings_df.withColumn(SENDER_SLOT, sender_slot("user"))
    )
    for table, join_key, expected_count in (
        (PENDING_MOTION, "timestamp", 3),
        (landed_table, "user", 300),
    ):
        delta = TableDelta(lake.read(table), late_df, join_key, table.sorted_by)
        assert (
            delta.old_matching(delta).join(late_df, join_key, "semi").count()
            == expected_count
        )
        assert (
            count_node_output_rows(delta.old_matching(delta), "Scan parquet")
            < 0.06 * 300_000
        )
    empty_delta = TableDelta(
        lake.read(landed_table), late_df.limit(0), "user", SENDER_SLOT
    )
    assert (
        count_node_output_rows(empty_delta.old_matching(empty_delta), "Scan parquet")
        == 0
    )


@pytest.mark.parametrize("count", [1, 500, MAX_CHUNKS + 5])
def test_value_ranges_cover_all_values_with_bounded_range_count(spark, count):
    values_df = spark.range(count).selectExpr(
        "IF(id = 0, -9223372036854775808, xxhash64(id) | 1023) AS time"
    )
    value_ranges = ValueRanges.of(values_df, "time", chunk_bits=10)
    assert (
        len(value_ranges.ranges) <= 64
        and values_df.filter(value_ranges.holds("time")).count() == count
    )

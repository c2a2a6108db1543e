"""The streaming jobs on shuffled deliveries, with a stop before a commit and an empty catalog at every restart."""

from __future__ import annotations

import json
import os
import random
import shutil

import pytest

from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER
from stridelake.functions.clock import DAY_MS
from stridelake.operators.zones import curated_customers, trusted_customers
from stridelake.plans import tables
from stridelake.quality.written import QUALITY_LOG
from stridelake.queries.definitions import get_definition_sql
from stridelake.sources.archive import ARCHIVE_DDL
from stridelake.sources.folders import stream_feed
from stridelake.storage.lake import Lake, SchemaConflict
from stridelake.storage.workspace import materialize
from stridelake.streaming import summaries, zones
from stridelake.streaming.incremental import (
    append_trusted_customers,
    update_trusted_zone,
)
from stridelake.streaming.refresh import refresh_zones
from stridelake.streaming.sinks import CheckpointConflict
from tests.awkward import (
    generate_archive_lines,
    generate_landing_rows,
    write_data_folder,
)
from tests.support import (
    FileStreamSource,
    assert_same_rows,
    make_customer,
    data_files,
    connect_duckdb,
    drop_last_checkpoint_commit,
    make_df,
    local_folder,
    reopen_lake,
    collect_sorted_rows,
)

LANDING_ROWS = {
    feed: random.Random(2).sample(rows, len(rows))
    for feed, rows in generate_landing_rows(seed=2).items()
}
LINES = {
    feed: generate_archive_lines(feed, LANDING_ROWS[feed], seed=2)
    for feed in (ACCELEROMETER, STEP_TRAINER)
}
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def expected(tmp_path_factory):
    conn = connect_duckdb(
        write_data_folder(tmp_path_factory.mktemp("whole"), LANDING_ROWS, LINES)
    )
    return lambda query_name: conn.sql(get_definition_sql(query_name)).to_arrow_table()


@pytest.fixture(scope="module")
def trusted(spark):
    return materialize(
        trusted_customers(make_df(spark, CUSTOMER, LANDING_ROWS[CUSTOMER]))
    )


@pytest.fixture
def inboxes(spark, tmp_path):
    return {feed: FileStreamSource(spark, tmp_path / feed.name, feed) for feed in FEEDS}


@pytest.fixture
def cramped_lake(cramped_spark):
    return Lake.fresh(cramped_spark)


@pytest.fixture
def cramped_inboxes(cramped_spark, tmp_path):
    return {
        feed: FileStreamSource(cramped_spark, tmp_path / feed.name, feed)
        for feed in FEEDS
    }


def run_with_restarts(
    lake, stream_name, sources, start_query, rows_by_feed=LANDING_ROWS
):
    """Run a job after each input batch, drop the second run's checkpoint commit and return the last reopened lake."""
    for batch_idx in range(NUM_BATCHES):
        for feed, source in sources.items():
            source.deliver(rows_by_feed[feed][batch_idx::NUM_BATCHES])
        lake = reopen_lake(lake)
        start_query(lake).awaitTermination()
        if batch_idx == 1:
            drop_last_checkpoint_commit(lake, stream_name)
    return lake


def test_trusted_motion(lake, inboxes, trusted, expected):
    def start_query(lake):
        return zones.stream_trusted_motion(lake, inboxes[ACCELEROMETER].stream, trusted)

    lake = run_with_restarts(lake, "accelerometer_trusted", inboxes, start_query)
    assert_same_rows(
        lake.read(tables.ACCELEROMETER_TRUSTED), expected("trusted_motion")
    )
    metrics_df = (
        lake.read(QUALITY_LOG)
        .filter("column_name = 'x'")
        .selectExpr("count(*)", "sum(row_count)")
    )
    assert collect_sorted_rows(metrics_df) == [
        (NUM_BATCHES, len(expected("trusted_motion")))
    ]


def test_stream_rejects_table_written_by_batch_job(spark, lake, inboxes, trusted):
    lake.replace(
        tables.ACCELEROMETER_TRUSTED,
        make_df(spark, ACCELEROMETER, LANDING_ROWS[ACCELEROMETER]),
    )
    with pytest.raises(SchemaConflict):
        zones.stream_trusted_motion(lake, inboxes[ACCELEROMETER].stream, trusted)


def test_session_sees_streaming_appends_after_reading_table(spark, lake, inboxes):
    source = inboxes[ACCELEROMETER]
    trusted_df = make_df(spark, CUSTOMER, [make_customer("ann")])
    for run_no in (1, 2):
        source.deliver([("ann", run_no, 0.0, 0.0, 1.0)])
        zones.stream_trusted_motion(lake, source.stream, trusted_df).awaitTermination()
        assert lake.read(tables.ACCELEROMETER_TRUSTED).count() == run_no


def test_table_requires_single_stream_writer_and_matching_checkpoint(
    spark, lake, inboxes, tmp_path
):
    def copy_lake_without(folder: str) -> Lake:
        root = shutil.copytree(
            local_folder(lake, ""),
            tmp_path / f"no-{folder}",
            ignore=shutil.ignore_patterns(folder),
        )
        return Lake(spark, str(root), f"{lake.database}_no_{folder}")

    customer_source = inboxes[CUSTOMER]
    customer_source.deliver([make_customer("ann")])
    append_trusted_customers(lake, customer_source.stream).awaitTermination()
    with pytest.raises(CheckpointConflict, match="kept by the stream new_customers"):
        refresh_zones(lake, {feed: source.stream for feed, source in inboxes.items()})
    with pytest.raises(CheckpointConflict, match="is gone"):
        append_trusted_customers(
            copy_lake_without("checkpoints"), customer_source.stream
        )
    with pytest.raises(CheckpointConflict, match="was replaced"):
        append_trusted_customers(copy_lake_without("trusted"), customer_source.stream)


def test_curated_customers(lake, inboxes, expected):
    def start_query(lake):
        customers_df = inboxes[CUSTOMER].stream
        motion_df = inboxes[ACCELEROMETER].stream
        return zones.stream_curated_customers(
            lake, customers_df, motion_df, state_partitions=3
        )

    original_conf = lake.spark.conf.getAll
    lake = run_with_restarts(lake, "customer_curated", inboxes, start_query)
    assert_same_rows(lake.read(tables.CUSTOMER_CURATED), expected("curated_customers"))
    assert lake.folder("checkpoints/customer_curated/state/0").names("[0-9]*") == [
        "0",
        "1",
        "2",
    ]
    assert lake.spark.conf.getAll == original_conf


def test_paired_readings(spark, lake, inboxes, trusted, expected):
    curated_df = materialize(
        curated_customers(
            trusted, make_df(spark, ACCELEROMETER, LANDING_ROWS[ACCELEROMETER])
        )
    )

    def start_query(lake):
        steps_df = inboxes[STEP_TRAINER].stream
        motion_df = inboxes[ACCELEROMETER].stream
        return zones.stream_paired_readings(
            lake, steps_df, motion_df, trusted, curated_df
        )

    lake = run_with_restarts(lake, "paired_readings", inboxes, start_query)
    assert_same_rows(
        lake.read(tables.MACHINE_LEARNING_CURATED).drop("run_no"),
        expected("paired_readings"),
    )


def test_distinct_steps(cramped_lake, cramped_inboxes, expected):
    lake, sources = cramped_lake, cramped_inboxes

    def start_query(lake):
        return zones.stream_distinct_steps(lake, sources[STEP_TRAINER].stream)

    lake = run_with_restarts(lake, "distinct_steps", sources, start_query)
    assert_same_rows(
        lake.read(zones.STEP_TRAINER_DISTINCT).select(STEP_TRAINER.columns),
        expected("distinct_steps"),
    )


def test_motion_windows(lake, inboxes, trusted, expected):
    def start_query(lake):
        return summaries.stream_motion_intensity(
            lake, inboxes[ACCELEROMETER].stream, trusted
        )

    lake = run_with_restarts(lake, "motion_windows", inboxes, start_query)
    assert_same_rows(
        lake.read(summaries.MotionWindows.table), expected("motion_windows")
    )


def test_trainer_sessions(lake, inboxes, expected):
    def start_query(lake):
        return summaries.stream_sessions(lake, inboxes[STEP_TRAINER].stream)

    lake = run_with_restarts(lake, "trainer_sessions", inboxes, start_query)
    assert_same_rows(
        lake.read(summaries.TrainerSessions.table), expected("trainer_sessions")
    )


def test_feed_health(spark, lake, tmp_path, expected):
    sources = {
        feed: FileStreamSource(spark, tmp_path / feed.name, ARCHIVE_DDL)
        for feed in LINES
    }

    def start_query(lake):
        return summaries.stream_health(
            lake, {feed: source.stream for feed, source in sources.items()}
        )

    lake = run_with_restarts(lake, "feed_health", sources, start_query, LINES)
    assert_same_rows(lake.read(summaries.FeedHealth.table), expected("feed_health"))


def test_running_stream_merges_late_readings_into_existing_sessions(lake, inboxes):
    source = inboxes[STEP_TRAINER]
    query = summaries.stream_sessions(lake, source.stream, every="100 milliseconds")

    def ingest_and_get_sessions(*seconds):
        source.deliver([(DAY_MS + 1000 * second, "s", 100) for second in seconds])
        query.processAllAvailable()
        sessions = collect_sorted_rows(
            lake.read(summaries.TrainerSessions.table).select(
                "session_start", "session_end", "readings"
            )
        )
        return [
            ((start - DAY_MS) // 1000, (end - DAY_MS) // 1000, num_readings)
            for start, end, num_readings in sessions
        ]

    try:
        assert ingest_and_get_sessions(-130, -70, 70) == [(-130, -70, 2), (70, 70, 1)]
        assert ingest_and_get_sessions(-20) == [(-130, -20, 3), (70, 70, 1)]
        assert ingest_and_get_sessions(20) == [(-130, 70, 5)]
        assert ingest_and_get_sessions(130, 191) == [(-130, 130, 6), (191, 191, 1)]
    finally:
        query.stop()


def test_incremental_refresh_matches_full_rebuild_without_rewriting_files(
    cramped_lake, cramped_inboxes, tmp_path_factory
):
    lake, sources = cramped_lake, cramped_inboxes
    query_names = [
        "trusted_customers",
        "trusted_motion",
        "curated_customers",
        "trusted_steps",
        "paired_readings",
    ]
    delivered_rows = {feed: [] for feed in FEEDS}
    committed_files = {}
    # Cover both arrival orders: readings before their customers, then customers before their readings.
    for run_no, batch_indices in enumerate(
        [(0, 0, 0), (1, None, 1), (2, 1, None), (None, 2, 2)], 1
    ):
        for feed, batch_idx in zip(FEEDS, batch_indices):
            if batch_idx is not None:
                sources[feed].deliver(LANDING_ROWS[feed][batch_idx::NUM_BATCHES])
                delivered_rows[feed] += LANDING_ROWS[feed][batch_idx::NUM_BATCHES]
        refresh_zones(
            lake, {feed: source.stream for feed, source in sources.items()}
        ).awaitTermination()
        conn = connect_duckdb(
            write_data_folder(tmp_path_factory.mktemp("so_far"), delivered_rows, {})
        )
        for table, query_name in zip(tables.ZONE_TABLES, query_names):
            assert_same_rows(
                lake.read(table).drop("run_no"),
                conn.sql(get_definition_sql(query_name)).to_arrow_table(),
            )
            assert (
                committed_files.get(table, {}).items()
                <= data_files(lake, table).items()
            )
        if run_no == 2:
            drop_last_checkpoint_commit(lake, "zone_refresh")
            lake = reopen_lake(lake)
        else:
            committed_files = {
                table: data_files(lake, table) for table in tables.ZONE_TABLES
            }


def test_landing_files_are_filtered_once_against_customers_known_at_run_time(
    spark, lake, tmp_path
):
    def land(feed, name, **values):
        path = tmp_path / feed.name / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(values))
        return path

    def run_update():
        update_trusted_zone(
            lake,
            *(
                stream_feed(spark, feed, [str(tmp_path / feed.name)])
                for feed in FEEDS[:2]
            ),
        )
        return collect_sorted_rows(
            lake.read(tables.ACCELEROMETER_TRUSTED).select(
                "user", "timestamp", "run_no"
            )
        )

    land(CUSTOMER, "east/1.json", email="ann", shareWithResearchAsOfDate=0)
    land(ACCELEROMETER, "east/1.json", user="ann", timestamp=1)
    land(ACCELEROMETER, "west/1.json", user="bob", timestamp=1)
    assert run_update() == [("ann", 1, 1)]

    land(CUSTOMER, "west/2.json", email="bob", shareWithResearchAsOfDate=0)
    os.utime(
        land(ACCELEROMETER, "west/backfilled.json", user="bob", timestamp=2), (1e9, 1e9)
    )
    assert run_update() == [("ann", 1, 1), ("bob", 2, 2)]

    drop_last_checkpoint_commit(lake, "new_customers")
    drop_last_checkpoint_commit(lake, "new_motion")
    assert run_update() == [("ann", 1, 1), ("bob", 2, 2)]

    files_before = [data_files(lake, table) for table in tables.ZONE_TABLES[:2]]
    run_update()
    assert [data_files(lake, table) for table in tables.ZONE_TABLES[:2]] == files_before
    assert collect_sorted_rows(
        lake.read(tables.CUSTOMER_TRUSTED).select("email", "run_no")
    ) == [("ann", 1), ("bob", 2)]

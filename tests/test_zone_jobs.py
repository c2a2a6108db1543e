"""Test the five zone jobs end to end: reruns, failure recovery, quality checks and purges."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.operators.consent import without_withdrawn
from stridelake.operators.withdrawal import reduce_reading_copies
from stridelake.plans import purge, tables
from stridelake.plans.ingest import quarantine_lines, get_quarantine_table
from stridelake.plans.jobs import ZONE_JOBS
from stridelake.plans.purge import purge_withdrawn
from stridelake.plans.repairs import replay_quarantine, apply_repairs
from stridelake.plans.run import RunAttempt, get_last_commit, run_jobs
from stridelake.quality.checks import Check, column_count_above
from stridelake.quality.results import CHECK_RESULTS
from stridelake.sources.archive import ARCHIVE_DDL
from stridelake.sources.parsing import parse_rows
from stridelake.storage.lake import Lake
from tests.awkward import generate_landing_rows
from tests.household import (
    ROW_COUNTS_AFTER_BUILD,
    LANDING_ROWS,
    ROW_COUNTS_AFTER_PURGE,
    count_zone_rows,
)
from tests.support import (
    make_customer,
    data_files,
    make_df,
    local_folder,
    reopen_lake,
    collect_sorted_rows,
)


@pytest.fixture
def landing(spark):
    return {feed: make_df(spark, feed, rows) for feed, rows in LANDING_ROWS.items()}


def read_stored_lines(lake: Lake, table) -> list[bytes]:
    return sorted(
        line
        for path in data_files(lake, table)
        for line in path.read_bytes().splitlines()
    )


def inject_commit_failure(monkeypatch, failing_table) -> None:
    original_commit = RunAttempt.commit

    def commit_or_interrupt(attempt, job, staged):
        if job.output == failing_table:
            raise KeyboardInterrupt
        original_commit(attempt, job, staged)

    monkeypatch.setattr(RunAttempt, "commit", commit_or_interrupt)


def inject_purge_failure(monkeypatch, target, failing_table) -> None:
    original = getattr(*target)

    def call_or_interrupt(lake, table, *args):
        if table == failing_table:
            raise KeyboardInterrupt
        original(lake, table, *args)

    monkeypatch.setattr(*target, call_or_interrupt)


def test_rerun_is_idempotent_and_republishes_check_results(lake, landing):
    for job_name in ("first", "second"):
        run_jobs(lake, landing, job_name)
        assert count_zone_rows(lake) == ROW_COUNTS_AFTER_BUILD
    pair_counts_df = (
        lake.read(tables.MACHINE_LEARNING_CURATED)
        .groupBy("user", "serialnumber")
        .count()
    )
    assert collect_sorted_rows(pair_counts_df) == [
        ("ann", "shared", 4),
        ("bob", "shared", 2),
    ]
    assert collect_sorted_rows(
        lake.read(CHECK_RESULTS).groupBy("job_name", "outcome").count()
    ) == [
        ("first", "Passed", 5),
        ("second", "Passed", 5),
    ]


def test_new_feed_column_propagates_only_to_trusted_customers_and_steps(lake, landing):
    run_jobs(lake, landing, "nightly", ZONE_JOBS[:1])
    run_jobs(
        lake,
        {feed: df.selectExpr("*", "7 AS firmware") for feed, df in landing.items()},
        "nightly",
    )
    evolved_tables = [
        table.name
        for table in tables.ZONE_TABLES
        if "firmware" in lake.read(table).columns
    ]
    assert (evolved_tables, count_zone_rows(lake)) == (
        ["customer_trusted", "step_trainer_trusted"],
        ROW_COUNTS_AFTER_BUILD,
    )
    assert not any(
        lake.spark.catalog.isCached(lake.full_name(table))
        for table in tables.ZONE_TABLES
    )


def test_interrupted_run_hides_uncommitted_output_and_resumes_from_storage(
    lake, landing, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        inject_commit_failure(patched, tables.STEP_TRAINER_TRUSTED)
        run_jobs(lake, landing, "nightly", run_id="monday")
    assert data_files(lake, tables.STEP_TRAINER_TRUSTED) and not lake.has(
        tables.STEP_TRAINER_TRUSTED
    )
    committed_files = [data_files(lake, table) for table in tables.ZONE_TABLES[:3]]

    reopened_lake = reopen_lake(lake)
    run_jobs(
        reopened_lake, {STEP_TRAINER: landing[STEP_TRAINER]}, "nightly", run_id="monday"
    )
    assert count_zone_rows(reopened_lake) == ROW_COUNTS_AFTER_BUILD
    assert [
        get_last_commit(reopened_lake, table).attempt for table in tables.ZONE_TABLES
    ] == [1, 1, 1, 2, 2]
    assert [
        data_files(lake, table) for table in tables.ZONE_TABLES[:3]
    ] == committed_files


def test_checks_that_fail_or_raise_are_recorded_without_blocking_writes(lake, landing):
    checks = [
        column_count_above(10),
        Check("Unmeasurable", lambda df: df.select("missing").count(), bool),
    ]
    run_jobs(lake, landing, "strict", ZONE_JOBS[:1], checks=checks)
    assert lake.read(tables.CUSTOMER_TRUSTED).count() == 5
    assert collect_sorted_rows(
        lake.read(CHECK_RESULTS).select("rule", "actual", "outcome", "row_count")
    ) == [
        ("ColumnCount > 10", 10, "Failed", 5),
        ("Unmeasurable", None, "Failed", 5),
    ]


def test_check_results_are_published_even_if_write_fails(spark, lake):
    duplicate_columns_df = spark.range(1).selectExpr(
        "id AS sharewithresearchasofdate", "id AS twice", "id AS twice"
    )
    with pytest.raises(AnalysisException):
        run_jobs(lake, {CUSTOMER: duplicate_columns_df}, "doomed", ZONE_JOBS[:1])
    published_df = lake.read(CHECK_RESULTS).select("context", "row_count")
    assert collect_sorted_rows(published_df) == [
        ("customer_trusted_quality_check", None)
    ]


def test_publish_failure_is_logged_and_does_not_fail_job(spark, lake, landing, caplog):
    lake.replace(CHECK_RESULTS, make_df(spark, "context int", [(1,)]))
    run_jobs(lake, landing, "unheard", ZONE_JOBS[:1])
    assert lake.read(tables.CUSTOMER_TRUSTED).count() == 5
    assert "could not publish to dq_results" in caplog.text


@pytest.mark.parametrize(
    ("target", "stopped_table"),
    [
        ((purge, "record_commit"), tables.CUSTOMER_CURATED),
        ((Lake, "stage"), tables.STEP_TRAINER_TRUSTED),
    ],
    ids=["before a commit", "before a write"],
)
def test_interrupted_purge_completes_on_retry_and_is_idempotent(
    lake, landing, monkeypatch, target, stopped_table
):
    def build_expected_report(counts_before, counts_after):
        return collect_sorted_rows(
            (table.name, old, new, old - new)
            for table, old, new in zip(tables.ZONE_TABLES, counts_before, counts_after)
        )

    run_jobs(lake, landing, "nightly")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        inject_purge_failure(patched, target, stopped_table)
        purge_withdrawn(lake, landing[CUSTOMER])
    lake = reopen_lake(lake)
    assert collect_sorted_rows(
        purge_withdrawn(lake, landing[CUSTOMER])
    ) == build_expected_report(ROW_COUNTS_AFTER_BUILD, ROW_COUNTS_AFTER_PURGE)
    assert not any(
        "bob" in path.read_text()
        for table in tables.ZONE_TABLES
        for path in data_files(lake, table)
    )
    assert collect_sorted_rows(
        purge_withdrawn(lake, landing[CUSTOMER])
    ) == build_expected_report(ROW_COUNTS_AFTER_PURGE, ROW_COUNTS_AFTER_PURGE)
    root = local_folder(lake, "")
    data_folders = {str(path.parent.relative_to(root)) for path in root.rglob("part-*")}
    non_zone_folders = data_folders - {table.folder for table in tables.ZONE_TABLES}
    assert {
        folder for folder in non_zone_folders if not folder.startswith("quality/")
    } == {purge.PURGED_CUSTOMERS.folder}


def test_purged_tables_match_rebuild_without_withdrawn_customers(spark, lake):
    landing = {
        feed: make_df(spark, feed, rows)
        for feed, rows in generate_landing_rows(seed=1).items()
    }
    run_jobs(lake, landing, "nightly")
    assert (
        purge_withdrawn(lake, landing[CUSTOMER])
        .filter("rows_removed > 0 AND rows_after > 0")
        .count()
        == 5
    )
    rebuilt_lake = Lake.fresh(spark)
    run_jobs(
        rebuilt_lake,
        {**landing, CUSTOMER: without_withdrawn(landing[CUSTOMER])},
        "nightly",
    )
    for table in tables.ZONE_TABLES:
        assert read_stored_lines(lake, table) == read_stored_lines(rebuilt_lake, table)


def test_interrupted_purge_does_not_restore_stale_data_after_rebuild(
    lake, landing, monkeypatch
):
    run_jobs(
        lake,
        {**landing, STEP_TRAINER: landing[STEP_TRAINER].filter("false")},
        "nightly",
        run_id="monday",
    )
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        inject_purge_failure(patched, (purge, "record_commit"), tables.CUSTOMER_TRUSTED)
        purge_withdrawn(lake, landing[CUSTOMER])
    run_jobs(lake, landing, "nightly", run_id="monday")
    purge_withdrawn(lake, landing[CUSTOMER])
    assert count_zone_rows(lake) == ROW_COUNTS_AFTER_PURGE


def test_purge_rejects_incomplete_build(lake, landing):
    run_jobs(lake, landing, "nightly", ZONE_JOBS[:1])
    with pytest.raises(ValueError, match="no commit: accelerometer_trusted"):
        purge_withdrawn(lake, landing[CUSTOMER])


def test_purge_rejects_stale_tables_after_partial_rebuild(spark, lake, landing):
    run_jobs(lake, landing, "nightly")
    customers_df = landing[CUSTOMER].union(
        make_df(spark, CUSTOMER, [make_customer("ann", "shared", updated=7)])
    )
    run_jobs(lake, {**landing, CUSTOMER: customers_df}, "nightly", ZONE_JOBS[:3])
    with pytest.raises(
        ValueError,
        match="older than their inputs.*step_trainer_trusted, machine_learning_curated",
    ):
        purge_withdrawn(lake, customers_df)
    assert count_zone_rows(lake)[3:] == ROW_COUNTS_AFTER_BUILD[3:]
    owner_counts_df = make_df(
        spark,
        "serialnumber string, owners_before bigint, owners_after bigint",
        [("shared", 3, 2)],
    )
    with pytest.raises(Exception, match="do not fit"):
        reduce_reading_copies(
            lake.read(tables.STEP_TRAINER_TRUSTED), owner_counts_df
        ).collect()


def test_quarantine_replay_repairs_quoted_numbers_exactly_once_despite_interruption(
    spark, lake, monkeypatch
):
    # Synthetic JSON lines, some of them deliberately malformed.
    raw_lines = {
        CUSTOMER: [
            '{"email": "ann", "serialNumber": "s", "shareWithResearchAsOfDate": "\\u0031"} '
        ],
        ACCELEROMETER: [
            '{"user": "ann", "timestamp": 5, "x": "1e0", "y": " 1", "z": "01"}',
            '{"user": "cut',
        ],
        STEP_TRAINER: [
            '{"serialNumber": "s", "sensorReadingTime": "5", "distanceFromObject": 9}',
            '{"serialNumber": "s", "sensorReadingTime": 5, "distanceFromObject": 9}',
            '{"serialNumber": "s", "sensorReadingTime": "5.0", "distanceFromObject": "3000000000"}',
        ],
    }
    archive_rows = {
        feed: [("f", index, None, line) for index, line in enumerate(raw_lines[feed])]
        for feed in raw_lines
    }
    archive_dfs = {
        feed: make_df(spark, ARCHIVE_DDL, archive_rows[feed]) for feed in raw_lines
    }

    def read_repaired_feed(feed):
        return parse_rows(apply_repairs(lake, feed, archive_dfs[feed]), feed)

    run_jobs(lake, {feed: read_repaired_feed(feed) for feed in raw_lines}, "nightly")
    for feed in raw_lines:
        quarantine_lines(lake, feed, archive_dfs[feed])
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        inject_commit_failure(patched, tables.ACCELEROMETER_TRUSTED)
        replay_quarantine(lake, read_repaired_feed)
    lake = reopen_lake(lake)
    replay_quarantine(lake, read_repaired_feed)
    files_after_replay = [data_files(lake, table) for table in tables.ZONE_TABLES]
    replay_quarantine(lake, read_repaired_feed)
    assert [
        data_files(lake, table) for table in tables.ZONE_TABLES
    ] == files_after_replay
    assert (
        collect_sorted_rows(lake.read(tables.MACHINE_LEARNING_CURATED))
        == [(5, "s", 9, "ann", 1.0, None, None)] * 2
    )
    assert [
        collect_sorted_rows(
            lake.read(get_quarantine_table(feed)).select("json_line", "misfit_columns")
        )
        for feed in raw_lines
    ] == [
        [],
        [(raw_lines[ACCELEROMETER][0], "y,z"), (raw_lines[ACCELEROMETER][1], None)],
        [(raw_lines[STEP_TRAINER][2], "sensorreadingtime,distancefromobject")],
    ]

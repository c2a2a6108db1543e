"""End-to-end CLI tests starting from landing files. Each command gets an empty catalog to simulate a new process."""

from __future__ import annotations

import json
from uuid import uuid4

import pytest

from stridelake.cli import STREAMED_TABLES, main
from stridelake.feeds import ACCELEROMETER, STEP_TRAINER
from stridelake.plans import tables
from stridelake.storage.lake import Lake
from tests.household import (
    ROW_COUNTS_AFTER_BUILD,
    LANDING_ROWS,
    ROW_COUNTS_AFTER_PURGE,
    count_zone_rows,
)
from tests.support import collect_sorted_rows


def write_landing_file(landing_dir, feed, rows) -> None:
    (landing_dir / feed.name).mkdir(exist_ok=True)
    lines = [json.dumps(dict(zip(feed.columns, row, strict=True))) for row in rows]
    (landing_dir / feed.name / f"{uuid4().hex}.json").write_text("\n".join(lines))


@pytest.fixture
def feeds(tmp_path) -> list[str]:
    """Populate the three landing directories and return the CLI options that point to them."""
    for feed, rows in LANDING_ROWS.items():
        write_landing_file(tmp_path, feed, rows)
    return [
        f"--{feed.name.replace('_', '-')}={tmp_path / feed.name}"
        for feed in LANDING_ROWS
    ]


@pytest.fixture
def on_lake(spark, tmp_path):
    """Provide a function that runs a CLI command against a shared lake root and returns the Lake it used."""

    def run_command(*args: str) -> Lake:
        root = str(tmp_path / "lake")
        database = f"cli_{uuid4().hex}"
        main([*args, "--root", root, "--database", database])
        return Lake(spark, root, database)

    return run_command


def test_each_build_job_runs_individually(on_lake, feeds, capsys):
    with pytest.raises(SystemExit, match="--customer"):
        on_lake("build", "--only", "customer_trusted")
    for table in tables.ZONE_TABLES[:-1]:
        on_lake("build", *feeds, "--only", table.name)
    assert (
        count_zone_rows(
            on_lake("build", "--only", "machine_learning_curated", "--report")
        )
        == ROW_COUNTS_AFTER_BUILD
    )
    assert "machine_learning_curated" in capsys.readouterr().out


def test_purge_is_noop_after_build_without_withdrawn_customers(on_lake, feeds):
    assert (
        count_zone_rows(on_lake("build", *feeds, "--without-withdrawn"))
        == ROW_COUNTS_AFTER_PURGE
    )
    lake = on_lake("purge", feeds[0])
    assert count_zone_rows(lake) == ROW_COUNTS_AFTER_PURGE and not lake.folder(
        "purges"
    ).count("*")


def test_sql_can_query_built_tables_and_landing_feeds(spark, on_lake, feeds, tmp_path):
    on_lake("build", *feeds, "--only", "customer_trusted")
    query = "SELECT DISTINCT a.user FROM accelerometer_landing a ANTI JOIN customer_trusted c ON a.user = c.email"
    on_lake("sql", query, *feeds, "--output", str(tmp_path / "result"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("dee",),
        (None,),
    ]


def test_load_ingests_only_specified_feeds(spark, on_lake, feeds):
    lake = on_lake("load", feeds[2])
    loaded_tables = {
        table.name
        for table in spark.catalog.listTables(lake.database)
        if not table.isTemporary
    }
    assert loaded_tables == {
        "step_trainer_loaded",
        "step_trainer_rejected",
        "dq_load_results",
    }


def test_refresh_matches_build_and_exposes_tables_to_later_commands(
    spark, on_lake, feeds, tmp_path
):
    assert (
        count_zone_rows(on_lake("refresh", *feeds, "--new-keys"))
        == count_zone_rows(on_lake("compact"))
        == ROW_COUNTS_AFTER_BUILD
    )
    on_lake(
        "sql",
        "SELECT count(*) AS pairs FROM machine_learning_curated",
        "--output",
        str(tmp_path / "result"),
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (ROW_COUNTS_AFTER_BUILD[-1],)
    ]


def test_replayed_records_persist_after_rebuild(on_lake, feeds, tmp_path):
    write_landing_file(tmp_path, STEP_TRAINER, [("2", "shared", 100)])
    assert count_zone_rows(on_lake("build", *feeds))[-1] == ROW_COUNTS_AFTER_BUILD[-1]
    on_lake("quarantine", *feeds)
    assert (
        count_zone_rows(on_lake("replay", *feeds))[-1]
        == count_zone_rows(on_lake("build", *feeds))[-1]
        == ROW_COUNTS_AFTER_BUILD[-1] + 2
    )


def test_appends_backlog_in_batches(on_lake, feeds, tmp_path):
    write_landing_file(tmp_path, ACCELEROMETER, LANDING_ROWS[ACCELEROMETER])
    appended_df = on_lake("append", *feeds, "--batch-bytes", "1").read(
        tables.ACCELEROMETER_TRUSTED
    )
    assert collect_sorted_rows(appended_df.groupBy("run_no").count()) == [
        (1, 4),
        (2, 4),
    ]


@pytest.mark.parametrize(
    ("table", "rows"), list(zip(STREAMED_TABLES, [4, 2, 6, 4, 4, 3, 2], strict=True))
)
def test_stream_populates_each_streaming_table(spark, on_lake, feeds, table, rows):
    lake = on_lake("stream", table, *feeds)
    assert spark.table(f"{lake.database}.{table}").count() == rows


@pytest.mark.parametrize("kept_by", ["build", "refresh"])
def test_saved_models_score_trusted_readings(spark, on_lake, feeds, tmp_path, kept_by):
    write_landing_file(
        tmp_path,
        ACCELEROMETER,
        [("cem", time, 0.0, 0.0, 1.0 + time % 2) for time in range(10, 30)],
    )
    write_landing_file(
        tmp_path,
        STEP_TRAINER,
        [(time, "idle", 275 - 200 * (time % 2)) for time in range(10, 30)],
    )
    with pytest.raises(SystemExit, match="build first"):
        on_lake("train", "--held-out-from", "20")
    on_lake(kept_by, *feeds)
    on_lake("train", "--held-out-from", "20")
    on_lake("score", "--output", str(tmp_path / "scores"))
    scores_df = spark.read.parquet(str(tmp_path / "scores")).filter("user = 'cem'")
    actual_df = scores_df.selectExpr(
        "z", "predicted_distance < 150", "round(step_probability, 3)"
    ).distinct()
    assert collect_sorted_rows(actual_df) == [(1.0, False, 0.0), (2.0, True, 1.0)]


def test_builtin_queries_run_on_landing_snapshot(spark, feeds, tmp_path):
    main(["snapshot", str(tmp_path / "data"), *feeds])
    main(
        [
            "query",
            "shared_serial_audit",
            str(tmp_path / "data"),
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "audit"))) == [
        ("shared", 2, 2, 2, 2, False)
    ]
    main(
        [
            "query",
            "stream_step_trainer_dedup",
            str(tmp_path / "data"),
            "--output",
            str(tmp_path / "steps"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "steps"))
    ) == collect_sorted_rows(LANDING_ROWS[STEP_TRAINER])

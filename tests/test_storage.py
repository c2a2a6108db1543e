"""Test lake table storage: overwrites, appends, partitioning and merges."""

from __future__ import annotations

import json
from dataclasses import replace
from types import SimpleNamespace

import pytest

from stridelake.feeds import ACCELEROMETER, CUSTOMER
from stridelake.functions.clock import DAY_MS, LATEST_MS
from stridelake.plans import daily
from stridelake.session import run_concurrently
from stridelake.storage import merged
from stridelake.storage.files import Folder
from stridelake.storage.lake import Lake, SchemaConflict, Table
from stridelake.storage.merged import MergedTable
from stridelake.storage.workspace import (
    materialize,
    materialize_result,
    new_scratch_path,
    scratch,
)
from tests.support import (
    make_customer,
    data_files,
    make_df,
    reopen_lake,
    collect_sorted_rows,
)

NOTES_TABLE = Table("notes", "some/notes")
PARTITIONED_TABLE = replace(NOTES_TABLE, partition_keys=("day",))


class Totals(MergedTable):
    table = Table("totals", "totals")
    shown = ("key", "total")
    combined = "SELECT key, sum(total) AS total FROM {rows} GROUP BY key HAVING sum(total) != 0"


def make_totals_df(spark, *rows):
    return make_df(spark, "key bigint, total bigint", rows)


def test_replace_updates_rows_and_schema_and_writes_explicit_nulls(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/it's a lake 100%", "oddly_placed")
    lake.replace(NOTES_TABLE, make_df(spark, "a int", [(1,), (2,)]))
    lake.replace(NOTES_TABLE, make_df(spark, "b string, c bigint", [("", None)]))
    assert (
        lake.read(NOTES_TABLE).dtypes,
        collect_sorted_rows(lake.read(NOTES_TABLE)),
    ) == ([("b", "string"), ("c", "bigint")], [("", None)])
    lines = [
        line
        for path in data_files(lake, NOTES_TABLE)
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line) for line in lines] == [{"b": "", "c": None}]


def test_replace_preserves_existing_rows_until_write_succeeds(spark, lake):
    lake.replace(NOTES_TABLE, spark.range(3))
    original_files = data_files(lake, NOTES_TABLE)
    with pytest.raises(Exception, match="stopped"):
        lake.replace(
            NOTES_TABLE,
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('stopped')) AS other"
            ),
        )
    assert (
        collect_sorted_rows(lake.read(NOTES_TABLE)) == [(0,), (1,), (2,)]
        and data_files(lake, NOTES_TABLE) == original_files
    )
    assert collect_sorted_rows(
        lake.replace(NOTES_TABLE, lake.read(NOTES_TABLE).filter("id > 0"))
    ) == [(1,), (2,)]
    assert (
        collect_sorted_rows(
            lake.replace(NOTES_TABLE, lake.read(NOTES_TABLE).filter("id > 9"))
        )
        == []
    )
    assert (
        not lake.may_be_torn(NOTES_TABLE)
        and lake.spark.sql(f"SHOW TABLES IN {lake.database} LIKE 'staging*'").isEmpty()
    )


def test_partitioned_replace_preserves_existing_rows_until_write_succeeds(spark, lake):
    table = replace(NOTES_TABLE, partition_keys=("topic",))
    original_rows = [(1, "kept"), (2, "a/b = 100%"), (3, None)]
    lake.replace(table, make_df(spark, "id bigint, topic string", original_rows))
    with pytest.raises(Exception, match="stopped"):
        lake.replace(
            table,
            spark.range(9).selectExpr(
                "id", "IF(id < 8, 'kept', raise_error('stopped')) AS topic"
            ),
        )
    assert collect_sorted_rows(lake.read(table)) == original_rows
    assert collect_sorted_rows(
        lake.replace(table, lake.read(table).filter("id = 1"))
    ) == [(1, "kept")]
    assert (
        collect_sorted_rows(lake.replace(table, lake.read(table).filter("id > 9")))
        == []
    )
    assert collect_sorted_rows(
        lake.replace(
            PARTITIONED_TABLE, make_df(spark, "note string, day bigint", [("a", 1)])
        )
    ) == [("a", 1)]


def test_replace_parts_preserves_data_on_failure_and_truncates_tables_without_new_rows(
    spark, lake
):
    def write_parts(part_expr):
        df = spark.range(3).selectExpr("id", f"{part_expr} AS part")
        return lake.replace_parts(
            "sorted", df, {name: (name, "id bigint") for name in ("good", "bad")}
        )

    tables = write_parts("IF(id > 0, 'good', 'bad')")
    with pytest.raises(Exception, match="stopped"):
        write_parts("IF(id < 2, 'bad', raise_error('stopped'))")
    assert [collect_sorted_rows(lake.read(table)) for table in tables] == [
        [(1,), (2,)],
        [(0,)],
    ]
    assert [
        collect_sorted_rows(lake.read(table)) for table in write_parts("'good'")
    ] == [[(0,), (1,), (2,)], []]


def test_append_evolves_schema_and_preserves_existing_files(spark, lake):
    lake.append(NOTES_TABLE, make_df(spark, "a int, b string", [(1, "x")]))
    original_files = data_files(lake, NOTES_TABLE)
    lake.append(NOTES_TABLE, make_df(spark, "c float, A int", [(0.5, 2)]))
    assert lake.read(NOTES_TABLE).columns == ["a", "b", "c"]
    assert collect_sorted_rows(lake.read(NOTES_TABLE)) == [
        (1, "x", None),
        (2, None, 0.5),
    ]
    assert original_files.items() <= data_files(lake, NOTES_TABLE).items()
    with pytest.raises(SchemaConflict, match="other types in a"):
        lake.append(NOTES_TABLE, make_df(spark, "a string", [("1",)]))


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, lake):
    lake.replace(
        PARTITIONED_TABLE,
        make_df(spark, "note string, day bigint", [("a", 1), ("b", 2), ("c", None)]),
    )
    other_files = {
        path: mtime
        for path, mtime in data_files(lake, PARTITIONED_TABLE).items()
        if path.parent.name != "day=2"
    }
    lake.replace_partitions(
        PARTITIONED_TABLE,
        make_df(spark, "note string, day bigint", [("new", 2), ("d", -3)]),
    )
    assert collect_sorted_rows(lake.read(PARTITIONED_TABLE)) == [
        ("a", 1),
        ("c", None),
        ("d", -3),
        ("new", 2),
    ]
    assert other_files.items() <= data_files(lake, PARTITIONED_TABLE).items()
    assert (
        spark.sql(f"SHOW PARTITIONS {lake.full_name(PARTITIONED_TABLE)}").count() == 4
    )
    assert lake.partitions(PARTITIONED_TABLE) == [
        {"day": "-3"},
        {"day": "1"},
        {"day": "2"},
        {"day": None},
    ]


def test_put_partition_overwrites_partition_and_its_subpartitions(spark, lake):
    table = replace(NOTES_TABLE, partition_keys=("day", "topic"))
    lake.declare(table, "note int, day int, topic string")
    lake.put_partition(
        table, make_df(spark, "note int, topic string", [(1, "old")]), day=1
    )
    lake.put_partition(table, make_df(spark, "note int", [(2,)]), day=2, topic="other")
    lake.put_partition(
        table,
        make_df(spark, "note int, topic string", [(3, "a/b='c'"), (4, None)]),
        day=1,
    )
    assert collect_sorted_rows(lake.read(table)) == [
        (2, 2, "other"),
        (3, 1, "a/b='c'"),
        (4, 1, None),
    ]
    with pytest.raises(ValueError, match="leading partition keys"):
        lake.put_partition(
            table, make_df(spark, "note int, day int", []), topic="other"
        )


def test_day_partition_can_be_overwritten_or_truncated_independently(spark, lake):
    def make_readings_df(x, *timestamps):
        return make_df(
            spark, ACCELEROMETER, [("ann", ts, x, 0.0, 0.0) for ts in timestamps]
        )

    trusted_df = make_df(spark, CUSTOMER, [make_customer("ann")])
    last_day = LATEST_MS // DAY_MS
    daily.write_daily_partitions(
        lake,
        make_readings_df(1.0, -1, 0, DAY_MS - 1, DAY_MS, LATEST_MS, None),
        trusted_df,
    )
    assert daily.list_day_partitions(lake) == [-1, 0, 1, last_day]
    lake = reopen_lake(lake)
    for day in (0, 1, last_day):
        daily.overwrite_day_partition(
            lake,
            make_readings_df(2.0, -1, 0, DAY_MS - 1, LATEST_MS, None),
            trusted_df,
            day,
        )
    stored_rows = collect_sorted_rows(lake.read(daily.MOTION_BY_DAY).select("day", "x"))
    assert stored_rows == [(-1, 1.0), (0, 2.0), (0, 2.0), (last_day, 2.0), (None, 1.0)]


def test_partition_overwrite_rejects_mismatched_partitioning(spark, lake):
    df = make_df(spark, "note string, day bigint", [("a", 1)])
    lake.replace(NOTES_TABLE, df)
    with pytest.raises(ValueError, match="no partition keys"):
        lake.replace_partitions(NOTES_TABLE, df)
    for lake_instance in (lake, reopen_lake(lake)):
        with pytest.raises(SchemaConflict):
            lake_instance.replace_partitions(PARTITIONED_TABLE, df)
    assert collect_sorted_rows(lake.read(NOTES_TABLE)) == [("a", 1)]


def test_merge_writes_only_incoming_rows_and_is_idempotent(spark, lake):
    Totals(lake).merge(
        make_totals_df(spark, *((key, 5) for key in range(1000))), run_no=1
    )
    original_files = data_files(lake, Totals.table)
    Totals(lake).merge(make_totals_df(spark, (0, 1), (1, -5)), run_no=3)
    Totals(lake).merge(make_totals_df(spark, (0, 1)), run_no=2)
    committed_files = data_files(lake, Totals.table)
    reopened_lake = reopen_lake(lake)
    for run_no in (2, 3):
        Totals(reopened_lake).merge(make_totals_df(spark, (0, 1), (1, -5)), run_no)
    for lake_instance in (lake, reopened_lake):
        assert collect_sorted_rows(
            lake_instance.read(Totals.table).filter("key < 3")
        ) == [(0, 7), (2, 5)]
    assert (
        original_files.items() <= committed_files.items()
        and data_files(lake, Totals.table) == committed_files
    )
    assert (
        spark.read.parquet(
            *map(str, committed_files.keys() - original_files.keys())
        ).count()
        == 3
    )


def test_compacting_full_levels_preserves_results_and_bounds_part_count(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(merged, "PARTS_PER_LEVEL", 3)
    for run_no in range(1, 12):
        Totals(lake).merge(make_totals_df(spark, (0, 1), (run_no, 2)), run_no)
        assert collect_sorted_rows(lake.read(Totals.table)) == [
            (0, run_no),
            *((key, 2) for key in range(1, run_no + 1)),
        ]
    assert len({path.parent for path in data_files(lake, Totals.table)}) == 5


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, lake, monkeypatch
):
    original_add_record = Folder.add_record

    def interrupt_merge_commit(folder, name, record):
        if name.startswith("merge"):
            raise KeyboardInterrupt
        original_add_record(folder, name, record)

    Totals(lake).merge(make_totals_df(spark, (1, 5)), run_no=1)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "add_record", interrupt_merge_commit)
        Totals(lake).merge(make_totals_df(spark, (1, 1), (11, 1)), run_no=2)
    assert collect_sorted_rows(lake.read(Totals.table)) == [(1, 5)]
    Totals(lake).merge(make_totals_df(spark, (1, 1), (11, 1)), run_no=2)
    assert collect_sorted_rows(lake.read(Totals.table)) == [(1, 6), (11, 1)]


def test_add_record_does_not_overwrite_existing_record(lake):
    folder = lake.folder("records")
    assert folder.read_record("first") is None
    folder.add_record("first", {"é": 1})
    with pytest.raises(FileExistsError):
        folder.add_record("first", {"é": 2})
    assert folder.read_record("first") == {"é": 1}


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_intermediate_tables_are_deleted_when_their_scope_exits(spark):
    def is_stored(df) -> bool:
        return Folder(spark, df.inputFiles()[0]).exists()

    def double_ids():
        intermediate_dfs.extend(run_concurrently(spark, lambda: materialize(outer_df)))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    outer_df = materialize(spark.range(2))
    intermediate_dfs = []
    with scratch():
        result_df = materialize_result(spark, double_ids)
        assert collect_sorted_rows(result_df) == [(0,), (2,)] and not is_stored(
            intermediate_dfs[0]
        )
    assert is_stored(outer_df) and not is_stored(result_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")

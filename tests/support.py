"""Test helpers for building small tables and comparing results as multisets."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stridelake.feeds import CUSTOMER, FEEDS, Feed
from stridelake.storage.lake import Lake, Table

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field_ddl.split() for field_ddl in ddl.replace("`", "").split(",")]
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, schema: Feed | str, rows: Iterable[Sequence]
) -> DataFrame:
    ddl = schema.ddl if isinstance(schema, Feed) else schema
    return spark.createDataFrame(arrow_table(ddl, rows), ddl)


def make_customer(
    email: str | None,
    serial: str | None = None,
    consent: int | None = 1,
    updated: int | None = 1,
) -> tuple:
    values = {
        "email": email,
        "serialnumber": serial,
        "sharewithresearchasofdate": consent,
        "lastupdatedate": updated,
    }
    return tuple(values.get(name) for name in CUSTOMER.columns)


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Return rows in a deterministic order, replacing NaN with the string "NaN" so it compares equal."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    normalized_rows = [
        tuple("NaN" if value != value else value for value in row) for row in result
    ]
    return sorted(
        normalized_rows,
        key=lambda row: [
            (value is None, isinstance(value, str), value) for value in row
        ],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding in sums."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_node_output_rows(df: DataFrame, node_name: str) -> int:
    """Execute the DataFrame and sum the output row counts of plan nodes whose name contains `node_name`."""

    def sum_output_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_output_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_output_rows(node.plan())
        row_count = (
            node.metrics().apply("numOutputRows").value()
            if node_name in node.nodeName()
            else 0
        )
        return row_count + sum(
            sum_output_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_output_rows(df._jdf.queryExecution().executedPlan())


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the feed tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in (
        f"{feed.name}_{suffix}" for feed in FEEDS for suffix in ("landing", "json")
    ):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def local_folder(lake: Lake, folder: str) -> Path:
    return Path(urlparse(lake.path(folder)).path)


def data_files(lake: Lake, table: Table) -> dict[Path, int]:
    """Map each of the table's data files to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in local_folder(lake, table.folder).rglob("part-*")
    }


def reopen_lake(lake: Lake) -> Lake:
    """Reopen the lake with its existing files and an empty catalog to simulate a new process."""
    return Lake(lake.spark, lake.root, f"reopened_{uuid4().hex}")


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark: SparkSession, source_dir: Path, schema: Feed | str):
        self._folder = source_dir
        self._ddl = schema.ddl if isinstance(schema, Feed) else schema
        source_dir.mkdir(parents=True)
        self.stream = spark.readStream.schema(self._ddl).parquet(str(source_dir))

    def deliver(self, rows: Iterable[Sequence]) -> None:
        pq.write_table(
            arrow_table(self._ddl, rows), self._folder / f"{uuid4().hex}.parquet"
        )


def drop_last_checkpoint_commit(lake: Lake, stream_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = local_folder(lake, f"checkpoints/{stream_name}/commits")
    max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    ).unlink()

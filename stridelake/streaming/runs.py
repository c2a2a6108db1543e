"""Exactly-once appends to multiple tables from streaming micro-batches (runs).

A run stages all its output, publishes the data quality results for its zone tables, and commits. Only then
are the staged files moved into the tables. A run interrupted before its commit is reprocessed from the
start; one interrupted after its commit only completes the remaining file moves.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stridelake.operators.frames import create_empty_df, union_all
from stridelake.plans.jobs import JOBS
from stridelake.quality.written import Inspection, publish_inspections
from stridelake.session import run_concurrently
from stridelake.storage.kept import IncrementalTable
from stridelake.storage.lake import Lake, Table
from stridelake.streaming.sinks import start_batch_stream


@dataclass(frozen=True)
class MultiplexedStream:
    """Streams for several sorted Parquet tables, unioned so that they share one checkpoint."""

    streams: Mapping[Table, DataFrame]

    def stream(self) -> DataFrame:
        return union_all(
            df.withColumn("table", F.lit(table.name))
            for table, df in self.streams.items()
        )


class Run:
    """A numbered micro-batch of a stream, with its staged output and commit state."""

    def __init__(self, lake: Lake, stream_name: str, run_no: int):
        self.lake = lake
        self.number = run_no
        self._stream_name = stream_name
        self._records = lake.folder(f"checkpoints/{stream_name}/runs")
        commit_record = self._records.read_record(f"{run_no}.json")
        self.is_committed = commit_record is not None
        self._schemas = {
            name: StructType.fromJson(schema)
            for name, schema in (commit_record or {}).items()
        }
        self._inspections: list[Inspection] = []

    def earlier(self, table: Table) -> DataFrame:
        """Return the table's rows from before this run. In the first run, ``limit(0)`` lets the optimizer prune the scan."""
        df = self.lake.read(table)
        return df if self.number > 1 else df.limit(0)

    def add(self, table: Table, rows: DataFrame, numbered: bool = False) -> DataFrame:
        """Stage rows to append to the table and read them back. If ``numbered``, add a ``run_no`` column."""
        if table.sorted_by:
            rows = rows.sortWithinPartitions(table.sorted_by)
        if table in JOBS:
            inspection = Inspection(table, JOBS[table].quality_context, rows)
            self._inspections.append(inspection)
            rows = inspection.rows
        if numbered:
            rows = rows.withColumn("run_no", F.lit(self.number))
        self._schemas[table.name] = rows.schema
        options = table.write_options(self.lake.compressed)
        rows.write.save(
            self.lake.path(self._staging(table)), table.format, "overwrite", **options
        )
        return self.added(table)

    def add_bundle(self, multiplexed: MultiplexedStream, rows: DataFrame) -> None:
        """Stage a multiplexed batch for all its tables in one pass. This must be the run's first write."""
        self._schemas |= {
            table.name: stream.schema for table, stream in multiplexed.streams.items()
        }
        sort_key = F.coalesce(
            *dict.fromkeys(table.sorted_by for table in multiplexed.streams)
        )
        options = {
            "partitionOverwriteMode": "static",
            **next(iter(multiplexed.streams)).write_options(self.lake.compressed),
        }
        writer = rows.sortWithinPartitions("table", sort_key).write.options(**options)
        writer.parquet(
            self.lake.path(f"staging/{self._stream_name}"), "overwrite", "table"
        )

    def added(self, table: Table) -> DataFrame:
        """Return the staged rows that have not yet been moved into the table."""
        staging_folder = self.lake.folder(self._staging(table))
        schema = self._schemas[table.name]
        if not staging_folder.exists():
            return create_empty_df(self.lake.spark, schema)
        return self.lake.spark.read.load(
            staging_folder.qualified(), table.format, schema
        )

    def has_added(self, table: Table) -> bool:
        return table.name in self._schemas

    def commit(self) -> None:
        publish_inspections(
            self.lake, self._inspections, self._stream_name, self.number
        )
        schemas = {name: schema.jsonValue() for name, schema in self._schemas.items()}
        self._records.add_record(f"{self.number}.json", schemas)

    def deliver(self, table: Table) -> None:
        if self.has_added(table):
            staging_folder = self.lake.folder(self._staging(table))
            IncrementalTable(self.lake, table).take(
                staging_folder, self._schemas[table.name], self.number
            )

    def _staging(self, table: Table) -> str:
        return f"staging/{self._stream_name}/table={table.name}"


def maintain_tables(
    lake: Lake,
    name: str,
    stream: DataFrame,
    table_schemas: Mapping[Table, StructType | str],
    stage_batch: Callable[[Run, DataFrame], object],
    every: str | None,
    after_commit: Callable[[Run], None] | None = None,
) -> StreamingQuery:
    """Declare the tables and start a query that appends the rows staged by ``stage_batch`` for each micro-batch.

    ``after_commit`` is called before the staged files are moved into the tables, and again if the run is resumed.
    """

    def declare_table(table: Table, schema: StructType | str) -> None:
        IncrementalTable(lake, table).declare(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

    def process_batch(rows: DataFrame, run_no: int) -> None:
        run = Run(lake, name, run_no)
        if run.is_committed:
            # Force evaluation: a stateful stream persists its state only if the batch is computed.
            rows.write.save(format="noop", mode="overwrite")
        else:
            stage_batch(run, rows)
            run.commit()
        if after_commit:
            after_commit(run)
        run_concurrently(
            lake.spark, *(partial(run.deliver, table) for table in table_schemas)
        )

    run_concurrently(
        lake.spark,
        *(
            partial(declare_table, table, schema)
            for table, schema in table_schemas.items()
        ),
    )
    return start_batch_stream(
        lake, name, stream, process_batch, list(table_schemas), every
    )

"""Incrementally maintained tables.

Each run writes to a staging folder, which is moved into the table once the run commits. Run folders
are grouped into partitions called segments. Compaction and purges replace whole segments using Spark's
dynamic partition overwrite, which leaves the old files in place until the new ones are complete.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridelake.operators.frames import get_advisory_partition_bytes, create_empty_df
from stridelake.storage.files import Folder
from stridelake.storage.lake import ALL_SUBFOLDERS, Lake, SchemaConflict, Table

_SEGMENT = "file_segment"

# Prefix of the schema sidecar files, which Spark readers skip. There is one for each run that added columns.
_COLUMNS = "_COLUMNS-"

# Compaction shuffles adjacent rows in blocks. Rows per block scale with the target file size, up to a limit.
_TARGET_BYTES_PER_BLOCK_ROW = 1024
_MAX_BLOCK_ROWS = 1024

# During a sort, rows take about sixteen times as much space as they do in a Parquet file.
_SORTED_FILES_PER_PARTITION = 4


@dataclass(frozen=True)
class CompactionResult:
    files_before: int
    files_after: int
    bytes_after: int


class IncrementalTable:
    """A table maintained by incremental runs. Like other tables, it does not support concurrent writers."""

    def __init__(self, lake: Lake, table: Table):
        self._lake = lake
        self._table = table
        self._folder = lake.folder(table.folder)

    def declare(self, schema: StructType) -> None:
        """Create the table if needed and check that it contains every column in ``schema``."""
        if not self._folder.count(f"{_COLUMNS}*"):
            if self._folder.count("[^_.]*"):
                raise SchemaConflict(
                    f"the folder of {self._table.name} holds a table that a batch job wrote"
                )
            self._folder.add_record(
                f"{_COLUMNS}{0:010}", schema.toNullable().jsonValue()
            )
        self._finish_switch()
        table_schema = self.schema()
        if not _get_column_types(schema) <= _get_column_types(table_schema):
            raise SchemaConflict(
                f"{self._table.name} exists with other columns than {schema.simpleString()}"
            )
        self._show(table_schema)

    def attach(self) -> bool:
        """Sync the table's catalog entry. Return False if it does not exist as an incremental table."""
        if self._folder.count(f"{_COLUMNS}*"):
            self._show(self.schema())
            return True
        return False

    def schema(self) -> StructType:
        return StructType.fromJson(
            self._folder.read_record(self._folder.names(f"{_COLUMNS}*")[-1])
        )

    def first_runs(self) -> dict[str, int]:
        """Map each column to the number of the run that added it, or 0 for declared columns."""
        schema_files_desc = reversed(self._folder.names(f"{_COLUMNS}*"))
        return {
            field["name"]: int(schema_file.removeprefix(_COLUMNS))
            for schema_file in schema_files_desc
            for field in self._folder.read_record(schema_file)["fields"]
        }

    def take(self, staging_folder: Folder, schema: StructType, run_no: int) -> None:
        """Idempotently move a run's staged files into the table. New columns read as null in older files."""
        table_schema = self.schema()
        if new_fields := [
            field
            for field in schema.toNullable()
            if field.name not in table_schema.names
        ]:
            table_schema = StructType([*table_schema, *new_fields])
            self._folder.add_record(f"{_COLUMNS}{run_no:010}", table_schema.jsonValue())
            self._lake.add_columns(self._table, table_schema)
        if any(staging_folder.data_sizes()):
            staging_folder.move_to(
                self._segment(self._open_segment()), f"run-{run_no:010}"
            )
            self._lake.refresh(self._table)

    def remove(self, flag_deletes: Callable[[DataFrame], DataFrame]) -> None:
        """Delete rows, rewriting only the affected segments.

        ``flag_deletes`` receives the rows in the struct ``row`` and adds the column ``goes``, true for rows to delete.
        """
        flagged_df = flag_deletes(self._by_segment())
        segment_flags_df = flagged_df.groupBy(_SEGMENT).agg(
            F.bool_or("goes").alias("some"), F.bool_and("goes").alias("all")
        )
        all_deleted_by_segment = {
            row[_SEGMENT]: row["all"]
            for row in segment_flags_df.filter("some").collect()
        }
        if not all(all_deleted_by_segment.values()):
            retained_df = flagged_df.filter(
                F.col(_SEGMENT).isin(*all_deleted_by_segment) & ~F.col("goes")
            )
            self._replace_segments(
                retained_df.select("row.*", _SEGMENT),
                self._table.format,
                self._lake.compressed,
            )
        for segment_no in filter(all_deleted_by_segment.get, all_deleted_by_segment):
            empty_writer = create_empty_df(
                self._lake.spark, self.schema()
            ).write.format(self._table.format)
            empty_writer.save(self._segment(segment_no).qualified(), mode="overwrite")
        self._lake.refresh(self._table)

    def compact(self, target_bytes: int) -> CompactionResult:
        """Compact the latest runs' output into files of about ``target_bytes`` without changing any rows.

        A segment that reaches half that size is closed and never compacted again. Each file of a sorted table is
        sorted by a single task, so its size is also capped at a fraction of the session's advisory partition size.
        """
        self._finish_switch()
        if self._table.sorted_by:
            max_sorted_bytes = math.ceil(
                get_advisory_partition_bytes(self._lake.spark)
                / _SORTED_FILES_PER_PARTITION
            )
            target_bytes = min(target_bytes, max_sorted_bytes)
        files_before = len(self._folder.data_sizes())
        segment_no = self._open_segment()
        segment = self._segment(segment_no)
        sort_key = self._table.sorted_by
        file_sizes = segment.data_sizes()
        num_files = math.ceil(sum(file_sizes) / target_bytes)
        if 0 < num_files < len(file_sizes):
            # Copy JSON lines as raw text without parsing them.
            file_format, schema = (
                ("text", "value string")
                if self._table.format == "json"
                else ("parquet", self.schema())
            )
            df = self._lake.spark.read.load(
                segment.qualified(), file_format, schema, **ALL_SUBFOLDERS
            )
            df = (
                df.repartitionByRange(num_files, sort_key)
                if sort_key
                else _repartition_in_blocks(df, num_files, target_bytes)
            )
            # The output file count is based on current file sizes, so compression must stay the same.
            compressed = any(
                segment.count(pattern) for pattern in ("part-*.gz", "[^_.]*/part-*.gz")
            )
            self._replace_segments(
                df.withColumn(_SEGMENT, F.lit(segment_no)),
                file_format,
                compressed,
                maxRecordsPerFile="0",
            )
            self._lake.refresh(self._table)
        if 2 * sum(segment.data_sizes()) >= target_bytes:
            self._segment(segment_no + 1).create()
        sizes_after = self._folder.data_sizes()
        return CompactionResult(files_before, len(sizes_after), sum(sizes_after))

    def _open_segment(self) -> int:
        return max(
            (
                int(name.partition("=")[2])
                for name in self._folder.names(f"{_SEGMENT}=*")
            ),
            default=0,
        )

    def _segment(self, segment_no: int) -> Folder:
        return self._lake.folder(f"{self._table.folder}/{_SEGMENT}={segment_no}")

    def _by_segment(self) -> DataFrame:
        schema = self.schema().add(_SEGMENT, "integer")
        df = self._lake.spark.read.load(
            self._folder.qualified(), self._table.format, schema
        )
        return df.select(_SEGMENT, F.struct("*").dropFields(_SEGMENT).alias("row"))

    def _replace_segments(
        self, df: DataFrame, file_format: str, compressed: bool, **options: str
    ) -> None:
        if self._table.sorted_by:
            df = df.sortWithinPartitions(_SEGMENT, self._table.sorted_by)
        writer = df.write.options(
            partitionOverwriteMode="dynamic", **self._table.write_options(compressed)
        )
        writer.save(
            self._folder.qualified(), file_format, "overwrite", _SEGMENT, **options
        )

    def _finish_switch(self) -> None:
        """Complete an overwrite interrupted between deleting a segment and moving in its fully staged replacement."""
        for staged_path in self._folder.names(f".spark-staging-*/{_SEGMENT}=*"):
            segment_name = staged_path.partition("/")[2]
            if not self._folder.has(segment_name):
                self._lake.folder(f"{self._table.folder}/{staged_path}").move_to(
                    self._folder, segment_name
                )

    def _show(self, schema: StructType) -> None:
        if self._lake.has(self._table):
            self._lake.add_columns(self._table, schema)
            self._lake.refresh(self._table)
        else:
            self._lake.register(self._table, schema, ALL_SUBFOLDERS)


def _repartition_in_blocks(
    df: DataFrame, num_files: int, target_bytes: int
) -> DataFrame:
    """Repartition a file scan round-robin in blocks of adjacent rows to preserve the compression ratio.

    A retried scan returns rows in the same order, so partition assignment is deterministic without a sort.
    """
    rows_per_block = min(
        max(target_bytes // _TARGET_BYTES_PER_BLOCK_ROW, 1), _MAX_BLOCK_ROWS
    )
    row_index_sql = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    partition_id = F.expr(
        f"int((({row_index_sql}) div {rows_per_block} + spark_partition_id()) % {num_files})"
    )
    return (
        df.withColumn("_file", partition_id)
        .repartitionById(num_files, "_file")
        .drop("_file")
    )


def _get_column_types(schema: StructType) -> set[tuple[str, str]]:
    return {(field.name, field.dataType.simpleString()) for field in schema}

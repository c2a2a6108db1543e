"""Merge-on-read tables for upserts and running aggregates of a stream.

Spark's file-based tables do not support ``MERGE``. Instead, each run's changes are reduced and stored as a
separate partition (a "part"), and a catalog view combines the parts. Merge cost scales with the size of the changes.

Tiered compaction limits the number of parts: once a level is full, the next merge compacts it into one part on
the next level, so each row is rewritten once per level. The merge count alone determines the live parts: its
digits in base ``PARTS_PER_LEVEL`` are the part counts per level. A part becomes live only when its merge is recorded.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame

from stridelake.storage.lake import Lake, Table

PARTS_PER_LEVEL = 16


class MergedTable:
    """Base class for tables that merge the changes of each numbered run exactly once.

    Subclasses define the target ``table``, the SQL expressions that its view selects (``shown``), and the
    ``combined`` query. That query reduces ``{rows}`` to fewer rows with the same columns, and must accept
    both raw changes and its own output.
    """

    table: ClassVar[Table]
    shown: ClassVar[Sequence[str]]
    combined: ClassVar[str]

    def __init__(self, lake: Lake):
        self._lake = lake
        self._parts = Table(
            f"{self.table.name}_parts",
            f"{self.table.folder}/parts",
            "parquet",
            ("level", "part"),
        )
        self._records = lake.folder(f"{self.table.folder}/merges")

    def merge(self, changes_df: DataFrame, run_no: int) -> None:
        """Merge a run's changes, unless that run has already been merged."""
        merge_count = self._merges_so_far()
        if not self._lake.has(self.table):
            columns_ddl = self._combine(changes_df).schema.toNullable().toDDL()
            self._lake.register(self._parts, f"{columns_ddl}, level int, part int")
            self._show(merge_count, "CREATE")
        if merge_count:
            self._remember(
                self._records.read_record(f"merge-{merge_count}.json")["run_no"]
            )
        if not self._records.has(f"run-{run_no}.json"):
            merge_count += 1
            self._write_part(changes_df, merge_count)
            self._records.add_record(f"merge-{merge_count}.json", {"run_no": run_no})
        self._show(merge_count, "ALTER")

    def _merges_so_far(self) -> int:
        """Count the recorded merges, using binary search to avoid listing the growing records folder."""

        def is_missing(merge: int) -> bool:
            return not self._records.has(f"merge-{merge}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _remember(self, run_no: int) -> None:
        if not self._records.has(f"run-{run_no}.json"):
            self._records.add_record(f"run-{run_no}.json", {})

    def _write_part(self, changes_df: DataFrame, merge: int) -> None:
        level, part_count = min(_live_parts(merge).items())
        if level:
            changes_df = changes_df.unionByName(
                self._lake.read(self._parts)
                .filter(f"level < {level}")
                .drop("level", "part")
            )
        self._lake.put_partition(
            self._parts, self._combine(changes_df), level=level, part=part_count - 1
        )

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows.sparkSession.sql(self.combined, rows=rows)

    def _show(self, merge_count: int, ddl_command: str) -> None:
        part_counts = _live_parts(merge_count)
        live_predicate = (
            " OR ".join(
                f"level = {level} AND part < {count}"
                for level, count in part_counts.items()
            )
            or "false"
        )
        subquery = f"(SELECT * FROM {self._lake.full_name(self._parts)} WHERE {live_predicate})"
        if sum(part_counts.values()) > 1:
            subquery = f"({self.combined.format(rows=subquery)})"
        self._lake.spark.sql(
            f"{ddl_command} VIEW {self._lake.full_name(self.table)} AS SELECT {', '.join(self.shown)} FROM {subquery}"
        )


def _live_parts(merge_count: int) -> dict[int, int]:
    """Return the number of live parts on each non-empty level."""
    part_counts = {
        level: merge_count // PARTS_PER_LEVEL**level % PARTS_PER_LEVEL
        for level in range(merge_count.bit_length())
    }
    return {level: count for level, count in part_counts.items() if count}

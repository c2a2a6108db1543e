"""Raw line archive: a table with one row per ingested line, along with its source metadata.

Its columns are ``file_path``, ``line_no``, ``landed_at`` and ``json_line``. Jobs that depend on
arrival order read it, and it can be replayed into landing folders for a backfill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.functions.text import parent_folder
from stridelake.operators.joins import lookup
from stridelake.sources.folders import read_lines
from stridelake.storage.files import Folder

ARCHIVE_DDL = "file_path string, line_no bigint, landed_at timestamp, json_line string"

# Gzip is not splittable and each file is parsed by a single task, so cap the records per file.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "50000",
}


def archive_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read landing files into the archive schema. Line numbers use per-split offsets to scale to large files."""
    lines = read_lines(spark, folders)
    split_keys = ["file_path", "split_start"]
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = (
        lines.groupBy(split_keys)
        .count()
        .withColumn("earlier", F.sum("count").over(file_window) - F.col("count"))
    )
    line_no = F.col("earlier") + F.row_number().over(
        Window.partitionBy(split_keys).orderBy("place")
    )
    return (
        lines.withColumn("place", F.monotonically_increasing_id())
        .join(offsets_df, split_keys)
        .select("file_path", line_no.alias("line_no"), "landed_at", "json_line")
    )


def replay(lines: DataFrame, folder: str, compressed: bool = False) -> None:
    """Append archived lines to a landing folder as new files."""
    lines.select("json_line").write.mode("append").options(
        **(_GZIP if compressed else {})
    ).text(folder)


def replay_by_folder(lines: DataFrame, root: str) -> list[str]:
    """Write archived lines to one landing folder per source folder, and return the landing folder paths."""
    with_origin_df = lines.select(
        _hash_folder_path(parent_folder("file_path")).alias("origin"), "json_line"
    )
    with_origin_df.write.mode("append").partitionBy("origin").text(root)
    return [
        f"{root}/{name}" for name in Folder(lines.sparkSession, root).names("origin=*")
    ]


def with_original_folder(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Map each ``folder`` written by :func:`replay_by_folder` back to its source folder in ``lines``."""
    folders_df = (
        lines.select(parent_folder("file_path").alias("name"))
        .distinct()
        .withColumn("origin", _hash_folder_path(F.col("name")))
    )
    joined_df = lookup(
        df.withColumn("origin", F.substring_index("folder", "/origin=", -1)),
        folders_df,
        "origin",
    )
    return joined_df.withColumn("folder", F.col("name")).select(df.columns)


def _hash_folder_path(folder: Column) -> Column:
    """Hash a path into a name that is valid on any file system, regardless of the path's length or characters."""
    return F.sha2(folder, 256)

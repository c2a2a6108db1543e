"""Parquet snapshots of the three feeds, each stored in a data directory as a landing table and a line archive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER, Feed
from stridelake.sources.archive import ARCHIVE_DDL, archive_lines
from stridelake.sources.parsing import parse_rows


@dataclass(frozen=True)
class Dataset:
    """Reads ``<feed>_landing.parquet`` and ``<feed>_json.parquet``, files or folders, by their declared schemas."""

    spark: SparkSession
    folder: str

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMER)

    @property
    def motion(self) -> DataFrame:
        return self.table(ACCELEROMETER)

    @property
    def steps(self) -> DataFrame:
        return self.table(STEP_TRAINER)

    def table(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(feed.ddl).parquet(
            f"{self.folder}/{_table_name(feed)}"
        )

    def tables(self) -> dict[Feed, DataFrame]:
        return {feed: self.table(feed) for feed in FEEDS}

    def archive(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(ARCHIVE_DDL).parquet(
            f"{self.folder}/{_archive_name(feed)}"
        )

    def table_stream(self, feed: Feed) -> DataFrame:
        return self._stream(_table_name(feed), feed.ddl)

    def archive_stream(self, feed: Feed) -> DataFrame:
        return self._stream(_archive_name(feed), ARCHIVE_DDL)

    def snapshot(self, feed: Feed, landing_folders: Sequence[str]) -> None:
        """Write a feed's line archive and landing table from its landing folders. Fails if either already exists."""
        archive_lines(self.spark, landing_folders).write.parquet(
            f"{self.folder}/{_archive_name(feed)}"
        )
        parse_rows(self.archive(feed), feed).write.parquet(
            f"{self.folder}/{_table_name(feed)}"
        )

    def _stream(self, name: str, ddl: str) -> DataFrame:
        # The streaming file source rejects a single-file path but accepts a glob that matches one file.
        return self.spark.readStream.schema(ddl).parquet(f"{self.folder}/{{{name}}}")


def _table_name(feed: Feed) -> str:
    return f"{feed.landing_table}.parquet"


def _archive_name(feed: Feed) -> str:
    return f"{feed.name}_json.parquet"

"""Batch and streaming readers for landing folders of JSON Lines files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stridelake.feeds import Feed
from stridelake.operators.frames import union_all
from stridelake.sources.new_keys import promote_keys_to_columns, find_undeclared_keys
from stridelake.sources.parsing import parse_rows, parse_with_undeclared

# JSON treats a carriage return as whitespace, so split on line feeds only.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively read every ``json_line`` in the folders, with its file URI, arrival time and split offset."""
    text_df = spark.read.options(**TEXT_OPTIONS).text(list(dict.fromkeys(folders)))
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_modification_time AS landed_at",
        "value AS json_line",
    )


def read_feed(
    spark: SparkSession, feed: Feed, folders: Sequence[str], new_keys: bool = False
) -> DataFrame:
    """Read a feed using :func:`parse_feed_rows`. Empty folders yield an empty DataFrame with the declared schema."""
    return parse_feed_rows(read_lines(spark, folders), feed, new_keys)


def parse_feed_rows(lines: DataFrame, feed: Feed, new_keys: bool = False) -> DataFrame:
    """Parse a feed's lines. With ``new_keys``, an extra pass discovers undeclared keys to add as columns."""
    if not (new_keys and feed.may_grow):
        return parse_rows(lines, feed)
    parsed_df = parse_with_undeclared(lines, feed)
    return promote_keys_to_columns(parsed_df, find_undeclared_keys(parsed_df))


def stream_lines(
    spark: SparkSession, folders: Sequence[str], batch_bytes: int | None = None
) -> DataFrame:
    """Stream ``json_line`` and ``landed_at`` from files as they arrive under the folders.

    Each micro-batch reads all new files, or about ``batch_bytes`` per folder so that a large backlog is
    committed incrementally.
    """
    # By default Spark ignores new files that are over a week older than the latest file it has seen.
    reader = spark.readStream.options(**TEXT_OPTIONS, maxFileAge="36500d")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return union_all(
        reader.text(folder).selectExpr(
            "_metadata.file_modification_time AS landed_at", "value AS json_line"
        )
        for folder in dict.fromkeys(folders)
    )


def stream_feed(
    spark: SparkSession,
    feed: Feed,
    folders: Sequence[str],
    batch_bytes: int | None = None,
    new_keys: bool = False,
) -> DataFrame:
    """Stream a feed's parsed rows, including undeclared fields if ``new_keys`` is set and the feed allows them.

    A checkpoint is only valid for the list of folders it was created with.
    """
    parse = parse_with_undeclared if new_keys and feed.may_grow else parse_rows
    return parse(stream_lines(spark, folders, batch_bytes), feed)

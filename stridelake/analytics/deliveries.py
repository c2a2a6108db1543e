"""Schema discovery and row counts for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import Feed
from stridelake.functions import json_text
from stridelake.functions.text import parent_folder
from stridelake.sources.parsing import parse_rows


def discover_keys(lines: DataFrame, feed: Feed) -> DataFrame:
    """Profile top-level JSON keys by exact spelling and value type.

    Each row gives the line count, the first landing time and whether the feed's schema declares the key.
    All lines are scanned because sampling would miss rare keys. Lines are first grouped by JSON structure,
    so only the few distinct structures need parsing.
    """
    structures = lines.groupBy(
        F.expr(json_text.normalize_json_values("json_line")).alias("json_line")
    ).agg(F.count("*").alias("line_count"), F.min("landed_at").alias("landed_at"))
    keys = F.map_keys("members")
    values = F.map_values("members")
    last_value = F.element_at(
        values, -F.array_position(F.reverse(keys), F.col("key")).cast("int")
    )
    return (
        structures.withColumn(
            "members", F.expr(json_text.parse_padded_members("json_line"))
        )
        .withColumn("key", F.explode(F.array_distinct(keys)))
        .withColumn("value", last_value)
        .groupBy(
            F.substr("key", F.lit(2)).alias("json_key"),
            F.expr(json_text.json_type("value")).alias("json_type"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .select(
            F.lit(feed.name).alias("feed"),
            "*",
            F.lower("json_key").isin(feed.columns).alias("declared"),
        )
    )


def count_rows_per_folder(
    lines: DataFrame, feed: Feed, sender_column: str
) -> DataFrame:
    """Return the row count and the first and last timestamps per landing ``folder`` and sender."""
    return (
        parse_rows(lines, feed, "file_path")
        .groupBy(parent_folder("file_path").alias("folder"), sender_column)
        .agg(
            F.count("*").alias("row_count"),
            F.min(feed.time_column).alias("first_time"),
            F.max(feed.time_column).alias("last_time"),
        )
    )

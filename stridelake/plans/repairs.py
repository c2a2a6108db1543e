"""Repair quarantined lines that contain quoted numbers and replay them into the zones.

Landing files are immutable. Repairs are stored alongside them as pairs of original and repaired lines.
Builds substitute the repaired line for the original on read, so no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import FEEDS, Feed
from stridelake.operators.joins import lookup_sparse
from stridelake.plans.ingest import QUARANTINE_DDL, get_quarantine_table
from stridelake.plans.jobs import ZONE_JOBS, get_input_feeds
from stridelake.plans.run import run_jobs
from stridelake.session import run_concurrently
from stridelake.sources.parsing import validate_lines, unquote_numbers
from stridelake.storage.lake import Lake, Table
from stridelake.storage.workspace import materialize, scratch


def replay_quarantine(
    lake: Lake,
    read_feed: Callable[[Feed], DataFrame],
    job_name: str = "quarantine_replay",
) -> None:
    """Repair quarantined lines where possible and refresh the zone tables.

    ``read_feed`` returns a feed's rows, parsed after :func:`apply_repairs`. A repaired consent date or timestamp
    can add rows to any downstream table, so jobs are rerun from the first one that reads a repaired feed. Lines
    are removed from quarantine last, so an interrupted replay is safe to retry.
    """
    with scratch():
        validated_dfs = run_concurrently(
            lake.spark, *(partial(_store_repairs, lake, feed) for feed in FEEDS)
        )
        repaired = {
            feed: df for feed, df in zip(FEEDS, validated_dfs) if df is not None
        }
        jobs = list(
            dropwhile(lambda job: repaired.keys().isdisjoint(job.inputs), ZONE_JOBS)
        )
        run_jobs(
            lake,
            {feed: read_feed(feed) for feed in get_input_feeds(jobs)},
            job_name,
            jobs,
        )
        run_concurrently(
            lake.spark,
            *(
                partial(_release_repaired_lines, lake, feed, df)
                for feed, df in repaired.items()
            ),
        )


def apply_repairs(lake: Lake, feed: Feed, lines: DataFrame) -> DataFrame:
    """Replace each ``json_line`` with its stored repair, if it has one."""
    table = _get_repairs_table(feed)
    if not lake.folder(table.folder).count("part-*"):
        return lines
    lake.register(table, "json_line string, repaired string")
    joined_df = lookup_sparse(
        lines, materialize(lake.read(table).distinct()), "json_line"
    )
    return joined_df.withColumn("json_line", F.coalesce("repaired", "json_line")).drop(
        "repaired"
    )


def _store_repairs(lake: Lake, feed: Feed) -> DataFrame | None:
    """Store repairs for a feed's quarantine and return its revalidated lines, or None if nothing was repaired."""
    lake.register(get_quarantine_table(feed), QUARANTINE_DDL)
    quarantined_df = lake.read(get_quarantine_table(feed)).withColumn(
        "original", F.col("json_line")
    )
    quarantined_df = quarantined_df.withColumnRenamed(
        "misfit_columns", "misfits_before"
    ).drop("reason")
    validated_df = materialize(
        validate_lines(unquote_numbers(quarantined_df, feed), feed).drop(*feed.columns)
    )
    repaired_df = validated_df.filter("misfit_columns IS DISTINCT FROM misfits_before")
    if repaired_df.isEmpty():
        return None
    lake.append(
        _get_repairs_table(feed),
        repaired_df.selectExpr("original AS json_line", "json_line AS repaired"),
    )
    return validated_df


def _release_repaired_lines(lake: Lake, feed: Feed, judged: DataFrame) -> None:
    """Overwrite the quarantine with the originals of lines that are still malformed or have type mismatches."""
    invalid_df = judged.filter("reason IS NOT NULL").withColumn(
        "json_line", F.col("original")
    )
    lake.replace(
        get_quarantine_table(feed),
        invalid_df.select(lake.read(get_quarantine_table(feed)).columns),
    )


def _get_repairs_table(feed: Feed) -> Table:
    return Table(f"{feed.name}_repairs", f"{feed.name}/repairs", "parquet")

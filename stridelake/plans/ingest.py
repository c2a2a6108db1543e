"""Ingest raw JSON lines into the catalog and quarantine those that fail schema validation."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stridelake.feeds import Feed
from stridelake.operators.frames import create_literal_df
from stridelake.quality.results import LOAD_RESULTS, publish_results
from stridelake.sources.archive import ARCHIVE_DDL
from stridelake.sources.folders import TEXT_OPTIONS
from stridelake.sources.parsing import BROKEN, MISFIT, validate_lines, parse_rows_sql
from stridelake.storage.lake import Lake, Table

log = logging.getLogger(__name__)

QUARANTINE_DDL = f"feed string, {ARCHIVE_DDL}, reason string, misfit_columns string"

_COUNTS_DDL = "feed string, row_count bigint, broken_lines bigint, misfit_lines bigint"


@dataclass(frozen=True)
class LoadResult:
    """The two output tables and the validation counts of a load."""

    rows: Table
    quarantine: Table
    row_count: int
    broken_lines: int
    misfit_lines: int


def load_feed(lake: Lake, feed: Feed, lines: DataFrame) -> LoadResult:
    """Parse lines into the ``<feed>_loaded`` table and write invalid lines to ``<feed>_rejected``.

    A line with a type mismatch is written to both. A single pass writes both tables and collects the
    counts, which are then published.
    """
    reason = F.col("reason")
    observation = Observation()
    validated_df = validate_lines(lines, feed).observe(
        observation,
        F.count_if("is_row").alias("row_count"),
        F.count_if(reason == BROKEN).alias("broken_lines"),
        F.count_if(reason == MISFIT).alias("misfit_lines"),
    )
    destinations = (
        F.when(reason == MISFIT, F.lit(["rows", "rejected"]))
        .when(reason == BROKEN, F.lit(["rejected"]))
        .when(F.col("is_row"), F.lit(["rows"]))
    )
    quarantine_columns = [*lines.columns, "reason", "misfit_columns"]
    is_rejected = F.col("part") == "rejected"
    routed_df = validated_df.withColumn("part", F.explode(destinations)).select(
        *feed.columns,
        *(F.when(is_rejected, F.col(name)).alias(name) for name in quarantine_columns),
        "part",
    )
    outputs = {
        "rows": (f"{feed.name}_loaded", feed.ddl),
        "rejected": (
            f"{feed.name}_rejected",
            routed_df.select(quarantine_columns).schema,
        ),
    }
    loaded_table, rejected_table = lake.replace_parts(
        f"{feed.name}/loaded", routed_df, outputs
    )

    counts = observation.get
    log.info("%s: loaded %s", feed.name, counts)
    publish_results(
        lake,
        LOAD_RESULTS,
        create_literal_df(lake.spark, [{"feed": feed.name, **counts}], _COUNTS_DDL),
    )
    return LoadResult(loaded_table, rejected_table, **counts)


def quarantine_lines(lake: Lake, feed: Feed, archive: DataFrame) -> Table:
    """Write archived lines that are malformed or have type mismatches, unchanged, to the feed's quarantine table.

    The table keeps the archive's columns, so repaired lines can be replayed or loaded like any others.
    """
    rejected_df = (
        validate_lines(archive, feed)
        .filter("reason IS NOT NULL")
        .withColumn("feed", F.lit(feed.name))
    )
    lake.replace(
        get_quarantine_table(feed),
        rejected_df.select("feed", *archive.columns, "reason", "misfit_columns"),
    )
    return get_quarantine_table(feed)


def get_quarantine_table(feed: Feed) -> Table:
    return Table(f"{feed.name}_quarantine", f"{feed.name}/quarantine", "parquet")


def create_landing_view(lake: Lake, feed: Feed) -> Table:
    """Create the ``<feed>_landing`` view over the raw files in the lake's ``<feed>/landing`` folder.

    No data is copied: the view applies the declared schema on read to whichever files have landed
    at query time.
    """
    landing_view = Table(feed.landing_table, feed.landing_folder)
    lines_table = Table(f"{landing_view.name}_lines", landing_view.folder, "text")
    lake.register(lines_table, "json_line string", TEXT_OPTIONS)
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.full_name(landing_view)} TBLPROPERTIES ('classification' = 'json')"
        f" AS {parse_rows_sql(lake.full_name(lines_table), feed)}"
    )
    return landing_view

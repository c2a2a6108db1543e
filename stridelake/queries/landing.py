"""Queries that ingest the raw JSON feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.analytics.deliveries import discover_keys, count_rows_per_folder
from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER, Feed
from stridelake.operators.frames import union_all
from stridelake.operators.lanes import aggregate_readings
from stridelake.operators.zones import PAIR_COLUMNS
from stridelake.plans.ingest import create_landing_view, load_feed, quarantine_lines
from stridelake.plans.repairs import replay_quarantine, apply_repairs
from stridelake.plans.tables import MACHINE_LEARNING_CURATED
from stridelake.queries.deliveries import deliver
from stridelake.queries.lakes import build_lake_from_files, create_empty_lake
from stridelake.session import run_concurrently
from stridelake.sources.archive import replay_by_folder, with_original_folder
from stridelake.sources.dataset import Dataset
from stridelake.sources.folders import read_lines
from stridelake.sources.parsing import parse_rows
from stridelake.storage.workspace import materialize


def load_customer_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer files with their ten-column schema, counting and quarantining invalid lines."""
    return _loaded(spark, data_dir, CUSTOMER)


def load_accelerometer_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accelerometer files with their five-column schema, counting and quarantining invalid lines."""
    return _loaded(spark, data_dir, ACCELEROMETER)


def load_step_trainer_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the step-trainer files with their three-column schema, counting and quarantining invalid lines."""
    return _loaded(spark, data_dir, STEP_TRAINER)


def customer_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw customer files in place through a landing view over their folder."""
    return _read_landing_view(spark, data_dir, CUSTOMER)


def accelerometer_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw accelerometer files in place through a landing view over their folder."""
    return _read_landing_view(spark, data_dir, ACCELEROMETER)


def step_trainer_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw step-trainer files in place through a landing view over their folder."""
    return _read_landing_view(spark, data_dir, STEP_TRAINER)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three feeds' malformed or schema-mismatched lines with source and reason, for repair and replay."""
    dataset = Dataset(spark, data_dir)
    lake = create_empty_lake(spark)
    quarantine_tasks = [
        partial(quarantine_lines, lake, feed, dataset.archive(feed)) for feed in FEEDS
    ]
    quarantined_df = union_all(
        map(lake.read, run_concurrently(spark, *quarantine_tasks))
    )
    return quarantined_df.select(
        "feed", "file_path", "line_no", "reason", "misfit_columns", "json_line"
    )


def landing_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies of each paired row before and after replaying quarantined lines with quoted numbers."""
    dataset = Dataset(spark, data_dir)
    lake = build_lake_from_files(dataset)
    quarantine_tasks = [
        partial(quarantine_lines, lake, feed, dataset.archive(feed)) for feed in FEEDS
    ]
    before_df, *_ = run_concurrently(
        spark,
        partial(materialize, lake.read(MACHINE_LEARNING_CURATED)),
        *quarantine_tasks,
    )
    lines_by_feed = {
        feed: read_lines(spark, [lake.path(feed.landing_folder)]) for feed in FEEDS
    }
    replay_quarantine(
        lake,
        lambda feed: parse_rows(apply_repairs(lake, feed, lines_by_feed[feed]), feed),
    )
    combined_df = union_all(
        [
            before_df.withColumn("earlier", F.lit(True)),
            lake.read(MACHINE_LEARNING_CURATED),
        ]
    )
    count_exprs = F.count("earlier").alias("copies_before"), F.count_if(
        F.isnull("earlier")
    ).alias("copies_after")
    return aggregate_readings(
        combined_df, PAIR_COLUMNS, STEP_TRAINER.time_column, *count_exprs
    )


def landing_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON key spelling and value type in the three feeds, and when each first appeared."""
    dataset = Dataset(spark, data_dir)
    return union_all(discover_keys(dataset.archive(feed), feed) for feed in FEEDS)


def landing_multi_folder_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all accelerometer landing folders as a single input and count rows per folder and user."""
    archive_df = Dataset(spark, data_dir).archive(ACCELEROMETER)
    root = create_empty_lake(spark).path(ACCELEROMETER.landing_folder)
    folders = replay_by_folder(archive_df, root) or [root]
    folder_counts_df = count_rows_per_folder(
        read_lines(spark, folders), ACCELEROMETER, "user"
    )
    return with_original_folder(folder_counts_df, archive_df)


def _loaded(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = create_empty_lake(spark)
    folders = deliver(Dataset(spark, data_dir), lake, [feed])
    return lake.read(load_feed(lake, feed, read_lines(spark, [folders[feed]])).rows)


def _read_landing_view(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = create_empty_lake(spark)
    deliver(Dataset(spark, data_dir), lake, [feed])
    return lake.read(create_landing_view(lake, feed))

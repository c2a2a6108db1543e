"""Helpers for building a new lake from a data directory's landing tables or archives."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stridelake.plans.jobs import get_input_feeds, resolve_jobs
from stridelake.plans.run import run_jobs
from stridelake.plans.tables import MACHINE_LEARNING_CURATED
from stridelake.queries.deliveries import deliver
from stridelake.sources.dataset import Dataset
from stridelake.sources.folders import read_feed
from stridelake.storage.lake import Lake, Table


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create a lake in the workspace. It is compressed because readings are ten times larger as plain JSON."""
    return Lake.fresh(spark, compressed=True)


def build_lake_from_tables(
    dataset: Dataset, target_table: Table = MACHINE_LEARNING_CURATED
) -> Lake:
    """Build a lake with the target table and its dependencies from the landing tables."""
    lake = create_empty_lake(dataset.spark)
    jobs = resolve_jobs(target_table)
    run_jobs(
        lake,
        {feed: dataset.table(feed) for feed in get_input_feeds(jobs)},
        target_table.name,
        jobs,
    )
    return lake


def build_lake_from_files(
    dataset: Dataset, target_table: Table = MACHINE_LEARNING_CURATED
) -> Lake:
    """Build a lake with the target table and its dependencies by replaying the archives as JSON landing files."""
    lake = create_empty_lake(dataset.spark)
    jobs = resolve_jobs(target_table)
    folders = deliver(dataset, lake, get_input_feeds(jobs))
    run_jobs(
        lake,
        {feed: read_feed(dataset.spark, feed, [folders[feed]]) for feed in folders},
        target_table.name,
        jobs,
    )
    return lake

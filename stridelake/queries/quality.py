"""Data quality checks on the landing and zone tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.feeds import ACCELEROMETER
from stridelake.quality.profile import profile_zones
from stridelake.quality.results import (
    CHECK_RESULTS,
    COLUMN_PROFILES,
    RULE_RESULTS,
    publish_results,
)
from stridelake.quality.row_rules import MOTION_RULES, split_rows_by_outcome
from stridelake.quality.rules import LANDING_RULES, evaluate_rules
from stridelake.queries.lakes import build_lake_from_tables, create_empty_lake
from stridelake.sources.dataset import Dataset
from stridelake.storage.workspace import materialize


def dq_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results published by the five jobs during a rebuild, labeled by context name."""
    results_df = build_lake_from_tables(Dataset(spark, data_dir)).read(CHECK_RESULTS)
    return results_df.select("context", "rule", "actual", "outcome", "row_count")


def dq_column_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the null count, distinct count and range of every column in the five zone tables."""
    dataset = Dataset(spark, data_dir)
    profiles_df = materialize(
        profile_zones(dataset.customers, dataset.motion, dataset.steps)
    )
    publish_results(create_empty_lake(spark), COLUMN_PROFILES, profiles_df)
    return profiles_df


def dq_ruleset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landing tables against the rules the zone joins assume, then publish and return the results."""
    landing_tables = {
        feed.landing_table: df for feed, df in Dataset(spark, data_dir).tables().items()
    }
    results_df = materialize(evaluate_rules(spark, landing_tables, LANDING_RULES))
    publish_results(create_empty_lake(spark), RULE_RESULTS, results_df)
    return results_df


def dq_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accelerometer reading with the rules it fails, as the union of the passed and failed tables."""
    lake = create_empty_lake(spark)
    passed_table, failed_table = split_rows_by_outcome(
        lake, ACCELEROMETER.name, Dataset(spark, data_dir).motion, MOTION_RULES
    )
    return lake.read(passed_table).union(lake.read(failed_table))

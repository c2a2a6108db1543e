"""Row-level validation rules, and the job that splits rows into passed and failed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stridelake.functions.readings import AXES, SATURATION_G
from stridelake.operators.frames import create_literal_df
from stridelake.quality.results import (
    FAILED,
    PASSED,
    ROW_RULE_RESULTS,
    to_outcome,
    publish_results,
)
from stridelake.storage.lake import Lake, Table

# Maps each rule name to a SQL predicate that is true when a row fails the rule.
MOTION_RULES = {
    "user_present": "user IS NULL OR user = ''",
    "time_present": "timestamp IS NULL",
    "axes_present": " OR ".join(f"{axis} IS NULL OR isnan({axis})" for axis in AXES),
    "not_saturated": " OR ".join(
        f"(NOT isnan({axis}) AND abs({axis}) >= {SATURATION_G})" for axis in AXES
    ),
}

_RESULT_DDL = "table_name string, rule string, failed_rows bigint"


def apply_row_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the ``failed_rules`` (comma-separated rule names) and ``outcome`` columns."""
    failed_rules = F.concat_ws(
        ",", *(F.when(F.expr(failure_sql), name) for name, failure_sql in rules.items())
    )
    return df.withColumn("failed_rules", failed_rules).withColumn(
        "outcome", to_outcome(F.col("failed_rules") == "")
    )


def split_rows_by_outcome(
    lake: Lake, name: str, df: DataFrame, rules: Mapping[str, str]
) -> tuple[Table, Table]:
    """Apply the rules, write the rows to ``<name>_passed`` and ``<name>_failed``, and return both tables.

    A single pass writes both tables and counts the failures per rule. The counts are then published.
    """
    observation = Observation()
    failure_counts = [
        F.count_if(F.expr(failure_sql)).alias(rule)
        for rule, failure_sql in rules.items()
    ]
    flagged_df = apply_row_rules(df, rules).observe(observation, *failure_counts)
    partitions = {
        outcome: (f"{name}_{outcome.lower()}", flagged_df.schema)
        for outcome in (PASSED, FAILED)
    }
    passed_table, failed_table = lake.replace_parts(
        f"{name}/checked", flagged_df.withColumn("part", F.col("outcome")), partitions
    )

    results = [
        {"table_name": name, "rule": rule, "failed_rows": count}
        for rule, count in observation.get.items()
    ]
    publish_results(
        lake, ROW_RULE_RESULTS, create_literal_df(lake.spark, results, _RESULT_DDL)
    )
    return passed_table, failed_table

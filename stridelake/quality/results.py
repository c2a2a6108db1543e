"""Publishing of data quality results. Publishing is best effort and never fails the calling job."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.storage.lake import Lake, Table

log = logging.getLogger(__name__)

PASSED, FAILED = "Passed", "Failed"

CHECK_RESULTS = Table("dq_results", "quality/checks")
RULE_RESULTS = Table("dq_rule_results", "quality/rules")
ROW_RULE_RESULTS = Table("dq_row_rule_results", "quality/row_rules")
COLUMN_PROFILES = Table("dq_column_observations", "quality/columns")
LOAD_RESULTS = Table("dq_load_results", "quality/loads")


def to_outcome(condition: Column) -> Column:
    """Return ``PASSED`` where the condition is true, and ``FAILED`` where it is false or null."""
    return F.when(condition, PASSED).otherwise(FAILED)


def publish_results(lake: Lake, table: Table, results_df: DataFrame) -> bool:
    """Append results with a ``published_at`` timestamp. On failure, log the error and return False."""
    try:
        lake.append(table, results_df.withColumn("published_at", F.current_timestamp()))
    except Exception:
        log.exception("could not publish to %s", table.name)
        return False
    return True

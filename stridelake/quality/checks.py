"""Data quality checks that run on a job's output before it is written."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from stridelake.operators.frames import create_literal_df
from stridelake.quality.results import CHECK_RESULTS, FAILED, PASSED, publish_results
from stridelake.storage.lake import Lake

log = logging.getLogger(__name__)

_RESULT_DDL = "context string, rule string, actual bigint, outcome string, row_count bigint, job_name string"


@dataclass(frozen=True)
class CheckResult:
    rule: str
    actual: int | None
    outcome: str


@dataclass(frozen=True)
class Check:
    """A named condition on a single table metric."""

    rule: str
    measure: Callable[[DataFrame], int]
    holds: Callable[[int], bool]

    def evaluate(self, df: DataFrame) -> CheckResult:
        """Evaluate the check on ``df``. Never raises: errors are logged and fail the check."""
        try:
            actual = self.measure(df)
            return CheckResult(
                self.rule, actual, PASSED if self.holds(actual) else FAILED
            )
        except Exception:
            log.exception("could not evaluate %s", self.rule)
            return CheckResult(self.rule, None, FAILED)


def column_count_above(threshold: int) -> Check:
    """Build a check that the column count exceeds ``threshold``. It uses only the schema and scans no data."""
    return Check(
        f"ColumnCount > {threshold}",
        lambda df: len(df.columns),
        lambda count: count > threshold,
    )


DEFAULT_CHECKS = (column_count_above(0),)


def publish_outcomes(
    lake: Lake,
    outcomes: Iterable[CheckResult],
    context: str,
    job_name: str,
    row_count: int | None,
) -> None:
    """Append outcomes to the results table; ``row_count`` is None for a table that was not written."""
    metadata = {"context": context, "job_name": job_name, "row_count": row_count}
    publish_results(
        lake,
        CHECK_RESULTS,
        create_literal_df(
            lake.spark,
            (asdict(outcome) | metadata for outcome in outcomes),
            _RESULT_DDL,
        ),
    )

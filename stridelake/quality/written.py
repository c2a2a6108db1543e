"""Data quality checks and column metrics for a job's output, collected at write time."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from stridelake.functions.quoting import identifier
from stridelake.operators.frames import create_literal_df
from stridelake.quality.checks import DEFAULT_CHECKS, CheckResult
from stridelake.quality.results import FAILED, PASSED
from stridelake.storage.lake import ALL_SUBFOLDERS, Lake, Table

log = logging.getLogger(__name__)

QUALITY_LOG = Table("dq_run_results", "quality/runs")

_LOG_DDL = (
    "run_no int, table_name string, column_name string, context string, outcome string,"
    " row_count bigint, null_count bigint, min_value double, max_value double, writer string"
)


class Inspection:
    """Checks a job's output and collects column metrics when :attr:`rows` is written, without an extra pass.

    Min and max are computed over finite values for numeric columns, and over value lengths otherwise.
    ``outcomes`` holds the results of the job's own checks; if it is empty, the default checks are run.
    """

    def __init__(
        self,
        table: Table,
        context: str,
        rows: DataFrame,
        outcomes: Sequence[CheckResult] = (),
    ):
        all_passed = all(
            result.outcome == PASSED
            for result in outcomes or [check.evaluate(rows) for check in DEFAULT_CHECKS]
        )
        self._verdict = {
            "table_name": table.name,
            "context": context,
            "outcome": PASSED if all_passed else FAILED,
        }
        self._columns = rows.columns
        self._observed = Observation()
        self.rows = rows.observe(
            self._observed,
            F.expr(
                f"array({', '.join(map(_column_metrics_sql, rows.schema))}) AS columns"
            ),
        )

    def results(self) -> list[dict[str, object]]:
        column_metrics = zip(self._columns, self._observed.get["columns"])
        return [
            {**self._verdict, "column_name": name, **metrics.asDict()}
            for name, metrics in column_metrics
        ]


def publish_inspections(
    lake: Lake,
    inspections: Sequence[Inspection],
    writer: str,
    run_no: int | None = None,
) -> None:
    """Write the results to the quality log, overwriting any previous results for the same writer and run.

    This is best effort: errors are logged and never fail the job.
    """
    if not inspections:
        return
    try:
        results = [
            row | {"writer": writer, "run_no": run_no}
            for inspection in inspections
            for row in inspection.results()
        ]
        results_df = create_literal_df(lake.spark, results, _LOG_DDL).withColumn(
            "published_at", F.current_timestamp()
        )
        run_folder = f"{QUALITY_LOG.folder}/{sha256(writer.encode()).hexdigest()[:32]}-{run_no or 0}"
        results_df.write.json(lake.path(run_folder), mode="overwrite")
        lake.register(QUALITY_LOG, results_df.schema, ALL_SUBFOLDERS)
        lake.refresh(QUALITY_LOG)
    except Exception:
        log.exception("could not publish to %s", QUALITY_LOG.name)


def _column_metrics_sql(field: StructField) -> str:
    name = identifier(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    size_sql = (
        f"IF(abs(double({name})) < double('inf'), {name}, NULL)"
        if is_numeric
        else f"length(string({name}))"
    )
    return (
        f"named_struct('row_count', count(*), 'null_count', count(*) - count({name}),"
        f" 'min_value', double(min({size_sql})), 'max_value', double(max({size_sql})))"
    )

"""Run the zone jobs so that an interrupted run can resume without repeating work or duplicating rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from itertools import dropwhile
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, STEP_TRAINER
from stridelake.operators.frames import union_all
from stridelake.operators.lanes import aggregate_readings
from stridelake.plans.jobs import JOBS, ZONE_JOBS, Landing, ZoneJob
from stridelake.plans.tables import ZONE_TABLES
from stridelake.quality.checks import DEFAULT_CHECKS, Check, publish_outcomes
from stridelake.quality.written import Inspection, publish_inspections
from stridelake.storage.kept import IncrementalTable
from stridelake.storage.lake import Lake, Table
from stridelake.storage.workspace import scratch

log = logging.getLogger(__name__)

# Stored in the table's folder, where readers ignore it, so it is replaced along with the data it describes.
_COMMIT_RECORD = "_COMMIT"

_READING_TIME_FIELDS = {
    (feed.time_column, "bigint") for feed in (ACCELEROMETER, STEP_TRAINER)
}


@dataclass(frozen=True)
class Commit:
    """Metadata for a table write: the run and attempt that produced it, its schema and its row count.

    ``write_id`` is never reused, and ``inputs`` holds the ``write_id`` of each upstream table.
    """

    run_id: str
    attempt: int
    schema: str
    row_count: int
    inputs: list[str | None] = field(default_factory=list)
    write_id: str = field(default_factory=lambda: uuid4().hex)


def get_last_commit(lake: Lake, table: Table) -> Commit | None:
    """Return the commit for a table's current files, or None if they were never committed."""
    record = lake.folder(table.folder).read_record(_COMMIT_RECORD)
    return Commit(**record) if record else None


def record_commit(lake: Lake, table: Table, commit: Commit) -> None:
    """Persist a staged table's commit record, then register the table in the catalog."""
    lake.folder(table.folder).add_record(_COMMIT_RECORD, asdict(commit))
    lake.register(table, commit.schema)
    log.info("%s: committed %d rows", table.name, commit.row_count)


def register_committed_tables(
    lake: Lake, tables: Iterable[Table] = tuple(JOBS)
) -> dict[Table, Commit]:
    """Register any committed tables missing from the catalog and return the commits."""
    commits = {
        table: commit for table in tables if (commit := get_last_commit(lake, table))
    }
    for table, commit in commits.items():
        lake.register(table, commit.schema)
    return commits


def register_tables(lake: Lake, tables: Iterable[Table] = tuple(JOBS)) -> list[Table]:
    """Register and return the tables that were built in batch or are maintained incrementally."""
    return [
        table
        for table in tables
        if register_committed_tables(lake, [table])
        or IncrementalTable(lake, table).attach()
    ]


class RunAttempt:
    """Context manager for a single attempt of a run.

    Each job stages its table and then commits it. The old rows stay readable while the new ones are
    written. An attempt that reuses a ``run_id`` skips the jobs already committed under it. That state is
    read entirely from storage, so the run can resume in another session. Omit ``run_id`` to start a new run.
    If ``observe`` is set, each job also publishes metrics for every column it writes.
    """

    def __init__(
        self,
        lake: Lake,
        landing: Landing,
        job_name: str,
        run_id: str | None = None,
        checks: Sequence[Check] = DEFAULT_CHECKS,
        observe: bool = False,
    ):
        self._lake = lake
        self._landing = landing
        self._job_name = job_name
        self._checks, self._observe = checks, observe
        self.run_id = run_id or uuid4().hex
        self._done = {
            table: commit
            for table, commit in register_committed_tables(lake).items()
            if commit.run_id == self.run_id
        }
        self.number = 1 + max(
            (commit.attempt for commit in self._done.values()), default=0
        )
        # Publish results sequentially on a background thread while the next job runs.
        self._publisher = ThreadPoolExecutor(max_workers=1)

    def __enter__(self) -> RunAttempt:
        return self

    def __exit__(self, *_: object) -> None:
        self._publisher.shutdown()

    def run(self, jobs: Iterable[ZoneJob] = ZONE_JOBS) -> None:
        """Run the jobs, starting from the first one that this run has not committed."""
        log.info("%s: attempt %d of run %s", self._job_name, self.number, self.run_id)
        for job in list(dropwhile(lambda job: job.output in self._done, jobs)):
            self.commit(job, self.stage(job))

    def stage(self, job: ZoneJob) -> Commit:
        """Write a job's output without registering it, and return the metadata to pass to :meth:`commit`."""
        input_commits = [
            get_last_commit(self._lake, source)
            for source in job.inputs
            if isinstance(source, Table)
        ]
        input_ids = [commit and commit.write_id for commit in input_commits]
        with scratch():
            df = job.rows(self._lake, self._landing)
            row_count = self._check_and_write(job, df)
        return Commit(
            self.run_id,
            self.number,
            df.schema.toNullable().toDDL(),
            row_count,
            input_ids,
        )

    def commit(self, job: ZoneJob, staged_commit: Commit) -> None:
        record_commit(self._lake, job.output, staged_commit)
        self._done[job.output] = staged_commit

    def _check_and_write(self, job: ZoneJob, df: DataFrame) -> int:
        """Write ``df`` even if checks fail, count its rows during the write, and publish the check results."""
        outcomes = [check.evaluate(df) for check in self._checks]
        observation, row_count = Observation(), None
        df = df.observe(observation, F.count("*").alias("row_count"))
        inspection = (
            Inspection(job.output, job.quality_context, df, outcomes)
            if self._observe
            else None
        )
        try:
            self._lake.stage(job.output, inspection.rows if inspection else df)
            row_count = observation.get["row_count"]
        finally:
            self._publish(
                publish_outcomes,
                outcomes,
                job.quality_context,
                self._job_name,
                row_count,
            )
        if inspection:
            self._publish(
                publish_inspections, [inspection], f"{self.run_id}/{job.output.name}"
            )
        return row_count

    def _publish(self, publish_fn: Callable[..., None], *args: object) -> None:
        self._publisher.submit(
            inheritable_thread_target(self._lake.spark)(publish_fn), self._lake, *args
        )


def run_jobs(
    lake: Lake,
    landing: Landing,
    job_name: str,
    jobs: Iterable[ZoneJob] = ZONE_JOBS,
    run_id: str | None = None,
    checks: Sequence[Check] = DEFAULT_CHECKS,
    observe: bool = False,
) -> None:
    """Overwrite the output tables of the given jobs. Pass an interrupted run's ``run_id`` to resume it."""
    with RunAttempt(lake, landing, job_name, run_id, checks, observe) as attempt:
        attempt.run(jobs)


def zone_report(lake: Lake, tables: Iterable[Table] = ZONE_TABLES) -> DataFrame:
    """Report each committed table's job number, ``committed_by`` attempt, and size as read from the catalog."""

    def summarize_table(table: Table) -> DataFrame:
        df = lake.read(table)
        return count_table_rows({table.name: df}).select(
            "table_name",
            F.lit(list(JOBS).index(table) + 1).alias("job_no"),
            F.lit(get_last_commit(lake, table).attempt).alias("committed_by"),
            "row_count",
            "distinct_rows",
            F.lit(len(df.columns)).alias("column_count"),
        )

    return union_all(map(summarize_table, tables))


def count_table_rows(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` and ``distinct_rows`` per ``table_name``, treating nulls as equal."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        aliased_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
        if time_columns := [
            alias
            for alias, field in zip(aliased_df.columns, df.dtypes)
            if field in _READING_TIME_FIELDS
        ]:
            counts_df = aggregate_readings(
                aliased_df,
                aliased_df.columns,
                time_columns[0],
                F.count("*").alias("count"),
            )
        else:
            counts_df = aliased_df.groupBy(aliased_df.columns).count()
        row_count = F.zeroifnull(F.sum("count")).alias("row_count")
        return counts_df.select(
            F.lit(name).alias("table_name"),
            row_count,
            F.count("*").alias("distinct_rows"),
        )

    return union_all(count_rows(name, df) for name, df in dfs_by_name.items())

"""Purge rows that exist in the built zones only because of customers who have withdrawn consent.

A purge operates on the stored tables and needs no sensor feed. It records the customers to remove and the
commits it starts from, then reads and writes each table once. A table keeps its old files until the new ones
are complete. Incrementally maintained zones are purged by their incremental runs instead.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.consent import find_withdrawn_emails
from stridelake.operators.frames import create_literal_df
from stridelake.operators.withdrawal import (
    reduce_reading_copies,
    serials_losing_owners,
    exclude_emails,
)
from stridelake.plans import tables
from stridelake.plans.jobs import JOBS
from stridelake.plans.run import (
    Commit,
    register_committed_tables,
    get_last_commit,
    record_commit,
)
from stridelake.quality.written import Inspection, publish_inspections
from stridelake.session import run_concurrently
from stridelake.storage.lake import Lake, Table
from stridelake.storage.workspace import materialize, scratch

log = logging.getLogger(__name__)

# Email addresses removed by the latest purge.
PURGED_CUSTOMERS = Table("purged_customers", "purges/customers", "parquet")

_WITH_SHARED_COPIES = (tables.STEP_TRAINER_TRUSTED, tables.MACHINE_LEARNING_CURATED)
_EMAIL_COLUMNS = {
    tables.CUSTOMER_TRUSTED: "email",
    tables.ACCELEROMETER_TRUSTED: "user",
    tables.CUSTOMER_CURATED: "email",
    tables.MACHINE_LEARNING_CURATED: "user",
}


@dataclass(frozen=True)
class _Purge:
    """An in-progress purge and each table's pre-purge commit."""

    run_id: str
    before: dict[Table, Commit]

    def after(self, table: Table, row_count: int) -> Commit:
        """Build a table's post-purge commit, preserving the lineage between tables."""
        previous = self.before[table]
        write_id, *input_ids = (
            f"{old_id.partition('+')[0]}+{self.run_id}"
            for old_id in (previous.write_id, *previous.inputs)
        )
        return replace(
            previous,
            run_id=self.run_id,
            row_count=row_count,
            write_id=write_id,
            inputs=input_ids,
        )


def purge_withdrawn(lake: Lake, customers: DataFrame) -> DataFrame:
    """Rewrite the five zone tables to match a build without withdrawn customers, and report rows removed per table.

    ``customers`` holds all versions of the customer records. Tables with inconsistent lineage are
    rejected. If an earlier purge was interrupted, this call resumes and reports that purge instead.
    """
    with scratch():
        purge = _find_interrupted_purge(lake) or _begin_purge(lake, customers)
        if purge:
            _remove_rows(lake, purge)
            lake.folder("purges").add_record(f"{purge.run_id}-finished.json", {})

    commits_after = register_committed_tables(lake, tables.ZONE_TABLES)
    commits_before = purge.before if purge else commits_after
    counts = [
        {
            "table_name": table.name,
            "rows_before": commits_before[table].row_count,
            "rows_after": commits_after[table].row_count,
        }
        for table in commits_after
    ]
    report = create_literal_df(
        lake.spark, counts, "table_name string, rows_before bigint, rows_after bigint"
    )
    return report.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def _find_interrupted_purge(lake: Lake) -> _Purge | None:
    """Return the latest purge if it is unfinished and no build has written a table since it started."""
    purge_log = lake.folder("purges")
    run_id = f"purge-{purge_log.count('*-begun.json')}"
    start_record = purge_log.read_record(f"{run_id}-begun.json")
    if start_record is None or purge_log.has(f"{run_id}-finished.json"):
        return None
    commits_before = {
        table: Commit(**start_record[table.name]) for table in tables.ZONE_TABLES
    }
    commits = register_committed_tables(lake, tables.ZONE_TABLES)
    if any(
        commit.run_id != run_id and commit != commits_before[table]
        for table, commit in commits.items()
    ):
        return None
    log.warning(
        "finishing %s; purge again for customers who have withdrawn since it began",
        run_id,
    )
    return _Purge(run_id, commits_before)


def _begin_purge(lake: Lake, customers: DataFrame) -> _Purge | None:
    """Record and return a new purge, or return None if the zones contain no withdrawn customers."""
    commits = register_committed_tables(lake, tables.ZONE_TABLES)
    if missing := [table.name for table in tables.ZONE_TABLES if table not in commits]:
        raise ValueError(
            f"a purge needs a finished build, but these tables have no commit: {', '.join(missing)}"
        )
    write_ids = {commit.write_id for commit in commits.values()}
    if stale := [
        table.name
        for table, commit in commits.items()
        if not write_ids.issuperset(commit.inputs)
    ]:
        raise ValueError(
            f"these tables are older than their inputs; build them before a purge: {', '.join(stale)}"
        )

    trusted_emails = lake.read(tables.CUSTOMER_TRUSTED).select("email").distinct()
    withdrawn = materialize(
        find_withdrawn_emails(customers).join(trusted_emails, "email", "semi")
    )
    if withdrawn.isEmpty():
        return None
    purge_log = lake.folder("purges")
    run_id = f"purge-{purge_log.count('*-begun.json') + 1}"
    lake.stage(PURGED_CUSTOMERS, withdrawn)
    purge_log.add_record(
        f"{run_id}-begun.json",
        {table.name: asdict(commit) for table, commit in commits.items()},
    )
    return _Purge(run_id, commits)


def _remove_rows(lake: Lake, purge: _Purge) -> None:
    lake.register(PURGED_CUSTOMERS, "email string")
    withdrawn = lake.read(PURGED_CUSTOMERS)
    for table in tables.ZONE_TABLES:
        if get_last_commit(lake, table) is None:
            _commit_replaced_table(lake, purge, table)
    pending = {
        table: lake.read(table)
        for table, commit in purge.before.items()
        if get_last_commit(lake, table) == commit
    }
    for table, df in pending.items():
        if email_column := _EMAIL_COLUMNS.get(table):
            pending[table] = exclude_emails(df, withdrawn, email_column)

    # Step reading copy counts are derived from the curated customers, so that table must be purged last.
    if shared_tables := [table for table in _WITH_SHARED_COPIES if table in pending]:
        serials = materialize(
            serials_losing_owners(lake.read(tables.CUSTOMER_CURATED), withdrawn)
        )
        pending |= {
            table: reduce_reading_copies(pending[table], serials)
            for table in shared_tables
        }
    rewrites = {
        table: partial(_rewrite_table, lake, purge, table, df)
        for table, df in pending.items()
    }
    rewrite_curated_customers = rewrites.pop(tables.CUSTOMER_CURATED, lambda: None)
    run_concurrently(lake.spark, *rewrites.values())
    rewrite_curated_customers()


def _rewrite_table(lake: Lake, purge: _Purge, table: Table, rows: DataFrame) -> None:
    inspection = Inspection(table, JOBS[table].quality_context, rows)
    lake.stage(table, inspection.rows)
    record_commit(lake, table, purge.after(table, inspection.results()[0]["row_count"]))
    publish_inspections(lake, [inspection], f"{purge.run_id}/{table.name}")


def _commit_replaced_table(lake: Lake, purge: _Purge, table: Table) -> None:
    """Commit a table whose files were replaced just before the purge was interrupted."""
    if lake.may_be_torn(table):
        raise ValueError(
            f"{table.name} was lost while its files were switched; build again without the withdrawn"
        )
    row_count = lake.spark.read.text(lake.path(table.folder)).count()
    record_commit(lake, table, purge.after(table, row_count))

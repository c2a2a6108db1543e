"""Apply consent withdrawals to incrementally refreshed zone tables.

When a customer withdraws consent, every stored row matching their email or one of their trainers' serial
numbers is deleted. The same run then reinserts the rows that belong to a shared trainer's remaining owners.
Deleting by key is idempotent, so an interrupted run is safe to resume.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.consent import find_withdrawn_emails
from stridelake.operators.frames import union_all
from stridelake.operators.joins import lookup
from stridelake.plans import tables
from stridelake.session import run_concurrently
from stridelake.storage.kept import IncrementalTable
from stridelake.storage.lake import Table
from stridelake.streaming.pairing import PENDING_MOTION, PENDING_STEPS
from stridelake.streaming.runs import Run

# Consent change log: one row per email and serial number for each run in which consent was withdrawn or restored.
WITHDRAWALS = Table("consent_withdrawals", "customer/withdrawals", "parquet")
WITHDRAWALS_DDL = "email string, withdrew boolean, serialnumber string, run_no int"

# For each table, the columns that identify the data subject, by key type (email or serial number).
_SUBJECT_COLUMNS = {
    tables.CUSTOMER_TRUSTED: {"email": "email"},
    tables.ACCELEROMETER_TRUSTED: {"email": "user"},
    tables.CUSTOMER_CURATED: {"email": "email"},
    tables.STEP_TRAINER_TRUSTED: {"serialnumber": "serialnumber"},
    tables.MACHINE_LEARNING_CURATED: {"email": "user", "serialnumber": "serialnumber"},
    PENDING_MOTION: {"email": "user"},
    PENDING_STEPS: {"serialnumber": "serialnumber"},
}


def record_consent_changes(run: Run, customers: DataFrame) -> None:
    """Stage changes for customers who withdrew or restored consent, given all customer rows ingested so far."""
    current = find_withdrawn_emails(customers).withColumn("withdrew", F.lit(True))
    previous = _get_withdrawn_emails(run.earlier(WITHDRAWALS)).withColumn(
        "had_withdrawn", F.lit(True)
    )
    changes = (
        current.join(previous, "email", "full")
        .fillna(False)
        .filter("withdrew != had_withdrawn")
        .drop("had_withdrawn")
    )
    serials = (
        run.earlier(tables.CUSTOMER_CURATED).select("email", "serialnumber").distinct()
    )
    run.add(WITHDRAWALS, changes.join(serials, "email", "left"), numbered=True)


def get_eligible_customers(
    run: Run, existing_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return new rows for customers who are not withdrawn, plus existing rows for those who restored consent."""
    if not run.has_added(WITHDRAWALS):
        return new_rows
    withdrawn = _get_withdrawn_emails(
        run.earlier(WITHDRAWALS).union(run.added(WITHDRAWALS))
    )
    reconsented = run.added(WITHDRAWALS).filter("NOT withdrew").select("email")
    return union_all(
        [
            lookup(new_rows, withdrawn, "email", "anti"),
            lookup(existing_rows, reconsented, "email", "semi"),
        ]
    )


def get_retained_rows(run: Run, table: Table) -> DataFrame:
    """Return the table's rows from previous runs, excluding those this run deletes."""
    rows = run.earlier(table)
    for key_type, column in (
        _SUBJECT_COLUMNS[table].items() if run.has_added(WITHDRAWALS) else ()
    ):
        rows = lookup(
            rows, _get_newly_withdrawn_keys(run, key_type).toDF(column), column, "anti"
        )
    return rows


def split_owners(run: Run, curated_customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split curated customers into those whose trainer readings are retained and those needing them reinserted."""
    if not run.has_added(WITHDRAWALS):
        return curated_customers, curated_customers.limit(0)
    serials = _get_newly_withdrawn_keys(run, "serialnumber")
    return lookup(curated_customers, serials, "serialnumber", "anti"), lookup(
        curated_customers, serials, "serialnumber", "semi"
    )


def purge(run: Run) -> None:
    """Delete the stored rows of customers who withdrew consent in a committed run.

    Publishing the staged withdrawals marks the purge as complete.
    """
    if (
        run.has_added(WITHDRAWALS)
        and run.number > 1
        and not run.added(WITHDRAWALS).filter("withdrew").isEmpty()
    ):
        delete_tasks = (
            partial(
                IncrementalTable(run.lake, table).remove,
                partial(_flag_rows_for_deletion, run, table),
            )
            for table in _SUBJECT_COLUMNS
        )
        run_concurrently(run.lake.spark, *delete_tasks)
    run.deliver(WITHDRAWALS)


def _get_withdrawn_emails(changes: DataFrame) -> DataFrame:
    latest = changes.groupBy("email").agg(
        F.max_by("withdrew", "run_no").alias("withdrew")
    )
    return latest.filter("withdrew").select("email")


def _get_newly_withdrawn_keys(run: Run, key_type: str) -> DataFrame:
    return run.added(WITHDRAWALS).filter("withdrew").select(key_type)


def _flag_rows_for_deletion(run: Run, table: Table, rows: DataFrame) -> DataFrame:
    for key_type, column in _SUBJECT_COLUMNS[table].items():
        withdrawn_keys = (
            _get_newly_withdrawn_keys(run, key_type)
            .distinct()
            .withColumn(f"by_{key_type}", F.lit(True))
        )
        rows = lookup(
            rows.withColumn(key_type, F.col("row")[column]),
            withdrawn_keys,
            key_type,
            "left",
        )
    return rows.withColumn(
        "goes",
        F.coalesce(
            *(f"by_{key_type}" for key_type in _SUBJECT_COLUMNS[table]), F.lit(False)
        ),
    )

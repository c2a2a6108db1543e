"""Incrementally append to all five zone tables so that they match a full rebuild.

Additional input never removes rows from a zone table, so each run only computes each table's delta;
see :mod:`stridelake.streaming.growth`. Every input line is parsed once. Earlier readings are read
back from Parquet: by sender to join with new customer rows, and by time for pairing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER, Feed
from stridelake.operators import zones
from stridelake.operators.frames import create_literal_df, union_all
from stridelake.operators.joins import prefilter_by_key, repeat_evenly, find_new_rows
from stridelake.plans import tables
from stridelake.session import run_concurrently
from stridelake.sources.new_keys import promote_keys_to_columns, find_undeclared_keys
from stridelake.storage.kept import IncrementalTable
from stridelake.storage.lake import Lake, Table
from stridelake.streaming import withdrawals
from stridelake.streaming.growth import (
    SENDER_SLOT,
    TableDelta,
    compute_join_delta,
    sender_slot,
)
from stridelake.streaming.pairing import (
    PAIRING_TABLES,
    PENDING_MOTION,
    PENDING_STEPS,
    add_pairs,
)
from stridelake.streaming.runs import MultiplexedStream, Run, maintain_tables
from stridelake.streaming.zones import STEP_TRAINER_DISTINCT

TARGET_FILE_BYTES = 128 * 2**20

# Retain every parsed row, matched or not: a later customer row may produce a first or additional match
# for any earlier reading.
LANDED = {
    feed: Table(
        f"landed_{feed.name}",
        f"state/landed_{feed.name}",
        "parquet",
        sorted_by=SENDER_SLOT,
    )
    for feed in FEEDS
}

_SENDER_COLUMNS = {
    CUSTOMER: "email",
    ACCELEROMETER: "user",
    STEP_TRAINER: "serialnumber",
}

_TABLE_SCHEMAS = {
    tables.CUSTOMER_TRUSTED: CUSTOMER.ddl,
    tables.ACCELEROMETER_TRUSTED: ACCELEROMETER.ddl,
    tables.CUSTOMER_CURATED: CUSTOMER.ddl,
    tables.STEP_TRAINER_TRUSTED: STEP_TRAINER.ddl,
    **PAIRING_TABLES,
    **{table: f"{feed.ddl}, {SENDER_SLOT} bigint" for feed, table in LANDED.items()},
    withdrawals.WITHDRAWALS: withdrawals.WITHDRAWALS_DDL,
}

_COMPACTION_DDL = (
    "table_name string, files_before bigint, files_after bigint, bytes_after bigint"
)


def refresh_zones(
    lake: Lake,
    feeds: Mapping[Feed, DataFrame],
    every: str | None = None,
    without_withdrawn: bool = False,
) -> StreamingQuery:
    """Incrementally update the five zone tables from the three feed streams.

    Undeclared keys in the customer and step streams become columns of their trusted tables.
    ``without_withdrawn`` purges customers who withdraw consent and restores those who consent again.
    Once a lake has recorded a withdrawal, this stays enabled regardless of the flag.
    """
    landing = MultiplexedStream(
        {
            LANDED[feed]: feeds[feed].withColumn(
                SENDER_SLOT, sender_slot(_SENDER_COLUMNS[feed])
            )
            for feed in FEEDS
        }
    )
    purges = without_withdrawn or bool(
        lake.folder(withdrawals.WITHDRAWALS.folder).data_sizes()
    )
    stage_batch = partial(_refresh_batch, landing, purges)
    return maintain_tables(
        lake,
        "zone_refresh",
        landing.stream(),
        _TABLE_SCHEMAS,
        stage_batch,
        every,
        after_commit=withdrawals.purge,
    )


def compact_lake(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact small files in all incremental tables and return statistics per ``table_name``. Call between runs."""
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    incremental_tables = [
        table
        for table in (*_TABLE_SCHEMAS, STEP_TRAINER_DISTINCT)
        if IncrementalTable(lake, table).attach()
    ]
    compactions = run_concurrently(
        lake.spark,
        *(
            partial(IncrementalTable(lake, table).compact, target_bytes)
            for table in incremental_tables
        ),
    )
    report = [
        {"table_name": table.name, **asdict(compaction)}
        for table, compaction in zip(incremental_tables, compactions)
    ]
    return create_literal_df(lake.spark, report, _COMPACTION_DDL)


def _refresh_batch(
    landing: MultiplexedStream, purges: bool, run: Run, rows: DataFrame
) -> None:
    run.add_bundle(landing, rows)
    customers_delta, motion_delta, steps_delta = (
        TableDelta(
            run.earlier(table), run.added(table), _SENDER_COLUMNS[feed], SENDER_SLOT
        )
        for feed, table in LANDED.items()
    )
    if purges:
        withdrawals.record_consent_changes(
            run, union_all([customers_delta.old, customers_delta.new])
        )

    trusted_delta = _add_trusted(run, customers_delta)
    new_motion_df = run.add(
        PENDING_MOTION,
        compute_join_delta(
            zones.weighted_motion, motion_delta, trusted_delta, run.number
        ).drop(SENDER_SLOT),
    )
    owners_delta = _add_curated(
        run, trusted_delta.old.union(trusted_delta.new), new_motion_df
    )
    new_steps_df = run.add(
        PENDING_STEPS,
        compute_join_delta(
            zones.weighted_steps, steps_delta, owners_delta, run.number
        ).drop(SENDER_SLOT),
    )
    run_concurrently(
        run.lake.spark,
        lambda: add_pairs(
            run,
            withdrawals.get_retained_rows(run, PENDING_STEPS),
            withdrawals.get_retained_rows(run, PENDING_MOTION),
        ),
        lambda: run.add(
            tables.ACCELEROMETER_TRUSTED, repeat_evenly(new_motion_df, new_motion_df)
        ),
        lambda: _add_with_schema_evolution(
            run,
            tables.STEP_TRAINER_TRUSTED,
            repeat_evenly(new_steps_df, new_steps_df),
            steps_delta.new,
        ),
    )


def _add_trusted(run: Run, customers_delta: TableDelta) -> TableDelta:
    consenting_df = zones.trusted_customers(
        withdrawals.get_eligible_customers(
            run, customers_delta.old, customers_delta.new
        )
    ).drop(SENDER_SLOT)
    new_df = _add_with_schema_evolution(
        run, tables.CUSTOMER_TRUSTED, consenting_df, customers_delta.new
    )
    old_df = withdrawals.get_retained_rows(run, tables.CUSTOMER_TRUSTED)
    return TableDelta(
        old_df.select(CUSTOMER.columns), new_df.select(CUSTOMER.columns), "email"
    )


def _add_curated(
    run: Run, trusted_df: DataFrame, new_motion_df: DataFrame
) -> TableDelta:
    """Stage newly curated customers and return the delta of device owners.

    Checking ``new_motion_df`` is sufficient: the user appears there whether the customer row or its first
    reading arrived last.
    """
    old_df = withdrawals.get_retained_rows(run, tables.CUSTOMER_CURATED)
    active_df = zones.curated_customers(
        prefilter_by_key(trusted_df, "email", new_motion_df, "user"), new_motion_df
    )
    new_df = run.add(
        tables.CUSTOMER_CURATED,
        find_new_rows(
            active_df, prefilter_by_key(old_df, "email", new_motion_df, "user")
        ),
    )
    unaffected_df, affected_df = withdrawals.split_owners(run, old_df)
    return TableDelta(unaffected_df, new_df.union(affected_df), "serialnumber")


def _add_with_schema_evolution(
    run: Run, table: Table, rows: DataFrame, landed_df: DataFrame
) -> DataFrame:
    """Stage rows with a column for every undeclared key that is already in the table or appears in ``landed_df``."""
    existing_keys = set(run.earlier(table).columns) - set(rows.columns)
    return run.add(
        table,
        promote_keys_to_columns(
            rows, sorted({*existing_keys, *find_undeclared_keys(landed_df)})
        ),
    )

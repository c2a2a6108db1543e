"""Incrementally join step trainer and accelerometer readings, whose matches may arrive arbitrarily late.

Readings can never be expired, so they are buffered in tables rather than in a state store. The tables are
sorted by time, and each run reads only the time ranges in which it adds readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stridelake.feeds import ACCELEROMETER, STEP_TRAINER, Feed
from stridelake.operators.zones import PAIR_DDL, paired_copies
from stridelake.plans.tables import MACHINE_LEARNING_CURATED
from stridelake.storage.lake import Table
from stridelake.streaming.growth import TableDelta, compute_join_delta
from stridelake.streaming.runs import Run

# Buffered trusted readings. ``copies`` is the number of occurrences of a reading that its run added.
PENDING_STEPS = Table(
    "waiting_steps",
    "state/waiting_steps",
    "parquet",
    sorted_by=STEP_TRAINER.time_column,
)
PENDING_MOTION = Table(
    "waiting_motion",
    "state/waiting_motion",
    "parquet",
    sorted_by=ACCELEROMETER.time_column,
)

PAIRING_TABLES = {
    PENDING_STEPS: f"{STEP_TRAINER.ddl}, copies bigint",
    PENDING_MOTION: f"{ACCELEROMETER.ddl}, copies bigint",
    MACHINE_LEARNING_CURATED: f"{PAIR_DDL}, run_no int",
}


def add_pairs(run: Run, old_steps_df: DataFrame, old_motion_df: DataFrame) -> None:
    """Add to ``machine_learning_curated`` the pairs that the run's waiting readings complete."""

    def build_delta(feed: Feed, table: Table, old_df: DataFrame) -> TableDelta:
        columns = [*feed.columns, "copies"]
        return TableDelta(
            old_df.select(columns),
            run.added(table).select(columns),
            feed.time_column,
            table.sorted_by,
        )

    steps_delta = build_delta(STEP_TRAINER, PENDING_STEPS, old_steps_df)
    motion_delta = build_delta(ACCELEROMETER, PENDING_MOTION, old_motion_df)
    # New rows on the right side are shuffled twice, so put the narrower step readings there.
    pairs_df = compute_join_delta(
        lambda motion_df, steps_df: paired_copies(steps_df, motion_df),
        motion_delta,
        steps_delta,
        run.number,
    )
    run.add(MACHINE_LEARNING_CURATED, pairs_df, numbered=True)

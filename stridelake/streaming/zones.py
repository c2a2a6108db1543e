"""Streaming queries that populate the zone tables.

Sessions arrive days late and must not be dropped, so no watermarks are used. State that scales with
the number of customers lives in Spark's state store. State that scales with the number of readings is
stored in tables sorted by event time: each micro-batch scans only the minutes its readings cover, and
its joins and aggregations handle hot keys the same way as in a batch job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.operators import zones
from stridelake.operators.joins import salted_join, find_new_rows
from stridelake.plans import tables
from stridelake.storage.lake import Lake, Table
from stridelake.storage.workspace import materialize, scratch
from stridelake.streaming.growth import TableDelta
from stridelake.streaming.pairing import (
    PAIRING_TABLES,
    PENDING_MOTION,
    PENDING_STEPS,
    add_pairs,
)
from stridelake.streaming.runs import MultiplexedStream, Run, maintain_tables
from stridelake.streaming.sinks import with_disk_state_store

STEP_TRAINER_DISTINCT = Table(
    "step_trainer_distinct",
    "step_trainer/distinct",
    "parquet",
    sorted_by=STEP_TRAINER.time_column,
)


def stream_trusted_motion(
    lake: Lake,
    motion: DataFrame,
    trusted_customers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream of readings to ``accelerometer_trusted``, given the stored trusted customers.

    A batch meets only the customers who sent in it. Its readings are shuffled only if even those are too
    many to broadcast.
    """
    table = tables.ACCELEROMETER_TRUSTED

    def stage_batch(run: Run, batch_df: DataFrame) -> None:
        with scratch():
            active_emails = materialize(
                zones.filter_customers_with_readings(
                    trusted_customers.select("email"), batch_df
                )
            )
            run.add(table, zones.trusted_motion(batch_df, active_emails))

    projected = motion.select([motion[name] for name in ACCELEROMETER.columns])
    return maintain_tables(
        lake, table.name, projected, {table: projected.schema}, stage_batch, every
    )


def stream_curated_customers(
    lake: Lake,
    customers: DataFrame,
    motion: DataFrame,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each consenting customer row to ``customer_curated`` once both it and a matching reading have arrived.

    Every micro-batch commits every state partition, so the default is one partition per core. Set
    ``state_partitions`` if the cluster will scale up after the query first starts.
    """
    trusted_customers = _deduplicate_stream(
        zones.trusted_customers(customers).select(CUSTOMER.columns)
    )
    active_emails = _deduplicate_stream(motion.select(motion["user"].alias("email")))
    num_partitions = state_partitions or lake.spark.sparkContext.defaultParallelism
    curated_customers = with_disk_state_store(
        salted_join(trusted_customers, active_emails, "email"), num_partitions
    )
    return _append(lake, tables.CUSTOMER_CURATED, curated_customers, every)


def stream_paired_readings(
    lake: Lake,
    steps: DataFrame,
    motion: DataFrame,
    trusted_customers: DataFrame,
    curated_customers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Filter two sensor streams by the stored customers and append their pairs to ``machine_learning_curated``.

    A pair is appended by the run that brings the later of its two readings.
    """
    filtered_streams = MultiplexedStream(
        {
            PENDING_MOTION: zones.weighted_motion(
                motion.select(ACCELEROMETER.columns), trusted_customers
            ),
            PENDING_STEPS: zones.weighted_steps(
                steps.select(STEP_TRAINER.columns), curated_customers
            ),
        }
    )

    def stage_batch(run: Run, batch_df: DataFrame) -> None:
        run.add_bundle(filtered_streams, batch_df)
        add_pairs(run, run.earlier(PENDING_STEPS), run.earlier(PENDING_MOTION))

    return maintain_tables(
        lake,
        "paired_readings",
        filtered_streams.stream(),
        PAIRING_TABLES,
        stage_batch,
        every,
    )


def stream_distinct_steps(
    lake: Lake, steps: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append step readings to ``step_trainer_distinct``, dropping duplicates no matter how late they arrive."""
    table = STEP_TRAINER_DISTINCT

    def stage_batch(run: Run, batch_df: DataFrame) -> None:
        with scratch():
            new_rows = batch_df.distinct()
            if run.number > 1:
                delta = TableDelta(
                    run.earlier(table),
                    materialize(new_rows),
                    table.sorted_by,
                    table.sorted_by,
                )
                new_rows = find_new_rows(delta.new, delta.old_matching(delta))
            run.add(table, new_rows)

    projected = steps.select(STEP_TRAINER.columns)
    return maintain_tables(
        lake, "distinct_steps", projected, {table: STEP_TRAINER.ddl}, stage_batch, every
    )


def _append(
    lake: Lake, table: Table, stream: DataFrame, every: str | None
) -> StreamingQuery:
    return maintain_tables(
        lake,
        table.name,
        stream,
        {table: stream.schema},
        lambda run, batch_df: run.add(table, batch_df),
        every,
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication has no partial aggregation, so each Arrow batch is deduplicated first.
    A high-volume user then sends one row per batch to the state store instead of one per reading.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()

"""Helpers for starting streaming queries that are checkpointed in the lake.

Every job in this package takes a trigger interval, ``every``. None processes the available data and then
stops, like a scheduled job; an interval such as ``"1 minute"`` keeps the stream running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.storage.lake import Lake, Table

# State that cannot be evicted by a watermark must be stored on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Marker file in a table's folder that identifies the stream that writes the table. Readers ignore it.
_CLAIM_RECORD = "_STREAM"


class CheckpointConflict(ValueError):
    """Raised when a stream's checkpoint does not match its output table, which would lose or duplicate rows."""


def start_batch_stream(
    lake: Lake,
    stream_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_tables: Sequence[Table],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its 1-based run number.

    The checkpoint records a run's input files before they are processed. On restart, an unfinished run is
    replayed with the same rows and run number, so ``process_batch`` must write ``output_tables``
    idempotently, keyed by run number.
    """
    _claim_tables(lake, stream_name, output_tables)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", lake.path(f"checkpoints/{stream_name}")
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    ).start()


def with_disk_state_store(stream: DataFrame, num_partitions: int) -> DataFrame:
    """Return the stream in a new session configured with ``num_partitions`` state partitions.

    The partition count is fixed once the stream is checkpointed. State is stored in RocksDB unless the
    caller's session configures another provider. The caller's session is not modified.
    """
    spark = stream.sparkSession
    view_name = f"stream_{uuid4().hex}"
    stream_session = spark.newSession()
    for key, value in {
        **ROCKSDB_STATE_SETTINGS,
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }.items():
        if key in ROCKSDB_STATE_SETTINGS or stream_session.conf.isModifiable(key):
            stream_session.conf.set(key, value)
    stream.createGlobalTempView(view_name)
    try:
        return stream_session.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _claim_tables(lake: Lake, stream_name: str, output_tables: Sequence[Table]) -> None:
    """Validate the tables' ownership markers against the stream's checkpoint, and claim any unowned tables."""
    checkpoints = lake.folder("checkpoints")
    claims = {
        table: lake.folder(table.folder).read_record(_CLAIM_RECORD)
        for table in output_tables
    }
    for table, claim in claims.items():
        if claim and claim["stream"] != stream_name:
            raise CheckpointConflict(
                f"{table.name} is kept by the stream {claim['stream']}"
            )
        if claim and not checkpoints.count(stream_name):
            raise CheckpointConflict(
                f"the checkpoint that {table.name} was written with is gone"
            )
        if not claim and checkpoints.count(f"{stream_name}/offsets/*"):
            raise CheckpointConflict(
                f"{table.name} was replaced since the stream {stream_name} last wrote it"
            )
    lake.folder(f"checkpoints/{stream_name}").create()
    for table in output_tables:
        if not claims[table]:
            lake.folder(table.folder).add_record(_CLAIM_RECORD, {"stream": stream_name})

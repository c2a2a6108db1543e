"""Apply the two consent filters to newly landed rows only. Rows from earlier runs are never re-evaluated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.feeds import ACCELEROMETER, CUSTOMER
from stridelake.operators.zones import trusted_customers, trusted_motion
from stridelake.plans.tables import ACCELEROMETER_TRUSTED, CUSTOMER_TRUSTED
from stridelake.sources.new_keys import promote_keys_to_columns, find_undeclared_keys
from stridelake.storage.lake import Lake
from stridelake.streaming.runs import Run, maintain_tables


def append_trusted_customers(
    lake: Lake, customer_stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append consenting customers from a stream to ``customer_trusted``, tagged with their ``run_no``."""

    def stage_batch(run: Run, batch_df: DataFrame) -> None:
        run.add(
            CUSTOMER_TRUSTED,
            promote_keys_to_columns(
                trusted_customers(batch_df), find_undeclared_keys(batch_df)
            ),
            numbered=True,
        )

    table_schemas = {CUSTOMER_TRUSTED: f"{CUSTOMER.ddl}, run_no int"}
    return maintain_tables(
        lake, "new_customers", customer_stream, table_schemas, stage_batch, every
    )


def append_trusted_motion(
    lake: Lake, motion_stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream of readings to ``accelerometer_trusted``, judged by ``customer_trusted`` as it is at each run."""

    def stage_batch(run: Run, batch_df: DataFrame) -> None:
        run.add(
            ACCELEROMETER_TRUSTED,
            trusted_motion(batch_df, lake.read(CUSTOMER_TRUSTED)),
            numbered=True,
        )

    table_schemas = {ACCELEROMETER_TRUSTED: f"{ACCELEROMETER.ddl}, run_no int"}
    return maintain_tables(
        lake, "new_motion", motion_stream, table_schemas, stage_batch, every
    )


def update_trusted_zone(
    lake: Lake, customer_stream: DataFrame, motion_stream: DataFrame
) -> None:
    """Run both filters once, customers first, so that readings are checked against newly landed consent."""
    append_trusted_customers(lake, customer_stream).awaitTermination()
    append_trusted_motion(lake, motion_stream).awaitTermination()

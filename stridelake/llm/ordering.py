"""Globally ordered cumulative sums without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from stridelake.operators.joins import lookup
from stridelake.storage.workspace import materialize


def exclusive_cumsum(value: Column | str, window: WindowSpec) -> Column:
    """Return the sum of ``value`` over the preceding rows in the window, or 0 for the first row."""
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def with_exclusive_cumsum(
    df: DataFrame, output_col: str, value: Column, *order_by: Column
) -> DataFrame:
    """Add a column with the sum of ``value`` over all preceding rows.

    Only the per-partition subtotals are shuffled to a single task.
    """
    # Each job resamples the range boundaries, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotals = partitioned_df.groupBy("_range").agg(F.sum(value).alias("_subtotal"))
    offsets = subtotals.select(
        "_range",
        exclusive_cumsum("_subtotal", Window.orderBy("_range")).alias("_offset"),
    )
    local_cumsum = exclusive_cumsum(
        value, Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        lookup(partitioned_df, offsets, "_range")
        .withColumn(output_col, F.col("_offset") + local_cumsum)
        .drop("_range", "_offset")
    )

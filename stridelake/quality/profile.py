"""Column-level table profiling: null counts, distinct counts and value ranges.

Rows are pre-aggregated by column and value, so neither skewed values nor high-cardinality columns
produce large groups, and the distinct counts are exact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from stridelake.functions.readings import is_finite
from stridelake.operators import zones
from stridelake.operators.frames import create_literal_df, union_all
from stridelake.operators.joins import pair_on
from stridelake.plans import tables
from stridelake.storage.workspace import materialize


def profile_tables(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``distinct_count`` for each ``table_name`` and ``column_name``.

    ``min_value`` and ``max_value`` are computed over finite values for numeric columns, and over
    value lengths for all other columns.
    """
    return _summarize_columns(
        union_all(
            _count_column_values(df, df.columns, {name: F.lit(1)})
            for name, df in dfs_by_table.items()
        )
    )


def profile_zones(
    customers_df: DataFrame, motion_df: DataFrame, steps_df: DataFrame
) -> DataFrame:
    """Compute the :func:`profile_tables` metrics for the five zone tables directly from the landing tables.

    Duplicate readings and the paired table are never materialized. A reading appears in the paired table
    once per row of the other feed with the same timestamp, so it is counted for both tables in one pass.
    """
    trusted_df = zones.trusted_customers(customers_df)
    curated_df = materialize(zones.curated_customers(trusted_df, motion_df))
    trusted_motion_df = materialize(zones.weighted_motion(motion_df, trusted_df))
    trusted_steps_df = materialize(zones.weighted_steps(steps_df, curated_df))
    timestamp_counts_df = materialize(
        zones.count_copies_per_timestamp(trusted_steps_df, trusted_motion_df)
    )
    paired_table_name = tables.MACHINE_LEARNING_CURATED.name

    def count_sensor_values(
        table_name: str,
        readings_df: DataFrame,
        time_col: str,
        count_col: str,
        match_count_col: str,
    ) -> DataFrame:
        counts = F.col(count_col).alias("copies"), F.nullifzero(match_count_col).alias(
            match_count_col
        )
        timestamps_df = timestamp_counts_df.filter(F.col(count_col) > 0).select(
            F.col("instant").alias(time_col), *counts
        )
        null_time_df = readings_df.filter(F.isnull(time_col))
        joined_df = union_all(
            [
                pair_on(
                    readings_df, timestamps_df.drop("copies"), [time_col], time=time_col
                ),
                null_time_df,
            ]
        )
        weights = {
            table_name: F.col("copies"),
            paired_table_name: F.col("copies") * F.col(match_count_col),
        }
        # Reuse the existing counts for timestamps, which make up most of the distinct values.
        time_values_df = union_all(
            [timestamps_df, null_time_df.select(time_col, "copies")]
        ).select(
            F.lit(time_col).alias("_name"),
            time_col,
            F.array(*weights.values()).alias("_copies"),
        )
        other_values_df = _count_column_values(
            joined_df, readings_df.drop(time_col, "copies").columns, weights
        )
        return union_all(
            [
                _unpivot_table_counts(time_values_df, [time_col], list(weights)),
                other_values_df,
            ]
        )

    value_counts = [
        _count_column_values(
            trusted_df, trusted_df.columns, {tables.CUSTOMER_TRUSTED.name: F.lit(1)}
        ),
        _count_column_values(
            curated_df, curated_df.columns, {tables.CUSTOMER_CURATED.name: F.lit(1)}
        ),
        count_sensor_values(
            tables.ACCELEROMETER_TRUSTED.name,
            trusted_motion_df,
            "timestamp",
            "motion_rows",
            "step_rows",
        ),
        count_sensor_values(
            tables.STEP_TRAINER_TRUSTED.name,
            trusted_steps_df,
            "sensorreadingtime",
            "step_rows",
            "motion_rows",
        ),
    ]
    # The paired table keeps only the step reading's time column.
    return _summarize_columns(union_all(value_counts)).filter(
        (F.col("table_name") != paired_table_name)
        | (F.col("column_name") != "timestamp")
    )


def _count_column_values(
    df: DataFrame, columns: list[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Return the ``size`` and per-table count (``copies``) of each distinct value in each column.

    ``weights`` maps each table name to the number of times a row occurs in that table, or null if it is absent.
    """
    column_name = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in columns)
    )
    grouped = df.groupingSets([[column] for column in columns], *columns)
    counts_df = grouped.agg(
        column_name.alias("_name"),
        F.array(*map(F.sum, weights.values())).alias("_copies"),
    )
    return _unpivot_table_counts(counts_df, columns, list(weights))


def _unpivot_table_counts(
    counts_df: DataFrame, columns: list[str], table_names: list[str]
) -> DataFrame:
    """Unpivot the per-table ``_copies`` of each value of column ``_name`` into the :func:`_count_column_values` format.

    Every column also gets a zero-count row, so it still appears in the report when its table is empty.
    """
    sizes_df = counts_df.select(
        F.col("_name").alias("column_name"),
        F.coalesce(
            *(_value_or_length(counts_df.schema[column]) for column in columns)
        ).alias("size"),
        F.explode(F.map_from_arrays(F.lit(table_names), "_copies")).alias(
            "table_name", "copies"
        ),
    )
    placeholder_rows = (
        {"table_name": name, "column_name": column, "copies": 0}
        for name in table_names
        for column in columns
    )
    placeholder_df = create_literal_df(
        counts_df.sparkSession,
        placeholder_rows,
        "table_name string, column_name string, copies bigint",
    )
    return union_all([sizes_df.filter("copies IS NOT NULL"), placeholder_df])


def _value_or_length(field: StructField) -> Column:
    column = F.col(field.name)
    return (
        column if isinstance(field.dataType, NumericType) else F.length(column)
    ).cast("double")


def _summarize_columns(value_counts_df: DataFrame) -> DataFrame:
    finite_size = F.when(is_finite("size"), F.col("size"))
    return value_counts_df.groupBy("table_name", "column_name").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(F.isnull("size"), F.col("copies")).otherwise(0)).alias(
            "null_count"
        ),
        F.count("size").alias("distinct_count"),
        F.min(finite_size).alias("min_value"),
        F.max(finite_size).alias("max_value"),
    )

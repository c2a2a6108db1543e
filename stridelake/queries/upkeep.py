"""Incremental lake maintenance: consent purges, schema evolution, quality logs, compaction and model backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.quoting import column
from stridelake.models import backtest
from stridelake.operators.frames import union_all
from stridelake.operators.zones import PAIR_COLUMNS
from stridelake.plans import tables
from stridelake.plans.run import count_table_rows
from stridelake.quality.written import QUALITY_LOG
from stridelake.queries.deliveries import FORTNIGHTLY, Schedule, run_scheduled_refreshes
from stridelake.queries.lakes import create_empty_lake
from stridelake.sources.dataset import Dataset
from stridelake.storage.kept import IncrementalTable
from stridelake.storage.lake import Lake, Table
from stridelake.storage.workspace import materialize
from stridelake.streaming.refresh import TARGET_FILE_BYTES, compact_lake

# The column that identifies the data subject (customer or device) in each zone table.
_SUBJECT_COLUMNS = dict(
    zip(tables.ZONE_TABLES, ("email", "user", "email", "serialnumber", "user"))
)


def incremental_consent_purge(
    spark: SparkSession, data_dir: str, runs: Schedule = FORTNIGHTLY
) -> DataFrame:
    """Count rows per table and subject after each refresh run, purging customers who withdraw consent."""
    lake, run_counts = create_empty_lake(spark), []
    for run_no in run_scheduled_refreshes(
        Dataset(spark, data_dir), lake, runs, without_withdrawn=True
    ):
        subjects_df = union_all(
            lake.read(table).select(
                F.lit(table.name).alias("table_name"),
                F.col(subject_col).alias("subject"),
            )
            for table, subject_col in _SUBJECT_COLUMNS.items()
        )
        grouped = subjects_df.groupBy(
            F.lit(run_no).alias("run_no"), "table_name", "subject"
        )
        run_counts.append(materialize(grouped.agg(F.count("*").alias("row_count"))))
    return union_all(run_counts)


def lake_new_keys(
    spark: SparkSession, data_dir: str, runs: Schedule = FORTNIGHTLY
) -> DataFrame:
    """Count values per trainer in the columns that undeclared JSON keys add to the trusted customer and step tables."""
    lake = create_empty_lake(spark)
    list(run_scheduled_refreshes(Dataset(spark, data_dir), lake, runs, new_keys=True))
    return union_all(
        _count_new_column_values(lake, table)
        for table in (tables.CUSTOMER_TRUSTED, tables.STEP_TRAINER_TRUSTED)
    )


def incremental_quality_log(
    spark: SparkSession, data_dir: str, runs: Schedule = FORTNIGHTLY
) -> DataFrame:
    """Return the check results, null counts and value ranges logged for the rows each zone job appended per run."""
    lake = create_empty_lake(spark)
    list(run_scheduled_refreshes(Dataset(spark, data_dir), lake, runs))
    return lake.read(QUALITY_LOG).drop("writer", "published_at")


def zone_compaction(
    spark: SparkSession,
    data_dir: str,
    runs: Schedule = FORTNIGHTLY,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the zone tables after every run except the first, and report row and file counts per table."""
    lake, reports = create_empty_lake(spark), []
    for run_no in run_scheduled_refreshes(Dataset(spark, data_dir), lake, runs):
        if run_no > 1:
            files_df = compact_lake(lake, target_bytes)
            counts_df = count_table_rows(
                {
                    table.name: lake.read(table).drop("run_no")
                    for table in tables.ZONE_TABLES
                }
            )
            reports.append(
                materialize(
                    counts_df.join(files_df, "table_name").select(
                        F.lit(run_no).alias("run_no"), "*"
                    )
                )
            )
    return union_all(reports)


def incremental_model_backtest(
    spark: SparkSession, data_dir: str, runs: Schedule = FORTNIGHTLY
) -> DataFrame:
    """Predict distance for each run's new examples using the model trained after the previous run."""
    lake = create_empty_lake(spark)
    for run_no in run_scheduled_refreshes(Dataset(spark, data_dir), lake, runs):
        backtest.score_run(lake, run_no)
        if run_no <= len(runs):
            backtest.train_after_run(lake, run_no)
    return lake.read(backtest.PREDICTIONS).select(
        *PAIR_COLUMNS, "run_no", "trained_on", "predicted_distance"
    )


def _count_new_column_values(lake: Lake, table: Table) -> DataFrame:
    new_cols = {
        name: run_no
        for name, run_no in IncrementalTable(lake, table).first_runs().items()
        if run_no
    }
    structs = [
        F.struct(F.lit(name), column(name).alias("value"), F.lit(run_no))
        for name, run_no in new_cols.items()
    ]
    structs = F.array(*structs).cast(
        "array<struct<column_name: string, column_value: string, added_in_run: int>>"
    )
    unpivoted_df = lake.read(table).select(
        F.lit(table.name).alias("table_name"), "serialnumber", F.inline(structs)
    )
    counts_df = unpivoted_df.groupBy(unpivoted_df.columns).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.select(
        "table_name",
        "column_name",
        "serialnumber",
        "column_value",
        "row_count",
        "added_in_run",
    )

"""Compare each exact-result query with its SQL definition on typical, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from stridelake.feeds import ACCELEROMETER, CUSTOMER
from stridelake.queries import (
    catalog,
    consent,
    incremental,
    landing,
    learning,
    quality,
    reports,
    streams,
    upkeep,
    zones,
)
from stridelake.queries.definitions import get_definition_sql
from tests.awkward import (
    ARRIVAL_TIMES,
    generate_archive_lines,
    generate_landing_rows,
    write_edge_case_folder,
    write_data_folder,
)
from tests.support import assert_same_rows, connect_duckdb

QUERY_DEFINITIONS = {
    landing.load_customer_json: "parsed_customers",
    landing.load_accelerometer_json: "parsed_motion",
    landing.load_step_trainer_json: "parsed_steps",
    landing.customer_landing: "parsed_customers",
    landing.accelerometer_landing: "parsed_motion",
    landing.step_trainer_landing: "parsed_steps",
    landing.landing_quarantine: "landing_quarantine",
    landing.landing_schema_discovery: "landing_schema_discovery",
    landing.landing_multi_folder_read: "landing_multi_folder_read",
    zones.customer_trusted: "customer_trusted",
    zones.accelerometer_trusted: "accelerometer_trusted",
    zones.customer_curated: "customer_curated",
    zones.step_trainer_trusted: "step_trainer_trusted",
    zones.machine_learning_curated: "machine_learning_curated",
    zones.lake_full_run: "lake_full_run",
    zones.lake_rebuild_from_landing: "paired_readings",
    zones.lake_resume_after_stop: "lake_resume_after_stop",
    zones.named_view_sql: "named_view_sql",
    quality.dq_results: "dq_results",
    quality.dq_column_observations: "dq_column_observations",
    quality.dq_ruleset_check: "dq_ruleset_check",
    quality.dq_row_outcomes: "dq_row_outcomes",
    catalog.catalog_roundtrip: "catalog_roundtrip",
    catalog.catalog_evolution: "catalog_evolution",
    catalog.zone_partitioned_write: "zone_partitioned_write",
    incremental.incremental_customer_trusted: "incremental_customer_trusted",
    incremental.incremental_accelerometer_trusted: "incremental_accelerometer_trusted",
    incremental.incremental_lake_refresh: "incremental_lake_refresh",
    incremental.customer_latest_upsert: "customer_latest_upsert",
    incremental.accelerometer_resend_merge: "accelerometer_resend_merge",
    consent.consent_history: "consent_history",
    consent.consent_summary: "consent_summary",
    consent.consent_in_force_audit: "consent_in_force_audit",
    consent.consent_withdrawal_purge: "consent_withdrawal_purge",
    consent.accelerometer_after_consent: "accelerometer_after_consent",
    consent.step_trainer_trusted_once: "step_trainer_trusted_once",
    consent.machine_learning_same_owner: "machine_learning_same_owner",
    consent.machine_learning_nearest_time: "machine_learning_nearest_time",
    consent.machine_learning_clock_corrected: "machine_learning_clock_corrected",
    reports.zone_reconciliation: "zone_reconciliation",
    reports.join_fanout_audit: "join_fanout_audit",
    reports.time_pairing_audit: "time_pairing_audit",
    reports.shared_serial_audit: "shared_serial_audit",
    reports.unregistered_senders: "unregistered_senders",
    reports.customer_data_coverage: "customer_data_coverage",
    reports.serial_owner_repair: "serial_owner_repair",
    reports.customer_device_groups: "customer_device_groups",
    reports.trainer_daily_steps: "trainer_daily_steps",
    reports.trainer_stuck_runs: "trainer_stuck_runs",
    reports.trainer_clock_offsets: "trainer_clock_offsets",
    reports.approx_pairing_size: "approx_pairing_size",
    streams.stream_accelerometer_trusted: "trusted_motion",
    streams.stream_customer_curated: "curated_customers",
    streams.stream_machine_learning_curated: "paired_readings",
    streams.stream_step_trainer_dedup: "distinct_steps",
    streams.stream_motion_windows: "motion_windows",
    streams.stream_trainer_sessions: "trainer_sessions",
    streams.stream_feed_health: "feed_health",
    landing.landing_quarantine_replay: "landing_quarantine_replay",
    upkeep.incremental_consent_purge: "incremental_consent_purge",
    upkeep.lake_new_keys: "lake_new_keys",
    upkeep.incremental_quality_log: "incremental_quality_log",
    learning.stride_motion_features: "stride_motion_features",
}


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def runs(request, spark, shuffling_spark, test_data, tmp_path_factory):
    """Yield a data directory and a future per query. Small queries mostly wait, so they run concurrently."""
    session = spark
    if request.param == "ordinary":
        data_dir = test_data / "sf0.001"
    elif request.param == "awkward":
        session, data_dir = shuffling_spark, write_edge_case_folder(
            tmp_path_factory.mktemp("awkward")
        )
    else:
        data_dir = write_data_folder(tmp_path_factory.mktemp("empty"), {}, {})
    pool = ThreadPoolExecutor(6)
    yield data_dir, {
        query: pool.submit(lambda query=query: query(session, str(data_dir)).toArrow())
        for query in QUERY_DEFINITIONS
    }
    pool.shutdown(cancel_futures=True)


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


@pytest.mark.parametrize("query", QUERY_DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(runs, query):
    data_dir, futures = runs
    actual = futures[query].result()
    expected = (
        connect_duckdb(data_dir)
        .sql(get_definition_sql(QUERY_DEFINITIONS[query]))
        .to_arrow_table()
    )
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


def test_interval_without_feed_data_still_counts_as_run(spark, tmp_path):
    landing_rows = generate_landing_rows(seed=3)
    archives = {
        feed: [
            (path, line_no, landed_at, line)
            for path, line_no, _, line in generate_archive_lines(
                feed, landing_rows[feed], 3
            )
        ]
        for feed, landed_at in (
            (CUSTOMER, ARRIVAL_TIMES[1]),
            (ACCELEROMETER, ARRIVAL_TIMES[-1]),
        )
    }
    data_dir = write_data_folder(tmp_path, {}, archives)
    query = incremental.incremental_accelerometer_trusted
    actual = query(spark, str(data_dir)).toArrow()
    assert set(actual["run_no"].to_pylist()) == {3}
    assert_same_rows(
        actual,
        connect_duckdb(data_dir)
        .sql(get_definition_sql(QUERY_DEFINITIONS[query]))
        .to_arrow_table(),
    )


def test_compaction_matches_rebuild_row_counts_with_one_file_per_table(
    spark, test_data
):
    data_dir = test_data / "sf0.001"
    report_df = upkeep.zone_compaction(spark, str(data_dir))
    rebuild_counts = (
        connect_duckdb(data_dir)
        .sql(get_definition_sql("lake_full_run"))
        .select("table_name, row_count, distinct_rows")
    )
    assert_same_rows(
        report_df.filter("run_no = 3").select(rebuild_counts.columns),
        rebuild_counts.to_arrow_table(),
    )
    assert report_df.filter("files_after <= least(files_before, 1)").count() == 10
    assert report_df.filter("files_before > 1").count() > 5

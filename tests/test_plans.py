"""Test physical plan properties that matter at scale but are not visible in query results."""

from __future__ import annotations

import re

import pytest

from stridelake.analytics.trainers import mark_steps
from stridelake.feeds import CUSTOMER
from stridelake.functions.clock import is_on_day
from stridelake.operators.ownership import pairs_nearest_in_time
from stridelake.queries import consent, reports, zones
from stridelake.sources.dataset import Dataset
from tests.support import make_customer, make_df, largest_task_share

KEY_ONLY_REPORTS = [
    consent.consent_summary,
    reports.approx_active_users,
    reports.approx_hot_keys,
    reports.approx_pairing_size,
    reports.customer_data_coverage,
    reports.join_fanout_audit,
    reports.shared_serial_audit,
    reports.time_pairing_audit,
    reports.trainer_clock_offsets,
    reports.unregistered_senders,
    reports.zone_reconciliation,
    zones.named_view_sql,
]


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("report", KEY_ONLY_REPORTS, ids=lambda report: report.__name__)
def test_key_only_report_prunes_measurement_columns_and_does_not_force_broadcast(
    shuffling_spark, test_data, capsys, report
):
    plan = get_explain_output(
        report(shuffling_spark, str(test_data / "sf0.001")), capsys
    )
    assert not re.search("Broadcast|CartesianProduct|Python", plan)
    scanned_columns = {
        name
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns and not scanned_columns & {
        "x",
        "y",
        "z",
        "distancefromobject",
    }


def test_day_filter_is_pushed_down_to_file_scan(spark, test_data, capsys):
    plan = get_explain_output(
        Dataset(spark, str(test_data / "sf0.001")).motion.filter(
            is_on_day("timestamp", 1)
        ),
        capsys,
    )
    assert (
        "GreaterThanOrEqual(timestamp,86400000), LessThanOrEqual(timestamp,172799999)"
        in plan
    )


def test_windows_over_hot_trainer_key_avoid_task_skew(shuffling_spark):
    timestamps_df = shuffling_spark.range(0, 40_000_000, 2000)
    steps_df = timestamps_df.selectExpr(
        "id AS sensorreadingtime", "'hot' AS serialnumber", "100 AS distancefromobject"
    )
    motion_df = timestamps_df.selectExpr(
        "'ann' AS user", "id AS timestamp", "0F AS x", "0F AS y", "1F AS z"
    )
    customers_df = make_df(shuffling_spark, CUSTOMER, [make_customer("ann", "hot")])
    assert largest_task_share(mark_steps(steps_df)) < 0.4
    assert (
        largest_task_share(pairs_nearest_in_time(steps_df, motion_df, customers_df))
        < 0.4
    )

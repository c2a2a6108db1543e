"""Test caller-supplied data quality rule sets, row-level rules and table profiling."""

from __future__ import annotations

from stridelake.feeds import ACCELEROMETER
from stridelake.quality.profile import profile_tables
from stridelake.quality.results import ROW_RULE_RESULTS
from stridelake.quality.row_rules import MOTION_RULES, split_rows_by_outcome
from stridelake.quality.rules import (
    Complete,
    FunctionalDependency,
    ReferentialIntegrity,
    Unique,
    evaluate_rules,
)
from tests.support import make_df, collect_sorted_rows


def test_failed_or_invalid_rule_does_not_block_other_rules(spark):
    tables = {
        "pets": make_df(
            spark,
            "name string, owner int",
            [("a", 1), ("a", 2), ("b", 1), ("b", 1), (None, 3), (None, 1)],
        ),
        "owners": make_df(spark, "id int", [(1,), (2,), (3,), (3,)]),
    }
    rules = [
        Complete("named", "pets", "name"),
        Complete("no such column", "pets", "user"),
        Complete("no such table", "vets", "name"),
        Unique("once", "pets", ("name", "owner")),
        FunctionalDependency("one owner", "pets", "name", "owner"),
        ReferentialIntegrity("owner's known", "pets", "owner", "owners", "id"),
    ]
    assert collect_sorted_rows(evaluate_rules(spark, tables, rules)) == [
        ("named", "pets", 6, 2, "Failed"),
        ("no such column", "pets", None, None, "Failed"),
        ("no such table", "vets", None, None, "Failed"),
        ("once", "pets", 6, 2, "Failed"),
        ("one owner", "pets", 6, 2, "Failed"),
        ("owner's known", "pets", 6, 0, "Passed"),
    ]


def test_splits_rows_by_outcome_and_publishes_failure_counts_per_rule(spark, lake):
    readings = [
        (" ", 1, 0.0, 0.0, 7.5),
        ("", None, float("nan"), -8.0, 0.0),
        ("a", 2, float("nan"), 0.0, 0.0),
    ]
    passed_table, failed_table = split_rows_by_outcome(
        lake, "motion", make_df(spark, ACCELEROMETER, readings), MOTION_RULES
    )
    assert collect_sorted_rows(lake.read(passed_table)) == [
        (*readings[0], "", "Passed")
    ]
    assert collect_sorted_rows(
        lake.read(failed_table).select("user", "failed_rules")
    ) == [
        ("", "user_present,time_present,axes_present,not_saturated"),
        ("a", "axes_present"),
    ]
    assert dict(
        collect_sorted_rows(lake.read(ROW_RULE_RESULTS).select("rule", "failed_rows"))
    ) == {
        "user_present": 1,
        "time_present": 1,
        "axes_present": 2,
        "not_saturated": 1,
    }


def test_profiles_mixed_type_and_empty_tables(spark):
    rows = [
        ("", 2**53, float("nan")),
        ("éé", 2**53 + 1, -1.5),
        ("éé", None, float("inf")),
        (None, None, None),
    ]
    tables = {
        "mixed": make_df(spark, "text string, whole bigint, real float", rows),
        "empty": make_df(spark, "a int", []),
    }
    assert collect_sorted_rows(profile_tables(tables)) == [
        ("empty", "a", 0, 0, 0, None, None),
        ("mixed", "real", 4, 1, 3, -1.5, -1.5),
        ("mixed", "text", 4, 1, 2, 0.0, 2.0),
        ("mixed", "whole", 4, 2, 2, 2.0**53, 2.0**53),
    ]

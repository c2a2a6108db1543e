"""Data quality rules for completeness, uniqueness and referential integrity.

Key-based rules pre-aggregate rows into counts per key, so hot keys do not cause task skew.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.operators.frames import create_literal_df, union_all
from stridelake.quality.results import to_outcome

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule(ABC):
    """A named condition that every row of a table should meet."""

    name: str
    table: str

    @abstractmethod
    def tally(self, tables: Tables) -> DataFrame:
        """Return groups covering all rows of the table, each with a row ``count`` and a ``failing`` flag."""


@dataclass(frozen=True)
class Complete(Rule):
    """A row fails if ``column`` is null."""

    column: str

    def tally(self, tables: Tables) -> DataFrame:
        df = tables[self.table]
        return df.select(
            F.lit(1).alias("count"), df[self.column].isNull().alias("failing")
        )


@dataclass(frozen=True)
class Unique(Rule):
    """A row fails if all of ``columns`` are non-null and another row has the same values."""

    columns: tuple[str, ...]

    def tally(self, tables: Tables) -> DataFrame:
        keys = {f"key_{index}": column for index, column in enumerate(self.columns)}
        is_duplicate = reduce(and_, map(F.isnotnull, keys), F.col("count") > 1)
        return _count_by_keys(tables[self.table], **keys).withColumn(
            "failing", is_duplicate
        )


@dataclass(frozen=True)
class FunctionalDependency(Rule):
    """A row fails if its non-null ``column`` value maps to multiple non-null values of ``dependent``."""

    column: str
    dependent: str

    def tally(self, tables: Tables) -> DataFrame:
        pair_counts_df = _count_by_keys(
            tables[self.table], key=self.column, dependent=self.dependent
        )
        is_ambiguous = F.isnotnull("key") & (F.count("dependent") > 1)
        return pair_counts_df.groupBy("key").agg(
            F.sum("count").alias("count"), is_ambiguous.alias("failing")
        )


@dataclass(frozen=True)
class ReferentialIntegrity(Rule):
    """A row fails unless ``column`` equals ``other_column`` in some row of ``other_table``."""

    column: str
    other_table: str
    other_column: str

    def tally(self, tables: Tables) -> DataFrame:
        reference_keys_df = _count_by_keys(
            tables[self.other_table], key=self.other_column
        ).withColumnRenamed("count", "matches")
        key_counts_df = _count_by_keys(tables[self.table], key=self.column)
        return key_counts_df.join(reference_keys_df, "key", "left").withColumn(
            "failing", F.isnull("matches")
        )


_CUSTOMERS = CUSTOMER.landing_table
_MOTION = ACCELEROMETER.landing_table
_STEPS = STEP_TRAINER.landing_table

# Constraints assumed by the zone joins. Violations cause readings to be dropped or duplicated.
LANDING_RULES = (
    Complete("email_complete", _CUSTOMERS, "email"),
    Unique("email_unique", _CUSTOMERS, ("email",)),
    FunctionalDependency("serial_one_owner", _CUSTOMERS, "serialnumber", "email"),
    ReferentialIntegrity("user_registered", _MOTION, "user", _CUSTOMERS, "email"),
    Unique("motion_key_unique", _MOTION, ("user", "timestamp")),
    ReferentialIntegrity(
        "serial_registered", _STEPS, "serialnumber", _CUSTOMERS, "serialnumber"
    ),
    Unique("step_key_unique", _STEPS, ("serialnumber", "sensorreadingtime")),
)


def evaluate_rules(
    spark: SparkSession, tables: Tables, rules: Iterable[Rule] = LANDING_RULES
) -> DataFrame:
    """Return one row per rule with ``checked_rows``, ``failed_rows`` and ``outcome``.

    A rule that references an unknown table or column fails with null counts; the other rules still run.
    """
    totals_df = union_all(
        _compute_rule_totals(spark, tables, rule).select(
            F.lit(rule.name).alias("rule"), F.lit(rule.table).alias("table_name"), "*"
        )
        for rule in rules
    )
    return totals_df.withColumn("outcome", to_outcome(F.col("failed_rows") == 0))


def _compute_rule_totals(spark: SparkSession, tables: Tables, rule: Rule) -> DataFrame:
    try:
        group_counts_df = rule.tally(tables)
    except (KeyError, AnalysisException):
        log.exception("could not evaluate %s", rule.name)
        return create_literal_df(spark, [{}], "checked_rows bigint, failed_rows bigint")
    return group_counts_df.select(
        F.zeroifnull(F.sum("count")).alias("checked_rows"),
        F.zeroifnull(F.sum(F.when(F.col("failing"), F.col("count")))).alias(
            "failed_rows"
        ),
    )


def _count_by_keys(rows: DataFrame, **keys: str) -> DataFrame:
    """Return the row ``count`` per key. ``keys`` maps each output alias to a source column."""
    return rows.groupBy(
        *(rows[column].alias(name) for name, column in keys.items())
    ).count()

"""Incremental joins of append-only tables.

A join's delta is the new left rows joined with all right rows, plus the old left rows joined with the
new right rows. Old rows are never rejoined with each other. Readings are stored sorted by join key, so
only the key ranges touched by new rows are read, and most non-matching rows in those ranges are
filtered out before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import FEEDS, Feed
from stridelake.operators.frames import union_all
from stridelake.operators.joins import prefilter_by_key
from stridelake.operators.ranges import ValueRanges
from stridelake.operators.timeline import SHORT_CHUNK_BITS
from stridelake.session import run_concurrently

SENDER_SLOT = "sender_slot"


@dataclass(frozen=True)
class TableDelta:
    """A table's existing rows, the rows added by the current run, and their join key.

    ``sorted_by`` is the join key for timestamp keys, ``SENDER_SLOT`` for sender keys, or None for unsorted rows.
    """

    old: DataFrame
    new: DataFrame
    key: str
    sorted_by: str | None = None

    def old_matching(self, other: TableDelta) -> DataFrame:
        """Return the old rows whose join key appears in ``other.new``. May include false positives."""
        old_df = self.old
        if self.sorted_by == SENDER_SLOT:
            old_df = old_df.filter(
                ValueRanges.of(other.new, sender_slot(other.key)).holds(SENDER_SLOT)
            )
        elif self.sorted_by:
            old_df = old_df.filter(
                ValueRanges.of(other.new, other.key, SHORT_CHUNK_BITS).holds(
                    self.key, or_null=True
                )
            )
        return prefilter_by_key(old_df, self.key, other.new, other.key)


def compute_join_delta(
    join: Callable[[DataFrame, DataFrame], DataFrame],
    left: TableDelta,
    right: TableDelta,
    run_no: int,
) -> DataFrame:
    """Return the rows that a run adds to the inner join of ``left`` and ``right`` on their join keys."""
    if run_no == 1:
        return join(left.new, right.new)

    def join_new_left() -> DataFrame:
        return join(left.new, union_all([right.old_matching(left), right.new]))

    def join_old_left() -> DataFrame:
        return join(left.old_matching(right), right.new)

    # Planning each join requires a scan of its keys, so build both concurrently.
    return union_all(
        run_concurrently(left.new.sparkSession, join_new_left, join_old_left)
    )


def sender_slot(sender_column: str) -> Column:
    """Hash a user or serial number into one of 16,384 buckets."""
    return F.shiftright(F.xxhash64(sender_column), 50)


def union_tagged_feeds(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the feeds, tagged with a ``feed`` column, so that they share one checkpoint."""
    return union_all(
        feeds[feed].withColumn("feed", F.lit(feed.name))
        for feed in FEEDS
        if feed in feeds
    )

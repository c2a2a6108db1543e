"""Incremental stream aggregates, stored in tables that accept arbitrarily late data.

Spark's window and session aggregations either drop rows behind the watermark or rewrite the full
result on every micro-batch. Instead, each micro-batch is aggregated independently and the partial
aggregates are merged into a table; see :mod:`stridelake.storage.merged`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridelake.feeds import Feed
from stridelake.functions.clock import DAY_MS, epoch_day, floor_div
from stridelake.functions.readings import (
    SESSION_GAP_MS,
    has_finite_axes,
    has_valid_distance,
    magnitude,
)
from stridelake.operators.zones import filter_by_trusted_users
from stridelake.sources.parsing import BROKEN, MISFIT, validate_lines
from stridelake.storage.lake import Lake, Table
from stridelake.storage.merged import MergedTable
from stridelake.streaming.growth import union_tagged_feeds
from stridelake.streaming.sinks import start_batch_stream

WINDOW_SLIDE_MS = 5_000
SLIDES_PER_WINDOW = 2

LINE_COUNTS = (
    "total_lines",
    "blank_lines",
    "broken_lines",
    "parsed_rows",
    "misfit_rows",
    "late_rows",
    "future_rows",
)

_SESSION_WINDOW_SPEC = "PARTITION BY serialnumber ORDER BY session_start, session_end"


class MotionWindows(MergedTable):
    """Acceleration magnitude statistics per trusted user over sliding ten-second windows."""

    table = Table("motion_windows", "accelerometer/windows")
    shown = (
        "user",
        "window_start",
        "readings",
        "total_magnitude / readings AS mean_magnitude",
        "min_magnitude",
        "max_magnitude",
    )
    combined = """
        SELECT `user`, window_start, sum(readings) AS readings, sum(total_magnitude) AS total_magnitude,
               min(min_magnitude) AS min_magnitude, max(max_magnitude) AS max_magnitude
        FROM {rows} GROUP BY `user`, window_start"""


def stream_motion_intensity(
    lake: Lake,
    motion: DataFrame,
    trusted_customers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :class:`MotionWindows`, aggregating by slide interval and then by window."""

    def merge_batch(batch_df: DataFrame, run_no: int) -> None:
        slide_stats = batch_df.groupBy("user", "slide").agg(
            F.count("*").alias("readings"),
            F.sum("magnitude").alias("total_magnitude"),
            F.min("magnitude").alias("min_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
        windows = (
            filter_by_trusted_users(slide_stats, trusted_customers)
            .withColumn(
                "first_slide",
                F.explode(
                    F.sequence(F.col("slide") - (SLIDES_PER_WINDOW - 1), "slide")
                ),
            )
            .withColumn(
                "window_start", F.try_multiply("first_slide", F.lit(WINDOW_SLIDE_MS))
            )
        )
        MotionWindows(lake).merge(windows.drop("slide", "first_slide"), run_no)

    magnitudes = motion.filter(F.isnotnull("timestamp") & has_finite_axes()).select(
        "user",
        floor_div("timestamp", WINDOW_SLIDE_MS).alias("slide"),
        magnitude().alias("magnitude"),
    )
    return start_batch_stream(
        lake, "motion_windows", magnitudes, merge_batch, [MotionWindows.table], every
    )


class TrainerSessions(MergedTable):
    """Each trainer's readings, split into sessions at inactivity gaps longer than one minute.

    The window functions process at most one row per trainer per minute, regardless of reading volume.
    """

    table = Table("trainer_sessions", "step_trainer/sessions")
    shown = (
        "serialnumber",
        "session_start",
        "session_end",
        "readings",
        "min_distance",
        "max_distance",
    )
    combined = f"""
        SELECT serialnumber, min(session_start) AS session_start, max(session_end) AS session_end,
               sum(readings) AS readings, min(min_distance) AS min_distance, max(max_distance) AS max_distance
        FROM (
            SELECT *, count_if(CAST(session_start AS decimal(20)) - reached > {SESSION_GAP_MS})
                      OVER ({_SESSION_WINDOW_SPEC}) AS session_no
            FROM (
                SELECT *, max(session_end)
                          OVER ({_SESSION_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
                FROM {{rows}}
            )
        )
        GROUP BY serialnumber, session_no"""


def stream_sessions(
    lake: Lake, steps: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates :class:`TrainerSessions`.

    Pre-aggregating by minute is safe because a trainer's readings within one minute always share a session.
    """

    def merge_batch(batch_df: DataFrame, run_no: int) -> None:
        valid_distance = F.when(has_valid_distance(), F.col("distancefromobject"))
        minute_stats = batch_df.groupBy(
            "serialnumber",
            floor_div("sensorreadingtime", SESSION_GAP_MS).alias("minute"),
        ).agg(
            F.min("sensorreadingtime").alias("session_start"),
            F.max("sensorreadingtime").alias("session_end"),
            F.count("*").alias("readings"),
            F.min(valid_distance).alias("min_distance"),
            F.max(valid_distance).alias("max_distance"),
        )
        TrainerSessions(lake).merge(minute_stats.drop("minute"), run_no)

    valid_steps = steps.dropna(subset=["serialnumber", "sensorreadingtime"])
    return start_batch_stream(
        lake,
        "trainer_sessions",
        valid_steps,
        merge_batch,
        [TrainerSessions.table],
        every,
    )


class FeedHealth(MergedTable):
    """Counts of blank, malformed, schema-mismatched, late and future-dated lines per feed and UTC arrival date."""

    table = Table("feed_health", "quality/feed_health")
    shown = ("feed", "landed_day", *LINE_COUNTS)
    combined = f"""
        SELECT feed, landed_day, {", ".join(f"sum({name}) AS {name}" for name in LINE_COUNTS)}
        FROM {{rows}} GROUP BY feed, landed_day"""


def stream_health(
    lake: Lake, lines: Mapping[Feed, DataFrame], every: str | None = None
) -> StreamingQuery:
    """Start a query that updates :class:`FeedHealth` from streams with ``json_line`` and ``landed_at`` columns.

    A reading is late if it arrived more than a day after its event time, and future-dated if it
    arrived before its event time.
    """
    validated = {
        feed: validate_lines(lines[feed], feed).withColumnRenamed(
            feed.time_column, "taken"
        )
        for feed in lines
    }

    # Compare in milliseconds because extreme event timestamps would overflow in microseconds.
    landed_micros = F.unix_micros("landed_at")
    landed_ms_floor = floor_div(landed_micros, 1000)
    landed_ms_ceil = floor_div(landed_micros + 999, 1000)
    is_row = F.col("is_row")
    reason = F.col("reason")
    event_time = F.col("taken")
    metric_conditions = {
        "total_lines": F.lit(True),
        "blank_lines": ~is_row & reason.isNull(),
        "broken_lines": reason == BROKEN,
        "parsed_rows": is_row,
        "misfit_rows": reason == MISFIT,
        "late_rows": event_time < landed_ms_ceil - DAY_MS,
        "future_rows": event_time > landed_ms_floor,
    }
    counts = union_tagged_feeds(validated).select(
        "feed",
        F.date_from_unix_date(epoch_day(landed_ms_floor).cast("int")).alias(
            "landed_day"
        ),
        *(
            F.zeroifnull(metric_conditions[name].cast("bigint")).alias(name)
            for name in LINE_COUNTS
        ),
    )
    return start_batch_stream(
        lake, "feed_health", counts, FeedHealth(lake).merge, [FeedHealth.table], every
    )

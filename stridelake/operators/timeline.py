"""Per-key time series operators.

A window partitioned only by key would send all readings of a high-volume account or device to one task.
These operators partition their windows by key and time bucket (the ``chunk`` column), and carry across bucket
boundaries only what the next bucket needs. Inputs have one row per key and millisecond, which bounds bucket size.
The bucket comes first in each window because Spark sorts fastest on a leading numeric column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.clock import time_bucket, time_buckets_in_range
from stridelake.operators.frames import union_all
from stridelake.operators.joins import repeat_rows
from stridelake.operators.lanes import repartition_by_keys

# Time buckets of about 70 minutes, or about 4 minutes where only nearby rows matter.
CHUNK_BITS, SHORT_CHUNK_BITS = 22, 18


def with_previous(
    points: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    tolerance_ms: int,
    bits: int = SHORT_CHUNK_BITS,
    prefer: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Add ``previous``: the value of the key's preceding point if it is at most ``tolerance_ms`` earlier.

    A point near the end of its bucket is replicated into the next one. With ``prefer``, rows with the same key and
    time are deduplicated, keeping the first in that ordering of their values. This reuses the window's sort,
    whereas an aggregate would also hold all of a task's rows in hash tables.
    """
    window = Window.partitionBy("chunk", key_col).orderBy(
        time_col, *([prefer(value_col)] if prefer else [])
    )
    previous_time = F.lag(time_col).over(window)
    within_tolerance = F.try_subtract(time_col, previous_time) <= tolerance_ms
    bucketed_points = repartition_by_keys(
        points.withColumn(
            "chunk",
            F.explode(
                time_buckets_in_range(time_col, bits, before=0, after=tolerance_ms)
            ),
        ),
        "chunk",
        key_col,
    )
    if prefer:
        bucketed_points = (
            bucketed_points.withColumn(
                "_repeats", previous_time.eqNullSafe(F.col(time_col))
            )
            .filter("NOT _repeats")
            .drop("_repeats")
        )
    return (
        bucketed_points.withColumn(
            "previous", F.when(within_tolerance, F.lag(value_col).over(window))
        )
        .filter(F.col("chunk") == time_bucket(time_col, bits))
        .drop("chunk")
    )


def with_nearest(
    probes: DataFrame,
    points: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    tolerance_ms: int,
    bits: int = SHORT_CHUNK_BITS,
    merge: Column | None = None,
) -> DataFrame:
    """Add ``value_col`` from the nearest point with the same key within ``tolerance_ms``, dropping unmatched probes.

    Ties go to the earlier point. ``gap`` is the point's time minus the probe's.
    Probes and points are sorted together, so no probe is compared with more than two points.
    With ``merge``, points with the same key and time are combined into ``value_col`` by that aggregate expression.
    """
    payload_cols = [name for name in probes.columns if name not in (key_col, time_col)]
    candidates = (
        points.select(key_col, time_col, value_col) if merge is None else points
    ).withColumn("is_point", F.lit(True))
    candidates = candidates.withColumn(
        "chunk",
        F.explode(
            time_buckets_in_range(
                time_col, bits, before=tolerance_ms, after=tolerance_ms
            )
        ),
    )
    combined = union_all(
        [probes.withColumn("chunk", time_bucket(time_col, bits)), candidates]
    ).dropna(subset=[key_col, time_col])
    combined = repartition_by_keys(combined, "chunk", key_col)
    if merge is None:
        combined = combined.withColumn("copies", F.lit(1))
    else:
        grouped = combined.groupBy(
            "chunk", key_col, time_col, "is_point", *payload_cols
        )
        combined = grouped.agg(merge.alias(value_col), F.count("*").alias("copies"))

    window = Window.partitionBy("chunk", key_col).orderBy(time_col, F.isnull("point"))
    neighbours = {
        "earlier": F.expr("lag(point) IGNORE NULLS").over(window),
        "later": F.expr("lead(point) IGNORE NULLS").over(window),
    }
    probe_time = F.col(time_col)
    earlier = F.col("earlier")
    later = F.col("later")
    nearest = F.when(
        earlier.isNull()
        | (later[time_col] - probe_time < probe_time - earlier[time_col]),
        later,
    ).otherwise(earlier)
    return repeat_rows(
        combined.withColumn(
            "point", F.when(F.col("is_point"), F.struct(time_col, value_col))
        )
        .withColumns(neighbours)
        .filter("point IS NULL")
        .select(
            *probes.columns,
            nearest[value_col].alias(value_col),
            (nearest[time_col] - probe_time).alias("gap"),
            "copies",
        )
        .filter(F.abs("gap") <= tolerance_ms)
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    bits: int = CHUNK_BITS,
) -> DataFrame:
    """Add ``value_col`` from the key's latest version at or before each event's time, or null if there is none.

    Versions must have non-null times and values. An event with a null time gets null. Each bucket
    starts with a seed row that carries forward the last value from the key's earlier buckets.
    """
    bucketed_events = events.withColumns(
        {"chunk": time_bucket(time_col, bits), "is_event": F.lit(True)}
    )
    bucketed_versions = versions.select(
        key_col, time_col, value_col, time_bucket(time_col, bits).alias("chunk")
    )

    prior_buckets_window = (
        Window.partitionBy(key_col)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        union_all(
            [bucketed_versions, bucketed_events.select(key_col, "chunk").distinct()]
        )
        .groupBy(key_col, "chunk")
        .agg(F.max_by(value_col, time_col).alias("closing"))
        .select(
            key_col,
            "chunk",
            F.last("closing", ignorenulls=True)
            .over(prior_buckets_window)
            .alias(value_col),
        )
        .dropna(subset=[value_col])
    )

    forward_fill_window = (
        Window.partitionBy("chunk", key_col)
        .orderBy(time_col, "is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([bucketed_events, bucketed_versions, seed_rows])
        .withColumn(
            value_col, F.last(value_col, ignorenulls=True).over(forward_fill_window)
        )
        .filter("is_event")
        .select(*events.columns, value_col)
    )


def find_value_runs(
    points: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    min_points: int = 1,
    bits: int = CHUNK_BITS,
) -> DataFrame:
    """Return each key's maximal runs of consecutive points with the same non-null ``value_col``.

    A run has ``run_start`` and ``run_end``, its number of ``points``, and ``next_start``: the time
    of the next point, or null for the last run. Runs are computed per bucket, and only the first
    and last segment of each bucket go through a window over the whole key.
    """
    segments = _runs_within_chunks(points, key_col, time_col, value_col, bits)
    is_first = F.col("piece_no") == 1
    is_boundary = is_first | F.isnull("next_start")
    has_min_points = F.col("points") >= min_points

    # Boundary segments share a window partition (null ``lane``). Interior ones are complete runs and stay per bucket.
    segment_window = Window.partitionBy(key_col, "lane").orderBy("run_start")
    continues_run = is_first & F.equal_null(
        value_col, F.lag(value_col).over(segment_window)
    )
    return (
        segments.filter(is_boundary | has_min_points)
        .withColumn("lane", F.when(~is_boundary, F.col("chunk")))
        .withColumns(
            {
                "opens": ~continues_run,
                "next_time": F.coalesce(
                    "next_start", F.lead("run_start").over(segment_window)
                ),
            }
        )
        .withColumn("run_no", F.count_if("opens").over(segment_window))
        .groupBy(key_col, "lane", "run_no", value_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("points").alias("points"),
            F.max_by("next_time", "run_start").alias("next_start"),
        )
        .filter(has_min_points)
        .drop("lane", "run_no")
    )


def merge_spans(
    spans: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    max_gap: int,
    agg_exprs: Iterable[Column],
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart, aggregating them with ``agg_exprs``.

    The window covers the whole key, so pre-aggregate readings to one span per ``max_gap`` of time. Its
    size is then bounded by the time range covered, regardless of the number of readings.
    """
    window = Window.partitionBy(key_col).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_span = (F.col(start_col) <= F.col("reached")) | (
        F.try_subtract(start_col, "reached") <= max_gap
    )
    return (
        spans.withColumn("reached", previous_max_end)
        .withColumn(
            "span_no", F.sum(F.when(continues_span, 0).otherwise(1)).over(window)
        )
        .groupBy(key_col, "span_no")
        .agg(
            F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *agg_exprs
        )
        .drop("span_no")
    )


def _runs_within_chunks(
    points: DataFrame, key_col: str, time_col: str, value_col: str, bits: int
) -> DataFrame:
    """Return the runs within each key and time bucket, numbered from 1 by ``piece_no``."""
    bucket_window = Window.partitionBy("chunk", key_col).orderBy(time_col)
    starts_run = ~F.equal_null(value_col, F.lag(value_col).over(bucket_window))
    return (
        points.select(
            key_col, time_col, value_col, time_bucket(time_col, bits).alias("chunk")
        )
        .withColumns(
            {"opens": starts_run, "next_time": F.lead(time_col).over(bucket_window)}
        )
        .withColumn(
            "piece_no",
            F.count_if("opens").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(key_col, "chunk", "piece_no", value_col)
        .agg(
            F.min(time_col).alias("run_start"),
            F.max(time_col).alias("run_end"),
            F.count("*").alias("points"),
            F.max_by("next_time", time_col).alias("next_start"),
        )
    )

"""Helpers for replaying a data directory's archived lines into a lake's landing zone."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import FEEDS, Feed
from stridelake.session import run_concurrently
from stridelake.sources.archive import replay
from stridelake.sources.dataset import Dataset
from stridelake.sources.folders import stream_feed
from stridelake.storage.lake import Lake
from stridelake.streaming.refresh import refresh_zones

# Start times of the scheduled runs, in ascending order. An extra final run processes all data that lands later.
Schedule = Sequence[datetime]

FORTNIGHTLY = (
    datetime(2024, 3, 4, tzinfo=timezone.utc),
    datetime(2024, 3, 18, tzinfo=timezone.utc),
)


def get_run_filters(schedule: Schedule) -> list[Column]:
    """Return one filter per run, selecting the archived lines that landed since the previous run."""
    landed_before = [
        F.lit(False),
        *(F.col("landed_at") < start for start in schedule),
        F.lit(True),
    ]
    return [
        before_current & ~before_previous
        for before_previous, before_current in pairwise(landed_before)
    ]


def deliver(
    dataset: Dataset,
    lake: Lake,
    feeds: Iterable[Feed],
    line_filter: Column | str = "true",
) -> dict[Feed, str]:
    """Write the archived lines matching the filter as JSON landing files, and return each feed's folder."""
    folders = {feed: lake.path(feed.landing_folder) for feed in feeds}
    replay_archive = partial(replay, compressed=lake.compressed)
    run_concurrently(
        lake.spark,
        *(
            partial(
                replay_archive, dataset.archive(feed).filter(line_filter), folders[feed]
            )
            for feed in folders
        ),
    )
    return folders


def stream_landing_feeds(
    lake: Lake, feeds: Iterable[Feed], new_keys: bool = False
) -> dict[Feed, DataFrame]:
    """Create each feed's landing folder and return a streaming DataFrame per feed."""
    streams = {}
    for feed in feeds:
        lake.folder(feed.landing_folder).create()
        streams[feed] = stream_feed(
            lake.spark, feed, [lake.path(feed.landing_folder)], new_keys=new_keys
        )
    return streams


def run_scheduled_refreshes(
    dataset: Dataset,
    lake: Lake,
    schedule: Schedule,
    new_keys: bool = False,
    without_withdrawn: bool = False,
) -> Iterator[int]:
    """Replay each run's lines and refresh the zones, yielding the run number after each commit."""
    streams = stream_landing_feeds(lake, FEEDS, new_keys)
    for run_no, run_filter in enumerate(get_run_filters(schedule), 1):
        deliver(dataset, lake, streams, run_filter)
        refresh_zones(
            lake, streams, without_withdrawn=without_withdrawn
        ).awaitTermination()
        yield run_no

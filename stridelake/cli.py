"""Command-line interface for the wearable-sensor data lake jobs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER, Feed
from stridelake.functions.readings import has_finite_axes
from stridelake.models import calibration, distance, steps
from stridelake.models.examples import Examples
from stridelake.operators.consent import without_withdrawn
from stridelake.operators.views import run_sql
from stridelake.operators.zones import curated_customers, trusted_customers
from stridelake.plans import tables
from stridelake.plans.ingest import load_feed, quarantine_lines
from stridelake.plans.jobs import JOBS, ZONE_JOBS, get_input_feeds
from stridelake.plans.purge import purge_withdrawn
from stridelake.plans.repairs import replay_quarantine, apply_repairs
from stridelake.plans.run import register_tables, run_jobs, zone_report
from stridelake.queries.registry import named_queries
from stridelake.session import create_job_session
from stridelake.sources.archive import archive_lines
from stridelake.sources.dataset import Dataset
from stridelake.sources.folders import (
    parse_feed_rows,
    read_lines,
    stream_feed,
    stream_lines,
)
from stridelake.storage.lake import Lake, Table
from stridelake.storage.workspace import materialize, scratch
from stridelake.streaming import summaries, zones
from stridelake.streaming.incremental import update_trusted_zone
from stridelake.streaming.refresh import TARGET_FILE_BYTES, compact_lake, refresh_zones

STREAMED_TABLES = (
    "accelerometer_trusted",
    "customer_curated",
    "machine_learning_curated",
    "step_trainer_distinct",
    "motion_windows",
    "trainer_sessions",
    "feed_health",
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stridelake").setLevel(logging.INFO)
    with scratch():
        options.command(CommandContext(create_job_session(options.job_name), options))


class CommandContext:
    """A command's Spark session and parsed options, with access to the configured lake and feeds."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark, self.options = spark, options

    @cached_property
    def lake(self) -> Lake:
        return Lake(
            self.spark, self.options.root, self.options.database, self.options.compress
        )

    def given_feeds(self) -> list[Feed]:
        return [feed for feed in FEEDS if getattr(self.options, feed.name)]

    def folders(self, feed: Feed) -> list[str]:
        if feed not in self.given_feeds():
            raise SystemExit(
                f"landing folders are missing: give {_feed_option_name(feed)}"
            )
        return getattr(self.options, feed.name)

    def read(self, feed: Feed) -> DataFrame:
        lines_df = apply_repairs(
            self.lake, feed, read_lines(self.spark, self.folders(feed))
        )
        parsed_df = parse_feed_rows(lines_df, feed, self.options.new_keys)
        return (
            without_withdrawn(parsed_df)
            if feed == CUSTOMER and self.options.without_withdrawn
            else parsed_df
        )

    def stream(self, feed: Feed) -> DataFrame:
        return stream_feed(
            self.spark,
            feed,
            self.folders(feed),
            self.options.batch_bytes,
            self.options.new_keys,
        )

    def built(self, table: Table) -> DataFrame:
        if not register_tables(self.lake, [table]):
            raise SystemExit(
                f"{table.name} is missing: run the command refresh or build first"
            )
        return self.lake.read(table)

    def deliver(self, result_df: DataFrame) -> None:
        if self.options.output:
            result_df.write.parquet(self.options.output)
        else:
            result_df.show(truncate=40)


def _build(run: CommandContext) -> None:
    """Rebuild the zone tables from the landing folders."""
    selected_tables = run.options.only
    jobs = (
        [job for table, job in JOBS.items() if table.name in selected_tables]
        if selected_tables
        else ZONE_JOBS
    )
    landing_dfs = {feed: run.read(feed) for feed in get_input_feeds(jobs)}
    run_jobs(
        run.lake,
        landing_dfs,
        run.options.job_name,
        jobs,
        run.options.run_id,
        observe=run.options.observe,
    )
    if run.options.report:
        zone_report(run.lake, [job.output for job in jobs]).show(truncate=False)


def _purge(run: CommandContext) -> None:
    """Delete customers who have withdrawn consent from the existing zone tables."""
    purge_withdrawn(run.lake, run.read(CUSTOMER)).show(truncate=False)


def _append(run: CommandContext) -> None:
    """Apply the two consent filters to newly landed files only, without reprocessing earlier readings."""
    update_trusted_zone(run.lake, run.stream(CUSTOMER), run.stream(ACCELEROMETER))


def _refresh(run: CommandContext) -> None:
    """Incrementally append to all five zone tables from newly landed files, matching the result of a full build."""
    feed_streams = {feed: run.stream(feed) for feed in FEEDS}
    refresh_zones(
        run.lake, feed_streams, run.options.every, run.options.without_withdrawn
    ).awaitTermination()


def _compact(run: CommandContext) -> None:
    """Compact the small files written by incremental runs. Use only between runs."""
    compact_lake(run.lake, run.options.target_bytes).show(truncate=False)


def _stream(run: CommandContext) -> None:
    """Stream the landing folders into one table. Customers used to filter a sensor stream are read once, at startup."""
    _start_stream(run).awaitTermination()


def _start_stream(run: CommandContext) -> StreamingQuery:
    lake = run.lake
    table = run.options.table
    interval = run.options.every
    if table == "feed_health":
        folders = {feed: run.folders(feed) for feed in (ACCELEROMETER, STEP_TRAINER)}
        line_streams = {
            feed: stream_lines(run.spark, folders[feed], run.options.batch_bytes)
            for feed in folders
        }
        return summaries.stream_health(lake, line_streams, interval)
    if table == "trainer_sessions":
        return summaries.stream_sessions(lake, run.stream(STEP_TRAINER), interval)
    if table == "step_trainer_distinct":
        return zones.stream_distinct_steps(lake, run.stream(STEP_TRAINER), interval)

    motion_df = run.stream(ACCELEROMETER)
    if table == "customer_curated":
        return zones.stream_curated_customers(
            lake,
            run.stream(CUSTOMER),
            motion_df,
            interval,
            run.options.state_partitions,
        )

    trusted_df = materialize(trusted_customers(run.read(CUSTOMER)))
    if table == "accelerometer_trusted":
        return zones.stream_trusted_motion(lake, motion_df, trusted_df, interval)
    if table == "motion_windows":
        return summaries.stream_motion_intensity(lake, motion_df, trusted_df, interval)
    curated_df = materialize(curated_customers(trusted_df, run.read(ACCELEROMETER)))
    return zones.stream_paired_readings(
        lake, run.stream(STEP_TRAINER), motion_df, trusted_df, curated_df, interval
    )


def _load(run: CommandContext) -> None:
    """Parse the given feeds into typed tables and quarantine invalid lines."""
    for feed in run.given_feeds() or FEEDS:
        load_feed(run.lake, feed, read_lines(run.spark, run.folders(feed)))


def _quarantine(run: CommandContext) -> None:
    """Quarantine malformed lines and schema mismatches from all three feeds, with their file and line number."""
    for feed in FEEDS:
        quarantine_lines(run.lake, feed, archive_lines(run.spark, run.folders(feed)))


def _replay(run: CommandContext) -> None:
    """Repair quarantined lines whose only error is quoted numbers, and update the existing zone tables."""
    replay_quarantine(run.lake, run.read, run.options.job_name)


def _sql(run: CommandContext) -> None:
    """Run a SQL query over the zone tables. Each given feed is also available as the view <feed>_landing."""
    views = {table.name: run.lake.read(table) for table in register_tables(run.lake)}
    views |= {feed.landing_table: run.read(feed) for feed in run.given_feeds()}
    run.deliver(run_sql(run.spark, run.options.text, views))


def _train(run: CommandContext) -> None:
    """Train and save the distance model, the step detector and the per-user calibrations on the zone tables."""
    trusted_dfs = run.built(tables.STEP_TRAINER_TRUSTED), run.built(
        tables.ACCELEROMETER_TRUSTED
    )
    examples = Examples.from_trusted(*trusted_dfs).stored()
    distance.train_and_test(run.lake, examples, run.options.held_out_from)
    steps.train_and_score(run.lake, examples, run.options.held_out_from)
    run.lake.replace(calibration.CALIBRATIONS, calibration.calibrate_users(examples))


def _score(run: CommandContext) -> None:
    """Apply the two saved models to the trusted accelerometer readings, without training."""
    readings_df = run.built(tables.ACCELEROMETER_TRUSTED).filter(has_finite_axes())
    run.deliver(
        steps.score(
            steps.load(run.lake), distance.predict(distance.load(run.lake), readings_df)
        )
    )


def _snapshot(run: CommandContext) -> None:
    """Snapshot the landing folders into a new data folder for the named queries."""
    for feed, folders in {feed: run.folders(feed) for feed in FEEDS}.items():
        Dataset(run.spark, run.options.data_dir).snapshot(feed, folders)


def _query(run: CommandContext) -> None:
    """Run a named query on a data folder."""
    run.deliver(named_queries()[run.options.name](run.spark, run.options.data_dir))


def _feed_option_name(feed: Feed) -> str:
    return f"--{feed.name.replace('_', '-')}"


def _build_parser() -> ArgumentParser:
    lake, feeds, consent, keys, batches, interval, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument(
        "--root", required=True, help="the folder below which the lake's tables lie"
    )
    lake.add_argument(
        "--database",
        required=True,
        help="the catalog database in which they are registered",
    )
    lake.add_argument(
        "--compress", action="store_true", help="write JSON tables with gzip"
    )
    for feed in FEEDS:
        feeds.add_argument(
            _feed_option_name(feed),
            nargs="+",
            metavar="FOLDER",
            help="the feed's landing folders",
        )
    consent.add_argument(
        "--without-withdrawn",
        action="store_true",
        help="leave out customers who have withdrawn",
    )
    keys.add_argument(
        "--new-keys",
        action="store_true",
        help="carry undeclared keys into the trusted zone",
    )
    batches.add_argument(
        "--batch-bytes",
        type=int,
        help="commit a backlog in batches of about this size per folder",
    )
    interval.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for files at this interval",
    )
    output.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing its top",
    )

    parser = ArgumentParser(prog="stridelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[CommandContext], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--job-name",
            default="stridelake",
            help="names the application and its quality results",
        )
        subparser.set_defaults(command=handler, new_keys=False, without_withdrawn=False)
        return subparser

    build = add_command("build", _build, lake, feeds, consent, keys)
    build.add_argument(
        "--only",
        nargs="+",
        choices=[table.name for table in JOBS],
        metavar="TABLE",
        help="%(choices)s",
    )
    build.add_argument(
        "--observe",
        action="store_true",
        help="publish the nulls and range of every column written",
    )
    build.add_argument("--run-id", help="give the id of a stopped run to finish it")
    build.add_argument(
        "--report",
        action="store_true",
        help="read the tables back and print their sizes",
    )
    add_command("purge", _purge, lake, feeds)
    add_command("append", _append, lake, feeds, keys, batches)
    add_command("refresh", _refresh, lake, feeds, consent, keys, batches, interval)
    compact = add_command("compact", _compact, lake)
    compact.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of file to aim for",
    )
    stream = add_command("stream", _stream, lake, feeds, batches, interval)
    stream.add_argument("table", choices=STREAMED_TABLES)
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="for customer_curated; one per core by default",
    )
    add_command("load", _load, lake, feeds)
    add_command("quarantine", _quarantine, lake, feeds)
    add_command("replay", _replay, lake, feeds, consent, keys)
    add_command("sql", _sql, lake, feeds, output).add_argument("text", help="the query")
    train = add_command("train", _train, lake)
    train.add_argument(
        "--held-out-from",
        type=int,
        required=True,
        metavar="EPOCH_MS",
        help="test from this time on",
    )
    add_command("score", _score, lake, output)
    add_command("snapshot", _snapshot, feeds).add_argument(
        "data_dir", help="the folder to write"
    )
    query = add_command("query", _query, output)
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    query.add_argument("data_dir", help="the folder of Parquet tables")
    return parser

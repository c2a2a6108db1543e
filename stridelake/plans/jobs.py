"""Definitions and dependencies of the batch jobs that write the trusted and curated zones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stridelake.analytics.strides import stride_features
from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER, Feed
from stridelake.operators import clocks, consent, ownership, zones
from stridelake.operators.joins import SAMPLE_FRACTION
from stridelake.plans import tables
from stridelake.storage.lake import Lake, Table

Landing = Mapping[Feed, DataFrame]


@dataclass(frozen=True)
class ZoneJob:
    """A job that applies ``transform`` to landing feeds and catalog tables and writes ``output``.

    Its quality results are published under ``quality_context``. If ``samples_inputs`` is set, the transform
    also receives a sample of each table, so it can partition its join without parsing the tables twice.
    """

    output: Table
    quality_context: str
    transform: Callable[..., DataFrame]
    inputs: tuple[Feed | Table, ...]
    samples_inputs: bool = False

    def rows(self, lake: Lake, landing: Landing) -> DataFrame:
        input_dfs = [
            landing[source] if isinstance(source, Feed) else lake.read(source)
            for source in self.inputs
        ]
        if self.samples_inputs:
            return self.transform(
                *input_dfs,
                samples=[lake.sample(table, SAMPLE_FRACTION) for table in self.inputs],
            )
        return self.transform(*input_dfs)


# Listed in dependency order.
ZONE_JOBS = (
    ZoneJob(
        tables.CUSTOMER_TRUSTED,
        "customer_trusted_quality_check",
        zones.trusted_customers,
        inputs=(CUSTOMER,),
    ),
    ZoneJob(
        tables.ACCELEROMETER_TRUSTED,
        "accelerometer_trusted_quality_check",
        zones.trusted_motion,
        inputs=(ACCELEROMETER, tables.CUSTOMER_TRUSTED),
    ),
    ZoneJob(
        tables.CUSTOMER_CURATED,
        "customer_curated_quality_validation",
        zones.curated_customers,
        inputs=(tables.CUSTOMER_TRUSTED, tables.ACCELEROMETER_TRUSTED),
    ),
    ZoneJob(
        tables.STEP_TRAINER_TRUSTED,
        "step_trainer_trusted_quality_check",
        zones.trusted_steps,
        inputs=(STEP_TRAINER, tables.CUSTOMER_CURATED),
    ),
    ZoneJob(
        tables.MACHINE_LEARNING_CURATED,
        "ml_dataset_quality_validation",
        zones.paired_readings,
        inputs=(tables.STEP_TRAINER_TRUSTED, tables.ACCELEROMETER_TRUSTED),
        samples_inputs=True,
    ),
)

# These jobs read only landing feeds and run on demand.
COMPANION_JOBS = (
    ZoneJob(
        tables.CONSENT_HISTORY,
        "consent_history_quality_check",
        consent.consent_periods,
        inputs=(CUSTOMER,),
    ),
    ZoneJob(
        tables.ACCELEROMETER_AFTER_CONSENT,
        "accelerometer_after_consent_quality_check",
        consent.motion_since_consent,
        inputs=(ACCELEROMETER, CUSTOMER),
    ),
    ZoneJob(
        tables.STEP_TRAINER_TRUSTED_ONCE,
        "step_trainer_trusted_once_quality_check",
        ownership.steps_of_curated_serials,
        inputs=(STEP_TRAINER, ACCELEROMETER, CUSTOMER),
    ),
    ZoneJob(
        tables.MACHINE_LEARNING_SAME_OWNER,
        "machine_learning_same_owner_quality_check",
        ownership.pairs_of_one_owner,
        inputs=(STEP_TRAINER, ACCELEROMETER, CUSTOMER),
    ),
    ZoneJob(
        tables.MACHINE_LEARNING_NEAREST_TIME,
        "machine_learning_nearest_time_quality_check",
        ownership.pairs_nearest_in_time,
        inputs=(STEP_TRAINER, ACCELEROMETER, CUSTOMER),
    ),
    ZoneJob(
        tables.MACHINE_LEARNING_CLOCK_CORRECTED,
        "machine_learning_clock_corrected_quality_check",
        clocks.pairs_on_corrected_clocks,
        inputs=(STEP_TRAINER, ACCELEROMETER, CUSTOMER),
    ),
    ZoneJob(
        tables.STRIDE_FEATURES,
        "stride_motion_features_quality_check",
        stride_features,
        inputs=(STEP_TRAINER, ACCELEROMETER, CUSTOMER),
    ),
)

JOBS = {job.output: job for job in (*ZONE_JOBS, *COMPANION_JOBS)}


def resolve_jobs(table: Table) -> tuple[ZoneJob, ...]:
    """Return the job that writes ``table``, preceded by all of its upstream jobs."""
    return (
        ZONE_JOBS[: tables.ZONE_TABLES.index(table) + 1]
        if table in tables.ZONE_TABLES
        else (JOBS[table],)
    )


def get_input_feeds(jobs: Iterable[ZoneJob]) -> list[Feed]:
    """Return the distinct landing feeds that the jobs read."""
    return list(
        dict.fromkeys(
            source for job in jobs for source in job.inputs if isinstance(source, Feed)
        )
    )

"""Training examples: distinct joined trainer and accelerometer readings with finite axes and a valid distance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, STEP_TRAINER
from stridelake.functions.readings import (
    STEP_DISTANCE_MM,
    has_finite_axes,
    has_valid_distance,
    magnitude,
)
from stridelake.operators.joins import lookup_large
from stridelake.operators.lanes import deduplicate_readings
from stridelake.operators.ownership import steps_of_curated_serials
from stridelake.operators.zones import (
    join_on_time,
    filter_by_trusted_users,
    trusted_customers,
)
from stridelake.session import run_concurrently
from stridelake.storage.workspace import materialize

# Phone accelerometers have a resolution of 0.001 g.
MAGNITUDE_STEPS_PER_G = 1000


@dataclass(frozen=True)
class Examples:
    """Training examples, kept as separate step trainer and accelerometer DataFrames.

    Their join grows faster than the inputs, so models train on :meth:`labelled` instead.
    """

    steps: DataFrame
    motion: DataFrame

    @classmethod
    def from_trusted(cls, steps: DataFrame, motion: DataFrame) -> Examples:
        """Build examples from the two sensor tables in the trusted zone."""
        steps = steps.filter(F.isnotnull("sensorreadingtime") & has_valid_distance())
        motion = motion.filter(F.isnotnull("timestamp") & has_finite_axes())
        return cls(
            deduplicate_readings(
                steps.select(STEP_TRAINER.columns), STEP_TRAINER.time_column
            ),
            deduplicate_readings(
                motion.select(ACCELEROMETER.columns), ACCELEROMETER.time_column
            ),
        )

    @classmethod
    def from_landing(
        cls, customers: DataFrame, motion: DataFrame, steps: DataFrame
    ) -> Examples:
        """Build examples directly from the landing tables, without building the zones."""
        trusted_motion = filter_by_trusted_users(motion, trusted_customers(customers))
        return cls.from_trusted(
            steps_of_curated_serials(steps, motion, customers), trusted_motion
        )

    def stored(self) -> Examples:
        """Materialize both DataFrames for reuse across multiple passes."""
        spark = self.steps.sparkSession
        return Examples(
            *run_concurrently(
                spark, lambda: materialize(self.steps), lambda: materialize(self.motion)
            )
        )

    def split_at(self, cutoff: int) -> tuple[Examples, Examples]:
        """Split into examples before ``cutoff`` and examples at or after it."""
        steps_before_cutoff = F.col("sensorreadingtime") < cutoff
        motion_before_cutoff = F.col("timestamp") < cutoff
        return (
            Examples(
                self.steps.filter(steps_before_cutoff),
                self.motion.filter(motion_before_cutoff),
            ),
            Examples(
                self.steps.filter(~steps_before_cutoff),
                self.motion.filter(~motion_before_cutoff),
            ),
        )

    def pairs(self) -> DataFrame:
        return join_on_time(self.steps, self.motion)

    def labelled(self) -> DataFrame:
        """Join each accelerometer reading to the aggregated trainer readings at the same timestamp.

        ``examples`` counts the trainer readings and ``positives`` counts those labelled as steps.
        ``mean_distance`` and ``distance_variance`` summarize the distances of all these readings.
        """
        distance = F.col("distancefromobject")
        labels = self.steps.groupBy(F.col("sensorreadingtime").alias("timestamp")).agg(
            F.count("*").alias("examples"),
            F.count_if(distance < STEP_DISTANCE_MM).alias("positives"),
            F.avg(distance).alias("mean_distance"),
            F.var_pop(distance).alias("distance_variance"),
        )
        return lookup_large(self.motion, labels, "timestamp")

    def by_magnitude(self, max_magnitude: float) -> DataFrame:
        """Bin the examples by ``magnitude`` at the accelerometer's resolution, capped at ``max_magnitude``.

        For a model that uses only magnitude, these few thousand weighted rows represent the full dataset.
        """
        weight = F.col("examples")
        means = [
            (F.sum(F.col(name) * weight) / F.sum(weight)).alias(name)
            for name in ("magnitude", "mean_distance")
        ]
        binned = (
            self.labelled()
            .withColumn("magnitude", F.least(magnitude(), F.lit(max_magnitude)))
            .groupBy(F.floor(F.col("magnitude") * MAGNITUDE_STEPS_PER_G).alias("level"))
            .agg(
                F.sum(weight).alias("examples"),
                F.sum("positives").alias("positives"),
                *means,
            )
        )
        return materialize(binned.drop("level"))

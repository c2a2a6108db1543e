"""Backtest the distance model: retrain it after each lake refresh and evaluate it on the next run's new examples.

Both jobs depend only on persisted state: the zone tables in the catalog and the saved models.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from stridelake.functions.readings import has_finite_axes, has_valid_distance
from stridelake.models import distance
from stridelake.models.examples import Examples
from stridelake.models.metrics import report, root_mean_squared_error
from stridelake.operators.joins import prefilter_by_key
from stridelake.operators.lanes import aggregate_readings
from stridelake.operators.zones import PAIR_COLUMNS, PAIR_DDL
from stridelake.plans import tables
from stridelake.plans.run import register_tables
from stridelake.storage.lake import Lake, Table
from stridelake.storage.workspace import materialize, scratch

PREDICTIONS = Table(
    "distance_backtest", "models/distance_backtest", "parquet", ("run_no",)
)

_MODELS_FOLDER = "models/distance_by_run"


def train_after_run(lake: Lake, run_no: int) -> None:
    """Train and save a model on all examples so far, if there are any. Call this before the next run starts."""
    if lake.folder(_MODELS_FOLDER).has(f"{run_no}.json"):
        return
    register_tables(lake, tables.ZONE_TABLES)
    examples = Examples.from_trusted(
        lake.read(tables.STEP_TRAINER_TRUSTED), lake.read(tables.ACCELEROMETER_TRUSTED)
    )
    with scratch():
        binned = examples.by_magnitude(distance.MAGNITUDE_LIMIT_G)
        if num_examples := binned.agg(F.sum("examples")).first()[0]:
            distance.fit(binned).write().overwrite().save(
                lake.path(f"{_MODELS_FOLDER}/{run_no}")
            )
    lake.folder(_MODELS_FOLDER).add_record(
        f"{run_no}.json", {"trained_on": num_examples}
    )


def score_run(lake: Lake, run_no: int) -> None:
    """Score the examples first seen in this run with the previous run's model, and report the RMSE."""
    lake.declare(
        PREDICTIONS,
        f"{PAIR_DDL}, trained_on bigint, predicted_distance double, run_no int",
    )
    metadata = lake.folder(_MODELS_FOLDER).read_record(f"{run_no - 1}.json")
    if not metadata or not metadata["trained_on"]:
        return
    register_tables(lake, [tables.MACHINE_LEARNING_CURATED])
    examples = lake.read(tables.MACHINE_LEARNING_CURATED).filter(
        has_finite_axes() & has_valid_distance()
    )
    model = LinearRegressionModel.load(lake.path(f"{_MODELS_FOLDER}/{run_no - 1}"))
    with scratch():
        current = materialize(
            examples.filter(F.col("run_no") == run_no).select(*PAIR_COLUMNS, "run_no")
        )
        history = prefilter_by_key(
            examples.filter(F.col("run_no") < run_no),
            "sensorreadingtime",
            current,
            "sensorreadingtime",
        )
        combined = current.union(history.select(current.columns))
        first_seen = aggregate_readings(
            combined, PAIR_COLUMNS, "sensorreadingtime", F.min("run_no").alias("run_no")
        )
        unseen = first_seen.filter(F.col("run_no") == run_no).drop("run_no")
        unseen = unseen.withColumn(
            "trained_on", F.lit(metadata["trained_on"]).cast("bigint")
        )
        lake.put_partition(PREDICTIONS, distance.predict(model, unseen), run_no=run_no)

    labelled = (
        lake.read(PREDICTIONS)
        .filter(F.col("run_no") == run_no)
        .selectExpr(
            "predicted_distance",
            "1 AS examples",
            "distancefromobject AS mean_distance",
            "0 AS distance_variance",
        )
    )
    report(
        lake,
        f"distance_after_run_{run_no - 1}",
        root_mean_squared_error(labelled, "predicted_distance"),
    )

"""Detect steps from accelerometer readings alone.

Step probability increases with acceleration magnitude, regardless of phone orientation. Isotonic
regression fits this relationship as calibrated probabilities without assuming a functional form.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER
from stridelake.functions.readings import SATURATION_G, magnitude
from stridelake.models.examples import Examples
from stridelake.models.metrics import area_under_roc, report
from stridelake.operators.frames import create_literal_df
from stridelake.session import run_concurrently
from stridelake.storage.lake import Lake, Table

MODEL_FOLDER = "models/steps"
STEP_SCORES = Table("step_scores", "accelerometer/step_scores", "parquet")

TILT = 1e-4


def train(examples: Examples) -> IsotonicRegressionModel | None:
    """Fit the step probability model, or return None if either class (step or rest) has no examples."""
    binned = examples.by_magnitude(SATURATION_G)
    positives, total = binned.agg(F.sum("positives"), F.sum("examples")).first()
    if not positives or positives == total:
        return None
    regression = IsotonicRegression(
        featuresCol="magnitude",
        labelCol="step_share",
        weightCol="examples",
        predictionCol="step_probability",
    )
    return regression.fit(
        binned.withColumn("step_share", F.col("positives") / F.col("examples"))
    )


def load(lake: Lake) -> IsotonicRegressionModel:
    """Load the model last saved by :func:`train_and_score`."""
    return IsotonicRegressionModel.load(lake.path(MODEL_FOLDER))


def score(model: IsotonicRegressionModel, readings: DataFrame) -> DataFrame:
    """Add ``step_probability`` to rows with finite ``x``, ``y`` and ``z``.

    The fitted curve has flat segments, so a small increasing term breaks ties in favour of higher magnitudes.
    """
    scored = model.transform(readings.withColumn("magnitude", magnitude()))
    tie_breaker = 1 - 1 / (F.col("magnitude") + 2)
    probability = F.least(
        F.col("step_probability") * (1 - TILT) + tie_breaker * TILT, F.lit(1.0)
    )
    return scored.withColumn("step_probability", probability).drop("magnitude")


def train_and_score(lake: Lake, examples: Examples, held_out_from: int) -> None:
    """Train on examples before ``held_out_from``, save the model and write all test scores to ``step_scores``.

    The model is evaluated on the test readings that have a matching trainer reading.
    """
    train_set, test_set = examples.split_at(held_out_from)
    model = train(train_set)
    if model is None:
        lake.replace(
            STEP_SCORES,
            create_literal_df(
                lake.spark, [], f"{ACCELEROMETER.ddl}, step_probability double"
            ),
        )
        return
    scored = Examples(test_set.steps, score(model, test_set.motion))
    run_concurrently(
        lake.spark,
        lambda: model.write().overwrite().save(lake.path(MODEL_FOLDER)),
        lambda: lake.replace(STEP_SCORES, scored.motion),
        lambda: report(
            lake, "steps", area_under_roc(scored.labelled(), "step_probability")
        ),
    )

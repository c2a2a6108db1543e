"""Global regression model that predicts trainer distance from accelerometer readings.

Phone orientation affects the individual axes but not the acceleration magnitude, so the model
is a linear spline over the magnitude.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.readings import magnitude
from stridelake.models.examples import Examples
from stridelake.models.metrics import report, root_mean_squared_error
from stridelake.operators.frames import create_literal_df
from stridelake.operators.zones import PAIR_DDL
from stridelake.session import run_concurrently
from stridelake.storage.lake import Lake

MODEL_FOLDER = "models/distance"

# Stepping stays below 2 g; higher values are spikes. The spline's slope can change at each knot.
MAGNITUDE_LIMIT_G = 2.0
KNOTS_G = (0.8, 0.9, 1.0, 1.1, 1.2, 1.3, 1.4, 1.6)

# Just enough regularization to keep the spline straight where training data is sparse.
RIDGE = 0.001


def train(examples: Examples) -> LinearRegressionModel | None:
    """Fit the spline by least squares, or return None if there are no examples."""
    binned = examples.by_magnitude(MAGNITUDE_LIMIT_G)
    return None if binned.isEmpty() else fit(binned)


def fit(binned: DataFrame) -> LinearRegressionModel:
    """Fit the spline to examples binned by magnitude."""
    regression = LinearRegression(
        labelCol="mean_distance",
        weightCol="examples",
        predictionCol="predicted_distance",
        regParam=RIDGE,
        standardization=False,
        solver="normal",
    )
    return regression.fit(
        binned.withColumn("features", _spline_features(F.col("magnitude")))
    )


def load(lake: Lake) -> LinearRegressionModel:
    """Load the model last saved by :func:`train_and_test`."""
    return LinearRegressionModel.load(lake.path(MODEL_FOLDER))


def predict(model: LinearRegressionModel, readings: DataFrame) -> DataFrame:
    """Add ``predicted_distance`` to rows with finite ``x``, ``y`` and ``z``."""
    capped_magnitude = F.least(magnitude(), F.lit(MAGNITUDE_LIMIT_G))
    return model.transform(
        readings.withColumn("features", _spline_features(capped_magnitude))
    ).drop("features")


def train_and_test(lake: Lake, examples: Examples, held_out_from: int) -> DataFrame:
    """Train on examples before ``held_out_from``, save the model, report test RMSE and return test predictions."""
    train_set, test_set = examples.split_at(held_out_from)
    model = train(train_set)
    if model is None:
        return create_literal_df(
            lake.spark, [], f"{PAIR_DDL}, predicted_distance double"
        )
    predictions = Examples(test_set.steps, predict(model, test_set.motion))
    run_concurrently(
        lake.spark,
        lambda: model.write().overwrite().save(lake.path(MODEL_FOLDER)),
        lambda: report(
            lake,
            "distance",
            root_mean_squared_error(predictions.labelled(), "predicted_distance"),
        ),
    )
    return predictions.pairs()


def _spline_features(magnitude_col: Column) -> Column:
    hinge_terms = [F.greatest(magnitude_col - knot, F.lit(0.0)) for knot in KNOTS_G]
    return array_to_vector(F.array(magnitude_col, *hinge_terms))

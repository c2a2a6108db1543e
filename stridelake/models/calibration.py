"""Per-user ridge regression of trainer distance on the three accelerometer axes.

The fit needs only means and covariances. These support partial aggregation, so no single task has
to hold all of a user's examples. The normal equations are then solved with column expressions.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.readings import AXES
from stridelake.models.examples import Examples
from stridelake.storage.lake import Table

CALIBRATIONS = Table("distance_calibrations", "models/calibrations", "parquet")

MIN_EXAMPLES = 30
RIDGE = 0.001
NEGLIGIBLE = 0.0001

# The axes, plus d for distance. Column xd holds the covariance of x and d, and so on.
_VARIABLES = (*AXES, "d")
_PRODUCTS = list(combinations_with_replacement(_VARIABLES, 2))

# Gaussian elimination on the three normal equations. Every pivot is at least the ridge penalty.
_SOLVER_EXPRS = (
    "xx + ridge AS pivot_x",
    "greatest(yy - xy * xy / pivot_x, 0) + ridge AS pivot_y",
    "yz - xy * xz / pivot_x AS rest_yz",
    "yd - xy * xd / pivot_x AS rest_yd",
    "greatest(zz - xz * xz / pivot_x - rest_yz * rest_yz / pivot_y, 0) + ridge AS pivot_z",
    "(zd - xz * xd / pivot_x - rest_yz * rest_yd / pivot_y) / pivot_z AS coef_z",
    "(rest_yd - rest_yz * coef_z) / pivot_y AS coef_y",
    "(xd - xy * coef_y - xz * coef_z) / pivot_x AS coef_x",
    "mean_d - coef_x * mean_x - coef_y * mean_y - coef_z * mean_z AS intercept",
    "coef_x * (xd + ridge * coef_x) + coef_y * (yd + ridge * coef_y) + coef_z * (zd + ridge * coef_z) AS explained",
    "sqrt(greatest(dd + spread - explained, 0)) AS rmse",
)
_RESULT_COLUMNS = ("intercept", "coef_x", "coef_y", "coef_z", "rmse")


def calibrate_users(
    examples: Examples, min_examples: int = MIN_EXAMPLES, ridge: float = RIDGE
) -> DataFrame:
    """Return ``intercept``, ``coef_x``, ``coef_y``, ``coef_z`` and ``rmse`` for each user with enough examples.

    The fit minimizes the mean squared error plus ``ridge`` times the squared coefficients, which has
    a unique solution even if an axis is constant. Negligible values are set to 0.
    """
    moments = _compute_moments(examples.labelled()).filter(
        F.col("examples") >= min_examples
    )
    solved = moments.withColumn("ridge", F.lit(ridge)).selectExpr(
        "user", "examples", *_SOLVER_EXPRS
    )
    result_cols = [
        F.when(F.abs(name) < NEGLIGIBLE, 0.0).otherwise(F.col(name)).alias(name)
        for name in _RESULT_COLUMNS
    ]
    return solved.select("user", "examples", *result_cols)


def _compute_moments(labelled: DataFrame) -> DataFrame:
    """Compute each user's means, covariances and mean per-timestamp distance variance (``spread``).

    Spark's covariance is numerically stable but does not support weights. It is therefore computed per
    group of equally weighted readings, and each user's few groups are then pooled around their overall mean.
    """
    group_stats = (
        labelled.withColumnRenamed("mean_distance", "d")
        .groupBy("user", "examples")
        .agg(
            F.sum("examples").alias("weight"),
            F.avg("distance_variance").alias("spread"),
            *(F.avg(a).alias(a) for a in _VARIABLES),
            *(F.covar_pop(a, b).alias(a + b) for a, b in _PRODUCTS),
        )
    )
    user_window = Window.partitionBy("user")
    share = F.col("share")
    deviations = {a: F.col(a) - F.col(f"mean_{a}") for a in _VARIABLES}
    return (
        group_stats.withColumn(
            "share", F.col("weight") / F.sum("weight").over(user_window)
        )
        .withColumns(
            {f"mean_{a}": F.sum(share * F.col(a)).over(user_window) for a in _VARIABLES}
        )
        .groupBy("user")
        .agg(
            F.sum("weight").alias("examples"),
            F.sum(share * F.col("spread")).alias("spread"),
            *(F.max(f"mean_{a}").alias(f"mean_{a}") for a in _VARIABLES),
            *(
                F.sum(share * (F.col(a + b) + deviations[a] * deviations[b])).alias(
                    a + b
                )
                for a, b in _PRODUCTS
            ),
        )
    )

"""Model training and feature engineering queries on the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.analytics.cadence import estimate_cadences
from stridelake.models import anomalies, calibration, distance, postures, steps
from stridelake.models.examples import Examples
from stridelake.models.sessions import compute_session_features
from stridelake.plans.tables import STRIDE_FEATURES
from stridelake.queries.lakes import build_lake_from_tables, create_empty_lake
from stridelake.sources.dataset import Dataset

# 2024-03-25 00:00 UTC: the last week is held out from training.
HOLDOUT_START_MS = 1_711_324_800_000


def distance_model(
    spark: SparkSession, data_dir: str, held_out_from: int = HOLDOUT_START_MS
) -> DataFrame:
    """Train a model on phone motion and return the holdout examples with their predicted distance."""
    return distance.train_and_test(
        create_empty_lake(spark),
        _load_examples(spark, data_dir).stored(),
        held_out_from,
    )


def distance_model_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of per-user linear calibrations from phone motion to trainer distance."""
    return create_empty_lake(spark).replace(
        calibration.CALIBRATIONS,
        calibration.calibrate_users(_load_examples(spark, data_dir)),
    )


def step_detector(
    spark: SparkSession, data_dir: str, held_out_from: int = HOLDOUT_START_MS
) -> DataFrame:
    """Predict the step probability for every trusted reading in the holdout week, paired or not."""
    lake = create_empty_lake(spark)
    steps.train_and_score(lake, _load_examples(spark, data_dir).stored(), held_out_from)
    return lake.read(steps.STEP_SCORES)


def posture_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster consenting users' motion into four typical phone-carrying postures."""
    dataset = Dataset(spark, data_dir)
    return postures.find_postures(dataset.motion, dataset.customers)


def motion_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of consenting users' sessions, scored by deviation from each user's baseline motion."""
    dataset = Dataset(spark, data_dir)
    return anomalies.fit_and_score(
        create_empty_lake(spark),
        compute_session_features(dataset.motion, dataset.steps, dataset.customers),
    )


def stride_motion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a curated table of trainer strides with pace, impact and sway features from the owner's phone."""
    return build_lake_from_tables(Dataset(spark, data_dir), STRIDE_FEATURES).read(
        STRIDE_FEATURES
    )


def phone_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each consenting user's cadence per 30-second window from phone data alone; no trainer is required."""
    dataset = Dataset(spark, data_dir)
    return estimate_cadences(dataset.motion, dataset.customers)


def _load_examples(spark: SparkSession, data_dir: str) -> Examples:
    dataset = Dataset(spark, data_dir)
    return Examples.from_landing(dataset.customers, dataset.motion, dataset.steps)

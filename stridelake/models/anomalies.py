"""Detect sessions with sensor faults or motion that deviates from the user's stepping baseline.

A user's baseline for a feature is its weighted median across their sessions. Sigma is estimated from the
interquartile range (IQR), so both are robust to outliers. The fewer sessions a user has, the more these
estimates shrink towards the global prior. Every session is scored, but one with few samples needs a larger
deviation to reach the same score. Sessions come from :mod:`stridelake.models.sessions`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import lookup_large
from stridelake.storage.lake import Lake, Table
from stridelake.storage.workspace import materialize, scratch

MOTION_BASELINES = Table("motion_norms", "models/motion_norms", "parquet")
MOTION_ANOMALIES = Table("motion_anomalies", "accelerometer/anomalies", "parquet")


@dataclass(frozen=True)
class SessionFeature:
    """A session feature column, its minimum standard deviation, and the likely cause of an anomaly in it.

    ``at_rest`` is the value for a stationary user with healthy sensors. Moving less than usual is not an
    anomaly, so all values between ``at_rest`` and the baseline are normal. If it is None, the feature is only
    meaningful while the user is stepping. ``evidence`` names the feature's sample count column. Features
    that are not ``personal`` indicate a fault however often they occur, and use the global baseline.
    """

    name: str
    least_sigma: float
    cause: str
    at_rest: float | None
    evidence: str = "measured_instants"
    personal: bool = True


# Order matters: a fault often affects several features, and the first anomalous one determines the cause.
SESSION_FEATURES = (
    SessionFeature(
        "missing_share", 0.05, "missing_axes", 0.0, "instants", personal=False
    ),
    SessionFeature("frozen_share", 0.04, "frozen_phone", 0.0, personal=False),
    SessionFeature(
        "trainer_error_share",
        0.05,
        "trainer_errors",
        0.0,
        "trainer_instants",
        personal=False,
    ),
    SessionFeature("peak_above_mean", 0.15, "jolt", 0.0),
    SessionFeature("magnitude_spread", 0.02, "unusual_vigour", 0.0),
    SessionFeature("mean_magnitude", 0.04, "biased_phone", 1.0),
    SessionFeature(
        "trainer_correlation", 0.15, "trainer_out_of_step", None, "paired_instants"
    ),
)

ANOMALY_THRESHOLD = 5.0

# Sample count at which a feature's confidence reaches 0.5.
HALF_CONFIDENCE_INSTANTS = 10

# Standard deviation of the magnitude at which the user is assumed to be stepping.
STEPPING_SPREAD_G = 0.12

# Weight of the global prior, as an equivalent number of user sessions.
PRIOR_SESSIONS = 3

# Maximum gap between a user's baseline and the global one, in standard deviations per session.
_SIGMAS_PER_SESSION = 3

# IQR of a normal distribution, in standard deviations.
_SIGMAS_PER_IQR = 1.349

# Healthy sensors never exceed this. Capping values here and rounding to 3 decimals bounds percentile memory use.
_MAX_FEATURE_VALUE = 16


def fit_and_score(lake: Lake, sessions: DataFrame) -> DataFrame:
    """Write user baselines to ``motion_norms`` and scored sessions to ``motion_anomalies``; return the latter."""
    with scratch():
        sessions = materialize(sessions)
        baselines = lake.replace(MOTION_BASELINES, fit_baselines(sessions))
        return lake.replace(MOTION_ANOMALIES, score_sessions(sessions, baselines))


def fit_baselines(sessions: DataFrame) -> DataFrame:
    """Compute ``<feature>_norm`` and ``<feature>_sigma`` per user for each feature in ``SESSION_FEATURES``."""
    quartiles = [
        _weighted_quartiles(feature).alias(feature.name) for feature in SESSION_FEATURES
    ]
    weights = [
        F.sum(_session_weight(feature)).alias(f"{feature.name}_sessions")
        for feature in SESSION_FEATURES
    ]
    global_stats = sessions.select(quartiles).first()
    user_stats = sessions.groupBy("user").agg(*quartiles, *weights)
    return user_stats.select(
        "user",
        *(
            col
            for feature in SESSION_FEATURES
            for col in _shrink_to_prior(feature, global_stats[feature.name])
        ),
    )


def score_sessions(sessions: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``anomalous``, ``likely_cause`` and ``stepping`` to each session.

    The score is the largest deviation of any feature from the user's baseline, in standard deviations,
    discounted for small samples. ``stepping`` is the confidence, from 0 to 1, that the user was stepping.
    """
    causes = [
        F.when(F.col("departures")[i] >= ANOMALY_THRESHOLD, feature.cause)
        for i, feature in enumerate(SESSION_FEATURES)
    ]
    return (
        lookup_large(sessions, baselines, "user", "left")
        .withColumns(
            {
                "stepping": _stepping_score(),
                "departures": F.array(*map(_deviation_score, SESSION_FEATURES)),
            }
        )
        .withColumns(
            {
                "anomaly_score": F.array_max("departures"),
                "likely_cause": F.coalesce(*causes),
            }
        )
        .withColumn("anomalous", F.isnotnull("likely_cause"))
        .select(
            *sessions.columns, "stepping", "anomaly_score", "anomalous", "likely_cause"
        )
    )


def _stepping_score() -> Column:
    """Score stepping from 0 to 1, using the magnitude spread or the count of trainer readings within step distance."""
    spread_ratio = F.least(
        F.zeroifnull("magnitude_spread") / STEPPING_SPREAD_G, F.lit(1.0)
    )
    return F.greatest(spread_ratio * spread_ratio, _sample_confidence("near_instants"))


def _sample_confidence(count_col: str) -> Column:
    return F.col(count_col) / (F.col(count_col) + HALF_CONFIDENCE_INSTANTS)


def _session_weight(trait: SessionFeature) -> Column:
    """Return a session's weight in its user's baseline, from 0 to 1."""
    return _sample_confidence(trait.evidence) * (
        _stepping_score() if trait.personal else 1
    )


def _weighted_quartiles(trait: SessionFeature) -> Column:
    value = F.when(
        F.col(trait.name) > _MAX_FEATURE_VALUE, _MAX_FEATURE_VALUE
    ).otherwise(F.round(trait.name, 3))
    return F.percentile(value, [0.25, 0.5, 0.75], F.ceil(100 * _session_weight(trait)))


def _shrink_to_prior(
    trait: SessionFeature, prior_quartiles: Sequence[float] | None
) -> tuple[Column, Column]:
    """Shrink a user's baseline and sigma towards the global prior, more strongly for users with fewer sessions."""
    q1, prior_median, q3 = prior_quartiles or [trait.at_rest or 0.0] * 3
    prior_sigma = max((q3 - q1) / _SIGMAS_PER_IQR, trait.least_sigma)
    user_quartiles = F.col(trait.name)
    num_sessions = F.col(f"{trait.name}_sessions") * int(trait.personal)

    def shrink(user_value: Column, prior_value: float, max_delta: Column) -> Column:
        # With few sessions, an outlier can itself be a quartile, so clamp its influence.
        delta = F.greatest(
            F.least(F.zeroifnull(user_value - prior_value), max_delta), -max_delta
        )
        return prior_value + delta * num_sessions / (num_sessions + PRIOR_SESSIONS)

    baseline = shrink(
        user_quartiles[1],
        prior_median,
        _SIGMAS_PER_SESSION * num_sessions * prior_sigma,
    )
    # Treat the gap between the user's median and the shrunk baseline as additional uncertainty.
    user_sigma = F.hypot(
        (user_quartiles[2] - user_quartiles[0]) / _SIGMAS_PER_IQR,
        user_quartiles[1] - baseline,
    )
    sigma = F.greatest(
        shrink(user_sigma, prior_sigma, num_sessions * prior_sigma),
        F.lit(trait.least_sigma),
    )
    return baseline.alias(f"{trait.name}_norm"), sigma.alias(f"{trait.name}_sigma")


def _deviation_score(trait: SessionFeature) -> Column:
    value = F.col(trait.name)
    baseline = F.col(f"{trait.name}_norm")
    confidence = _sample_confidence(trait.evidence)
    if trait.at_rest is None:
        deviation = F.abs(value - baseline)
        confidence = confidence * _stepping_score()
    else:
        rest_value = F.lit(trait.at_rest)
        deviation = F.greatest(
            value - F.greatest(baseline, rest_value),
            F.least(baseline, rest_value) - value,
            F.lit(0.0),
        )
    return deviation / F.col(f"{trait.name}_sigma") * F.sqrt(confidence)

"""Test the models against baselines, closed-form solutions and holdout data."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.models import anomalies, calibration, distance, postures, steps
from stridelake.models.examples import Examples
from stridelake.models.metrics import MODEL_METRICS
from stridelake.models.sessions import compute_session_features
from stridelake.queries import learning, upkeep
from stridelake.queries.definitions import get_definition_sql
from tests.awkward import write_edge_case_folder, write_data_folder
from tests.support import (
    assert_same_rows,
    make_customer,
    connect_duckdb,
    make_df,
    reopen_lake,
    collect_sorted_rows,
)

AXES = ["x", "y", "z"]


@pytest.fixture(scope="module")
def folder(test_data):
    return test_data / "sf0.01"


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


def load_examples(data_dir) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .sql(get_definition_sql("learning_examples"))
        .to_arrow_table()
        .to_pandas()
    )


def compute_magnitude(pdf: pd.DataFrame) -> np.ndarray:
    return np.linalg.norm(pdf[AXES].to_numpy(float), axis=1)


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def auc(scores, is_positive) -> float:
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(ranks) - n_pos)
    )


def make_walk_examples(spark, distance_fn) -> Examples:
    """Build 200 examples whose acceleration magnitude cycles from 0.8 to 1.7 g."""
    magnitudes = {ts: 0.8 + ts % 10 / 10 for ts in range(200)}
    return Examples(
        make_df(
            spark,
            STEP_TRAINER,
            [
                (ts, "s", distance_fn(ts, magnitude))
                for ts, magnitude in magnitudes.items()
            ],
        ),
        make_df(
            spark,
            ACCELEROMETER,
            [("u", ts, 0.0, magnitude, 0.0) for ts, magnitude in magnitudes.items()],
        ),
    )


def test_distance_model_beats_linear_baseline_on_holdout(spark, folder):
    examples = load_examples(folder)
    is_train = examples.sensorreadingtime < learning.HOLDOUT_START_MS
    predictions = learning.distance_model(spark, str(folder)).toArrow().to_pandas()
    assert_same_rows(
        predictions.iloc[:, :-1].itertuples(index=False),
        examples[~is_train].itertuples(index=False),
    )
    linear_fit = np.polyfit(
        np.minimum(compute_magnitude(examples[is_train]), 2),
        examples[is_train].distancefromobject,
        1,
    )
    baseline_rmse = rmse(
        np.polyval(linear_fit, np.minimum(compute_magnitude(predictions), 2))
        - predictions.distancefromobject
    )
    assert (
        rmse(predictions.predicted_distance - predictions.distancefromobject)
        < baseline_rmse
    )


def test_backtest_scores_each_run_with_model_trained_on_prior_runs(spark, folder):
    pairs = connect_duckdb(folder).sql(get_definition_sql("incremental_lake_refresh"))
    usable = pairs.filter(
        "isfinite(x) AND isfinite(y) AND isfinite(z) AND distancefromobject BETWEEN 0 AND 8189"
    )
    examples = usable.query(
        "usable",
        "SELECT * EXCLUDE (run_no), min(run_no) AS run_no FROM usable GROUP BY ALL",
    ).df()
    predictions = (
        upkeep.incremental_model_backtest(spark, str(folder)).toArrow().to_pandas()
    )
    backtest_examples = examples[examples.run_no > 1]
    assert_same_rows(
        predictions.iloc[:, :-2].itertuples(index=False),
        backtest_examples.itertuples(index=False),
    )
    for run_no, test_pdf in predictions.groupby("run_no"):
        train_pdf = examples[examples.run_no < run_no]
        linear_fit = np.polyfit(
            np.minimum(compute_magnitude(train_pdf), 2), train_pdf.distancefromobject, 1
        )
        baseline_rmse = rmse(
            np.polyval(linear_fit, np.minimum(compute_magnitude(test_pdf), 2))
            - test_pdf.distancefromobject
        )
        assert set(test_pdf.trained_on) == {len(train_pdf)}
        assert (
            rmse(test_pdf.predicted_distance - test_pdf.distancefromobject)
            <= 1.05 * baseline_rmse
        )


def test_saved_distance_model_ignores_holdout_labels_and_reports_rmse(spark, lake):
    examples = make_walk_examples(
        spark,
        lambda ts, magnitude: round(400 - 200 * magnitude) + (1000 if ts >= 100 else 0),
    )
    predictions_df = distance.train_and_test(lake, examples, held_out_from=100)
    errors = collect_sorted_rows(
        predictions_df.selectExpr("distancefromobject - predicted_distance")
    )
    assert errors == [(pytest.approx(1000, abs=1),)] * 100
    _, holdout = examples.split_at(100)
    assert_same_rows(
        distance.predict(distance.load(reopen_lake(lake)), holdout.pairs()),
        predictions_df,
    )
    metrics_df = lake.read(MODEL_METRICS).select("model", "metric", "value", "examples")
    assert collect_sorted_rows(metrics_df) == [
        ("distance", "rmse", pytest.approx(1000, abs=1), 100)
    ]


def test_step_detector_auc_matches_magnitude_baseline_on_holdout(spark, folder):
    scores_pdf = learning.step_detector(spark, str(folder)).toArrow().to_pandas()
    holdout_filter = f'"timestamp" >= {learning.HOLDOUT_START_MS} AND isfinite(x) AND isfinite(y) AND isfinite(z)'
    readings = connect_duckdb(folder).sql(
        f"SELECT DISTINCT * FROM ({get_definition_sql('trusted_motion')}) WHERE {holdout_filter}"
    )
    assert_same_rows(
        scores_pdf.iloc[:, :-1].itertuples(index=False), readings.to_arrow_table()
    )
    assert scores_pdf.step_probability.between(0, 1).all()
    test_pdf = (
        load_examples(folder)
        .rename(columns={"sensorreadingtime": "timestamp"})
        .merge(scores_pdf)
    )
    is_positive = (test_pdf.distancefromobject < 150).to_numpy()
    assert (
        auc(test_pdf.step_probability, is_positive)
        >= auc(compute_magnitude(test_pdf), is_positive) - 0.02
    )


def test_saved_step_detector_reproduces_scores_and_reports_auc(spark, lake):
    examples = make_walk_examples(
        spark, lambda ts, magnitude: 100 if (magnitude > 1.25) == (ts < 100) else 275
    )
    steps.train_and_score(lake, examples, held_out_from=100)
    scores_df = lake.read(steps.STEP_SCORES)
    assert set(
        collect_sorted_rows(scores_df.selectExpr("y > 1.25", "round(step_probability)"))
    ) == {(True, 1), (False, 0)}
    _, holdout = examples.split_at(100)
    assert_same_rows(
        steps.score(steps.load(reopen_lake(lake)), holdout.motion), scores_df
    )
    assert collect_sorted_rows(
        lake.read(MODEL_METRICS).select("metric", "value", "examples")
    ) == [("auc", 0.0, 100)]


def test_constant_distance_gives_constant_predictions_and_no_step_scores(spark, lake):
    examples = make_walk_examples(spark, lambda ts, magnitude: 275)
    for holdout_start in (1, 100):
        predictions_df = distance.train_and_test(
            lake, examples, holdout_start
        ).selectExpr("round(predicted_distance, 6)")
        assert set(collect_sorted_rows(predictions_df)) == {(275.0,)}
    steps.train_and_score(lake, examples, held_out_from=100)
    assert collect_sorted_rows(lake.read(steps.STEP_SCORES)) == []


def fit_reference_ridge(examples: pd.DataFrame) -> list[tuple]:
    fits = []
    for user, user_pdf in examples.groupby("user"):
        if len(user_pdf) >= 30:
            features, target = (
                np.column_stack(
                    [np.ones(len(user_pdf)), user_pdf[AXES].to_numpy(float)]
                ),
                user_pdf.distancefromobject,
            )
            penalty = math.sqrt(0.001 * len(user_pdf)) * np.eye(4)[1:]
            coefs = np.linalg.lstsq(
                np.vstack([features, penalty]), np.append(target, [0, 0, 0]), rcond=0
            )[0]
            results = [
                value if abs(value) >= 1e-4 else 0
                for value in (*coefs, rmse(features @ coefs - target))
            ]
            fits.append(
                (
                    user,
                    len(user_pdf),
                    *(pytest.approx(value, rel=1e-7) for value in results),
                )
            )
    return fits


def test_per_user_calibration_matches_reference_ridge(spark, folder):
    assert collect_sorted_rows(
        learning.distance_model_per_user(spark, str(folder))
    ) == fit_reference_ridge(load_examples(folder))


def test_calibration_handles_constant_and_collinear_axes(spark):
    motion_rows = [("frozen", ts, 4096.5, 0.1, 0.1) for ts in range(30)]
    motion_rows += [("collinear", ts, ts / 8, ts / 4, 1.0) for ts in range(30)]
    motion_rows += [("too few", ts, 1.0, 1.0, 1.0) for ts in range(14)]
    trainer_rows = [
        (ts, f"s{n}", 100 + ts * n) for ts in range(30) for n in range(1 + ts % 3)
    ]
    examples = Examples(
        make_df(spark, STEP_TRAINER, trainer_rows),
        make_df(spark, ACCELEROMETER, motion_rows),
    )
    expected = fit_reference_ridge(examples.pairs().toArrow().to_pandas())
    assert (
        len(expected) == 2
        and collect_sorted_rows(calibration.calibrate_users(examples)) == expected
    )


def assert_valid_clustering(points: np.ndarray, clusters: list[tuple]) -> float:
    """Check the reported clusters against the points, and return their total squared error."""
    centroids = np.array([row[1:4] for row in clusters])
    assert [row[0] for row in clusters] == list(
        range(1, min(4, len(np.unique(points, axis=0))) + 1)
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    for label, (*_, size, error) in enumerate(clusters):
        in_cluster = sq_distances.argmin(axis=1) == label
        assert (size, error) == (
            in_cluster.sum(),
            pytest.approx(sq_distances[in_cluster, label].sum(), rel=1e-9, abs=0),
        )
        centroid_shift = np.linalg.norm(
            points[in_cluster].mean(axis=0) - centroids[label]
        )
        assert centroid_shift <= max(0.01, 1e-12 * np.abs(centroids[label]).max())
    return sq_distances.min(axis=1).sum()


def test_posture_cluster_error_is_close_to_best_reference_k_means_run(spark, folder):
    trusted_filter = (
        f"\"user\" IN (SELECT email FROM ({get_definition_sql('trusted_customers')}))"
    )
    readings = connect_duckdb(folder).sql(
        f"SELECT x, y, z FROM accelerometer_landing WHERE isfinite(x + y + z) AND {trusted_filter}"
    )
    points = np.array(readings.fetchall())
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(8):
        centroids = points[rng.choice(len(points), 4)]
        for _ in range(20):
            sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        errors.append(sq_distances.min(axis=1).sum())
    assert assert_valid_clustering(
        points, collect_sorted_rows(learning.posture_clusters(spark, str(folder)))
    ) <= 1.05 * min(errors)


@pytest.mark.parametrize(
    "positions",
    [
        [0.1] * 7,
        [0.1, 0.1, 0.1, 0.7, 0.7, -0.0, 0.0],
        [1 + step * 2**-20 for step in (0, 1, 5, 6, 12, 20, 21)],
        [0.0, 0.1, 1.0, 1.1, 2.0, 2.1, 3e38],
        [1e-30, 2e-30, 1.0, 1e30],
    ],
    ids=["one point", "three points", "all but equal", "one wild spike", "every scale"],
)
def test_k_means_is_close_to_brute_force_optimum(spark, positions):
    points = np.array(
        [(position, 0.3, -position) for position in positions], np.float32
    ).astype(float)
    min_error = min(
        sum(
            points[np.equal(labels, label)].var(axis=0).sum() * labels.count(label)
            for label in set(labels)
        )
        for labels in ((0, *rest) for rest in product(range(4), repeat=len(points) - 1))
    )
    clusters = collect_sorted_rows(
        postures.k_means(
            make_df(spark, "x float, y float, z float", points.tolist()), 4
        )
    )
    assert assert_valid_clustering(points, clusters) <= 1.25 * min_error


def test_flags_anomalous_sessions_against_per_user_baseline(spark, lake):
    motion_rows = []
    trainer_rows = []
    rng = np.random.default_rng(4)

    def add_session(
        user,
        session_no,
        amplitude,
        length=40,
        transform=lambda i, accel: accel,
        trainer_ok=True,
        stuck_at=275,
    ):
        for i in range(length):
            ts = session_no * 3_600_000 + i * 200
            signal = math.sin(i)
            motion_rows.append(
                (
                    user,
                    ts,
                    0.0,
                    0.0,
                    transform(i, 1 + amplitude * signal + rng.normal(0, 0.01)),
                )
            )
            distance = round(200 - 90 * signal) if trainer_ok else stuck_at
            trainer_rows.append(
                (ts + 70 * (user == "walker-3"), f"trainer of {user}", distance)
            )

    amplitude_by_user = {
        "athlete": 0.8,
        "refuser": 0.2,
        **{f"walker-{i}": 0.2 for i in range(5)},
    }
    for (user, amplitude), session_no in product(amplitude_by_user.items(), range(12)):
        add_session(user, session_no, amplitude)
    add_session(
        "walker-0", 20, 0.2, transform=lambda i, accel: 6.0 if i == 9 else accel
    )
    add_session("walker-1", 20, 0.2, transform=lambda i, accel: 1.0)
    add_session("walker-2", 20, 0.8)
    add_session("walker-3", 20, 0.2, trainer_ok=False)
    add_session(
        "walker-0",
        21,
        0.2,
        length=9,
        transform=lambda i, accel: 7.9 if i == 4 else accel,
    )
    add_session(
        "walker-1", 21, 0.0, transform=lambda i, accel: accel + 6.5, trainer_ok=False
    )
    add_session("walker-2", 21, 0.2, transform=lambda i, accel: None)
    add_session("walker-3", 21, 0.2, trainer_ok=False, stuck_at=8190)
    add_session("walker-4", 20, 0.2, length=3)
    add_session("walker-4", 21, 0.0, trainer_ok=False)
    add_session("walker-4", 22, 0.2, transform=lambda i, accel: accel + 0.3)
    add_session("newcomer", 0, 0.2, transform=lambda i, accel: 6.0 if i == 9 else accel)
    add_session("newcomer", 1, 0.2)
    add_session("newcomer", 2, 0.2)
    add_session("once", 0, 0.27)
    consent_by_user = {
        user: None if user == "refuser" else 1
        for user in (*amplitude_by_user, "newcomer", "once")
    }
    customer_rows = [
        make_customer(user, f"trainer of {user}", consent)
        for user, consent in consent_by_user.items()
    ]

    features_df = compute_session_features(
        make_df(spark, ACCELEROMETER, motion_rows * 2),
        make_df(spark, STEP_TRAINER, trainer_rows),
        make_df(spark, CUSTOMER, customer_rows * 2),
    )
    scores_df = anomalies.fit_and_score(lake, features_df)
    assert (
        scores_df.count()
        == scores_df.where("anomaly_score >= 0").count()
        == 6 * 12 + 15
    )
    baselines = dict(
        collect_sorted_rows(
            lake.read(anomalies.MOTION_BASELINES).select(
                "user", "magnitude_spread_norm"
            )
        )
    )
    assert baselines["walker-4"] + 0.005 < baselines["once"] < baselines["athlete"]
    assert collect_sorted_rows(
        scores_df.where("anomalous").select("user", "likely_cause")
    ) == [
        ("newcomer", "jolt"),
        ("walker-0", "jolt"),
        ("walker-0", "jolt"),
        ("walker-1", "biased_phone"),
        ("walker-1", "frozen_phone"),
        ("walker-2", "missing_axes"),
        ("walker-2", "unusual_vigour"),
        ("walker-3", "trainer_errors"),
        ("walker-3", "trainer_out_of_step"),
        ("walker-4", "biased_phone"),
    ]
    anomalous_df = scores_df.where("anomalous")
    assert_same_rows(
        anomalies.score_sessions(
            anomalous_df.select(features_df.columns),
            lake.read(anomalies.MOTION_BASELINES),
        ),
        anomalous_df,
    )


QUERIES = [
    learning.distance_model,
    learning.distance_model_per_user,
    learning.step_detector,
    learning.posture_clusters,
    learning.motion_anomaly_scores,
    learning.phone_cadence,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_finite_for_edge_cases_and_empty_for_empty_input(
    shuffling_spark, awkward, tmp_path, query
):
    results = query(shuffling_spark, str(awkward)).collect()
    assert results and all(
        math.isfinite(value)
        for row in results
        for value in row
        if isinstance(value, float)
    )
    assert (
        query(shuffling_spark, str(write_data_folder(tmp_path, {}, {}))).collect() == []
    )

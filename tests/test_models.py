"""Tests for the classifiers and clustering, checked against independent NumPy implementations."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from haulmetry.ml.classifiers import (
    FEATURES,
    fit_forest,
    fit_logistic,
    score,
    filter_training_rows,
)
from haulmetry.ml.evaluation import binary_metrics, cross_validate
from haulmetry.ml.styles import cluster_styles
from haulmetry.plans import models
from haulmetry.plans.workspace import Workspace
from haulmetry.schemas import (
    LABELLED_READINGS_SCHEMA,
    TRUCK_HISTORY_SCHEMA,
    TRUCK_MESSAGES_SCHEMA,
)
from haulmetry.sources.dataset import load
from haulmetry.sources.replay import replay
from haulmetry.streaming.scoring import classify_stream, refit_and_score
from tests.builders import (
    DAY,
    NAN,
    FileStreamSource,
    timestamp_at,
    collect_multiset,
    fail_once,
    make_df,
    message,
    collect_tuples,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    return (
        filter_training_rows(load(spark, data_dir, "labelled_readings"))
        .drop("reading_ts")
        .toArrow()
        .to_pandas()
    )


def with_intercept(pdf) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[list(FEATURES)]])


def log_loss(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, x @ weights) - labels * (x @ weights)))


def compute_min_log_loss(x: np.ndarray, labels: np.ndarray) -> float:
    """Compute the minimum log loss using Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x, x.T @ (labels - probs)
        )
    return log_loss(x, labels, weights)


def brute_force_auc(scores, labels) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    negatives = scores[labels == 0]
    return (
        float(
            np.mean(
                [np.mean(np.sign(value - negatives)) for value in scores[labels == 1]]
            )
            + 1
        )
        / 2
    )


def best_single_feature_auc(pdf) -> float:
    return max(
        abs(brute_force_auc(pdf[feature], pdf.label) - 0.5) + 0.5
        for feature in FEATURES
    )


def make_inspections(
    count: int, truck: int | None = 1, faulty_when_fast: bool = True
) -> list[tuple]:
    """Build synthetic inspections labelled by a speed threshold, flipping every 20th label as noise."""
    return [
        (
            n,
            truck,
            None,
            float(n % 7),
            kmh,
            float(n % 3),
            float(((kmh > 80) == faulty_when_fast) != (n % 20 == 0)),
        )
        for n, kmh in enumerate(np.linspace(40, 120, count).tolist())
    ]


def test_logistic_fit_reaches_near_minimum_log_loss(spark, data_dir, examples):
    report = (
        models.fit_logistic_model(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("term")
    )
    x = with_intercept(examples)
    labels = examples.label.to_numpy()
    loss = log_loss(x, labels, report.coefficient[["intercept", *FEATURES]].to_numpy())

    assert set(zip(report.examples, report.positives)) == {
        (len(examples), labels.sum())
    }
    assert report.log_loss.tolist() == pytest.approx([loss] * 4)
    assert loss <= compute_min_log_loss(x, labels) + 0.01


def test_saved_model_scores_history_with_linear_log_odds(spark, data_dir):
    scored_pdf = models.score_history(spark, data_dir).toArrow().to_pandas()
    complete_pdf = scored_pdf.dropna(subset=list(FEATURES))
    log_odds = np.log(complete_pdf.probability / (1 - complete_pdf.probability))
    weights, *_ = np.linalg.lstsq(with_intercept(complete_pdf), log_odds)

    assert (
        len(scored_pdf)
        == load(spark, data_dir, "truck_history").count()
        > len(complete_pdf)
    )
    assert (
        scored_pdf.probability.count()
        == scored_pdf.prediction.count()
        == len(complete_pdf)
    )
    np.testing.assert_allclose(
        with_intercept(complete_pdf) @ weights, log_odds, atol=1e-8
    )
    assert (complete_pdf.prediction == (complete_pdf.probability > 0.5)).all()


def test_stream_scores_match_batch_scores_and_print_to_console(spark, data_dir, capsys):
    streamed_df = models.classify_reading_stream(spark, data_dir)
    model = fit_logistic(load(spark, data_dir, "labelled_readings"))
    assert streamed_df.count() == load(spark, data_dir, "truck_messages").count()
    assert_same_rows(
        streamed_df, score(model, streamed_df.drop("probability", "prediction"))
    )
    assert "|probability" in capsys.readouterr().out


def test_forest_auc_meets_single_feature_baseline_on_train_and_holdout(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    features_df = load(spark, data_dir, "labelled_readings").select(
        "example_id", "truck_id", *FEATURES
    )
    scored_pdf = (
        models.fit_forest_model(spark, data_dir)
        .join(features_df, "example_id")
        .toArrow()
        .to_pandas()
    )

    assert (scored_pdf.held_out == (scored_pdf.truck_id % 5 == 0)).all()
    assert scored_pdf.groupby(list(FEATURES)).probability.nunique().max() == 1
    for _, split_pdf in scored_pdf.groupby("held_out"):
        assert (
            brute_force_auc(split_pdf.probability, split_pdf.label)
            >= best_single_feature_auc(split_pdf) - 0.03
        )


def test_cross_validation_holds_out_each_fold(spark):
    rows = (
        make_inspections(300, truck=-1)
        + make_inspections(200, truck=None)
        + make_inspections(100, truck=6)
    )
    invalid_rows = [
        (0, 1, None, NAN, 1.0, 1.0, 1.0),
        (0, 1, None, 1.0, 1.0, 1.0, 2.0),
        (0, 1, None, 1.0, 1.0, 1.0, None),
    ]
    result = sorted(
        collect_tuples(
            cross_validate(
                make_df(spark, LABELLED_READINGS_SCHEMA, rows + invalid_rows), folds=3
            )
        )
    )

    assert [row[:4] for row in result] == [
        (name, fold, 300, 300) for name in ("forest", "logistic") for fold in (0, 2)
    ]
    assert all(auc > 0.85 and accuracy > 0.85 for *_, auc, accuracy in result)


def test_single_fold_has_no_training_rows_and_null_metrics(spark):
    result_df = cross_validate(
        make_df(spark, LABELLED_READINGS_SCHEMA, make_inspections(20))
    )
    assert (
        collect_tuples(result_df, "train_rows", "test_rows", "auc", "accuracy")
        == [(0, 20, None, None)] * 2
    )


@pytest.mark.parametrize("fit", [fit_logistic, fit_forest])
def test_training_without_positive_labels_predicts_negative_class(spark, fit):
    negatives_df = make_df(
        spark,
        LABELLED_READINGS_SCHEMA,
        [row for row in make_inspections(20) if row[-1] == 0],
    )
    assert set(
        collect_tuples(
            score(fit(negatives_df), negatives_df), "probability", "prediction"
        )
    ) == {(0.0, 0)}


def test_auc_is_exact_with_tied_scores(spark, tiny_segments):
    rng = np.random.default_rng(4)
    scores = rng.integers(0, 21, 300) / 20
    labels = (rng.random(300) < scores).astype(float)
    scored_df = make_df(spark, "probability double, label double", zip(scores, labels))
    expected = brute_force_auc(scores, labels), np.mean((scores > 0.5) == labels)
    assert collect_tuples(binary_metrics(scored_df, []), "auc", "accuracy") == [
        pytest.approx(expected)
    ]


def move_to_day(rows: list[tuple], day: float) -> list[tuple]:
    return [(*row[:2], timestamp_at(day * DAY), *row[3:]) for row in rows]


def test_stream_scores_use_only_earlier_labels_regardless_of_batching(spark):
    labels = move_to_day(make_inspections(40), 0.5) + move_to_day(
        make_inspections(400, faulty_when_fast=False), 1
    )
    days = [0, 0.6, 0.99, 1, 1.5, 1.99, 2, 2.5, 4]
    tables = (
        make_df(
            spark,
            TRUCK_MESSAGES_SCHEMA,
            [message(n, 1, day * DAY, speed=115.0) for n, day in enumerate(days)],
        ),
        make_df(spark, LABELLED_READINGS_SCHEMA, labels),
    )

    def replay_and_score(num_slices: int):
        work = Workspace(spark)
        targets = {name: work.table(name) for name in ("examples", "scores")}
        job = partial(
            refit_and_score,
            **targets,
            models=work.models(),
            runner=work.runner(),
            period_days=1,
            memory=2,
        )
        replay(job, *tables, order=["broker_ts", "reading_ts"], slices=num_slices)
        return targets["scores"].read()

    baseline_df = replay_and_score(2)
    base_epoch_day = int(timestamp_at(0).timestamp()) // DAY
    expected = (
        [(None, None)] * 3
        + [(base_epoch_day + 1, 1)] * 3
        + [(base_epoch_day + 2, 0)] * 2
        + [(None, None)]
    )
    assert (
        collect_tuples(baseline_df.orderBy("log_offset"), "model_version", "prediction")
        == expected
    )
    assert_same_rows(baseline_df, replay_and_score(7))


def test_retried_batch_does_not_create_extra_model_version(spark, work, tmp_path):
    message_source = FileStreamSource(spark, tmp_path / "m", TRUCK_MESSAGES_SCHEMA)
    label_source = FileStreamSource(spark, tmp_path / "l", LABELLED_READINGS_SCHEMA)
    scores = work.table("scores")
    job = partial(
        refit_and_score,
        message_source.stream,
        label_source.stream,
        work.table("examples"),
        work.models(),
        scores,
    )
    label_source.add(*move_to_day(make_inspections(40), 0))
    message_source.add(message(1, 1, 5 * DAY, speed=115.0))
    fail_once(scores, "append")
    with pytest.raises(StreamingQueryException, match="crash in"):
        job(work.runner())
    job(work.runner())
    (version,) = work.models().versions()
    assert collect_tuples(scores.read(), "model_version", "prediction") == [
        (version, 1)
    ]


def test_classifier_reuses_model_after_restart(spark, work, tmp_path):
    message_source = FileStreamSource(spark, tmp_path, TRUCK_MESSAGES_SCHEMA)
    scores = work.table("scores")
    for offset, labels in enumerate(
        [make_inspections(40), make_inspections(40, faulty_when_fast=False)]
    ):
        message_source.add(message(offset, 1, 0, speed=115.0))
        classify_stream(
            make_df(spark, LABELLED_READINGS_SCHEMA, labels),
            message_source.stream,
            work.runner(),
            scores,
        )
    assert list(
        collect_multiset(scores.read(), "probability", "prediction").values()
    ) == [2]


def compute_kmeans_cost(points: np.ndarray, centroids: np.ndarray) -> float:
    for _ in range(30):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return distances.min(axis=1).sum()


def test_driving_style_clusters_converge_with_low_cost(spark, data_dir):
    trucks_pdf = models.driving_style_clusters(spark, data_dir).toArrow().to_pandas()
    points = trucks_pdf[["mean_speed", "std_speed"]].to_numpy()
    cluster_means = trucks_pdf.groupby("cluster_no").mean()
    centroids = cluster_means[["centre_mean", "centre_std"]].to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    rng = np.random.default_rng(0)

    assert (
        cluster_means.index.tolist() == [0, 1, 2, 3]
        and cluster_means.centre_mean.is_monotonic_increasing
    )
    np.testing.assert_allclose(
        cluster_means[["mean_speed", "std_speed"]], centroids, atol=0.01
    )
    assert (distances.argmin(axis=1) == trucks_pdf.cluster_no).all()
    best_cost = min(
        compute_kmeans_cost(points, rng.choice(points, 4, replace=False))
        for _ in range(200)
    )
    assert distances.min(axis=1).sum() <= 2 * best_cost


def test_cluster_count_is_capped_by_distinct_points(spark):
    rows = [
        (n, n, None, None, kmh, None) for n, kmh in enumerate([90.0, 50.0, 90.0, None])
    ]
    styles_df = cluster_styles(make_df(spark, TRUCK_HISTORY_SCHEMA, rows))
    assert sorted(
        collect_tuples(styles_df, "truck_id", "cluster_no", "centre_mean")
    ) == [(0, 1, 90.0), (1, 0, 50.0), (2, 1, 90.0)]

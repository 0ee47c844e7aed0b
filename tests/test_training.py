"""Tests for training from scratch: computed results, saved outputs and model accuracy."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Row

from pixelmill.kernels.network import train_pass
from pixelmill.ml import GatedClassifier
from pixelmill.model import Model
from pixelmill.operators import gradients
from pixelmill.sources.models import read_model
from pixelmill.sources.tables import read_table
from tests import brute_force
from tests.support import run_side_by_side, read_rows

TRAINING_QUERIES = (
    "fit_classifier",
    "fit_custom_network",
    "recover_experiment",
    "train_and_evaluate",
    "tune_learning_rate",
    "tune_width_dropout",
    "augmentation_ablation",
)


def get_query_result(spark, tables, name, query_names=TRAINING_QUERIES):
    return [
        Row(**row)
        for row in run_side_by_side(spark, tables, query_names)[name]
        .result()
        .to_pylist()
    ]


def read_logged_steps(output_dir):
    return [row | {"logged_at": None} for row in read_rows(output_dir, "train_steps")]


def test_training_queries_handle_empty_tables(spark, empty_tables):
    def run_query(name):
        query_names = (
            "compare_architectures",
            "parallel_training_parity",
            *TRAINING_QUERIES,
        )
        return get_query_result(spark, empty_tables, name, query_names)

    assert run_query("fit_classifier") == run_query("fit_custom_network") == []
    assert run_query("recover_experiment") == [
        (
            epoch,
            3,
            int(epoch > 0),
            0,
            0,
            0.003 if epoch >= 0 else None,
            None,
            None,
            None,
        )
        for epoch in (-1, 0, 1, 2)
    ]
    assert [row[2:] for row in run_query("parallel_training_parity")] == [
        (0, 0, 0, None, None)
    ] * 10
    assert run_query("train_and_evaluate") == [
        (epoch, 0, 0, 0.003 if epoch >= 0 else None, None, None, None)
        for epoch in (-1, 0, 1)
    ]
    assert run_query("tune_learning_rate") == [
        (lr, 0, 0, None, rank) for rank, lr in enumerate([0.0003, 0.003, 0.03], start=1)
    ]
    assert {row.place: row[:2] for row in run_query("tune_width_dropout")} == {
        1: ("8-4-4", 0),
        2: ("8-4-4", 0.5),
        3: ("16-8-4", 0),
        4: ("16-8-4", 0.5),
    }
    assert run_query("augmentation_ablation") == [
        (name, 0, 0, None, None, None) for name in ("none", "flip", "flip_jitter")
    ]
    assert run_query("compare_architectures") == [
        (name, n_params, 0, 0, 50, None, None, None)
        for name, n_params in {"basic": 1_148_988, "enhanced": 1_150_332}.items()
    ]


def test_param_grid_fit_matches_individual_fit(spark, awkward_tables, tmp_path):
    images_df = read_table(spark, awkward_tables, "images")
    estimator = GatedClassifier(
        widths=[8], dropout=0, epochs=6, batchSize=8, batchesPerUpdate=2
    )
    grid = ParamGridBuilder().addGrid(estimator.learningRate, [0.0, 0.05]).build()
    baseline, trained = estimator.fit(images_df, grid)
    expected = estimator.fit(images_df, grid[1]).model.weights
    assert all(
        np.array_equal(expected[name], trained.model.weights[name]) for name in expected
    )

    PipelineModel([trained]).save(f"{tmp_path}/pipeline")
    (loaded,) = PipelineModel.load(f"{tmp_path}/pipeline").stages
    assert all(
        np.array_equal(expected[name], loaded.model.weights[name]) for name in expected
    )

    predictions_df = loaded.transform(images_df)
    assert predictions_df.count() == images_df.count()
    assert predictions_df.filter("prediction IS NOT NULL").count() == len(
        brute_force.read_valid_images(awkward_tables)
    )
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    eval_filter = "split = 'test' AND prediction IS NOT NULL"
    baseline_accuracy, trained_accuracy = (
        evaluator.evaluate(model.transform(images_df).filter(eval_filter))
        for model in (baseline, trained)
    )
    assert baseline_accuracy < 0.3 < 0.5 < trained_accuracy


@pytest.fixture(scope="module")
def large_tables(data_dir):
    return f"{data_dir}/sf0.1"


def test_classifier_exceeds_accuracy_threshold(spark, large_tables):
    rows = get_query_result(spark, large_tables, "fit_classifier")
    assert np.mean([row.prediction == row.label for row in rows]) > 0.6
    assert all(0.1 <= row.probability <= 1 for row in rows)


def test_custom_network_exceeds_accuracy_threshold(spark, large_tables):
    rows = get_query_result(spark, large_tables, "fit_custom_network")
    assert np.mean([row.prediction == row.target for row in rows]) > 0.6
    assert_allclose(np.sum([row.probabilities for row in rows], axis=1), 1)


def test_recovered_run_matches_classifier_accuracy(spark, large_tables):
    epochs = get_query_result(spark, large_tables, "recover_experiment")
    predictions = get_query_result(spark, large_tables, "fit_classifier")
    assert [row.attempt for row in epochs] == [0, 0, 1, 1]
    assert epochs[1].mean_loss > epochs[2].mean_loss > epochs[3].mean_loss
    assert epochs[3].test_accuracy == np.mean(
        [row.prediction == row.label for row in predictions]
    )


def test_full_width_training_improves_loss_and_accuracy(spark, large_tables):
    baseline, first_epoch, second_epoch = get_query_result(
        spark, large_tables, "train_and_evaluate"
    )
    assert (
        baseline.mean_loss is None
        and first_epoch.mean_loss > second_epoch.mean_loss > 0
    )
    assert baseline.test_accuracy < 0.3 < second_epoch.test_accuracy


@pytest.mark.parametrize("query", ["tune_learning_rate", "tune_width_dropout"])
def test_tuning_ranks_candidates_by_holdout_accuracy(spark, large_tables, query):
    rows = sorted(
        get_query_result(spark, large_tables, query), key=lambda row: row.place
    )
    accuracies = [row.holdout_accuracy for row in rows]
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    assert accuracies == sorted(accuracies, reverse=True) and accuracies[0] > 0.25
    assert all(0.17 < row.n_holdout / row.n_train < 0.23 for row in rows)


def test_loss_decreases_at_every_augmentation_level(spark, large_tables):
    rows = get_query_result(spark, large_tables, "augmentation_ablation")
    assert len({row.first_loss for row in rows}) == 3
    assert all(
        row.last_loss < row.first_loss and row.test_accuracy > 0.15 for row in rows
    )

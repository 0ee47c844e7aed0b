"""Jobs that train only the classification head, on precomputed features."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions import scores, tensors
from pixelmill.model import AdamState, Model, RateSchedule
from pixelmill.operators.dataset import examples, select_split
from pixelmill.operators.features import pooled_features
from pixelmill.operators.head import (
    head_to_matrix,
    run_head_pass,
    matrix_to_head_tensors,
)
from pixelmill.operators.sums import task_count
from pixelmill.schemas import SPLITS, TRAIN
from pixelmill.session import create_small_dataframe
from pixelmill.sources.folders import Scratch
from pixelmill.sources.models import save_model
from pixelmill.sources.tables import write_and_reload, table_path

ROWS_PER_TASK = (4_000, 20_000_000)  # (min, max)
MAX_PASSES = 200
CONVERGENCE_TOLERANCE = (
    1e-6  # stop when the expected decrease in mean loss is below this
)


def train_head_schedule(
    images: DataFrame,
    model: Model,
    epochs: int = 50,
    schedule: RateSchedule = RateSchedule(),
) -> DataFrame:
    """Train the head with one full-batch Adam step per epoch, evaluating both splits after each.

    The scan that evaluates an epoch also computes the gradient for the next one.
    """
    spark, adam = images.sparkSession, AdamState()
    with Scratch(spark) as scratch:
        features, n_tasks = _store_features(images, model, f"{scratch.path}/features")
        result = run_head_pass(features, n_tasks, head_to_matrix(model))
        history = [(-1, None, None, *map(result.accuracy.get, SPLITS))]
        for epoch in range(epochs):
            lr, loss = schedule.at(epoch), result.loss
            if loss is not None:
                model, adam = adam.step(
                    model, matrix_to_head_tensors(result.gradient), lr
                )
                result = run_head_pass(features, n_tasks, head_to_matrix(model))
            history.append((epoch, lr, loss, *map(result.accuracy.get, SPLITS)))
    schema = (
        "epoch INT, lr DOUBLE, loss DOUBLE, train_accuracy DOUBLE, test_accuracy DOUBLE"
    )
    return create_small_dataframe(spark, history, schema)


def refit_head(
    images: DataFrame, model: Model, output_dir: str, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Fit a new head on the frozen backbone, save the model, and compare the heads per example.

    Writes the ``features`` and ``model_params`` tables to ``output_dir``. Raises ``RuntimeError``
    without saving a model if the head has not converged after ``max_passes`` scans of the features.
    """
    features, n_tasks = _store_features(
        images, model, table_path(output_dir, "features")
    )
    matrix = _minimize_loss(
        select_split(features, TRAIN), n_tasks, head_to_matrix(model), max_passes
    )
    refitted = model.with_tensors(matrix_to_head_tensors(matrix))
    save_model(images.sparkSession, output_dir, refitted)
    heads = {"new": refitted.layer("head"), "old": model.layer("head")}
    scored = features.withColumns(
        {
            name: tensors.linear(F.col("features"), *layer)
            for name, layer in heads.items()
        }
    )
    return scored.select(
        "image_id",
        "split",
        "label",
        scores.prediction(F.col("new")).alias("prediction"),
        *(
            scores.label_probability(F.col(name), F.col("label")).alias(
                f"{name}_probability"
            )
            for name in heads
        ),
    )


def _store_features(images, model, path):
    """Write pooled features to ``path`` and return the reloaded table and its task count.

    Feature rows are a few hundred times smaller than images, so they are rebalanced to fewer files.
    """
    valid_images = examples(images, n_classes=model.n_classes)
    pooled = pooled_features(valid_images, model).select(
        "image_id", "split", "label", "features"
    )
    features = write_and_reload(pooled.hint("rebalance"), path)
    return features, task_count(images.sparkSession, features.count(), *ROWS_PER_TASK)


def _minimize_loss(train_features, n_tasks, matrix, max_passes):
    """Minimise the training loss with damped Newton steps.

    The head is small enough that each step costs one scan, and few steps are needed.
    """
    best = run_head_pass(train_features, n_tasks, matrix, curvature=True)
    damping = 1e-5
    if best.loss is None:
        return matrix
    for _ in range(max_passes):
        gradient = best.gradient.ravel()
        step = np.linalg.solve(best.curvature + damping * np.eye(matrix.size), gradient)
        if gradient @ step < CONVERGENCE_TOLERANCE:
            return matrix
        trial_matrix = matrix - step.reshape(matrix.shape)
        trial = run_head_pass(train_features, n_tasks, trial_matrix, curvature=True)
        if trial.loss < best.loss:
            matrix = trial_matrix
            best = trial
            damping = max(damping / 10, 1e-10)
        else:
            damping *= 100
    raise RuntimeError(
        f"the head has not converged after {max_passes} passes; loss {best.loss}"
    )

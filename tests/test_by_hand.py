"""Test reports on small inputs against hand-computed results."""

import math

import numpy as np
import pytest

from pixelmill.functions import scores
from pixelmill.model import Model
from pixelmill.operators import batching, evaluation, features, head, metrics
from pixelmill.session import create_small_dataframe
from tests.support import make_table


def rows(spark, table_name, columns, *values):
    return make_table(
        spark,
        table_name,
        [dict(zip(columns.split(), row, strict=True)) for row in values],
    )


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def make_constant_image(value, side=32):
    return {
        "channels": 3,
        "height": side,
        "width": side,
        "data": [value] * (3 * side * side),
    }


@pytest.fixture
def logged(spark):
    """Return logits for run a (epochs 0, 2) and run b, including a duplicate row and a null."""
    predictions = [
        *[
            ("a", 0, 1, 1, 1),
            ("a", 0, 2, 1, 2),
            ("a", 0, 3, 2, 3),
            ("a", 0, 4, 2, None),
        ],
        *[("a", 2, 1, 1, 2), ("a", 2, 2, 1, 1), ("a", 2, 3, 2, 1), ("a", 2, 4, 2, 2)],
        *[("b", 0, 1, 1, 1)] * 2,
    ]
    logit_rows = (
        (
            *fields,
            "test",
            None if predicted_class is None else np.eye(10)[predicted_class],
        )
        for *fields, predicted_class in predictions
    )
    return rows(
        spark, "eval_logits", "run_id epoch image_id label split logits", *logit_rows
    )


@pytest.fixture
def steps(spark):
    """Return a training log where step 1 is retried, step 2 has NaN loss and step 4 is missing."""
    losses = [
        (0, 0, 0, 50, 4.0),
        (0, 1, 0, 50, 9.0),
        (0, 1, 1, 25, 1.0),
        (1, 2, 1, 50, math.nan),
    ]
    losses += [(1, 3, 1, 50, 2.0), (1, 5, 1, 50, 6.0)]
    columns = "epoch step attempt n loss run_id lr"
    return rows(spark, "train_steps", columns, *((*row, "r", 0.5) for row in losses))


def test_count_correct(logged):
    expected = [("a", 0, 3, 1, 1), ("a", 2, 4, 2, 0), ("b", 0, 1, 1, 0)]
    assert collect_sorted_tuples(metrics.count_correct(logged)) == expected


def test_class_accuracy(spark, logged):
    classes_df = rows(spark, "class_names", "label class_name", (1, "one"), (2, "two"))
    report_df = metrics.class_accuracy(logged, classes_df).filter(
        "run_id = 'a' AND label BETWEEN 1 AND 3"
    )
    assert collect_sorted_tuples(report_df) == [
        ("a", 1, "one", 2, 2, 2, 1, 0.5, 0.5),
        ("a", 2, "two", 2, 2, 2, 1, 0.5, 0.5),
        ("a", 3, None, 2, 0, 0, 0, None, None),
    ]


def test_prediction_changes(logged):
    assert collect_sorted_tuples(metrics.prediction_changes(logged)) == [
        ("a", 2, 0, 3, 3, 1, 1)
    ]


def test_accuracy_by_source(spark, logged):
    images_df = rows(
        spark, "images", "image_id source_id", (1, 7), (2, 7), (3, 8), (4, None)
    )
    expected = [(7, 3, 2, 2, 2, 2 / 3), (8, 1, 1, 1, 0, 0)]
    assert (
        collect_sorted_tuples(metrics.accuracy_by_source(logged, images_df)) == expected
    )


def test_batch_shapes_and_test_batches(spark):
    image_rows = [
        (9, 2, make_constant_image(255)),
        (1, 0, make_constant_image(0)),
        (4, None, make_constant_image(7, side=8)),
        (6, 1, make_constant_image(51)),
    ]
    images_df = rows(
        spark,
        "images",
        "image_id label image split",
        *((*row, "test") for row in image_rows)
    )
    assert collect_sorted_tuples(
        batching.batch_shapes(images_df, batch_size=2).drop("split", "channels")
    ) == [
        (0, 8, 8, 1, 0, False),
        (0, 32, 32, 1, 1, False),
        (1, 32, 32, 2, 2, True),
    ]
    assert collect_sorted_tuples(
        batching.load_test_batches(images_df, batch_size=2)
    ) == [
        (0, 2, [1, 6], [0, 1], [0] * 3072 + [0.2] * 3072),
        (1, 1, [9], [2], [1] * 3072),
    ]


def test_linear_features(spark):
    vectors_df = create_small_dataframe(
        spark, [([1, 2],), ([1],), ([1, math.inf],)], "v ARRAY<FLOAT>"
    )
    features_df = features.linear_features(
        vectors_df, "v", np.array([[3, 4], [0, -1]]), np.array([5, 0.5])
    )
    assert collect_sorted_tuples(features_df) == [([1, 2], [16, -1.5])]


def test_head_gradients(spark):
    """An all-zero head predicts 0.1 per class, so logit gradients are 0.1, or -0.9 at the label."""
    zero_model = Model(
        "m", {"head.weight": np.zeros((10, 3)), "head.bias": np.zeros(10)}
    )
    examples = [(0, [1, 0, 0]), (1, [3, 2, 0])]
    gradients_df = head.head_gradients(
        create_small_dataframe(spark, examples, "label INT, features ARRAY<DOUBLE>"),
        zero_model,
    )
    bias_gradients = [-0.4, -0.4] + [0.1] * 8
    weight_gradients = [-0.3, 0.1, 0, -1.3, -0.9, 0] + [0.2, 0.1, 0] * 8
    expected = [
        (gradient, 2, math.log(10)) for gradient in bias_gradients + weight_gradients
    ]
    np.testing.assert_allclose(
        [row[2:] for row in collect_sorted_tuples(gradients_df)], expected, atol=1e-12
    )


def test_model_metrics(spark):
    """The model predicts class probabilities of 1/2, 1/4, 1/8 and 1/8 for every image."""
    model = Model(
        "m", {"head.weight": np.zeros((4, 3)), "head.bias": np.log([4, 2, 1, 1])}
    )
    image_rows = [
        (image_id, "test", label, make_constant_image(9))
        for image_id, label in enumerate([0, 2, 3, 4])
    ]
    images_df = rows(spark, "images", "image_id split label image", *image_rows)
    custom_metrics = evaluation.MODEL_METRICS | {"label": lambda _, label: label}
    actual = evaluation.model_metrics(images_df, model, custom_metrics).collect()
    assert {(row["split"], row.n) for row in actual} == {("test", 3)}
    expected_sums = {
        "accuracy": 1,
        "top3": 2,
        "cross_entropy": 7 * math.log(2),
        "brier": 81 / 32,
        "label": 5,
    }
    assert {row.metric: 3 * row.value for row in actual} == pytest.approx(expected_sums)


def test_non_finite_logits_count_as_incorrect(spark):
    logits_df = create_small_dataframe(
        spark, [([math.nan, 0], 0), ([math.inf, 0], 0)], "z ARRAY<DOUBLE>, y INT"
    )
    assert collect_sorted_tuples(
        logits_df.select(scores.accuracy(logits_df.z, logits_df.y))
    ) == [(0,), (0,)]

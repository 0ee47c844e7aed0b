"""Tests for metrics on logged scores, covering results and edge cases the reference SQL cannot."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pixelmill.functions import scores
from pixelmill.operators import metrics
from pixelmill.queries import logged_scores
from pixelmill.sources.tables import read_table
from tests.support import collect_rows, make_table


def make_eval_logits(spark, *pairs):
    key = {"run_id": "r", "epoch": 0, "split": "test"}
    rows = [
        key | {"image_id": i, "logits": z, "label": y} for i, (z, y) in enumerate(pairs)
    ]
    return make_table(spark, "eval_logits", rows)


@pytest.mark.parametrize(
    ("logits", "label", "loss"),
    [
        ([1.0, 2.0, 3.0] + [-900.0] * 7, 2, 0.407606),
        ([5.0] * 10, 4, math.log(10)),
        ([1000.0] + [0.0] * 9, 1, 1000),
        ([1000.0] + [-900.0] * 9, 0, 0),
    ],
)
def test_cross_entropy_matches_known_values(spark, logits, label, loss):
    assert metrics.cross_entropy(
        make_eval_logits(spark, (logits, label))
    ).first().loss == pytest.approx(loss)


def test_ties_resolve_to_lowest_class_index(spark):
    tied_logits = [1.0, 3.0, 3.0, 3.0, 3.0] + [0.0] * 5
    logits_df = make_eval_logits(spark, *((tied_logits, label) for label in range(5)))
    metrics_df = metrics.evaluate_logits(
        logits_df, first=scores.accuracy, top3=scores.top_k(3)
    ).orderBy("label")
    assert metrics_df.select("first", "top3").collect() == [
        (0, 0),
        (1, 1),
        (0, 1),
        (0, 1),
        (0, 0),
    ]


def test_custom_metrics_weight_images_equally(spark):
    logits = [float(score) for score in range(10)]
    logits_df = make_eval_logits(spark, *[(logits, 9)] * 50, *[(logits, 3)] * 10)
    custom_metrics = {
        "gap to the best": lambda z, label: F.array_max(z) - F.get(z, label),
        "label": lambda z, label: label == 9,
    }
    means = metrics.evaluate(
        logits_df.union(logits_df.filter("label = 3")), custom_metrics
    ).collect()
    assert {(row.metric, row.n, row.value) for row in means} == {
        ("gap to the best", 60, 1.0),
        ("label", 60, 50 / 60),
    }


def assert_quantiles_hold(summary, logits_df):
    losses = defaultdict(list)
    for row in collect_rows(
        metrics.evaluate_logits(logits_df, loss=scores.cross_entropy).orderBy("loss")
    ):
        losses[row["run_id"], row["epoch"], row["split"]].append(row["loss"])
    assert len(summary) == len(losses)
    for row in summary:
        sorted_losses = losses[row["run_id"], row["epoch"], row["split"]]
        n = len(sorted_losses)
        assert (row["n"], row["max_loss"]) == (n, sorted_losses[-1])
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, q in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(1, math.floor((q - 0.01) * n))
            max_rank = min(n, math.ceil((q + 0.01) * n))
            assert (
                sorted_losses[min_rank - 1] <= row[name] <= sorted_losses[max_rank - 1]
            )


def test_loss_quantiles_rank_error_is_within_one_percent(spark, tables):
    summary = collect_rows(logged_scores.loss_quantiles(spark, tables))
    assert_quantiles_hold(summary, read_table(spark, tables, "eval_logits"))


def test_loss_quantiles_on_large_dataset(spark):
    logits_df = spark.range(150_000, numPartitions=7).selectExpr(
        "'r' AS run_id",
        "0 AS epoch",
        "id AS image_id",
        "'test' AS split",
        "int(id % 10) AS label",
        "transform(sequence(0, 9), k -> exp(hash(id, k) / 1e9)) AS logits",
    )
    assert_quantiles_hold(collect_rows(metrics.loss_quantiles(logits_df)), logits_df)

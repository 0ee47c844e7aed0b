"""Features, scores and evaluations of stored models against the brute-force network."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelmill.functions.draws import is_drawn
from pixelmill.functions.inference import prediction
from pixelmill.operators.dataset import valid_images
from pixelmill.plans import scoring
from pixelmill.sources.models import read_model
from pixelmill.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, read_rows

QUERIES = (
    "accuracy_under_augmentation",
    "block_features",
    "compare_models",
    "confusion_matrix",
    "convolve",
    "evaluate_model",
    "gate_profile",
    "load_splits",
    "pooled_features",
    "sampled_accuracy",
    "score_images",
    "stream_score_images",
    "worst_predictions",
)


def score_rows(tables, model, rows):
    weights = brute_force.read_weights(tables, model)
    for row in rows:
        row["logits"] = brute_force.compute_logits(weights, row["pixels"])
        row["prediction"] = int(row["logits"].argmax())
        row["correct"] = row["prediction"] == row["label"]
    return rows


def loss_of(row):
    return float(
        brute_force.cross_entropy_losses(row["logits"][None], [row["label"]])[0]
    )


def mean(values):
    values = list(values)
    return float(np.mean(values)) if values else None


def summarize_accuracy(rows):
    marks = [row["correct"] for row in rows]
    return {"n": len(rows), "n_correct": sum(marks), "accuracy": mean(marks)}


def class_names(tables):
    return {row["label"]: row["class_name"] for row in read_rows(tables, "class_names")}


def make_feature_map_row(row, values):
    sizes = dict(zip(("channels", "height", "width"), values.shape[1:]))
    return {"image_id": row["image_id"], **sizes, "data": values.ravel()}


def test_convolve(tables, result_of):
    weights = brute_force.read_weights(tables, "compact")
    layer = weights["block1.branch0.conv.weight"], weights["block1.branch0.conv.bias"]
    expected = [
        make_feature_map_row(
            row, brute_force.convolve(row["pixels"][None] / 255, *layer)
        )
        for row in brute_force.read_valid_images(tables)
    ]
    assert_same_rows(result_of("convolve"), expected)


def test_block_features(tables, result_of):
    weights = brute_force.read_weights(tables, "compact")
    expected = [
        make_feature_map_row(
            row, brute_force.forward(weights, row["pixels"][None])["outputs"][0]
        )
        for row in brute_force.read_valid_images(tables)
    ]
    assert_same_rows(result_of("block_features"), expected)


def test_pooled_features(tables, result_of):
    weights = brute_force.read_weights(tables, "medium")
    expected = [
        {
            "image_id": row["image_id"],
            "features": brute_force.forward(weights, row["pixels"][None])["features"][
                0
            ],
        }
        for row in brute_force.read_valid_images(tables)
    ]
    assert_same_rows(result_of("pooled_features"), expected)


@pytest.mark.parametrize(
    ("query", "model"), [("score_images", "full"), ("stream_score_images", "compact")]
)
def test_named_predictions(tables, result_of, query, model):
    names = class_names(tables)
    expected = [
        {
            "image_id": row["image_id"],
            "prediction": row["prediction"],
            "class_name": names[row["prediction"]],
            "probability": brute_force.softmax(row["logits"]).max(),
        }
        for row in score_rows(tables, model, brute_force.read_valid_images(tables))
    ]
    assert_same_rows(result_of(query), expected)


def test_scores_go_to_a_new_table_only(spark, awkward_tables, tmp_path):
    images = read_table(spark, awkward_tables, "images")
    model = read_model(spark, awkward_tables, "head")
    scoring.score_images(images, model, f"{tmp_path}/scores.parquet")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        scoring.score_images(images.limit(1), model, f"{tmp_path}/scores.parquet")
    expected = [
        {name: row[name] for name in ("image_id", "split", "label", "logits")}
        for row in score_rows(
            awkward_tables, "head", brute_force.read_valid_images(awkward_tables)
        )
    ]
    assert_same_rows(read_rows(tmp_path, "scores"), expected)


def test_evaluate_model(tables, result_of):
    augmented = [
        row | {"pixels": np.reshape(row["data"], (3, 32, 32)) * 255}
        for row in result_of("load_splits")
        if row["split"] == "train"
    ]
    varied = {
        "train": summarize_accuracy(score_rows(tables, "compact", augmented))[
            "accuracy"
        ],
        "test": None,
    }
    expected = [
        {
            "split": split,
            **summarize_accuracy(rows),
            "augmented_accuracy": varied[split],
        }
        for split in varied
        if (rows := score_rows(tables, "compact", brute_force.examples(tables, split)))
    ]
    assert_same_rows(result_of("evaluate_model"), expected)


def test_sampled_accuracy(spark, tables, result_of):
    ids = read_table(spark, tables, "images").select("image_id")
    drawn = {row.image_id for row in ids.filter(is_drawn(0.1, 42, "sample")).collect()}
    expected = []
    for split in ("train", "test"):
        if rows := brute_force.examples(tables, split):
            sample = score_rows(
                tables, "full", [row for row in rows if row["image_id"] in drawn]
            )
            assert abs(len(sample) - len(rows) / 10) <= 2 + 1.5 * math.sqrt(len(rows))
            sizes = {"split": split, "n": len(rows), "n_sampled": len(sample)}
            margin = 2.5 / math.sqrt(len(sample)) if sample else None
            expected.append(
                sizes
                | {"accuracy": summarize_accuracy(sample)["accuracy"], "margin": margin}
            )
    assert_same_rows(result_of("sampled_accuracy"), expected)


def test_gate_profile(tables, result_of):
    weights = brute_force.read_weights(tables, "compact")
    gates = defaultdict(list)
    for row in brute_force.examples(tables, "train", "test"):
        by_block = np.vstack(brute_force.forward(weights, row["pixels"][None])["gates"])
        for (block, branch), gate in np.ndenumerate(by_block):
            gates[row["label"], block + 1, branch].append(gate)
    expected = [
        dict(zip(("label", "block_no", "branch"), key))
        | {
            "n": len(seen),
            "mean_gate": mean(seen),
            "min_gate": min(seen),
            "max_gate": max(seen),
        }
        for key, seen in gates.items()
    ]
    assert_same_rows(result_of("gate_profile"), expected)


def test_confusion_matrix(tables, result_of):
    rows = score_rows(tables, "medium", brute_force.examples(tables, "test"))
    names = class_names(tables)
    cells = Counter((row["label"], row["prediction"]) for row in rows)
    expected = [
        {
            "label": label,
            "prediction": guess,
            "label_name": names[label],
            "prediction_name": names[guess],
            "n": cells[label, guess],
            "label_share": mean(
                row["prediction"] == guess for row in rows if row["label"] == label
            ),
        }
        for label, guess in np.ndindex(10, 10)
    ]
    assert_same_rows(result_of("confusion_matrix"), expected)


def test_worst_predictions(tables, result_of):
    rows = score_rows(tables, "compact", brute_force.examples(tables, "test"))
    rows.sort(key=lambda row: -round(loss_of(row), 6))
    expected = [
        {"label": label, "place": place}
        | {
            "image_id": row["image_id"],
            "prediction": row["prediction"],
            "loss": loss_of(row),
        }
        for label in range(10)
        for place, row in zip(
            range(1, 11), (row for row in rows if row["label"] == label)
        )
    ]
    assert_same_rows(result_of("worst_predictions"), expected)


def test_compare_models(tables, result_of):
    sizes, expected = Counter(), []
    for row in read_rows(tables, "model_params"):
        sizes[row["model_name"]] += len(row["data"]) * row["trainable"]
    for name, size in sizes.items():
        rows = score_rows(tables, name, brute_force.examples(tables, "test"))
        expected.append(
            {"model_name": name, "n_params": size, **summarize_accuracy(rows)}
        )
        expected[-1]["loss"] = mean(map(loss_of, rows))
    for row in expected:
        row["place"] = 1 + sum(
            other["n_correct"] > row["n_correct"] for other in expected
        )
    assert_same_rows(result_of("compare_models"), expected)


def test_accuracy_under_augmentation(tables, result_of):
    variants = {
        "none": {"jitter_order": ""},
        "mirror": {"jitter_order": "", "flipped": True},
    }
    for end, sign in {"low": -1, "high": 1}.items():
        for stage in ("brightness", "contrast", "saturation", "hue"):
            amount = Fraction(sign, 10) if stage == "hue" else 1 + Fraction(sign, 5)
            variants[f"{stage}_{end}"] = {"jitter_order": stage[0], stage: amount}
    plain = score_rows(tables, "compact", brute_force.examples(tables, "test"))
    expected = []
    for name, draws in variants.items():
        varied = [
            row | {"pixels": brute_force.apply_augmentation(row["pixels"], draws)}
            for row in plain
        ]
        counts = summarize_accuracy(score_rows(tables, "compact", varied))
        counts["n_changed"] = sum(
            a["prediction"] != b["prediction"] for a, b in zip(plain, varied)
        )
        counts["accuracy"] = counts.pop("accuracy")
        expected.append({"variant": name, **counts})
    assert_same_rows(result_of("accuracy_under_augmentation"), expected)


def test_a_lead_too_small_for_single_precision_still_wins(spark, awkward_tables):
    bias = np.ones(10)
    bias[7] += 1e-10
    model = read_model(spark, awkward_tables, "head")
    model = model.with_tensors({"head.weight": np.zeros((10, 3)), "head.bias": bias})
    images = valid_images(read_table(spark, awkward_tables, "images"))
    assert images.select(prediction(F.col("image"), model)).distinct().collect() == [
        (7,)
    ]

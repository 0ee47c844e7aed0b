"""Tests that distributed updates match a sequential, single-process loop over the batches."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from pixelmill.kernels.network import train_pass
from pixelmill.operators import sums
from pixelmill.plans import head, resume, updates
from pixelmill.queries import training
from pixelmill.sources import models
from pixelmill.sources.tables import read_table, write_tables
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, read_rows

QUERIES = (
    "network_gradients",
    "refit_head",
    "refresh_running_stats",
    "resume_training",
    "train_head_schedule",
    "train_step",
)


def train_batches(tables):
    batches = brute_force.split_into_batches(brute_force.examples(tables, "train"))
    return [brute_force.as_arrays(batch) for batch in batches]


def run_batches_sequentially(weights, batches):
    """Update running statistics in ``weights``; return the sample count, mean loss and its gradients."""
    results = [train_pass(weights, *batch) for batch in batches]
    for result in results:
        for name, statistic in result.statistics.items():
            weights[name] = 0.9 * weights[name] + 0.1 * statistic
    n = sum(len(labels) for _, labels in batches)
    gradients = {
        name: sum(result.gradients[name] for result in results) / n
        for name in results[0].gradients
    }
    return n, sum(result.loss for result in results) / n, gradients


def test_network_gradients(tables, result_of):
    expected = []
    if batches := train_batches(tables):
        n, loss, gradients = run_batches_sequentially(
            brute_force.read_weights(tables, "compact"), batches
        )
        expected = [
            {"param_name": name, "pos": pos, "gradient": value, "n": n, "loss": loss}
            for name, gradient in gradients.items()
            for pos, value in enumerate(gradient.ravel())
            if not name.endswith("conv.bias")
        ]
    assert_same_rows(result_of("network_gradients"), expected)


def test_gradients_match_finite_differences(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rng = np.random.default_rng(0)
    model = models.read_model(spark, tables, "compact")
    batches = train_batches(tables)
    totals = updates.run_full_pass(read_table(spark, tables, "images"), model)
    deltas = {
        name: 1e-9 * rng.normal(size=grad.shape)
        for name, grad in totals.gradients.items()
    }

    def compute_loss(sign):
        perturbed = model.weights | {
            name: model.weights[name] + sign * deltas[name] for name in deltas
        }
        logits = (
            brute_force.forward(perturbed, pixels, True)["logits"]
            for pixels, _ in batches
        )
        return np.concatenate(
            [
                brute_force.cross_entropy_losses(z, y)
                for z, (_, y) in zip(logits, batches)
            ]
        ).mean()

    directional_derivative = sum(
        np.vdot(totals.gradients[name], deltas[name]) for name in deltas
    )
    assert totals.loss == pytest.approx(compute_loss(0), rel=1e-12)
    assert (compute_loss(1) - compute_loss(-1)) / 2 == pytest.approx(
        directional_derivative, rel=1e-5, abs=0
    )


def test_distributed_sum_matches_driver_sum(spark, awkward_tables, monkeypatch):
    expected = collect_rows(training.network_gradients(spark, awkward_tables))
    monkeypatch.setattr(sums, "MAX_FETCHED_VALUES", 0)
    assert_same_rows(
        collect_rows(training.network_gradients(spark, awkward_tables)), expected, 1e-14
    )


def test_refresh_running_stats(tables, result_of):
    weights = brute_force.read_weights(tables, "compact")
    batches = train_batches(tables)
    batch_stats = [
        brute_force.forward(weights, pixels, True)["statistics"]
        for pixels, _ in batches
    ]
    sizes = [len(labels) for _, labels in batches]
    expected = []
    for block, branch in np.ndindex(3, 3):
        layer = f"block{block + 1}.branch{branch}.norm"
        for channel in range(len(weights[f"{layer}.mean"])):
            row = {"block_no": block + 1, "branch": branch, "channel": channel}
            row |= {"running_mean": 0.0, "running_var": 1.0}
            for stat_name in ("mean", "var"):
                values = [
                    statistics[f"{layer}.{stat_name}"][channel]
                    for statistics in batch_stats
                ]
                for value in values:
                    row[f"running_{stat_name}"] = (
                        0.9 * row[f"running_{stat_name}"] + 0.1 * value
                    )
                row[f"average_{stat_name}"] = (
                    np.average(values, weights=sizes) if values else None
                )
            expected.append(row)
    assert_same_rows(result_of("refresh_running_stats"), expected)


def test_train_step(tables, result_of):
    weights = brute_force.read_weights(tables, "compact")
    if batches := train_batches(tables):
        adam = brute_force.Adam(read_rows(tables, "adam_state"))
        adam.update(weights, run_batches_sequentially(weights, batches)[2], 0.003)
    expected = [
        {
            "param_name": name,
            "pos": pos,
            "trainable": not name.endswith(("mean", "var")),
            "value": v,
        }
        for name, tensor in weights.items()
        for pos, v in enumerate(tensor.ravel())
    ]
    assert_same_rows(result_of("train_step"), expected)


def test_train_step_saves_updated_adam_moments(spark, awkward_tables, tmp_path):
    model = models.read_model(spark, awkward_tables, "compact")
    state = models.load_adam_state(
        read_table(spark, awkward_tables, "adam_state"), model
    )
    updates.train_step(
        read_table(spark, awkward_tables, "images"), model, state, str(tmp_path)
    )
    weights = dict(model.weights)
    adam = brute_force.Adam(read_rows(awkward_tables, "adam_state"))
    adam.update(
        weights,
        run_batches_sequentially(weights, train_batches(awkward_tables))[2],
        0.003,
    )
    expected = [
        {"param_name": name, "updates_done": 121, "m": adam.m[name], "v": adam.v[name]}
        for name in adam.m
    ]
    assert_same_rows(read_rows(tmp_path, "adam_state"), expected)


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"], indirect=True)
def test_train_epoch(spark, tables):
    weights = brute_force.read_weights(tables, "compact_b")
    adam = brute_force.Adam()
    pixels, labels = brute_force.as_arrays(brute_force.examples(tables, "test"))
    batches, expected = train_batches(tables), []
    for update_idx in range(5):
        if group := [
            batch
            for i, batch in enumerate(batches)
            if 5 * i // len(batches) == update_idx
        ]:
            n, loss, gradients = run_batches_sequentially(weights, group)
            adam.update(weights, gradients, 0.003)
            logits = brute_force.forward(weights, pixels)["logits"]
            metrics = {
                "test_loss": brute_force.cross_entropy_losses(logits, labels).mean(),
                "test_correct": (logits.argmax(axis=1) == labels).sum(),
            }
            expected.append({"update_no": adam.t, "n": n, "loss": loss} | metrics)
    assert_same_rows(collect_rows(training.train_epoch(spark, tables)), expected, 1e-8)


def test_resume_training(tables, result_of):
    weights = brute_force.read_weights(tables, "compact")
    batches = train_batches(tables)
    adam = brute_force.Adam(read_rows(tables, "adam_state"))
    expected = []
    for epoch, lr in {14: 0.003, 15: 0.0024}.items():
        for group in filter(None, (batches[0::2], batches[1::2])):
            n, loss, gradients = run_batches_sequentially(weights, group)
            adam.update(weights, gradients, lr)
            expected.append(
                {"update_no": adam.t, "epoch": epoch, "n": n, "lr": lr, "loss": loss}
            )
    assert_same_rows(result_of("resume_training"), expected)


def test_train_head_schedule(tables, result_of):
    weights = brute_force.read_weights(tables, "head")
    adam = brute_force.Adam()
    data_by_split = {}
    for split in ("train", "test"):
        if rows := brute_force.examples(tables, split):
            data_by_split[split] = brute_force.as_arrays(rows)

    def compute_accuracy(split):
        if split not in data_by_split:
            return None
        pixels, labels = data_by_split[split]
        return (
            brute_force.forward(weights, pixels)["logits"].argmax(axis=1) == labels
        ).mean()

    expected = []
    lr_schedule = (
        [None] + [0.003] * 15 + [0.0024] * 10 + [0.00192] * 15 + [0.001536] * 10
    )
    for epoch, lr in enumerate(lr_schedule, start=-1):
        loss = None
        if lr and "train" in data_by_split:
            _, loss, gradients = run_batches_sequentially(
                weights, [data_by_split["train"]]
            )
            adam.update(weights, gradients, lr)
        metrics = {
            f"{split}_accuracy": compute_accuracy(split) for split in ("train", "test")
        }
        expected.append({"epoch": epoch, "lr": lr, "loss": loss} | metrics)
    assert_same_rows(result_of("train_head_schedule"), expected)


def test_refit_head_converges_and_saves_weights(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.01"
    old_model = models.read_model(spark, tables, "medium")
    report_df = head.refit_head(
        read_table(spark, tables, "images"), old_model, str(tmp_path)
    )
    actual = report_df.orderBy("image_id").toArrow().to_pandas()
    new_weights = brute_force.read_weights(tmp_path, "medium")
    rows = brute_force.examples(tables, "train", "test")
    assert all(
        np.array_equal(new_weights[name], old_model.weights[name])
        != name.startswith("head")
        for name in new_weights
    )

    pixels, labels = brute_force.as_arrays(rows)
    outputs = brute_force.forward(new_weights, pixels)
    is_train = (actual.split == "train").to_numpy()
    old_logits = (
        outputs["features"] @ old_model.weights["head.weight"].T
        + old_model.weights["head.bias"]
    )
    assert actual.prediction.tolist() == outputs["logits"].argmax(axis=1).tolist()
    assert_allclose(
        actual.new_probability,
        np.exp(-brute_force.cross_entropy_losses(outputs["logits"], labels)),
    )
    assert_allclose(
        actual.old_probability,
        np.exp(-brute_force.cross_entropy_losses(old_logits, labels)),
    )
    errors = (brute_force.softmax(outputs["logits"]) - np.eye(10)[labels])[is_train]
    assert abs(errors.T @ outputs["features"][is_train]).max() / len(errors) < 1e-4
    assert np.log(actual.new_probability / actual.old_probability)[is_train].mean() > 0
    assert (actual.prediction == actual.label)[~is_train].mean() > 0.5


def test_refit_head_does_not_save_unconverged_model(spark, awkward_tables, tmp_path):
    images_df = read_table(spark, awkward_tables, "images")
    model = models.read_model(spark, awkward_tables, "medium")
    with pytest.raises(RuntimeError, match="not converged after 1 passes"):
        head.refit_head(images_df, model, str(tmp_path), max_passes=1)
    assert not (tmp_path / "model_params.parquet").exists()


def test_refit_head_reduces_loss_on_small_and_edge_case_tables(tables, result_of):
    rows = result_of("refit_head")
    assert len(rows) == len(brute_force.examples(tables, "train", "test"))
    likelihood_ratios = [
        row["new_probability"] / row["old_probability"]
        for row in rows
        if row["split"] == "train"
    ]
    assert not rows or np.log(likelihood_ratios).mean() > 0

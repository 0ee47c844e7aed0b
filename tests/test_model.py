"""Tests for models, the optimiser and their serialisation."""

import math

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.sql import functions as F

from pixelmill.model import AdamState, Model, RateSchedule
from pixelmill.sources import models
from pixelmill.sources.tables import read_table
from tests import awkward


@pytest.mark.parametrize(
    ("widths", "count"), [((128, 64, 32), 1_150_332), ((8, 4, 4), 8_024), ((), 40)]
)
def test_parameter_counts(widths, count):
    model = Model.initial("m", widths, seed=0)
    assert (model.widths, model.n_params) == (widths, count)


def test_initial_weights_span_expected_ranges():
    weights = Model.initial("m", (128, 64), seed=1).weights
    bounds = {
        "block2.branch1.conv.weight": math.sqrt(6 / (36 * 128 + 36 * 64)),
        "block2.branch1.conv.bias": 1 / math.sqrt(36 * 128),
        "block2.gate.weight": math.sqrt(6 / (128 + 3)),
        "head.weight": math.sqrt(6 / (64 + 10)),
    }
    for name, bound in bounds.items():
        assert 0.9 * bound < abs(weights[name]).max() <= bound
    for norm_param, value in {"gamma": 1, "beta": 0, "mean": 0, "var": 1}.items():
        assert (weights[f"block1.branch2.norm.{norm_param}"] == value).all()
    assert not np.array_equal(
        *(weights[f"block1.branch{i}.conv.weight"] for i in (0, 1))
    )


def test_adam_step_matches_known_values():
    model = Model.initial("m", (), seed=0).with_tensors({"head.bias": np.ones(10)})
    state = AdamState()
    for gradient, expected in [(0.5, 0.997), (-0.25, 0.996201)]:
        model, state = state.step(model, {"head.bias": np.full(10, gradient)}, 0.003)
        assert model.weights["head.bias"] == pytest.approx(expected, abs=1e-6)
    assert state.updates_done == 2


def test_learning_rate_decays_at_each_milestone():
    rates = [RateSchedule().at(epoch) for epoch in (0, 14, 15, 24, 25, 40, 49)]
    assert rates == [0.003, 0.003, 0.0024, 0.0024, 0.00192, 0.001536, 0.001536]


def test_model_and_optimiser_state_round_trip(spark, tmp_path):
    model = awkward.make_randomized_model("m", (3, 2))
    model, state = AdamState().step(
        model, {"head.weight": np.arange(20.0).reshape(10, 2)}, 0.1
    )
    models.save_model(spark, str(tmp_path), model, state)
    loaded_model = models.read_model(spark, str(tmp_path), "m")
    loaded_state = models.load_adam_state(
        read_table(spark, str(tmp_path), "adam_state"), loaded_model
    )
    assert loaded_model.weights.keys() == model.weights.keys()
    for name, tensor in model.weights.items():
        assert_array_equal(loaded_model.weights[name], tensor)
    assert loaded_state.updates_done == 1
    assert_array_equal(loaded_state.v["head.weight"], state.v["head.weight"])
    assert not loaded_state.m["head.bias"].any()


@pytest.mark.parametrize(
    ("column", "damage", "message"),
    [
        ("model_name", "'other'", "missing"),
        ("param_name", "'block2.branch1.norm.extra.var'", "wrong trainable flag"),
        ("shape", "array(1, 2)", r"\(1, 2\) but should be \(2,\)"),
        ("data", "array(1D)", "1 values instead of 2"),
        ("data", "array(1D, double('NaN'))", "not finite"),
        ("data", "array(1D, NULL)", "not finite"),
    ],
)
def test_load_model_rejects_corrupt_params(spark, column, damage, message):
    params_df = models.model_to_dataframe(
        spark, awkward.make_randomized_model("m", (3, 2))
    )
    corrupt_col = F.expr(
        f"if(param_name = 'block2.branch1.norm.var', {damage}, {column})"
    )
    with pytest.raises(ValueError, match=message):
        models.load_model(params_df.withColumn(column, corrupt_col), "m")


def test_load_model_rejects_unknown_and_oversized_models(spark, monkeypatch):
    params_df = models.model_to_dataframe(
        spark, awkward.make_randomized_model("m", (3, 2))
    )
    with pytest.raises(ValueError, match="no stored model"):
        models.load_model(params_df, "other")
    monkeypatch.setattr(models, "MAX_MODEL_VALUES", 100)
    with pytest.raises(ValueError, match="can be loaded"):
        models.load_model(params_df, "m")

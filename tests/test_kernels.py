"""Test executor-side numeric kernels against hand-computed values and the brute-force reference."""

import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal

from pixelmill.kernels import arrow, color, network
from tests import awkward, brute_force

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
image_strategy = arrays(np.int64, (1, 3, 3, 4), elements=st.integers(0, 255))
CUSTOM_MODEL_OPTIONS = {"branches": (2, 4, 1), "n_classes": 13}
TWO_PIXELS = np.array([[240, 10], [100, 20], [50, 30]]).reshape(1, 3, 1, 2)


def transpose_layout(tensor):
    """Convert between (image, channel, row, column) and (row, column, image, channel) layouts."""
    return np.ascontiguousarray(np.transpose(tensor, (2, 3, 0, 1)), float)


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (color.brightness, [[255, 112, 56], [11, 22, 33]]),
        (color.contrast, [[255, 102, 46], [1, 12, 24]]),
        (color.saturation, [[253, 95, 39], [9, 20, 31]]),
    ],
)
def test_color_adjustments_match_hand_computed_values(change, expected):
    assert change(TWO_PIXELS, 1.125).reshape(3, 2).T.tolist() == expected


@pytest.mark.parametrize(
    ("shift", "expected"),
    [(0.1, [255, 153, 0]), (-0.1, [255, 0, 153]), (0.25, [128, 255, 0])],
)
def test_red_hue_shift_matches_hand_computed_values(shift, expected):
    assert (
        color.hue(np.reshape([255, 0, 0], (1, 3, 1, 1)), shift).ravel().tolist()
        == expected
    )


@deterministic_settings
@given(image_strategy)
def test_identity_transforms_preserve_image(pixels):
    for transform in (color.brightness, color.contrast, color.saturation):
        assert_array_equal(transform(pixels, 1.0), pixels)
    assert_array_equal(color.hue(pixels, 0.0), pixels)
    assert_array_equal(color.mirror(color.mirror(pixels)), pixels)


@deterministic_settings
@given(image_strategy, st.sampled_from("bcs"), st.fractions(0, 3, max_denominator=20))
def test_rational_jitter_factors_are_applied_exactly(pixels, stage, factor):
    actual = color.JITTER_STAGES[stage](pixels, factor)
    assert_array_equal(actual[0], brute_force.adjust_color(pixels[0], stage, factor))


@deterministic_settings
@given(image_strategy, st.integers(-17, 17))
def test_hue_matches_hsv_round_trip(pixels, numerator):
    shift = Fraction(numerator, 35)
    assert_array_equal(
        color.hue(pixels, shift)[0], brute_force.adjust_color(pixels[0], "h", shift)
    )


@pytest.mark.parametrize(
    "options", [{}, {"enhanced": False}, {"branches": 2}, CUSTOM_MODEL_OPTIONS]
)
def test_network_matches_brute_force_in_inference_and_training(options):
    rng = np.random.default_rng(0)
    weights = awkward.make_randomized_model("m", (5, 3, 2), **options).weights
    pixels = rng.integers(0, 256, (4, 3, 17, 22))
    labels = rng.integers(0, 10, 4)
    assert_allclose(
        network.predict(weights, pixels), brute_force.forward(weights, pixels)["logits"]
    )
    expected = brute_force.forward(weights, pixels, training=True)
    actual = network.train_pass(weights, pixels, labels)
    assert actual.loss == pytest.approx(
        brute_force.cross_entropy_losses(expected["logits"], labels).sum()
    )
    assert actual.statistics.keys() == expected["statistics"].keys()
    for name, statistic in expected["statistics"].items():
        assert_allclose(actual.statistics[name], statistic)


@pytest.mark.parametrize(
    ("options", "dropout"),
    [({}, 0.0), ({}, 0.3), ({"enhanced": False}, 0.0), (CUSTOM_MODEL_OPTIONS, 0.3)],
)
def test_gradients_match_central_differences(options, dropout):
    rng = np.random.default_rng(0)
    weights = awkward.make_randomized_model("m", (4, 3, 2), **options).weights
    pixels = rng.integers(0, 256, (5, 3, 17, 16))
    labels = rng.integers(0, 10, 5)

    def run_train_pass(overrides):
        dropout_rng = np.random.default_rng(1)
        return network.train_pass(
            weights | overrides, pixels, labels, dropout, dropout_rng
        )

    gradients = run_train_pass({}).gradients
    assert set(gradients) == {
        name for name in weights if not name.endswith(("mean", "var"))
    }
    for name, gradient in gradients.items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = (
            run_train_pass({name: weights[name] + step}).loss
            - run_train_pass({name: weights[name] - step}).loss
        )
        assert loss_delta / 2 == pytest.approx(
            np.vdot(gradient, step), rel=1e-5, abs=1e-13
        ), name


@pytest.mark.parametrize("images", [1, 50])
def test_full_width_network_matches_brute_force(images):
    model = awkward.make_randomized_model("m", (128, 64, 32))
    pixels = np.random.default_rng(0).integers(0, 256, (images, 3, 32, 32))
    expected = brute_force.forward(model.weights, pixels[-1:])
    assert [x.shape[1:] for x in expected["outputs"]] == [
        (128, 16, 16),
        (64, 8, 8),
        (32, 4, 4),
    ]
    assert_allclose(
        network.predict(model.weights, pixels)[-1:], expected["logits"], 1e-10
    )
    float32_logits = network.predict(model.weights_as("float32"), pixels)[-1:]
    assert float32_logits.dtype == np.float32
    assert_allclose(float32_logits, expected["logits"], atol=1e-3)


def test_batch_norm_rejects_single_value_per_channel():
    weights = awkward.make_randomized_model("m", (2, 2, 2)).weights
    with pytest.raises(ValueError, match="more than one value"):
        network.train_pass(weights, np.zeros((1, 3, 8, 8)), np.array([0]))


def test_stacking_round_trip_preserves_mixed_shapes_and_nulls(monkeypatch):
    monkeypatch.setattr(arrow, "STACK_VALUES", 500)
    rng = np.random.default_rng(0)
    sizes = [(8, 8), (8, 8), None, (9, 30), (8, 8), (30, 9), None, (8, 8), (8, 8)]
    column = pa.array([size and awkward.make_image(rng, *size) for size in sizes])
    for chunk in (column, column[2:], column[2:3], column[:0]):
        rebuilt = arrow.to_feature_map_column(
            arrow.iter_stacks(chunk), len(chunk), "int64"
        )
        assert rebuilt.to_pylist() == chunk.to_pylist()


def test_full_width_train_pass_does_not_retain_unpooled_maps():
    weights = awkward.make_randomized_model("m", (128, 64, 32)).weights_as("float32")
    pixels = np.random.default_rng(0).integers(0, 256, (50, 3, 32, 32))
    tracemalloc.start()
    try:
        network.train_pass(weights, pixels, np.arange(50) % 10)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 250 * 2**20


def test_inference_weights_cache_filter_spectra_by_input_size():
    weights = awkward.make_randomized_model("m", (32, 4)).weights
    inference_weights = network.InferenceWeights(weights)
    rng = np.random.default_rng(0)
    cached_spectra = []
    for size in [(8, 8), (8, 8), (9, 14), (8, 8)]:
        pixels = rng.integers(0, 256, (12, 3, *size))
        expected = brute_force.forward(weights, pixels)["logits"]
        assert_allclose(network.predict(inference_weights, pixels), expected, 1e-10)
        (spectra,) = inference_weights.spectra[2].values()
        cached_spectra.append(spectra)
    assert (
        cached_spectra[1] is cached_spectra[0]
        and cached_spectra[2] is not cached_spectra[0]
    )


def test_predict_does_not_materialize_full_unpooled_map_for_wide_block():
    weights = awkward.make_randomized_model("m", (128,)).weights
    pixels = np.random.default_rng(0).integers(0, 256, (1, 3, 32, 32))
    tracemalloc.start()
    try:
        network.predict(weights, pixels)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < np.empty((31, 31, 3 * 128)).nbytes

"""Expressions that run a model, or part of one, over an image column in eval mode.

The column must hold valid image structs or packed examples; nulls propagate. Rows are independent,
so nothing is shuffled and the expressions work on streams too. The weights are broadcast once;
``Model`` has already validated their size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from pixelmill.kernels import arrow, color, layers, network
from pixelmill.model import Model
from pixelmill.schemas import TENSOR_TYPE
from pixelmill.tasks import arrow_udf

# Top-2 margin relative to the logit magnitude; hundreds of times the float32 rounding error.
MIN_LOGIT_MARGIN = 1e-3


def logits(
    image: Column, model: Model, draws: Column | None = None, precision: str = "float64"
) -> Column:
    """Compute the logits, first applying the augmentation parameters in ``draws`` if given."""
    return _apply_model(network.predict, image, model, draws=draws, precision=precision)


def prediction(image: Column, model: Model, draws: Column | None = None) -> Column:
    """Return the class that ``logits`` would predict, at about half the cost.

    Images are scored in float32; those with a small top-2 margin are rescored in float64.
    """

    def predict_classes(weights, pixels):
        weights_fp32 = {
            name: tensor.astype(np.float32) for name, tensor in weights.items()
        }
        scores = network.predict(weights_fp32, pixels).astype(float)
        margin = np.diff(np.sort(scores)[:, -2:])[:, 0]
        is_confident = margin > MIN_LOGIT_MARGIN * (1 + abs(scores).max(axis=1))
        if not is_confident.all():
            scores[~is_confident] = network.predict(weights, pixels[~is_confident])
        return scores.argmax(axis=1)

    return _apply_model(predict_classes, image, model, draws=draws)[0].cast("int")


def pooled_features(image: Column, model: Model) -> Column:
    """Return the channel means of the last block's output, which are the input to the head."""

    def extract_features(weights, pixels):
        return network.run_blocks(weights, pixels)[0].mean(axis=(0, 1))

    return _apply_model(extract_features, image, model)


def gates(image: Column, model: Model) -> Column:
    """Return the gate values of all blocks as one array, in block order."""

    def compute_gates(weights, pixels):
        return np.hstack(network.run_blocks(weights, pixels)[1])

    return _apply_model(compute_gates, image, model)


def block_output(image: Column, model: Model, depth: int) -> Column:
    """Return the output feature map of block ``depth`` (1-based)."""
    if not 1 <= depth <= len(model.widths):
        raise ValueError(f"model {model.name!r} has no block {depth}")

    def forward(weights, pixels):
        return network.run_blocks(weights, pixels, depth)[0].transpose(2, 3, 0, 1)

    return _compute_feature_maps(forward, image, model)


def convolution(image: Column, model: Model, branch: int, padding: int) -> Column:
    """Convolve the scaled image with the filters of one branch of the first block."""
    layer = f"block1.branch{branch}.conv"
    if f"{layer}.weight" not in model.weights:
        raise ValueError(f"model {model.name!r} has no layer {layer}")

    def forward(weights, pixels):
        filters = weights[f"{layer}.weight"].transpose(2, 3, 1, 0)
        maps, _ = layers.convolve(
            network.to_feature_maps(pixels, filters.dtype), filters, padding
        )
        return (maps + weights[f"{layer}.bias"]).transpose(2, 3, 0, 1)

    return _compute_feature_maps(forward, image, model)


def _broadcast_weights(model, precision):
    weights = network.InferenceWeights(model.weights_as(precision))
    return SparkSession.active().sparkContext.broadcast(weights)


def _apply_model(forward_fn, image, model, draws=None, precision="float64"):
    weights_bc = _broadcast_weights(model, precision)

    @arrow_udf("ARRAY<DOUBLE>")
    def run_model(column: pa.Array, *optional_draws: pa.Array) -> pa.Array:
        def run_stack(rows, pixels):
            for row_draws in optional_draws:
                pixels = color.augment(
                    pixels, *arrow.to_augmentation_params(row_draws.take(rows))
                )
            return rows, forward_fn(weights_bc.value, pixels)

        return arrow.to_vector_column(
            (run_stack(*stack) for stack in arrow.iter_stacks(column)), len(column)
        )

    return run_model(image) if draws is None else run_model(image, draws)


def _compute_feature_maps(forward_fn, image, model):
    """Compute feature maps in small batches, since they are much larger than the input images."""
    weights_bc = _broadcast_weights(model, "float64")

    @arrow_udf(TENSOR_TYPE)
    def run_layers(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in arrow.iter_slices(columns):
            maps = (
                (rows, forward_fn(weights_bc.value, pixels))
                for rows, pixels in arrow.iter_stacks(column)
            )
            yield arrow.to_feature_map_column(maps, len(column))

    return run_layers(image)

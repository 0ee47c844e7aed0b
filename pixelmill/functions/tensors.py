"""Expressions over tensor structs (channels, height, width, data) and feature vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelmill.functions.numeric import all_finite, array_literal, let
from pixelmill.kernels import arrow, layers
from pixelmill.kernels.network import NORM_EPSILON
from pixelmill.schemas import TENSOR_TYPE
from pixelmill.tasks import arrow_udf


def has_min_sizes(tensor: Column, dims: Sequence[str], min_size: int) -> Column:
    """Check that each of the named dimensions is at least ``min_size``.

    The lambda also keeps the surrounding filter out of whole-stage code generation. Its loops over
    the values then get small methods of their own, which the JVM JIT-compiles quickly; inside one
    huge method they would run unoptimised for seconds in every new query.
    """
    return F.forall(
        F.array(*(tensor[dim] for dim in dims)), lambda size: size >= min_size
    )


def has_expected_length(tensor: Column) -> Column:
    """Check that the length of ``data`` matches the shape, using doubles to avoid overflow."""
    expected = tensor["channels"].cast("double") * tensor["height"] * tensor["width"]
    return F.size(tensor["data"]) == expected


def is_valid(tensor: Column) -> Column:
    """Check that the tensor has positive dimensions and finite data of the expected length."""
    has_positive_dims = has_min_sizes(tensor, arrow.SIZE_FIELDS, 1)
    return has_positive_dims & has_expected_length(tensor) & all_finite(tensor["data"])


def shape(tensor: Column) -> Column:
    """Return the shape as a (channels, height, width) struct."""
    return F.struct(*(tensor[dim].alias(dim) for dim in arrow.SIZE_FIELDS))


def with_data(tensor: Column, data: Column) -> Column:
    """Replace the tensor's data, keeping its shape; a null tensor stays null."""
    return tensor.withField("data", data)


def plane(tensor: Column, channel: Column) -> Column:
    """Return the values of one channel."""
    area = tensor["height"] * tensor["width"]
    return F.slice(tensor["data"], channel * area + 1, area)


def channel_indices(tensor: Column) -> Column:
    """Return an array of the zero-based channel indices."""
    return F.sequence(F.lit(0), tensor["channels"] - 1)


def channel_means(tensor: Column) -> Column:
    """Return the mean of each channel."""
    area = tensor["height"] * tensor["width"]
    return F.transform(
        channel_indices(tensor), lambda i: _array_sum(plane(tensor, i)) / area
    )


def moments(values: Column) -> Column:
    """Return a struct of the ``n``, ``mean`` and biased ``var`` of a non-empty array.

    Values are centred on the first element, which keeps the sums exact for a large constant value.
    """

    def compute_moments(items):
        n, first = F.size(items), items[0]

        def with_variance(mean):
            sum_squares = F.aggregate(
                items, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
            )
            fields = {"n": n.cast("bigint"), "mean": mean, "var": sum_squares / n}
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        sum_offsets = F.aggregate(items, F.lit(0.0), lambda acc, x: acc + (x - first))
        return let(first + sum_offsets / n, with_variance)

    return let(values, compute_moments)


def linear(vector: Column, weight: np.ndarray, bias: np.ndarray) -> Column:
    """Compute ``weight @ vector + bias``, with one row of ``weight`` per output."""

    def forward(inputs):
        return F.zip_with(
            array_literal(weight),
            array_literal(bias),
            lambda row, offset: offset
            + _array_sum(F.zip_with(row, inputs, lambda w, x: w * x)),
        )

    return let(vector, forward)


def sigmoid(vector: Column) -> Column:
    """Apply ``1 / (1 + exp(-z))`` element-wise."""
    return F.transform(vector, lambda z: 1 / (1 + F.exp(-z)))


def relu(tensor: Column) -> Column:
    """Apply ``max(v, 0)`` element-wise."""
    return with_data(
        tensor, F.transform(tensor["data"], lambda v: F.greatest(v, F.lit(0.0)))
    )


def dropout(tensor: Column, rate: float, key: Column) -> Column:
    """Zero values with probability ``rate``, seeded by ``key`` and index, and rescale the rest."""
    threshold = int(rate * 2**64) - 2**63

    def apply_dropout(row_key):
        return F.transform(
            tensor["data"],
            lambda v, i: F.when(F.xxhash64(row_key, i) < threshold, 0.0).otherwise(
                v / (1 - rate)
            ),
        )

    return with_data(tensor, let(key, apply_dropout))


def normalize(
    tensor: Column, mean: Column, var: Column, gamma: Column, beta: Column
) -> Column:
    """Apply ``gamma * (v - mean) / sqrt(var + epsilon) + beta`` with per-channel parameters."""

    def normalize_channel(channel):
        params = F.struct(
            mean[channel].alias("mean"),
            (gamma[channel] / F.sqrt(var[channel] + NORM_EPSILON)).alias("scale"),
            beta[channel].alias("shift"),
        )
        values = plane(tensor, channel)
        return let(
            params,
            lambda p: F.transform(
                values, lambda v: (v - p["mean"]) * p["scale"] + p["shift"]
            ),
        )

    return with_data(
        tensor, F.flatten(F.transform(channel_indices(tensor), normalize_channel))
    )


def weighted_sum(tensors: Sequence[Column], weights: Sequence[Column]) -> Column:
    """Compute the element-wise weighted sum of tensors with the same shape."""

    def sum_at_index(first, i):
        others = (
            weight * tensor["data"][i]
            for tensor, weight in zip(tensors[1:], weights[1:])
        )
        return sum(others, weights[0] * first)

    return with_data(tensors[0], F.transform(tensors[0]["data"], sum_at_index))


def max_pool(tensor: Column, kernel_size: int, stride: int, padding: int) -> Column:
    """Apply 2D max pooling, ignoring padded positions."""
    if stride < 1 or not 0 <= 2 * padding <= kernel_size:
        raise ValueError(
            "pooling needs a positive stride and at most half a window of padding"
        )

    @arrow_udf(TENSOR_TYPE)
    def pool_maps(column: pa.Array) -> pa.Array:
        def pool_stack(stack):
            maps, _ = layers.max_pool(
                stack.transpose(2, 3, 0, 1), kernel_size, stride, padding
            )
            return maps.transpose(2, 3, 0, 1)

        results = (
            (rows, pool_stack(stack)) for rows, stack in arrow.iter_stacks(column)
        )
        return arrow.to_feature_map_column(results, len(column))

    return pool_maps(tensor)


def _array_sum(values):
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

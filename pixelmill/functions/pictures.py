"""Expressions over image structs (channels, height, width, data in 0..255).

The transforms expect valid images and propagate nulls. They use NumPy over Arrow batches: Spark
interprets array lambdas element by element, which is several times slower for whole images. Spark
chains consecutive transforms inside one Python call, so the pixels leave the JVM only once.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelmill.functions import tensors
from pixelmill.functions.numeric import all_between
from pixelmill.kernels import arrow, color
from pixelmill.schemas import CHANNELS, EXAMPLE_SIDE, IMAGE_TYPE, MIN_SIDE, TENSOR_TYPE
from pixelmill.tasks import arrow_udf

MAX_PIXEL = 255

Transform = Callable[[Column], Column]


def has_valid_shape(image: Column) -> Column:
    """Check for three channels, the network's minimum image size and a matching data length."""
    large_enough = tensors.has_min_sizes(image, ["height", "width"], MIN_SIDE)
    return (
        (image["channels"] == CHANNELS)
        & large_enough
        & tensors.has_expected_length(image)
    )


def has_valid_pixels(image: Column) -> Column:
    """Check that every pixel value is non-null and in 0..255."""
    return all_between(image["data"], -1, MAX_PIXEL + 1)


def has_example_size(image: Column) -> Column:
    """Check that the image has the fixed size required for training batches."""
    return (image["height"] == EXAMPLE_SIDE) & (image["width"] == EXAMPLE_SIDE)


def is_valid(image: Column) -> Column:
    """Check that the image's shape and pixel values are valid for scoring."""
    return has_valid_shape(image) & has_valid_pixels(image)


def scale_pixels(data: Column) -> Column:
    """Scale an array of pixel values to doubles in 0..1."""
    return F.transform(data, lambda value: value / float(MAX_PIXEL))


def to_tensor(image: Column) -> Column:
    """Convert the image to a tensor with values in 0..1."""
    return tensors.with_data(image, scale_pixels(image["data"]))


def channel_sums(image: Column) -> Column:
    """Sum the pixel values of each colour channel."""

    @arrow_udf("ARRAY<BIGINT>")
    def sum_pixels(column: pa.Array) -> pa.Array:
        results = (
            (rows, stack.sum(axis=(2, 3))) for rows, stack in arrow.iter_stacks(column)
        )
        return arrow.to_vector_column(results, len(column), "int64")

    return sum_pixels(image)


def channel_means(image: Column) -> Column:
    """Return the mean of each colour channel, scaled to 0..1."""
    max_sum = image["height"] * image["width"] * float(MAX_PIXEL)
    return F.transform(channel_sums(image), lambda total: total / max_sum)


def mirror(image: Column) -> Column:
    """Flip the image horizontally."""
    return _apply_transform(image, color.mirror)


def brightness(image: Column, factor: float | Fraction) -> Column:
    """Adjust brightness by scaling every value. A ``Fraction`` is applied exactly."""
    return _apply_transform(image, color.brightness, _validate_factor(factor))


def contrast(image: Column, factor: float | Fraction) -> Column:
    """Adjust contrast by scaling every value's distance from the image's mean grey level."""
    return _apply_transform(image, color.contrast, _validate_factor(factor))


def saturation(image: Column, factor: float | Fraction) -> Column:
    """Adjust saturation by scaling every value's distance from its pixel's grey level."""
    return _apply_transform(image, color.saturation, _validate_factor(factor))


def hue(image: Column, shift: float | Fraction) -> Column:
    """Shift every pixel's hue by a fraction of the colour wheel."""
    return _apply_transform(image, color.hue, shift)


def augment_image(image: Column, draws: Column, as_tensor: bool = False) -> Column:
    """Apply the horizontal flip and colour jitter specified by the row's ``Augmentation.draws``.

    ``as_tensor`` also scales the result to 0..1, which saves a pass over the values.
    """

    @arrow_udf(TENSOR_TYPE if as_tensor else IMAGE_TYPE)
    def augment_images(column: pa.Array, row_draws: pa.Array) -> pa.Array:
        def augment_stack(rows, stack):
            pixels = color.augment(
                stack, *arrow.to_augmentation_params(row_draws.take(rows))
            )
            return rows, pixels / MAX_PIXEL if as_tensor else pixels

        results = (
            augment_stack(rows, stack) for rows, stack in arrow.iter_stacks(column)
        )
        return arrow.to_feature_map_column(
            results, len(column), "float64" if as_tensor else "int32"
        )

    return augment_images(image, draws)


def pack(image: Column) -> Column:
    """Pack an example's pixels as bytes: 4x smaller, and far cheaper to store and transfer."""

    @arrow_udf("BINARY")
    def pack_pixels(data: pa.Array) -> pa.Array:
        return arrow.pack(data)

    return pack_pixels(image["data"])


def unpack(pixels: Column) -> Column:
    """Decode a packed example into an image struct."""

    @arrow_udf(IMAGE_TYPE)
    def unpack_pixels(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in arrow.iter_slices(columns):
            yield arrow.to_feature_map_column(
                arrow.iter_stacks(column), len(column), "int32"
            )

    return unpack_pixels(pixels)


def _validate_factor(factor):
    if not 0 <= factor < float("inf"):
        raise ValueError(
            f"a colour factor must be finite and not negative, not {factor}"
        )
    return factor


def _apply_transform(image, transform, *args):
    @arrow_udf(IMAGE_TYPE)
    def transform_images(column: pa.Array) -> pa.Array:
        results = (
            (rows, transform(stack, *args)) for rows, stack in arrow.iter_stacks(column)
        )
        return arrow.to_feature_map_column(results, len(column), "int32")

    return transform_images(image)

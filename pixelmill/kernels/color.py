"""Colour transforms for a batch of 8-bit images with the axes (image, channel, row, column).

Every transform returns integers in 0..255, so the order of transforms matters. A factor or shift is
a scalar, a ``Fraction`` for exact arithmetic, or an array with one value per image.
"""

from fractions import Fraction

import numpy as np

# ITU-R 601 luma weights for red, green and blue, in fixed point (scaled by 65,536).
LUMA_WEIGHTS = (19595, 38470, 7471)


def brightness(pixels: np.ndarray, factor) -> np.ndarray:
    """Adjust brightness by blending with black."""
    return _blend(pixels, 0, factor)


def contrast(pixels: np.ndarray, factor) -> np.ndarray:
    """Adjust contrast by blending with each image's mean luma, rounded half up."""
    area = pixels.shape[2] * pixels.shape[3]
    luma_sum = _luma(pixels).sum(axis=(2, 3), keepdims=True, dtype=np.int64)
    return _blend(pixels, (2 * luma_sum + area) // (2 * area), factor)


def saturation(pixels: np.ndarray, factor) -> np.ndarray:
    """Adjust saturation by blending with each pixel's luma."""
    return _blend(pixels, _luma(pixels), factor)


def hue(pixels: np.ndarray, shift) -> np.ndarray:
    """Rotate each pixel's HSV hue by a fraction of a full turn (hexcone model; Smith, 1978).

    A full turn is represented as six times the pixel's chroma, which avoids division and therefore
    a special case for grey.
    """
    red, green, blue = np.split(pixels.astype(np.int16), 3, axis=1)
    max_rgb = np.maximum(np.maximum(red, green), blue)
    min_rgb = np.minimum(np.minimum(red, green), blue)
    chroma = max_rgb - min_rgb
    angle = np.where(
        green == max_rgb, 2 * chroma + blue - red, 4 * chroma + red - green
    )
    angle = np.where(red == max_rgb, green - blue + 6 * chroma * (green < blue), angle)
    chroma = chroma.astype(float)
    period = 6 * chroma
    angle = angle + period * (np.asarray(shift, float) % 1)
    angle -= period * (angle >= period)
    rgb_offsets = np.concatenate(
        [
            abs(angle - 3 * chroma) - chroma,
            2 * chroma - abs(angle - 2 * chroma),
            2 * chroma - abs(angle - 4 * chroma),
        ],
        axis=1,
    )
    rgb_offsets += 0.5
    return np.clip(rgb_offsets.astype(np.int16) + min_rgb, min_rgb, max_rgb).astype(
        np.uint8
    )


def mirror(pixels: np.ndarray) -> np.ndarray:
    """Flip the images horizontally."""
    return pixels[..., ::-1]


JITTER_STAGES = {"b": brightness, "c": contrast, "s": saturation, "h": hue}


def augment(
    pixels: np.ndarray, flip_mask: np.ndarray, amounts: np.ndarray, orders: np.ndarray
) -> np.ndarray:
    """Flip the images selected by ``flip_mask``, then apply per-image colour jitter.

    ``amounts`` has one column per stage of ``JITTER_STAGES``. ``orders`` holds each image's stage
    keys as a string, in the order to apply them; an empty string skips colour jitter.
    """
    pixels = pixels.astype(np.uint8)
    pixels[flip_mask] = mirror(pixels[flip_mask])
    for step in range(len(JITTER_STAGES)):
        for column, (key, transform) in enumerate(JITTER_STAGES.items()):
            mask = np.char.find(orders, key) == step
            if mask.any():
                pixels[mask] = transform(
                    pixels[mask], amounts[mask, column].reshape(-1, 1, 1, 1)
                )
    return pixels


def _luma(pixels):
    planes = np.split(pixels.astype(np.int32), 3, axis=1)
    return (
        sum(weight * plane for weight, plane in zip(LUMA_WEIGHTS, planes)) + 2**15
    ) >> 16


def _blend(pixels, base, factor):
    values = pixels.astype(float)
    base = np.asarray(base, float)
    values -= base
    if isinstance(factor, Fraction):
        values *= factor.numerator
        values /= factor.denominator
    else:
        values *= factor
    values += base
    return np.clip(values, 0, 255, out=values).astype(np.uint8)

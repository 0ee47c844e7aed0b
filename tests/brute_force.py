"""Naive reference implementations of the library's computations that share no code with it."""

import colorsys
import math
import re
from fractions import Fraction

import numpy as np

from tests.support import read_rows


def read_valid_images(tables_dir):
    """Return the valid image rows sorted by ID, each with an added ``pixels`` array."""
    valid = []
    for row in sorted(read_rows(tables_dir, "images"), key=lambda row: row["image_id"]):
        image = row["image"]
        if image is None or None in image.values():
            continue
        shape = (image["channels"], image["height"], image["width"])
        has_valid_shape = (
            shape[0] == 3
            and min(shape[1:]) >= 8
            and len(image["data"]) == math.prod(shape)
        )
        if has_valid_shape and set(image["data"]) <= set(range(256)):
            valid.append(row | {"pixels": np.reshape(image["data"], shape)})
    return valid


def examples(tables_dir, *splits):
    return [
        row
        for row in read_valid_images(tables_dir)
        if row["split"] in splits
        and row["label"] in range(10)
        and row["pixels"].shape[1:] == (32, 32)
    ]


def split_into_batches(rows, batch_size=50):
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def as_arrays(rows):
    return np.array([row["pixels"] for row in rows]), np.array(
        [row["label"] for row in rows]
    )


def read_weights(tables_dir, model_name):
    rows = read_rows(tables_dir, "model_params", [("model_name", "=", model_name)])
    return {row["param_name"]: np.reshape(row["data"], row["shape"]) for row in rows}


def parse_batch_files(rows):
    """Map each batch file's path to ``(split, records)``. The last record may be truncated."""
    files = {}
    for row in rows:
        name = row["file_path"].split("/")[-1]
        data = row["file_bytes"]
        if name == "test_batch.bin" or re.fullmatch(r"data_batch_[0-9]+\.bin", name):
            split = "test" if name == "test_batch.bin" else "train"
            files[row["file_path"]] = split, split_into_batches(data, 3073)
    return files


def adjust_color(pixels, stage, amount):
    """Apply one color jitter stage. Blends use integer arithmetic to avoid floating-point error."""
    if stage == "h":
        shifted = [
            _shift_hue(*rgb, float(amount)) for rgb in pixels.reshape(3, -1).T.tolist()
        ]
        return np.array(shifted).T.reshape(pixels.shape)
    red, green, blue = pixels
    luma = (19595 * red + 38470 * green + 7471 * blue + 32768) // 65536
    mean_luma = math.floor(Fraction(int(luma.sum()), luma.size) + Fraction(1, 2))
    base = {"b": 0, "c": mean_luma, "s": luma}[stage]
    factor = Fraction(amount)
    blended = (
        base + (pixels - base).astype(object) * factor.numerator // factor.denominator
    )
    return blended.astype(int).clip(0, 255)


def apply_augmentation(pixels, params):
    """Apply the flip and color jitter parameters recorded in a result row."""
    if params.get("flipped"):
        pixels = pixels[:, :, ::-1]
    stage_names = {"b": "brightness", "c": "contrast", "s": "saturation", "h": "hue"}
    for stage in params["jitter_order"] or "":
        pixels = adjust_color(pixels, stage, params[stage_names[stage]])
    return pixels


def convolve(x, weight, bias=0.0, padding=2):
    """Apply a 2D convolution to ``x``, which has shape (batch, channels, height, width)."""
    size = weight.shape[-1]
    padded = np.pad(x, [(0, 0), (0, 0), (padding, padding), (padding, padding)])
    height = padded.shape[2] - size + 1
    width = padded.shape[3] - size + 1
    terms = (
        weight[:, :, i, j]
        @ padded[:, :, i : i + height, j : j + width].reshape(*x.shape[:2], -1)
        for i in range(size)
        for j in range(size)
    )
    return sum(terms).reshape(len(x), -1, height, width) + np.reshape(bias, (-1, 1, 1))


def max_pool(x, size=3, stride=2, padding=1):
    pad_width = (padding, padding)
    padded = np.pad(x, [(0, 0), (0, 0), pad_width, pad_width], constant_values=-np.inf)
    height = padded.shape[2] - size + 1
    width = padded.shape[3] - size + 1
    slices = [
        padded[:, :, i : i + height, j : j + width] for i, j in np.ndindex(size, size)
    ]
    return np.max(slices, axis=0)[:, :, ::stride, ::stride]


def forward(weights, pixels, training=False):
    """Run a forward pass and return the logits along with the intermediate values."""
    x, trace = pixels / 255, {"gates": [], "outputs": [], "statistics": {}}
    while f"block{len(trace['gates']) + 1}.gate.weight" in weights:
        block = f"block{len(trace['gates']) + 1}"
        z = (
            x.mean(axis=(2, 3)) @ weights[f"{block}.gate.weight"].T
            + weights[f"{block}.gate.bias"]
        )
        gates = 1 / (1 + np.exp(-z))
        x = sum(
            gate.reshape(-1, 1, 1, 1)
            * _forward_branch(weights, f"{block}.branch{i}", x, training, trace)
            for i, gate in enumerate(gates.T)
        )
        trace["gates"].append(gates)
        trace["outputs"].append(x)
    features = x.mean(axis=(2, 3))
    logits = features @ weights["head.weight"].T + weights["head.bias"]
    return trace | {"features": features, "logits": logits}


def compute_logits(weights, pixels):
    """Return the eval-mode logits for a single image."""
    return forward(weights, pixels[None])["logits"][0]


def softmax(logits):
    return np.exp(logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True))


def cross_entropy_losses(logits, labels):
    return np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]


class Adam:
    def __init__(self, state_rows=()):
        self.t = max((row["updates_done"] for row in state_rows), default=0)
        self.m = {row["param_name"]: np.array(row["m"]) for row in state_rows}
        self.v = {row["param_name"]: np.array(row["v"]) for row in state_rows}

    def update(self, weights, gradients, lr):
        self.t += 1
        for name, gradient in gradients.items():
            self.m[name] = 0.9 * self.m.get(name, 0) + 0.1 * gradient.ravel()
            self.v[name] = 0.999 * self.v.get(name, 0) + 0.001 * gradient.ravel() ** 2
            m = self.m[name] / (1 - 0.9**self.t)
            v = self.v[name] / (1 - 0.999**self.t)
            weights[name] = weights[name] - (lr * m / (np.sqrt(v) + 1e-8)).reshape(
                gradient.shape
            )


def _shift_hue(red, green, blue, shift):
    hue, saturation, value = colorsys.rgb_to_hsv(red, green, blue)
    shifted = colorsys.hsv_to_rgb((hue + shift) % 1, saturation, value)
    return [math.floor(level + 0.5) for level in shifted]


def _forward_branch(weights, name, x, training, trace):
    x = convolve(x, weights[f"{name}.conv.weight"], weights[f"{name}.conv.bias"])
    if f"{name}.norm.gamma" not in weights:
        return x
    x = max_pool(x)
    norm_params = ("gamma", "beta", "mean", "var")
    gamma, beta, mean, var = (
        weights[f"{name}.norm.{param}"].reshape(-1, 1, 1) for param in norm_params
    )
    if training:
        mean = x.mean(axis=(0, 2, 3), keepdims=True)
        var = x.var(axis=(0, 2, 3), keepdims=True)
        trace["statistics"][f"{name}.norm.mean"] = mean.ravel()
        trace["statistics"][f"{name}.norm.var"] = x.var(axis=(0, 2, 3), ddof=1)
    return np.maximum(gamma * (x - mean) / np.sqrt(var + 1e-5) + beta, 0)

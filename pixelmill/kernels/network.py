"""Forward and backward passes of the gated classifier over one mini-batch of images.

A block feeds its input to parallel branches and sums their outputs, each weighted by a gate that
depends on the image. The branches of a block are computed together, concatenated along the channel
axis. Blocks without normalisation tensors are *basic*: their branches only convolve. The gates and
head use only channel means, so a network of basic blocks is trained and scored on folded maps.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from pixelmill.kernels import folding, layers

Weights = dict[str, np.ndarray]

CONV_PADDING = 2
POOL_WINDOW = (3, 2, 1)  # size, stride, padding
NORM_EPSILON = 1e-5
CACHE_BYTES = 2**20


class BatchResult(NamedTuple):
    """The result of one train-mode batch; loss and gradients are summed over its images."""

    loss: float
    gradients: Weights
    statistics: Weights


class InferenceWeights(dict):
    """Weights that cache each block's filter spectra for reuse across inference batches."""

    def __init__(self, weights: Weights):
        super().__init__(weights)
        self.spectra = defaultdict(dict)


def to_feature_maps(pixels: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Convert NCHW images to HWNC feature maps scaled to 0..1."""
    return np.ascontiguousarray(pixels.transpose(2, 3, 0, 1), dtype) / 255


def block_count(weights: Weights) -> int:
    """Return the number of gated blocks before the head."""
    return sum(name.endswith(".gate.bias") for name in weights)


def run_blocks(weights: Weights, pixels: np.ndarray, depth: int | None = None):
    """Run the first ``depth`` blocks (default: all) in eval mode; return the output and gates."""
    maps = to_feature_maps(pixels, weights["head.bias"].dtype)
    gates = []
    for index in range(block_count(weights) if depth is None else depth):
        block = _Block(weights, index + 1, maps)
        maps = block.evaluate()
        gates.append(block.gates)
    return maps, gates


def predict(weights: Weights, pixels: np.ndarray) -> np.ndarray:
    """Return eval-mode logits, one row per image."""
    maps, _ = (_forward_folded_blocks if _is_basic(weights) else run_blocks)(
        weights, pixels
    )
    return maps.mean(axis=(0, 1)) @ weights["head.weight"].T + weights["head.bias"]


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy loss and its gradient with respect to the logits."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    grad_logits = np.exp(shifted)
    exp_sums = grad_logits.sum(axis=1)
    grad_logits /= exp_sums[:, None]
    label_indices = (np.arange(len(labels)), labels)
    grad_logits[label_indices] -= 1
    return float((np.log(exp_sums) - shifted[label_indices]).sum()), grad_logits


def train_pass(
    weights: Weights,
    pixels: np.ndarray,
    labels: np.ndarray,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
    backward: bool = True,
) -> BatchResult:
    """Run one batch in train mode, using batch statistics for normalisation."""
    if _is_basic(weights):
        maps, blocks = _forward_folded_blocks(weights, pixels)
    else:
        maps, blocks = _forward_training_blocks(weights, pixels, dropout, rng)
    statistics = {
        name: value for block in blocks for name, value in block.statistics.items()
    }
    features = maps.mean(axis=(0, 1))
    loss, grad_logits = cross_entropy(
        features @ weights["head.weight"].T + weights["head.bias"], labels
    )
    if not backward:
        return BatchResult(loss, {}, statistics)
    gradients = {
        "head.weight": grad_logits.T @ features,
        "head.bias": grad_logits.sum(axis=0),
    }
    grad_cell = grad_logits @ weights["head.weight"] / (maps.shape[0] * maps.shape[1])
    upstream = np.broadcast_to(grad_cell, maps.shape)
    while blocks:
        block = blocks.pop()
        block_gradients, upstream = block.backward(upstream, to_input=bool(blocks))
        gradients |= block_gradients
    return BatchResult(loss, gradients, statistics)


def _is_basic(weights):
    return block_count(weights) > 0 and not any(".norm." in name for name in weights)


def _forward_training_blocks(weights, pixels, dropout, rng):
    """Run an enhanced network's blocks in train mode; return the final output and the blocks."""
    maps = to_feature_maps(pixels, weights["head.bias"].dtype)
    blocks = []
    for index in range(block_count(weights)):
        blocks.append(_TrainingBlock(weights, index + 1, maps, dropout, rng))
        maps = blocks[-1].output
    return maps, blocks


def _forward_folded_blocks(weights, pixels):
    """Run a basic network's blocks; return the final output, folded to one cell, and the blocks."""
    n_blocks = block_count(weights)
    kernel_size = weights["block1.branch0.conv.weight"].shape[-1]
    fold = folding.Fold.before(pixels.shape[2:], n_blocks, kernel_size, CONV_PADDING)
    maps = fold.apply(to_feature_maps(pixels, weights["head.bias"].dtype))
    blocks = []
    for index in range(n_blocks):
        blocks.append(_FoldedBlock(weights, index + 1, maps, fold))
        maps = blocks[-1].output
        fold = fold.after(kernel_size, CONV_PADDING)
    return maps, blocks


class _Block:
    """A gated block applied to one batch of feature maps."""

    def __init__(self, weights, block_no, maps, means=None):
        self.weights = weights
        self.name = f"block{block_no}"
        self.maps = maps
        self.means = maps.mean(axis=(0, 1)) if means is None else means
        scores = self.means @ weights[f"{self.name}.gate.weight"].T
        self.gates = np.exp(
            -np.logaddexp(0, -scores - weights[f"{self.name}.gate.bias"])
        )
        # Flush near-zero gates to zero to avoid subnormal numbers, which are ten times slower.
        self.gates[self.gates < np.finfo(maps.dtype).eps ** 1.5] = 0
        self.branches = [f"{self.name}.branch{i}" for i in range(self.gates.shape[1])]
        self.filters = np.ascontiguousarray(
            self.joined("conv.weight").transpose(2, 3, 1, 0)
        )
        self.spectra = (
            weights.spectra[block_no] if isinstance(weights, InferenceWeights) else None
        )
        self.bias = self.joined("conv.bias")
        self.channel_gates = self.gates.repeat(
            len(self.bias) // len(self.branches), axis=1
        )
        self.enhanced = f"{self.branches[0]}.norm.gamma" in weights
        self.gamma = (
            self.joined("norm.gamma") if self.enhanced else np.ones_like(self.bias)
        )
        self.beta = self.joined("norm.beta") if self.enhanced else self.bias

    def evaluate(self):
        """Run the block in eval mode, fusing bias, normalisation and gating into one affine map.

        This is valid because the bias commutes with pooling and gating commutes with ReLU.
        """
        scale, shift, outputs = self.gamma, self.beta, []
        if self.enhanced:
            scale = scale / np.sqrt(self.joined("norm.var") + NORM_EPSILON)
            shift = shift + scale * (self.bias - self.joined("norm.mean"))
        for chunk in self.portions(fewest=1):
            gates = self.channel_gates[chunk]
            outputs.append(self.evaluate_some(chunk, gates * scale, gates * shift))
        return np.concatenate(outputs, axis=2)

    def evaluate_some(self, chunk, scale, shift):
        """Compute the output for a chunk of images, given each image's scale and shift."""

        def postprocess(values, subset):
            values *= scale[subset]
            values += shift[subset]
            if self.enhanced:
                # NumPy compares with an array of zeros several times faster than with a scalar.
                np.maximum(values, np.zeros(values.shape[1:], values.dtype), out=values)
            return self.add_branches(values)

        if not self.enhanced:
            return postprocess(self.filtered(chunk)[0], slice(None))
        layer = (self.filters, CONV_PADDING, POOL_WINDOW)
        return layers.convolve_and_pool(
            self.maps[:, :, chunk], *layer, postprocess, self.spectra
        )

    def portions(self, fewest=2):
        """Split the batch into slices sized so that their convolution output fits the CPU cache."""
        height, width, n_images, _ = self.maps.shape
        cache_capacity = max(fewest, CACHE_BYTES // (height * width * self.bias.nbytes))
        chunk_size = n_images if layers.is_spectral(self.maps) else cache_capacity
        return [
            slice(start, start + chunk_size) for start in range(0, n_images, chunk_size)
        ]

    def filtered(self, chunk, training=False):
        """Convolve without bias and pool if enhanced; return the output and backward function."""
        maps = self.maps[:, :, chunk]
        values, conv_backward = layers.convolve(
            maps, self.filters, CONV_PADDING, self.spectra
        )
        if not self.enhanced:
            return values, conv_backward
        values, pool_backward = layers.max_pool(values, *POOL_WINDOW, training)
        return values, lambda upstream, to_input: conv_backward(
            pool_backward(upstream), to_input
        )

    def add_branches(self, values):
        branch_outputs = values.reshape(*values.shape[:-1], len(self.branches), -1)
        first, *rest = (branch_outputs[..., i, :] for i in range(len(self.branches)))
        return sum(rest, first)

    def joined(self, suffix):
        return np.concatenate(
            [self.weights[f"{branch}.{suffix}"] for branch in self.branches]
        )

    def by_branch(self, suffix, tensor):
        parts = np.split(tensor, len(self.branches))
        return {
            f"{branch}.{suffix}": part for branch, part in zip(self.branches, parts)
        }

    def through_gates(self, grad_scores):
        """Return the gradients with respect to the gate parameters and the input channel means."""
        weight_key = f"{self.name}.gate.weight"
        bias_key = f"{self.name}.gate.bias"
        gradients = {
            weight_key: grad_scores.T @ self.means,
            bias_key: grad_scores.sum(axis=0),
        }
        return gradients, grad_scores @ self.weights[weight_key]


class _FoldedBlock(_Block):
    """A basic block applied to folded maps; it behaves the same in train and eval mode."""

    def __init__(self, weights, block_no, maps, fold):
        self.shares = fold.shares(maps.dtype)
        self.statistics = {}
        super().__init__(
            weights, block_no, maps, np.einsum("yx,yxnc->nc", self.shares, maps)
        )
        self.biases = self.bias.reshape(len(self.branches), -1)
        values, self.way_back = folding.convolve(
            maps, fold, self.filters, self.gates, CONV_PADDING
        )
        self.output = values + self.gates @ self.biases

    def backward(self, upstream, to_input):
        """Return the parameter gradients and, if ``to_input`` is set, the input gradient."""
        grad_filters, grad_gates, grad_input = self.way_back(upstream, to_input)
        grad_bias = upstream.sum(axis=(0, 1))
        grad_scores = (
            (grad_gates + grad_bias @ self.biases.T) * self.gates * (1 - self.gates)
        )
        gradients, grad_means = self.through_gates(grad_scores)
        gradients |= self.by_branch("conv.weight", grad_filters.transpose(3, 2, 0, 1))
        gradients |= self.by_branch("conv.bias", (self.gates.T @ grad_bias).ravel())
        if not to_input:
            return gradients, None
        return gradients, grad_input + np.multiply.outer(self.shares, grad_means)


class _TrainingBlock(_Block):
    """An enhanced block in train mode that saves intermediate values for the backward pass."""

    def __init__(self, weights, block_no, maps, dropout, rng):
        super().__init__(weights, block_no, maps)
        chunk_results = (
            self.filtered(chunk, training=True) for chunk in self.portions()
        )
        chunk_outputs, self.ways_back = zip(*chunk_results)
        self.values = np.concatenate(chunk_outputs, axis=2)
        self.count = self.values.size // len(self.bias)
        self.deviation, self.statistics = self.standardize()
        self.gain = self.channel_gates / (1 - dropout)
        output = self.values * (self.gain * self.gamma)
        output += self.gain * self.beta
        self.passes = output > 0
        if dropout:
            samples = rng.bit_generator.random_raw(output.size // 4 + 1).view(np.uint16)
            self.passes &= samples[: output.size].reshape(output.shape) >= int(
                dropout * 2**16
            )
        output *= self.passes
        self.output = self.add_branches(output)

    def standardize(self):
        """Normalise each channel of ``values`` to zero mean and unit variance, in place."""
        if self.count < 2:
            raise ValueError(
                "batch normalisation needs more than one value per channel"
            )
        mean = self.values.sum(axis=(0, 1)).sum(axis=0) / self.count
        self.values -= self.per_image(mean)
        sum_squares = np.einsum("yxnc,yxnc->nc", self.values, self.values).sum(axis=0)
        std = np.sqrt(sum_squares / self.count + NORM_EPSILON)
        self.values *= self.per_image(1 / std)
        means = self.by_branch("norm.mean", mean + self.bias)
        return std, means | self.by_branch("norm.var", sum_squares / (self.count - 1))

    def backward(self, upstream, to_input):
        """Return the parameter gradients and, if ``to_input`` is set, the input gradient."""
        delta = np.tile(upstream, len(self.branches))
        delta *= self.passes
        grad_beta = self.gain * delta.sum(axis=(0, 1))
        grad_gamma = self.gain * np.einsum("yxnc,yxnc->nc", delta, self.values)
        grad_channels = grad_gamma * self.gamma + grad_beta * self.beta
        grad_scores = grad_channels.reshape(*self.gates.shape, -1).sum(axis=2) * (
            1 - self.gates
        )
        delta *= self.gain
        gradients = self.unstandardize(
            delta, grad_gamma.sum(axis=0), grad_beta.sum(axis=0)
        )
        grad_filters, grad_input = zip(
            *(
                backward_fn(np.ascontiguousarray(delta[:, :, chunk]), to_input)
                for chunk, backward_fn in zip(self.portions(), self.ways_back)
            )
        )
        gradients |= self.by_branch(
            "conv.weight", sum(grad_filters).transpose(3, 2, 0, 1)
        )
        gate_gradients, grad_means = self.through_gates(grad_scores)
        gradients |= gate_gradients
        if not to_input:
            return gradients, None
        area = self.maps.shape[0] * self.maps.shape[1]
        return gradients, np.concatenate(grad_input, axis=2) + grad_means / area

    def unstandardize(self, delta, grad_gamma, grad_beta):
        """Backpropagate ``delta`` through batch norm in place; return the parameter gradients."""
        delta -= self.values * self.per_image(grad_gamma / self.count)
        delta -= self.per_image(grad_beta / self.count)
        delta *= self.per_image(self.gamma / self.deviation)
        gradients = self.by_branch("norm.gamma", grad_gamma) | self.by_branch(
            "norm.beta", grad_beta
        )
        # Subtracting the batch mean cancels the bias, so its gradient is zero.
        return gradients | self.by_branch("conv.bias", np.zeros_like(grad_beta))

    def per_image(self, channel_values):
        """Tile a per-channel vector across images so that NumPy broadcasts over longer runs."""
        return np.tile(channel_values, (len(self.gates), 1))

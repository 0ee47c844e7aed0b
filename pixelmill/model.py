"""Model weights and optimiser state for the gated classifier.

Both scale with the model size, not the data size. They are the only state the driver holds while
executors score or train.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np

from pixelmill.kernels.network import Weights, block_count
from pixelmill.schemas import CHANNELS, N_CLASSES

KERNEL_SIZE = 6
NORM_INITIAL_VALUES = {"gamma": 1.0, "beta": 0.0, "mean": 0.0, "var": 1.0}
NORM_MOMENTUM = 0.1
MAX_MODEL_VALUES = (
    2**25
)  # 256 MiB of doubles: the upper limit for a collect or broadcast

ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8


def is_trainable(param_name: str) -> bool:
    """Return whether the optimiser updates a tensor; batch norm running statistics are excluded."""
    return not param_name.endswith((".norm.mean", ".norm.var"))


def tensor_shapes(
    widths: Sequence[int],
    branches: int | Sequence[int] = 3,
    enhanced: bool = True,
    n_classes: int = N_CLASSES,
) -> dict[str, tuple[int, ...]]:
    """Return the name and shape of every tensor in a network with one block per width.

    ``branches`` is either one count per block or a single count for all blocks.
    """
    shapes, in_channels = {}, CHANNELS
    branch_counts = [branches] * len(widths) if isinstance(branches, int) else branches
    for block, (width, n_branches) in enumerate(
        zip(widths, branch_counts, strict=True), start=1
    ):
        shapes[f"block{block}.gate.weight"] = (n_branches, in_channels)
        shapes[f"block{block}.gate.bias"] = (n_branches,)
        for branch in range(n_branches):
            prefix = f"block{block}.branch{branch}"
            shapes[f"{prefix}.conv.weight"] = (
                width,
                in_channels,
                KERNEL_SIZE,
                KERNEL_SIZE,
            )
            shapes[f"{prefix}.conv.bias"] = (width,)
            if enhanced:
                shapes.update(
                    {f"{prefix}.norm.{kind}": (width,) for kind in NORM_INITIAL_VALUES}
                )
        in_channels = width
    return shapes | {"head.weight": (n_classes, in_channels), "head.bias": (n_classes,)}


@dataclass(frozen=True, eq=False)
class Model:
    """A named set of tensors, validated for completeness, consistent shapes and maximum size."""

    name: str
    weights: Weights = field(repr=False)

    def __post_init__(self):
        actual = {name: tensor.shape for name, tensor in self.weights.items()}
        enhanced = any(".norm." in name for name in actual)
        expected = tensor_shapes(self.widths, self.branches, enhanced, self.n_classes)
        mismatches = [
            f"{name} is {actual.get(name, 'missing')} but should be {expected.get(name, 'absent')}"
            for name in expected | actual
            if actual.get(name) != expected.get(name)
        ]
        if mismatches:
            raise ValueError(
                f"model {self.name!r} does not fit together: " + "; ".join(mismatches)
            )
        if self.size > MAX_MODEL_VALUES:
            raise ValueError(
                f"model {self.name!r} has more than {MAX_MODEL_VALUES} values"
            )

    @classmethod
    def initial(
        cls,
        name: str,
        widths: Sequence[int],
        seed: int,
        branches: int | Sequence[int] = 3,
        enhanced: bool = True,
        n_classes: int = N_CLASSES,
    ) -> "Model":
        """Create a model with Xavier-uniform weights and biases uniform in ±1 / sqrt(fan-in)."""
        rng = np.random.default_rng(seed)
        shapes = tensor_shapes(widths, branches, enhanced, n_classes)
        weights = {}
        for param_name, shape in shapes.items():
            layer, kind = param_name.rsplit(".", 1)
            if kind in NORM_INITIAL_VALUES:
                weights[param_name] = np.full(shape, NORM_INITIAL_VALUES[kind])
                continue
            n_out, n_in, *kernel_shape = shapes[f"{layer}.weight"]
            fan_in = n_in * math.prod(kernel_shape)
            fan_out = n_out * math.prod(kernel_shape)
            bound = math.sqrt(
                6 / (fan_in + fan_out) if kind == "weight" else 1 / fan_in
            )
            weights[param_name] = rng.uniform(-bound, bound, shape)
        return cls(name, weights)

    @property
    def widths(self) -> tuple[int, ...]:
        """Number of output channels in each block."""
        blocks = range(1, block_count(self.weights) + 1)
        return tuple(
            len(self.weights.get(f"block{n}.branch0.conv.bias", ())) for n in blocks
        )

    @property
    def branches(self) -> tuple[int, ...]:
        """Number of branches in each block."""
        blocks = range(1, block_count(self.weights) + 1)
        return tuple(len(self.weights.get(f"block{n}.gate.bias", ())) for n in blocks)

    @property
    def n_classes(self) -> int:
        """Number of output classes."""
        return len(self.weights.get("head.bias", ()))

    @property
    def size(self) -> int:
        """Total number of elements across all tensors."""
        return sum(tensor.size for tensor in self.weights.values())

    @property
    def n_params(self) -> int:
        """Number of trainable parameters."""
        return sum(
            tensor.size for name, tensor in self.weights.items() if is_trainable(name)
        )

    def layer(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and bias of a linear or convolutional layer, e.g. ``block1.gate``."""
        return self.weights[f"{name}.weight"], self.weights[f"{name}.bias"]

    def with_tensors(self, tensors: Weights) -> "Model":
        """Return a copy with the given tensors replaced."""
        return replace(self, weights=self.weights | tensors)

    def weights_as(self, dtype: str) -> Weights:
        """Return the tensors as ``float32`` or ``float64``; tasks compute in that precision."""
        return {name: tensor.astype(dtype) for name, tensor in self.weights.items()}


@dataclass(frozen=True, eq=False)
class AdamState:
    """Moment estimates of the Adam optimiser (Kingma and Ba, 2015); missing moments are zero."""

    updates_done: int = 0
    m: Weights = field(default_factory=dict, repr=False)
    v: Weights = field(default_factory=dict, repr=False)

    def step(
        self, model: Model, gradients: Weights, lr: float
    ) -> tuple[Model, "AdamState"]:
        """Apply one update without weight decay and return the new model and optimiser state."""
        state = self.after(gradients)
        updated = {
            name: model.weights[name] + delta
            for name, delta in state.last_move(lr).items()
        }
        return model.with_tensors(updated), state

    def after(self, gradients: Weights) -> "AdamState":
        """Return a new state with the moment estimates updated from ``gradients``."""
        beta1, beta2 = ADAM_BETAS
        m, v = {}, {}
        for name, gradient in gradients.items():
            m[name] = beta1 * self.m.get(name, 0.0) + (1 - beta1) * gradient
            v[name] = beta2 * self.v.get(name, 0.0) + (1 - beta2) * gradient**2
        return AdamState(self.updates_done + 1, m, v)

    def last_move(self, lr: float) -> Weights:
        """Return the latest update's deltas at learning rate ``lr``; empty before any update."""
        if not self.updates_done:
            return {}
        bias_correction1, bias_correction2 = (
            1 - beta**self.updates_done for beta in ADAM_BETAS
        )
        return {
            name: -lr
            / bias_correction1
            * m
            / (np.sqrt(self.v[name] / bias_correction2) + ADAM_EPSILON)
            for name, m in self.m.items()
        }


@dataclass(frozen=True)
class RateSchedule:
    """Step decay schedule: the learning rate is multiplied by ``decay`` at each milestone epoch."""

    start: float = 0.003
    milestones: tuple[int, ...] = (15, 25, 40)
    decay: float = 0.8

    def at(self, epoch: int) -> float:
        """Return the epoch's learning rate, rounding off float error so logs show e.g. 0.0024."""
        n_decays = sum(epoch >= milestone for milestone in self.milestones)
        return float(f"{self.start * self.decay**n_decays:.15g}")


@dataclass(frozen=True)
class Learner:
    """A model and its training state.

    ``draws``, if set, names the field of each batch member that controls its augmentation.
    """

    model: Model
    adam: AdamState = field(default_factory=AdamState)
    schedule: RateSchedule = RateSchedule()
    dropout: float = 0.0
    draws: str | None = None

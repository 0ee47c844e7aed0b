"""Gated convolution chains for cases where only the output's channel means are needed.

Convolution and averaging are both linear, so all rows far enough from the edge have the same weight
in those means, regardless of their values. A *folded* feature map keeps its border rows and
replaces the interior rows with their mean; the same applies to columns. Each convolution shrinks
the border, and the resulting means equal those of the full maps. Axes are as in ``layers``.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

CHUNK_BYTES = (
    2**23
)  # memory budget for the mixed filters and patches of one chunk of images


class Fold(NamedTuple):
    """The size of the full feature maps and the number of rows and columns kept at each edge."""

    sides: tuple[int, ...]
    border: int

    @classmethod
    def before(
        cls, sides: tuple[int, ...], n_convs: int, size: int, padding: int
    ) -> "Fold":
        """Return the fold that ``n_convs`` convolutions reduce to one cell of channel means."""
        return cls(sides, n_convs * (size - 1 - padding))

    def after(self, size: int, padding: int) -> "Fold":
        """Return the fold of a convolution's output."""
        sides = tuple(side + 2 * padding - size + 1 for side in self.sides)
        return Fold(sides, self.border - (size - 1 - padding))

    def apply(self, maps: np.ndarray) -> np.ndarray:
        """Fold a batch of full feature maps."""
        row_weights, col_weights = (
            self._averages(axis).astype(maps.dtype) for axis in (0, 1)
        )
        return np.tensordot(
            row_weights, np.tensordot(col_weights, maps, (1, 1)), (1, 1)
        )

    def shares(self, dtype: np.dtype) -> np.ndarray:
        """Return the fraction of the full map's area that each folded cell represents."""
        return np.outer(*(self._members(axis).mean(axis=0) for axis in (0, 1))).astype(
            dtype
        )

    def taps(self, axis: int, size: int, padding: int) -> np.ndarray:
        """Return weights over the folded input rows for each (folded output row, filter row)."""
        padded = np.pad(self._members(axis), [(padding, padding), (0, 0)])
        averages = self.after(size, padding)._averages(axis)
        tap_weights = [
            averages @ padded[tap : tap + averages.shape[1]] for tap in range(size)
        ]
        return np.stack(tap_weights, axis=1).reshape(-1, padded.shape[1])

    def _members(self, axis):
        """Return a one-hot matrix that maps each original row to its folded row."""
        rows = np.arange(self.sides[axis])
        n_merged = max(0, len(rows) - 2 * self.border - 1)
        return np.eye(len(rows) - n_merged)[
            rows - np.clip(rows - self.border, 0, n_merged)
        ]

    def _averages(self, axis):
        membership = self._members(axis)
        return (membership / membership.sum(axis=0)).T


def convolve(
    maps: np.ndarray, fold: Fold, filters: np.ndarray, gates: np.ndarray, padding: int
) -> tuple[np.ndarray, Callable]:
    """Convolve folded maps and return the gated sum over branches, folded by ``fold.after``.

    The branches are concatenated in ``filters`` and first mixed into one using each image's gates.
    Also returns ``backward(upstream, to_input)``, which computes the gradients with respect to the
    filters, the gates and, if ``to_input`` is set, the input maps.
    """
    (size, _, n_channels, _), (n_images, n_branches) = filters.shape, gates.shape
    row_taps, col_taps = (
        fold.taps(axis, size, padding).astype(maps.dtype) for axis in (0, 1)
    )
    height = len(row_taps) // size
    width = len(col_taps) // size
    fan_in = size * size * n_channels
    banks = (
        filters.reshape(fan_in, n_branches, -1).swapaxes(0, 1).reshape(n_branches, -1)
    )
    chunk_size = max(
        1, CHUNK_BYTES // (banks[0].nbytes + height * width * fan_in * maps.itemsize)
    )
    chunks = [
        slice(start, start + chunk_size) for start in range(0, n_images, chunk_size)
    ]

    def mix_filters(chunk):
        return (gates[chunk] @ banks).reshape(
            -1, fan_in, filters.shape[3] // n_branches
        )

    def im2col(chunk):
        strips = col_taps @ maps[:, :, chunk].transpose(2, 0, 1, 3)
        columns = strips.reshape(*strips.shape[:2], width, -1).swapaxes(1, 2)
        return (row_taps @ columns).reshape(-1, width * height, fan_in)

    def col2im(grad_patches):
        grad_columns = row_taps.T @ grad_patches.reshape(
            len(grad_patches), width, len(row_taps), -1
        )
        strips = grad_columns.swapaxes(1, 2).reshape(
            len(grad_patches), -1, len(col_taps), n_channels
        )
        return (col_taps.T @ strips).transpose(1, 2, 0, 3)

    def backward(upstream, to_input):
        grad_output = upstream.transpose(2, 1, 0, 3).reshape(
            n_images, width * height, -1
        )
        grad_banks = np.zeros_like(banks)
        grad_gates = np.empty_like(gates)
        grad_input = np.empty_like(maps) if to_input else None
        for chunk in chunks:
            grad_mixed = (im2col(chunk).mT @ grad_output[chunk]).reshape(
                -1, banks.shape[1]
            )
            grad_banks += gates[chunk].T @ grad_mixed
            grad_gates[chunk] = grad_mixed @ banks.T
            if to_input:
                grad_input[:, :, chunk] = col2im(
                    grad_output[chunk] @ mix_filters(chunk).mT
                )
        grad_filters = (
            grad_banks.reshape(n_branches, fan_in, -1)
            .swapaxes(0, 1)
            .reshape(filters.shape)
        )
        return grad_filters, grad_gates, grad_input

    output = np.concatenate([im2col(chunk) @ mix_filters(chunk) for chunk in chunks])
    return output.reshape(n_images, width, height, -1).transpose(2, 1, 0, 3), backward

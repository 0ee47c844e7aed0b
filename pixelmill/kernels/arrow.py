"""Convert images and feature maps between Arrow columns and stacked NumPy arrays."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelmill.schemas import EXAMPLE_SHAPE, EXAMPLE_VALUES

SIZE_FIELDS = ("channels", "height", "width")
STACK_VALUES = (
    64 * EXAMPLE_VALUES
)  # Bounds a task's working memory regardless of Arrow batch size

Stacks = Iterable[tuple[np.ndarray, np.ndarray]]


def raise_malloc_thresholds() -> None:
    """Make glibc reuse freed arrays to avoid page faults in every layer.

    glibc raises its malloc thresholds to the largest block freed so far, up to 32 MiB.
    """
    np.empty(31 * 2**20, np.uint8)


def iter_stacks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a stacked NCHW array for each chunk of rows with the same shape.

    The column holds image or tensor structs, or packed examples. Null rows are skipped.
    """
    raise_malloc_thresholds()
    non_null_rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    if not pa.types.is_struct(column.type):
        for rows in _chunk_rows(non_null_rows, EXAMPLE_SHAPE):
            yield rows, unpack(column.take(rows))
        return
    shapes = np.column_stack(
        [column.field(name).take(non_null_rows).to_numpy() for name in SIZE_FIELDS]
    )
    for shape in np.unique(shapes, axis=0).tolist():
        for rows in _chunk_rows(non_null_rows[(shapes == shape).all(axis=1)], shape):
            yield rows, _take_rows(
                column.field("data"), rows
            ).flatten().to_numpy().reshape(-1, *shape)


def iter_slices(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split columns accepted by ``iter_stacks`` into consecutive slices of about one stack each.

    Spark limits the size of a UDF's input batches but not its output, which may be much larger.
    """
    for column in columns:
        sizes = np.full(len(column), EXAMPLE_VALUES)
        if pa.types.is_struct(column.type):
            sizes = pc.list_value_length(column.field("data")).fill_null(0).to_numpy()
        _, starts = np.unique(
            (sizes.cumsum() - sizes) // STACK_VALUES, return_index=True
        )
        for start, end in pairwise([*starts.tolist(), len(column)]):
            yield column[start:end]


def unpack(packed: pa.Array) -> np.ndarray:
    """Decode packed examples (one byte per value) into a stacked array."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(
        -1, *EXAMPLE_SHAPE
    )


def pack(data: pa.ListArray) -> pa.Array:
    """Encode each example's ``data`` as binary, one byte per value."""
    rows = data.flatten().to_numpy().astype(np.uint8).reshape(len(data), EXAMPLE_VALUES)
    return pa.array([row.tobytes() for row in rows], pa.binary())


def to_vector_column(
    results: Stacks, n_rows: int, dtype: str = "float64"
) -> pa.ListArray:
    """Build one flat list per row from per-stack results; rows without a result are null."""
    row_values = [np.empty(0, dtype)] * n_rows
    for rows, stack in results:
        for row, values in zip(rows.tolist(), stack.reshape(len(rows), -1)):
            row_values[row] = values
    counts = np.array([len(values) for values in row_values], np.int32)
    offsets = np.concatenate([[0], counts.cumsum()]).astype(np.int32)
    values = np.concatenate([np.empty(0, dtype), *row_values], dtype=dtype)
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(counts == 0))


def to_feature_map_column(
    results: Stacks, n_rows: int, dtype: str = "float64"
) -> pa.StructArray:
    """Build image or tensor structs from per-stack results; rows without a result are null."""
    results = list(results)
    shapes = np.zeros((n_rows, len(SIZE_FIELDS)), np.int32)
    for rows, stack in results:
        shapes[rows] = stack.shape[1:]
    data = to_vector_column(results, n_rows, dtype)
    return pa.StructArray.from_arrays(
        [*map(pa.array, shapes.T), data], [*SIZE_FIELDS, "data"], mask=data.is_null()
    )


def to_augmentation_params(
    draws: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a column of random draws to ``color.augment`` arguments; a null row is a no-op."""
    flipped, *jitter_params, order = draws.flatten()
    return (
        pc.fill_null(flipped, False).to_numpy(zero_copy_only=False),
        np.column_stack(
            [param.to_numpy(zero_copy_only=False) for param in jitter_params]
        ),
        np.array(pc.fill_null(order, "").to_pylist(), str),
    )


def _chunk_rows(rows, shape):
    rows_per_stack = max(1, STACK_VALUES // math.prod(shape))
    return (
        np.array_split(rows, math.ceil(len(rows) / rows_per_stack)) if len(rows) else []
    )


def _take_rows(column, rows):
    """Select rows by slicing contiguous runs, since ``take`` copies long lists value by value."""
    runs = np.split(rows, np.flatnonzero(np.diff(rows) > 1) + 1)
    return pa.concat_arrays([column.slice(run[0], len(run)) for run in runs])

"""Summation of model-sized arrays across the partitions of a table.

Each task sums its own rows and emits one vector, split into chunks. A few such vectors are
collected and summed on the driver; many are first reduced per chunk on the executors.
"""

import math
from collections.abc import Hashable, Mapping
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pixelmill.session import parallelism

CHUNK_SCHEMA = "piece BIGINT, task BIGINT, values BINARY"
CHUNK_SIZE = 1024
MAX_FETCHED_VALUES = 2**24
MAX_WAVES = 4

Shapes = Mapping[Hashable, tuple[int, ...]]


class ArrayAccumulator:
    """Named, zero-initialised arrays backed by one contiguous vector."""

    def __init__(self, shapes: Shapes):
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes.values()])
        self.vector = np.zeros(end_offsets[-1])
        views = zip(shapes.items(), np.split(self.vector, end_offsets[:-1]))
        self._arrays = {name: view.reshape(shape) for (name, shape), view in views}

    def __getitem__(self, name: Hashable) -> np.ndarray:
        return self._arrays[name]

    def add(self, name: Hashable, values) -> None:
        """Add ``values`` to the named array in place."""
        self._arrays[name] += values

    def to_pieces(self, offset: int = 0) -> pa.RecordBatch:
        """Serialise the vector as ``CHUNK_SCHEMA`` rows, starting at ``offset`` in a larger vector.

        Must be called from within a Spark task.
        """
        starts = range(0, len(self.vector), CHUNK_SIZE)
        values = [self.vector[start : start + CHUNK_SIZE].tobytes() for start in starts]
        partition_ids = [TaskContext.get().partitionId()] * len(starts)
        return pa.record_batch(
            {"piece": np.add(starts, offset), "task": partition_ids, "values": values}
        )

    def can_fetch(self, n_tasks: int) -> bool:
        """Return whether chunks can be collected unreduced if ``n_tasks`` contribute to each."""
        return n_tasks == 1 or n_tasks * len(self.vector) <= MAX_FETCHED_VALUES

    def add_fetched(self, chunks: pa.Table) -> None:
        """Accumulate collected ``CHUNK_SCHEMA`` rows, skipping rows that contain no chunk."""
        for start, values in _sum_in_task_order(chunks):
            self.vector[start : start + len(values)] += values

    def add_distributed(self, chunks: DataFrame, n_tasks: int) -> None:
        """Accumulate a ``CHUNK_SCHEMA`` DataFrame with up to ``n_tasks`` partial sums per chunk."""
        if not self.can_fetch(n_tasks):
            chunks = chunks.groupBy("piece").applyInArrow(_reduce_chunk, CHUNK_SCHEMA)
        self.add_fetched(chunks.toArrow())


def task_count(spark: SparkSession, rows: int, min_rows: int, max_rows: int) -> int:
    """Choose a task count for ``rows`` rows, capped by cluster size however large the data is.

    All cores are used if each gets at least ``min_rows``. Above ``max_rows`` per core, tasks run
    in up to ``MAX_WAVES`` waves, so less work is recomputed after an executor is lost.
    """
    n_cores = parallelism(spark)
    n_waves = min(MAX_WAVES, math.ceil(rows / (n_cores * max_rows)))
    return max(1, min(rows // min_rows, n_cores * n_waves))


def _sum_in_task_order(chunks):
    """Yield each chunk's offset and values in task order, so that summation is deterministic."""
    rows = zip(
        chunks["task"].to_pylist(), chunks["piece"].to_pylist(), chunks["values"]
    )
    for _, start, values in sorted(
        (row for row in rows if row[0] is not None), key=itemgetter(0)
    ):
        yield start, np.frombuffer(values.as_buffer())


def _reduce_chunk(chunks: pa.Table) -> pa.Table:
    total = sum(values for _, values in _sum_in_task_order(chunks))
    return pa.table(
        {"piece": chunks["piece"][:1], "task": [0], "values": [total.tobytes()]}
    )

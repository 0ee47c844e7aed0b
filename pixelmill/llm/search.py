"""Exact top-k inner-product search over integer vectors using a pivot index (Micó et al., 1994).

Each vector's distances to a few dozen pivots are precomputed. By the triangle inequality, the
largest difference between the pivot distances of a query and a candidate is a lower bound on the
distance between them. Since ``2 q·x = |q|² + |x|² - |q - x|²``, this gives an upper bound on their
score. Candidates are scored in descending order of that bound until none can enter the top k.

Queries and candidates are both partitioned into blocks, and a task searches one block pair (tile)
at a time, so neither side is broadcast or fully loaded into memory. Pruning depends on the data: it
works well for clustered vectors, but barely helps for uniform high-dimensional ones.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.llm.frames import get_shuffle_partitions, materialise
from pixelmill.tasks import arrow_udf, ship_package

N_PIVOTS = 32
PIVOT_SAMPLE_ROWS = 2048
QUERY_BLOCK_ROWS = 4096
CANDIDATE_BLOCK_ROWS = 4096
FIRST_STEP_ROWS = 64
STEP_GROWTH = 4
# Distances are compared in single precision, so bounds are widened to cover the rounding error.
PRUNING_TOLERANCE = 1e-5
# (squared norm limit, dtype) pairs for exact integer arithmetic, fastest dtype first.
EXACT_TYPES = ((2.0**24, np.float32), (2.0**52, np.float64), (2.0**62, np.int64))
INT64_INFO = np.iinfo(np.int64)
HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantise(
    vectors: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantised to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    typed_df = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return valid_df.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )


def choose_pivots(
    vectors: DataFrame, n_pivots: int = N_PIVOTS, sample_rows: int = PIVOT_SAMPLE_ROWS
) -> np.ndarray:
    """Select pivots from ``sample_rows`` vectors by farthest-first traversal from the origin.

    The choice of pivots affects how many candidates are pruned, never the search result.
    """
    sampled = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(sample_rows)
        .select("vector")
        .toArrow()
    )
    points = _to_padded_matrix(sampled["vector"]).astype(np.float64)
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.linalg.norm(points, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.array(pivots)


def build_pivot_index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Materialise each distinct ``vec_id`` and ``vector`` with its ``distances`` to the pivots."""

    @arrow_udf("ARRAY<DOUBLE>")
    def pivot_distances(column: pa.Array) -> pa.Array:
        points = _to_padded_matrix(column, pivots.shape[1]).astype(np.float64)
        padded = np.pad(pivots, ((0, 0), (0, points.shape[1] - pivots.shape[1])))
        distances = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded]
        )
        offsets = np.arange(len(distances) + 1, dtype=np.int32) * len(pivots)
        return pa.ListArray.from_arrays(offsets, distances.ravel())

    distinct_df = vectors.select("vec_id", "vector").distinct()
    return materialise(distinct_df.withColumn("distances", pivot_distances("vector")))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    candidate_block_rows: int = CANDIDATE_BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring hits per query as ``query_id, rank, vec_id, score``.

    Both inputs must come from ``build_pivot_index`` with the same pivots; it removes duplicates.
    A query never matches its own id. Ties go to the smaller ``vec_id``. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. If either input is empty, so is the
    result.
    """
    if min(k, query_block_rows, candidate_block_rows) < 1:
        raise ValueError("k and the block sizes must be positive")
    ship_package(queries.sparkSession)
    n_blocks = {
        "query_block": max(1, math.ceil(queries.count() / query_block_rows)),
        "candidate_block": max(1, math.ceil(candidates.count() / candidate_block_rows)),
    }
    tiles = _replicate_to_tiles(
        queries, n_blocks, "query_block", "candidate_block"
    ).cogroup(
        _replicate_to_tiles(candidates, n_blocks, "candidate_block", "query_block")
    )
    hits = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k), HITS_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = hits.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class Block(NamedTuple):
    """Pivot index rows as NumPy arrays; ``distances`` has one row per pivot.

    No partial sum of a score exceeds the larger squared norm of its two vectors, so the norms
    determine the dtype in which ``vectors`` can be multiplied without rounding.
    """

    ids: np.ndarray
    vectors: np.ndarray
    squared_norms: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> "Block":
        """Build a block from a non-empty table, zero-padding vectors to at least ``width``."""
        vectors = _to_padded_matrix(table["vector"], width)
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        distances = (
            pc.list_flatten(table["distances"]).to_numpy().reshape(len(table), -1)
        )
        distances_by_pivot = distances.T.astype(np.float32, order="C")
        return cls(
            table["vec_id"].to_numpy(), vectors, squared_norms, distances_by_pivot
        )

    def typed_for(self, other: "Block") -> "Block":
        """Return a copy with vectors in the fastest dtype that scores exactly against ``other``."""
        max_sq_norm = max(self.squared_norms.max(), other.squared_norms.max())
        exact_dtype = next(
            (dtype for limit, dtype in EXACT_TYPES if max_sq_norm < limit), object
        )
        return self._replace(vectors=self.vectors.astype(exact_dtype))

    def score_bounds(self, queries: "Block", query_idx: int) -> np.ndarray:
        """Return an upper bound on each row's score against the query at ``query_idx``."""
        diffs = self.distances - queries.distances[:, query_idx, None]
        distance_bounds = np.abs(diffs, out=diffs).max(axis=0).astype(np.float64)
        norm_sums = self.squared_norms + queries.squared_norms[query_idx]
        margin = PRUNING_TOLERANCE * (
            norm_sums + float(queries.distances[:, query_idx].max()) ** 2
        )
        return np.maximum((norm_sums - distance_bounds**2) / 2 + margin, INT64_INFO.min)

    def search(
        self, queries: "Block", query_idx: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return one query's top ``k`` ids and scores, and the number of rows scored."""
        bounds = self.score_bounds(queries, query_idx)
        pending = np.argsort(-bounds)
        pending = pending[self.ids[pending] != queries.ids[query_idx]]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size, n_scored = max(k, FIRST_STEP_ROWS), 0
        while len(pending):
            row_indices = pending[:batch_size]
            pending = pending[batch_size:]
            ids = np.concatenate([ids, self.ids[row_indices]])
            scores = np.concatenate(
                [scores, self._scores(row_indices, queries, query_idx)]
            )
            ids, scores = _select_top_k(ids, scores, k)
            pending = pending[
                bounds[pending] >= scores[-1]
            ]  # Keep ties: a smaller id can win
            batch_size = STEP_GROWTH * batch_size
            n_scored = n_scored + len(row_indices)
        return ids, scores, n_scored

    def _scores(self, row_indices, queries, query_idx):
        scores = self.vectors.take(row_indices, axis=0) @ queries.vectors[query_idx]
        if scores.dtype == object:
            scores = scores.clip(INT64_INFO.min, INT64_INFO.max)
        return scores.astype(np.int64)


def _replicate_to_tiles(df, n_blocks, block_column, other_block_column):
    """Hash each row to a block, replicate it per block of the other side, and group by tile."""
    replicated_df = df.select(
        *(F.col(name).alias(name) for name in ("vec_id", "vector", "distances")),
        F.pmod(F.xxhash64("vec_id"), n_blocks[block_column])
        .cast("int")
        .alias(block_column),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_block_column] - 1))).alias(
            other_block_column
        ),
    )
    return replicated_df.repartition(
        get_shuffle_partitions(df.sparkSession), *n_blocks
    ).groupBy(*n_blocks)


def _search_tile(query_table, candidate_table, k):
    hits = [np.empty((3, 0), np.int64)]
    if len(query_table) and len(candidate_table):
        to_block = partial(
            Block.of,
            width=max(
                _max_vector_length(query_table["vector"]),
                _max_vector_length(candidate_table["vector"]),
            ),
        )
        queries = to_block(query_table)
        candidates = to_block(candidate_table)
        queries, candidates = queries.typed_for(candidates), candidates.typed_for(
            queries
        )
        for query_idx, query_id in enumerate(queries.ids):
            ids, scores, _ = candidates.search(queries, query_idx, k)
            hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(hits, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _select_top_k(ids, scores, k):
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, ~scores))[:k]
    return ids[order], scores[order]


def _max_vector_length(vectors):
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def _to_padded_matrix(vectors, width=0):
    """Stack integer lists as rows, zero-padded to the longest list or to ``width`` if larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, _max_vector_length(vectors))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix

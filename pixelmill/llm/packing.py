"""Batch sequences under a fixed token budget, using length buckets that minimise padding."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions.draws import random_key
from pixelmill.llm.frames import materialise
from pixelmill.operators.ordering import number_rows, random_order
from pixelmill.session import create_small_dataframe

MAX_LENGTH = 4096
N_BUCKETS = 16
TOKEN_BUDGET = 65_536
LAYOUT_SCHEMA = (
    "n_tokens INT, bucket INT, padded_length INT, capacity BIGINT, first_batch BIGINT"
)


def pack_sequences(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
) -> DataFrame:
    """Split documents into sequences and assign each to a length bucket and a batch.

    Returns one row per sequence: the id and ``start, n_tokens, bucket, padded_length, batch_id,
    slot``. Documents longer than ``max_length`` are split, so no tokens are lost and the length
    histogram has at most ``max_length`` entries. Sequences are shuffled within each bucket using
    ``seed``, and a batch holds as many as fit into ``token_budget`` after padding; only a bucket's
    last batch may hold fewer. Batch ids are consecutive from 0.

    A document with null or zero length yields one row with a null bucket and batch. Duplicate rows
    are packed separately, and null ids are treated like any other. Other columns are ignored, and
    empty input gives empty output.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "there must be a bucket, and the longest sequence must fit the budget"
        )
    sequences = materialise(
        _split_into_sequences(docs, id_column, length_column, max_length)
    )
    histogram = dict(
        sequences.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    layout_rows = _build_layout(
        histogram, optimal_boundaries(histogram, n_buckets), token_budget
    )
    bucket_lookup = create_small_dataframe(
        docs.sparkSession, layout_rows, LAYOUT_SCHEMA
    )
    bucketed = sequences.join(F.broadcast(bucket_lookup), "n_tokens")

    sort_key = random_key(f"concat_ws(':', '{seed:d}', id, start)")
    order = random_order(sort_key, sum(histogram.values()))
    batched = number_rows(bucketed, ["bucket"], order, sequences.columns).selectExpr(
        *sequences.columns,
        *("bucket", "padded_length"),
        "first_batch + position div capacity AS batch_id",
        "int(position % capacity) AS slot",
    )
    all_sequences = batched.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )
    return all_sequences.withColumnRenamed("id", id_column)


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` bucket upper bounds that minimise total padding.

    Uses dynamic programming: ``min_cost[k, j]`` is the minimum token count, including padding, for
    the j shortest lengths in k buckets. Ties go to the smaller boundaries.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    n_buckets = min(n_buckets, len(lengths))
    min_cost = np.full((n_buckets + 1, len(cum_counts)), np.iinfo(np.int64).max // 2)
    min_cost[0, 0], bucket_starts = 0, np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        min_cost[1:, end], bucket_starts[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )
    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = bucket_starts[bucket, end]
    return boundaries[::-1]


def _split_into_sequences(docs, id_column, length_column, max_length):
    total_tokens = F.greatest(F.col(length_column).cast("long"), F.lit(0)).alias(
        "total"
    )
    starts = docs.select(F.col(id_column).alias("id"), total_tokens).selectExpr(
        "*", f"explode(sequence(0L, greatest(total - 1, 0), {max_length})) AS start"
    )
    return starts.selectExpr(
        "id", "start", f"int(least(total - start, {max_length})) AS n_tokens"
    )


def _build_layout(
    histogram: Mapping[int, int], boundaries: Sequence[int], token_budget: int
):
    """Yield a ``LAYOUT_SCHEMA`` row for each sequence length in the histogram."""
    first_batch = 0
    for bucket, (lower, upper) in enumerate(zip([0, *boundaries], boundaries)):
        lengths = [length for length in histogram if lower < length <= upper]
        capacity = token_budget // upper
        yield from (
            (length, bucket, upper, capacity, first_batch) for length in lengths
        )
        first_batch += -(-sum(histogram[length] for length in lengths) // capacity)

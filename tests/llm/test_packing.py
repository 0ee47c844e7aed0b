from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelmill.llm import packing
from tests.llm.corpora import make_dataframe, collect_sorted_tuples

LENGTH_SCHEMA = "doc_id BIGINT, n_tokens INT, bucket STRING"


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**10), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = packing.optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*c, max_length]) for c in candidates
    )


def test_packs_each_token_once_and_fills_batches_within_budget(spark):
    lengths = [
        *enumerate(
            [
                None,
                0,
                100,
                101,
                5000,
                *[30] * 300,
                *(i * 7 % 90 + 1 for i in range(400)),
            ]
        )
    ]
    lengths += [(None, 12), (3, 101)]
    rows = [(*row, "clash") for row in lengths]
    packed, packed_multi_partition = (
        packing.pack_sequences(
            make_dataframe(spark, rows, LENGTH_SCHEMA, n), 100, 4, 500
        )
        for n in (1, 5)
    )
    assert collect_sorted_tuples(packed) == collect_sorted_tuples(
        packed_multi_partition
    )
    sequences = packed.collect()
    assert Counter(row[:3] for row in sequences) == Counter(
        (doc_id, start, min(100, (length or 0) - start))
        for doc_id, length in lengths
        for start in range(0, length or 1, 100)
    )

    batches = defaultdict(list)
    for row in sequences:
        batches[row.batch_id].append(row)
    assert sorted(row.doc_id for row in batches.pop(None)) == [0, 1]
    assert sorted(batches) == list(range(len(batches)))
    boundaries = packing.optimal_boundaries(
        Counter(r.n_tokens for r in sequences if r.n_tokens), 4
    )
    for batch_id, batch in batches.items():
        (padded_length,) = {
            min(b for b in boundaries if b >= row.n_tokens) for row in batch
        }
        assert {(row.bucket, row.padded_length) for row in batch} == {
            (boundaries.index(padded_length), padded_length)
        }
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length > padded_length
        )
        assert len(batch) == 500 // padded_length or (
            is_last_in_bucket and len(batch) < 500 // padded_length
        )


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    assert (
        packing.pack_sequences(make_dataframe(spark, [], LENGTH_SCHEMA)).collect() == []
    )
    with pytest.raises(ValueError, match="budget"):
        packing.pack_sequences(
            make_dataframe(spark, [], LENGTH_SCHEMA), max_length=10, token_budget=9
        )

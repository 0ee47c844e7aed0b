import math

import numpy as np
import pyarrow as pa
import pytest

from pixelmill.llm import search
from tests.llm.corpora import make_dataframe, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, score STRING"


def build_pivot_table(spark, rows):
    vectors = search.quantise(
        make_dataframe(spark, ((*row, "clash") for row in rows), VECTOR_SCHEMA)
    )
    return search.build_pivot_index(vectors, search.choose_pivots(vectors))


def brute_force_top_k(rows, is_query, k):
    valid_vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id in filter(is_query, valid_vectors):
        scores = {
            vec_id: sum(
                map(int.__mul__, valid_vectors[query_id], valid_vectors[vec_id])
            )
            for vec_id in valid_vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize("dimensions", [3, 48])
def test_top_k_matches_brute_force_with_multiple_blocks_ties_and_edge_cases(
    spark, dimensions
):
    rng = np.random.default_rng(dimensions)
    vectors = (
        rng.normal(size=(600, dimensions)) * rng.uniform(0, 2, (600, 1))
    ).tolist()
    vectors += [vectors[0]] * 300
    vectors += [
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [0.0],
        [1e9, -3.0],
        [0.5] * 60,
    ]
    rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[1])]
    pivot_index = build_pivot_table(spark, rows)
    actual = search.top_k(
        pivot_index.filter("vec_id % 6 = 0"),
        pivot_index,
        5,
        60,
        candidate_block_rows=400,
    )
    assert sorted(collect_sorted_tuples(actual)) == sorted(
        brute_force_top_k(rows, lambda vec_id: vec_id % 6 == 0, 5)
    )


def test_score_bounds_prune_most_candidates_in_clustered_data(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 32)).repeat(100, axis=0) + rng.normal(
        0, 0.05, (2000, 32)
    )
    block = search.Block.of(
        build_pivot_table(spark, enumerate(vectors.tolist())).toArrow(), width=32
    )
    assert np.mean([block.search(block, i, 5)[2] for i in range(50)]) < 200
    for i in range(50):
        assert (block.score_bounds(block, i) >= block.vectors @ block.vectors[i]).all()


@pytest.mark.parametrize("size", [2**10 - 2, 2**10, 2**13, 2**24 - 2, 2**27, 2**29])
def test_distinguishes_scores_that_differ_by_one_at_every_magnitude(size):
    vectors = size + np.random.default_rng(size).integers(-1, 2, (200, 16))
    vectors[:, 0] -= size
    distances = np.linalg.norm((vectors[:, None] - vectors[:8]).astype(float), axis=2)
    table = pa.table(
        {"vec_id": range(200), "vector": list(vectors), "distances": list(distances)}
    )
    scores = (vectors.astype(object) @ vectors[0].astype(object)).tolist()
    top_ids = sorted(range(1, 200), key=lambda vec_id: (-scores[vec_id], vec_id))[:5]
    actual = search._search_tile(table[:1], table, 5).to_pydict()
    assert (actual["vec_id"], actual["score"]) == (
        top_ids,
        [scores[vec_id] for vec_id in top_ids],
    )


def test_top_k_handles_few_candidates_score_overflow_and_empty_input(spark):
    pivot_index = build_pivot_table(spark, [(0, [1e10]), (1, [1e10]), (2, [-1.0])])
    expected = [(0, 1, 1, 2**63 - 1), (0, 2, 2, -256 * 256 * 10**10)]
    assert (
        collect_sorted_tuples(
            search.top_k(pivot_index.filter("vec_id = 0"), pivot_index, 5)
        )
        == expected
    )
    empty_index = build_pivot_table(spark, [])
    assert search.top_k(empty_index, empty_index, 5).collect() == []

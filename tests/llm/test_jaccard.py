from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelmill.llm import jaccard, shingles
from pixelmill.llm.components import connected_components
from pixelmill.llm.jaccard import SimilarityJoinSettings
from pixelmill.sources.folders import Scratch
from tests.llm.corpora import (
    DOC_SCHEMA,
    collect_by_id,
    replace_random_words,
    make_dataframe,
    make_documents,
    generate_text,
    collect_sorted_tuples,
)


def ngrams(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def jaccard_similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def build_similarity_graph(texts):
    ngram_sets = list(map(ngrams, texts))
    nodes = range(len(texts))
    return nodes, [
        (a, b)
        for a, b in combinations(nodes, 2)
        if jaccard_similarity(ngram_sets[a], ngram_sets[b]) >= 0.8
    ]


def classes_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def test_clusters_and_link_counts_match_brute_force(spark):
    base_text = generate_text("base", 150)
    long_text = generate_text("long", 60_000)
    words = [f"w{i}" for i in range(400)]
    texts = [
        None,
        "",
        " \n",
        "one two",
        "One\ttwo ",
        "one two three",
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    texts += [
        long_text[: len(long_text) // 2],
        " ".join(words[:9]),
        " ".join(words[:8]),
    ]  # Last two: similarity exactly 0.8
    texts += [
        " ".join(words[start : start + 100]) for start in range(100, 300, 8)
    ]  # Transitive chain
    texts += [replace_random_words(base_text, i, i % 5) for i in range(260)] + [
        generate_text(i, 60) for i in range(40)
    ]
    texts += [
        generate_text("shared", 60) + " " + generate_text(i, 30, "east")
        for i in range(30)
    ]
    rows = collect_by_id(
        jaccard.cluster_near_duplicates(
            make_documents(spark, texts), SimilarityJoinSettings(block_bytes=400_000)
        )
    )

    nodes, edges = build_similarity_graph(texts)
    n_links = np.bincount(np.ravel(edges), minlength=len(texts))
    assert len(rows) == len(texts) and (9, 10) in edges
    for doc_id, members in classes_of(nodes, edges).items():
        expected = (
            doc_id,
            min(members),
            len(members),
            n_links[doc_id],
            doc_id == min(members),
        )
        assert tuple(rows[doc_id].values())[:5] == expected


def test_clusters_without_link_counts_match_brute_force(spark):
    base_text = generate_text("base", 150)
    words = [f"w{i}" for i in range(400)]
    texts = [replace_random_words(base_text, i, i % 5) for i in range(200)]
    texts += [
        replace_random_words(texts[i], "again", 1) for i in range(4, 200, 5)
    ]  # Each matches one outlier
    texts += [
        " ".join(words[start : start + 100]) for start in range(0, 300, 3)
    ]  # Transitive chain
    small_block_settings = SimilarityJoinSettings(block_bytes=60_000)
    clusters = jaccard.cluster_near_duplicates(
        make_documents(spark, texts), small_block_settings, count_links=False
    )
    expected = {
        doc_id: min(members)
        for doc_id, members in classes_of(*build_similarity_graph(texts)).items()
    }
    assert "n_links" not in clusters.columns
    assert (
        dict(collect_sorted_tuples(clusters.select("doc_id", "class_id"))) == expected
    )


def test_dedup_matches_brute_force_when_documents_exceed_block_size(spark):
    texts = [
        replace_random_words(generate_text(pair, 800), pair, n_edits)
        for pair in range(40)
        for n_edits in (0, 2)
    ]
    for chain in range(
        10
    ):  # Only adjacent texts match, so no member links to all the others
        words = [f"c{chain}w{i}" for i in range(980)]
        texts += [" ".join(words[start : start + 800]) for start in range(0, 240, 60)]
    small_block_settings = SimilarityJoinSettings(block_bytes=4000)
    assert min(map(len, texts)) > small_block_settings.block_bytes
    expected = sorted(
        {
            min(members)
            for members in classes_of(*build_similarity_graph(texts)).values()
        }
    )
    deduped = jaccard.drop_near_duplicates(
        make_documents(spark, texts), small_block_settings
    )
    assert len(expected) == 50 and sorted(collect_by_id(deduped)) == expected


def test_dedup_of_large_dense_cluster_does_not_compare_all_block_pairs(
    spark, monkeypatch
):
    original_places = jaccard._places
    partner_counts = []

    def record_partner_counts(*args):
        assignments = original_places(*args)
        partner_counts.extend(
            placement.n_partners
            for row in assignments.collect()
            for placement in row.places
        )
        return assignments

    monkeypatch.setattr(jaccard, "_places", record_partner_counts)
    docs = make_documents(
        spark, [f"{generate_text('base', 200)} end{i}" for i in range(2000)]
    )
    deduped = jaccard.drop_near_duplicates(
        docs, SimilarityJoinSettings(block_bytes=200_000)
    )  # Over 50 blocks
    assert collect_sorted_tuples(deduped.select("doc_id")) == [(0,)]
    assert np.mean(partner_counts) < 4


def test_dedup_keeps_one_full_row_per_cluster_with_nulls_duplicates_and_conflicting_columns(
    spark,
):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [(4, text_a, "a", 1)] * 2 + [
        (None, replace_random_words(text_a, 0, 1), "b", 2),
        (None, text_b, None, 3),
    ]
    docs = make_dataframe(spark, rows, f"{DOC_SCHEMA}, node STRING, class_id INT")
    deduped = jaccard.drop_near_duplicates(docs)
    assert (deduped.columns, collect_sorted_tuples(deduped)) == (
        docs.columns,
        [rows[0], rows[3]],
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abA \n", max_size=30), min_size=2, max_size=8),
    st.integers(1, 4),
    st.booleans(),
)
def test_jaccard_similarities_match_set_based_reference(texts, n, is_diagonal):
    left = is_diagonal | (np.arange(len(texts)) % 2 == 0)
    right = is_diagonal | ~left
    ngram_sets = np.array([ngrams(text, n) for text in texts])
    expected = [
        [jaccard_similarity(a, b) for b in ngram_sets[right]] for a in ngram_sets[left]
    ]
    actual = shingles.jaccard_similarities(pa.array(texts), n, left, right)
    is_distinct_pair = np.flatnonzero(left)[:, None] != np.flatnonzero(right)
    assert (actual == expected)[is_distinct_pair].all()


def test_lsh_banding_achieves_theoretical_recall_at_threshold():
    assert SimilarityJoinSettings().banding() == (31, 6)
    bands, rows = SimilarityJoinSettings(recall=0.9).banding()
    word_lists = [[f"p{pair}w{i}" for i in range(54)] for pair in range(2000)]
    texts = pa.array(
        " ".join(words[:length]) for words in word_lists for length in (54, 44)
    )
    keys = shingles.band_keys(texts, 5, bands, rows, seed=0)
    recall = (keys[::2] == keys[1::2]).any(axis=1).mean()
    assert recall == pytest.approx(1 - (1 - 0.8**rows) ** bands, abs=0.025)
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityJoinSettings(max_hashes=2).banding()


def test_connected_components_handles_long_chain_and_high_degree_node(spark):
    chain = [(i, i + 1) for i in range(20)]
    star = [(500, i) for i in range(100, 350)]
    edges = [*chain, *star, (900, 900)]
    with Scratch(spark) as scratch:
        labels = dict(
            collect_sorted_tuples(
                connected_components(
                    make_dataframe(spark, edges, "a INT, b INT"), scratch
                )
            )
        )
    assert len(labels) == 21 + 251 and len(set(labels.values())) == 2
    assert all(labels[a] == labels[b] for a, b in edges[:-1])

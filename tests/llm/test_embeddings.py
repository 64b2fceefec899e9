"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import numpy as np

from nightledger.llm.embeddings import SortedProjections, find_near_duplicate_vectors
from nightledger.operators.frames import create_small_df
from tests.llm.support import brute_force_components, with_clashing_columns
from tests.support import assert_same_rows


def table(spark, rows):
    return create_small_df(spark, rows, "vec_id bigint, embedding array<double>")


def vector_with_cosine(rng, vector, cosine):
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + (1 - cosine**2) ** 0.5 * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_links_meet_target_recall_without_false_positives(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2500, 48))
    vectors = list(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    vectors += [
        vector_with_cosine(rng, vectors[n], 0.9501 if n < 300 else 0.9499)
        for n in range(400)
    ]
    # Add a cluster spanning many windows, with duplicates and pairs on both sides of the threshold, then a chain.
    vectors += [
        vector_with_cosine(rng, vectors[500], rng.uniform(0.96, 0.999))
        for _ in range(400)
    ] + [vectors[500]] * 50
    for _ in range(10):
        vectors.append(vector_with_cosine(rng, vectors[-1], 0.97))
    cosines = np.array(vectors) @ np.array(vectors).T
    link_counts = (cosines >= 0.95).sum(axis=1) - 1
    component_ids = brute_force_components(
        range(len(vectors)), np.argwhere(np.triu(cosines >= 0.95, 1)).tolist()
    )

    rows = [
        (id, (vector * rng.uniform(0.1, 9)).tolist())
        for id, vector in enumerate(vectors)
    ]
    method = SortedProjections(window=64, block_rows=50, passes_at_once=6)
    result = (
        find_near_duplicate_vectors(table(spark, rows), method)
        .orderBy("vec_id")
        .toArrow()
        .to_pandas()
    )
    assert (result.n_links <= link_counts).all() and (
        result.n_links[:300] == 1
    ).mean() >= 0.98
    assert (result.n_links[2900:] == link_counts[2900:]).all() and (
        result.component_id[2900:] == 500
    ).all()
    assert (result.component_id == list(component_ids.values())).mean() >= 0.998
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_finds_near_duplicates_in_dense_cluster_spanning_many_windows(spark):
    rng = np.random.default_rng(2)
    vectors = [vector_with_cosine(rng, np.eye(128)[0], 0.9**0.5) for _ in range(3000)]
    vectors += [vector_with_cosine(rng, vector, 0.951) for vector in vectors[:200]]
    adjacency = np.array(vectors) @ np.array(vectors).T >= 0.95
    component_ids = brute_force_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )

    rows = [(id, vector.tolist()) for id, vector in enumerate(vectors)]
    method = SortedProjections(window=8, passes_at_once=8)
    result = (
        find_near_duplicate_vectors(table(spark, rows), method)
        .orderBy("vec_id")
        .toArrow()
        .to_pandas()
    )
    assert (result.n_links == adjacency.sum(axis=1) - 1).all()
    assert (result.component_id == list(component_ids.values())).all()


def test_handles_edge_case_vectors_duplicates_and_extra_columns(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (23, [-1.0, -2.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (24, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    expected = [(id, 0, id, True) for id in (*range(12), 23, 24, None)]
    expected += [(id, 3, 20, id == 20) for id in (20, 20, 21, 22)]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_clashing_columns(table(spark, rows), "kept")
        ).collect(),
        expected,
    )


def test_vectors_with_same_id_are_compared_independently(spark):
    east = [(1, [9.0, 1.0]), (5, [9.0, 0.0])]
    north = [(5, [0.0, 1.0]), (5, [0.0, 2.0])]
    west = [(5, [-1.0, 0.0])]
    result_df = find_near_duplicate_vectors(
        table(spark, [*east, *north, *west, (7, [1.0, 9.0])])
    )
    expected = [
        (1, 1, 1, True),
        (5, 1, 1, False),
        (5, 2, 5, True),
        (5, 2, 5, True),
        (5, 0, 5, True),
        (7, 2, 5, False),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_pass_count_increases_with_vector_count():
    assert (
        SortedProjections().passes(0)
        < SortedProjections().passes(10**5)
        < SortedProjections().passes(10**9)
        < 100
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).isEmpty()

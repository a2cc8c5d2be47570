import math

import numpy as np

from tests.comparison import assert_rows
from tests.llm.corpora import reference_connected_components
from wordtide.llm.embeddings import (
    calibrate,
    count_collisions,
    group_near_duplicate_vectors,
)
from wordtide.scratch import create_literal_df

SCHEMA = "vec_id bigint, embedding array<double>, links string"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def create_embeddings_df(spark, rows):
    return create_literal_df(
        spark, [(*row, "other") for row in rows], SCHEMA
    ).repartition(3)


def test_matches_brute_force_with_dense_cluster_duplicates_and_chain(spark):
    rng = np.random.default_rng(7)
    base_vectors = unit(rng.standard_normal((300, 24)))
    chain = [base_vectors[1]]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.96))
    vectors = np.vstack(
        [
            *(base_vectors, chain, base_vectors[[2] * 30], 3 * base_vectors[2:9]),
            random_vectors_at_cosine(rng, base_vectors[[0] * 250], 0.98),
            random_vectors_at_cosine(rng, base_vectors[10:40], 0.951),
            random_vectors_at_cosine(rng, base_vectors[40:70], 0.949),
        ]
    )
    vectors = rng.permutation(vectors)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_connected_components(np.argwhere(adjacency).tolist())
    expected = [
        (
            n,
            int(adjacency[n].sum()),
            component_ids.get(n, n),
            component_ids.get(n, n) == n,
        )
        for n in range(len(vectors))
    ]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    assert_rows(
        group_near_duplicate_vectors(embeddings_df, recall=1 - 1e-7, cell_size=90),
        expected,
    )


def test_recall_at_threshold_meets_calibrated_target(spark):
    rng = np.random.default_rng(8)
    originals = unit(rng.standard_normal((1500, 64)))
    vectors = np.vstack([originals, random_vectors_at_cosine(rng, originals, 0.9501)])
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    matched_count = (
        group_near_duplicate_vectors(embeddings_df, recall=0.9, cell_size=200)
        .filter("n_links = 1")
        .count()
    )
    assert 0.9 <= matched_count / 3000 < 1


def test_invalid_vectors_have_no_matches(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    assert_rows(
        group_near_duplicate_vectors(
            create_embeddings_df(
                spark, [*enumerate(invalid_vectors), *rows, (None, [1.0, 2.0])]
            )
        ),
        [(n, 0, n, True) for n in [*range(12), 22]]
        + [(20, 1, 20, True), (21, 1, 20, False)],
    )
    assert group_near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()


def test_counts_collisions_in_query_centred_windows():
    rng = np.random.default_rng(9)
    for size in (0, 100, 127, 128, 300):
        queries = rng.standard_normal((40, 32))
        points = rng.standard_normal((size, 32))
        expected = (np.abs(queries[:, None] - points) <= 0.5).sum(axis=2)
        assert np.array_equal(count_collisions(queries, points, 0.5), expected)


def test_higher_recall_increases_cuts_and_lowers_min_collisions():
    low_recall = calibrate(0.95, 0.9, cells=1000)
    high_recall = calibrate(0.95, 0.9999, cells=1000)
    assert (
        low_recall.cuts < high_recall.cuts
        and low_recall.min_collisions > high_recall.min_collisions > 16
    )

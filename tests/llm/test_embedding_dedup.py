import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import embedding_dedup, queries, queries_sql
from reelhouse.llm.embedding_dedup import Hyperplanes, near_duplicates
from tests.compare import assert_matches_sql
from tests.llm.corpus import make_df, connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(unit))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.fixture(scope="module")
def vectors():
    """Generate unrelated vectors, pairs on both sides of the threshold, a chain and a cluster.

    The cluster of near-duplicates makes up about a third of the vectors.
    """
    rng = np.random.default_rng(0)
    embeddings = list(rng.normal(size=(200, 32)))
    embeddings += [
        make_vector_at_cosine(rng, embeddings[i], 0.95 + (1e-9 if i % 2 else -1e-9))
        for i in range(150)
    ]
    for _ in range(30):
        embeddings.append(make_vector_at_cosine(rng, embeddings[-1], 0.96))
    embeddings += [
        make_vector_at_cosine(rng, embeddings[199], rng.uniform(0.96, 1))
        for _ in range(200)
    ]
    return rng.permutation(embeddings + [embeddings[-1]] * 20)


@pytest.mark.parametrize("wave_tables", [5, 1_000])
def test_similar_pairs_sharing_a_bucket_are_linked_exactly_once(
    spark, vectors, wave_tables
):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similar_pairs = np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1)).tolist()
    buckets = Hyperplanes.sized_for(len(vectors), 0.95, 1e-4, seed=0).buckets(vectors)
    expected_edges = [
        (a, b) for a, b in similar_pairs if (buckets[a] == buckets[b]).any()
    ]
    assert len(expected_edges) >= 0.998 * len(similar_pairs)

    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    results = near_duplicates(vectors_df, block=16, wave_tables=wave_tables).collect()
    actual = {row.vec_id: (row.n_links, row.component_id) for row in results}
    assert actual == connected_components(range(len(vectors)), expected_edges)
    assert all(row.kept == (row.vec_id == row.component_id) for row in results)


def brute_force(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return connected_components(
        range(len(normalized)),
        np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1)).tolist(),
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    candidate_counts = []
    original_verify = embedding_dedup._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(embedding_dedup, "_verified", verify_spy)
    centroid = rng.normal(size=64)
    embeddings = [make_vector_at_cosine(rng, centroid, 0.995) for _ in range(2_000)] + [
        *rng.normal(size=(500, 64))
    ]
    results = near_duplicates(
        make_df(spark, enumerate(np.array(embeddings).tolist()), VECTORS_SCHEMA)
    ).collect()
    expected = {i: (1_999, 0) if i < 2_000 else (0, i) for i in range(2_500)}
    assert {row.vec_id: (row.n_links, row.component_id) for row in results} == expected
    assert sum(candidate_counts) < 2_000


def test_clusters_with_duplicates_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centroids = [
        first := rng.normal(size=32),
        make_vector_at_cosine(rng, first, 0.9),
        rng.normal(size=32),
    ]
    embeddings = [
        make_vector_at_cosine(rng, centroid, rng.uniform(0.98, 1))
        for centroid in centroids
        for _ in range(150)
    ]
    embeddings = rng.permutation(
        embeddings + embeddings[::9] + [*rng.normal(size=(100, 32))]
    )
    scaled = np.ldexp(embeddings, rng.choice([-900, 0, 0, 900], (len(embeddings), 1)))
    vectors_df = make_df(spark, enumerate(scaled.tolist()), VECTORS_SCHEMA)
    results = near_duplicates(vectors_df, miss=1e-9, block=32, wave_tables=50).collect()
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in results
    } == brute_force(embeddings)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2), (None, [1.0, 2.0])]
    rows += [(20, [1.0, 2.0]), (20, [1.0, 2.0]), (20, None), (21, [1e300, 2e300])]
    rows += [(22, [1e-300, 2e-300]), (23, [1.0, 2.0, 0.0]), (24, [-1.0, -2.0])]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"vector": F.lit(1), "kept": F.lit("no")}
    )
    actual = {
        r.vec_id: (r.n_links, r.component_id)
        for r in near_duplicates(vectors_df).collect()
    }
    singletons = {vec_id: (0, vec_id) for vec_id in [*range(12), 23, 24]}
    assert actual == singletons | {20: (2, 20), 21: (2, 20), 22: (2, 20)}


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_df(spark, [], VECTORS_SCHEMA)).collect() == []


@pytest.mark.parametrize("corpus_size", [1_000, 10**6, 10**9])
def test_recall_at_threshold_holds_for_any_corpus_size(corpus_size):
    rng = np.random.default_rng(1)
    planes = Hyperplanes.sized_for(corpus_size, 0.95, 0.01, seed=0)
    left = rng.normal(size=(1_000, 64))
    right = np.array([make_vector_at_cosine(rng, vector, 0.95) for vector in left])
    assert (planes.buckets(left) == planes.buckets(right)).any(axis=1).mean() >= 0.975


def test_query_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(2)
    embeddings = list(rng.normal(size=(100, 32)))
    for parent in rng.integers(100 + np.arange(300)):
        embeddings.append(
            make_vector_at_cosine(rng, embeddings[parent], rng.uniform(0.9, 1))
        )
    rows = [
        *enumerate(np.array(embeddings).tolist()),
        (-1, None),
        (-2, [0.0] * 32),
        (-3, [1.0]),
    ]
    make_df(spark, rows, VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.EMBEDDING_DUPLICATES, str(tmp_path))

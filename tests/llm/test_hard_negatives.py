import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import hard_negatives
from reelhouse.llm.bit_codes import Codes, probes, apply_random_rotation
from tests.llm.corpus import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(
    rows: list[tuple], anchor_stride: int, band: tuple[int, int] = (30, 90)
) -> list[tuple]:
    valid_rows = [
        (id_, [math.floor(256 * x) for x in vector], label)
        for id_, vector, label in rows
        if None not in (id_, vector, label)
        and all(x is not None and abs(x) < 1e15 for x in vector)
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (-math.sumprod(anchor_vector, vector), id_, label == anchor_label)
            for id_, vector, label in valid_rows
            if id_ != anchor_id and len(vector) == len(anchor_vector)
        )
        for positive_id, positive_score in [
            (id_, -score) for score, id_, same_label in ranked if same_label
        ][:5]:
            low, high = (percent * positive_score for percent in band)
            negatives = [
                (id_, -s)
                for s, id_, same_label in ranked
                if not same_label and low <= -100 * s <= high
            ]
            for rank, (id_, score) in enumerate(negatives[:10], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, id_, positive_score, score)
                )
    return sorted(triplets)


def make_clustered_vectors(count: int, dimension: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(dimension)
    centroids = rng.normal(size=(20, dimension))[np.arange(count) % 20]
    return (centroids + spread * rng.normal(size=(count, dimension))) / math.sqrt(
        dimension
    )


@pytest.mark.parametrize("dimension", [1, 3, 64, 100, 300])
def test_inner_products_are_within_bounds(dimension):
    rng = np.random.default_rng(0)
    vectors = np.floor(
        make_clustered_vectors(300, dimension, 0.5)
        * 10.0 ** rng.integers(0, 8, (300, 1))
    )
    vectors = np.vstack(
        [vectors, -vectors[:20], np.eye(dimension)[:5], np.zeros(dimension)]
    )
    rotated = apply_random_rotation(vectors, 7)
    codes = Codes.of(vectors, 7)
    assert np.allclose(np.linalg.norm(rotated, axis=1), np.linalg.norm(vectors, axis=1))
    for anchor, probe in zip(vectors, probes(vectors, 7)):
        _, lower, upper = codes.intervals(probe)
        assert (lower <= vectors @ anchor).all() and (vectors @ anchor <= upper).all()


def test_upper_bound_is_tight_for_worst_case_residual_query():
    inverse_rotation = apply_random_rotation(np.eye(64), 0).T
    rotated = np.random.default_rng(0).normal(size=(50, 64))
    residuals = rotated - np.sign(rotated) * np.abs(rotated).mean(axis=1, keepdims=True)
    codes = Codes.of(rotated @ inverse_rotation, 0)
    for row, probe in enumerate(probes(residuals @ inverse_rotation, 0)):
        assert (
            1
            <= codes.intervals(probe).upper[row] / (rotated[row] @ residuals[row])
            < 1.1
        )


def test_search_prunes_most_rows_on_clustered_vectors():
    vectors = np.floor(256 * make_clustered_vectors(4_000, 64, 0.3)).astype(np.int64)
    (probe,), rows = probes(vectors[:1], 0), np.arange(1, 4_000)
    search = hard_negatives.AnchorSearch(
        vectors, Codes.of(vectors, 0), rows, vectors[0], probe
    )
    top_rows, _ = search.best(-(2**62), 2**62, 10)
    assert (
        top_rows.tolist()
        == rows[np.argsort(-vectors[rows] @ vectors[0], stable=True)[:10]].tolist()
    )
    assert search.scored.mean() < 0.25


@pytest.mark.parametrize(
    "options",
    [{}, {"seed": -5, "block_numbers": 2_000, "wave_anchors": 20, "band": (0, 100)}],
)
def test_matches_brute_force_with_skewed_labels_and_duplicate_vectors(spark, options):
    vectors = make_clustered_vectors(1_500, 24, 0.6)
    vectors[::3] = vectors[0]
    labels = np.random.default_rng(0).choice(6, 1_500, p=[0.5, *[0.1] * 5])
    rows = list(zip(range(-500, 1_000), vectors.tolist(), labels.tolist()))
    mined_df = hard_negatives.mine(
        make_df(spark, rows, VECTORS_SCHEMA), F.col("vec_id") % 50 == 0, **options
    )
    expected = brute_force(rows, 50, options.get("band", (30, 90)))
    assert len(expected) > 1_000 and sorted(mined_df.collect()) == expected


def test_score_band_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    scores = {1: (100, 0), 2: (-100, 0), 3: (0, 0), 4: (0, 1), 5: (-50, 1)}
    scores |= {score: (score, 1) for score in (29, 30, 90, 91)}
    rows = [
        (0, [1.0], 0),
        *((id_, [float(x)], label) for id_, (x, label) in scores.items()),
    ]
    mined_df = hard_negatives.mine(
        make_df(spark, rows, VECTORS_SCHEMA), F.col("vec_id") == 0, scale=1
    )
    expected = [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30), (0, 3, 1, 4, 0, 0)]
    assert sorted(mined_df.collect()) == expected


def test_skips_invalid_rows_and_compares_only_equal_dimensions(spark):
    edge_cases = [
        None,
        [],
        [],
        [],
        [0.0, 0.0],
        *([x, 1.0] for x in (None, math.nan, math.inf, 1e300)),
    ]
    high_dim_vectors = [[0.01 * weight] * 5_000 for weight in (4, 3, 2)]
    vectors = [
        *make_clustered_vectors(60, 2, 1.0).tolist(),
        *edge_cases,
        *high_dim_vectors,
    ]
    rows = [(id_, vector, id_ % 2) for id_, vector in enumerate(vectors)]
    rows += [(None, [1.0, 1.0], 0), (100, [1.0, 1.0], None), (101, [3e6, 1.0], 0)]
    input_df = make_df(
        spark, [*rows, rows[0], (1, [-9.0, 0.0], 0)], VECTORS_SCHEMA
    ).withColumns(
        {
            name: F.lit(name)
            for name in ("id", "score", "rank", "block", "bands", "vector")
        }
    )
    assert sorted(hard_negatives.mine(input_df, F.lit(True)).collect()) == brute_force(
        rows, 1
    )
    assert hard_negatives.mine(input_df.limit(0), F.lit(True)).collect() == []


def test_sample_data_matches_brute_force(spark, data_root):
    path = data_root / "sf0.1" / "embeddings.parquet"
    rows = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
    mined_df = hard_negatives.mine(
        spark.read.parquet(str(path)), F.col("vec_id") % 20 == 0
    )
    assert sorted(mined_df.collect()) == brute_force(rows, 20)

import random
from collections import Counter
from fractions import Fraction
from itertools import compress, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import flow, mixing, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, split_words


def test_redistributes_excess_until_no_source_exceeds_cap():
    weights = {"a": 5, "b": 2, "c": 1, "d": 1, "e": 0}
    caps = dict(a=10, b=40, c=99, d=99, e=99)
    shares = flow.allocate_capped_shares(Fraction(100), weights, caps)
    assert shares == {"a": 10, "b": 40, "c": 25, "d": 25, "e": 0}


@pytest.mark.parametrize("seed", range(30))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("b",), ("c",), ("a", "b"), ("b", "c")], 3)
    sizes = {pattern: rng.randint(1, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def compute_objective(arc_flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), word_count in zip(arcs, arc_flows):
            outflow[pattern] += word_count
            inflow[source] += word_count
        if any(outflow[p] > 2 * sizes[p] for p in sizes) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return 1, 0
        unit_costs = (
            -(-word * flow.COST_STEPS_PER_EPOCH // sizes[p])
            for p in sizes
            for word in range(1, outflow[p] + 1)
        )
        return -sum(arc_flows), sum(unit_costs)

    flows = flow.solve_min_cost_flow(sizes, quotas, max_epochs=2)
    actual = [flows[source].get(pattern, 0) for pattern, source in arcs]
    assert compute_objective(actual) == min(
        map(compute_objective, product(range(6), repeat=len(arcs)))
    )


def test_assigns_shared_documents_to_avoid_oversampling(spark):
    memberships = [["web"]] * 600 + [["web", "code"]] * 300 + [["code"]] * 100
    docs = make_df(spark, enumerate(memberships), "doc_id long, tags array<string>")
    mixture = mixing.plan(
        docs, {"web": 6, "code": 4}, sources=F.col("tags"), size=F.lit(10)
    )
    draws = Counter(
        (len(r.tags), *r.draws) for r in mixture.with_copies(docs).collect()
    )
    assert draws == {(1, ("web", 1)): 600, (2, ("code", 1)): 300, (1, ("code", 1)): 100}


def test_epoch_limit_applies_across_fully_overlapping_sources(spark):
    docs = make_df(
        spark, [(i, ["a", "b"]) for i in range(200)], "doc_id long, tags array<string>"
    )
    mixture = mixing.plan(
        docs, {"a": 3, "b": 2}, sources=F.col("tags"), size=F.lit(1), share=2.5
    )
    rows = mixture.with_copies(docs).collect()
    assert Counter(row.copies for row in rows) == {2: 100, 3: 100}
    assert sum((Counter(dict(row.draws)) for row in rows), Counter()) == {
        "a": 300,
        "b": 200,
    }


def test_sampling_meets_targets_and_is_deterministic_per_seed(spark, data_root):
    folder = data_root / "sf0.01"
    rows = queries.source_mixture(spark, str(folder)).collect()
    sources = sorted({row.source for row in rows})
    weights = queries.graded_weights(sources)
    total_size = sum(row.size for row in rows)
    for source in sources:
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(
            total_size * weights[source] / sum(weights.values())
        )
        assert (
            abs(sum(r.taken for r in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2 + 1
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.05
        )
        assert max(r.copies for r in source_rows) <= min(
            3, min(r.copies for r in source_rows) + 1
        )

    docs = spark.read.parquet(str(folder / "documents.parquet")).repartition(3)
    same_seed_counts, other_seed_counts = (
        Counter(
            r.doc_id
            for r in mixing.plan(docs, weights, seed=seed).sample(docs).collect()
        )
        for seed in (0, 1)
    )
    assert (
        other_seed_counts
        != same_seed_counts
        == {row.doc_id: row.copies for row in rows if row.copies}
    )


@pytest.mark.parametrize("seed", range(30))
def test_closest_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = [int(rng.lognormvariate(5, 1)) + 1 for _ in range(8)]
    target = rng.randrange(1_500)
    min_error = min(
        abs(sum(compress(sizes, mask)) - target) for mask in product([0, 1], repeat=8)
    )
    assert (
        abs(
            sum(compress(sizes, mixing.select_closest_subset(np.array(sizes), target)))
            - target
        )
        == min_error
    )


def test_sampling_matches_greedy_scan_that_skips_oversized_documents(spark):
    ordered_rows = spark.range(900).orderBy(F.xxhash64(F.lit(0), "id")).collect()
    sizes = dict(
        zip([row.id for row in ordered_rows], [50_000, 10, 10, 2_995, *[10] * 896])
    )
    docs = make_df(spark, sizes.items(), "doc_id long, size long").withColumn(
        "source", F.lit("a")
    )
    mixture = mixing.plan(
        docs, {"a": 1}, size=F.col("size"), share=3_000 / sum(sizes.values())
    )
    remaining_budget, expected = 3_000, []
    for doc_id, size in sizes.items():
        if size <= remaining_budget:
            remaining_budget -= size
            expected.append(doc_id)
    assert not remaining_budget and sorted(
        r.doc_id for r in mixture.sample(docs).collect()
    ) == sorted(expected)


def test_small_sources_meet_targets_within_tolerance(spark, data_root):
    mixture_df = queries.source_mixture(spark, str(data_root / "sf0.001"))
    for source, target, sampled_size in (
        mixture_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.05), source


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [(i, text, "z") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "a b", "A"),
        (None, "a b", "A"),
        (20, "", "empty"),
        (21, "w " * 900, None),
    ]
    docs = make_df(spark, rows, "doc_id long, text string, source string").withColumns(
        {
            name: F.lit(name)
            for name in ("copies", "pattern", "ticket", "words", "row", "stops")
        }
    )
    mixture = mixing.plan(docs, queries.graded_weights)
    edge_case_words = sum(len(split_words(text)) for text in EDGE_CASE_TEXTS)
    remaining_budget = 900 - 2 * (4 + edge_case_words)
    assert [row[:3] for row in mixture.sources.collect()] == [
        ("A", 4, 12),
        ("empty", 0, 0),
        ("z", edge_case_words, 3 * edge_case_words),
        (None, 900, remaining_budget),
    ]
    sample_df = mixture.sample(docs)
    assert sample_df.dtypes == docs.dtypes
    assert Counter(row.source for row in sample_df.collect()) == {
        "A": 6,
        "z": 30,
        None: 1,
    }
    assert mixing.plan(docs.limit(0), {}).sample(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="patterns"):
        mixing.plan(docs, {}, max_patterns=3)

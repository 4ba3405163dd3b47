import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import jaccard, queries, queries_sql, shelves, shingles
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    replace_words,
    make_df,
    connected_components,
    generate_text,
    split_words,
)


def brute_force(texts, width=5, percent=75):
    """Return the distinct shingle count, link count and component ID for each text."""
    shingle_sets = []
    for text in texts:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    return {
        i: (len(shingle_sets[i]), *rest)
        for i, rest in connected_components(range(len(shingle_sets)), pairs).items()
    }


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    passage = generate_text(1, 60)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "a b c",
        "A\tB\nC",
        "a b c d",
        "école",
        "École",
    ]
    corpus += [
        replace_words(generate_text(2, 150), seed, rng.randrange(7))
        for seed in range(120)
    ]
    corpus += [
        replace_words(generate_text(100 + seed // 3, 80), seed, rng.randrange(4))
        for seed in range(90)
    ]
    corpus += [
        passage + generate_text(200 + seed, rng.randrange(40)) for seed in range(60)
    ]
    corpus += [
        make_numbered_words(1_000 + 8 * step, 1_100 + 8 * step) for step in range(40)
    ]
    corpus += [
        make_numbered_words(0, 104),
        make_numbered_words(0, 79),
        make_numbered_words(500, 604),
        make_numbered_words(500, 578),
    ]
    corpus += [
        generate_text(3, 30_000),
        replace_words(generate_text(3, 30_000), 0, 300),
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(("width", "percent", "group_size"), [(5, 75, 8), (2, 50, 256)])
def test_every_link_is_found_and_counted_once(spark, texts, width, percent, group_size):
    result_df = jaccard.near_duplicates(
        make_documents(spark, texts).repartition(5),
        shingle_words=width,
        percent=percent,
        count_links=True,
        group_size=group_size,
    )
    actual = {
        r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in result_df.collect()
    }
    assert actual == brute_force(texts, width, percent)


def test_skipping_connected_groups_preserves_components(spark, texts):
    result_df = jaccard.near_duplicates(make_documents(spark, texts), group_size=3)
    expected = {i: component for i, (_, _, component) in brute_force(texts).items()}
    assert {row.doc_id: row.component_id for row in result_df.collect()} == expected


@pytest.mark.parametrize(
    "family", ["near copies", "mostly one passage", "pairs with one passage"]
)
def test_group_comparisons_are_bounded_for_many_similar_texts(
    spark, monkeypatch, family
):
    pair_counts = []
    original_links_between = jaccard._links_between

    def spy_links_between(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links_between(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_links_between", spy_links_between)
    base_text = generate_text(4, 200)
    if family == "near copies":
        texts = [replace_words(base_text, seed, 1) for seed in range(4_000)]
        expected = 1
    elif family == "mostly one passage":
        texts = [
            base_text + make_numbered_words(50 * n, 50 * n + 50) for n in range(4_000)
        ]
        expected = 4_000
    else:
        suffixes = [
            make_numbered_words(120 * n, 120 * n + 120 - trim)
            for n in range(2_000)
            for trim in (0, 1)
        ]
        texts = [base_text + suffix for suffix in suffixes]
        expected = 2_000
    result_df = jaccard.near_duplicates(make_documents(spark, texts), group_size=16)
    assert len({row.component_id for row in result_df.collect()}) == expected
    assert sum(pair_counts) < (10 if expected == 1 else 1) * 4_000 / 16


def test_group_replication_is_bounded_for_texts_with_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(2)
    passages = [make_numbered_words(100 * n, 100 * n + 40) for n in range(12)]
    texts = [" ".join(rng.sample(passages, 6)) for _ in range(600)]
    rounds, original_links = [], shelves.links

    def spy_links(assignments_df, *args):
        rounds.append(assignments_df.toPandas())
        return original_links(assignments_df, *args)

    monkeypatch.setattr(shelves, "links", spy_links)
    monkeypatch.setattr(shelves, "SHELF_GROUPS", 32)
    monkeypatch.setattr(jaccard, "_LANE_GROUPS", 8)
    result_df = jaccard.near_duplicates(
        make_documents(spark, texts), count_links=True, group_size=8
    )
    actual = {
        r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in result_df.collect()
    }
    assert actual == brute_force(texts)

    pair_count = sum(assignments["partners"].map(len).sum() for assignments in rounds)
    assert pair_count > 1_000 and sum(map(len, rounds)) < pair_count / 3
    assert all(
        assignments.groupby(shelves.TILE).size().max() <= 3 * 32
        for assignments in rounds
    )


@pytest.mark.parametrize("fan_out", [3, 6, 4_096])
def test_unique_shingle_counts_are_independent_of_fan_out(
    spark, monkeypatch, texts, fan_out
):
    monkeypatch.setattr(shingles, "_FAN_OUT", fan_out)
    shingle_sets = shingles.ShingleSets.of(pa.array([text or "" for text in texts]), 5)
    _, inverse, doc_freqs = np.unique(
        shingle_sets.tokens, return_inverse=True, return_counts=True
    )
    expected = [
        is_unique.sum()
        for is_unique in np.split(
            doc_freqs[inverse] == 1, shingle_sets.sizes.cumsum()[:-1]
        )
    ]

    docs = make_documents(spark, texts).select("doc_id", "text").repartition(7)
    counts = dict(shingles.count_unique_shingles(docs, 5, shingles=25 << 20).collect())
    assert [counts[doc_id] for doc_id in range(len(texts))] == expected


@pytest.mark.parametrize("buckets", [1, 72, 4_096, 4_097, 14_000_000, 1 << 31])
def test_shuffle_payloads_per_batch_are_bounded_for_any_bucket_count(buckets):
    texts = pa.array([make_numbered_words(500 * n, 500 * n + 500) for n in range(100)])
    route = shingles.Hop.route(buckets)
    payloads = shingles.build_shuffle_payloads(
        np.arange(100), shingles.ShingleSets.of(texts, 5), route[0]
    )
    assert sum(map(len, payloads)) <= 4_097
    assert route[-1].span == 1 and len(route) <= 3


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    text = generate_text(5, 100)
    other_text = generate_text(6, 100)
    rows = [
        (3, text),
        (3, text),
        (3, "short"),
        (4, replace_words(text, 0, 1)),
        (None, text),
    ]
    rows += [(7, other_text), (8, other_text), (9, None), (10, None)]
    docs = make_df(spark, rows, "doc_id long, text string").withColumns(
        {
            name: F.lit(name)
            for name in ("component_id", "n_rows", "row", "id", "copies")
        }
    )
    deduplicated_df = jaccard.remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        3,
        7,
        9,
        10,
    ]


def test_empty_input_has_no_components(spark):
    assert jaccard.near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_data_matches_sql(spark, data_root):
    folder = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.text_duplicates(spark, folder), queries_sql.TEXT_DUPLICATES, folder
    )

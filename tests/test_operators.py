"""Test the operators on handwritten cases and against brute-force results on random data."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelhouse.operators import history, joins, merge, ordered, presence, quality
from reelhouse.operators.components import find_connected_components
from reelhouse.operators.pairs import count_cooccurrences
from tests import builders
from tests.builders import D1, D2, D3, at, make_df, collect_sorted


def test_joins_handle_null_and_duplicate_keys(spark):
    left_df = make_df(spark, "id bigint", [(1,), (2,)])
    right_df = make_df(spark, "id bigint", [(1,), (1,), (None,)])
    assert collect_sorted(joins.anti_join(left_df, right_df, ["id"])) == [(2,)]
    assert collect_sorted(joins.semi_join(left_df, right_df, ["id"])) == [(1,)]
    assert collect_sorted(
        joins.with_match_flag(left_df, right_df, ["id"], "found")
    ) == [(1, True), (2, False)]


def test_latest_per_key_breaks_ties_and_ranks_nulls_lowest(spark):
    rows = [(1, "A", D2), (1, "B", D2), (1, None, D2), (1, "C", None), (None, "D", D1)]
    versions_df = make_df(spark, "id bigint, title string, day date", rows)
    latest_df = history.latest_per_key(versions_df, ["id"], ["day", "title"])
    assert collect_sorted(latest_df) == [(None, "D", D1), (1, "B", D2)]


def test_latest_new_value_ignores_previously_seen_values(spark):
    ratings_df = make_df(
        spark, "id int, rating int, day date", [(1, 7, D1), (1, 9, D2), (1, 7, D3)]
    )
    latest_df = history.latest_new_value(ratings_df, ["id"], ["rating"], "day", "since")
    assert collect_sorted(latest_df) == [(1, 9, D2)]


def test_high_watermark_is_inclusive_and_keeps_all_rows_for_empty_target(spark):
    source_df = make_df(spark, "at timestamp", [(at(D1),), (at(D2),), (at(D3),)])
    target_df = source_df.where(F.col("at") <= F.lit(at(D2)))
    assert collect_sorted(history.since_high_watermark(source_df, target_df, "at")) == [
        (at(D2),),
        (at(D3),),
    ]
    assert (
        history.since_high_watermark(source_df, target_df.limit(0), "at").count() == 3
    )


def test_merge_rejects_duplicate_source_keys(spark):
    with pytest.raises(SparkRuntimeException, match='repeats the key {"id":1}'):
        merge.require_unique_keys(
            make_df(spark, "id bigint", [(1,), (1,), (2,)]), ["id"]
        ).collect()


def test_profile_includes_all_columns_of_empty_table(spark):
    df = make_df(
        spark, "a string, b bigint", [("", 0), (" ", None), ("x", 2), ("x", 3)]
    )
    assert collect_sorted(quality.profile_columns(df, ["a", "b"])) == [
        ("a", 4, 0, 1, 2),
        ("b", 4, 1, 1, 2),
    ]
    assert collect_sorted(quality.profile_columns(df.limit(0), ["a"])) == [
        ("a", 0, 0, 0, 0)
    ]


def test_running_totals_and_previous_values_carry_across_buckets(spark):
    rng = random.Random(1)
    rows, expected = [], []
    for key in (1, 2):
        total, last_value = 0, None
        for position in sorted(rng.sample(range(-60, 60), 50)):
            weight = rng.randint(0, 5)
            value = rng.choice([None] * 6 + [position])
            rows.append((key, position, weight, value))
            expected.append((key, position, weight, value, total, last_value))
            total = total + weight
            last_value = last_value if value is None else value
    result_df = ordered.with_running_values(
        make_df(spark, "key int, place int, weight int, value int", rows),
        ["key"],
        F.col("place"),
        F.floor(F.col("place") / 7),
        totals={"total": F.col("weight")},
        previous={"last": F.col("value")},
    )
    assert collect_sorted(result_df) == expected


def test_batches_are_full_except_the_last(spark):
    batched_df = ordered.with_batch(spark.range(-500, 525), "id", 100)
    batch_sizes = collect_sorted(batched_df.groupBy("batch").count())
    assert batch_sizes == [*[(n, 100) for n in range(1, 11)], (11, 25)]


def test_rank_is_one_plus_count_of_higher_scores(spark):
    rng = random.Random(2)
    scores = [
        0.0,
        -0.0,
        1e300,
        -1e300,
        5.0,
        5.0,
        5.0001,
        *[rng.uniform(-2, 2) for _ in range(40)],
    ]
    rows = [(rng.randint(1, 2), rng.choice(scores)) for _ in range(200)]
    scores_df = make_df(spark, "key int, score double", rows)
    ranked_df = ordered.with_rank(scores_df, ["key"], "score", "rank")
    expected = [
        (k, s, 1 + sum(key == k and score > s for key, score in rows)) for k, s in rows
    ]
    assert collect_sorted(ranked_df) == sorted(expected)


def test_as_of_join_matches_latest_version_at_or_before_each_row(spark):
    rng = random.Random(3)
    timestamps = [at(D1) + timedelta(seconds=25 * step) for step in range(20)]
    rows = [
        (rng.choice([1, 2, 3, None]), rng.choice([*timestamps, None]))
        for _ in range(80)
    ]
    versions = [
        (
            rng.choice([1, 2, None]),
            rng.choice(timestamps[3:]),
            serial,
            rng.choice([None, serial]),
        )
        for serial in range(25)
    ]

    def get_version_as_of(key, timestamp):
        candidates = [
            v[1:]
            for v in versions
            if key and timestamp and v[0] == key and v[1] <= timestamp
        ]
        return max(candidates, default=(None, None, None))

    result_df = ordered.as_of_join(
        make_df(spark, "id int, seen timestamp", rows),
        make_df(spark, "id int, since timestamp, serial int, value int", versions),
        ["id"],
        "seen",
        ["since", "serial"],
    )
    assert collect_sorted(result_df) == builders.sort_rows(
        (*row, *get_version_as_of(*row)) for row in rows
    )


def test_presence_interval_ends_only_when_member_is_missing_from_snapshot(spark):
    d5 = D1 + timedelta(days=4)
    d6 = D1 + timedelta(days=5)
    rows = [
        ("a", 1, D1),
        ("a", 1, D1),
        ("a", 1, D3),
        ("a", None, d5),
        ("a", 1, d6),
        ("b", 1, D2),
    ]
    snapshots_df = make_df(spark, "list string, id int, day date", rows)
    intervals_df = presence.find_presence_intervals(snapshots_df, ["list"], "id", "day")
    assert collect_sorted(intervals_df) == [
        ("a", 1, D1, D3, 2, None, d5),
        ("a", 1, d6, d6, 1, d5, None),
        ("b", 1, D2, D2, 1, None, None),
    ]
    assert collect_sorted(presence.get_membership_changes(intervals_df, "day")) == [
        ("a", 1, d5, D3, "removed"),
        ("a", 1, d6, d5, "added"),
    ]


def test_presence_intervals_match_brute_force_over_long_history(spark):
    rng = random.Random(6)
    days = [
        date(1969, 9, 1) + timedelta(days=n) for n in range(300) if rng.random() < 0.9
    ]
    rows = {
        (member, day)
        for member in range(5)
        for day in days
        if rng.random() < member / 4
    }
    expected = []
    for member in range(5):
        for is_present, group in itertools.groupby(
            days, lambda day: (member, day) in rows
        ):
            if is_present:
                interval_days = list(group)
                expected.append(
                    (member, interval_days[0], interval_days[-1], len(interval_days))
                )
    intervals_df = presence.find_presence_intervals(
        make_df(spark, "id int, day date", rows), [], "id", "day"
    )
    assert (
        collect_sorted(intervals_df, "id", "first_date", "last_date", "snapshots")
        == expected
    )


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    chain = random.Random(4).sample(range(-100, 100), 200)
    node_keys = [
        (node, str(pair)) for pair in itertools.pairwise(chain) for node in pair
    ]
    node_keys += [(node, "hot") for node in range(1000, 1300)] + [
        (5000, "alone"),
        (5000, "alone"),
    ]
    result_df = find_connected_components(
        make_df(spark, "id bigint, mark string", node_keys), "id", "mark"
    )
    assert collect_sorted(result_df) == [
        *[(node, -100, 200) for node in range(-100, 100)],
        *[(node, 1000, 300) for node in range(1000, 1300)],
    ]


def test_cooccurrence_counts_match_brute_force(spark):
    rng = random.Random(5)
    groups = defaultdict(set)
    for group_id in range(60):
        groups[group_id] = {0, *rng.sample(range(40), rng.randint(0, 6))}
    groups[100], groups[101] = set(range(700)), set(range(400, 900))
    for similar_group_id in range(200, 206):
        groups[similar_group_id] = set(range(2000, 2030)) - {rng.randrange(2000, 2030)}
    pair_counts = Counter()
    for items in groups.values():
        pair_counts.update(itertools.combinations(sorted(items), 2))
    rows = [(group_id, item) for group_id, items in groups.items() for item in items]
    pairs_df = count_cooccurrences(
        make_df(spark, "owner bigint, id bigint", rows), "owner", "id"
    )
    assert collect_sorted(pairs_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n > 1
    )


def test_cooccurrence_counts_avoid_pair_explosion_for_large_group(spark):
    # Generating every pair in the large group would produce 20 billion rows.
    items_df = spark.range(200_000)
    large_group_df = items_df.select(F.lit(-1).cast("bigint").alias("owner"), "id")
    small_groups_df = items_df.select(F.floor(F.col("id") / 2), "id")
    assert (
        count_cooccurrences(
            large_group_df.union(small_groups_df), "owner", "id"
        ).count()
        == 100_000
    )

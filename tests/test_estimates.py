"""Test sketches against exact results, and models against their baselines on held-out rows."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.analytics import sketches
from reelhouse.analytics.lists import get_current_entries
from reelhouse.analytics.taste import get_current_ratings
from reelhouse.models import affinity, forecast, genres, ratings, revenue, segments
from reelhouse.models.queries import FORECAST_START
from reelhouse.plans.catalog import current_versions
from reelhouse.plans.queries import pending_detail_batches
from reelhouse.sources import feeds, rules_sql, schemas
from reelhouse.sources.archive import Archive
from tests.builders import (
    D1,
    at,
    make_df,
    sort_rows,
    collect_sorted,
    make_movie_version,
)
from tests.compare import connect
from tests.odd_archive import write_edge_case_archive


@pytest.fixture(scope="module")
def archive(spark, data_root) -> Archive:
    return Archive(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module", params=["sample", "odd"])
def any_archive(request, archive, tmp_path_factory) -> Archive:
    if request.param == "sample":
        return archive
    archive_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_archive(archive_dir, seed=2)
    return Archive(archive.spark, str(archive_dir))


@pytest.fixture(scope="module")
def current(archive):
    return current_versions(archive.read("movie_details"))


def run_reference_sql(archive: Archive, sql: str) -> list[tuple]:
    with connect(archive.folder) as connection:
        return sort_rows(connection.sql(sql).fetchall())


def movies(spark, *overrides: dict):
    rows = [
        make_movie_version(i, i, at(D1), **fields)
        for i, fields in enumerate(overrides, 1)
    ]
    return make_df(spark, schemas.MOVIE_DETAILS, rows)


def test_pending_ids_are_split_into_batches_of_100(any_archive):
    batch_rows = collect_sorted(
        pending_detail_batches(any_archive.spark, any_archive.folder)
    )
    pending = run_reference_sql(
        any_archive, "SELECT id FROM known_ids ANTI JOIN movie_details USING (id)"
    )
    assert [row[:2] for row in batch_rows] == [
        (i, f"/3/movie/{i}?language=pt-BR") for (i,) in pending
    ]
    assert Counter(row[2] for row in batch_rows) == Counter(
        n // 100 + 1 for n in range(len(pending))
    )


def test_cardinality_estimates_are_within_five_percent(any_archive):
    estimates = collect_sorted(
        sketches.estimate_list_cardinality(any_archive.read("list_snapshots"))
    )
    sql = """
        SELECT feed, CAST(date_trunc('week', job_date) AS DATE) AS week, count(DISTINCT id),
            count(DISTINCT (owner_id, id))
        FROM list_snapshots WHERE id IS NOT NULL GROUP BY feed, ROLLUP (week)"""
    exact_rows = run_reference_sql(any_archive, sql)
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_quantiles_are_within_rank_error_bound(any_archive):
    estimates = collect_sorted(
        sketches.estimate_popularity_quantiles(any_archive.read("popular_history"))
    )
    sql = f"""
        SELECT {rules_sql.utc_day("job_date")}, list(popularity ORDER BY popularity)
        FROM popular_history WHERE popularity IS NOT NULL AND job_date IS NOT NULL GROUP BY 1"""
    daily_values = run_reference_sql(any_archive, sql)
    for (day, count, *quantiles), (expected_day, values) in zip(
        estimates, daily_values, strict=True
    ):
        assert (day, count) == (expected_day, len(values))
        for quantile, probability in zip(quantiles, sketches.QUANTILES.values()):
            ranks = [rank for rank, value in enumerate(values, 1) if value == quantile]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_frequent_ids_include_all_heavy_hitters_and_exclude_rare_ids(any_archive):
    rows = collect_sorted(
        sketches.estimate_frequent_ids(any_archive.read("list_snapshots"))
    )
    estimates = {(feed, movie_id): counts for feed, movie_id, *counts in rows}
    sql = """
        SELECT feed, id, count(*), sum(count(*)) OVER (PARTITION BY feed)
        FROM list_snapshots WHERE id IS NOT NULL GROUP BY feed, id"""
    for feed, movie_id, exact_count, total in run_reference_sql(any_archive, sql):
        if estimate := estimates.pop((feed, movie_id), None):
            assert exact_count >= 0.003 * total
            assert estimate == [pytest.approx(exact_count, abs=0.002 * total), total]
        else:
            assert exact_count < 0.005 * total
    assert not estimates


def test_movie_models_cover_exactly_the_eligible_movies(any_archive):
    movies_df = current_versions(any_archive.read("movie_details"))

    def query_expected(columns: str, condition: str) -> list[tuple]:
        sql = f"SELECT {columns} FROM ({rules_sql.CURRENT_MOVIES}) WHERE {condition}"
        return run_reference_sql(any_archive, sql)

    def build_split_sql(has_label: str) -> str:
        return f"if({has_label}, if(id % 5 = 0, 'test', 'train'), 'unknown')"

    assert collect_sorted(
        revenue.estimate_revenue(movies_df).rows, "id", "subset"
    ) == query_expected(
        f"id, {build_split_sql('revenue > 0')}", "status = 'Released' AND budget > 0"
    )
    genre_sql = "nullif(string_split(genres_name, ', ')[1], '')"
    assert collect_sorted(
        genres.suggest_genres(movies_df).rows, "id", "subset", "main_genre"
    ) == query_expected(
        f"id, {build_split_sql(f'{genre_sql} IS NOT NULL')}, {genre_sql}",
        "overview <> ''",
    )
    assert collect_sorted(segments.segment_movies(movies_df), "id") == query_expected(
        "id",
        "budget > 0 AND revenue > 0 AND runtime > 0 AND vote_count > 0 AND vote_average > 0",
    )


def test_frequent_ids_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    movie_id = (
        F.when(row_id % 200 == 0, -1).when(row_id % 350 == 1, -2).otherwise(row_id)
    )
    snapshots_df = spark.range(400_000).select(
        F.lit("feed").alias("feed"), movie_id.alias("id")
    )
    ((_, frequent_id, list_days, feed_rows),) = collect_sorted(
        sketches.estimate_frequent_ids(snapshots_df)
    )
    assert (frequent_id, feed_rows) == (-1, 400_000)
    assert list_days == pytest.approx(2_000, abs=0.002 * feed_rows)


def test_revenue_model_beats_mean_baseline_without_label_leakage(current):
    estimates = revenue.estimate_revenue(current)
    assert estimates.held_out >= 200
    assert estimates.error <= 0.8 * estimates.baseline_error

    factor = F.when(F.col("id") % 5 == 0, 9).otherwise(1)
    perturbed = revenue.estimate_revenue(
        current.withColumn("revenue", F.col("revenue") * factor)
    )
    before, after = (
        dict(collect_sorted(e.rows, "id", "estimated_revenue"))
        for e in (estimates, perturbed)
    )
    assert after == pytest.approx(before)


def test_revenue_estimate_is_finite_for_outliers_and_null_without_training_data(spark):
    outlier = {
        "status": "Released",
        "budget": 2**62,
        "popularity": 1e300,
        "vote_count": -1,
    }
    train_movies = [
        {"status": "Released", "budget": 10**n, "revenue": 3 * 10**n} for n in (1, 5, 6)
    ]
    assert collect_sorted(revenue.estimate_revenue(movies(spark, outlier)).rows) == [
        (1, "unknown", None)
    ]
    estimates_df = revenue.estimate_revenue(movies(spark, outlier, *train_movies)).rows
    assert all(
        0 < value < math.inf
        for (value,) in collect_sorted(estimates_df, "estimated_revenue")
    )


def test_revenue_model_handles_constant_features(spark):
    train_movies = [
        {"status": "Released", "budget": 5_000, "revenue": value}
        for value in (10, 1_000)
    ]
    estimates_df = revenue.estimate_revenue(movies(spark, *train_movies)).rows
    assert [row.estimated_revenue for row in estimates_df.collect()] == pytest.approx(
        [100, 100]
    )


def test_genre_model_beats_majority_class_baseline(current):
    suggestions = genres.suggest_genres(current)
    assert suggestions.held_out >= 100
    assert suggestions.error <= suggestions.baseline_error - 0.15


def test_genre_model_uses_rare_terms_in_large_vocabulary(spark):
    common_text = " ".join(f"w{i}" for i in range(270_000))
    filler_movies = [{"overview": common_text, "genres_name": genre} for genre in "AB"]
    train_movies = [
        {"overview": f"rare{n}", "genres_name": "AB"[n % 2]} for n in range(2)
    ]
    unlabelled = [{"overview": f"w1 rare{n} unseen"} for n in range(2)]
    suggestions_df = genres.suggest_genres(
        movies(spark, *filler_movies, *train_movies, *unlabelled)
    ).rows
    assert collect_sorted(suggestions_df, "id", "suggested_genre")[4:] == [
        (5, "A"),
        (6, "B"),
    ]


def test_genre_model_predicts_only_training_labels(spark):
    unlabelled = {"overview": "palavra", "genres_name": ""}
    assert collect_sorted(genres.suggest_genres(movies(spark, unlabelled)).rows) == [
        (1, "unknown", None, None)
    ]
    movies_df = movies(
        spark, unlabelled, {"overview": "?!", "genres_name": "A, B"}, {"overview": ""}
    )
    assert collect_sorted(genres.suggest_genres(movies_df).rows) == [
        (1, "unknown", None, "A"),
        (2, "train", "A", "A"),
    ]


def test_segments_meet_explained_variance_threshold(current):
    segments_df = segments.segment_movies(current).join(current, "id")
    matrix = np.array(
        collect_sorted(
            segments_df,
            "segment",
            "vote_average",
            "budget",
            "revenue",
            "runtime",
            "vote_count",
        )
    )
    labels, features = matrix[:, 0], np.column_stack(
        [matrix[:, 1], np.log(matrix[:, 2:])]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    inertia = sum(
        features[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(6)
    )
    assert inertia <= 0.55 * (features**2).sum()


def test_identical_movies_share_a_segment_in_small_dataset(spark):
    small_movie = {
        "budget": 5,
        "revenue": 5,
        "runtime": 5,
        "vote_count": 5,
        "vote_average": 5.0,
    }
    large_movie = dict.fromkeys(small_movie, 9)
    movies_df = movies(
        spark, small_movie, small_movie, large_movie, small_movie | {"revenue": 0}
    )
    (_, first), (_, second), (_, third) = collect_sorted(
        segments.segment_movies(movies_df)
    )
    assert first == second != third


def test_predicted_ratings_beat_mean_baseline_and_cover_watchlists(archive, current):
    snapshots_df = archive.read("list_snapshots")
    watchlist_df = get_current_entries(snapshots_df, feeds.WATCHLIST_MOVIES)
    predictions = ratings.predict_ratings(
        get_current_ratings(snapshots_df), watchlist_df, current
    )
    assert predictions.held_out >= 100
    assert predictions.error <= 0.9 * predictions.baseline_error

    rows = collect_sorted(predictions.rows)
    assert all(0.5 <= row[-1] <= 10 for row in rows)
    sql = f"""
        WITH ratings AS ({rules_sql.CURRENT_RATINGS})
        SELECT owner_id, id, 'test', rating FROM ratings WHERE (owner_id + id) % 5 = 0
        UNION ALL SELECT *, 'watchlist', NULL FROM ({rules_sql.current_entries("watchlist_movies")})
        ANTI JOIN ratings USING (owner_id, id)"""
    assert [row[:-1] for row in rows] == run_reference_sql(archive, sql)


def test_held_out_rating_does_not_leak_into_prediction(spark):
    ratings_df = make_df(
        spark, "owner_id bigint, id bigint, rating double", [(1, 1, 4.0), (1, 4, 10.0)]
    )
    watchlist_df = make_df(spark, "owner_id bigint, id bigint", [(1, 1), (2, 9)])
    assert collect_sorted(
        ratings.predict_ratings(ratings_df, watchlist_df, movies(spark)).rows
    ) == [
        (1, 4, "test", 10.0, 4.0),
        (2, 9, "watchlist", None, 4.0),
    ]


def test_forecast_beats_last_value_baseline(archive):
    predictions = forecast.forecast_popularity(
        archive.read("popular_history"), FORECAST_START
    )
    assert predictions.held_out >= 500
    assert predictions.error <= 0.9 * predictions.baseline_error


def test_forecast_requires_14_days_of_history_and_has_no_lookahead(spark):
    def make_history(movie_id, num_days):
        return [
            (1, movie_id, None, 2.0, at(D1 - timedelta(days=offset + 1)))
            for offset in range(num_days)
        ]

    rows = [*make_history(1, 14), *make_history(2, 13)]
    rows += [(1, 1, None, 500.0, at(D1)), (1, 1, None, 9.0, None)]
    charts_df = make_df(spark, schemas.POPULAR_HISTORY, rows)
    assert collect_sorted(forecast.forecast_popularity(charts_df, D1, days=2).rows) == [
        (1, D1, 500.0, pytest.approx(2.0)),
        (1, D1 + timedelta(days=1), None, pytest.approx(2.0)),
    ]


def test_pagerank_falls_back_to_all_favorites_when_no_seed_matches(spark):
    favorites_df = make_df(
        spark, "owner_id bigint, id bigint", [(1, 1), (1, 2), (2, 2)]
    )
    scores = collect_sorted(
        affinity.personalized_pagerank(
            favorites_df, make_df(spark, "id bigint", [(9,)]), steps=1
        )
    )
    assert scores == [
        (1, True, pytest.approx(0.39375)),
        (2, True, pytest.approx(0.60625)),
    ]

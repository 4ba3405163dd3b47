"""Tests for report parameters and edge cases; test_queries.py checks the full results."""

from datetime import date

import pytest

from reelhouse.analytics import exports, lists, profit
from reelhouse.plans import layout
from reelhouse.sources import schemas
from tests.builders import D1, D2, D3, make_df, collect_sorted


@pytest.fixture
def movies(spark):
    columns = ("id", "id_colecao", "data_lancamento", "generos", "orcamento", "receita")
    rows = [
        (1, 7, date(1990, 1, 1), "A, B", 4, 10),
        (2, 7, date(2000, 1, 1), "A", 0, 6),
        (3, None, None, None, 4, None),
    ]
    return make_df(
        spark, layout.GOLD_DIM_MOVIE.columns, [dict(zip(columns, row)) for row in rows]
    )


def test_profit_accepts_zero_budget_and_is_null_for_null_revenue(movies):
    assert collect_sorted(profit.build_profit_table(movies), "id", "lucro") == [
        (1, 6),
        (2, 6),
        (3, None),
    ]
    assert collect_sorted(profit.get_top_by_profit(movies), "profit_rank", "id") == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted(profit.get_top_by_profit(movies, count=1), "id") == [(1,)]


def test_each_dashboard_filter_is_optional(movies):
    def get_filtered_ids(**filters) -> list[int]:
        return [
            movie_id
            for (movie_id,) in collect_sorted(
                profit.slice_movies(movies, **filters), "id"
            )
        ]

    assert get_filtered_ids() == [1, 2, 3]
    assert get_filtered_ids(released=(date(1980, 1, 1), date(1990, 1, 1))) == [1]
    assert get_filtered_ids(collections=movies.select("id_colecao")) == [1, 2]
    assert get_filtered_ids(collections=[7], ids={2, 3}) == [2]
    assert get_filtered_ids(ids=[]) == []


def test_subtotals_count_each_movie_once(movies):
    totals_df = profit.aggregate_by_genre_and_year(movies).where(
        "grain IN ('genre', 'total')"
    )
    assert collect_sorted(totals_df, "grain", "genre", "movies", "lucro") == [
        ("genre", None, 1, None),
        ("genre", "A", 2, 12),
        ("genre", "B", 1, 6),
        ("total", None, 3, 12),
    ]


def test_reverted_rating_is_flagged_as_return(spark):
    rows = [
        (1, "rated_tv", 1, None, None, *dated_rating)
        for dated_rating in [(7, D1), (9, D2), (7, D3)]
    ]
    changes_df = lists.find_rating_changes(make_df(spark, schemas.LIST_SNAPSHOTS, rows))
    assert collect_sorted(
        changes_df, "job_date", "old_rating", "new_rating", "is_return"
    ) == [
        (D2, 7, 9, False),
        (D3, 9, 7, True),
    ]


def test_first_export_is_marked_added_when_no_ids_are_known(spark):
    lines_df = make_df(
        spark, schemas.EXPORT_LINES, [(1, D1, '{"id":1}'), (1, D3, "{}")]
    )
    diff_df = exports.compute_daily_diff(
        lines_df, make_df(spark, schemas.KNOWN_IDS, [])
    )
    assert collect_sorted(diff_df) == [(D1, 1, "added"), (D3, 1, "removed")]

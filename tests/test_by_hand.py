"""Small test cases with expected rows computed by hand, independently of the queries' SQL."""

from datetime import date

import pytest

from reelhouse.analytics import audits, charts, drift, lists, versions
from reelhouse.models import ratings
from reelhouse.operators.ordered import with_row_number
from reelhouse.sources import schemas
from tests.builders import (
    D1,
    D2,
    D3,
    at,
    make_df,
    make_page,
    make_response,
    collect_sorted,
    make_movie_version,
)


def june(day: int) -> date:
    return date(2025, 6, day)


def test_pull_needs_retry_only_if_no_attempt_that_day_was_complete(spark):
    pages = [
        make_page(1, total=2),
        make_page(1, run=at(D1, 9), status=500),
        make_page(1, run=at(D2)),
    ]
    pages += [
        make_page(1, owner=2),
        make_page(1, owner=2, run=at(D1, 9), status=500),
        make_page(2, owner=3),
    ]
    assert collect_sorted(
        audits.find_pulls_to_retry(make_df(spark, schemas.FEED_PAGES, pages))
    ) == [
        (1, "favorite_movies", D1, 2, at(D1, 9), 1, "unreadable"),
        (3, "favorite_movies", D1, 1, at(D1), 1, "missing"),
    ]


def test_malformed_export_file_blocks_its_new_ids(spark):
    # The last line is intentionally truncated.
    lines_by_file = {
        1: ['{"id":1}', '{"id":1}', '{"id":2}', "{}"],
        2: ['{"id":3}', '{"id":'],
    }
    rows = [
        (file_id, D1, line)
        for file_id, lines in lines_by_file.items()
        for line in lines
    ]
    known_ids_df = make_df(spark, schemas.KNOWN_IDS, [(1,)])
    assert collect_sorted(
        audits.audit_export_files(
            make_df(spark, schemas.EXPORT_LINES, rows), known_ids_df
        )
    ) == [
        (D1, 1, 4, 0, 2, 1, True),
        (D1, 2, 2, 1, 1, 1, False),
    ]


def test_refetch_audit_counts_changed_filled_and_cleared_fields(spark):
    stored_rows = [
        make_movie_version(1, 1, at(D1), title="old", status="Planned"),
        make_movie_version(2, 2, at(D1)),
    ]
    responses = [
        make_response(1, D2, title="new"),
        make_response(2, D2, title="first"),
        make_response(3, D2),
    ]
    changes_df = audits.count_refetch_changes(
        make_df(spark, schemas.DETAIL_RESPONSES, responses),
        make_df(spark, schemas.MOVIE_DETAILS, stored_rows),
    )
    assert collect_sorted(
        changes_df.where("field IN ('title', 'status', 'homepage')")
    ) == [
        (D2, 2, "homepage", 0, 0, 0),
        (D2, 2, "status", 1, 0, 1),
        (D2, 2, "title", 2, 1, 0),
    ]


def test_gap_is_open_if_list_has_no_later_snapshot(spark):
    days_by_owner = {1: [1, 2, 5, 6], 2: [3]}
    rows = [
        {"owner_id": o, "feed": "f", "job_date": june(d)}
        for o in days_by_owner
        for d in days_by_owner[o]
    ]
    assert collect_sorted(
        lists.find_snapshot_gaps(make_df(spark, schemas.LIST_SNAPSHOTS, rows))
    ) == [
        (1, "f", june(3), june(4), 2, False),
        (2, "f", june(4), june(6), 3, True),
    ]


def test_reverted_value_starts_new_validity_period(spark):
    titles = [(1, "a"), (2, "a"), (3, "lost tie"), (3, "b"), (4, "a")]
    rows = [
        make_movie_version(n, 1, at(june(day)), title=title)
        for n, (day, title) in enumerate(titles)
    ]
    periods_df = versions.build_validity_periods(
        make_df(spark, schemas.MOVIE_DETAILS, rows)
    )
    assert collect_sorted(
        periods_df, "valid_from", "valid_to", "title", "versions"
    ) == [
        (at(june(1)), at(june(3)), "a", 2),
        (at(june(3)), at(june(4)), "b", 1),
        (at(june(4)), None, "a", 1),
    ]


def test_vote_growth_is_relative_to_previous_observed_week(spark):
    votes_by_day = {2: 10, 8: 15, 9: None, 17: 12}
    rows = [
        make_movie_version(day, 1, at(june(day)), vote_count=count)
        for day, count in votes_by_day.items()
    ]
    growth_df = versions.compute_vote_growth(
        make_df(spark, schemas.MOVIE_DETAILS, rows)
    )
    assert collect_sorted(growth_df) == [(1, june(16), june(2), 12, -3, None)]


def test_row_is_late_if_newer_row_landed_on_earlier_day(spark):
    rows = [
        make_movie_version(1, 1, at(D2)),
        make_movie_version(2, 2, at(D1), landed_at=at(D2, 23)),
    ]
    rows += [
        make_movie_version(*ids, at(D1), landed_at=at(D3))
        for ids in ((3, 1), (4, 3), (5, None))
    ]
    late_df = versions.find_late_arriving_rows(
        make_df(spark, schemas.MOVIE_DETAILS, rows)
    )
    assert collect_sorted(late_df) == [
        (3, 1, at(D1), at(D2), False),
        (4, 3, at(D1), at(D2), True),
    ]


def test_finds_mismatches_between_registry_and_list_history(spark):
    registry_rows = [
        (1, "2025-06-01", "rated"),
        (2, "2025-06-01", " rated"),
        (3, "soon", "rated"),
    ]
    registry_rows += [(4, "2025-06-02 10:00:00", "favorites,rated")]
    snapshot_rows = [
        {"owner_id": 1, "feed": "rated_movies", "id": n, "job_date": D1}
        for n in range(1, 6)
    ]
    mismatches_df = audits.find_registry_mismatches(
        make_df(spark, schemas.REGISTRY, registry_rows),
        make_df(spark, schemas.LIST_SNAPSHOTS, snapshot_rows),
    )
    assert collect_sorted(mismatches_df, "id", "problem") == [
        (2, "missing_tag"),
        (3, "no_date"),
        (4, "late_date"),
        (5, "missing_id"),
    ]


def test_previous_rank_is_null_unless_movie_was_on_previous_chart(spark):
    scores_by_day = {1: {1: 9.0, 2: 9.0, 3: 1.0}, 3: {3: 5.0, 4: 7.0}, 4: {1: 2.0}}
    rows = [
        (1, movie_id, None, score, at(june(d)))
        for d in scores_by_day
        for movie_id, score in scores_by_day[d].items()
    ]
    rank_changes_df = charts.compute_rank_changes(
        make_df(spark, schemas.POPULAR_HISTORY, rows)
    )
    assert collect_sorted(
        rank_changes_df, "chart_date", "id", "chart_rank", "previous_rank", "is_debut"
    ) == [
        (june(1), 1, 1, None, True),
        (june(1), 2, 1, None, True),
        (june(1), 3, 3, None, True),
        (june(3), 3, 2, 3, False),
        (june(3), 4, 1, None, True),
        (june(4), 1, 1, None, False),
    ]


def test_two_iterations_partially_remove_account_bias(spark):
    ratings_df = make_df(
        spark, "owner_id bigint, id bigint, rating double", [(1, 1, 10), (2, 2, 4)]
    )
    # The global mean is 7. Movie 1's bias is first 3 / 6 and its account's is (3 - 3 / 6) / 6.
    # The movie bias is then refit on the residual.
    movie_bias = (3 - (3 - 3 / 6) / 6) / 6
    debiased_ratings = collect_sorted(
        ratings.compute_debiased_ratings(ratings_df, sweeps=2), "id", "fair_rating"
    )
    assert debiased_ratings == [
        (1, pytest.approx(7 + movie_bias)),
        (2, pytest.approx(7 - movie_bias)),
    ]


def test_profile_detects_missing_fields_and_type_changes(spark):
    responses = [
        make_response(1, runtime=90),
        make_response(1, runtime=90),
        make_response(2, runtime="90"),
    ]
    responses += [
        make_response(3, runtime=None),
        make_response(1, D2),
        make_response(2, D2, http_status=500, x=1),
    ]
    page = make_page(
        1, [{"a.b": [1], "Id": {"nested": 1}}, {"a.b": True}, {}, "text", None]
    )
    profile_df = drift.profile_fields(
        make_df(spark, schemas.DETAIL_RESPONSES, responses),
        make_df(spark, schemas.FEED_PAGES, [page]),
    )
    assert collect_sorted(profile_df) == [
        ("details", D1, "id", 3, 0, 0, "number"),
        ("details", D1, "runtime", 3, 0, 1, "number,string"),
        ("details", D2, "id", 1, 0, 0, "number"),
        ("details", D2, "runtime", 1, 1, 0, None),
        ("favorite_movies", D1, "Id", 3, 2, 0, "object"),
        ("favorite_movies", D1, "a.b", 3, 1, 0, "array,boolean"),
    ]


def test_profile_resolves_duplicate_json_keys_like_the_loader(spark):
    body = '{"id":1,"x":{"a":1,"a":2},"budget":"first","budget":5}'
    responses = [{**make_response(1), "body": body}]
    page = {**make_page(), "body": f'{{"results":[{body}]}}'}
    profile_df = drift.profile_fields(
        make_df(spark, schemas.DETAIL_RESPONSES, responses),
        make_df(spark, schemas.FEED_PAGES, [page]),
    )
    expected_fields = [("budget", 1, "number"), ("id", 1, "number"), ("x", 1, "object")]
    assert collect_sorted(profile_df, "field", "records", "value_types") == sorted(
        expected_fields * 2
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_row_number_breaks_ties_by_key_across_buckets(spark):
    df = make_df(
        spark, "id bigint, score bigint", [(2**40, 0), (-1, 0), (5, 0), (9, 7), (1, -3)]
    )
    positions = collect_sorted(
        with_row_number(df, "score", "id", "position"), "position", "id"
    )
    assert positions == [(1, 9), (2, -1), (3, 5), (4, 2**40), (5, 1)]

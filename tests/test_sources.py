"""Tests for parsing and validating landed data. The malformed bodies and files are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelhouse.sources import csv_files, documents, exports, feeds, pages, schemas
from reelhouse.sources.json_text import is_json, with_json_object
from reelhouse.sources.storage import Scratch
from tests.builders import (
    D1,
    D2,
    at,
    make_df,
    sort_rows,
    make_page,
    make_response,
    collect_sorted,
)


def test_parses_only_a_single_complete_json_object(spark):
    objects = {
        '{"id":1}': 1,
        ' {"x":[{"id":2}],"id":1}\n': 1,
        "{}": None,
        '{"id":"one"}': None,
    }
    non_object_json = ['[{"id":1}]', "null", "12", '"text"']
    invalid_json = [
        None,
        "",
        '{"id":1',
        '{"id":1} x',
        '{"id":1}{}',
        "{'id':1}",
        '{"id":NaN}',
        "<html>",
    ]
    texts_df = make_df(
        spark,
        "text string",
        [(text,) for text in [*objects, *non_object_json, *invalid_json]],
    )
    parsed_df = with_json_object(texts_df, "value", F.col("text"), {"id": "bigint"})
    result_df = parsed_df.select(
        "text", is_json(F.col("text")), F.col("value").isNotNull(), "value.id"
    )
    assert collect_sorted(result_df) == sort_rows(
        [(text, True, True, value) for text, value in objects.items()]
        + [(text, True, False, None) for text in non_object_json]
        + [(text, False, False, None) for text in invalid_json]
    )


def test_trailing_text_after_json_is_rejected_in_lines_pages_and_documents(spark):
    texts = [
        '{"id":1},"x":{"y":2}',
        '{"id":2},"_value":{"id":3}',
        '{"id":1},"adult":true',
    ]
    texts += [
        '1,"a":2',
        '{"id":1},"_closed":true}',
        '{"id":1}],"x":[1',
        '{"id":1},{"id":2}',
    ]
    lines_df = make_df(spark, schemas.EXPORT_LINES, [(1, D1, text) for text in texts])
    assert set(collect_sorted(exports.parse_lines(lines_df), "is_object", "id")) == {
        (False, None)
    }
    pages_df = make_df(
        spark, schemas.FEED_PAGES, [{**make_page(), "body": text} for text in texts]
    )
    assert set(
        collect_sorted(pages.parse_pages(pages_df, feeds.ID_ITEM), "readable")
    ) == {(False,)}
    responses_df = make_df(
        spark,
        schemas.DETAIL_RESPONSES,
        [{**make_response(1), "body": t} for t in texts],
    )
    assert set(
        collect_sorted(documents.classify_responses(responses_df), "outcome")
    ) == {("failed",)}


PULL_CASES = {
    "whole, one page twice": (
        "rated_tv",
        [(1, [1], 2), (2, [2], 9), (2, [2], 9)],
        [1, 2],
    ),
    "pages past the total": ("rated_tv", [(1, [1], 0), (2, [2], 2), (3, "error")], [1]),
    "no total, no results": ("rated_tv", [(1, None, None)], []),
    "gap": ("rated_tv", [(1, [1], 3), (3, [3], 3), (4, [4], 3)], (2, "missing")),
    "no first page": ("rated_tv", [(2, [2], 2)], (1, "missing")),
    "absurd total": ("rated_tv", [(1, [1], 10**15)], (2, "missing")),
    "error page": ("rated_tv", [(1, [1], 2), (2, "error")], (2, "unreadable")),
    "an empty page ends it": ("upcoming", [(1, [1], 4), (2, [], 4), (4, [4], 4)], [1]),
    "the total grows": ("upcoming", [(1, [1], 2), (2, [2], 3), (3, [3], 3)], [1, 2, 3]),
    "it never ends": ("upcoming", [(1, [1], 2), (2, [2], 3)], (3, "missing")),
    "an empty page goes on": ("changes", [(1, [], 2), (2, [2], 2)], [2]),
    "chart with a gap": (
        "popular",
        [(2, [2], 1), (54, [54], 1), (55, "error")],
        [2, 54],
    ),
    "chart with an error": (
        "popular",
        [(1, [1], 1), (54, "error")],
        (54, "unreadable"),
    ),
}


def test_each_feed_applies_its_own_pagination_rule(spark):
    landed_pages = [
        (
            make_page(page_number, feed=feed, owner=owner_id, status=500)
            if content == ["error"]
            else make_page(page_number, *content, feed=feed, owner=owner_id)
        )
        for owner_id, (feed, pull, _) in enumerate(PULL_CASES.values())
        for page_number, *content in pull
    ]
    pulls = pages.read_pulls(
        make_df(spark, schemas.FEED_PAGES, landed_pages), feeds.ID_ITEM
    )
    case_names = list(PULL_CASES)
    outcomes = {name: [] for name in PULL_CASES}
    for owner_id, movie_id in collect_sorted(
        pages.items(pages.get_accepted_pages(pulls)), "owner_id", "id"
    ):
        outcomes[case_names[owner_id]].append(movie_id)
    for owner_id, *failure in collect_sorted(
        pages.get_rejected_pulls(pulls), "owner_id", "failed_page", "problem"
    ):
        assert not outcomes[case_names[owner_id]]
        outcomes[case_names[owner_id]] = tuple(failure)
    assert outcomes == {name: expected for name, (_, _, expected) in PULL_CASES.items()}


def test_snapshot_uses_latest_complete_pull_per_utc_day(spark):
    landed_pages = [
        make_page(1, [1], run=at(D1, 0)),
        make_page(1, [2], run=at(D1, 22)),
        make_page(1, [3], total=2, run=at(D1, 23)),
        make_page(1, [4], run=at(D2, 0)),
    ]
    pulls = pages.read_pulls(
        make_df(spark, schemas.FEED_PAGES, landed_pages), feeds.ID_ITEM
    )
    assert collect_sorted(
        pages.items(pages.get_snapshot_pages(pulls)), "run_date", "id"
    ) == [(D1, 2), (D2, 4)]


def test_outcomes_follow_the_retry_and_validation_policy(spark):
    responses = [
        make_response(1, adult=None),
        make_response(2, http_status=404),
        make_response(3, http_status=429),
        make_response(3, attempt=2),
        make_response(4, http_status=429),
        make_response(4, attempt=3),
        make_response(5, http_status=500),
        make_response(5, attempt=2),
        make_response(6, id=None),
        make_response(7, adult=True, genres=[{}]),
        make_response(8, genres=[{"name": "Drama"}, {"name": None}]),
        make_response(9) | {"body": "[]"},
        make_response(10) | {"body": '{"id":10,'},
    ]
    classified_df = documents.classify_requests(
        make_df(spark, schemas.DETAIL_RESPONSES, responses)
    )
    assert collect_sorted(
        classified_df, "movie_id", "outcome", "http_status", "retried"
    ) == [
        (1, "ok", 200, False),
        (2, "not_found", 404, False),
        (3, "ok", 200, True),
        (4, "failed", None, True),
        (5, "failed", 500, False),
        (6, "invalid", 200, False),
        (7, "adult", 200, False),
        (8, "failed", 200, False),
        (9, "invalid", 200, False),
        (10, "failed", 200, False),
    ]


def test_flattening_distinguishes_missing_from_null_numeric_fields(spark):
    responses = [
        make_response(1, extras={"budget": 9}, genres=[], belongs_to_collection=None),
        make_response(
            2, budget=None, belongs_to_collection={"id": "12.0", "name": "Saga"}
        ),
        make_response(3, budget=5, genres=[{"name": "Drama"}, {"name": "Ação"}]),
    ]
    classified_df = documents.classify_requests(
        make_df(spark, schemas.DETAIL_RESPONSES, responses)
    )
    movies_df = documents.movies(classified_df, F.lit(at(D1)))
    assert collect_sorted(
        movies_df, "id", "budget", "genres_name", "id_collection", "name_collection"
    ) == [
        (1, 0, None, None, None),
        (2, None, None, 12, "Saga"),
        (3, 5, "Drama, Ação", None, None),
    ]


def test_csv_fields_are_parsed_leniently(spark, tmp_path):
    long_text = 'a "quoted";\r\nline\\' * 20_000
    escaped_text = long_text.replace('"', '""')
    (tmp_path / "a.csv").write_bytes(
        f'\ufeffid;name\r\n42.0;"{escaped_text}"\r\n1.5; null \r\n1\r\n\r\n1;2;3\r\n7;12" disc'.encode()
    )
    (tmp_path / "b.csv").write_text('id;name\n;""\n')
    (tmp_path / "c.csv").write_text("id;name\n")
    files_df = csv_files.read_documents(spark, str(tmp_path))
    records_df = csv_files.parse_documents(
        files_df, "csv_text", {"id": "bigint", "name": "string"}
    )
    expected = [(None, None), (None, " null "), (7, '12" disc'), (42, long_text)]
    assert collect_sorted(records_df, "id", "name") == expected


def test_exports_are_gzipped_and_files_with_a_malformed_line_are_rejected(
    spark, tmp_path
):
    lines = [
        (1, D1, '{"id":1}'),
        (1, D1, '{"id":null}'),
        (2, D1, '{"id":2}'),
        (2, D1, '{"id":'),
    ]
    exports.write_exports(make_df(spark, schemas.EXPORT_LINES, lines), str(tmp_path))
    (export_file,) = Path(tmp_path, "label=06_01_2025", "file_id=1").glob("*.gz")
    assert b'{"id":1}\n' in gzip.decompress(export_file.read_bytes())
    assert exports.list_export_days(spark, str(tmp_path)) == [D1]

    with Scratch(spark, "test") as scratch:
        lines_df = exports.read_exports(spark, str(tmp_path), [D1])
        accepted_df, rejected_df = exports.validate_exports(lines_df, scratch)
        assert collect_sorted(accepted_df) == [(D1, 1)]
        assert collect_sorted(rejected_df) == [(D1, 2, 1)]


def test_missing_export_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="06_02_2025"):
        exports.read_exports(spark, str(tmp_path), [D2])

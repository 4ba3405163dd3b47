"""Test the API connector with fake, offline transports. Tokens and responses are synthetic."""

import gzip
import io
import json
from dataclasses import replace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext

from reelhouse import cli
from reelhouse.cli import SUBSCRIPTIONS
from reelhouse.plans import catalog, details, extract, layout
from reelhouse.plans.datasets import read_dataset
from reelhouse.sources import client, documents, exports, schemas
from reelhouse.sources.client import Api, Connection
from tests.builders import D1, D2, at, make_df, land, make_response, collect_sorted

BASE = "https://api.example"


def make_logging_api(log_file, handler) -> Api:
    """Build a fake API that responds with `handler(url)` and logs the URLs requested by all tasks."""

    def transport(url, headers, timeout):
        with open(log_file, "a") as log:
            log.write(url.removeprefix(BASE) + "\n")
        return handler(url)

    return Api(
        BASE, token_variable=None, transport=transport, sleep=lambda seconds: None
    )


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    """Return a list for recording sleep durations, and mock the clock to advance only by them."""
    durations = []
    monkeypatch.setattr(client, "monotonic", lambda: sum(durations))
    return durations


def test_each_connection_respects_its_share_of_the_rate_limit(waits, monkeypatch):
    monkeypatch.setenv("REELHOUSE_API_TOKEN", "made-up")
    calls = []
    api = Api(BASE, transport=lambda *args: calls.append(args), sleep=waits.append)
    connection = Connection(api)
    for delay in (0.0, 1.0, 0.0):
        connection.get("/x", delay)
    assert waits == pytest.approx([api.connections / api.requests_per_second, 1.0])
    headers = {"Accept": "application/json", "Authorization": "Bearer made-up"}
    assert calls == [(f"{BASE}/x", headers, 10.0)] * 3


@pytest.mark.parametrize(
    "answers", [[200], [404], [500], [429, 200], [429, 429], [TimeoutError()]], ids=str
)
def test_only_a_throttled_request_is_retried_once_after_ten_seconds(waits, answers):
    remaining = list(answers)

    def transport(url, headers, timeout):
        outcome = remaining.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome, "{}"

    api = Api(BASE, token_variable=None, transport=transport, sleep=waits.append)
    attempts = list(Connection(api).document({"request_path": "/x"}))
    statuses = [outcome if isinstance(outcome, int) else None for outcome in answers]
    assert {row["attempt"]: row["http_status"] for row in attempts} == dict(
        enumerate(statuses, 1)
    )
    assert waits == [10.0] * (len(answers) - 1)


def test_missing_token_raises(monkeypatch):
    monkeypatch.delenv("REELHOUSE_API_TOKEN", raising=False)
    with pytest.raises(RuntimeError, match="Set REELHOUSE_API_TOKEN"):
        Connection(Api(BASE))


def test_http_get_returns_error_responses_and_omits_token_on_redirects(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.headers, request.get_header("Authorization")) == (
            {},
            "Bearer made-up",
        )
        raise HTTPError(
            request.full_url, 429, "refused", {}, io.BytesIO("ação".encode())
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert client.http_get(BASE, {"Authorization": "Bearer made-up"}, 10.0) == (
        429,
        "ação",
    )


def test_each_feed_paginates_to_last_page_with_its_query_params(lake, tmp_path):
    def handler(url):
        page_number = int(parse_qs(urlsplit(url).query)["page"][0])
        if "/account/8/" in url:
            return 401, '{"total_pages":3}'
        return 200, json.dumps(
            {"total_pages": 3, "results": [] if page_number == 2 else [{"id": 1}]}
        )

    lake = replace(lake, api=make_logging_api(tmp_path / "log", handler))
    subscriptions = [(7, "rated_tv"), (7, "rated_tv"), (8, "rated_tv"), (1, "changes")]
    subscriptions += [(5, "upcoming", "BR"), (5, "popular", "BR")]
    subscriptions_df = make_df(lake.spark, SUBSCRIPTIONS, subscriptions)
    for _ in range(2):
        extract.land_pages(lake, subscriptions_df, at(D2))

    last_pages = {
        "/3/account/7/rated/tv?language=pt-BR&sort_by=created_at.asc": 3,
        "/3/account/8/rated/tv?language=pt-BR&sort_by=created_at.asc": 1,
        "/3/movie/changes?start_date=2025-06-01&end_date=2025-06-02&segment=1": 3,
        "/3/movie/upcoming?language=pt-BR&region=BR": 2,
        "/3/movie/popular?language=pt-BR&region=BR": 54,
    }
    expected = [
        f"{path}&page={n + 1}"
        for path, last_page in last_pages.items()
        for n in range(last_page)
    ]
    assert sorted((tmp_path / "log").read_text().split()) == sorted(expected)
    assert lake.landing.read("feed_pages").count() == len(expected)


def test_fetch_uses_one_task_per_connection(lake, tmp_path):
    api = make_logging_api(
        tmp_path / "log", lambda url: (200, str(TaskContext.get().partitionId()))
    )
    lake = replace(lake, api=replace(api, connections=8))
    responses_df = extract.detail_responses(
        lake, lake.spark.range(200).toDF("movie_id"), D1
    )
    assert responses_df.select("body").distinct().count() == 8


def test_regional_feed_requires_region(lake, tmp_path):
    lake = replace(
        lake, api=make_logging_api(tmp_path / "log", lambda url: (200, "{}"))
    )
    subscriptions_df = make_df(lake.spark, SUBSCRIPTIONS, [(5, "upcoming")])
    with pytest.raises(Exception, match="Cannot build a request"):
        extract.land_pages(lake, subscriptions_df, at(D1))


def test_restarted_backfill_requests_only_missing_ids(lake, tmp_path):
    def handler(url):
        movie_id = int(urlsplit(url).path.rpartition("/")[2])
        return (404, "{}") if movie_id == 13 else (200, json.dumps({"id": movie_id}))

    lake = replace(lake, api=make_logging_api(tmp_path / "log", handler))
    known_ids_df = make_df(
        lake.spark,
        schemas.KNOWN_IDS,
        [(movie_id, "daily_dump") for movie_id in range(20)],
    )
    lake.table(layout.BRONZE_IDS).append(known_ids_df)
    bronze_table = lake.table(layout.BRONZE_DETAILS)

    details.backfill(lake, at(D1), batches=2, stop_after=1)
    assert 0 < bronze_table.read().count() < 19
    details.backfill(lake, at(D1), batches=2)
    details.backfill(lake, at(D2), batches=2)

    expected_paths = [
        f"/3/movie/{movie_id}?language=pt-BR" for movie_id in [*range(20), 13]
    ]
    assert sorted((tmp_path / "log").read_text().split()) == sorted(expected_paths)
    progress_df = details.get_backfill_progress(lake, known_ids_df.select("id"))
    assert collect_sorted(progress_df, "id", "loaded_on", "days_tried") == [
        (movie_id, None, 2) if movie_id == 13 else (movie_id, D1, 1)
        for movie_id in range(20)
    ]


def movie_in(url: str) -> int:
    return int(urlsplit(url).path.rpartition("/")[2])


def test_same_day_rerun_loads_failed_ids(lake, tmp_path):
    def outage_handler(url):
        movie_id = int(urlsplit(url).path.rpartition("/")[2])
        if movie_id == 0:
            raise TimeoutError
        return [(503, ""), (429, ""), (200, '{"id":'), (404, ""), (200, '{"id":5}')][
            movie_id - 1
        ]

    known_ids_df = make_df(
        lake.spark,
        schemas.KNOWN_IDS,
        [(movie_id, "daily_dump") for movie_id in range(6)],
    )
    lake.table(layout.BRONZE_IDS).append(known_ids_df)
    land(lake.landing.folder, "feed_pages", [])
    for hour, handler in ((9, outage_handler), (15, lambda url: (200, '{"id":1}'))):
        api_lake = replace(
            lake, api=make_logging_api(tmp_path / f"log-{hour}", handler)
        )
        details.load_details(api_lake, at(D1, hour))

    assert sorted(map(movie_in, (tmp_path / "log-15").read_text().split())) == [
        0,
        1,
        2,
        3,
    ]
    assert collect_sorted(lake.table(layout.BRONZE_DETAILS).read(), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    attempts = collect_sorted(
        lake.landing.read("detail_responses"), "movie_id", "attempt"
    )
    assert len(set(attempts)) == len(attempts) == 11


def test_interrupted_fetch_preserves_completed_batches(lake, tmp_path):
    log_file = tmp_path / "log"

    def failing_handler(url):
        if len(log_file.read_text().split()) > 20:
            raise RuntimeError("stopped")
        return 200, '{"id":1}'

    ids_df = lake.spark.range(35).toDF("movie_id")
    with pytest.raises(Exception, match="stopped"):
        api = replace(make_logging_api(log_file, failing_handler), ids_per_step=10)
        extract.land_details(replace(lake, api=api), ids_df, D1)
    assert lake.landing.read("detail_responses").count() == 20

    api = make_logging_api(tmp_path / "resumed", lambda url: (200, '{"id":1}'))
    extract.land_details(replace(lake, api=api), ids_df, D1)
    assert len((tmp_path / "resumed").read_text().split()) == 15
    assert collect_sorted(
        lake.landing.read("detail_responses"), "movie_id"
    ) == collect_sorted(ids_df)


def make_flaky_api(log_file, stop_after: int | None = None) -> Api:
    """Build a fake API that returns HTTP 200, 404, 500 or 429 based on the movie ID modulo 4."""

    def handler(url):
        if (
            stop_after is not None
            and len(set(log_file.read_text().split())) > stop_after
        ):
            raise RuntimeError("stopped")
        return [(200, '{"id":1}'), (404, ""), (500, ""), (429, "")][movie_in(url) % 4]

    return replace(make_logging_api(log_file, handler), ids_per_step=6, connections=1)


def test_restart_matches_uninterrupted_run_and_only_next_run_retries(lake, tmp_path):
    ids_df = lake.spark.range(16).toDF("movie_id")
    expected = []
    for first_attempt, requested_ids in (
        (1, range(16)),
        (3, [movie_id for movie_id in range(16) if movie_id % 4 > 1]),
    ):
        with pytest.raises(Exception, match="stopped"):
            failing_api = make_flaky_api(
                tmp_path / f"stopped-{first_attempt}", stop_after=6
            )
            extract.land_details(replace(lake, api=failing_api), ids_df, D1)
        log_file = tmp_path / f"restarted-{first_attempt}"
        extract.land_details(replace(lake, api=make_flaky_api(log_file)), ids_df, D1)

        assert len(set(log_file.read_text().split())) == len(requested_ids) - 6
        expected += [(movie_id, first_attempt) for movie_id in requested_ids]
        expected += [
            (movie_id, first_attempt + 1)
            for movie_id in requested_ids
            if movie_id % 4 == 3
        ]
        responses_df = lake.landing.read("detail_responses")
        assert collect_sorted(responses_df, "movie_id", "attempt") == sorted(expected)


def test_catalog_run_interrupted_after_fetch_resumes_without_refetching(
    lake, tmp_path, monkeypatch
):
    known_ids_df = make_df(
        lake.spark, schemas.KNOWN_IDS, [(0, "daily_dump"), (2, "daily_dump")]
    )
    lake.table(layout.BRONZE_IDS).append(known_ids_df)
    land(lake.landing.folder, "feed_pages", [])
    api_lake = replace(lake, api=make_flaky_api(tmp_path / "log"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalog, "refresh_silver", lambda *args: 1 / 0)
        catalog.run_catalog(api_lake, at(D1))
    catalog.run_catalog(api_lake, at(D1))
    assert sorted(map(movie_in, (tmp_path / "log").read_text().split())) == [0, 2]

    extract.land_details(api_lake, known_ids_df.select("id").toDF("movie_id"), D1)
    assert sorted(map(movie_in, (tmp_path / "log").read_text().split())) == [0, 2, 2]


def test_all_readers_distinguish_reruns_from_excess_attempts(lake, tmp_path):
    external_lake = replace(lake, landing_dir=str(tmp_path / "outside"))
    responses = [make_response(movie_id, http_status=500) for movie_id in (4, 5)] + [
        make_response(5, attempt=3)
    ]
    external_lake.landing.land(
        "detail_responses", make_df(lake.spark, schemas.DETAIL_RESPONSES, responses)
    )
    api_lake = replace(external_lake, api=make_flaky_api(tmp_path / "log"))
    extract.land_details(api_lake, lake.spark.range(4, 5).toDF("movie_id"), D1)

    for source in (api_lake, external_lake, external_lake.landing_dir):
        outcomes_df = documents.classify_requests(
            read_dataset(lake.spark, source, "detail_responses")
        )
        assert collect_sorted(outcomes_df, "movie_id", "outcome") == [
            (4, "ok"),
            (5, "failed"),
        ]


def test_extract_lands_error_responses_before_failing_on_outage(
    lake, tmp_path, monkeypatch
):
    def build_lake_with_failing_api(spark, options):
        configured_lake = build_lake(spark, options)
        assert configured_lake.api.connections == 2
        return replace(
            configured_lake,
            api=make_logging_api(tmp_path / "log", lambda url: (401, "{}")),
        )

    build_lake = cli._lake
    monkeypatch.setattr(cli, "_lake", build_lake_with_failing_api)
    (tmp_path / "wanted.csv").write_text(
        "owner_id,feed,region\n7,rated_tv,\n5,popular,BR\n"
    )
    command = ["extract", "--root", lake.root, "--api-url", BASE, "--connections", "2"]
    with pytest.raises(SystemExit, match="No whole pull of popular, rated_tv"):
        cli.main(
            [*command, "--subscriptions", str(tmp_path / "wanted.csv")], lake.spark
        )
    assert (
        collect_sorted(lake.landing.read("feed_pages"), "http_status") == [(401,)] * 55
    )


def test_export_is_downloaded_by_date_label(lake, tmp_path):
    (tmp_path / "ids_06_01_2025.json.gz").write_bytes(
        gzip.compress(b'{"id":1}\n{"id":2}\n')
    )
    urls = [f"{tmp_path.as_uri()}/ids_{{label}}.json.gz"]
    extract.land_export(lake, urls, D1)
    with pytest.raises(Exception, match="06_02_2025"):
        extract.land_export(lake, urls, D2)
    assert exports.list_export_days(lake.spark, lake.exports_dir) == [D1]
    lines_df = exports.read_exports(lake.spark, lake.exports_dir, [D1])
    assert collect_sorted(lines_df) == [(1, D1, '{"id":1}'), (1, D1, '{"id":2}')]

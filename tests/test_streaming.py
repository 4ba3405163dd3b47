from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelhouse.plans import daily
from reelhouse.plans.catalog import run_catalog
from reelhouse.session import run_concurrently
from reelhouse.sources import storage
from reelhouse.sources.archive import Archive
from reelhouse.streaming import catalog, lists, queries_sql, runner
from reelhouse.streaming.jobs import STREAM_JOBS
from tests.builders import (
    D1,
    D2,
    D3,
    at,
    data_files,
    land,
    make_page,
    make_response,
    collect_sorted,
    make_movie_version,
)
from tests.compare import assert_matches_sql
from tests.odd_archive import write_edge_case_archive


def ingest_and_process(lake, job, files_per_batch=1_000, **rows_by_dataset):
    """Land the rows, run the job until all available input is processed, and return its result."""
    for dataset, rows in rows_by_dataset.items():
        land(lake.landing.folder, dataset, rows)
    streams = [lake.landing.watch(dataset, files_per_batch) for dataset in job.datasets]
    runner.start(lake, job, streams).awaitTermination()
    return job.result(lake)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_reprocessing_written_but_uncommitted_batch_is_idempotent(lake, tmp_path, name):
    job = STREAM_JOBS[name]
    archive = Archive(lake.spark, str(tmp_path))
    write_edge_case_archive(tmp_path, seed=1)
    for dataset in job.datasets:
        archive.read(dataset).repartition(2).write.parquet(lake.landing.path(dataset))
    job.seed(lake, archive)

    def fail_after_merge(lake, batch_df, batch_id):
        job.merge(lake, batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        ingest_and_process(
            lake, replace(job, merge=fail_after_merge), files_per_batch=1
        )
    expected_sql = getattr(queries_sql, f"STREAM_{name.upper()}")
    assert_matches_sql(
        ingest_and_process(lake, job, files_per_batch=1), expected_sql, archive.folder
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_runs_multiple_batches_and_copies_input_only_when_too_few_files(
    lake, tmp_path, files
):
    for part in range(files):
        land(
            tmp_path,
            "movie_details",
            [make_movie_version(n, n, at(D1)) for n in range(part, 12, files)],
        )
    batch_sizes = []
    job = replace(
        catalog.DETAILS_UPSERT,
        merge=lambda _, batch_df, batch_id: batch_sizes.append(batch_df.count()),
    )
    runner.replay(lake, job, Archive(lake.spark, str(tmp_path)))
    assert batch_sizes == [4, 4, 4]
    assert lake.landing.has("movie_details") == (files == 1)


def test_late_arriving_older_version_does_not_overwrite_newer_version(lake):
    ingest_and_process(
        lake, catalog.DETAILS_UPSERT, movie_details=[make_movie_version(1, 1, at(D2))]
    )
    late_rows = [make_movie_version(2, 1, at(D1)), make_movie_version(3, 2, at(D1))]
    current_df = ingest_and_process(
        lake, catalog.DETAILS_UPSERT, movie_details=late_rows
    )
    assert collect_sorted(current_df, "id", "row_id") == [(1, 1), (2, 3)]


def test_pull_completion_is_emitted_once_when_first_page_arrives_last(lake):
    job = lists.PULL_COMPLETION
    assert (
        collect_sorted(
            ingest_and_process(
                lake, job, feed_pages=[make_page(2, [1], 2), make_page(3, [2], 2)]
            )
        )
        == []
    )
    for _ in range(2):
        completed_df = ingest_and_process(
            lake, job, feed_pages=[make_page(1, [3, 4], 2)]
        )
        assert collect_sorted(completed_df, "page_count", "entries") == [(2, 3)]


def test_response_can_arrive_before_its_change_notification(lake):
    job = catalog.CHANGES_ANSWERED
    initial_df = ingest_and_process(
        lake,
        job,
        feed_pages=[],
        detail_responses=[make_response(1, D2), make_response(2, D3)],
    )
    assert collect_sorted(initial_df) == []
    matches_df = ingest_and_process(
        lake, job, feed_pages=[make_page(1, [1, 2], feed="changes")]
    )
    assert collect_sorted(matches_df) == [(1, D1, D2), (2, D1, None)]


ROW_FACTORIES = {
    "details_upsert": lambda key, day: make_movie_version(key, key, at(day)),
    "new_ids": lambda key, day: (1, day, f'{{"id":{key}}}'),
    "registry": lambda key, day: make_page(1, [key], owner=key, run=at(day)),
    "list_state": lambda key, day: (1, "rated_tv", key, None, "title", 7.0, day),
}


@pytest.mark.parametrize("name", ROW_FACTORIES)
def test_small_batch_appends_without_rewriting_large_state(lake, name):
    job = STREAM_JOBS[name]
    make_row = ROW_FACTORIES[name]
    (dataset,) = job.datasets
    ingest_and_process(
        lake, job, **{dataset: [make_row(key, D1) for key in range(10_000)]}
    )
    before = data_files(f"{lake.root}/live")
    result_df = ingest_and_process(
        lake, job, **{dataset: [make_row(key, D2) for key in range(9_975, 10_025)]}
    )
    after = data_files(f"{lake.root}/live")
    assert (
        before <= after
        and sum(pq.read_metadata(file).num_rows for file in after - before) == 50
    )
    assert result_df.count() == 10_025


def test_state_is_compacted_when_recent_data_exceeds_compacted_size(lake):
    job = catalog.DETAILS_UPSERT
    ingest_and_process(lake, job, movie_details=[make_movie_version(1, 1, at(D1))])
    ingest_and_process(
        lake,
        job,
        movie_details=[make_movie_version(key, key, at(D2)) for key in range(500)],
    )
    state_table = catalog.CURRENT_MOVIES.table(lake)
    assert state_table.partitions() == ["compacted"]
    assert collect_sorted(state_table.read(), "id", "updated_date") == [
        (key, at(D2)) for key in range(500)
    ]


@pytest.mark.parametrize("name", ["details_upsert", "new_ids"])
def test_snapshot_stays_readable_across_one_compaction_and_adjacent_batches(
    lake, tmp_path, name
):
    job = STREAM_JOBS[name]
    make_row = ROW_FACTORIES[name]
    state = catalog.MOVIE_IDS if name == "new_ids" else catalog.CURRENT_MOVIES
    land(tmp_path, "known_ids", [(-1, "daily_dump", at(D1))])
    job.seed(lake, Archive(lake.spark, str(tmp_path)))

    def process_batch(keys: range):
        return ingest_and_process(
            lake, job, **{job.datasets[0]: [make_row(key, D2) for key in keys]}
        )

    snapshot_df = process_batch(range(1))
    process_batch(range(5_000))
    assert state.table(lake).partitions() == ["compacted"]
    newer_df = process_batch(range(5_000, 5_001))
    seed_rows = [(-1,)] if name == "new_ids" else []
    assert collect_sorted(snapshot_df, "id") == [*seed_rows, (0,)]

    state.compact(lake)
    assert not any(
        storage.exists(lake.spark, file) for file in snapshot_df.inputFiles()
    )
    assert newer_df.count() == job.result(lake).count() == 5_001 + len(seed_rows)


def test_all_streams_start_on_empty_lake_and_process_new_data(lake, tmp_path):
    archive = Archive(lake.spark, str(tmp_path))
    write_edge_case_archive(tmp_path, seed=3)
    queries = {
        name: runner.start_live_stream(lake, job, "1 second")
        for name, job in STREAM_JOBS.items()
    }

    def assert_stream_result(name: str) -> None:
        queries[name].processAllAvailable()
        expected_sql = getattr(queries_sql, f"STREAM_{name.upper()}")
        assert_matches_sql(STREAM_JOBS[name].result(lake), expected_sql, archive.folder)

    try:
        for name, job in STREAM_JOBS.items():
            queries[name].processAllAvailable()
            job.seed(lake, archive)
        for dataset in {
            dataset for job in STREAM_JOBS.values() for dataset in job.datasets
        }:
            lake.landing.land(dataset, archive.read(dataset))
        run_concurrently(
            lake.spark, *[partial(assert_stream_result, name) for name in queries]
        )
    finally:
        for query in queries.values():
            query.stop()


def test_streams_consume_daily_job_output(lake):
    popular_page = make_page(1, [{"id": 7, "popularity": 2.5}], feed="popular")
    land(
        lake.landing.folder,
        "feed_pages",
        [make_page(1, [7]), make_page(1, [7], feed="changes"), popular_page],
    )
    land(lake.landing.folder, "detail_responses", [make_response(7)])
    run_catalog(lake, at(D1, 9))
    daily.run_day(lake, D1, ["bronze_popular", "bronze_favorite_movies"])
    for name in ("details_upsert", "list_state", "popularity_daily"):
        runner.start_live_stream(lake, STREAM_JOBS[name]).awaitTermination()
        assert collect_sorted(STREAM_JOBS[name].result(lake), "id") == [(7,)]

"""Tests for snapshot isolation in versioned tables and for which files each write affects."""

import json
import threading
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelhouse.cli import main
from reelhouse.plans import catalog, layout
from reelhouse.session import in_background, run_concurrently
from reelhouse.sources import schemas, storage, versions
from reelhouse.sources.tables import SEMICOLON_CSV, TableSpec, by_date
from reelhouse.sources.versioned_tables import VersionedTable
from reelhouse.sources.versions import ConcurrentWriteError, open_table
from reelhouse.streaming.state import StateTable
from tests.builders import (
    D1,
    D2,
    D3,
    at,
    current_files,
    data_files,
    make_df,
    collect_sorted,
    make_movie_version,
)

COLUMNS = {"id": "bigint", "name": "string", "loaded": "date"}
DAILY = TableSpec("odd name/daily", COLUMNS, by_date("loaded"), ["id"], versioned=True)
FLAT_CSV = TableSpec("flat", COLUMNS, format=SEMICOLON_CSV, versioned=True)


@pytest.fixture
def rows(spark):
    def make_rows(ids: range, name: str = "old", day=D1):
        ids_df = spark.range(ids.start, ids.stop, numPartitions=1)
        return ids_df.withColumns({"name": F.lit(name), "loaded": F.lit(day)})

    return make_rows


@pytest.fixture
def next_application(monkeypatch):
    """Return a callable that resets file ownership tracking to simulate a new application."""
    return lambda: monkeypatch.setattr(storage, "_own_files", set())


def read_table(lake, spec=DAILY):
    return open_table(lake.spark, lake.root, spec.name)


@pytest.mark.parametrize("spec", [DAILY, FLAT_CSV], ids=["parquet", "csv"])
def test_replace_writes_once_and_keeps_previous_version_readable(
    lake, rows, monkeypatch, spec
):
    table = lake.table(spec)
    save_calls = []
    original_save = DataFrameWriter.save
    with pytest.raises(FileNotFoundError):
        read_table(lake, spec)
    table.replace(rows(range(2)))
    snapshot_df = read_table(lake, spec)
    initial_files = current_files(table)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda *args: save_calls.append(original_save(*args))
    )
    table.replace(rows(range(1), "new", D2))
    assert len(save_calls) == 1
    assert collect_sorted(snapshot_df) == [(0, "old", D1), (1, "old", D1)]
    assert collect_sorted(read_table(lake, spec)) == [(0, "new", D2)]

    table.replace(table.empty())
    assert (
        read_table(lake, spec).dtypes == snapshot_df.dtypes
        and collect_sorted(read_table(lake, spec)) == []
    )
    assert initial_files.isdisjoint(data_files(table.path))


@pytest.mark.parametrize("spec", [DAILY, FLAT_CSV], ids=["parquet", "csv"])
def test_snapshot_stays_readable_across_writes_within_grace_period(
    lake, rows, monkeypatch, spec
):
    def set_clock(minute: int) -> None:
        monkeypatch.setattr(versions, "time", lambda: 60.0 * minute)

    table_with_grace = replace(lake, reader_grace=timedelta(hours=1)).table(spec)
    table = lake.table(spec)
    set_clock(0)
    table_with_grace.replace(rows(range(2)))
    snapshot_df = read_table(lake, spec)
    initial_files = current_files(table_with_grace)
    table_with_grace.replace(rows(range(3), "second"))

    set_clock(59)
    table.upsert(rows(range(3), "third"), ["id"])
    for name in ("fourth", "fifth"):
        table.replace(rows(range(1), name))
    assert collect_sorted(snapshot_df) == [(0, "old", D1), (1, "old", D1)]
    assert not table.versions.unused_files()

    set_clock(60)
    table.append(rows(range(1, 2), "sixth"))
    assert (
        initial_files.isdisjoint(data_files(table.path))
        and not table.versions.newest().held_until
    )
    assert collect_sorted(read_table(lake, spec), "name") == [("fifth",), ("sixth",)]


def test_stream_state_snapshot_stays_readable_across_compactions_within_grace_period(
    lake, rows
):
    lake = replace(lake, reader_grace=timedelta(hours=1))
    state = StateTable("state", COLUMNS, lambda df: df.distinct())
    state.add(lake, rows(range(1)))
    snapshot_df = state.read(lake)
    for key in range(1, 4):
        state.add(lake, rows(range(key, key + 1)))
        state.compact(lake)
    assert (
        collect_sorted(snapshot_df) == [(0, "old", D1)]
        and state.read(lake).count() == 4
    )


def test_non_spark_reader_never_sees_partial_writes(lake, rows):
    def make_snapshot(name: str):
        return rows(range(3), name).union(rows(range(3, 6), name, D2))

    table = lake.table(DAILY)
    done = threading.Event()
    seen = set()
    table.replace(make_snapshot("a"))

    def poll_table() -> None:
        while True:
            is_final_poll = done.wait(0.002)
            manifest = json.loads(
                max(Path(table.path, "_versions").glob("*.json")).read_text()
            )
            arrow_tables = [
                pq.ParquetFile(Path(lake.root, path)).read()
                for path in manifest["files"]
            ]
            seen.add(
                "".join(
                    name
                    for arrow_table in arrow_tables
                    for name in arrow_table["name"].to_pylist()
                )
            )
            if is_final_poll:
                return

    with in_background(lake.spark, poll_table):
        try:
            table.replace(make_snapshot("b"))
            table.upsert(make_snapshot("c"), ["id"])
        finally:
            done.set()
    assert seen == {"aaaaaa", "bbbbbb", "cccccc"}


def test_replace_across_applications_reuses_three_folders_and_overwrites_aborted_write(
    lake, rows, next_application, monkeypatch
):
    table = lake.table(DAILY)
    for run_index in range(4):
        next_application()
        table.replace(rows(range(run_index + 1)), shuffle=False)
    with monkeypatch.context() as patch, pytest.raises(
        ZeroDivisionError
    ), table.revision():
        patch.setattr(storage, "remove_own", lambda *args: None)
        table.replace(rows(range(9), "killed", D3), shuffle=False)
        raise ZeroDivisionError
    assert read_table(lake).count() == 4 and list(
        Path(table.path).rglob("day=2025-06-03")
    )

    next_application()
    table.replace(rows(range(5)), shuffle=False)
    assert read_table(lake).count() == 5 and not list(
        Path(table.path).rglob("day=2025-06-03")
    )
    assert len(data_files(table.path)) == 3


@pytest.mark.parametrize("large", [False, True], ids=["tiny files", "large files"])
def test_merge_rewrites_only_files_with_matching_keys(lake, rows, settings, large):
    settings({"spark.sql.files.maxRecordsPerFile": "10"})
    settings({"spark.sql.files.openCostInBytes": "100"} if large else {})
    table, expected = lake.table(DAILY), {key: ("old", D1) for key in range(50)}
    table.append(rows(range(50)))
    files = {
        pq.read_table(file)["id"][0].as_py() // 10: file
        for file in current_files(table)
    }

    def get_unchanged_file_indices() -> set[int]:
        return {index for index, file in files.items() if file in current_files(table)}

    table.update(rows(range(3, 4), "updated").drop("loaded"), ["id"])
    assert get_unchanged_file_indices() == {1, 2, 3, 4}
    table.upsert(rows(range(49, 51), "moved", D2), ["id"])
    assert get_unchanged_file_indices() == {1, 2, 3}
    table.delete(lake.spark.range(10, 20))
    assert get_unchanged_file_indices() == {2, 3}

    expected |= {3: ("updated", D1), 49: ("moved", D2), 50: ("moved", D2)}
    assert collect_sorted(read_table(lake)) == [
        (key, *row) for key, row in expected.items() if key // 10 != 1
    ]


def test_update_inserts_new_rows_in_same_write_and_initial_load_rejects_duplicate_keys(
    lake, rows
):
    table = lake.table(DAILY)
    with pytest.raises(Exception, match="repeats the key"):
        table.upsert(rows(range(1)).union(rows(range(1))), ["id"])
    assert not data_files(table.path)
    table.update(rows(range(0)).drop("loaded"), ["id"], new=rows(range(2)))
    table.update(
        rows(range(1), "new").drop("loaded"), ["id"], new=rows(range(2, 3), "new", D2)
    )
    assert collect_sorted(read_table(lake)) == [
        (0, "new", D1),
        (1, "old", D1),
        (2, "new", D2),
    ]
    assert len({file.parent.parent for file in current_files(table)}) == 1


def test_upsert_is_correct_when_keys_exceed_broadcast_limit(
    lake, rows, settings, monkeypatch
):
    monkeypatch.setattr("reelhouse.sources.tables._MAX_BROADCAST_KEYS", 0)
    settings({"spark.sql.files.openCostInBytes": "100"})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = lake.table(DAILY)
    table.append(rows(range(40)))
    table.upsert(rows(range(1), "new"), ["id"])
    assert collect_sorted(table.read(), "name") == [("new",)] + [("old",)] * 39
    assert len(table.files()) == 1


def test_compaction_rewrites_only_small_files_in_partitions_reaching_min_files(
    lake, rows
):
    table = lake.table(DAILY)
    table.append(rows(range(10, 20_000)).union(rows(range(5, 6), day=D2)))
    ineligible_files = current_files(table)
    appends = [
        lambda n=n: lake.table(DAILY).append(rows(range(n, n + 1))) for n in range(3)
    ]
    run_concurrently(lake.spark, *appends)
    snapshot_df = read_table(lake)
    base_version = table.versions.newest().number

    for min_files in (4, 3, 2):
        table.compact(min_files, small_bytes=10_000)
    (compacted_file,) = current_files(table) - ineligible_files
    assert pq.read_table(compacted_file)["id"].to_pylist() == [0, 1, 2]
    assert (
        ineligible_files < current_files(table)
        and table.versions.newest().number == base_version + 1
    )
    assert collect_sorted(snapshot_df) == collect_sorted(read_table(lake))


def test_silver_refresh_commits_one_version_and_retains_only_last_two(
    lake, monkeypatch
):
    def run_refresh(*bronze_rows) -> set[Path]:
        bronze_df = make_df(lake.spark, schemas.MOVIE_DETAILS, bronze_rows)
        catalog.refresh_silver(lake, bronze=bronze_df, compact_from=2)
        return current_files(silver)

    silver = lake.table(layout.SILVER_DETAILS)
    first_files = run_refresh(make_movie_version(1, 1, at(D1, 1)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "compact", lambda *args: 1 / 0)
        run_refresh(make_movie_version(2, 2, at(D1, 2)))
    assert current_files(silver) == data_files(silver.path) == first_files

    second_files = run_refresh(make_movie_version(2, 2, at(D1, 2)))
    third_files = run_refresh(make_movie_version(3, 3, at(D1, 3)))
    assert (
        len(third_files) == 1 and data_files(silver.path) == second_files | third_files
    )
    assert collect_sorted(read_table(lake, silver.spec), "id") == [(1,), (2,), (3,)]


def test_draft_writes_are_readable_and_all_rolled_back_on_error(lake, rows):
    for spec in (DAILY, FLAT_CSV):
        lake.table(spec).replace(rows(range(1)))
    with pytest.raises(ValueError, match="14 rows"), lake.drafting(
        DAILY, FLAT_CSV
    ) as draft:
        for spec in (DAILY, FLAT_CSV):
            draft.table(spec).replace(rows(range(7)))
        uncommitted_df = draft.table(DAILY).read().union(draft.table(FLAT_CSV).read())
        raise ValueError(f"{uncommitted_df.count()} rows")
    assert (
        read_table(lake).union(read_table(lake, FLAT_CSV)).count()
        == len(data_files(lake.root))
        == 2
    )


def test_stale_writer_raises_conflict_before_writing(lake, rows):
    with pytest.raises(ConcurrentWriteError), lake.table(
        DAILY
    ).revision() as stale_writer:
        lake.table(DAILY).replace(rows(range(1), "quick"))
        stale_writer.replace(rows(range(1), "slow"))
    assert collect_sorted(read_table(lake), "name") == [("quick",)]


def test_unversioned_table_is_migrated_and_legacy_files_are_listed_but_not_deleted(
    lake, tmp_path
):
    spec = layout.GOLD_POPULAR
    unversioned = lake.table(replace(spec, versioned=False))
    table = lake.table(spec)
    for target, movie_id, day in (
        (unversioned, 1, D1),
        (unversioned, 2, D1),
        (table, 3, D2),
    ):
        target.append(
            make_df(lake.spark, spec.columns, [(5, movie_id, None, None, day)])
        )
    assert collect_sorted(table.view(), "id", "day") == [(1, D1), (2, D1), (3, D2)]
    legacy_files = current_files(table, str(D1))

    def run_cli(*command: str):
        output_path = str(tmp_path / command[0])
        main([*command, "--root", lake.root, "--output", output_path], lake.spark)
        return lake.spark.read.parquet(output_path)

    main(["compact", "--root", lake.root], lake.spark)
    assert (
        collect_sorted(run_cli("read", spec.name), "id") == [(1,), (2,), (3,)]
        and len(table.files()) == 2
    )
    table.clear()
    assert {
        Path(path) for (path,) in collect_sorted(run_cli("unused-files"), "path")
    } == legacy_files
    assert legacy_files < data_files(table.path)

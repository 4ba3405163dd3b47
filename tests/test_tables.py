import itertools
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelhouse.sources import storage
from reelhouse.sources.tables import SEMICOLON_CSV, TableSpec, by_date
from tests.builders import (
    D1,
    D2,
    D3,
    current_files,
    data_files,
    make_df,
    collect_sorted,
)

COLUMNS = {"id": "bigint", "name": "string", "loaded": "date"}
DAILY = TableSpec("daily", COLUMNS, by_date("loaded"), cluster_by=["id"])
VERSIONED = replace(DAILY, name="versioned", versioned=True)
FLAT_CSV = TableSpec("flat", COLUMNS, format=SEMICOLON_CSV, versioned=True)

parametrize_table_specs = pytest.mark.parametrize(
    "spec", [DAILY, VERSIONED], ids=lambda spec: spec.name
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, COLUMNS, values)


def inject_task_failure(df):
    return df.withColumn("name", F.raise_error(F.lit("task lost")).cast("string"))


@parametrize_table_specs
def test_missing_table_raises_and_new_table_is_empty(lake, rows, spec):
    table = lake.table(spec)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read()
    assert table.read_or_empty().dtypes == table.open().read().dtypes
    table.append(rows((1, "a", D1)))
    assert table.open().read().count() == 1


@parametrize_table_specs
def test_rows_are_partitioned_and_clustered(lake, rows, spec):
    table = lake.table(spec)
    table.append(rows((3, "c", D1), (1, "a", D1), (2, "b", D1), (4, "d", None)))
    (file,) = (
        path for path in data_files(table.path) if path.parent.name == "day=2025-06-01"
    )
    assert pq.read_table(file)["id"].to_pylist() == [1, 2, 3]
    assert collect_sorted(table.read(table.partitions_of(rows((9, "", None))))) == [
        (4, "d", None)
    ]
    assert table.read(["2025-06-02"]).isEmpty()


@parametrize_table_specs
def test_rows_with_constant_partition_value_are_clustered(lake, rows, spec):
    table = lake.table(spec)
    df = rows(*[(key, "a", None) for key in range(50, 0, -1)]).withColumn(
        "loaded", F.lit(D1)
    )
    table.insert_new(df, ["id"], ["2025-06-01"])
    (file,) = data_files(table.path)
    assert pq.read_table(file)["id"].to_pylist() == list(range(1, 51))


def test_replace_drops_old_partitions(lake, rows, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = lake.table(VERSIONED)
    table.replace(rows((1, "a", D1)))
    table.replace(rows((2, "b", D2)))
    assert table.partitions() == ["2025-06-02"]


@parametrize_table_specs
def test_insert_new_does_not_modify_existing_rows(lake, rows, spec):
    table = lake.table(spec)
    table.append(rows((1, "a", D1)))
    for _ in range(2):
        table.insert_new(rows((1, "b", D2), (2, "b", D2)), ["id"])
    assert collect_sorted(table.read()) == [(1, "a", D1), (2, "b", D2)]


def test_append_does_not_commit_files_from_interrupted_write(lake, rows):
    table = lake.table(DAILY)
    task_output_dir = (
        f"{table.path}/_temporary/0/task_202506010400_0001_m_000000/day=2025-06-01"
    )
    rows((1, "a", D1)).write.parquet(task_output_dir)
    table.insert_new(rows((1, "a", D1)), ["id"])
    assert collect_sorted(table.read()) == [(1, "a", D1)]


def test_partition_is_recovered_after_interrupted_swap(lake, rows):
    table = lake.table(DAILY)
    table.append(rows((2, "old", D2)))
    staging_spec = replace(DAILY, name=f"{DAILY.name}/.spark-staging-killed")
    lake.table(staging_spec).append(rows((1, "new", D1), (2, "new", D2)))
    assert collect_sorted(table.open().read()) == [(1, "new", D1), (2, "old", D2)]


def test_upsert_overwrites_with_nulls_and_rewrites_only_changed_partitions(lake, rows):
    table = lake.table(VERSIONED)
    table.append(rows((1, "a", D1), (2, "b", D2), (3, "c", D2)))
    unchanged_files = current_files(table, "2025-06-01")
    table.upsert(rows((2, None, D2), (4, "d", D3)), ["id"])
    assert collect_sorted(table.read()) == [
        (1, "a", D1),
        (2, None, D2),
        (3, "c", D2),
        (4, "d", D3),
    ]
    assert unchanged_files and unchanged_files <= current_files(table)


def test_repeated_merges_do_not_accumulate_small_files(lake, rows):
    table = lake.table(VERSIONED)
    table.append(rows((1, "a", D1), (2, "a", D1), (3, "a", D1)))
    table.upsert(rows((1, "b", D1)), ["id"])
    table.update(rows((2, "b", D1)).drop("loaded"), ["id"])
    assert len(current_files(table)) == 1 and not table.versions.unused_files()
    with pytest.raises(Exception, match="repeats the key"):
        table.update(rows((3, "b", D1), (3, "c", D1)).drop("loaded"), ["id"])
    assert collect_sorted(table.read(), "name") == [("a",), ("b",), ("b",)]


def test_upsert_removes_moved_row_from_old_partition(lake, rows):
    table = lake.table(VERSIONED)
    table.append(rows((1, "a", D1)))
    table.upsert(rows((1, "b", D2)), ["id"])
    assert collect_sorted(table.read()) == [(1, "b", D2)]


def test_update_changes_every_matched_row_but_only_the_given_columns(lake, rows):
    table = lake.table(VERSIONED)
    table.append(rows((1, "a", D1), (1, "b", D2), (None, "c", D1), (2, "d", D3)))
    unchanged_files = current_files(table, "2025-06-03")
    updates_df = rows((1, None, D3), (9, "unmatched", D3))
    table.update(updates_df.drop("loaded"), ["id"])
    assert collect_sorted(table.read()) == [
        (None, "c", D1),
        (1, None, D1),
        (1, None, D2),
        (2, "d", D3),
    ]
    assert unchanged_files and unchanged_files <= current_files(table)
    with pytest.raises(ValueError, match="use upsert"):
        table.update(updates_df, ["id"])


def test_task_retry_during_write_does_not_duplicate_rows(lake, settings):
    def fail_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost")
            yield batch

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    for spec, method_name in ((DAILY, "replace_partitions"), (FLAT_CSV, "replace")):
        table = lake.table(spec)
        ids_df = lake.spark.range(100, numPartitions=1)
        table.append(ids_df.withColumns({"name": F.lit("a"), "loaded": F.lit(D1)}))
        stored_df = table.read()
        getattr(table, method_name)(
            stored_df.mapInArrow(fail_on_first_attempt, stored_df.schema)
        )
        assert collect_sorted(table.read(), "id") == collect_sorted(ids_df)


def test_empty_or_failed_upsert_leaves_files_unchanged(lake, rows):
    table = lake.table(VERSIONED)
    table.append(rows((1, "a", D1)))
    before = data_files(table.path)
    table.upsert(rows(), ["id"])
    with pytest.raises(Exception, match="task lost"):
        table.upsert(inject_task_failure(table.read()), ["id"])
    with pytest.raises(Exception, match="repeats the key"):
        table.upsert(rows((1, "b", D1), (1, "c", D1)), ["id"])
    assert data_files(table.path) == before


def test_csv_round_trips_special_characters(lake, rows):
    special_chars = ['"', ";", "\n", "\r", "\\", " ", "\t", "#", "ç", "\ufeff"]
    texts = [
        None,
        "null",
        *special_chars,
        *map("".join, itertools.product(special_chars, repeat=3)),
    ]
    expected = [(row_id, text, None) for row_id, text in enumerate(texts)]
    table = lake.table(FLAT_CSV)
    table.replace(rows(*expected))
    assert collect_sorted(table.read()) == expected


@pytest.mark.parametrize("spec", [FLAT_CSV, VERSIONED], ids=lambda spec: spec.name)
def test_replace_failure_before_commit_preserves_table_and_leaves_no_orphan_files(
    lake, rows, spec
):
    table = lake.table(spec)
    table.replace(rows((1, "a", D1)))
    with pytest.raises(Exception, match="task lost"):
        table.replace(inject_task_failure(table.read()))
    assert collect_sorted(table.read()) == [(1, "a", D1)]
    assert storage.list_children(lake.spark, lake.root) == [spec.name]
    assert not table.versions.unused_files()


@pytest.mark.parametrize("spec", [FLAT_CSV, VERSIONED], ids=lambda spec: spec.name)
@pytest.mark.parametrize("renamed", [False, True])
def test_replace_is_atomic_on_failure_during_commit(
    lake, rows, monkeypatch, spec, renamed
):
    def failing_move(*args):
        if renamed:
            original_move(*args)
        raise OSError("no answer")

    table = lake.table(spec)
    original_move = storage.move
    table.replace(rows((1, "a", D1)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="no answer"):
        patch.setattr(storage, "move", failing_move)
        table.replace(table.read().union(rows((2, "b", D2))))
    expected = [(1,), (2,)] if renamed else [(1,)]
    assert (
        collect_sorted(table.read_or_empty(), "id")
        == collect_sorted(table.view(), "id")
        == expected
    )

    table.append(rows((3, "c", D3)))
    assert collect_sorted(table.view(), "id") == [*expected, (3,)]
    assert not table.versions.unused_files()


def test_staging_uses_shared_folder_and_cleans_up_only_its_own_files(spark, rows):
    source_df = storage.materialize(rows((1, "a", D1)))
    with pytest.raises(ZeroDivisionError), storage.staged(source_df) as staged_df:
        staged_file = staged_df.inputFiles()[0]
        raise ZeroDivisionError
    assert storage.shared_folder(spark).removeprefix("file:") in staged_file
    assert not storage.exists(spark, staged_file)
    assert source_df.count() == 1

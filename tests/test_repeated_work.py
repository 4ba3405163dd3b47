"""Loads and merges avoid repeating expensive work. All rows and malformed inputs are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelhouse.sources import exports, json_text, versioned_tables
from reelhouse.sources.tables import SEMICOLON_CSV, TableSpec, by_date
from tests.builders import D1, D2, make_df

COLUMNS = {"id": "bigint", "name": "string", "on": "date"}
MERGED = TableSpec("merged", COLUMNS, by_date("on"), ["id"], versioned=True)


@pytest.mark.parametrize("change", ["upsert", "update"])
def test_large_merge_evaluates_source_once_and_splits_large_partition(
    lake, settings, monkeypatch, change
):
    monkeypatch.setattr(versioned_tables, "_SMALL_MERGE_KEYS", 0)
    table = lake.table(MERGED)
    udf_calls = lake.spark.sparkContext.accumulator(0)
    table.append(
        lake.spark.range(6_000).withColumns({"name": F.lit("old"), "on": F.lit(D1)})
    )
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"})
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})

    @F.udf("string")
    def make_name(row_id):
        udf_calls.add(1)
        return f"new {row_id}"

    updates_df = lake.spark.range(0, 6_000, 2, 4).withColumn("name", make_name("id"))
    day = D2 if change == "upsert" else D1
    getattr(table, change)(
        updates_df.withColumn("on", F.lit(D2)) if day == D2 else updates_df, ["id"]
    )
    assert udf_calls.value == 3_000
    assert len(table.files([day.isoformat()])) > 1
    expected = [(n, "old", D1) if n % 2 else (n, f"new {n}", day) for n in range(6_000)]
    assert sorted(map(tuple, table.read().collect())) == expected


def parse_ids(spark, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    parsed_df = json_text.with_json_object(df, "value", F.col("text"), {"id": "bigint"})
    return dict(
        parsed_df.where(F.col("value").isNotNull()).select("text", "value.id").collect()
    )


def test_unambiguous_json_object_is_parsed_once(spark, monkeypatch):
    second_parse = F.raise_error("Parsed again").cast("boolean")
    monkeypatch.setattr(json_text, "_is_one_element", lambda text: second_parse)
    ids_by_text = {
        '{"adult":false,"id":1}': 1,
        '{"results":[{"id":8},{"id":9}],"id":2}': 2,
    }
    assert parse_ids(spark, ids_by_text) == ids_by_text


def test_trailing_field_after_json_object_is_rejected_regardless_of_whitespace(spark):
    whitespace = ["", " ", "\t", "\n", "\r", " \r\n\t"]
    trailing = [
        f'{{"id":1}}{before},{after}"x":2'
        for before in whitespace
        for after in whitespace
    ]
    valid = {'{"x":{"y":1} , "id":3}': 3, '{"x":"},","id":4}': 4}
    assert parse_ids(spark, [*trailing, '{"id":1}}', '{"id":1},', *valid]) == valid


@pytest.mark.parametrize("source", ["table", "export"])
def test_partition_discovery_tasks_are_capped_at_default_parallelism(
    lake, settings, source
):
    spark, sc = lake.spark, lake.spark.sparkContext
    settings({"spark.sql.sources.parallelPartitionDiscovery.threshold": "2"})
    table = lake.table(TableSpec("listed", COLUMNS))
    num_partitions = 5 * sc.defaultParallelism
    base_path = (
        table.path
        if source == "table"
        else f"{lake.exports_dir}/label={exports.label(D1)}"
    )
    for file_id in range(num_partitions):
        (partition_dir := Path(base_path, f"file_id={file_id}")).mkdir(parents=True)
        (partition_dir / "part").write_text("{}\n")
    original_conf = spark.conf.getAll
    job_group = f"listing of {base_path}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        if source == "table":
            table.read()
        else:
            exports.read_exports(spark, lake.exports_dir, [D1])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(job_group)
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
    assert spark.conf.getAll == original_conf


def test_csv_round_trips_edge_case_dates_and_fails_on_invalid_date(lake):
    table = lake.table(
        TableSpec("dates", {"id": "bigint", "on": "date"}, format=SEMICOLON_CSV)
    )
    dates = [
        "0001-01-01",
        "1582-10-10",
        "2024-02-29",
        "9999-12-31",
        "+10000-01-01",
        None,
    ]
    table.append(
        make_df(lake.spark, {"id": "bigint", "on": "string"}, list(enumerate(dates)))
    )
    stored_rows = table.read().select("id", F.col("on").cast("string")).collect()
    assert dict(stored_rows) == dict(enumerate(dates))
    Path(table.path, "by hand.csv").write_text("id;on\n7;2025-02-30\n")
    with pytest.raises(Exception, match="2025-02-30"):
        table.read().collect()

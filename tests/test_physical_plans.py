"""Test the Spark physical plan properties that the library relies on at scale."""

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.analytics import dashboard, queries
from reelhouse.operators.history import latest_per_key, since_high_watermark
from reelhouse.operators.joins import lookup_join
from reelhouse.plans import catalog, daily, layout, lists
from reelhouse.plans.lake import Lake
from reelhouse.sources import feeds, pages, schemas
from reelhouse.sources.archive import Archive
from reelhouse.sources.tables import TableSpec, by_date
from tests.builders import (
    D1,
    D2,
    at,
    data_files,
    files_per_partition,
    make_df,
    land,
    make_page,
)


@pytest.fixture
def archive(spark, data_root) -> Archive:
    return Archive(spark, str(data_root / "sf0.001"))


@pytest.fixture
def as_if_large(settings):
    """Disable auto-broadcast and lower size thresholds so Spark plans small inputs like large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.files.openCostInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which one third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(90_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_against_aggregate_uses_skew_join(as_if_large, skewed, how):
    assert "skew=true" in executed_plan(
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"], how)
    )


def test_latest_per_key_applies_window_group_limit_before_shuffle(skewed):
    plan = executed_plan(latest_per_key(skewed, ["key"], ["value"]))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* 1, Partial", plan
    )


def test_skewed_partition_is_written_by_multiple_tasks(as_if_large, lake, skewed):
    table = lake.table(
        TableSpec("skewed", {"value": "bigint", "on": "date"}, by_date("on"))
    )
    table.append(
        skewed.withColumn(
            "on", F.when(F.col("key") == 1, F.lit(D1)).otherwise(F.lit(D2))
        )
    )
    file_counts = files_per_partition(table.path)
    assert file_counts["day=2025-06-01"] == 1 and file_counts["day=2025-06-02"] > 1


def test_files_in_large_partition_have_disjoint_id_ranges(as_if_large, lake, skewed):
    fact_table = lake.table(layout.GOLD_FACT_MOVIE)
    measures = dict.fromkeys(["votos", "media_votos", "popularidade"], F.col("key"))
    catalog.append_facts(
        lake, at(D1), skewed.withColumns({"id": F.col("value"), **measures})
    )
    ids_per_file = sorted(
        pq.read_table(file)["id"].to_pylist() for file in data_files(fact_table.path)
    )
    assert len(ids_per_file) > 3 and all(
        low[-1] < high[0] for low, high in pairwise(ids_per_file)
    )
    assert all(ids == sorted(ids) for ids in ids_per_file)


@pytest.mark.parametrize("change", ["upsert", "update"])
def test_merge_shuffles_only_changed_rows(
    as_if_large, lake, skewed, monkeypatch, change
):
    columns = {"value": "bigint", "key": "bigint", "on": "date"}
    table = lake.table(
        TableSpec("merged", columns, by_date("on"), ["value"], versioned=True)
    )
    table.append(skewed.withColumn("on", F.lit(D1)))
    plans = []
    monkeypatch.setattr(
        table, "_write", lambda df, **_: plans.append(executed_plan(df))
    )
    updates_df = skewed.where("key = 1").withColumn("on", F.lit(D1))
    getattr(table, change)(
        updates_df if change == "upsert" else updates_df.drop("on"), ["value"]
    )
    _, unchanged_rows_plan = re.split(
        r"\n {3,6}\+- ", plans[0].partition("Union")[2], maxsplit=1
    )
    plan_above_scan = unchanged_rows_plan.partition("FileScan")[0]
    assert "LeftAnti" in plan_above_scan and "Exchange" not in plan_above_scan
    assert all(file.stat().st_size > 1024 for file in data_files(table.path))


def test_day_filter_prunes_partitions_for_views_and_snapshots(lake, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    land(
        lake.landing.folder,
        "feed_pages",
        [make_page(1, [1]), make_page(1, [2], run=at(D2))],
    )
    lists.load_list(lake, feeds.FAVORITE_MOVIES)
    silver_df = make_df(lake.spark, layout.GOLD_FACT_MOVIE.columns, [(1,)])
    for day in (D1, D2):
        catalog.append_facts(lake, at(day), silver_df)
    daily.create_views(lake)
    for df, partition_value in (
        (
            lake.spark.sql("SELECT id FROM gold_fact_movie WHERE day = '2025-06-02'"),
            "2025-06-02",
        ),
        (dashboard.build_period_report(lake, D2, D2), "2025-06-02"),
        (lists.read_snapshots(lake, (D2, D2)), "20250602"),
    ):
        (partition_filters,) = re.findall(
            r"PartitionFilters: \[(.*?)\]", executed_plan(df)
        )
        assert partition_value in partition_filters and df.count() == 1


def test_report_prunes_unused_columns(archive):
    plan = executed_plan(queries.report_top_profit(archive.spark, archive.folder))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\w+", "", scanned_columns)
        == "row_id,id,budget,revenue,title,updated_date"
    )
    assert "TakeOrderedAndProject" in plan


def test_page_feed_and_day_filters_are_pushed_down_to_single_scan(
    archive, settings, tmp_path
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    pages_df = Lake(archive.spark, str(tmp_path), archive.folder).pages(
        [feeds.RATED_TV], D1
    )
    plan = executed_plan(pages.read_pulls(pages_df, feeds.RATED_TV.item))
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert (
        "EqualTo(feed,rated_tv)" in pushed_filters
        and "GreaterThanOrEqual(run_ts" in pushed_filters
    )


def test_landing_partitions_are_pruned_by_day_and_feed(lake, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    page_rows = [make_page(), make_page(run=at(D2)), make_page(feed="rated_tv")]
    lake.landing.land("feed_pages", make_df(lake.spark, schemas.FEED_PAGES, page_rows))
    pages_df = lake.pages([feeds.FAVORITE_MOVIES], D1)
    (partition_filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\]", executed_plan(pages_df)
    )
    assert "2025-06-01" in partition_filters and "favorite_movies" in partition_filters
    assert pages_df.count() == 1


def test_high_watermark_filter_is_pushed_down(archive, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    versions_df = archive.read("movie_details")
    plan = executed_plan(since_high_watermark(versions_df, versions_df, "updated_date"))
    assert "GreaterThanOrEqual(updated_date" in plan

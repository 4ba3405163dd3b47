"""Test bundling of long list histories with rows duplicated across days. All titles are synthetic."""

import csv
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import layout, lists
from reelhouse.plans.history import import_history, list_history
from reelhouse.sources import feeds, folder_tables
from tests.builders import D1, data_files

FEED = feeds.WATCHLIST_MOVIES
FILES = layout.daily_files_spec(FEED)
ENTRIES, DAYS, BUNDLES = 400, 12, 4


@pytest.fixture
def imported(lake, monkeypatch):
    """Return a lake with a multi-bundle history imported from an archive ordered by day."""
    limits = {"_BUNDLE_ROWS": ENTRIES * DAYS // BUNDLES, "_LEAST_FILE_ROWS": 1}
    for name, value in limits.items():
        monkeypatch.setattr(folder_tables, name, value)
    entry_index = F.col("id") % ENTRIES
    day_index = F.floor(F.col("id") / ENTRIES).cast("int")
    snapshots_df = lake.spark.range(ENTRIES * DAYS).select(
        F.lit(1).cast("long").alias("owner_id"),
        F.lit(FEED.name).alias("feed"),
        F.when(entry_index % 2 == 0, entry_index).alias("id"),
        F.lit(None).cast("string").alias("original_title"),
        F.format_string('Title; "%d"', entry_index).alias("title"),
        F.lit(None).cast("double").alias("rating"),
        F.date_sub(F.lit(D1), DAYS - day_index).alias("job_date"),
    )
    lake.landing.land("list_snapshots", snapshots_df)
    import_history(lake, lake.landing, [FILES])
    return lake


def test_long_history_is_written_in_balanced_bundles_that_colocate_duplicates(imported):
    table = imported.table(FILES)
    files_by_title = defaultdict(set)
    for file in data_files(table.path):
        with file.open(encoding="utf-8", newline="") as csv_file:
            for record in csv.DictReader(csv_file, delimiter=";"):
                files_by_title[record["title"]].add(file.name)
    titles_per_bundle = Counter(
        name for names in files_by_title.values() for name in names
    )
    assert len(titles_per_bundle) == BUNDLES and titles_per_bundle.total() == ENTRIES
    assert max(titles_per_bundle.values()) < 1.5 * ENTRIES / BUNDLES
    archive_df = list_history(imported.landing, FEED)
    assert Counter(table.read().collect()) == Counter(archive_df.collect())


def test_silver_combines_duplicates_before_shuffle_even_if_one_day_fills_a_partition(
    imported, settings, monkeypatch
):
    monkeypatch.setattr(folder_tables, "_SCAN_BYTES", 30_000)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    (spec, summarize), scanned_rows = lists.SILVER_TRANSFORMS[FEED.name], []

    def summarize_spy(history_df):
        scanned_rows.extend(
            history_df.select(F.spark_partition_id().alias("task"), "title").collect()
        )
        return summarize(history_df)

    monkeypatch.setitem(lists.SILVER_TRANSFORMS, FEED.name, (spec, summarize_spy))
    lists.rebuild_silver(imported, FEED)
    assert len(scanned_rows) == ENTRIES * DAYS and len(set(scanned_rows)) <= 2 * ENTRIES
    assert len({row.task for row in scanned_rows}) >= BUNDLES
    expected_df = summarize(list_history(imported.landing, FEED))
    assert Counter(imported.table(spec).read().collect()) == Counter(
        expected_df.collect()
    )


def test_bundled_read_includes_unbundled_files_exactly_once(imported, monkeypatch):
    monkeypatch.setattr(folder_tables, "_SCAN_BYTES", 60_000)
    table = imported.table(FILES)
    table.append(table.read().limit(50).withColumn("job_date", F.lit(D1)), partitions=1)
    external_file = Path(table.path) / "day=20250601" / "by hand.csv"
    external_file.write_text(";".join(FILES.columns) + "\n2;7;;Other;2025-06-01\n")
    rows = table.read_bundled().collect()
    assert len(rows) == ENTRIES * DAYS + 51 and Counter(rows) == Counter(
        table.read().collect()
    )

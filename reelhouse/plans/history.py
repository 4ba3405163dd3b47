"""Bootstrap a lake from historical data."""

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import layout
from reelhouse.plans.lake import Lake
from reelhouse.plans.lists import parse_episode_history
from reelhouse.session import run_concurrently
from reelhouse.sources import exports, feeds
from reelhouse.sources.archive import Archive
from reelhouse.sources.csv_files import parse_documents, read_documents
from reelhouse.sources.feeds import Feed
from reelhouse.sources.pages import in_feeds
from reelhouse.sources.storage import staged
from reelhouse.sources.tables import TableSpec

log = logging.getLogger(__name__)


def list_history(archive: Archive, feed: Feed) -> DataFrame:
    """Read a list's archived snapshots with the schema of its daily files."""
    if feed is feeds.RATED_EPISODES:
        return parse_episode_history(archive.read("episode_files"))
    df = archive.read("list_snapshots").where(in_feeds([feed]))
    if "name" in feed.item:
        df = df.withColumnsRenamed({"original_title": "original_name", "title": "name"})
    return df.select(*layout.daily_files_spec(feed).columns)


_SOURCES: list[tuple[TableSpec, Callable[[Archive], DataFrame]]] = [
    (layout.BRONZE_IDS, partial(Archive.read, name="known_ids")),
    (layout.BRONZE_DETAILS, partial(Archive.read, name="movie_details")),
    (layout.BRONZE_POPULAR, partial(Archive.read, name="popular_history")),
    (layout.MOVIE_REGISTRY, partial(Archive.read, name="movie_registry")),
    (layout.TV_REGISTRY, partial(Archive.read, name="tv_registry")),
    *[
        (layout.daily_files_spec(feed), partial(list_history, feed=feed))
        for feed in feeds.LISTS
    ],
]


def import_history(
    lake: Lake, archive: Archive, tables: Iterable[TableSpec] | None = None
) -> None:
    """Load the given bronze `tables` (default: all) from an archive.

    Each table is loaded atomically and non-empty tables are skipped, so a failed or killed import
    is safe to rerun.
    """

    def import_table(spec: TableSpec, read: Callable[[Archive], DataFrame]) -> None:
        table = lake.table(spec)
        if table.exists() and not table.open().read().isEmpty():
            log.warning("%s already has rows; its history is not imported", table.path)
        else:
            table.append_whole(read(archive))

    table_names = None if tables is None else {spec.name for spec in tables}
    sources = [
        source
        for source in _SOURCES
        if table_names is None or source[0].name in table_names
    ]
    run_concurrently(
        lake.spark, *[partial(import_table, *source) for source in sources]
    )


def import_exports(lake: Lake, archive: Archive) -> None:
    """Write an archive's export lines, if any, as gzip files for the id export job."""
    exports.write_exports(archive.read_or_empty("export_lines"), lake.exports_dir)


def import_daily_files(lake: Lake, feed: Feed, owner_id: int, folder: str) -> None:
    """Import one owner's daily CSV files for a list, adding the missing owner column.

    Overwrites that owner's rows for those days. Parsing is lenient, as other tools wrote the files.
    """
    table = lake.table(layout.daily_files_spec(feed)).open()
    schema = {
        name: dtype for name, dtype in table.spec.columns.items() if name != "owner_id"
    }
    records = parse_documents(read_documents(lake.spark, folder), "csv_text", schema)
    with staged(records.withColumn("owner_id", F.lit(owner_id))) as df:
        table.replace_keys(
            df.select("owner_id", table.spec.partitioning.source).distinct(), df
        )

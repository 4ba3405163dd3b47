"""Load daily list snapshots into bronze and derive silver and gold tables from their history."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.casts import cast_text
from reelhouse.operators.history import first_last_seen, latest_new_value, latest_value
from reelhouse.plans import layout
from reelhouse.plans.extract import landed_pulls
from reelhouse.plans.lake import Lake
from reelhouse.plans.registry import get_registry
from reelhouse.session import run_concurrently
from reelhouse.sources import feeds, pages, schemas
from reelhouse.sources.csv_files import parse_documents
from reelhouse.sources.feeds import Feed
from reelhouse.sources.tables import Table

ENTRY_KEY = ["owner_id", "id"]


def load_list(
    lake: Lake, feed: Feed, day: date | None = None, register: bool = True
) -> None:
    """Load a list's landed pages, for one day or all days, into daily files and the registry.

    Each owner's latest complete pull of a day overwrites their snapshot for that day, even if
    empty. Incomplete pulls are reported and skipped, so a failed page never looks like a deletion.
    If `register` is false, the ids are only staged for a later `Registry.merge_noted`.
    """
    registry = get_registry(feed)
    with landed_pulls(lake, feed, day) as pulls:
        tasks = [lambda: _write_snapshots(lake, feed, pulls)]
        if registry and register:
            tasks.append(
                lambda: registry.register(lake, pages.get_accepted_pages(pulls))
            )
        elif registry:
            tasks.append(
                lambda: registry.note(lake, feed, pages.get_accepted_pages(pulls))
            )
        run_concurrently(lake.spark, *tasks)


def build_snapshot_rows(feed: Feed, pulls: DataFrame) -> DataFrame:
    """Build a list's snapshot rows. Empty strings become null, as CSV cannot distinguish them."""
    spec = layout.daily_files_spec(feed)

    def cast_field(name: str) -> Column:
        is_string = feed.item[name] == "string"
        return (
            cast_text(F.col(name), spec.columns[name]).alias(name)
            if is_string
            else F.col(name)
        )

    df = pages.items(pages.get_snapshot_pages(pulls)).select(
        "owner_id",
        *map(cast_field, feed.item),
        F.col("run_date").alias(spec.partitioning.source)
    )
    # Deduplicate upcoming movies, which can shift between pages during pagination.
    return df.distinct() if feed is feeds.UPCOMING else df


def _write_snapshots(lake: Lake, feed: Feed, pulls: DataFrame) -> None:
    table = lake.table(layout.daily_files_spec(feed)).open()
    date_col = F.col("run_date").alias(table.spec.partitioning.source)
    keys_to_replace = (
        pages.get_accepted_pages(pulls).select("owner_id", date_col).distinct()
    )
    table.replace_keys(keys_to_replace, build_snapshot_rows(feed, pulls))


def read_snapshots(
    lake: Lake, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Read all movie and TV list snapshots as one DataFrame in the schema `analytics` expects.

    If an inclusive `date_range` is given, only the partitions in that range are read.
    """
    if date_range is None:
        return union_snapshots(lake, Table.read_or_empty)
    return union_snapshots(lake, lambda table: table.read_days(*date_range))


def union_snapshots(lake: Lake, read: Callable[[Table], DataFrame]) -> DataFrame:
    """Load each movie and TV list with `read`, and union them in a common schema with `feed`."""

    def read_feed(feed: Feed) -> DataFrame:
        df = read(lake.table(layout.daily_files_spec(feed)))
        df = df.withColumnsRenamed({"original_name": "original_title", "name": "title"})
        rating = F.col("rating") if "rating" in feed.item else F.lit(None)
        df = df.withColumns({"feed": F.lit(feed.name), "rating": rating})
        return schemas.conform_to_schema(df, schemas.LIST_SNAPSHOTS)

    title_feeds = [feed for feed in feeds.LISTS if feed is not feeds.RATED_EPISODES]
    return reduce(DataFrame.union, map(read_feed, title_feeds))


def parse_episode_history(files: DataFrame) -> DataFrame:
    """Parse per-account episode files, as (`owner_id`, `csv_text`) rows, into typed records."""
    return parse_documents(
        files.select("owner_id", "csv_text"), "csv_text", layout.EPISODE_RECORD
    )


def favorites(history: DataFrame) -> DataFrame:
    """Return each favorite's added and last-seen dates. A retitled movie has one row per title."""
    return first_last_seen(
        history, [*ENTRY_KEY, "title"], "job_date", "add_date", "last_date"
    )


def now_playing(history: DataFrame) -> DataFrame:
    """Return each movie's last date in cinemas per region, with its titles as of that date."""
    return latest_value(
        history, ENTRY_KEY, ["original_title", "title"], "job_date", "last_date"
    )


def rated(history: DataFrame) -> DataFrame:
    """Return each movie's latest distinct rating and the date it first appeared.

    Reverts to an earlier rating are ignored; see `analytics.lists.find_rating_changes` for those.
    """
    value_cols = ["original_title", "title", "rating"]
    return latest_new_value(history, ENTRY_KEY, value_cols, "job_date", "rated_date")


def watchlist(history: DataFrame) -> DataFrame:
    """Return each movie's last date on a watchlist, with its title as of that date."""
    return latest_value(history, ENTRY_KEY, ["title"], "job_date", "last_date")


SILVER_TRANSFORMS = {
    feeds.FAVORITE_MOVIES.name: (layout.SILVER_FAVORITES, favorites),
    feeds.NOW_PLAYING.name: (layout.SILVER_NOW_PLAYING, now_playing),
    feeds.RATED_MOVIES.name: (layout.SILVER_RATED, rated),
    feeds.WATCHLIST_MOVIES.name: (layout.SILVER_WATCHLIST, watchlist),
}


def rebuild_silver(lake: Lake, feed: Feed, history: DataFrame | None = None) -> None:
    """Rebuild a list's silver table from its full `history` (default: all its daily files)."""
    spec, transform = SILVER_TRANSFORMS[feed.name]
    if history is None:
        history = lake.table(layout.daily_files_spec(feed)).read_bundled()
    # Active entries all fall into the latest one or two monthly partitions.
    lake.table(spec).replace(transform(history), partitions=2)


def publish_watchlist(lake: Lake) -> None:
    """Overwrite the dashboard's gold watchlist table from the silver watchlist."""
    silver = lake.table(layout.SILVER_WATCHLIST).read()
    lake.table(layout.GOLD_WATCHLIST).replace(
        silver.withColumnRenamed("title", "titulo")
    )

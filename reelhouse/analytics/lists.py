"""List changes over time. `snapshots` holds the daily rows of all lists, distinguished by feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ordered import with_running_values
from reelhouse.operators.presence import get_membership_changes, find_presence_intervals
from reelhouse.sources import feeds
from reelhouse.sources.feeds import Feed
from reelhouse.sources.pages import PULL_KEY, in_feeds, get_snapshot_pages
from reelhouse.sources.storage import materialize

LIST_KEYS = ["owner_id", "feed"]
_PAGES_PER_SECTION = 1024


def assign_entry_positions(pulls: DataFrame) -> DataFrame:
    """Number each snapshot's entries in feed order, which is also insertion order."""
    page = F.col("page")
    pages = with_running_values(
        materialize(get_snapshot_pages(pulls)),
        PULL_KEY,
        page,
        F.floor(page / _PAGES_PER_SECTION),
        totals={"entries_before": F.col("entries")},
    )
    return pages.select("*", F.posexplode("results.id").alias("place", "id")).select(
        *LIST_KEYS,
        F.col("run_date").alias("job_date"),
        (F.col("entries_before") + F.col("place") + 1).alias("feed_position"),
        "id",
    )


def compute_daily_changes(snapshots: DataFrame) -> DataFrame:
    """Return the ids added to or removed from each list since its previous snapshot."""
    changes = get_membership_changes(
        find_presence_intervals(snapshots, LIST_KEYS, "id", "job_date"), "job_date"
    )
    return changes.select(*LIST_KEYS, "job_date", "id", "previous_date", "movement")


def compute_membership_periods(snapshots: DataFrame) -> DataFrame:
    """Return each id's continuous intervals on a list, flagging those in the latest snapshot."""
    intervals = find_presence_intervals(snapshots, LIST_KEYS, "id", "job_date")
    intervals = intervals.withColumn("is_current", F.col("day_after").isNull())
    return intervals.drop("day_before", "day_after")


def find_snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Find the date ranges with missing snapshots for each list, after its first snapshot.

    `is_open` marks a gap that extends to the latest date of any list, meaning the list is stale.
    """
    job_date = F.col("job_date")
    # One row per list and day, so window partition size is bounded by the number of days.
    snapshot_dates = snapshots.select(*LIST_KEYS, job_date).distinct()
    snapshot_dates = snapshot_dates.withColumns(
        {
            "next_day": F.lead(job_date).over(
                Window.partitionBy(*LIST_KEYS).orderBy(job_date)
            ),
            "latest_day": snapshots.agg(F.max(job_date)).scalar(),
        }
    )
    last_missing = F.coalesce(F.date_sub("next_day", 1), "latest_day")
    return snapshot_dates.where(last_missing > job_date).select(
        *LIST_KEYS,
        F.date_add(job_date, 1).alias("first_missing"),
        last_missing.alias("last_missing"),
        F.datediff(last_missing, job_date).alias("missing_days"),
        F.col("next_day").isNull().alias("is_open"),
    )


def get_current_entries(snapshots: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Return the distinct (`owner_id`, `id`, *`columns`) in each owner's latest `feed` snapshot."""
    feed_rows = snapshots.where(in_feeds([feed]))
    last_day = F.max("job_date").alias("last_day")
    entries = (
        feed_rows.where(F.col("id").isNotNull())
        .groupBy("owner_id", "id", *columns)
        .agg(last_day)
    )
    latest_dates = feed_rows.groupBy("owner_id").agg(last_day)
    return lookup_join(entries, latest_dates, latest_dates.columns, "left_semi").drop(
        "last_day"
    )


def find_rating_changes(snapshots: DataFrame) -> DataFrame:
    """Find changes to movie and show ratings. `is_return` flags a revert to an earlier value."""
    entry_keys = [*LIST_KEYS, "id"]
    # One row per entry and day, so window partition size is bounded by the number of days.
    daily_ratings = (
        snapshots.where(in_feeds([feeds.RATED_MOVIES, feeds.RATED_TV]))
        .where(F.col("id").isNotNull() & F.col("rating").isNotNull())
        .groupBy(*entry_keys, "job_date")
        .agg(F.max("rating").alias("new_rating"))
    )
    entry_window = Window.partitionBy(*entry_keys).orderBy("job_date")
    lagged_ratings = daily_ratings.withColumn(
        "old_rating", F.lag("new_rating").over(entry_window)
    )
    changes = lagged_ratings.where(~F.col("new_rating").eqNullSafe(F.col("old_rating")))
    first_seen_date = F.min("job_date").over(
        Window.partitionBy(*entry_keys, "new_rating")
    )
    return changes.select(
        *entry_keys,
        "job_date",
        "old_rating",
        "new_rating",
        (first_seen_date < F.col("job_date")).alias("is_return"),
    ).where(F.col("old_rating").isNotNull())


def compute_watchlist_conversion(snapshots: DataFrame) -> DataFrame:
    """Count listed, already rated and later rated movies per account, with mean days to rating."""
    movies = (
        _filter_feed_entries(snapshots, feeds.WATCHLIST_MOVIES, feeds.RATED_MOVIES)
        .groupBy("owner_id", "id")
        .agg(
            F.min(_job_date_for_feed(feeds.WATCHLIST_MOVIES)).alias("listed_on"),
            F.min(_job_date_for_feed(feeds.RATED_MOVIES)).alias("rated_on"),
        )
        .where(F.col("listed_on").isNotNull())
    )
    days_to_rating = F.datediff("rated_on", "listed_on")
    return movies.groupBy("owner_id").agg(
        F.count("*").alias("listed"),
        F.count_if(days_to_rating <= 0).alias("already_rated"),
        F.count_if(days_to_rating > 0).alias("converted"),
        F.avg(F.when(days_to_rating > 0, days_to_rating)).alias("mean_days"),
    )


def compute_upcoming_lead_time(snapshots: DataFrame) -> DataFrame:
    """Compute the opening date, lead time and days in cinemas per region and announced movie."""
    return (
        _filter_feed_entries(snapshots, feeds.UPCOMING, feeds.NOW_PLAYING)
        .groupBy("owner_id", "id")
        .agg(
            F.min(_job_date_for_feed(feeds.UPCOMING)).alias("announced_date"),
            F.collect_set(_job_date_for_feed(feeds.NOW_PLAYING)).alias("playing"),
        )
        .where(F.col("announced_date").isNotNull())
        .select(
            "owner_id",
            "id",
            "announced_date",
            F.array_min("playing").alias("opened_date"),
            F.datediff(F.array_min("playing"), "announced_date").alias("lead_days"),
            F.size("playing").cast("bigint").alias("days_playing"),
        )
    )


def find_watchlist_in_cinemas(snapshots: DataFrame, movies: DataFrame) -> DataFrame:
    """Find current watchlist movies now in cinemas, with a `regions` count and silver details."""
    now_playing = get_current_entries(snapshots, feeds.NOW_PLAYING)
    now_playing = now_playing.groupBy("id").agg(F.count("*").alias("regions"))
    enriched = now_playing.join(
        movies.select("id", "titulo", "generos", "duracao", "media_votos"), "id", "left"
    )
    return lookup_join(
        get_current_entries(snapshots, feeds.WATCHLIST_MOVIES),
        enriched,
        ["id"],
        "inner",
    )


def _filter_feed_entries(snapshots: DataFrame, *selected_feeds: Feed) -> DataFrame:
    return snapshots.where(in_feeds(selected_feeds) & F.col("id").isNotNull())


def _job_date_for_feed(feed: Feed) -> Column:
    return F.when(F.col("feed") == feed.name, F.col("job_date"))

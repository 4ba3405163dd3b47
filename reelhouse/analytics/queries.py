"""Report and audit entry points. Each takes a SparkSession and an archive directory or a lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics import (
    audits,
    charts,
    drift,
    exports,
    lists,
    profit,
    sketches,
    taste,
    versions,
)
from reelhouse.operators.quality import find_duplicate_keys
from reelhouse.plans.catalog import REPORTING_NAMES, VERSION_ORDER, current_versions
from reelhouse.plans.datasets import Source, read_dataset, read_datasets, read_episodes
from reelhouse.sources import feeds
from reelhouse.sources.pages import in_feeds, read_pulls

DASHBOARD_PERIOD = (date(1990, 1, 1), date(2025, 5, 31))


def report_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per movie with its current budget, revenue and profit (`lucro`)."""
    return profit.build_profit_table(_read_reporting_movies(spark, source))


def report_slice(
    spark: SparkSession,
    source: Source,
    released: tuple[date, date] | None = DASHBOARD_PERIOD,
) -> DataFrame:
    """Return registered movies in multi-movie collections, filtered by release date range."""
    movies = _read_reporting_movies(spark, source)
    registered_ids = read_dataset(spark, source, "movie_registry").select("id")
    return profit.slice_movies(
        movies, released, profit.find_multi_movie_collections(movies), registered_ids
    )


def report_top_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most profitable movies for the dashboard."""
    return profit.get_top_by_profit(_read_reporting_movies(spark, source))


def top_profit_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten by profit per release year, so recent releases do not dominate."""
    return profit.get_top_by_profit_per_year(_read_reporting_movies(spark, source))


def collection_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each collection's total budget, revenue and profit, and its most profitable movie."""
    return profit.aggregate_by_collection(
        _read_reporting_movies(spark, source), F.struct(*VERSION_ORDER)
    )


def genre_year_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Return financial totals by genre and year, genre, year and overall, labeled by `grain`."""
    return profit.aggregate_by_genre_and_year(_read_reporting_movies(spark, source))


def catalog_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, blank and distinct values for each dashboard field."""
    return audits.profile_completeness(_read_current_details(spark, source))


def details_duplicate_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return row counts for ids with multiple bronze rows, which silver must deduplicate."""
    return find_duplicate_keys(read_dataset(spark, source, "movie_details"), ["id"])


def duplicate_movie_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find movies entered under multiple ids, labeling each with its group's smallest id."""
    return audits.find_duplicate_movie_groups(_read_current_details(spark, source))


def pull_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count pulls, pages, failures and entries per feed and day to monitor the extraction."""
    return audits.audit_feed_pulls(read_dataset(spark, source, "feed_pages"))


def pulls_to_repeat(spark: SparkSession, source: Source) -> DataFrame:
    """Find lists and charts with no complete pull on a day, along with the failure reason."""
    return audits.find_pulls_to_retry(read_dataset(spark, source, "feed_pages"))


def export_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines and ids per export file, including new ids skipped if the file is rejected."""
    return audits.audit_export_files(
        *read_datasets(spark, source, "export_lines", "known_ids")
    )


def refetch_field_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the catalog values that refetches change, fill or clear, per day and field."""
    responses = read_dataset(spark, source, "detail_responses")
    return audits.count_refetch_changes(responses, _read_current_details(spark, source))


def payload_field_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Profile payload fields per source and day to detect additions, removals and type changes."""
    return drift.profile_fields(
        *read_datasets(spark, source, "detail_responses", "feed_pages")
    )


def detail_run_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily detail requests by outcome, separately for new and existing movies."""
    return audits.audit_detail_fetches(
        *read_datasets(spark, source, "detail_responses", "movie_details")
    )


def registry_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the registry with list history to find missing ids, missing tags and bad dates."""
    return audits.find_registry_mismatches(
        *read_datasets(spark, source, "movie_registry", "list_snapshots")
    )


def listed_without_details(spark: SparkSession, source: Source) -> DataFrame:
    """Find movies that would appear on the dashboard without details, and their source feeds."""
    dataset_names = ("list_snapshots", "popular_history", "movie_details", "known_ids")
    return audits.find_movies_without_details(
        *read_datasets(spark, source, *dataset_names)
    )


def details_late_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find bronze rows that were already behind silver's high-water mark on the day they landed."""
    return versions.find_late_arriving_rows(
        read_dataset(spark, source, "movie_details")
    )


def dim_movie_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per validity period of a movie's main values."""
    return versions.build_validity_periods(read_dataset(spark, source, "movie_details"))


def vote_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each movie's last vote count per week and the change from its prior fetched week."""
    return versions.compute_vote_growth(read_dataset(spark, source, "movie_details"))


def export_daily_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ids 'added' or 'removed' in each export relative to the previous one."""
    return exports.compute_daily_diff(
        *read_datasets(spark, source, "export_lines", "known_ids")
    )


def list_feed_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry's daily position in its personal list, where 1 is the oldest entry."""
    landed_pages = read_dataset(spark, source, "feed_pages").where(
        in_feeds(feeds.PERSONAL_LISTS)
    )
    return lists.assign_entry_positions(read_pulls(landed_pages, feeds.ID_ITEM))


def list_daily_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Convert snapshots to change events, one per id added to or removed from a list."""
    return lists.compute_daily_changes(_read_snapshots(spark, source))


def list_membership_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Convert snapshots to intervals, one per continuous period that an id is on a list."""
    return lists.compute_membership_periods(_read_snapshots(spark, source))


def list_snapshot_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the missing snapshot dates of each list and flag stale lists."""
    return lists.find_snapshot_gaps(_read_snapshots(spark, source))


def rating_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per change to an account's rating of a movie or show."""
    return lists.find_rating_changes(_read_snapshots(spark, source))


def watchlist_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Count the watchlist movies that each account later rated, with the mean days to rating."""
    return lists.compute_watchlist_conversion(_read_snapshots(spark, source))


def watchlist_in_cinemas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's watchlist movies that are now playing in at least one region."""
    return lists.find_watchlist_in_cinemas(
        _read_snapshots(spark, source), _read_reporting_movies(spark, source)
    )


def upcoming_lead_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days until opening and the days in cinemas per region and announced movie."""
    return lists.compute_upcoming_lead_time(_read_snapshots(spark, source))


def rating_vs_crowd(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean rating, mean public rating and total runtime rated per account and genre."""
    ratings = taste.get_current_ratings(_read_snapshots(spark, source))
    return taste.compare_with_public_ratings(
        ratings, _read_current_details(spark, source)
    )


def season_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rated episode count, account count and mean rating for each season of a show."""
    return taste.aggregate_season_ratings(read_episodes(spark, source))


def favorite_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find movie pairs favorited by two or more accounts, for 'fans also like' recommendations."""
    return taste.find_favorite_pairs(_read_snapshots(spark, source))


def popular_feed_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return the position at which the API ranked each distinct row of a chart pull."""
    landed_pages = read_dataset(spark, source, "feed_pages").where(
        in_feeds([feeds.POPULAR])
    )
    return charts.assign_feed_positions(read_pulls(landed_pages, feeds.POPULAR.item))


def popular_rank_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Return each movie's rank, previous chart rank and debut flag per region and day."""
    return charts.compute_rank_changes(read_dataset(spark, source, "popular_history"))


def popularity_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute `surge`, a movie's daily popularity divided by its mean over the prior seven days."""
    return charts.compute_popularity_trend(
        read_dataset(spark, source, "popular_history")
    )


def popular_with_details_asof(spark: SparkSession, source: Source) -> DataFrame:
    """Join each chart row to the movie details as of its timestamp, ignoring later versions."""
    inputs = read_datasets(spark, source, "popular_history", "movie_details")
    return charts.with_details_as_of(*inputs)


def approx_list_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct titles and entries per feed, by week and overall."""
    return sketches.estimate_list_cardinality(_read_snapshots(spark, source))


def approx_most_listed(spark: SparkSession, source: Source) -> DataFrame:
    """Find titles that make up at least 0.4% of a feed's snapshot rows, by estimated count."""
    return sketches.estimate_frequent_ids(_read_snapshots(spark, source))


def approx_popularity_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of chart popularity per day."""
    return sketches.estimate_popularity_quantiles(
        read_dataset(spark, source, "popular_history")
    )


def _read_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    return read_dataset(spark, source, "list_snapshots")


def _read_current_details(spark: SparkSession, source: Source) -> DataFrame:
    return current_versions(read_dataset(spark, source, "movie_details"))


def _read_reporting_movies(spark: SparkSession, source: Source) -> DataFrame:
    return _read_current_details(spark, source).withColumnsRenamed(REPORTING_NAMES)

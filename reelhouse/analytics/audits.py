"""Data quality checks for the extraction, the catalog and the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.casts import leading_date
from reelhouse.functions.dates import utc_day
from reelhouse.functions.text import join_tags, split_tags, lookup_value
from reelhouse.operators.components import find_connected_components
from reelhouse.operators.history import first_seen
from reelhouse.operators.joins import anti_join, with_match_flag
from reelhouse.operators.quality import profile_columns
from reelhouse.plans.registry import MOVIES
from reelhouse.sources import documents, feeds
from reelhouse.sources.exports import FILE_KEY, parse_lines
from reelhouse.sources.pages import (
    ANY_ITEM,
    PAGE_KEY,
    PULL_KEY,
    validate_pulls,
    in_feeds,
    parse_pages,
)

DASHBOARD_FIELDS = (
    "title",
    "original_title",
    "overview",
    "genres_name",
    "original_language",
    "status",
    "imdb_id",
    "homepage",
    "poster_path",
    "backdrop_path",
    "release_date",
    "budget",
    "revenue",
    "runtime",
)
MOVIE_LISTS = (*MOVIES.feeds, feeds.WATCHLIST_MOVIES)


def audit_feed_pulls(landed_pages: DataFrame) -> DataFrame:
    """Count owners, pulls, pages, redeliveries, bad pages, bad pulls and entries per feed and day."""
    pages = (
        parse_pages(landed_pages, ANY_ITEM)
        .groupBy(*PAGE_KEY, "run_date", "readable", "entries")
        .agg(F.count("*").alias("deliveries"))
    )
    pulls = pages.groupBy(*PULL_KEY, "run_date").agg(
        F.count("*").alias("page_count"),
        F.sum(F.col("deliveries") - 1).alias("redelivered"),
        F.count_if(~F.col("readable")).alias("bad_pages"),
        F.sum("entries").alias("entries"),
    )
    return pulls.groupBy("feed", "run_date").agg(
        F.count_distinct("owner_id").alias("owners"),
        F.count("*").alias("pulls"),
        *[
            F.sum(name).alias(name)
            for name in ("page_count", "redelivered", "bad_pages")
        ],
        F.count_if(F.col("bad_pages") > 0).alias("bad_pulls"),
        F.sum("entries").alias("entries"),
    )


def find_pulls_to_retry(landed_pages: DataFrame) -> DataFrame:
    """Find lists and charts with no complete pull on a day, and why the last attempt failed."""
    validated_pulls = validate_pulls(parse_pages(landed_pages, ANY_ITEM))
    last_attempt = F.max(
        F.struct(F.col("run_ts").alias("last_run"), "failed_page", "problem")
    )
    return (
        validated_pulls.groupBy(
            "owner_id", "feed", utc_day(F.col("run_ts")).alias("run_date")
        )
        .agg(
            F.bool_or("accepted").alias("served"),
            F.count("*").alias("pulls"),
            last_attempt.alias("last_attempt"),
        )
        .where(~F.col("served"))
        .select("owner_id", "feed", "run_date", "pulls", "last_attempt.*")
    )


def audit_export_files(lines: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Count lines, bad lines, distinct ids and new ids per export file, and flag accepted files.

    For a rejected file, `new_ids` counts the movies that the load skips.
    """
    counts_by_id = (
        parse_lines(lines)
        .groupBy(*FILE_KEY, "id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~F.col("is_object")).alias("bad_lines"),
        )
    )
    return (
        with_match_flag(counts_by_id, known_ids, ["id"], "known")
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("bad_lines").alias("bad_lines"),
            F.count("id").alias("ids"),
            F.count(F.when(~F.col("known"), F.col("id"))).alias("new_ids"),
        )
        .withColumn("accepted", F.col("bad_lines") == 0)
    )


def audit_detail_fetches(responses: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count daily detail requests by outcome, separately for 'new' and 'refetch' ids."""
    requests = documents.classify_requests(responses).withColumnRenamed(
        "movie_id", "id"
    )
    outcome = F.col("outcome")
    return (
        with_match_flag(requests, bronze, ["id"], "stored")
        .groupBy(
            "run_date",
            F.when(F.col("stored"), "refetch").otherwise("new").alias("kind"),
        )
        .agg(
            F.count("*").alias("requested"),
            F.count_if(outcome == documents.OK).alias("fetched"),
            F.count_if(outcome.isin(*documents.SKIPPED_OUTCOMES)).alias("skipped"),
            F.count_if(outcome == documents.NOT_FOUND).alias("not_found"),
            F.count_if(outcome == documents.FAILED).alias("failed"),
        )
    )


def count_refetch_changes(responses: DataFrame, current_movies: DataFrame) -> DataFrame:
    """Count refetched movies that differ from their row in `current_movies`, per day and field.

    `filled` and `cleared` count changes from and to null. A merge also overwrites with nulls, so a
    high `cleared` count suggests that the API has dropped or renamed a field.
    """
    fetched = documents.classify_requests(responses).where(
        F.col("outcome") == documents.OK
    )

    def count_field_changes(name: str) -> Column:
        old, new = F.col(name), F.col("movie")[name]
        return F.struct(
            F.lit(name).alias("field"),
            F.count_if(~new.eqNullSafe(old)).alias("changed"),
            F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
            F.count_if(old.isNotNull() & new.isNull()).alias("cleared"),
        )

    field_changes = F.array(
        *map(count_field_changes, fetched.schema["movie"].dataType.names)
    )
    return (
        fetched.join(current_movies, F.col("movie_id") == F.col("id"))
        .groupBy("run_date")
        .agg(F.count("*").alias("refetched"), field_changes.alias("fields"))
        .select("run_date", "refetched", F.inline("fields"))
    )


def profile_completeness(current_movies: DataFrame) -> DataFrame:
    """Count null, blank and distinct values for each dashboard field."""
    return profile_columns(current_movies, DASHBOARD_FIELDS).withColumnRenamed(
        "row_count", "movies"
    )


def find_duplicate_movie_groups(current_movies: DataFrame) -> DataFrame:
    """Group ids that share an external id, or a release date and case-insensitive original title."""
    external_id = F.col("imdb_id")
    title = F.trim(F.lower("original_title"))
    release_date = F.col("release_date").cast("string")
    match_keys = F.array(
        F.when(external_id != "", F.concat(F.lit("id "), external_id)),
        F.when(title != "", F.concat(F.lit("title "), release_date, F.lit(" "), title)),
    )
    edges = current_movies.select("id", F.explode(match_keys).alias("mark"))
    return find_connected_components(
        edges.where(F.col("mark").isNotNull()), "id", "mark"
    )


def find_registry_mismatches(registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find (id, tag) pairs in the list history that are missing or wrong in the movie registry."""
    entries = snapshots.where(in_feeds(MOVIES.feeds) & F.col("id").isNotNull())
    first_occurrences = first_seen(entries, ["id", "feed"], "job_date", "first_seen")
    tag = lookup_value(F.col("feed"), MOVIES.tags)
    insertion_date = leading_date(F.col("insertion_date"))
    mismatch_reason = (
        F.when(F.col("known").isNull(), "missing_id")
        .when(~F.array_contains(split_tags(F.col("source_types")), tag), "missing_tag")
        .when(insertion_date.isNull(), "no_date")
        .when(insertion_date > F.col("first_seen"), "late_date")
    )
    return (
        first_occurrences.join(registry.withColumn("known", F.lit(True)), "id", "left")
        .select("id", tag.alias("tag"), "first_seen", mismatch_reason.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def find_movies_without_details(
    snapshots: DataFrame, charts: DataFrame, bronze: DataFrame, known_ids: DataFrame
) -> DataFrame:
    """Find movies on lists or charts that have no details, and flag those in `known_ids`."""

    def select_references(df: DataFrame, feed: Column, day: Column) -> DataFrame:
        valid_rows = df.where(F.col("id").isNotNull() & F.col("job_date").isNotNull())
        return valid_rows.select("id", feed.alias("feed"), day.alias("day"))

    referenced_movies = (
        select_references(
            snapshots.where(in_feeds(MOVIE_LISTS)), F.col("feed"), F.col("job_date")
        )
        .union(
            select_references(
                charts, F.lit(feeds.POPULAR.name), utc_day(F.col("job_date"))
            )
        )
        .groupBy("id")
        .agg(
            join_tags(F.collect_set("feed")).alias("feeds"),
            F.max("day").alias("last_date"),
        )
    )
    return with_match_flag(
        anti_join(referenced_movies, bronze, ["id"]), known_ids, ["id"], "is_known"
    )

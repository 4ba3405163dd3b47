"""Parse raw feed pages and validate that pulls are complete.

A *pull* is the set of pages fetched in one run for one owner and feed. Pages may be missing,
malformed or duplicated. Validation uses aggregation, so a large pull is never held in one task.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import utc_day
from reelhouse.operators.joins import lookup_join
from reelhouse.sources.feeds import CHART_PAGES, FEEDS, Feed, Pagination
from reelhouse.sources.json_text import with_json_object
from reelhouse.sources.schemas import Columns, to_ddl

PULL_KEY = ("owner_id", "feed", "run_ts")
PAGE_KEY = (*PULL_KEY, "page")
# Item schema compatible with every feed, whether its ids are numeric or strings.
ANY_ITEM = {"id": "string"}


def in_feeds(feeds: Iterable[Feed]) -> Column:
    """Check whether a row's `feed` is one of `feeds`."""
    return F.col("feed").isin([feed.name for feed in feeds])


def uses_pagination(*rules: Pagination) -> Column:
    """Check whether a row's `feed` uses one of the pagination `rules`."""
    return in_feeds(feed for feed in FEEDS if feed.paging in rules)


def parse_pages(raw_df: DataFrame, item_schema: Columns) -> DataFrame:
    """Parse each raw row into its page key, `run_date` and response body fields.

    A page is `readable` if it has status 200 and a JSON object body. `total_pages` defaults to 1,
    `results` holds the items parsed with `item_schema`, and `entries` is the item count.
    """
    return _extract_page_fields(_with_parsed_content(raw_df, item_schema))


def validate_pulls(pages_df: DataFrame) -> DataFrame:
    """Validate parsed pages against their feed's pagination rule, returning one row per pull.

    A pull is `accepted` if it is readable up to its `last_page`. Otherwise `failed_page` is the
    first failing page, and `problem` says whether it is 'missing' or 'unreadable'.
    """
    page = F.col("page").cast("bigint")
    is_readable = F.col("readable")
    total_pages = F.col("total_pages")
    is_exhausted = uses_pagination(Pagination.OWN_TOTAL_OR_EMPTY) & (
        F.col("entries") == 0
    )
    end_page = F.when(
        uses_pagination(Pagination.FIRST_PAGE_TOTAL),
        F.when(page == 1, F.greatest(total_pages, F.lit(1))),
    ).when((page >= total_pages) | is_exhausted, page)

    # The first missing page is page 1 or follows a landed page, so check only those candidates.
    is_same_page = F.col("slot") == page
    candidates_df = (
        pages_df.where(page >= 1)
        .withColumn("slot", F.explode(F.array(F.lit(1), page, page + 1)))
        .groupBy(*PULL_KEY, "slot")
        .agg(
            F.bool_or(is_same_page).alias("landed"),
            F.bool_or(is_same_page & is_readable).alias("readable"),
            F.min(F.when(is_same_page & is_readable, end_page)).alias("ends_at"),
        )
    )
    is_chart = uses_pagination(Pagination.CHART)
    has_landed = F.col("landed")
    failed_page = F.when(~is_readable & (has_landed | ~is_chart), F.col("slot"))
    pulls_df = candidates_df.groupBy(*PULL_KEY).agg(
        F.when(is_chart, CHART_PAGES).otherwise(F.min("ends_at")).alias("last_page"),
        F.min(failed_page).alias("obstacle"),
        F.min_by(has_landed, failed_page).alias("landed"),
    )
    is_complete = F.col("obstacle").isNull() | (F.col("obstacle") > F.col("last_page"))
    is_accepted = F.coalesce(is_complete, F.lit(False))
    return pulls_df.select(
        *PULL_KEY,
        "last_page",
        is_accepted.alias("accepted"),
        F.when(~is_accepted, F.col("obstacle")).alias("failed_page"),
        F.when(
            ~is_accepted, F.when(has_landed, "unreadable").otherwise("missing")
        ).alias("problem"),
    )


def read_pulls(raw_df: DataFrame, item_schema: Columns) -> DataFrame:
    """Parse and deduplicate raw pages, then join each to its pull's validation result."""
    # Both sides of the join reuse this shuffle, so each body is parsed once.
    pages_df = _extract_page_fields(
        _with_parsed_content(raw_df, item_schema)
        .where("page >= 1")
        .dropDuplicates(list(PAGE_KEY))
    )
    return lookup_join(pages_df, validate_pulls(pages_df), PULL_KEY, "inner")


def get_rejected_pulls(pulls_df: DataFrame) -> DataFrame:
    """Return the rejected pulls and their failure reasons from `read_pulls` output."""
    return (
        pulls_df.where(~F.col("accepted"))
        .select(*PULL_KEY, "failed_page", "problem")
        .distinct()
    )


def get_accepted_pages(pulls_df: DataFrame) -> DataFrame:
    """Filter `read_pulls` output to the pages of accepted pulls, up to each pull's last page."""
    return pulls_df.where(F.col("accepted") & (F.col("page") <= F.col("last_page")))


def get_snapshot_pages(pulls_df: DataFrame) -> DataFrame:
    """Filter `read_pulls` output to the pages of the latest accepted pull per list and day."""
    pages_df = get_accepted_pages(pulls_df)
    latest_df = pages_df.groupBy("owner_id", "feed", "run_date").agg(
        F.max("run_ts").alias("run_ts")
    )
    # Including `run_date` in the join keys forces a new shuffle, so a skewed pull can be split.
    return lookup_join(pages_df, latest_df, latest_df.columns, "left_semi")


def items(pages_df: DataFrame) -> DataFrame:
    """Explode results into rows of page key, `run_date`, zero-based `place` and item fields."""
    items_df = pages_df.select(
        *PAGE_KEY, "run_date", F.posexplode("results").alias("place", "item")
    )
    return items_df.select(*PAGE_KEY, "run_date", "place", "item.*")


def _with_parsed_content(raw_df: DataFrame, item_schema: Columns) -> DataFrame:
    body = F.when(F.col("http_status") == 200, F.col("body"))
    page_schema = {
        "total_pages": "bigint",
        "results": f"array<struct<{to_ddl(item_schema)}>>",
    }
    return with_json_object(raw_df, "content", body, page_schema).select(
        *PAGE_KEY, "content"
    )


def _extract_page_fields(pages_df: DataFrame) -> DataFrame:
    return pages_df.select(
        *PAGE_KEY,
        utc_day(F.col("run_ts")).alias("run_date"),
        F.col("content").isNotNull().alias("readable"),
        F.coalesce("content.total_pages", F.lit(1)).alias("total_pages"),
        F.coalesce(F.array_size("content.results"), F.lit(0))
        .cast("bigint")
        .alias("entries"),
        "content.results",
    )

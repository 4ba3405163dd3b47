"""The live web API as a Spark source: Spark plans the requests and distributes them across tasks.

Each action on a request DataFrame would resend its requests, so every function here materializes
the responses in the caller's scratch directory and returns that copy.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from urllib.parse import urlencode

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelhouse.functions.dates import utc_date
from reelhouse.functions.text import lookup_value
from reelhouse.operators.joins import lookup_join
from reelhouse.sources import client, exports, schemas
from reelhouse.sources.client import Api, Connection
from reelhouse.sources.feeds import (
    CHART_PAGES,
    FEEDS,
    ID_ITEM,
    Feed,
    OwnerType,
    Pagination,
)
from reelhouse.sources.pages import uses_pagination, parse_pages
from reelhouse.sources.storage import Scratch

# Pickle the client module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(client)

OLDEST_FIRST = "created_at.asc"

_RESPONSE_FIELDS = [("http_status", pa.int32()), ("body", pa.string())]
_PAGE_SCHEMA = pa.schema(
    [
        ("owner_id", pa.int64()),
        ("feed", pa.string()),
        ("page", pa.int32()),
        *_RESPONSE_FIELDS,
    ]
)
_DOCUMENT_SCHEMA = pa.schema(
    [("movie_id", pa.int64()), ("attempt", pa.int32()), *_RESPONSE_FIELDS]
)
_EXPORT_LINE_SCHEMA = pa.schema([("file_id", pa.int64()), ("json_line", pa.string())])


def detail_path(movie_id: Column, language: str = Api.language) -> Column:
    """Build the request path for a movie document, or null if the id is null."""
    query = urlencode({"language": language})
    return F.concat(F.lit("/3/movie/"), movie_id.cast("string"), F.lit(f"?{query}"))


def fetch_details(
    requests: DataFrame, api: Api, day: date, scratch: Scratch
) -> DataFrame:
    """Send (`movie_id`, `request_path`, `first_attempt`) requests. Return one row per attempt."""
    responses = _send_requests(
        requests, ["movie_id"], api, Connection.document, _DOCUMENT_SCHEMA
    )
    responses = responses.withColumn("run_date", F.lit(day))
    return scratch.keep(responses.select(*schemas.DETAIL_RESPONSES))


def fetch_pages(
    subscriptions: DataFrame, api: Api, run_ts: datetime, scratch: Scratch
) -> DataFrame:
    """Fetch each (`owner_id`, `feed`, `region`) subscription once. Return one row per page.

    Pages whose numbers are known up front, or from page 1, are distributed across all tasks. A feed
    is fetched sequentially only if each page determines whether there is a next one.
    """
    feed_requests = subscriptions.dropDuplicates(["owner_id", "feed"]).select(
        "owner_id",
        "feed",
        _feed_path(api.language, utc_date(run_ts)).alias("request_path"),
        lookup_value(F.col("feed"), {feed.name: feed.pause for feed in FEEDS}).alias(
            "pause"
        ),
        uses_pagination(Pagination.OWN_TOTAL, Pagination.OWN_TOTAL_OR_EMPTY).alias(
            "read_on"
        ),
        uses_pagination(Pagination.OWN_TOTAL_OR_EMPTY).alias("stop_if_empty"),
    )

    def fetch_page_range(
        df: DataFrame, first_page: int, last_page: Column
    ) -> DataFrame:
        requests = df.withColumn(
            "page", F.explode(F.sequence(F.lit(first_page), last_page))
        )
        responses = _send_requests(
            requests, ["owner_id", "feed", "page"], api, Connection.pages, _PAGE_SCHEMA
        )
        return scratch.keep(
            responses.withColumn("run_ts", F.lit(run_ts)).select(*schemas.FEED_PAGES)
        )

    initial_pages = fetch_page_range(
        feed_requests,
        1,
        F.when(uses_pagination(Pagination.CHART), CHART_PAGES).otherwise(1),
    )
    page_counts = (
        parse_pages(
            initial_pages.where(uses_pagination(Pagination.FIRST_PAGE_TOTAL)), ID_ITEM
        )
        .where(F.col("total_pages") > 1)
        .select("owner_id", "feed", "total_pages")
    )
    multi_page_requests = lookup_join(
        feed_requests, page_counts, ["owner_id", "feed"], "inner"
    )
    return initial_pages.unionByName(
        fetch_page_range(multi_page_requests, 2, F.col("total_pages"))
    )


def fetch_export(
    spark: SparkSession,
    urls: Sequence[str],
    day: date,
    scratch: Scratch,
    timeout: float = 60.0,
) -> DataFrame:
    """Download a day's export files, one task per file. {label} in `urls` is the date placeholder.

    The download fails if a file is missing or is not valid gzip.
    """
    resolved_urls = F.lit([url.format(label=exports.label(day)) for url in urls])
    files = spark.range(1, len(urls) + 1, numPartitions=len(urls)).select(
        F.col("id").alias("file_id"),
        F.element_at(resolved_urls, F.col("id").cast("int")).alias("url"),
    )
    download_mapper = client.make_download_mapper(timeout, _EXPORT_LINE_SCHEMA)
    lines = files.mapInArrow(download_mapper, from_arrow_schema(_EXPORT_LINE_SCHEMA))
    return scratch.keep(
        lines.withColumn("export_date", F.lit(day)).select(*schemas.EXPORT_LINES)
    )


def _send_requests(
    requests: DataFrame, keys: list[str], api: Api, method, schema: pa.Schema
) -> DataFrame:
    # Deterministic partitioning gives a retried task the same requests. The hash stops Spark from
    # reusing an earlier shuffle on these keys, which is small enough to be coalesced into one task.
    partitioned = requests.repartition(
        api.connections, F.xxhash64(*keys)
    ).sortWithinPartitions(*keys)
    return partitioned.mapInArrow(
        client.make_request_mapper(api, method, schema), from_arrow_schema(schema)
    )


def _feed_path(language: str, day: date) -> Column:
    """Build the request path without the page number. Incomplete subscriptions raise an error."""
    owner_id = F.col("owner_id").cast("string")

    def build_path(feed: Feed) -> Column:
        if feed.owner is OwnerType.ACCOUNT:
            query = urlencode({"language": language, "sort_by": OLDEST_FIRST})
            prefix, suffix = f"{feed.path}?{query}".split("%s", maxsplit=1)
            return F.concat(F.lit(prefix), owner_id, F.lit(suffix))
        if feed.owner is OwnerType.REGION:
            query = urlencode({"language": language})
            return F.concat(
                F.lit(f"{feed.path}?{query}&region="), F.url_encode("region")
            )
        date_range = urlencode({"start_date": day - timedelta(days=1), "end_date": day})
        return F.concat(F.lit(f"{feed.path}?{date_range}&segment="), owner_id)

    subscription = F.to_json(F.struct("owner_id", "feed", "region"))
    return F.coalesce(
        *[F.when(F.col("feed") == feed.name, build_path(feed)) for feed in FEEDS],
        F.raise_error(F.concat(F.lit("Cannot build a request for "), subscription)),
    )

"""Streaming jobs for lists: completed pulls, the movie registry and list entry state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.casts import empty_as_null, leading_date
from reelhouse.operators.joins import lookup_join, semi_join
from reelhouse.plans.lake import Lake
from reelhouse.plans.registry import MOVIES, entries
from reelhouse.sources import feeds, pages
from reelhouse.sources.archive import Archive
from reelhouse.sources.pages import PAGE_KEY, PULL_KEY, in_feeds, parse_pages
from reelhouse.sources.storage import staged
from reelhouse.sources.tables import TableSpec, by_utc_day
from reelhouse.streaming.runner import StreamJob
from reelhouse.streaming.state import StateTable

_PULL_KEY_COLUMNS = {"owner_id": "bigint", "feed": "string", "run_ts": "timestamp"}
SEEN_PAGES = TableSpec(
    "live/seen_pages",
    {
        **_PULL_KEY_COLUMNS,
        "page": "int",
        "readable": "boolean",
        "total_pages": "bigint",
        "entries": "bigint",
    },
    by_utc_day("run_ts"),
)
COMPLETE_PULLS = TableSpec(
    "live/complete_pulls",
    {**_PULL_KEY_COLUMNS, "page_count": "bigint", "entries": "bigint"},
    by_utc_day("run_ts"),
)


def _summarize_pages(landed: DataFrame) -> DataFrame:
    personal_pages_df = landed.where(
        in_feeds(feeds.PERSONAL_LISTS) & (F.col("page") >= 1)
    )
    return parse_pages(personal_pages_df, feeds.ID_ITEM).select(*SEEN_PAGES.columns)


def _merge_pages(lake: Lake, summaries_df: DataFrame, batch: int) -> None:
    seen_pages_table = lake.table(SEEN_PAGES)
    with staged(summaries_df) as batch_df:
        day_partitions = seen_pages_table.partitions_of(batch_df)
        seen_pages_table.insert_new(batch_df.distinct(), PAGE_KEY, day_partitions)
        affected_df = semi_join(
            seen_pages_table.read(day_partitions), batch_df, PULL_KEY
        )
        validated_df = lookup_join(
            affected_df, pages.validate_pulls(affected_df), PULL_KEY, "inner"
        )
        complete_pulls_df = (
            pages.get_accepted_pages(validated_df)
            .groupBy(*PULL_KEY)
            .agg(F.count("*").alias("page_count"), F.sum("entries").alias("entries"))
        )
        lake.table(COMPLETE_PULLS).insert_new(
            complete_pulls_df, PULL_KEY, day_partitions
        )


PULL_COMPLETION = StreamJob(
    "pull_completion",
    ["feed_pages"],
    prepare=_summarize_pages,
    merge=_merge_pages,
    result=lambda lake: lake.table(COMPLETE_PULLS).read_or_empty(),
)
"""Appends each personal-list pull once, in the micro-batch where its last missing page arrives."""


def _combine_registry_rows(rows: DataFrame) -> DataFrame:
    seed_aggs = [
        F.max(name).alias(name) for name in ("known", "insertion_date", "source_types")
    ]
    first_seen = F.min("first_seen")
    tags = F.when(
        first_seen.isNotNull(), F.array_distinct(F.flatten(F.collect_set("tags")))
    )
    return rows.groupBy("id").agg(
        *seed_aggs, first_seen.alias("first_seen"), tags.alias("tags")
    )


# The stream processes pages individually, even from incomplete pulls, so it has its own registry.
# Seeded and streamed values use separate columns, so the result is independent of their order.
LIVE_REGISTRY = StateTable(
    "live/movie_registry",
    {
        "id": "bigint",
        "known": "boolean",
        "insertion_date": "date",
        "source_types": "string",
        "first_seen": "date",
        "tags": "array<string>",
    },
    _combine_registry_rows,
)


def _to_registry_rows(rows: DataFrame, **values: Column) -> DataFrame:
    return rows.withColumns(
        {
            name: values.get(name, F.lit(None))
            for name in LIVE_REGISTRY.columns
            if name != "id"
        }
    )


def _seed_registry(lake: Lake, archive: Archive) -> None:
    seed_df = _to_registry_rows(
        archive.read("movie_registry"),
        known=F.lit(True),
        insertion_date=leading_date(F.col("insertion_date")),
        source_types=empty_as_null(F.col("source_types")),
    )
    LIVE_REGISTRY.add(lake, seed_df)


def _extract_registry_rows(landed: DataFrame) -> DataFrame:
    observations_df = MOVIES.sightings(
        parse_pages(landed.where(in_feeds(MOVIES.feeds)), feeds.ID_ITEM)
    )
    return _to_registry_rows(
        observations_df, first_seen=F.col("run_date"), tags=F.array("tag")
    )


REGISTRY = StreamJob(
    "registry",
    ["feed_pages"],
    prepare=_extract_registry_rows,
    merge=lambda lake, observations_df, batch: LIVE_REGISTRY.add(lake, observations_df),
    result=lambda lake: entries(LIVE_REGISTRY.read(lake)),
    seed=_seed_registry,
)
"""Maintains the tags and first-seen date of every listed movie."""


def _to_list_state(snapshots: DataFrame) -> DataFrame:
    date_cols = dict.fromkeys(["add_date", "last_date"], F.col("job_date"))
    entries_df = snapshots.where(F.col("id").isNotNull())
    return entries_df.withColumns(date_cols).select(*LIST_ENTRIES.columns)


def _combine_list_state(rows: DataFrame) -> DataFrame:
    keys = ["owner_id", "feed", "id"]
    add_date = F.min("add_date").alias("add_date")
    # Hash-aggregate the daily duplicates first, so the sort needed for a struct max sees few rows.
    deduped_df = rows.groupBy(*keys, "title", "rating").agg(
        add_date, F.max("last_date").alias("last_date")
    )
    latest = F.max(F.struct("last_date", "title", "rating")).alias("latest")
    return (
        deduped_df.groupBy(*keys)
        .agg(add_date, latest)
        .select(*keys, "add_date", "latest.*")
    )


LIST_ENTRIES = StateTable(
    "live/list_state",
    {
        "owner_id": "bigint",
        "feed": "string",
        "id": "bigint",
        "add_date": "date",
        "last_date": "date",
        "title": "string",
        "rating": "double",
    },
    _combine_list_state,
)

LIST_STATE = StreamJob(
    "list_state",
    ["list_snapshots"],
    prepare=_to_list_state,
    merge=lambda lake, rows, batch: LIST_ENTRIES.add(lake, rows),
    result=LIST_ENTRIES.read,
)
"""Maintains each list entry's first date, last date and latest values without rereading snapshots."""

"""Catalog streaming jobs: ids, movie versions, detail responses and change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import ids
from reelhouse.plans.catalog import REPORTING_NAMES, current_versions
from reelhouse.plans.details import extract_change_events
from reelhouse.plans.lake import Lake
from reelhouse.session import run_concurrently
from reelhouse.sources import documents, exports, schemas
from reelhouse.sources.archive import Archive
from reelhouse.sources.feeds import CHANGES
from reelhouse.sources.pages import in_feeds, parse_pages
from reelhouse.sources.storage import staged
from reelhouse.sources.tables import TableSpec, by_date
from reelhouse.streaming.runner import StreamJob
from reelhouse.streaming.state import StateTable

CURRENT_MOVIES = StateTable(
    "live/movies", {**schemas.MOVIE, "row_id": "bigint"}, current_versions
)

DETAILS_UPSERT = StreamJob(
    "details_upsert",
    ["movie_details"],
    prepare=lambda versions_df: versions_df.where(F.col("id").isNotNull()).drop(
        "landed_at"
    ),
    merge=lambda lake, versions_df, batch: CURRENT_MOVIES.add(lake, versions_df),
    result=CURRENT_MOVIES.read,
)
"""Upserts each movie's latest version; a late-arriving older version never overwrites it."""


def _first_row_per_id(rows: DataFrame) -> DataFrame:
    first_row = F.min(F.struct("streamed", "data_processamento", "source_type"))
    return rows.groupBy("id").agg(first_row.alias("first")).select("id", "first.*")


# A late-arriving line can backdate an id, but only if the id came from the stream, not the seed.
MOVIE_IDS = StateTable(
    "live/movie_ids", {**schemas.KNOWN_IDS, "streamed": "boolean"}, _first_row_per_id
)


def _seed_ids(lake: Lake, archive: Archive) -> None:
    MOVIE_IDS.add(lake, archive.read("known_ids").withColumn("streamed", F.lit(False)))


def _merge_lines(lake: Lake, parsed_df: DataFrame, batch: int) -> None:
    with staged(parsed_df) as lines_df:
        ids_df = ids.build_id_rows(lines_df.where(F.col("id").isNotNull())).withColumn(
            "streamed", F.lit(True)
        )
        skip_reason = (
            F.when(F.col("is_object"), "no id")
            .otherwise("no JSON object")
            .alias("problem")
        )
        skipped_df = lines_df.where(F.col("id").isNull()).select(
            *exports.FILE_KEY, skip_reason
        )
        run_concurrently(
            lake.spark,
            lambda: MOVIE_IDS.add(lake, ids_df),
            lambda: lake.report("skipped_export_lines", f"batch-{batch}", skipped_df),
        )


NEW_IDS = StreamJob(
    "new_ids",
    ["export_lines"],
    prepare=exports.parse_lines,
    merge=_merge_lines,
    result=lambda lake: MOVIE_IDS.read(lake).drop("streamed"),
    seed=_seed_ids,
)
"""Registers each exported id once, with its earliest export date."""


_RESPONSE_KEY_COLUMNS = {"movie_id": "bigint", "run_date": "date", "attempt": "int"}
MEASURES = TableSpec(
    "live/measures",
    {
        **_RESPONSE_KEY_COLUMNS,
        "votos": "bigint",
        "media_votos": "double",
        "popularidade": "double",
    },
    by_date("run_date"),
)


def _extract_measures(responses_df: DataFrame) -> DataFrame:
    classified_df = documents.classify_responses(responses_df).select("*", "movie.*")
    renamed_df = classified_df.withColumnsRenamed(REPORTING_NAMES)
    return renamed_df.select(*MEASURES.columns, "http_status", "outcome")


def _merge_measures(lake: Lake, measures_df: DataFrame, batch: int) -> None:
    table = lake.table(MEASURES)
    keys = list(_RESPONSE_KEY_COLUMNS)
    with staged(measures_df) as responses_df:
        valid_df = responses_df.where(F.col("outcome") == documents.OK)
        invalid_df = responses_df.where(F.col("outcome") != documents.OK)
        invalid_df = invalid_df.select(*keys, "http_status", "outcome")
        run_concurrently(
            lake.spark,
            lambda: table.insert_new(
                valid_df.dropDuplicates(keys), keys, table.partitions_of(valid_df)
            ),
            lambda: lake.report("unusable_responses", f"batch-{batch}", invalid_df),
        )


DETAIL_INGEST = StreamJob(
    "detail_ingest",
    ["detail_responses"],
    prepare=_extract_measures,
    merge=_merge_measures,
    result=lambda lake: lake.table(MEASURES).read_or_empty(),
)
"""Appends the votes and popularity from each valid response, skipping duplicates."""


def _union_changes_and_responses(
    raw_pages_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    change_pages_df = parse_pages(raw_pages_df.where(in_feeds([CHANGES])), CHANGES.item)
    changes_df = extract_change_events(change_pages_df).select(
        "id", F.col("run_date").alias("change_date"), F.lit(True).alias("noticed")
    )
    # A response matches change events from the same day or the previous day.
    fetches_df = responses_df.where(F.col("http_status") == 200).select(
        F.col("movie_id").alias("id"),
        F.explode(F.array("run_date", F.date_sub("run_date", 1))).alias("change_date"),
        F.col("run_date").alias("answered_on"),
        F.lit(False).alias("noticed"),
    )
    return changes_df.unionByName(fetches_df, allowMissingColumns=True)


def _aggregate_change_matches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "change_date").agg(
        F.min("answered_on").alias("answered_on"), F.bool_or("noticed").alias("noticed")
    )


# A response that arrives before its change event is buffered here with `noticed` set to false.
CHANGE_MATCHES = StateTable(
    "live/change_matches",
    {
        "id": "bigint",
        "change_date": "date",
        "answered_on": "date",
        "noticed": "boolean",
    },
    _aggregate_change_matches,
)

CHANGES_ANSWERED = StreamJob(
    "changes_answered",
    ["feed_pages", "detail_responses"],
    prepare=_union_changes_and_responses,
    merge=lambda lake, events_df, batch: CHANGE_MATCHES.add(lake, events_df),
    result=lambda lake: CHANGE_MATCHES.read(lake).where("noticed").drop("noticed"),
)
"""Matches each change event to the date its movie was refetched, if on the same or the next day."""

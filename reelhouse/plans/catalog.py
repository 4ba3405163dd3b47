"""The refined catalog: one silver row per movie, the gold dimension and the daily fact table."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.casts import empty_as_null
from reelhouse.functions.dates import utc_date
from reelhouse.functions.text import add_prefix
from reelhouse.operators.history import latest_per_key, since_high_watermark
from reelhouse.operators.merge import find_changed_keys
from reelhouse.operators.quality import find_duplicate_keys
from reelhouse.plans import details, extract, ids, layout
from reelhouse.plans.lake import Lake, Links
from reelhouse.plans.retirement import exclude_retired
from reelhouse.session import run_concurrently
from reelhouse.sources import exports
from reelhouse.sources.storage import Scratch, staged

VERSION_ORDER = ["updated_date", "row_id"]

# Maps bronze columns to their reporting names.
REPORTING_NAMES = {
    "id_collection": "id_colecao",
    "title": "titulo",
    "original_title": "titulo_original",
    "name_collection": "nome_colecao",
    "genres_name": "generos",
    "overview": "sinopse",
    "runtime": "duracao",
    "budget": "orcamento",
    "revenue": "receita",
    "status": "status_lancamento",
    "release_date": "data_lancamento",
    "original_language": "idioma_original",
    "vote_count": "votos",
    "vote_average": "media_votos",
    "popularity": "popularidade",
}
# Maps bronze image path columns to the URL columns derived from them.
IMAGE_URLS = {
    "backdrop_path": "url_backdrop",
    "backdrop_path_collection": "url_backdrop_colecao",
    "poster_path": "url_poster",
    "poster_path_collection": "url_poster_colecao",
}

log = logging.getLogger(__name__)


def current_versions(bronze: DataFrame) -> DataFrame:
    """Return the latest bronze row for each movie, dropping rows with a null id."""
    return latest_per_key(bronze.where(F.col("id").isNotNull()), ["id"], VERSION_ORDER)


def to_silver(bronze: DataFrame, links: Links = Links()) -> DataFrame:
    """Return the latest bronze row for each movie, with reporting column names and full URLs."""
    urls = {
        url: add_prefix(links.image, F.col(path)) for path, url in IMAGE_URLS.items()
    }
    urls["imdb_url"] = add_prefix(links.title, empty_as_null(F.col("imdb_id")))
    renamed = (
        current_versions(bronze).withColumns(urls).withColumnsRenamed(REPORTING_NAMES)
    )
    return renamed.select(*layout.SILVER_DETAILS.columns)


def refresh_silver(
    lake: Lake,
    day: date | None = None,
    bronze: DataFrame | None = None,
    strict: bool = False,
    compact_from: int = details.COMPACTION_THRESHOLD,
) -> None:
    """Upsert new `bronze` rows (default: the stored table) into silver and check for duplicate ids.

    Only rows updated at or after silver's high watermark are loaded, so late-arriving rows are
    missed; `analytics.versions.find_late_arriving_rows` finds those. Duplicates are reported, and
    fail the run only if `strict` is set.

    After the upsert, date partitions with at least `compact_from` small files are compacted. Both
    steps are committed as one version, so a report that opened silver before this run can still
    read it afterwards.
    """
    if bronze is None:
        bronze = lake.table(layout.BRONZE_DETAILS).read()
    silver = lake.table(layout.SILVER_DETAILS).open()
    increment = since_high_watermark(bronze, silver.read(), "updated_date")
    with staged(to_silver(increment, lake.links)) as updates, silver.revision():
        silver.upsert(updates, ["id"])
        silver.compact(compact_from)
    if duplicate_count := lake.report(
        "duplicate_ids", day, find_duplicate_keys(silver.read(), ["id"])
    ):
        message = f"{duplicate_count} ids are stored more than once in {silver.path}"
        if strict:
            raise ValueError(message)
        log.warning(message)


def refresh_dimension(lake: Lake, silver: DataFrame | None = None) -> None:
    """Upsert new and changed movies from `silver` (default: the stored table) into the dimension.

    Retired movies are excluded. `silver` is read more than once, so stage it if it is expensive.
    """
    if silver is None:
        silver = lake.table(layout.SILVER_DETAILS).read()
    dimension = lake.table(layout.GOLD_DIM_MOVIE).open()
    movies = exclude_retired(lake, silver.select(*dimension.spec.columns))
    if not dimension.partitions():
        dimension.upsert(movies, ["id"])
        return
    with Scratch(lake.spark, "dimension") as scratch, dimension.revision():
        # Materialize the ids so Spark can broadcast a small set instead of shuffling the wide rows.
        changed_ids = scratch.keep(find_changed_keys(dimension.read(), movies, ["id"]))
        dimension.upsert(
            scratch.keep(movies.join(changed_ids, "id", "left_semi")), ["id"]
        )
        dimension.compact(details.COMPACTION_THRESHOLD)


def append_facts(lake: Lake, run_ts: datetime, silver: DataFrame | None = None) -> None:
    """Append every silver movie's votes and popularity as of `run_ts`. Reruns are idempotent."""
    if silver is None:
        silver = lake.table(layout.SILVER_DETAILS).read()
    facts = lake.table(layout.GOLD_FACT_MOVIE).open()
    snapshot = silver.withColumn("job_date", F.lit(run_ts))
    facts.insert_new(snapshot, ["id", "job_date"], [utc_date(run_ts).isoformat()])


def backfill_facts(
    lake: Lake, versions: DataFrame, run_timestamps: Collection[datetime]
) -> None:
    """Backfill the `append_facts` snapshots for all `run_timestamps` (at least one) in one pass.

    Each run uses only the `versions` with an earlier `landed_at`. Reruns are idempotent.
    """
    runs = F.lit(sorted(set(run_timestamps)))
    first_run_index = F.size(
        F.filter(runs, lambda run_ts: run_ts <= F.col("landed_at"))
    )
    measures = ["vote_count", "vote_average", "popularity"]
    # Deduplicate to one row per movie and run, so the number of runs bounds each window partition.
    indexed = versions.where(F.col("id").isNotNull()).withColumn(
        "since", first_run_index
    )
    latest_per_run = latest_per_key(indexed, ["id", "since"], VERSION_ORDER)
    window = Window.partitionBy("id").orderBy("since")
    since = F.col("since")
    latest = {
        name: F.max_by(name, F.struct(*VERSION_ORDER)).over(window) for name in measures
    }
    snapshots = (
        latest_per_run.withColumns(latest)
        .withColumn("until", F.coalesce(F.lead(since).over(window), F.size(runs)))
        .withColumn(
            "job_date", F.explode(F.slice(runs, since + 1, F.col("until") - since))
        )
        .withColumnsRenamed(REPORTING_NAMES)
    )
    partitions = {utc_date(run_ts).isoformat() for run_ts in run_timestamps}
    lake.table(layout.GOLD_FACT_MOVIE).open().insert_new(
        snapshots, ["id", "job_date"], partitions
    )


def run_catalog(lake: Lake, run_ts: datetime) -> None:
    """Run the daily catalog pipeline: id export (if one landed), details, silver and gold.

    Each layer reads the stored upstream layer and is safe to rerun, so the same call resumes an
    interrupted run. Failed movie requests are retried only by a call after that run has completed.
    """
    day = utc_date(run_ts)
    if day in exports.list_export_days(lake.spark, lake.exports_dir):
        ids.load_exports(lake, [day])
    else:
        log.warning("No id export has landed for %s; going on with the known ids", day)
        lake.table(layout.BRONZE_IDS).open()
    details.load_details(lake, run_ts, finish=False)
    refresh_silver(lake, day)
    silver = lake.table(layout.SILVER_DETAILS).read()
    run_concurrently(
        lake.spark,
        lambda: refresh_dimension(lake, silver),
        lambda: append_facts(lake, run_ts, silver),
    )
    extract.finish_fetch(lake, day)

"""Read the input datasets for reports, models and streams from an archive or a lake.

In a lake, the historical datasets are the bronze tables maintained by the daily jobs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import layout, lists
from reelhouse.plans.extract import read_landed_details
from reelhouse.plans.lake import Lake
from reelhouse.sources import feeds, fetch_runs
from reelhouse.sources.archive import DATASETS, Archive
from reelhouse.sources.tables import Table

Source = str | Lake
"""An archive path or a lake."""

_TABLES = {
    "known_ids": layout.BRONZE_IDS,
    "movie_details": layout.BRONZE_DETAILS,
    "popular_history": layout.BRONZE_POPULAR,
    "movie_registry": layout.MOVIE_REGISTRY,
    "tv_registry": layout.TV_REGISTRY,
}


def read_dataset(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a dataset with the schema declared in `sources.archive`."""
    if not isinstance(source, Lake):
        archive = Archive(spark, source)
        if name == "detail_responses":
            return fetch_runs.read_latest_responses(archive, required=True)
        return archive.read(name)
    if name == "detail_responses":
        return read_landed_details(source)
    output_df = _read_job_output(source, name, Table.read_or_empty)
    return source.landing.read_or_empty(name) if output_df is None else output_df


def read_datasets(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read the named datasets in the given order."""
    return [read_dataset(spark, source, name) for name in names]


def read_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Read all daily records of rated episodes."""
    if isinstance(source, Lake):
        return source.table(
            layout.daily_files_spec(feeds.RATED_EPISODES)
        ).read_or_empty()
    return lists.parse_episode_history(read_dataset(spark, source, "episode_files"))


def read_dataset_stream(
    lake: Lake, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a dataset's rows from both the landing zone and the lake's job output.

    An external landing folder may contain the same history that was imported into the tables, so
    in that case only the landing folder is streamed, to avoid duplicates.
    """
    landed_df = lake.landing.watch(name, files_per_batch)
    if lake.landing_dir:
        return landed_df
    output_df = _read_job_output(lake, name, lambda table: table.watch(files_per_batch))
    return landed_df if output_df is None else landed_df.unionByName(output_df)


def _read_job_output(
    lake: Lake, name: str, read: Callable[[Table], DataFrame]
) -> DataFrame | None:
    if name == "list_snapshots":
        return lists.union_snapshots(lake, read)
    if name not in _TABLES:
        return None
    df = read(lake.table(_TABLES[name]))
    if name == "movie_details":
        # Each version is written by the run that fetches it, so the two timestamps are equal.
        df = df.withColumn("landed_at", F.col("updated_date"))
    return df.select(*DATASETS[name])

"""Replay an archive through each streaming job in a scratch lake and return the final table."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.lake import Lake
from reelhouse.sources.archive import Archive
from reelhouse.streaming import catalog, charts, lists
from reelhouse.streaming.runner import StreamJob, replay


def stream_details_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each movie, regardless of arrival order."""
    return _replay(spark, data_dir, catalog.DETAILS_UPSERT)


def stream_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known ids plus each streamed id with its earliest export date.

    Export lines are processed individually.
    """
    return _replay(spark, data_dir, catalog.NEW_IDS)


def stream_detail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the votes and popularity from each valid response, deduplicating redeliveries."""
    return _replay(spark, data_dir, catalog.DETAIL_INGEST)


def stream_changes_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change event with its movie's refetch date, if on the same or the next day."""
    return _replay(spark, data_dir, catalog.CHANGES_ANSWERED)


def stream_pull_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed personal-list pulls with their page and entry counts."""
    return _replay(spark, data_dir, lists.PULL_COMPLETION)


def stream_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie registry after ingesting every readable list page on arrival."""
    return _replay(spark, data_dir, lists.REGISTRY)


def stream_list_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per list entry with its first date, last date and latest values."""
    return _replay(spark, data_dir, lists.LIST_STATE)


def stream_popularity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and maximum of popularity readings per movie and day across regions."""
    return _replay(spark, data_dir, charts.POPULARITY_DAILY)


def _replay(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    return replay(Lake.trial(spark), job, Archive(spark, data_dir))

"""Daily pipeline: runs the bronze, silver and gold jobs in dependency order."""

import hashlib
import itertools
import logging
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import utc_datetime
from reelhouse.plans import catalog, details, ids, layout, lists, popular
from reelhouse.plans.lake import Lake
from reelhouse.plans.registry import MOVIES, SHOWS, Registry, get_registry
from reelhouse.sources import feeds, storage
from reelhouse.sources.feeds import Feed
from reelhouse.sources.tables import TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """An idempotent pipeline step with its output table and optional upstream job (`after`).

    List jobs also stage their ids for a `registry`.
    """

    run: Callable[[Lake, date], None]
    output: TableSpec
    after: str | None = None
    registry: Registry | None = None


def _bronze_list_job(feed: Feed) -> Job:
    return Job(
        lambda lake, day: lists.load_list(lake, feed, day, register=False),
        layout.daily_files_spec(feed),
        registry=get_registry(feed),
    )


def _silver_list_job(feed: Feed) -> Job:
    output, _ = lists.SILVER_TRANSFORMS[feed.name]
    return Job(
        lambda lake, day: lists.rebuild_silver(lake, feed),
        output,
        f"bronze_{feed.name}",
    )


# Topologically sorted: each job is listed after its upstream job.
JOBS = {
    "bronze_id_export": Job(
        lambda lake, day: ids.load_exports(lake, [day]), layout.BRONZE_IDS
    ),
    "bronze_details": Job(
        lambda lake, day: details.load_details(
            lake, utc_datetime(day, details.RUN_TIME)
        ),
        layout.BRONZE_DETAILS,
        after="bronze_id_export",
    ),
    "silver_details": Job(
        catalog.refresh_silver, layout.SILVER_DETAILS, after="bronze_details"
    ),
    "gold_dim_movie": Job(
        lambda lake, day: catalog.refresh_dimension(lake),
        layout.GOLD_DIM_MOVIE,
        after="silver_details",
    ),
    "gold_fact_movie": Job(
        lambda lake, day: catalog.append_facts(
            lake, utc_datetime(day, details.RUN_TIME)
        ),
        layout.GOLD_FACT_MOVIE,
        after="silver_details",
    ),
    "bronze_popular": Job(popular.load_charts, layout.BRONZE_POPULAR),
    "silver_popular": Job(
        lambda lake, day: popular.rebuild_silver(lake),
        layout.SILVER_POPULAR,
        after="bronze_popular",
    ),
    "gold_popular_today": Job(
        popular.publish_today, layout.GOLD_POPULAR, after="silver_popular"
    ),
    **{f"bronze_{feed.name}": _bronze_list_job(feed) for feed in feeds.LISTS},
    "silver_favorites": _silver_list_job(feeds.FAVORITE_MOVIES),
    "silver_now_playing": _silver_list_job(feeds.NOW_PLAYING),
    "silver_rated": _silver_list_job(feeds.RATED_MOVIES),
    "silver_watchlist": _silver_list_job(feeds.WATCHLIST_MOVIES),
    "gold_watchlist": Job(
        lambda lake, day: lists.publish_watchlist(lake),
        layout.GOLD_WATCHLIST,
        after="silver_watchlist",
    ),
}


class JobsFailed(RuntimeError):
    """Raised when jobs fail (`errors`). Skipped downstream jobs are listed in `held_back`."""

    def __init__(
        self, day: date, errors: dict[str, BaseException], skipped_jobs: list[str]
    ):
        super().__init__(f"{day}: failed {sorted(errors)}, held back {skipped_jobs}")
        self.errors = errors
        self.held_back = skipped_jobs


def get_dependency_chain(last: str) -> list[str]:
    """Return the job `last` and all of its upstream jobs, in execution order."""
    upstream = JOBS[last].after
    return [*get_dependency_chain(upstream), last] if upstream else [last]


def run_day(lake: Lake, day: date, jobs: Collection[str] | None = None) -> None:
    """Run the given `jobs` (default: all) for one day. Independent jobs run concurrently.

    A failure skips only its downstream jobs and is raised as `JobsFailed` at the end. Repeating
    the call resumes the run and skips completed jobs, or starts a new run if all have completed.

    Each registry is rewritten once, after all of its list jobs have succeeded or failed.
    """
    if unknown := set(jobs or ()) - JOBS.keys():
        raise ValueError(f"Unknown jobs: {sorted(unknown)}")
    names = [name for name in JOBS if jobs is None or name in jobs]
    if not names:
        return
    registry_merges = {
        registry.name: (registry, list_jobs)
        for registry in (MOVIES, SHOWS)
        if (list_jobs := [name for name in names if JOBS[name].registry is registry])
    }
    progress_dir = _progress_folder(lake, day, [*names, *registry_merges])
    completed = set(storage.list_children(lake.spark, progress_dir))

    def run_job(name: str, upstream: Future | None) -> bool:
        if upstream and (upstream.exception() or not upstream.result()):
            return False
        if name not in completed:
            JOBS[name].run(lake, day)
            storage.make_folder(lake.spark, f"{progress_dir}/{name}")
            log.info("%s: %s is done", day, name)
        return True

    def merge_registry(registry: Registry, list_futures: list[Future]) -> None:
        wait(list_futures)
        # Always merge: a resumed list job stages ids that an earlier merge did not include.
        registry.merge_noted(lake)
        storage.make_folder(lake.spark, f"{progress_dir}/{registry.name}")

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(names) + len(registry_merges)) as pool:
        for name in names:
            target = inheritable_thread_target(lake.spark)(run_job)
            futures[name] = pool.submit(target, name, futures.get(JOBS[name].after))
        for name, (registry, list_jobs) in registry_merges.items():
            target = inheritable_thread_target(lake.spark)(merge_registry)
            futures[name] = pool.submit(
                target, registry, [futures[job] for job in list_jobs]
            )

    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if errors:
        skipped_jobs = [
            name for name in names if name not in errors and not futures[name].result()
        ]
        raise JobsFailed(day, errors, skipped_jobs) from next(iter(errors.values()))


def run_days(
    lake: Lake, days: Iterable[date], jobs: Collection[str] | None = None
) -> None:
    """Run the jobs for each day in chronological order, stopping at the first day that fails."""
    for day in sorted(days):
        run_day(lake, day, jobs)


def create_views(lake: Lake) -> None:
    """Register each job's output table as a temporary view named after the job.

    Partitioned tables expose a `day` or `month` column; filter on it for partition pruning.
    """
    for name, job in JOBS.items():
        lake.table(job.output).view().createOrReplaceTempView(name)


def count_output_rows(lake: Lake) -> DataFrame:
    """Return each job's name and the row count of its output table."""
    counts = [
        lake.table(job.output)
        .read_or_empty()
        .agg(F.lit(name).alias("job"), F.count("*").alias("row_count"))
        for name, job in JOBS.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _progress_folder(lake: Lake, day: date, names: list[str]) -> str:
    """Return the progress folder of the first incomplete run for this day and job selection."""
    selection_hash = hashlib.sha256(",".join(names).encode()).hexdigest()[:12]
    for run_number in itertools.count(1):
        folder = f"{lake.root}/runs/{day}/{selection_hash}-{run_number}"
        if not set(names) <= set(storage.list_children(lake.spark, folder)):
            return folder

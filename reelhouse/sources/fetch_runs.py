"""Track movie document fetch runs with marker files stored alongside the landed responses.

A run requests each id once, with a single retry if throttled. It is marked as started before its
first request and as finished when its job completes. A job that finds an unfinished run *resumes*
it with the ids not yet requested. If all runs are finished, the job starts a *rerun*, which also
retries the ids whose requests failed.

Each run of a day reserves two attempt numbers: 1 and 2, then 3 and 4. Only the markers identify
attempt 3 as part of a rerun. Without a marker, it is an extra attempt from another extractor.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join, anti_join
from reelhouse.sources import documents, storage
from reelhouse.sources.archive import Archive

_RESPONSES_DATASET = "detail_responses"
_REQUEST_KEY = ["movie_id", "run_date"]
_STARTED, _FINISHED = ".started", ".finished"
_ATTEMPTS_PER_RUN = 2


@dataclass(frozen=True, order=True)
class FetchRun:
    """A fetch run for `day` that uses attempt numbers `first_attempt` and `first_attempt + 1`."""

    day: date
    first_attempt: int

    @classmethod
    def named(cls, name: str) -> "FetchRun":
        day, first_attempt = name.split("_")
        return cls(date.fromisoformat(day), int(first_attempt))

    @property
    def name(self) -> str:
        return f"{self.day}_{self.first_attempt}"


def start_or_resume_run(landing: Archive, day: date) -> FetchRun:
    """Return the day's unfinished run, or start a new one with unused attempt numbers."""
    if run := find_unfinished_run(landing, day):
        return run
    used_attempts = [
        run.first_attempt for run in _list_runs_with_marker(landing, _STARTED, day)
    ]
    if landing.has(_RESPONSES_DATASET):
        used_attempts.append(
            _read_landed_responses(landing, day)
            .agg(F.zeroifnull(F.max("attempt")))
            .first()[0]
        )
    previous_run_count = -(-max([0, *used_attempts]) // _ATTEMPTS_PER_RUN)
    run = FetchRun(day, previous_run_count * _ATTEMPTS_PER_RUN + 1)
    _mark(landing, run, _STARTED)
    return run


def find_unfinished_run(landing: Archive, day: date) -> FetchRun | None:
    """Return the day's latest run that started but did not finish, if any."""
    return max(
        _list_runs_with_marker(landing, _STARTED, day)
        - _list_runs_with_marker(landing, _FINISHED, day),
        default=None,
    )


def finish_run(landing: Archive, day: date) -> None:
    """Mark the day's run as finished, if one is in progress."""
    if run := find_unfinished_run(landing, day):
        _mark(landing, run, _FINISHED)


def get_remaining_ids(landing: Archive, run: FetchRun, ids: DataFrame) -> DataFrame:
    """Return each `movie_id` in `ids` not yet requested by this run or resolved by an earlier one."""
    candidate_ids = ids.select("movie_id").dropna().distinct()
    attempt = F.col("attempt")
    processed_ids = (
        _read_landed_responses(landing, run.day)
        .where(attempt >= run.first_attempt)
        .select("movie_id")
    )
    if run.first_attempt > 1:
        outcomes = documents.classify_requests(read_latest_responses(landing, run.day))
        resolved = outcomes.where(F.col("outcome") != documents.FAILED)
        processed_ids = processed_ids.union(resolved.select("movie_id"))
    return anti_join(candidate_ids, processed_ids, ["movie_id"])


def read_latest_responses(
    landing: Archive, day: date | None = None, required: bool = False
) -> DataFrame:
    """Read the responses to the latest request per movie and day, renumbered as attempts 1 and 2.

    All days are read if `day` is omitted. If the dataset does not exist, the result is empty, or an
    error is raised if `required` is set.
    """
    responses = _read_landed_responses(landing, day, required)
    rerun_names = [
        run.name
        for run in _list_runs_with_marker(landing, _STARTED, day)
        if run.first_attempt > 1
    ]
    if not rerun_names:
        return responses
    attempt = F.col("attempt")
    first_attempt = attempt - F.pmod(attempt - 1, F.lit(_ATTEMPTS_PER_RUN))
    attempt_offset = F.when(
        F.concat_ws("_", "run_date", first_attempt).isin(rerun_names), first_attempt - 1
    ).otherwise(0)
    # Few requests are rerun, so aggregate only those to avoid shuffling the other response bodies.
    latest_offsets = (
        responses.where(attempt_offset > 0)
        .groupBy(*_REQUEST_KEY)
        .agg(F.max(attempt_offset).alias("last"))
    )
    latest_responses = lookup_join(responses, latest_offsets, _REQUEST_KEY).where(
        attempt_offset == F.zeroifnull("last")
    )
    return latest_responses.withColumn("attempt", attempt - attempt_offset).drop("last")


def _read_landed_responses(
    landing: Archive, day: date | None, required: bool = False
) -> DataFrame:
    responses = (
        landing.read(_RESPONSES_DATASET)
        if required
        else landing.read_or_empty(_RESPONSES_DATASET)
    )
    return responses.where(F.col("run_date") == F.lit(day)) if day else responses


def _list_runs_with_marker(
    landing: Archive, marker: str, day: date | None
) -> set[FetchRun]:
    file_names = storage.list_children(landing.spark, _folder(landing))
    runs = (
        FetchRun.named(name.removesuffix(marker))
        for name in file_names
        if name.endswith(marker)
    )
    return {run for run in runs if day in (None, run.day)}


def _mark(landing: Archive, run: FetchRun, marker: str) -> None:
    storage.create_text_atomically(
        landing.spark, f"{_folder(landing)}/{run.name}{marker}", ""
    )


def _folder(landing: Archive) -> str:
    return f"{landing.folder}/fetch_runs"

"""Run streaming jobs over the files that land in an archive's directories.

Late rows must never be dropped, so there is no watermark, and Spark's state store would grow
without bound on the executors. The jobs therefore keep their state in their own tables.
Spark reprocesses the last micro-batch after a failure, which is safe as every merge is idempotent.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelhouse.plans.datasets import read_dataset_stream
from reelhouse.plans.lake import Lake
from reelhouse.sources.archive import Archive


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    `prepare` statelessly transforms one stream per dataset into a single stream. `merge` writes a
    micro-batch of that stream, given its batch ID. `result` reads the output written so far. `seed`
    backfills the job's table from a historical archive, for jobs that build on existing history.
    """

    name: str
    datasets: Sequence[str]
    prepare: Callable[..., DataFrame]
    merge: Callable[[Lake, DataFrame, int], None]
    result: Callable[[Lake], DataFrame]
    seed: Callable[[Lake, Archive], None] = lambda lake, archive: None


def start(
    lake: Lake,
    job: StreamJob,
    streams: Sequence[DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job, resuming from its checkpoint.

    The query stops after processing all available data, unless `interval` sets a processing-time
    trigger such as '1 minute'.
    """
    writer = job.prepare(*streams).writeStream
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return (
        writer.option("checkpointLocation", f"{lake.root}/checkpoints/{job.name}")
        .foreachBatch(lambda batch_df, batch_id: job.merge(lake, batch_df, batch_id))
        .start()
    )


def start_live_stream(
    lake: Lake, job: StreamJob, interval: str | None = None
) -> StreamingQuery:
    """Start a job on a lake's landed files and job outputs. The lake may be empty."""
    return start(
        lake,
        job,
        [read_dataset_stream(lake, dataset) for dataset in job.datasets],
        interval,
    )


def replay(
    lake: Lake, job: StreamJob, archive: Archive, num_batches: int = 3
) -> DataFrame:
    """Replay an entire archive through a job in about `num_batches` micro-batches."""
    job.seed(lake, archive)
    streams = [
        _read_replay_stream(lake, archive, dataset, num_batches)
        for dataset in job.datasets
    ]
    query = start(lake, job, streams)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return job.result(lake)


def _read_replay_stream(
    lake: Lake, archive: Archive, dataset: str, num_batches: int
) -> DataFrame:
    df = archive.read(dataset)
    if len(df.inputFiles()) < max(num_batches, 2):
        # Micro-batches consist of whole files, so rewrite the dataset as more, smaller files.
        rows_per_file = math.ceil(df.count() / num_batches)
        archive = lake.landing
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            archive.path(dataset)
        )
    num_files = len(archive.read(dataset).inputFiles())
    return archive.watch(dataset, max(math.ceil(num_files / num_batches), 1))

"""All streaming jobs, keyed by name."""

from reelhouse.streaming import catalog, charts, lists

STREAM_JOBS = {
    job.name: job
    for job in (
        catalog.DETAILS_UPSERT,
        catalog.NEW_IDS,
        catalog.DETAIL_INGEST,
        catalog.CHANGES_ANSWERED,
        lists.PULL_COMPLETION,
        lists.REGISTRY,
        lists.LIST_STATE,
        charts.POPULARITY_DAILY,
    )
}

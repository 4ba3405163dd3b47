"""File maintenance for a lake's versioned tables, run independently of data loads."""

from collections.abc import Collection
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.plans import daily, layout
from reelhouse.plans.lake import Lake
from reelhouse.plans.registry import MOVIES, SHOWS
from reelhouse.session import run_concurrently
from reelhouse.streaming import catalog, charts, lists

_SPECS = [
    *(job.output for job in daily.JOBS.values()),
    layout.GOLD_RETIRED_MOVIES,
    *(
        spec
        for registry in (MOVIES, SHOWS)
        for spec in (registry.spec, *map(registry.inbox, registry.feeds))
    ),
    catalog.CURRENT_MOVIES.spec,
    catalog.MOVIE_IDS.spec,
    catalog.CHANGE_MATCHES.spec,
    lists.LIVE_REGISTRY.spec,
    lists.LIST_ENTRIES.spec,
    charts.DAILY_POPULARITY,
]
VERSIONED_SPECS = {spec.name: spec for spec in _SPECS if spec.versioned}
_FILE_STRUCT = pa.struct(
    {"table": pa.string(), "path": pa.string(), "bytes": pa.int64()}
)


def compact(
    lake: Lake,
    table_names: Collection[str] | None = None,
    small_bytes: int | None = None,
) -> None:
    """Compact small files in the given tables, or all in `VERSIONED_SPECS`. Rows are unchanged."""
    tables = [
        lake.table(VERSIONED_SPECS[name]) for name in table_names or VERSIONED_SPECS
    ]
    run_concurrently(
        lake.spark,
        *[partial(table.compact, small_bytes=small_bytes) for table in tables],
    )


def unused_files(lake: Lake) -> DataFrame:
    """Return (`table`, `path`, `bytes`) for each data file that readers no longer need.

    An application only deletes files it wrote itself, so files from earlier applications remain
    until a later write reuses their directory. The listed files are safe to delete provided no job
    was writing during the listing.
    """
    file_records = [
        (name, f"{lake.root}/{path}", size)
        for name, spec in VERSIONED_SPECS.items()
        for path, size in lake.table(spec).versions.unused_files().items()
    ]
    return lake.spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(file_records, _FILE_STRUCT))
    )

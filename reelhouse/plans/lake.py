"""Shared job context: the storage root, landing zone and report storage."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.archive import Archive
from reelhouse.sources.client import Api
from reelhouse.sources.feeds import Feed
from reelhouse.sources.folder_tables import FolderTable
from reelhouse.sources.pages import in_feeds
from reelhouse.sources.storage import Scratch
from reelhouse.sources.tables import TableSpec
from reelhouse.sources.versioned_tables import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Links:
    """Prefixes for building URLs from external ids and image paths."""

    title: str = "https://titles.example/pt/title/"
    image: str = "https://images.example/t/p/original"


@dataclass(frozen=True)
class Lake:
    """Provides access to the tables under one storage `root`.

    Jobs read API responses from `landing_dir` (default: `<root>/landing`). If `api` is set, detail
    jobs first fetch any documents that have not landed yet. If `require_pulls` is set, list and
    chart jobs fail on days with no complete pull, so an outage cannot change a published table.
    `reader_grace` is how long a versioned table read stays valid, regardless of concurrent writes.
    """

    spark: SparkSession
    root: str
    landing_dir: str | None = None
    api: Api | None = None
    links: Links = Links()
    require_pulls: bool = True
    reader_grace: timedelta = timedelta()
    _drafts: Mapping[str, VersionedTable] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def trial(cls, spark: SparkSession, landing_dir: str | None = None) -> "Lake":
        """Create an empty lake in the cluster's shared folder for the application's lifetime.

        Intended for replays, so days without pulls do not fail.
        """
        return cls(spark, Scratch(spark, "lake").path, landing_dir, require_pulls=False)

    @property
    def landing(self) -> Archive:
        """The landing zone for raw API responses."""
        return Archive(self.spark, self.landing_dir or f"{self.root}/landing")

    @property
    def exports_dir(self) -> str:
        """The directory containing the landed id exports."""
        return f"{self.root}/exports"

    def table(self, spec: TableSpec) -> FolderTable | VersionedTable:
        """Return the table for `spec`, or its draft if one is open."""
        if spec.name in self._drafts:
            return self._drafts[spec.name]
        if spec.versioned:
            return VersionedTable(self.spark, self.root, spec, self.reader_grace)
        return FolderTable(self.spark, self.root, spec)

    @contextmanager
    def drafting(self, *specs: TableSpec) -> Iterator["Lake"]:
        """Yield a lake that isolates writes to the given versioned tables (write-audit-publish).

        The `with` block can read its uncommitted rows. On success, the tables are published one at
        a time in the given order. If the block raises, all of them are left unchanged.
        """
        with ExitStack() as revisions:
            drafts = {
                spec.name: revisions.enter_context(self.table(spec).revision())
                for spec in reversed(specs)
            }
            yield replace(self, _drafts={**self._drafts, **drafts})

    def pages(self, feeds: Iterable[Feed], day: date | None = None) -> DataFrame:
        """Read the landed pages of `feeds` for runs on one UTC day or on all days."""
        pages = self.landing.pages_on(day) if day else self.landing.read("feed_pages")
        return pages.where(in_feeds(feeds))

    def report(self, name: str, run: date | str | None, df: DataFrame) -> int:
        """Write a run's report to `reports/<name>`, then log and return its row count.

        A rerun overwrites its previous report. If `run` is None, the report covers all days.
        """
        path = f"{self.root}/reports/{name}/run={run or 'all'}"
        metrics = Observation()
        df.observe(metrics, F.count("*").alias("rows")).write.parquet(path, "overwrite")
        count = metrics.get["rows"]
        log.info("%s: %d rows in %s", name, count, path)
        return count

    def read_report(self, name: str) -> DataFrame:
        """Read a report across all runs, including the `run` partition column."""
        return self.spark.read.parquet(f"{self.root}/reports/{name}")

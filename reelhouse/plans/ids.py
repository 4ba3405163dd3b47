"""Load the movie id table from the daily export. The table determines which details to fetch."""

from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import timestamp_at_utc
from reelhouse.operators.history import first_seen
from reelhouse.plans import layout
from reelhouse.plans.lake import Lake
from reelhouse.session import run_concurrently
from reelhouse.sources import csv_files, exports, schemas
from reelhouse.sources.storage import RunDirectory, Scratch
from reelhouse.sources.tables import TableSpec
from reelhouse.sources.versioned_tables import VersionedTable

SOURCE_TYPE = "daily_dump"
LOAD_TIME = time(9, 0)


def build_id_rows(exported_ids: DataFrame) -> DataFrame:
    """Deduplicate (`export_date`, `id`) rows into id table rows dated by each id's first export."""
    return first_seen(exported_ids, ["id"], "export_date", "first_export").select(
        "id",
        F.lit(SOURCE_TYPE).alias("source_type"),
        timestamp_at_utc(F.col("first_export"), LOAD_TIME).alias("data_processamento"),
    )


def load_exports(lake: Lake, days: Sequence[date]) -> None:
    """Insert new ids from the exports for `days`, equivalent to loading each day in order.

    Existing rows are never updated. A file with a malformed line is reported and skipped entirely.
    A missing export raises an error.
    """
    lines = exports.read_exports(lake.spark, lake.exports_dir, days)
    table = lake.table(layout.BRONZE_IDS).open()
    with Scratch(lake.spark, "exports") as scratch:
        accepted, rejected = exports.validate_exports(lines, scratch)
        run_concurrently(
            lake.spark,
            lambda: lake.report(
                "rejected_export_files", max(days, default=None), rejected
            ),
            lambda: table.insert_new(build_id_rows(accepted), ["id"]),
        )


class IdStaging:
    """Stages one export's ids as plain CSV for external systems and loads it into a staging table.

    The CSV has a fixed path in the lake. The staging table is owned by this instance.
    """

    def __init__(self, lake: Lake):
        self.csv_path = f"{lake.root}/staging/movie_ids.csv"
        self._folder = RunDirectory(lake.spark, f"{lake.root}/staging/load")
        spec = TableSpec("movie_ids", schemas.KNOWN_IDS, versioned=True)
        self.table = VersionedTable(lake.spark, self._folder.path, spec)

    def load(self, lines: DataFrame) -> None:
        """Overwrite the CSV with one export's distinct ids, then reload the table from it."""
        with Scratch(self.table.spark, "exports") as scratch:
            accepted, _ = exports.validate_exports(lines, scratch)
            csv_files.write_plain_csv(build_id_rows(accepted), self.csv_path)
        # Schema inference picks the narrowest type; the table upcasts it to the declared type.
        self.table.replace(
            csv_files.read_with_inferred_schema(self.table.spark, self.csv_path)
        )

    def drop(self) -> None:
        """Drop the staging table if it exists."""
        self._folder.drop()

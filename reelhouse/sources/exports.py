"""The daily export of all movie ids, stored as gzipped JSON Lines files.

Exports are partitioned as `<folder>/label=<MM_dd_yyyy>/file_id=<n>/`. A source file may be stored as
several part files, because gzip is not splittable and one large part would be read by a single task.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.session import batched_listing
from reelhouse.sources import schemas, storage
from reelhouse.sources.json_text import with_json_object
from reelhouse.sources.storage import Scratch

FILE_KEY = ("export_date", "file_id")
LINE_SCHEMA = {"id": "bigint"}
# The date format of an export label, in Spark and Python syntax.
_LABEL_PATTERN = "MM_dd_yyyy"
_LABEL_FORMAT = "%m_%d_%Y"


def label(day: date) -> str:
    """Format a date as an export label."""
    return day.strftime(_LABEL_FORMAT)


def write_exports(lines: DataFrame, folder: str) -> None:
    """Write export lines as gzip files, overwriting partitions with the same date and file id."""
    labelled = lines.select(
        F.date_format("export_date", _LABEL_PATTERN).alias("label"),
        "file_id",
        "json_line",
    )
    writer = labelled.hint("rebalance", "label", "file_id").write.partitionBy(
        "label", "file_id"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
        folder, "gzip"
    )


def list_export_days(spark: SparkSession, folder: str) -> list[date]:
    """List the dates that have an export, in ascending order."""
    partitions = [
        name
        for name in storage.list_children(spark, folder)
        if name.startswith("label=")
    ]
    return sorted(
        datetime.strptime(name, f"label={_LABEL_FORMAT}").date() for name in partitions
    )


def read_exports(spark: SparkSession, folder: str, days: Sequence[date]) -> DataFrame:
    """Read the export lines for `days`. Raise `FileNotFoundError` if any export is missing."""
    paths = [f"{folder}/label={label(day)}" for day in days]
    if missing := [path for path in paths if not storage.exists(spark, path)]:
        raise FileNotFoundError(f"No id export at {', '.join(missing)}")
    if not paths:
        return schemas.empty_dataframe(spark, schemas.EXPORT_LINES)
    reader = spark.read.schema("value string, label string, file_id bigint")
    with batched_listing(spark):
        lines = reader.option("basePath", folder).text(paths, lineSep="\n")
    return lines.select(
        "file_id",
        F.to_date("label", _LABEL_PATTERN).alias("export_date"),
        F.col("value").alias("json_line"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON line, returning its file key, an `is_object` flag and its `id`, if any."""
    line = F.col("line")
    parsed = with_json_object(lines, "line", F.col("json_line"), LINE_SCHEMA)
    return parsed.select(
        *FILE_KEY, line.isNotNull().alias("is_object"), line["id"].alias("id")
    )


def validate_exports(lines: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Return the (`export_date`, `id`) rows from accepted files, and the rejected files.

    A file with any line that is not a JSON object may be truncated, so it is rejected entirely.
    """
    parsed = scratch.keep(parse_lines(lines))
    malformed = parsed.where(~F.col("is_object"))
    # Materialize the rejected files so that Spark knows their size and can broadcast them if small.
    rejected = scratch.keep(
        malformed.groupBy(*FILE_KEY).agg(F.count("*").alias("bad_lines"))
    )
    accepted = lookup_join(
        parsed.where(F.col("id").isNotNull()), rejected, FILE_KEY, "left_anti"
    )
    return accepted.select("export_date", "id"), rejected

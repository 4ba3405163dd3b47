"""A directory of input datasets: landed API responses and history that predates the lake."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.casts import empty_as_null
from reelhouse.functions.dates import is_on_utc_day, utc_day
from reelhouse.sources import schemas, storage

DATASETS = {
    "export_lines": schemas.EXPORT_LINES,
    "feed_pages": schemas.FEED_PAGES,
    "detail_responses": schemas.DETAIL_RESPONSES,
    "known_ids": schemas.KNOWN_IDS,
    "movie_details": schemas.MOVIE_DETAILS,
    "list_snapshots": schemas.LIST_SNAPSHOTS,
    "popular_history": schemas.POPULAR_HISTORY,
    "episode_files": schemas.EPISODE_FILES,
    "movie_registry": schemas.REGISTRY,
    "tv_registry": schemas.REGISTRY,
}
_PARTITION_COLUMNS = {
    "export_lines": ["export_date"],
    "feed_pages": ["run_date", "feed"],
    "detail_responses": ["run_date"],
}


@dataclass(frozen=True)
class Archive:
    """Stores each of `DATASETS` at `<folder>/<name>.parquet`, as a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a dataset."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a dataset exists."""
        return storage.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a dataset with its declared schema."""
        return self._scan(name).select(*DATASETS[name])

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a dataset, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name)
            if self.has(name)
            else schemas.empty_dataframe(self.spark, DATASETS[name])
        )

    def pages_on(self, day: date) -> DataFrame:
        """Read the feed pages of one UTC day's runs, pruning date partitions if there are any."""
        pages = self._scan("feed_pages").where(is_on_utc_day(F.col("run_ts"), day))
        if "run_date" in pages.columns:
            pages = pages.where(F.col("run_date") == F.lit(day))
        return pages.select(*schemas.FEED_PAGES)

    def land(self, name: str, df: DataFrame) -> None:
        """Append rows to a dataset. API responses are partitioned by date."""
        df = df.select(*DATASETS[name])
        if name == "feed_pages":
            df = df.withColumn("run_date", utc_day(F.col("run_ts")))
        storage.with_append_mode(df.write).partitionBy(
            *_PARTITION_COLUMNS.get(name, [])
        ).parquet(self.path(name))

    def watch(self, name: str, files_per_batch: int = 1_000) -> DataFrame:
        """Read a dataset as a stream, creating its directory if it does not exist yet."""
        if not self.has(name):
            storage.make_folder(self.spark, self.path(name))
        columns = DATASETS[name]
        reader = storage.file_stream_reader(self.spark, files_per_batch).schema(
            schemas.to_ddl(columns)
        )

        def restore_partition_value(column: str) -> Column:
            path_value = F.regexp_extract(
                "_metadata.file_path", f".*/{column}=([^/]+)/", 1
            )
            return F.coalesce(
                column, empty_as_null(path_value).try_cast(columns[column])
            )

        partition_columns = [
            column for column in _PARTITION_COLUMNS.get(name, []) if column in columns
        ]
        df = reader.parquet(self.path(name))
        return df.withColumns(
            {column: restore_partition_value(column) for column in partition_columns}
        )

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(DATASETS[name])).parquet(
            self.path(name)
        )


def collect_distinct_dates(df: DataFrame, date_column: Column) -> list[date]:
    """Collect the distinct non-null dates in ascending order, for use as a job's run dates."""
    return sorted(
        row[0] for row in df.select(date_column).dropna().distinct().collect()
    )

"""Test data builders and helpers."""

import json
import uuid
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.archive import DATASETS
from reelhouse.sources.schemas import Columns
from reelhouse.sources.versioned_tables import VersionedTable

D1 = date(2025, 6, 1)
D2 = date(2025, 6, 2)
D3 = date(2025, 6, 3)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(day: date, hour: int = 4, minute: int = 0) -> datetime:
    return datetime(day.year, day.month, day.day, hour, minute, tzinfo=UTC)


def _to_arrow_table(columns: Columns, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema: Columns | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts, with nulls for missing values.

    `schema` may be a DDL string such as 'a int'.
    """
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def land(archive_dir: str | Path, dataset: str, rows: Iterable[dict | tuple]) -> None:
    """Append rows as a single Parquet file to a dataset in `archive_dir`."""
    dataset_dir = Path(archive_dir, f"{dataset}.parquet")
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(DATASETS[dataset], rows),
        dataset_dir / f"{uuid.uuid4().hex}.parquet",
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def current_files(table: VersionedTable, *partitions: str) -> set[Path]:
    """Return the files in the table's current version, optionally filtered by partition."""
    root = table.path.removesuffix(table.spec.name)
    return {Path(root, path) for path in table.files(partitions or None)}


def files_per_partition(directory: str | Path) -> Counter:
    return Counter(path.parent.name for path in data_files(directory))


def make_page(
    page_number: int = 1,
    results: Iterable[dict | int] | None = (),
    total: int | None = 1,
    *,
    feed: str = "favorite_movies",
    owner: int = 1,
    run: datetime = at(D1),
    status: int | None = 200,
) -> dict:
    """Build a raw page record.

    Each result may be a dict or just an ID. Passing None for `results` or `total` omits the
    corresponding key from the body.
    """
    body = {}
    if results is not None:
        body["results"] = [
            {"id": item} if isinstance(item, int) else item for item in results
        ]
    if total is not None:
        body["total_pages"] = total
    return {
        "owner_id": owner,
        "feed": feed,
        "run_ts": run,
        "page": page_number,
        "http_status": status,
        "body": json.dumps(body),
    }


def make_response(
    movie_id: int,
    run_date: date = D1,
    attempt: int = 1,
    http_status: int | None = 200,
    **fields,
) -> dict:
    """Build a raw detail response whose JSON body contains the movie ID and `fields`."""
    return {
        "movie_id": movie_id,
        "run_date": run_date,
        "attempt": attempt,
        "http_status": http_status,
        "body": json.dumps({"id": movie_id, **fields}),
    }


def make_movie_version(
    row_id: int, movie_id: int | None, updated_at: datetime, **fields
) -> dict:
    """Build a movie version whose first-load, update and landing times default to `updated_at`."""
    timestamps = dict.fromkeys(["job_date", "updated_date", "landed_at"], updated_at)
    return {"row_id": row_id, "id": movie_id, **timestamps, **fields}

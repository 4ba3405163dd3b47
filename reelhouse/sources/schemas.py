"""Schemas of the raw responses and history tables, as mappings of column name to type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string, also valid inside `struct<...>`."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select exactly `columns`, in order and cast to their types. A missing column is an error."""
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype})" for name, dtype in columns.items()]
    )


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


EXPORT_LINES = {"file_id": "bigint", "export_date": "date", "json_line": "string"}

FEED_PAGES = {
    "owner_id": "bigint",
    "feed": "string",
    "run_ts": "timestamp",
    "page": "int",
    "http_status": "int",
    "body": "string",
}

DETAIL_RESPONSES = {
    "movie_id": "bigint",
    "run_date": "date",
    "attempt": "int",
    "http_status": "int",
    "body": "string",
}

KNOWN_IDS = {"id": "bigint", "source_type": "string", "data_processamento": "timestamp"}

MOVIE = {
    "id": "bigint",
    "backdrop_path": "string",
    "id_collection": "bigint",
    "name_collection": "string",
    "poster_path_collection": "string",
    "backdrop_path_collection": "string",
    "budget": "bigint",
    "genres_name": "string",
    "homepage": "string",
    "imdb_id": "string",
    "original_language": "string",
    "original_title": "string",
    "overview": "string",
    "popularity": "double",
    "poster_path": "string",
    "release_date": "date",
    "revenue": "bigint",
    "runtime": "bigint",
    "status": "string",
    "title": "string",
    "vote_average": "double",
    "vote_count": "bigint",
    "job_date": "timestamp",
    "updated_date": "timestamp",
}

MOVIE_DETAILS = {"row_id": "bigint", **MOVIE, "landed_at": "timestamp"}

LIST_SNAPSHOTS = {
    "owner_id": "bigint",
    "feed": "string",
    "id": "bigint",
    "original_title": "string",
    "title": "string",
    "rating": "double",
    "job_date": "date",
}

POPULAR_HISTORY = {
    "owner_id": "bigint",
    "id": "bigint",
    "title": "string",
    "popularity": "double",
    "job_date": "timestamp",
}

EPISODE_FILES = {"file_path": "string", "owner_id": "bigint", "csv_text": "string"}

# `insertion_date` is a string because older registry files include a time and a UTC offset.
REGISTRY = {"id": "bigint", "insertion_date": "string", "source_types": "string"}

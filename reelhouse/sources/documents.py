"""Validate the movie documents in API responses and flatten them into bronze columns."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.casts import iso_date, whole_number
from reelhouse.functions.text import join_genres
from reelhouse.sources.json_text import is_json, with_json_object

OK = "ok"
NOT_FOUND = "not_found"
FAILED = "failed"
INVALID = "invalid"
ADULT = "adult"
SKIPPED_OUTCOMES = (INVALID, ADULT)
TOO_MANY_REQUESTS = 429

_TEXT_FIELDS = (
    "backdrop_path",
    "homepage",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "poster_path",
    "status",
    "title",
)
# These default to 0 when the key is missing, but an explicit JSON null is preserved.
_NUMERIC_FIELDS = {
    "budget": "bigint",
    "revenue": "bigint",
    "runtime": "bigint",
    "vote_count": "bigint",
    "popularity": "double",
    "vote_average": "double",
}
DOCUMENT_SCHEMA = {
    "id": "bigint",
    "adult": "boolean",
    "release_date": "string",
    "genres": "array<struct<name string>>",
    "belongs_to_collection": (
        "struct<id string, name string, poster_path string, backdrop_path string>"
    ),
    **dict.fromkeys(_TEXT_FIELDS, "string"),
    **_NUMERIC_FIELDS,
}


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with its `outcome` and, if that is 'ok', a `movie` struct.

    A malformed document affects only its own row.
    """
    status = F.col("http_status")
    body = F.col("body")
    document = F.col("document")
    parsed = with_json_object(
        responses, "document", F.when(status == 200, body), DOCUMENT_SCHEMA
    )
    outcome = (
        F.when(status == 404, NOT_FOUND)
        .when(~status.eqNullSafe(200), FAILED)
        .when(document.isNull() & ~is_json(body), FAILED)
        .when(document["id"].isNull(), INVALID)
        .when(document["adult"], ADULT)
        .when(F.exists(document["genres"]["name"], F.isnull), FAILED)
        .otherwise(OK)
    )
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn("_keys", _top_level_keys(document, body))
        .withColumn(
            "movie",
            F.when(F.col("outcome") == OK, _flatten_document(document, F.col("_keys"))),
        )
        .drop("body", "document", "_keys")
    )


def classify_requests(responses: DataFrame) -> DataFrame:
    """Return one row per (`movie_id`, `run_date`), classified by its final response.

    The final response is attempt 1, or attempt 2 if the first was throttled (`retried`).
    A request whose final response is missing is classified as failed.
    """
    attempt = F.col("attempt")

    def get_attempt_value(attempt_number: int, column: str) -> Column:
        return F.any_value(
            F.when(attempt == attempt_number, F.col(column)), ignoreNulls=True
        )

    retried = get_attempt_value(1, "http_status").eqNullSafe(TOO_MANY_REQUESTS)

    def get_final_value(column: str) -> Column:
        return F.when(retried, get_attempt_value(2, column)).otherwise(
            get_attempt_value(1, column)
        )

    return (
        classify_responses(responses)
        .groupBy("movie_id", "run_date")
        .agg(
            F.coalesce(get_final_value("outcome"), F.lit(FAILED)).alias("outcome"),
            get_final_value("http_status").alias("http_status"),
            retried.alias("retried"),
            get_final_value("movie").alias("movie"),
        )
    )


def movies(classified_requests: DataFrame, fetched_at: Column) -> DataFrame:
    """Build bronze rows from successful requests, with `fetched_at` as the load and update time."""
    return classified_requests.where(F.col("outcome") == OK).select(
        F.col("movie_id").alias("id"),
        "movie.*",
        fetched_at.alias("job_date"),
        fetched_at.alias("updated_date"),
    )


def _top_level_keys(document: Column, body: Column) -> Column:
    """Extract the JSON keys only when needed to tell a missing numeric field from a null one."""
    has_null_numeric = reduce(
        operator.or_, [document[name].isNull() for name in _NUMERIC_FIELDS]
    )
    return F.when(document.isNotNull() & has_null_numeric, F.json_object_keys(body))


def _flatten_document(document: Column, keys: Column) -> Column:
    collection = document["belongs_to_collection"]
    return F.struct(
        whole_number(collection["id"]).alias("id_collection"),
        collection["name"].alias("name_collection"),
        collection["poster_path"].alias("poster_path_collection"),
        collection["backdrop_path"].alias("backdrop_path_collection"),
        join_genres(document["genres"]["name"]).alias("genres_name"),
        iso_date(document["release_date"]).alias("release_date"),
        *[document[name].alias(name) for name in _TEXT_FIELDS],
        *[
            F.coalesce(document[name], F.when(~F.array_contains(keys, name), 0)).alias(
                name
            )
            for name in _NUMERIC_FIELDS
        ],
    )

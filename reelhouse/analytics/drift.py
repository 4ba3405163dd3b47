"""Schema drift detection: profile the fields the API returns, regardless of declared schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.casts import empty_as_null
from reelhouse.functions.dates import utc_day
from reelhouse.functions.text import join_tags
from reelhouse.session import switched_on
from reelhouse.sources.json_text import is_json
from reelhouse.sources.pages import PAGE_KEY
from reelhouse.sources.storage import materialize

DETAILS_SOURCE = "details"
_SOURCE_DAY_KEYS = ["source", "run_date"]
# The loads keep the last value of a duplicate JSON key; without this, such a body fails to parse.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def profile_fields(responses: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """Return missing counts, null counts and observed JSON types per source, day and field.

    A record is a movie document or a page result; its source is 'details' or the feed name. A field
    seen on any day gets a row for every day of its source, which makes dropped fields visible.
    """
    with switched_on(responses.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        # One row per source, day and field, plus a null-field row that holds the record count.
        field_counts = materialize(
            _count_fields(_extract_records(responses, landed_pages))
        )

    daily_totals = field_counts.where(F.col("field").isNull()).select(
        *_SOURCE_DAY_KEYS, F.col("present").alias("records")
    )
    fields = field_counts.select("source", "field").dropna().distinct()
    return (
        daily_totals.join(fields, "source")
        .join(field_counts, [*_SOURCE_DAY_KEYS, "field"], "left")
        .select(
            *_SOURCE_DAY_KEYS,
            "field",
            "records",
            (F.col("records") - F.zeroifnull("present")).alias("absent_count"),
            F.zeroifnull("nulls").alias("null_count"),
            "value_types",
        )
    )


def _extract_records(responses: DataFrame, landed_pages: DataFrame) -> DataFrame:
    documents = _parse_json_bodies(
        responses, ["movie_id", "run_date", "attempt"]
    ).select(F.lit(DETAILS_SOURCE).alias("source"), "run_date", "record")
    page_results = _parse_json_bodies(landed_pages, list(PAGE_KEY)).select(
        "feed",
        utc_day(F.col("run_ts")),
        F.explode(F.try_variant_get("record", "$.results", "array<variant>")),
    )
    return documents.union(page_results)


def _parse_json_bodies(responses: DataFrame, keys: list[str]) -> DataFrame:
    body = F.col("body")
    ok_responses = (
        responses.where(F.col("http_status") == 200).select(*keys, body).distinct()
    )
    return ok_responses.where(is_json(body)).withColumn(
        "record", F.try_parse_json(body)
    )


def _count_fields(records: DataFrame) -> DataFrame:
    def make_field(field: Column, json_type: Column) -> Column:
        return F.struct(field.alias("field"), json_type.alias("kind"))

    entries = F.map_entries(F.try_variant_get("record", "$", "map<string, variant>"))
    fields = F.transform(
        entries, lambda entry: make_field(entry["key"], _json_type(entry["value"]))
    )
    null_string = F.lit(None).cast("string")
    return (
        records.select(
            *_SOURCE_DAY_KEYS,
            F.inline(F.array_append(fields, make_field(null_string, null_string))),
        )
        .groupBy(*_SOURCE_DAY_KEYS, "field", "kind")
        .count()
        .groupBy(*_SOURCE_DAY_KEYS, "field")
        .agg(
            F.sum("count").alias("present"),
            F.sum(F.when(F.col("kind").isNull(), F.col("count"))).alias("nulls"),
            empty_as_null(join_tags(F.collect_set("kind"))).alias("value_types"),
        )
    )


def _json_type(value: Column) -> Column:
    """Return the JSON type name of a variant, or null for a JSON null."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return F.when(
        type_name.isin("array", "boolean", "object", "string"), type_name
    ).when(type_name != "void", "number")

"""Strict parsing of JSON string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.schemas import Columns, to_ddl

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flaw",
}
_FIELD_AFTER_OBJECT = r'\}\s*+,\s*+"'


def _parse(text: Column, value: Columns) -> Column:
    # Spark ignores trailing content after the first JSON value. Wrap the text in an envelope whose
    # sentinel field is reached only after a complete value, optionally followed by extra fields.
    envelope = F.concat(F.lit('{"_value":'), text, F.lit(',"_closed":true}'))
    return F.from_json(
        envelope, to_ddl({**value, "_closed": "boolean", "_flaw": "string"}), _STRICT
    )


def _fits_envelope(text: Column) -> Column:
    expected = F.struct(
        F.lit(True).alias("_closed"), F.lit(None).cast("string").alias("_flaw")
    )
    return _parse(text, {}).eqNullSafe(expected)


def _is_one_element(text: Column) -> Column:
    # Another field or a closing brace may follow a value in an object, but not in an array. Text
    # that parses in both contexts therefore has no trailing content.
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON value of any type. SQL NULL is not."""
    return _is_one_element(text) & _fits_envelope(text)


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: Columns
) -> DataFrame:
    """Add the struct column `name`, which is null unless `text` is a well-formed JSON object.

    Missing, null or mistyped fields are parsed as null. Fields not in `schema` are ignored.
    """
    # The generator blocks predicate pushdown, so the JSON is parsed once rather than per filter.
    envelope = F.inline(F.array(_parse(text, {"_value": f"struct<{to_ddl(schema)}>"})))
    # Spark marks both type mismatches and syntax errors as corrupt; only those rows are reparsed.
    is_valid_envelope = F.col("_closed") & (
        F.col("_flaw").isNull() | _fits_envelope(text)
    )
    # A valid envelope can still contain extra fields after the object; reparse only possible cases.
    is_well_formed = is_valid_envelope & (
        ~text.rlike(_FIELD_AFTER_OBJECT) | _is_one_element(text)
    )
    return df.select("*", envelope).select(
        *df.columns, F.when(is_well_formed, F.col("_value")).alias(name)
    )

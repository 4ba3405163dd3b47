"""Semicolon-delimited CSV: the lake's dialect and a lenient parser for legacy files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.casts import cast_text
from reelhouse.sources.schemas import Columns

_DIALECT = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Quoted line breaks make files non-splittable (one task per file), so cap the records per file.
WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "lineSep": "\n",
    "maxRecordsPerFile": "500000",
}
# A header or type mismatch fails the read instead of producing nulls.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    # The schema is explicit, so disable date inference, which uses slow pattern-based parsing.
    "preferDate": "false",
}

# Possessive quantifiers give linear-time matching and constant stack depth for any field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^;\r\n]++|\r(?!\n))*+'
_BOM_PATTERN = r"(?:\A\uFEFF)?+"
_RECORD_PATTERN = (
    rf"(?!\z){_BOM_PATTERN}({_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each file under `path` as one (`file_path`, `csv_text`) row."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(F.col("_metadata.file_path"), F.col("value").alias("csv_text"))


def parse_documents(
    documents: DataFrame, text_column: str, schema: Columns
) -> DataFrame:
    """Parse the whole-file CSV content in `text_column` into one row per record.

    Other columns are preserved. The byte order mark and header are skipped, as are records whose
    field count does not match `schema`. Fields that are empty or cannot be cast become null.
    """
    other_columns = [name for name in documents.columns if name != text_column]
    records = F.regexp_extract_all(text_column, F.lit(_RECORD_PATTERN))
    parsed_columns = [
        cast_text(_unquote_field(F.col("_fields")[index]), data_type).alias(name)
        for index, (name, data_type) in enumerate(schema.items())
    ]
    return (
        documents.select(
            *other_columns, F.posexplode(records).alias("_number", "_record")
        )
        .where(F.col("_number") > 0)
        # The explode prevents the filter below from splitting each record a second time.
        .select(
            *other_columns,
            F.explode(F.array(_split_record(F.col("_record")))).alias("_fields"),
        )
        .where(F.size("_fields") == len(schema))
        .select(*other_columns, *parsed_columns)
    )


def _split_record(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(f"({_FIELD_PATTERN});")
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ";")
    )


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def write_plain_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with comma-delimited CSV. The header is written even if `df` is empty."""
    df.write.option("timeZone", "UTC").csv(path, mode="overwrite", header=True)


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-delimited CSV with a header, inferring the schema."""
    return spark.read.option("timeZone", "UTC").csv(path, header=True, inferSchema=True)

"""Safe string casts that return null for invalid input instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^\s*([+-]?\d+)(?:\.0*)?\s*\z"
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?\s*\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def whole_number(text: Column) -> Column:
    """Parse a string as a bigint, returning null for non-integers and 64-bit overflow.

    '12', '12.0' and '1.2e1' all parse to 12; '1.5' and 'x' return null. Ids above 2**53 keep
    full precision, which a double cannot guarantee.
    """
    as_decimal = text.try_cast("decimal(38,19)")
    # Tiny fractions round to 0 as decimals, so use the double to distinguish them from a true 0.
    is_integer = (as_decimal % 1 == 0) & (
        (as_decimal != 0) | (text.try_cast("double") == 0)
    )
    return F.when(
        text.rlike(_INTEGER_PATTERN),
        F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint"),
    ).when(
        text.rlike(_DECIMAL_PATTERN), F.when(is_integer, as_decimal.try_cast("bigint"))
    )


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for NaN, infinity and invalid input."""
    as_double = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_PATTERN), F.when(F.abs(as_double) < float("inf"), as_double)
    )


def iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. A plain cast would also accept '2024'."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of `text`, ignoring any trailing time or offset."""
    return iso_date(F.substring(text, 1, len("yyyy-MM-dd")))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null, without trimming whitespace."""
    return F.when(text != "", text)


_PARSERS_BY_TYPE = {
    "bigint": whole_number,
    "double": finite_number,
    "date": iso_date,
    "string": empty_as_null,
}


def cast_text(text: Column, data_type: str) -> Column:
    """Cast a string column to 'bigint', 'double', 'date' or 'string'."""
    return _PARSERS_BY_TYPE[data_type](text)

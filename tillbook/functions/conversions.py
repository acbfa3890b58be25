"""Strict parsing of strings into prices, integers and dates. Malformed values become null.

Spark's casts are too lenient: they accept ``2024`` as a date and ignore tabs and line breaks.
Each parser therefore validates the whole string against its format first. Only surrounding spaces are trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import PRICE_TYPE

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_NONZERO_MANTISSA_PATTERN = r"\A[^eE1-9]*+[1-9]"
_EXPONENT_PATTERN = r"[eE](.+)"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PRICE_PRECISION = 10


def parse_price(text: Column) -> Column:
    """Parse a decimal with an optional sign and exponent, rounding half away from zero to cents."""
    trimmed = F.trim(text)
    # A cast would expand an exponent such as 1e-999999999 digit by digit. Skip it beyond the
    # exponent limit, where a nonzero value either rounds to zero or overflows.
    exponent = F.regexp_extract(trimmed, _EXPONENT_PATTERN, 1).try_cast("double")
    exponent_limit = F.length(trimmed) + _PRICE_PRECISION
    return (
        F.when(~trimmed.rlike(_DECIMAL_PATTERN), None)
        .when(~trimmed.rlike(_EXPONENT_PATTERN), trimmed.try_cast(PRICE_TYPE))
        .when(
            ~trimmed.rlike(_NONZERO_MANTISSA_PATTERN) | (exponent < -exponent_limit),
            F.lit(0).cast(PRICE_TYPE),
        )
        .when(exponent <= exponent_limit, trimmed.try_cast(PRICE_TYPE))
    )


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date in the years 0001 to 9999."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast("date"))


_PARSERS = {PRICE_TYPE: parse_price, "int": parse_integer, "date": parse_date}


def cast_staged_value(value: Column, declared_type: str) -> Column:
    """Cast a staged value to its declared type. Strings and IDs are already staged with the right type."""
    parser = _PARSERS.get(declared_type)
    return parser(value) if parser else value

"""Parse source strings into typed values. Invalid input becomes null, regardless of ANSI mode.

Spark's casts accept more than the published formats allow, such as non-ASCII digits, and their
behavior depends on session settings, so values are validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
DATE_FORMAT = "MM/dd/yyyy"

# Exponents are limited to three digits, since rescaling by a larger one can stall a task.
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,3})?\s*\z"
_ZERO_BY_EXPONENT_PATTERN = (
    r"\A\s*[+-]?(?=\.?\d)(?:0*+\.?0*+[eE][+-]?\d+|\d*+\.?\d*+[eE]-0*+\d{4,})\s*\z"
)
_INTEGER_PART_PATTERN = r"\A\s*([+-]?\d++)(?:\.\d*+)?\s*\z"
_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}\z"


def parse_money(text: Column) -> Column:
    """Parse a decimal with an optional sign and exponent, rounding to cents with ties away from zero."""
    return F.coalesce(
        F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(MONEY_TYPE)),
        F.when(text.rlike(_ZERO_BY_EXPONENT_PATTERN), F.lit(0).cast(MONEY_TYPE)),
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as any Spark SQL type, using the published format if there is one and ``try_cast`` otherwise."""
    parser = {
        MONEY_TYPE: parse_money,
        "int": parse_whole_number,
        "date": parse_date,
    }.get(data_type.lower().replace(" ", ""))
    return parser(text) if parser else text.try_cast(data_type)


def parse_whole_number(text: Column) -> Column:
    """Parse an optionally signed integer, truncating any fractional part."""
    return F.regexp_extract(text, _INTEGER_PART_PATTERN, 1).try_cast("int")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict MM/dd/yyyy format."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(_DATE_PATTERN), iso_text.try_cast("date"))

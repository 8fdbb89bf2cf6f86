"""Lenient parsing of feed strings: unparseable values become null instead of raising an error.

Each cast is guarded by a regex. This defines the accepted grammar and avoids the cost of the
exception that `try_cast` throws and catches internally for every invalid value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caselake.functions.columns import ColumnLike, as_column

DAY_FIRST_FORMATS = ("d/M/yyyy H:mm:ss", "d/M/yyyy")

_STARTS_WITH_ISO_DAY = r"^\s*(?!0000)\d{4}-\d\d?-\d"
_NUMBER_WITH_WHOLE_PART = r"^\s*[+-]?\d+(?:\.\d*)?\s*\z"
_BARE_FRACTION = r"^\s*[+-]?\.\d+\s*\z"
_INTEGER = r"^[+-]?\d+\z"


def parse_timestamp(text: ColumnLike, extra_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date with an optional time, falling back to the first matching extra format."""
    text = as_column(text)
    iso_timestamp = F.when(
        text.rlike(_STARTS_WITH_ISO_DAY), text.try_cast("timestamp_ntz")
    )
    return F.coalesce(
        iso_timestamp, *(parse_formatted(F.trim(text), fmt) for fmt in extra_formats)
    )


def parse_formatted(text: ColumnLike, datetime_format: str) -> Column:
    """Parse a local timestamp using a Spark datetime pattern."""
    pattern = F.lit(datetime_format)
    # Use try_to_timestamp only for validation: it shifts times that fall in a daylight-saving gap.
    is_parseable = F.year(F.try_to_timestamp(text, pattern)).between(1, 9999)
    return F.when(is_parseable, F.to_timestamp_ntz(text, pattern))


def is_decimal_number(text: ColumnLike) -> Column:
    """Check whether the string is a plain decimal number of any magnitude."""
    text = as_column(text)
    return text.rlike(_NUMBER_WITH_WHOLE_PART) | text.rlike(_BARE_FRACTION)


def parse_whole_number(text: ColumnLike) -> Column:
    """Parse a plain decimal number as a 32-bit integer, truncating the fractional part."""
    text = as_column(text)
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(_NUMBER_WITH_WHOLE_PART), integer_part).when(
        text.rlike(_BARE_FRACTION), 0
    )


def parse_id(text: ColumnLike) -> Column:
    """Parse an ID as a 64-bit integer, rejecting fractions and surrounding whitespace."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))

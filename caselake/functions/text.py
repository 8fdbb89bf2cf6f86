"""Normalization of names and categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caselake.functions.columns import ColumnLike


def normalize(text: ColumnLike) -> Column:
    """Trim and uppercase a string, preserving accents and nulls."""
    return F.upper(F.trim(text))


def normalize_or_default(text: ColumnLike, default: str) -> Column:
    """Apply `normalize` and fill nulls with `default`. Blanks become empty, not the default."""
    return F.coalesce(normalize(text), F.lit(default))


def is_missing(text: ColumnLike) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def normalize_place_name(name: ColumnLike) -> Column:
    """Normalize a Spanish place name to the letters A-Z so spelling variants can be matched."""
    return F.regexp_replace(
        F.translate(F.upper(name), "ÁÉÍÓÚÜÑ", "AEIOUUN"), "[^A-Z]", ""
    )

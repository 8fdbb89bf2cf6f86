"""Numeric column expressions shared by reports and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caselake.functions.columns import ColumnLike, as_column


def band(value: ColumnLike, width: int) -> Column:
    """Bucket a value by rounding it down to the nearest multiple of `width`."""
    value = as_column(value)
    return value - F.pmod(value, width)


def sum_if(condition: Column, value: ColumnLike) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return sum_or_zero(F.when(condition, as_column(value)))


def sum_or_zero(value: ColumnLike) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def logistic(log_odds: ColumnLike) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-as_column(log_odds)))


def softplus(value: ColumnLike) -> Column:
    """Compute ln(1 + e^value) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))

"""Helpers for accepting either a Column or a column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(col: ColumnLike) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, accents or backticks."""
    return "`" + name.replace("`", "``") + "`"

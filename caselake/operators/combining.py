"""Union the feed's cases and the database's simulated cases into one table."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from caselake.functions.columns import quoted
from caselake.operators.cleaning import normalize_names
from caselake.records import (
    DEPARTMENT,
    NOTIFICATION_DATE,
    MUNICIPALITY_CODE,
    MUNICIPALITY_NAME,
    PUBLICATION_DATE,
)

FEED_SIDE = "feed"
DATABASE_SIDE = "database"
HARMONIZED_COLUMNS = (
    "side",
    "source_id",
    PUBLICATION_DATE,
    NOTIFICATION_DATE,
    "edad",
    DEPARTMENT,
    MUNICIPALITY_CODE,
    MUNICIPALITY_NAME,
    "estado",
    "sexo",
    "recuperado",
)


def combine_sources(trusted: DataFrame, simulated: DataFrame) -> DataFrame:
    """Union all trusted and simulated rows, without cleaning the simulated rows.

    The result has a single municipality column, holding the code for trusted rows and the
    free-text name for simulated rows. `union_harmonized_sources` keeps them in separate columns.
    """
    without_name = drop_shared_columns(trusted, simulated, [MUNICIPALITY_NAME])
    return union_by_name(
        rename_columns(without_name, {MUNICIPALITY_CODE: MUNICIPALITY_NAME}), simulated
    )


def union_harmonized_sources(cleaned: DataFrame, simulated: DataFrame) -> DataFrame:
    """Union feed and simulated rows with consistently normalized names, tagged by source.

    The result is not validated, so callers can count the rows that fail `is_valid` per source.
    """
    feed = cleaned.withColumns(
        {"side": F.lit(FEED_SIDE), "source_id": F.col("case_id")}
    )
    database = normalize_names(simulated).withColumns(
        {"side": F.lit(DATABASE_SIDE), "source_id": F.col("sim_id")}
    )
    return union_by_name(feed, database).select(*HARMONIZED_COLUMNS)


def drop_shared_columns(
    df: DataFrame, other: DataFrame, names: Iterable[str]
) -> DataFrame:
    """Drop the named columns from `df` if they also exist in `other`."""
    return df.drop(*(name for name in names if name in other.columns))


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring missing ones. Raise `ValueError` on duplicate output names."""
    names = [column_mapping.get(name, name) for name in df.columns]
    _require_unique(names)
    return df.toDF(*names)


def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates and filling missing columns with null.

    Mismatched types are cast to a common type without losing values. In ANSI mode, Spark would
    otherwise cast strings to numbers and fail on the first non-numeric value.
    """
    _require_unique(left.columns)
    _require_unique(right.columns)
    return _cast_to_common_types(left, right).unionByName(
        _cast_to_common_types(right, left), allowMissingColumns=True
    )


def _require_unique(names: Iterable[str]) -> None:
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"aligning the inputs would give these columns twice: {duplicates}"
        )


def _cast_to_common_types(df: DataFrame, other: DataFrame) -> DataFrame:
    other_types = {field.name.lower(): field.dataType for field in other.schema}
    casts = {}
    for field in df.schema:
        target_type = _common_type(
            field.dataType, other_types.get(field.name.lower(), field.dataType)
        )
        if target_type is not None:
            casts[field.name] = F.col(quoted(field.name)).cast(target_type)
    return df.withColumns(casts)


def _common_type(left: DataType, right: DataType) -> DataType | None:
    """Return the type to cast both sides to, or None if Spark's implicit widening is safe."""
    data_types = (left, right)
    if (
        left == right
        or NullType() in data_types
        or all(isinstance(t, NumericType) for t in data_types)
    ):
        return None
    if all(
        isinstance(t, DateType | TimestampNTZType | TimestampType) for t in data_types
    ):
        return TimestampNTZType()
    return StringType()

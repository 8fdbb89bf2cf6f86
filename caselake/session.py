"""SparkSession helpers for temporary config overrides and small local DataFrames."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings to list many small directories with one task per core, not per directory."""
    num_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)}


def file_per_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit each task to one input file.

    Spark packs files by compressed size, which can give a task too many rows to sort in memory.
    """
    return {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
    }


def shuffle_settings(spark: SparkSession, min_partitions: int) -> dict[str, str]:
    """Return settings for at least `min_partitions` shuffle partitions.

    Spark can coalesce an aggregation's shuffle partitions, but never splits them.
    """
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        "spark.sql.shuffle.partitions": str(max(min_partitions, configured_partitions))
    }


def create_local_df(
    spark: SparkSession, rows: list[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )

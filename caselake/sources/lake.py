"""Read and write the Parquet tables in the trusted and refined zones."""

import codecs
import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caselake.functions.columns import quoted
from caselake.records import MONTH_PARTITION, TRUSTED_COLUMNS, TRUSTED_SCHEMA
from caselake.session import create_local_df, session_settings, shuffle_settings
from caselake.sources.commits import (
    recover_pending_rewrites,
    repartition_for_write,
    has_incomplete_overwrite,
    replace_partitions,
    replacing,
    write_partitions,
)
from caselake.storage import Location

_SCHEMA_FOLDER = "_schema"


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire table, even if the session defaults to dynamic partition overwrite."""
    writer = df.write.option("partitionOverwriteMode", "static")
    with replacing(Location(df.sparkSession, path)):
        writer.parquet(path, "overwrite", list(partition_by))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and return a DataFrame that reads it back."""
    replace_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_trusted(spark: SparkSession, path: str) -> DataFrame:
    """Read the trusted table with its partition columns; return no rows if it has no data files."""
    table = _checked_trusted_location(spark, path)
    schema = _read_stored_schema(table)
    if table.exists() and not any(table.data_files()):
        return create_local_df(spark, [], schema or TRUSTED_SCHEMA)
    return _align_to_trusted_schema(spark.read.load(path, "parquet", schema))


def evolve_schema(df: DataFrame, path: str) -> None:
    """Merge the schema of `df` into the trusted table's stored schema ahead of a write.

    Spark infers the schema from a single file, so it would miss columns found only in other files.
    Raises ValueError if a column already exists with a different type.
    """
    spark = df.sparkSession
    recover_pending_rewrites(spark, path)
    table = _checked_trusted_location(spark, path)
    table.make_folder()
    schema = _read_stored_schema(table) or read_trusted(spark, path).schema.toNullable()
    fields = {existing.name.lower(): existing for existing in schema}
    for incoming in df.schema.toNullable():
        existing = fields.setdefault(incoming.name.lower(), incoming)
        if existing.dataType != incoming.dataType:
            raise ValueError(
                f"{path} has {existing.simpleString()}, not {incoming.simpleString()}"
            )
    (table / _SCHEMA_FOLDER).add_note(StructType(list(fields.values())).json())


def read_trusted_months(
    spark: SparkSession, path: str, months: Iterable[tuple[int, int]]
) -> DataFrame:
    """Read the given (year, month) partitions without listing files in any other partition."""
    df = read_partitions(
        spark, str(_checked_trusted_location(spark, path)), MONTH_PARTITION, months
    )
    return (
        create_local_df(spark, [], TRUSTED_SCHEMA)
        if df is None
        else _align_to_trusted_schema(df)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    partitions: Iterable[Sequence],
) -> DataFrame | None:
    """Read partitions by their integer or date values, or return None if none of them exist.

    Schemas are merged so that a rewrite preserves columns present in only some of the files.
    """
    table = Location(spark, path)
    template = "/".join(f"{name}={{}}" for name in partition_by)
    partition_dirs = [table / template.format(*values) for values in partitions]
    existing_paths = [
        str(folder) for folder in partition_dirs if any(folder.data_files())
    ]
    if not existing_paths:
        return None
    return spark.read.options(basePath=path, mergeSchema=True).parquet(*existing_paths)


def merge_into(
    batch_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> list[Row]:
    """Upsert a cached batch by applying `merge_fn` to it and the rows in the affected partitions.

    Returns the affected partitions. The merge is idempotent if `merge_fn` ignores duplicates. The
    batch is first pre-aggregated with `merge_fn`, after which each of its partitions must fit in
    one task. Existing rows are shuffled once. The task count scales with the number of affected
    partitions, since a stream's shuffle partition count is fixed regardless of batch size.
    """
    spark = batch_df.sparkSession
    Location(spark, path).make_folder()
    recover_pending_rewrites(spark, path)
    affected_partitions = batch_df.select(*partition_by).distinct().collect()
    # Extra tasks reduce the chance that several partitions hash to the same task.
    num_tasks = 2 * len(affected_partitions)
    with session_settings(spark, shuffle_settings(spark, num_tasks)):
        if (
            existing_df := read_partitions(
                spark, path, partition_by, affected_partitions
            )
        ) is not None:
            combined_df = (
                merge_fn(batch_df)
                .unionByName(existing_df)
                .repartition(num_tasks, *partition_by)
            )
            replace_partitions(merge_fn(combined_df), path, partition_by, regroup=False)
        elif affected_partitions:
            write_partitions(
                repartition_for_write(merge_fn(batch_df), partition_by),
                path,
                partition_by,
            )
    return affected_partitions


def _checked_trusted_location(spark: SparkSession, path: str) -> Location:
    """Return the table location, raising OSError if a read would silently miss rows."""
    table = Location(spark, path)
    if has_incomplete_overwrite(table):
        raise OSError(
            f"{path} is incomplete: let the job that writes it finish, or run it again"
        )
    # A JVM without a UTF-8 locale cannot see the non-ASCII `a\u00f1o=` directories on local disk.
    filename_encoding = spark._jvm.System.getProperty("sun.jnu.encoding")
    if (
        table.uri.startswith("file:")
        and codecs.lookup(filename_encoding).name == "ascii"
    ):
        raise OSError(
            f"start Spark with a UTF-8 locale, such as LANG=C.UTF-8, to read {path}"
        )
    return table


def _read_stored_schema(table: Location) -> StructType | None:
    schema_json = (table / _SCHEMA_FOLDER).latest_note()
    return schema_json and StructType.fromJson(json.loads(schema_json))


def _align_to_trusted_schema(df: DataFrame) -> DataFrame:
    known_cols = [name for name in TRUSTED_COLUMNS if name in df.columns]
    extra_cols = [quoted(name) for name in df.columns if name not in TRUSTED_COLUMNS]
    typed_df = df.withColumns(
        {name: F.col(name).cast("int") for name in MONTH_PARTITION}
    )
    return typed_df.select(*known_cols, *extra_cols)

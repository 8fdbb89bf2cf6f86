"""Publish the combined data as catalog tables in multiple file formats."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.functions.numbers import sum_or_zero
from caselake.records import MONTH_PARTITION, NOTIFICATION_DATE, MUNICIPALITY_NAME
from caselake.session import file_per_task_settings, session_settings
from caselake.sources.catalog import FileTable
from caselake.sources.commits import repartition_for_write
from caselake.storage import materialize, scratch_scope

log = logging.getLogger(__name__)

FILE_FORMATS = ("csv", "json", "parquet")
PREVIEW_ROWS = 10


def run_publish(
    combined_df: DataFrame,
    root: str,
    table_prefix: str,
    file_formats: Sequence[str] = FILE_FORMATS,
    cluster_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """For each format, overwrite `<root>/<format>` and register it as `<table_prefix>_<format>`."""
    file_tables = {
        fmt: FileTable(f"{root}/{fmt}", fmt, MONTH_PARTITION) for fmt in file_formats
    }
    _write_all(combined_df, list(file_tables.values()), cluster_by)
    tables = {}
    for file_format, file_table in file_tables.items():
        table_df = file_table.register(
            combined_df.sparkSession,
            f"{table_prefix}_{file_format}",
            combined_df.schema,
        )
        preview = table_df.take(PREVIEW_ROWS)
        if not preview and combined_df.take(1):
            raise RuntimeError(
                f"{table_prefix}_{file_format} shows none of the rows in {file_table.path}"
            )
        log.info(
            "published %s_%s; a preview gave %d rows",
            table_prefix,
            file_format,
            len(preview),
        )
        tables[file_format] = table_df
    return tables


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per format and month to detect lost rows, nulls or characters."""
    tagged_dfs = (
        df.withColumn("file_format", F.lit(fmt)) for fmt, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("file_format", *MONTH_PARTITION)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("estado").isNull()).alias("null_status"),
            F.count_if(F.col("estado") == "").alias("empty_status"),
            sum_or_zero("edad").alias("age_sum"),
            sum_or_zero(F.length(MUNICIPALITY_NAME)).alias("place_chars"),
            sum_or_zero(F.length("observaciones")).alias("note_chars"),
            F.max(NOTIFICATION_DATE).alias("last_notified"),
        )
    )


def _write_all(
    df: DataFrame, file_tables: Sequence[FileTable], cluster_by: Sequence[str]
) -> None:
    """Write the DataFrame to every table, computing and shuffling it only once."""
    if len(file_tables) == 1:
        file_tables[0].write(df, cluster_by)
        return
    spark = df.sparkSession
    with scratch_scope():
        repartitioned_df = materialize(repartition_for_write(df, MONTH_PARTITION))
        with session_settings(spark, file_per_task_settings(spark)):
            for file_table in file_tables:
                file_table.write(repartitioned_df, cluster_by, regroup=False)

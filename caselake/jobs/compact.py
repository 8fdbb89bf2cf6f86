"""Compact the small files that incremental refreshes write to the trusted table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.records import MONTH_PARTITION, YEAR
from caselake.session import create_local_df
from caselake.sources.commits import recover_pending_rewrites, rewrite_into_files
from caselake.sources.lake import read_trusted, read_trusted_months

log = logging.getLogger(__name__)

DEFAULT_TARGET_BYTES = 256 * 1024 * 1024

Month = tuple[int, int]


@dataclass(frozen=True)
class _PartitionSize:
    files: int
    bytes: int

    def files_needed(self, target_bytes: int) -> int:
        return self.bytes // target_bytes + 1


def run_compaction(
    spark: SparkSession, trusted_path: str, target_bytes: int = DEFAULT_TARGET_BYTES
) -> DataFrame:
    """Compact only the month partitions that have more files than their size requires.

    Returns per-month control totals, computed after compaction, and file counts before and after.
    """
    recover_pending_rewrites(spark, trusted_path)
    initial_sizes = sizes = _get_partition_sizes(spark, trusted_path)
    file_limits: dict[Month, int] = {}
    # Larger files compress better, so a compacted partition may need even fewer files.
    while compaction_plan := _find_partitions_to_compact(
        sizes, target_bytes, file_limits
    ):
        df = read_trusted_months(spark, trusted_path, compaction_plan)
        rewrite_into_files(df, trusted_path, MONTH_PARTITION, compaction_plan)
        file_limits |= compaction_plan
        sizes = _get_partition_sizes(spark, trusted_path)
    log.info(
        "compacted %d of %d months of %s",
        len(file_limits),
        len(initial_sizes),
        trusted_path,
    )

    file_counts_df = _build_monthly_counts(
        spark,
        files_before={month: size.files for month, size in initial_sizes.items()},
        files_after={month: size.files for month, size in sizes.items()},
    )
    return (
        read_trusted(spark, trusted_path)
        .groupBy(*MONTH_PARTITION)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("case_id").alias("cases"),
            F.sum("edad").alias("age_sum"),
        )
        .join(file_counts_df, list(MONTH_PARTITION))
    )


def _get_partition_sizes(
    spark: SparkSession, trusted_path: str
) -> dict[Month, _PartitionSize]:
    """Return the file count and total bytes per month partition, without opening any files."""
    files_df = spark.read.format("binaryFile").load(trusted_path)
    if YEAR not in files_df.columns:
        return {}
    totals = (
        files_df.groupBy(*MONTH_PARTITION).agg(F.count("*"), F.sum("length")).collect()
    )
    return {
        (int(year), int(month)): _PartitionSize(*size) for year, month, *size in totals
    }


def _find_partitions_to_compact(
    sizes: dict[Month, _PartitionSize], target_bytes: int, file_limits: dict[Month, int]
) -> dict[Month, int]:
    """Return the target file count for each partition that exceeds it.

    Partitions already compacted with the same or a lower file limit are skipped.
    """
    return {
        month: size.files_needed(target_bytes)
        for month, size in sizes.items()
        if size.files_needed(target_bytes)
        < min(size.files, file_limits.get(month, size.files))
    }


def _build_monthly_counts(spark: SparkSession, **counts: dict[Month, int]) -> DataFrame:
    """Build a DataFrame with one row per calendar month and one column per named count."""
    rows = [
        dict(zip(MONTH_PARTITION, month, strict=True))
        | {name: by_month.get(month) for name, by_month in counts.items()}
        for month in set().union(*counts.values())
    ]
    schema = ", ".join(
        [f"`{YEAR}` int", "mes int", *(f"{name} bigint" for name in counts)]
    )
    return create_local_df(spark, rows, schema)

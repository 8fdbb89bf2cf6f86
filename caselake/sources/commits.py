"""Idempotent, recoverable writes to file-based tables.

Tables remain plain directories that any reader can load; commit metadata is stored in
underscore-prefixed subdirectories, which readers ignore. Concurrent writers are not supported,
and there is no read isolation: a reader that lists a table mid-write may see a partial result.
"""

import json
import posixpath
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate, pairwise

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caselake.session import file_per_task_settings, session_settings
from caselake.storage import Location

_APPENDS = "_appends"
_REWRITES = "_rewrites"
_READY = "ready"
_APPLIED = "applied"
_SPARK_WORK_FOLDER = "_temporary"
_SPARK_SUCCESS = "_SUCCESS"
_FAILED = "_failed"
_WRITE_SALTS = 8
_PARALLEL_MOVES = 16

WORK_FOLDERS = (_APPENDS, _REWRITES, _SPARK_WORK_FOLDER)
# A partitioned write sorts each task's rows; this many rows can be sorted in memory.
ROWS_PER_SORT = 1_000_000


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns into evenly sized tasks to avoid small files.

    A rebalance coalesces small partitions and splits large ones based on compressed size. Salting
    also splits skewed partitions that only appear small because their duplicates compress well.
    """
    salted_df = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), _WRITE_SALTS))
    return salted_df.hint("rebalance", *map(F.col, (*partition_by, "_salt"))).drop(
        "_salt"
    )


def append_once(
    rows: DataFrame,
    path: str,
    batch_name: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: str,
) -> bool:
    """Append a batch unless it is the stream's last commit; return whether `rows` was evaluated.

    `batch_name` has the form 'stream/batch'. Files are written to a staging directory, the
    stream's single commit marker is renamed to record that directory and the batch, and only then
    are the files moved into the table. A retry finds the marker and moves any remaining files.
    """
    table = Location(rows.sparkSession, path)
    stream_id, _, batch_id = batch_name.partition("/")
    marker_dir = table / _APPENDS / stream_id
    marker = next(marker_dir.data_files(), None)

    recover_pending_rewrites(rows.sparkSession, path)
    if marker and marker.partition("-")[2] == batch_id:
        _move_files(table / _APPENDS / marker.partition("-")[0], table)
        return False
    with (table / _APPENDS).temporary_child() as staging_dir:
        rows.write.save(
            str(staging_dir), file_format, "append", list(partition_by), **options
        )
        new_marker = marker_dir / f"{staging_dir.name}-{batch_id}"
        if marker:
            (marker_dir / marker).move_to(new_marker)
        else:
            new_marker.write_text("")
        _move_files(staging_dir, table)
    return True


@contextmanager
def replacing(table: Location) -> Iterator[None]:
    """Write a failure marker if an overwrite fails after truncating the table.

    Spark cleans up after a failed job, so the table would otherwise appear valid but empty. The
    next overwrite removes the marker.
    """
    try:
        yield
    except BaseException:
        if table.exists() and not (table / _SPARK_SUCCESS).exists():
            (table / _FAILED).make_folder()
        raise


def write_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write `rows` using dynamic partition overwrite. Must be rerun if interrupted."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, "overwrite", list(partition_by))


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], regroup: bool = True
) -> None:
    """Overwrite the partitions of a Parquet table that are present in `rows`.

    `rows` may be read from the target table, after calling `recover_pending_rewrites`. All rows
    are staged before any partition is modified, so an interruption causes no data loss. Rows are
    shuffled once; set `regroup=False` to skip this if they are already clustered by partition.
    """
    with (Location(rows.sparkSession, path) / _REWRITES).temporary_child() as rewrite:
        staged_df = repartition_for_write(rows, partition_by) if regroup else rows
        staged_df.write.option("maxRecordsPerFile", ROWS_PER_SORT).parquet(
            str(rewrite / "rows")
        )
        _commit(rows, rewrite, path, partition_by=list(partition_by))


def rewrite_into_files(
    rows: DataFrame, path: str, partition_by: Sequence[str], files: Mapping[tuple, int]
) -> None:
    """Like `replace_partitions`, but write a given number of evenly sized files per partition.

    Partition values must be integers or dates. Each partition is copied by separate jobs, which
    avoids a shuffle or sort, and each task reads little more than the size of its output file.
    """
    spark = rows.sparkSession
    template = "/".join(f"{name}={{}}" for name in partition_by)
    with (Location(spark, path) / _REWRITES).temporary_child() as rewrite:

        def stage_partition(values: tuple) -> None:
            filters = (
                F.col(name) == value
                for name, value in zip(partition_by, values, strict=True)
            )
            partition_df = reduce(DataFrame.where, filters, rows).drop(*partition_by)
            writer = partition_df.write.option("maxRecordsPerFile", ROWS_PER_SORT)
            writer.parquet(str(rewrite / "rows" / template.format(*values)))

        _run_concurrently(spark, stage_partition, files)
        file_counts = {
            template.format(*values): count for values, count in files.items()
        }
        _commit(rows.drop(*partition_by), rewrite, path, files=file_counts)


def recover_pending_rewrites(spark: SparkSession, path: str) -> None:
    """Complete any interrupted `replace_partitions`. Call this before modifying a table."""
    for rewrite in _list_pending_rewrites(Location(spark, path)):
        _apply(spark, rewrite, path)


def has_incomplete_overwrite(table: Location) -> bool:
    """Return whether rows may be missing due to a running, interrupted or failed overwrite."""
    has_marker = any((table / name).exists() for name in (_SPARK_WORK_FOLDER, _FAILED))
    return has_marker or bool(_list_pending_rewrites(table))


def _move_files(source: Location, target: Location) -> None:
    names = list(source.data_files())
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(
            pool.map(
                lambda name: (target / name).make_folder(),
                {*map(posixpath.dirname, names)},
            )
        )
        list(pool.map(lambda name: (source / name).move_to(target / name), names))


def _list_pending_rewrites(table: Location) -> list[Location]:
    return [
        rewrite
        for rewrite in (table / _REWRITES).children()
        if (rewrite / _READY).exists()
    ]


def _commit(rows: DataFrame, rewrite: Location, path: str, **manifest: object) -> None:
    (rewrite / _READY).write_text(
        json.dumps(manifest | {"schema": rows.schema.jsonValue()})
    )
    _apply(rows.sparkSession, rewrite, path)


def _apply(spark: SparkSession, rewrite: Location, path: str) -> None:
    manifest = json.loads((rewrite / _READY).read_text())
    staging_dir = rewrite / "rows"
    schema = StructType.fromJson(manifest["schema"])

    def overwrite_partition(folder: str) -> None:
        splits = _split_files_evenly(
            spark, staging_dir / folder, schema, manifest["files"][folder]
        )
        reduce(DataFrame.union, splits).write.parquet(f"{path}/{folder}", "overwrite")

    if "files" in manifest:
        # Spark would otherwise run a union of single-partition DataFrames as one task.
        with session_settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
            _run_concurrently(spark, overwrite_partition, manifest["files"])
    else:
        with session_settings(spark, file_per_task_settings(spark)):
            rows = spark.read.schema(schema).parquet(str(staging_dir))
            write_partitions(rows, path, manifest["partition_by"])
    (rewrite / _READY).move_to(rewrite / _APPLIED)


def _split_files_evenly(
    spark: SparkSession, folder: Location, schema: StructType, count: int
) -> Iterator[DataFrame]:
    """Yield single-partition DataFrames covering equal byte ranges of the concatenated files.

    When a file spans a split boundary, its rows are assigned by a hash of their row index.
    """
    names = sorted(folder.data_files())
    offsets = list(accumulate(((folder / name).size() for name in names), initial=0))
    ranges = dict(zip(names, pairwise(offsets), strict=True))
    for low, high in pairwise(
        sorted({offsets[-1] * i // count for i in range(count + 1)})
    ):
        split_files = [
            name for name, (start, end) in ranges.items() if start < high and low < end
        ]
        df = spark.read.schema(schema).parquet(
            *(str(folder / name) for name in split_files)
        )
        for name in {split_files[0], split_files[-1]}:
            start, end = ranges[name]
            offset = start + F.pmod(F.xxhash64("_metadata.row_index"), end - start)
            df = df.filter(
                (F.col("_metadata.file_name") != name) | offset.between(low, high - 1)
            )
        yield df.coalesce(1)


def _run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> None:
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]:
            future.result()

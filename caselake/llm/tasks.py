"""Utilities for running NumPy code inside Spark tasks on size-bounded Arrow batches."""

import ctypes
import io
import math
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import caselake
from caselake.storage import Location, create_scratch_folder

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

type Kernel = Callable[[pa.RecordBatch], Mapping[str, object]]

_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()


def add_columns_in_arrow(
    df: DataFrame,
    inputs: Mapping[str, Column],
    schema: str,
    kernel: Kernel,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` with an Arrow UDF, replacing columns of the same name.

    `kernel` receives a batch of the `inputs` columns and returns one array per new column. All
    other columns stay in the JVM.
    """
    distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = map(pa.RecordBatch.from_struct_array, batches)
        for result in _apply(kernel, record_batches, arrow_schema, slice_bytes):
            yield result.to_struct_array()

    # Mark the UDF nondeterministic, or the optimiser would rerun it for every filter on its output.
    kernel_udf = F.arrow_udf(run_kernel, spark_schema).asNondeterministic()
    temp_column = f"_{uuid.uuid4().hex}"
    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    outputs = {name: F.col(temp_column)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_column, kernel_udf(input_struct))
        .withColumns(outputs)
        .drop(temp_column)
    )


def map_slices(
    df: DataFrame, schema: str, kernel: Kernel, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Map `kernel` over size-bounded slices of rows, for example to compute partial counts."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _apply(kernel, batches, arrow_schema, slice_bytes)

    return df.mapInArrow(run_kernel, schema)


def distribute_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a file to every executor and return its name for `SparkFiles.get`."""
    staged_file = _stage_file(spark, content, "bin")
    spark.sparkContext.addFile(staged_file.uri)
    return staged_file.name


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors so they can import it without installing it.

    Skipped if the package was loaded from an archive, since `--py-files` has already shipped it.
    """
    context = spark.sparkContext
    root = Path(caselake.__file__).parent
    if context in _CONTEXTS_WITH_PACKAGE or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in root.rglob("*.py"):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    context.addPyFile(_stage_file(spark, buffer.getvalue(), "zip").uri)
    _CONTEXTS_WITH_PACKAGE.add(context)


def _stage_file(spark: SparkSession, content: bytes, extension: str) -> Location:
    # The file must persist, because executors that start later fetch every file added so far.
    folder = Location(spark, create_scratch_folder(spark, lasting=True))
    staged_file = folder / f"caselake-{uuid.uuid4().hex}.{extension}"
    staged_file.write_bytes(content)
    return staged_file


def _apply(
    kernel: Kernel,
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    slice_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the kernel's output for each slice of a partition."""
    slices = (
        batch_slice
        for batch in batches
        for batch_slice in _split_batch(batch, slice_bytes)
    )
    yield from (
        pa.RecordBatch.from_pydict(kernel(batch_slice), schema)
        for batch_slice in slices
    )
    _release_memory()


def _release_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across tasks. Without this, the Arrow and glibc allocators would each retain
    memory from earlier steps, on top of whatever the next step allocates from the other one.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _split_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch until each slice fits the byte and row limits or is a single row."""
    n_slices = math.ceil(max(batch.nbytes / slice_bytes, len(batch) / SLICE_ROWS))
    if n_slices > 1 and len(batch) > 1:
        step = math.ceil(len(batch) / n_slices)
        for start in range(0, len(batch), step):
            yield from _split_batch(batch.slice(start, step), slice_bytes)
    elif len(batch):
        yield batch

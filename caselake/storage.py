"""Manage directories, marker files and intermediate tables on any file system Spark supports.

This module only ever deletes temporary directories that it created itself under a unique, random
name.
"""

import copy
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SCOPED_FOLDERS: ContextVar[list["Location"] | None] = ContextVar(
    "scoped_folders", default=None
)


class Location:
    """An absolute path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._new_path(f"{self}/{name}")
        return child

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list["Location"]:
        """List this directory's entries, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            self / entry.getPath().getName()
            for entry in self._files.listStatus(self._path)
        ]

    def data_files(self) -> Iterator[str]:
        """Recursively yield the relative paths of the files visible to Spark's readers."""
        pending_dirs = [(self._path, "")] if self.exists() else []
        while pending_dirs:
            folder, prefix = pending_dirs.pop()
            for entry in self._files.listStatus(folder):
                path = entry.getPath()
                name = path.getName()
                if name.startswith(("_", ".")):
                    continue
                if entry.isDirectory():
                    pending_dirs.append((path, f"{prefix}{name}/"))
                else:
                    yield prefix + name

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, whose parent directory must exist."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = self / f"../.{uuid.uuid4().hex}"
        temp_file.write_in_place(content)
        temp_file.move_to(self)

    def write_in_place(self, content: bytes) -> None:
        """Write this file non-atomically; an interruption may leave a partial file."""
        stream = self._files.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def latest_note(self) -> str | None:
        """Return the latest version written to this directory by `add_note`, if any."""
        name = max(self.data_files(), default=None)
        return name and (self / name).read_text()

    def add_note(self, text: str) -> None:
        """Write `text` as a new version in this directory, unless it matches the latest version."""
        if text != self.latest_note():
            (self / f"{int(max(self.data_files(), default=0)) + 1:010d}").write_text(
                text
            )

    @contextmanager
    def temporary_child(self) -> Iterator["Location"]:
        """Yield a temporary subdirectory, deleted on success and kept for recovery on failure."""
        temp_dir = self / uuid.uuid4().hex
        temp_dir.make_folder()
        yield temp_dir
        self._files.delete(temp_dir._path, True)

    def child_until_exit(self, prefix: str) -> "Location":
        """Create a subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir


def create_scratch_folder(spark: SparkSession, lasting: bool = False) -> str:
    """Create an empty scratch directory accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits. If there is no scope or `lasting` is
    set, it is deleted when the application exits.
    """
    scratch_dir = Location(spark, _get_checkpoint_root(spark)).child_until_exit(
        "caselake"
    )
    if not lasting and (scoped_dirs := _SCOPED_FOLDERS.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return str(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this block on exit; write final output elsewhere."""
    scoped_dirs: list[Location] = []
    token = _SCOPED_FOLDERS.set(scoped_dirs)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir._files.cancelDeleteOnExit(scratch_dir._path)
            scratch_dir._files.delete(scratch_dir._path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so that it is computed once and survives executor loss."""
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark)
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caselake-"))
    return sc.getCheckpointDir()

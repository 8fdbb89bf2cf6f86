"""Build the JSON responses that serve exported prediction files to consumers."""

import posixpath
from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.operators.ordered import OrderedGroups
from caselake.operators.prediction_files import (
    summarize_folders,
    is_csv,
    build_manifest_entries,
)
from caselake.session import create_local_df
from caselake.sources.exports import list_exports
from caselake.sources.named_files import read_named_files
from caselake.storage import materialize

ENTRIES = "entries"
SUMMARIES = "summaries"


def build_manifest(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Build a manifest from a small list of 'folder/name' paths, preserving order per folder."""
    rows, positions = [], defaultdict(count)
    for folder, file_name in map(posixpath.split, paths):
        rows.append(
            {
                "folder": folder,
                "list_pos": next(positions[folder]),
                "file_name": file_name,
            }
        )
    return create_local_df(
        spark, rows, "folder string, list_pos bigint, file_name string"
    )


def discover_manifest(spark: SparkSession, files_root: str) -> DataFrame:
    """Build an up-to-date manifest by listing the CSV files, ordered by name within each folder."""
    files = list_exports(spark, files_root).filter(is_csv())
    numbered = (
        OrderedGroups.of(files, ["folder"], ["file_name"])
        .with_position("position")
        .result()
    )
    return numbered.select(
        "folder", (F.col("position") - 1).alias("list_pos"), "file_name"
    )


def run_serve(manifest: DataFrame, files_root: str, output_path: str) -> DataFrame:
    """Read the listed files, overwrite the JSON responses, and return one entry per manifest row.

    `entries` has one JSON line per entry, sorted by folder and list position across part files.
    `summaries` has one line per folder; failed folders appear only there.
    """
    files = materialize(read_named_files(manifest, files_root))
    entries = build_manifest_entries(manifest, files)
    (
        entries.filter("success")
        .select(
            "folder", "list_pos", F.col("file_name").alias("file"), "content", "error"
        )
        .orderBy("folder", "list_pos")
        .write.json(f"{output_path}/{ENTRIES}", "overwrite", ignoreNullFields=True)
    )
    summarize_folders(entries).write.json(f"{output_path}/{SUMMARIES}", "overwrite")
    return entries

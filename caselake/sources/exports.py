"""Read and write prediction export directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.operators.prediction_files import PREDICTION_TYPES, is_csv
from caselake.sources.commits import WORK_FOLDERS
from caselake.sources.named_files import list_named_files, read_named_files

# Export files are served and read back whole, so roll over to a new file at about 25 MB.
EXPORT_OPTIONS = {"header": "true", "maxRecordsPerFile": "1000000"}
# The underscore prefix makes readers of the CSV part files skip this subdirectory.
LABELS_FOLDER = "_labels"


def export_predictions(scored_df: DataFrame, path: str) -> None:
    """Overwrite the directory with CSV part files, each with a header row."""
    scored_df.select(*PREDICTION_TYPES).write.options(**EXPORT_OPTIONS).csv(
        path, "overwrite"
    )


def list_exports(spark: SparkSession, root: str) -> DataFrame:
    """List each export's relative `folder` and `file_name`, including empty and hidden files."""
    return list_named_files(spark, root, skipped=(*WORK_FOLDERS, LABELS_FOLDER))


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    """Return `list_exports` plus the `content` of each CSV file; other files are not opened."""
    files_df = list_exports(spark, root)
    non_csv_df = files_df.filter(~is_csv()).withColumn(
        "content", F.lit(None).cast("string")
    )
    return read_named_files(
        files_df.filter(is_csv()), root, errors="replace"
    ).unionByName(non_csv_df)

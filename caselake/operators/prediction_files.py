"""Parse and evaluate exported prediction files, and reconcile them with their manifests.

`files` has one row per file: `folder`, `file_name` and `content`, which is null if the file is
unreadable. A `manifest` has one row per expected file: `folder`, `list_pos` and `file_name`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.operators.lookup import materialize_lookup
from caselake.storage import materialize

PREDICTION_TYPES = {
    "features_json": "string",
    "recuperado_bin": "int",
    "prediction": "double",
}
PREDICTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in PREDICTION_TYPES.items()
)
NOT_FOUND = "File not found"

_HEADER = ",".join(PREDICTION_TYPES)
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_WELL_FORMED_LINE = (
    rf'^"\[{_JSON_NUMBER},{_JSON_NUMBER},{_JSON_NUMBER}\]",[01],[01]\.0\z'
)
_FILE_KEYS = ["folder", "file_name"]


def prediction_rows(files: DataFrame) -> DataFrame:
    """Parse each CSV data line into a typed row, flagging invalid lines as `malformed`.

    Lines are split before parsing so that an unclosed quote cannot consume the next line.
    """
    lines = (
        files.filter(is_csv())
        .select(*_FILE_KEYS, F.explode(F.split("content", r"\r?\n")).alias("line"))
        .filter(~F.col("line").isin("", _HEADER))
    )
    fields = F.when(
        F.col("line").rlike(_WELL_FORMED_LINE), F.from_csv("line", PREDICTION_SCHEMA)
    )
    features = F.split(F.btrim("fields.features_json", F.lit("[]")), ",").cast(
        "array<double>"
    )
    return (
        lines.withColumn("fields", fields)
        .withColumn("features", features)
        .select(
            *_FILE_KEYS,
            F.get("features", 0).alias("edad"),
            F.get("features", 1).alias("sexo_index"),
            F.get("features", 2).alias("contagio_index"),
            "fields.recuperado_bin",
            "fields.prediction",
            F.col("fields").isNull().alias("malformed"),
        )
    )


def confusion_by_folder(files: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall per folder, even with no rows."""

    def has_outcome(label: int, prediction: float) -> Column:
        return (F.col("recuperado_bin") == label) & (F.col("prediction") == prediction)

    conditions = {
        "true_positives": has_outcome(1, 1.0),
        "false_positives": has_outcome(0, 1.0),
        "false_negatives": has_outcome(1, 0.0),
        "true_negatives": has_outcome(0, 0.0),
        "malformed_lines": F.col("malformed"),
    }
    counts = (
        prediction_rows(files)
        .groupBy("folder")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    tp = F.col("true_positives")
    tn = F.col("true_negatives")
    fp = F.col("false_positives")
    fn = F.col("false_negatives")
    correct = tp + tn
    return (
        files.select("folder")
        .distinct()
        .join(counts, "folder", "left")
        .fillna(0, list(conditions))
        .withColumns(
            {
                "accuracy": F.try_divide(correct, correct + fp + fn),
                "precision": F.try_divide(tp, tp + fp),
                "recall": F.try_divide(tp, tp + fn),
            }
        )
    )


def compare_with_manifest(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Mark each file as present, missing or unlisted, and flag stale manifests.

    A manifest is stale when none of its files exist but unlisted ones do, e.g. after an overwrite.
    """
    listed_files = manifest.groupBy(*_FILE_KEYS).agg(
        F.count("*").alias("times_listed"), F.min("list_pos").alias("first_pos")
    )
    is_listed = F.col("first_pos").isNotNull()
    state = (
        F.when(~is_listed, "unlisted")
        .when(F.col("found"), "present")
        .otherwise("missing")
    )
    file_states = materialize(
        listed_files.join(
            files.select(*_FILE_KEYS, F.lit(True).alias("found")), _FILE_KEYS, "full"
        )
        .filter(is_listed | is_csv())
        .fillna(0, ["times_listed"])
        .select(*_FILE_KEYS, "times_listed", "first_pos", state.alias("state"))
    )

    def has_state(target_state: str) -> Column:
        return F.bool_or(F.col("state") == target_state)

    stale_folders = (
        file_states.groupBy("folder")
        .agg(
            (
                has_state("missing") & has_state("unlisted") & ~has_state("present")
            ).alias("stale_list")
        )
        .filter("stale_list")
    )
    return file_states.join(materialize_lookup(stale_folders), "folder", "left").fillna(
        False, ["stale_list"]
    )


def build_manifest_entries(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Build one entry per manifest row, with the file's content or a not-found error.

    A missing file does not count as a failure. An unreadable file fails every entry in its folder.
    """
    listed_files = manifest.join(
        files.withColumn("found", F.lit(True)), _FILE_KEYS, "left"
    )
    failed_folders = (
        manifest.join(files.filter(F.col("content").isNull()), _FILE_KEYS, "left_semi")
        .select("folder", F.lit(True).alias("failed"))
        .distinct()
    )
    success = F.col("failed").isNull()
    entry = F.struct(F.col("file_name").alias("file"), "content", "error")
    return (
        listed_files.join(materialize_lookup(failed_folders), "folder", "left")
        .withColumns(
            {
                "content": F.when(success, F.col("content")),
                "error": F.when(success & F.col("found").isNull(), NOT_FOUND),
            }
        )
        .select(
            "folder",
            "list_pos",
            "file_name",
            "content",
            "error",
            F.when(success, F.to_json(entry, {"ignoreNullFields": "true"})).alias(
                "entry_json"
            ),
            success.alias("success"),
        )
    )


def summarize_folders(entries: DataFrame) -> DataFrame:
    """Aggregate the output of `build_manifest_entries` into a success flag and message per folder."""
    success = F.bool_and("success")
    success_message = F.format_string(
        "Read %d of %d listed files.", F.count("content"), F.count("*")
    )
    return entries.groupBy("folder").agg(
        success.alias("success"),
        F.when(success, success_message)
        .otherwise("A listed file could not be read.")
        .alias("message"),
    )


def is_csv() -> Column:
    return F.col("file_name").endswith(".csv")

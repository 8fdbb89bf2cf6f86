"""Queries over the inventory of exported prediction files."""

from pyspark.sql import DataFrame, SparkSession

from caselake.operators import prediction_files
from caselake.plans.tables import load

LINES_CTE = r"""lines AS (
  SELECT folder, file_name,
    regexp_extract(line, '^"\[(.*)\]",([01]),([01]\.0)$', ['numbers', 'label', 'guess']) AS parts,
    NOT regexp_full_match(
      parts['numbers'] || ',', '(-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?,){3}') AS malformed
  FROM (SELECT folder, file_name, unnest(regexp_split_to_array(content, '\r?\n')) AS line
        FROM prediction_files WHERE file_name LIKE '%.csv')
  WHERE line NOT IN ('', 'features_json,recuperado_bin,prediction')
), prediction_rows AS (
  SELECT folder, file_name,
    if(malformed, NULL, split_part(parts['numbers'], ',', 1))::DOUBLE AS edad,
    if(malformed, NULL, split_part(parts['numbers'], ',', 2))::DOUBLE AS sexo_index,
    if(malformed, NULL, split_part(parts['numbers'], ',', 3))::DOUBLE AS contagio_index,
    if(malformed, NULL, parts['label'])::INT AS recuperado_bin,
    if(malformed, NULL, parts['guess'])::DOUBLE AS prediction, malformed
  FROM lines
)"""


def prediction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall of each exported run."""
    return prediction_files.confusion_by_folder(
        load(spark, data_dir, "prediction_files")
    )


PREDICTION_CONFUSION_SQL = f"""WITH {LINES_CTE}
SELECT folder, count(*) FILTER (recuperado_bin = 1 AND prediction = 1) AS true_positives,
  count(*) FILTER (recuperado_bin = 0 AND prediction = 1) AS false_positives,
  count(*) FILTER (recuperado_bin = 1 AND prediction = 0) AS false_negatives,
  count(*) FILTER (recuperado_bin = 0 AND prediction = 0) AS true_negatives,
  count(*) FILTER (malformed) AS malformed_lines,
  avg((recuperado_bin = prediction)::INT) AS accuracy,
  avg(recuperado_bin) FILTER (prediction = 1) AS "precision",
  avg(prediction) FILTER (recuperado_bin = 1) AS recall
FROM (SELECT DISTINCT folder FROM prediction_files) LEFT JOIN prediction_rows USING (folder)
GROUP BY folder"""


def missing_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, unlisted files and stale manifests."""
    manifest = load(spark, data_dir, "file_manifest")
    files = load(spark, data_dir, "prediction_files")
    return prediction_files.compare_with_manifest(manifest, files)


MISSING_FILES_REPORT_SQL = """WITH states AS (
  SELECT folder, file_name, count(list_pos) AS times_listed, min(list_pos) AS first_pos,
    CASE WHEN times_listed = 0 THEN 'unlisted' WHEN count(f.folder) = 0 THEN 'missing'
         ELSE 'present' END AS state
  FROM file_manifest FULL JOIN prediction_files f USING (folder, file_name)
  WHERE list_pos IS NOT NULL OR file_name LIKE '%.csv' GROUP BY 1, 2
)
SELECT *, list_sort(list(DISTINCT state) OVER (PARTITION BY folder)) = ['missing', 'unlisted']
  AS stale_list
FROM states"""

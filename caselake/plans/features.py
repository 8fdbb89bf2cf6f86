"""Feature engineering and drift monitoring queries for the recovery model."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from caselake.functions.vectors import vector_to_dense_array, vector_to_json
from caselake.ml import features
from caselake.ml.encoding import encode_status, build_frequency_index
from caselake.ml.evaluation import feature_drift
from caselake.operators.sampling import portable_split
from caselake.operators.summaries import status_summary
from caselake.plans.tables import COMBINED_CTE, TRUSTED_CTE, load_combined, load_trusted
from caselake.records import ARRIVAL_ORDER
from caselake.storage import materialize

RECORD_KEY = ("case_id", *ARRIVAL_ORDER)
LABEL_SQL = "coalesce(recuperado = 'Recuperado', false)::INT"

LABELS_CTE = f"""{TRUSTED_CTE}, category_labels AS (
  SELECT feature, label,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1)::DOUBLE
      AS label_index,
    count(*) AS row_count
  FROM (SELECT 'sexo' AS feature, sexo AS label FROM trusted
        UNION ALL SELECT 'fuente_tipo_contagio', fuente_tipo_contagio FROM trusted)
  WHERE label IS NOT NULL GROUP BY feature, label
)"""

INDEXED_CTE = f"""{LABELS_CTE}, numbered AS (
  SELECT trusted.*, s.label_index AS sexo_index, c.label_index AS contagio_index,
    CASE WHEN sexo_index + contagio_index IS NOT NULL
         THEN [edad::DOUBLE, sexo_index, contagio_index] END AS features,
    '[' || array_to_string(features, ',') || ']' AS features_json
  FROM trusted LEFT JOIN category_labels s ON s.feature = 'sexo' AND s.label = sexo
  LEFT JOIN category_labels c ON c.feature <> 'sexo' AND c.label = fuente_tipo_contagio
)"""

STATUS_CODES_CTE = """status_codes AS (
  SELECT estado, estado_index,
    list_transform(range(statuses - 1), lambda slot: (slot = estado_index)::INT::DOUBLE)
      AS estado_encoded
  FROM (SELECT estado, count(*) OVER () AS statuses,
          (row_number() OVER (ORDER BY count(*) DESC, estado) - 1)::DOUBLE AS estado_index
        FROM combined WHERE estado IS NOT NULL GROUP BY estado)
)"""


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four trusted columns used by the recovery model."""
    return load_trusted(spark, data_dir).select(
        "edad", *features.CATEGORY_COLUMNS, "recuperado"
    )


MODEL_INPUTS_SQL = f"""WITH {TRUSTED_CTE}
SELECT edad, sexo, fuente_tipo_contagio, recuperado FROM trusted"""


def recovery_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and derived binary recovery label for each trusted row."""
    label = features.recovered_label()
    return load_trusted(spark, data_dir).select(*RECORD_KEY, "recuperado", label)


RECOVERY_LABELS_SQL = f"""WITH {TRUSTED_CTE}
SELECT case_id, run_ts, record_no, recuperado, {LABEL_SQL} AS recuperado_bin FROM trusted"""


def category_index_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label-to-index mappings for sex and infection source."""
    return build_frequency_index(
        load_trusted(spark, data_dir), features.CATEGORY_COLUMNS
    )


CATEGORY_INDEX_MAPPING_SQL = f"WITH {LABELS_CTE} SELECT * FROM category_labels"


def category_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age, sex index and infection source index for each trusted row."""
    trusted = load_trusted(spark, data_dir)
    indexed = features.category_indexer().fit(trusted).transform(trusted)
    return indexed.select(*RECORD_KEY, *features.INDEXED_FEATURES)


CATEGORY_NUMBERS_SQL = f"""WITH {INDEXED_CTE}
SELECT case_id, run_ts, record_no, edad, sexo_index, contagio_index FROM numbered"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier input for each trusted row: features, features as JSON and label."""
    assembled = features.with_features(load_trusted(spark, data_dir))
    return assembled.select(
        *RECORD_KEY, "features", "features_json", features.RECOVERED_LABEL
    )


ASSEMBLE_FEATURES_SQL = f"""WITH {INDEXED_CTE}
SELECT case_id, run_ts, record_no, features, features_json, {LABEL_SQL} AS recuperado_bin
FROM numbered"""


def vectors_as_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sparse or dense MLlib feature vectors to plain arrays."""
    return _load_feature_vectors(spark, data_dir).select(
        *RECORD_KEY, vector_to_dense_array("vector").alias("features")
    )


VECTORS_AS_ARRAYS_SQL = f"""WITH {INDEXED_CTE}
SELECT case_id, run_ts, record_no, features FROM numbered WHERE features IS NOT NULL"""


def vectors_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the MLlib feature vectors as JSON strings."""
    features_json = vector_to_json("vector").alias("features_json")
    return _load_feature_vectors(spark, data_dir).select(*RECORD_KEY, features_json)


VECTORS_AS_JSON_SQL = f"""WITH {INDEXED_CTE}
SELECT case_id, run_ts, record_no, features_json FROM numbered WHERE features IS NOT NULL"""


def status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and one-hot vector for each non-null status in the combined dataset."""
    summary = materialize(status_summary(load_combined(spark, data_dir)))
    return _encode_status_as_array(
        summary.dropna(subset=["estado"]).select("estado"), summary
    )


STATUS_CODES_SQL = f"WITH {COMBINED_CTE}, {STATUS_CODES_CTE} SELECT * FROM status_codes"


def encoded_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode the status of each combined row with a fitted pipeline."""
    combined = load_combined(spark, data_dir)
    statuses = combined.select(*ARRIVAL_ORDER, "sim_id", "estado")
    return _encode_status_as_array(statuses, materialize(status_summary(combined)))


ENCODED_STATUSES_SQL = f"""WITH {COMBINED_CTE}, {STATUS_CODES_CTE}
SELECT run_ts, record_no, sim_id, estado, estado_index, estado_encoded
FROM combined LEFT JOIN status_codes USING (estado)"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an 80/20 train/test split by case ID hash, reproducible outside Spark."""
    split = portable_split("case_id").alias("split")
    return load_trusted(spark, data_dir).select(*RECORD_KEY, split)


TRAIN_TEST_SPLIT_SQL = f"""WITH {TRUSTED_CTE}
SELECT case_id, run_ts, record_no,
  CASE WHEN md5('42:' || case_id) >= 'cccd' THEN 'test' ELSE 'train' END AS split
FROM trusted"""


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature and label drift against the overall distribution."""
    return feature_drift(load_trusted(spark, data_dir))


FEATURE_DRIFT_BY_MONTH_SQL = f"""WITH {TRUSTED_CTE}, traits AS (
  SELECT date_trunc('month', fecha_reporte_web)::DATE AS month,
    unnest(['edad', 'sexo', 'fuente_tipo_contagio', 'recuperado_bin']) AS feature,
    unnest([(edad // 10)::VARCHAR, sexo, fuente_tipo_contagio, {LABEL_SQL}::VARCHAR]) AS trait
  FROM trusted
), months AS (SELECT feature, month, count(*) AS row_count FROM traits GROUP BY ALL),
overall AS (
  SELECT feature, trait, count(*) / (SELECT count(*) FROM trusted) AS share
  FROM traits GROUP BY feature, trait
), monthly AS (SELECT feature, month, trait, count(*) AS n FROM traits GROUP BY ALL)
SELECT m.feature, m.month, row_count, sum(abs(coalesce(n, 0) / row_count - share)) / 2 AS distance
FROM months m JOIN overall o ON o.feature = m.feature
LEFT JOIN monthly c
  ON c.feature = m.feature AND c.month = m.month AND c.trait IS NOT DISTINCT FROM o.trait
GROUP BY ALL"""


def _load_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    assembler = VectorAssembler(
        inputCols=features.INDEXED_FEATURES, outputCol="vector", handleInvalid="skip"
    )
    return assembler.transform(category_numbers(spark, data_dir))


def _encode_status_as_array(df: DataFrame, summary: DataFrame) -> DataFrame:
    return encode_status(df, summary).withColumn(
        "estado_encoded", vector_to_dense_array("estado_encoded")
    )

"""Queries that train, apply and evaluate recovery models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.jobs import predict
from caselake.ml import evaluation, studies
from caselake.ml.features import RECOVERED_LABEL
from caselake.ml.recovery import fit_summary
from caselake.ml.scorecard import STANDARD_SCORECARD, Scorecard
from caselake.operators.prediction_files import PREDICTION_SCHEMA, PREDICTION_TYPES
from caselake.plans.features import LABEL_SQL, RECORD_KEY
from caselake.plans.tables import TRUSTED_CTE, load_trusted
from caselake.sources.exports import export_predictions
from caselake.storage import create_scratch_folder

SCORED_CTE = f"""{TRUSTED_CTE}, all_scored AS (
  SELECT *, {LABEL_SQL} AS recuperado_bin, list_position(['F', 'M'], sexo) - 1 AS s,
    list_position(['Comunitaria', 'Relacionado', 'En estudio', 'Importado'], fuente_tipo_contagio)
      - 1 AS c,
    (2500 - 43 * edad - 210 * s - 95 * c)::INT AS points,
    1 / (1 + exp(-points / 1000)) AS probability, (points > 0)::INT::DOUBLE AS prediction
  FROM trusted
), scored AS (SELECT * FROM all_scored WHERE points IS NOT NULL)"""


def score_cases(
    spark: SparkSession, data_dir: str, scorecard: Scorecard = STANDARD_SCORECARD
) -> DataFrame:
    """Score each trusted row with the given scorecard."""
    scored = scorecard.score(load_trusted(spark, data_dir))
    return scored.select(*RECORD_KEY, RECOVERED_LABEL, "probability", "prediction")


SCORE_CASES_SQL = f"""WITH {SCORED_CTE}
SELECT case_id, run_ts, record_no, recuperado_bin, probability, prediction FROM all_scored"""


def exported_scores(
    spark: SparkSession, data_dir: str, scorecard: Scorecard = STANDARD_SCORECARD
) -> DataFrame:
    """Export the scorecard's non-null predictions to CSV and read them back."""
    path = f"{create_scratch_folder(spark)}/predictions"
    scored = scorecard.score(load_trusted(spark, data_dir))
    export_predictions(scored.filter(F.col("prediction").isNotNull()), path)
    return spark.read.csv(path, PREDICTION_SCHEMA, header=True)


EXPORTED_SCORES_SQL = f"""WITH {SCORED_CTE}
SELECT printf('[%d.0,%d.0,%d.0]', edad, s, c) AS features_json, recuperado_bin, prediction
FROM scored"""


def roc_auc(
    spark: SparkSession, data_dir: str, scorecard: Scorecard = STANDARD_SCORECARD
) -> DataFrame:
    """Compute the scorecard's exact ROC AUC, overall and per publication month."""
    return evaluation.auc_by_month(scorecard.score(load_trusted(spark, data_dir)))


ROC_AUC_SQL = f"""WITH {SCORED_CTE}, ranked AS (
  SELECT period, recuperado_bin, rank() OVER (PARTITION BY period ORDER BY points)
    + (count(*) OVER (PARTITION BY period, points) - 1) / 2 AS mid_rank
  FROM (SELECT *, unnest(['all', strftime(fecha_reporte_web, '%Y-%m')]) AS period FROM scored)
  UNION ALL SELECT 'all', NULL, NULL
)
SELECT period, count(*) FILTER (recuperado_bin = 1) AS positives,
  count(*) FILTER (recuperado_bin = 0) AS negatives,
  (sum(mid_rank * recuperado_bin) - positives * (positives + 1) / 2)
    / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY period"""


def threshold_curve(
    spark: SparkSession, data_dir: str, scorecard: Scorecard = STANDARD_SCORECARD
) -> DataFrame:
    """Compute the scorecard's recall, false positive rate and precision at every threshold."""
    return evaluation.threshold_curve(scorecard.score(load_trusted(spark, data_dir)))


THRESHOLD_CURVE_SQL = f"""WITH {SCORED_CTE}, curve AS (
  SELECT DISTINCT points, (sum(recuperado_bin) OVER at_least)::BIGINT AS true_positives,
    (sum(1 - recuperado_bin) OVER at_least)::BIGINT AS false_positives
  FROM scored WINDOW at_least AS (ORDER BY points DESC)
)
SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS recall,
  false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate,
  true_positives / (true_positives + false_positives) AS "precision"
FROM curve"""


def calibration_table(
    spark: SparkSession, data_dir: str, scorecard: Scorecard = STANDARD_SCORECARD
) -> DataFrame:
    """Compare predicted and observed recovery rates per department and probability bin."""
    return evaluation.calibration(scorecard.score(load_trusted(spark, data_dir)))


CALIBRATION_TABLE_SQL = f"""WITH {SCORED_CTE}
SELECT departamento_nom, floor(probability * 10)::INT AS band, count(*) AS row_count,
  avg(probability) AS mean_probability, avg(recuperado_bin) AS observed_rate,
  avg(pow(probability - recuperado_bin, 2)) AS brier
FROM scored GROUP BY 1, 2"""


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the recovery model on all usable trusted rows and return its coefficients and loss."""
    return fit_summary(load_trusted(spark, data_dir))


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery model's predictions on the held-out test set."""
    predictions = predict.predict_held_out(load_trusted(spark, data_dir)).rows
    return predictions.filter(F.col("prediction").isNotNull()).select(
        *RECORD_KEY, *PREDICTION_TYPES
    )


def logistic_fit_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate recovery model for each department."""
    return studies.models_by_department(load_trusted(spark, data_dir))


def recovery_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recovery model, retraining each quarter on the data available at the time."""
    return studies.quarterly_backtest(load_trusted(spark, data_dir))


def recovery_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune category encoding and regularization by cross-validation, and save the best model."""
    model_path = f"{create_scratch_folder(spark)}/model"
    return predict.run_model_selection(load_trusted(spark, data_dir), model_path)


def recovery_challenger_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model with a non-linear challenger on the same held-out closed cases."""
    return predict.run_challenge(load_trusted(spark, data_dir)).cases


def score_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on closed cases, save the model, and rank open cases by risk per department."""
    scratch_dir = create_scratch_folder(spark)
    trusted = load_trusted(spark, data_dir)
    return predict.run_open_case_ranking(
        trusted, f"{scratch_dir}/model", f"{scratch_dir}/ranking"
    )

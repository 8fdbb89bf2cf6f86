"""Jobs that train a recovery model and write its predictions."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.functions.numbers import logistic, sum_if
from caselake.functions.text import normalize
from caselake.ml.candidates import Candidate, has_both_labels, with_log_odds
from caselake.ml.evaluation import area_under_roc, label_counts
from caselake.ml.features import (
    CATEGORY_COLUMNS,
    RECOVERED_LABEL,
    WEIGHT,
    closed_label,
    normalized_categories,
    recovered_label,
    aggregate_to_weighted_rows,
)
from caselake.ml.recovery import RecoveryModel
from caselake.ml.selection import (
    ModelComparison,
    compare_with_challenger,
    cross_validate,
)
from caselake.operators.cases import current_cases
from caselake.operators.ordered import OrderedGroups
from caselake.operators.sampling import DEFAULT_SEED, TEST, random_split
from caselake.records import ARRIVAL_ORDER, DEPARTMENT, ACTIVE_STATUS
from caselake.sources.exports import LABELS_FOLDER, export_predictions
from caselake.sources.lake import overwrite_table, read_trusted, replace_table
from caselake.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionReport:
    """Prediction result. `rows` has all trusted rows with their split, and scores for test rows."""

    rows: DataFrame
    category_numbers: DataFrame
    test_auc: float | None
    rows_with_unknown_category: int


def run_predict(
    spark: SparkSession,
    trusted_path: str,
    predictions_path: str,
    seed: int = DEFAULT_SEED,
) -> PredictionReport:
    """Train on about 80% of the trusted rows, then evaluate and export the test set predictions.

    The category label-to-index mapping is written alongside them as the Parquet table `_labels`.
    """
    report = predict_held_out(read_trusted(spark, trusted_path), seed)
    export_predictions(
        report.rows.filter(F.col("prediction").isNotNull()), predictions_path
    )
    replace_table(report.category_numbers, f"{predictions_path}/{LABELS_FOLDER}")
    log.info(
        "replaced %s: test AUC %s, %d rows with a null or unseen category",
        predictions_path,
        report.test_auc,
        report.rows_with_unknown_category,
    )
    return report


def predict_held_out(
    trusted_df: DataFrame, seed: int = DEFAULT_SEED
) -> PredictionReport:
    """Train and evaluate as in `run_predict`, without exporting the results.

    Duplicate records are assigned to the same split to prevent data leakage.
    """
    split = random_split(*ARRIVAL_ORDER, seed=seed).alias("split")
    labeled_df = trusted_df.select(
        "case_id", *ARRIVAL_ORDER, "edad", *CATEGORY_COLUMNS, recovered_label(), split
    )
    weighted_df = aggregate_to_weighted_rows(
        labeled_df, "split", "edad", *CATEGORY_COLUMNS, RECOVERED_LABEL
    )
    is_test = F.col("split") == TEST
    model = RecoveryModel.fit(
        weighted_df.filter(~is_test).dropna(subset=CATEGORY_COLUMNS)
    )

    scored_df = model.score(weighted_df)
    is_unscored = F.col("log_odds").isNull()
    test_counts_df = (
        scored_df.filter(is_test & ~is_unscored)
        .groupBy("log_odds")
        .agg(*label_counts(RECOVERED_LABEL, WEIGHT))
    )
    score_cols = (
        F.when(is_test, F.col(name)).alias(name)
        for name in ("features_json", "probability", "prediction")
    )
    return PredictionReport(
        rows=model.score(labeled_df).select(*labeled_df.columns, *score_cols),
        category_numbers=model.categories.labels,
        test_auc=area_under_roc(test_counts_df, "log_odds").first()["auc"],
        rows_with_unknown_category=scored_df.agg(sum_if(is_unscored, WEIGHT)).first()[
            0
        ],
    )


def run_model_selection(trusted_df: DataFrame, model_path: str) -> DataFrame:
    """Cross-validate the candidates, save the best with its encodings, and return all scores."""
    cv_result = cross_validate(trusted_df)
    if cv_result.best_model is None:
        log.warning("a fold lacks recoveries or deaths, so no model was saved")
    else:
        cv_result.best_model.write().overwrite().save(model_path)
    return cv_result.scores


def run_challenge(trusted_df: DataFrame) -> ModelComparison:
    """Compare the linear model with its challenger and log the test metrics for each."""
    comparison = compare_with_challenger(trusted_df)
    for name, metrics in comparison.metrics.items():
        log.info(
            "%s model: test AUC %s, log loss %s",
            name,
            metrics["auc"],
            metrics["log_loss"],
        )
    return comparison


def run_open_case_ranking(
    trusted_df: DataFrame, model_path: str, ranking_path: str
) -> DataFrame:
    """Train on closed cases, save the model, and rank each department's open cases by risk.

    The model is reloaded before scoring so the ranking always matches the saved model. If the
    training data lacks either class, open cases are written with a null probability and rank.
    """
    is_open = (normalize("recuperado") == ACTIVE_STATUS).alias("is_open")
    feature_cols = ["edad", *normalized_categories()]
    cases_df = materialize(
        current_cases(trusted_df, DEPARTMENT, *feature_cols, closed_label(), is_open)
    )
    weighted_df = aggregate_to_weighted_rows(
        cases_df.dropna(subset=["label"]), "edad", *CATEGORY_COLUMNS, "label"
    )
    open_cases_df = cases_df.filter("is_open")
    output_cols = ["case_id", DEPARTMENT, "edad"]
    if not has_both_labels(weighted_df):
        null = F.lit(None)
        null_cols = {
            "probability": null.cast("double"),
            "risk_rank": null.cast("bigint"),
        }
        return overwrite_table(
            open_cases_df.select(*output_cols).withColumns(null_cols), ranking_path
        )

    Candidate().fit(weighted_df).write().overwrite().save(model_path)
    scored_df = with_log_odds(PipelineModel.load(model_path), open_cases_df)
    probabilities_df = materialize(
        scored_df.select(*output_cols, logistic("log_odds").alias("probability"))
    )
    ordered_groups = OrderedGroups.of(
        probabilities_df, [DEPARTMENT], ["probability", "case_id"]
    )
    return overwrite_table(
        ordered_groups.with_position("risk_rank").result(), ranking_path
    )

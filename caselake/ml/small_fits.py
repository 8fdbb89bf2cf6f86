"""Per-group logistic regressions on age and sex, fitted in parallel with `applyInPandas`."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_COLUMNS = ["intercept", "edad_weight", "male_weight", "log_loss"]
MIN_CASES_PER_LABEL = 10

_MAX_NEWTON_STEPS = 100
_STEP_SIZES = 0.5 ** np.arange(30)
_LOSS_TOLERANCE = 1e-13


def fit_per_group(
    counts_df: DataFrame, group_col: str, min_per_label: int = MIN_CASES_PER_LABEL
) -> DataFrame:
    """Fit an unregularised model per group; `MODEL_COLUMNS` are null if either class is too small.

    `counts_df` has `positives` and `negatives` per group, `edad` and `male`. Each group therefore
    has at most 242 rows (121 ages by two sexes), regardless of its case count.
    """

    def fit_group(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["edad", "male"])
        positives = pdf["positives"].to_numpy()
        negatives = pdf["negatives"].to_numpy()
        model_values = [None] * len(MODEL_COLUMNS)
        if min(positives.sum(), negatives.sum()) >= min_per_label:
            design_matrix = np.column_stack(
                [np.ones(len(pdf)), pdf["edad"], pdf["male"]]
            )
            coefficients, loss = maximize_likelihood(
                design_matrix, positives, negatives
            )
            model_values = [*coefficients, loss]
        return pd.DataFrame(
            [[*group_key, positives.sum(), negatives.sum(), *model_values]]
        )

    schema = StructType(
        [
            counts_df.schema[group_col],
            StructField("positives", LongType()),
            StructField("negatives", LongType()),
            *(StructField(name, DoubleType()) for name in MODEL_COLUMNS),
        ]
    )
    return counts_df.groupBy(group_col).applyInPandas(fit_group, schema)


def fitted_log_odds() -> Column:
    """Return the log odds for rows already joined to their group's model coefficients."""
    age_term = F.col("edad_weight") * F.col("edad")
    sex_term = F.col("male_weight") * F.col("male")
    return F.col("intercept") + age_term + sex_term


def maximize_likelihood(
    design_matrix: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run Newton's method with step halving and return the coefficients and mean log loss.

    The first column of `design_matrix` is the intercept. Constant features get a coefficient of 0.
    """
    active_mask = np.ptp(design_matrix, axis=0) > 0
    active_mask[0] = True
    features = design_matrix[:, active_mask]
    case_counts = positives + negatives

    def compute_loss(beta: np.ndarray) -> float:
        log_odds = features @ beta
        losses = positives * np.logaddexp(0, -log_odds) + negatives * np.logaddexp(
            0, log_odds
        )
        return float(losses.sum() / case_counts.sum())

    beta = np.zeros(features.shape[1])
    loss = compute_loss(beta)
    for _ in range(_MAX_NEWTON_STEPS):
        probability = np.exp(-np.logaddexp(0, -(features @ beta)))
        gradient = features.T @ (case_counts * probability - positives)
        hessian = (
            features.T * (case_counts * probability * (1 - probability))
        ) @ features
        direction = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        trials = (beta - step_size * direction for step_size in _STEP_SIZES)
        beta = next((trial for trial in trials if compute_loss(trial) <= loss), beta)
        previous_loss, loss = loss, compute_loss(beta)
        if previous_loss - loss < _LOSS_TOLERANCE:
            break

    coefficients = np.zeros(design_matrix.shape[1])
    coefficients[active_mask] = beta
    return coefficients, loss

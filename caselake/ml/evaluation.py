"""Exact evaluation metrics for binary classification.

Rows are pre-aggregated by distinct score before applying window functions. The recovery models
produce one score per combination of age and categories, so window size does not grow with the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.columns import ColumnLike, as_column
from caselake.functions.dates import truncate_to_month
from caselake.functions.numbers import band, softplus, sum_if, sum_or_zero
from caselake.ml.features import CATEGORY_COLUMNS, RECOVERED_LABEL, recovered_label
from caselake.operators.lookup import with_group_totals
from caselake.records import DEPARTMENT, PUBLICATION_DATE
from caselake.session import create_local_df
from caselake.storage import materialize


def label_counts(label_col: str, weight_col: str | None = None) -> list[Column]:
    """Return aggregates counting label 1 (`positives`) and 0 (`negatives`), optionally weighted."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return [
        sum_if(F.col(label_col) == 1, weight).alias("positives"),
        sum_if(F.col(label_col) == 0, weight).alias("negatives"),
    ]


def area_under_roc(
    counts_df: DataFrame, score_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC per key as the fraction of concordant positive-negative pairs.

    Tied pairs count as 0.5. `counts_df` must contain `label_counts` for non-null scores.
    `auc` is null if either class is missing.
    """
    totals = [sum_or_zero(name).alias(name) for name in ("positives", "negatives")]
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(*keys).orderBy(score_col))
        - negatives / 2
    )
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        counts_df.groupBy(*keys, score_col)
        .agg(*totals)
        .withColumn("pairs_won", positives * negatives_below)
        .groupBy(*keys)
        .agg(*totals, F.try_divide(F.sum("pairs_won"), total_pairs).alias("auc"))
    )


def log_loss(log_odds: ColumnLike) -> Column:
    """Return the mean negative log likelihood as an aggregate over `label_counts` columns."""
    log_odds = as_column(log_odds)
    positives = F.col("positives")
    negatives = F.col("negatives")
    loss = positives * softplus(-log_odds) + negatives * softplus(log_odds)
    return F.try_divide(F.sum(loss), F.sum(positives + negatives))


def auc_by_month(scored_df: DataFrame) -> DataFrame:
    """Compute the AUC of scorecard points per publication month (yyyy-MM) and overall ('all')."""
    month = F.substring(F.col("month").cast("string"), 1, len("yyyy-MM"))
    counts_df = _count_labels_by_points(
        scored_df, truncate_to_month(PUBLICATION_DATE).alias("month")
    ).withColumn("period", F.explode(F.array(month, F.lit("all"))))
    # A placeholder with null counts ensures the 'all' row exists even if nothing was scored.
    placeholder_df = create_local_df(
        scored_df.sparkSession, [{"period": "all"}], counts_df.schema.toNullable()
    )
    return area_under_roc(counts_df.unionByName(placeholder_df), "points", ["period"])


def threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Compute a scorecard's ROC and precision-recall curves, thresholding at each distinct score."""
    # A single partition is safe: there are at most 121 scores per pair of scorecard categories.
    cumulative_window = Window.orderBy(F.desc("points"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp = F.sum("positives").over(cumulative_window)
    fp = F.sum("negatives").over(cumulative_window)
    return _count_labels_by_points(scored_df).select(
        "points",
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        F.try_divide(tp, F.sum("positives").over(full_window)).alias("recall"),
        F.try_divide(fp, F.sum("negatives").over(full_window)).alias(
            "false_positive_rate"
        ),
        (tp / (tp + fp)).alias("precision"),
    )


def calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed recovery rates by department and probability bin."""
    probability = F.col("probability")
    label = F.col(RECOVERED_LABEL)
    probability_bin = F.least(
        F.floor(probability * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    return (
        scored_df.filter(F.col("points").isNotNull())
        .groupBy(DEPARTMENT, probability_bin.alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(probability).alias("mean_probability"),
            F.avg(label).alias("observed_rate"),
            F.avg((probability - label) ** 2).alias("brier"),
        )
    )


def feature_drift(trusted_df: DataFrame) -> DataFrame:
    """Measure monthly drift in each feature and the label.

    Drift is the total variation distance between the monthly and overall distributions.
    """
    counts_df = materialize(
        trusted_df.select(
            truncate_to_month(PUBLICATION_DATE).alias("month"),
            band("edad", 10).cast("string").alias("edad"),
            *CATEGORY_COLUMNS,
            recovered_label().cast("string").alias(RECOVERED_LABEL),
        )
        .unpivot("month", None, "feature", "value")
        .groupBy("feature", "month", "value")
        .agg(F.count("*").alias("rows"))
    )
    totals_df = counts_df.groupBy("feature").agg(F.sum("rows").alias("all_rows"))
    overall_count = F.sum("rows").over(Window.partitionBy("feature", "value"))
    # Share differences sum to zero, so the positive ones alone add up to half the L1 distance.
    # Values missing from a month therefore need no zero-filled rows.
    share_diff = F.col("rows") / F.col("month_rows") - overall_count / F.col("all_rows")
    return (
        with_group_totals(counts_df, ["feature", "month"], month_rows="rows")
        .join(totals_df, "feature")
        .withColumn("surplus", F.greatest(share_diff, F.lit(0.0)))
        .groupBy("feature", "month")
        .agg(F.sum("rows").alias("row_count"), F.sum("surplus").alias("distance"))
    )


def _count_labels_by_points(scored_df: DataFrame, *keys: Column) -> DataFrame:
    non_null_df = scored_df.filter(F.col("points").isNotNull())
    return non_null_df.groupBy(*keys, "points").agg(*label_counts(RECOVERED_LABEL))

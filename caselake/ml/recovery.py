"""The basic recovery model: a logistic regression on age and two indexed categorical features."""

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.numbers import logistic, sum_or_zero
from caselake.ml.encoding import FrequencyIndexModel
from caselake.ml.evaluation import label_counts, log_loss
from caselake.ml.features import (
    CATEGORY_COLUMNS,
    CATEGORY_INDEX_COLUMNS,
    INDEXED_FEATURES,
    RECOVERED_LABEL,
    WEIGHT,
    category_indexer,
    feature_array,
    recovered_label,
    aggregate_to_weighted_rows,
)

MAX_ITERATIONS = 10


@dataclass(frozen=True)
class RecoveryModel:
    """A fitted indexer and coefficients. Coefficients are None if no training rows were valid."""

    categories: FrequencyIndexModel
    intercept: float | None = None
    weights: tuple[float | None, ...] = (None, None, None)
    iterations: int | None = None

    @classmethod
    def fit(
        cls, weighted_df: DataFrame, max_iterations: int = MAX_ITERATIONS
    ) -> "RecoveryModel":
        """Fit the indexer on all weighted rows and the regression on rows with no null category."""
        indexer = category_indexer(weightCol=WEIGHT).fit(weighted_df)
        train_df = weighted_df.dropna(subset=CATEGORY_COLUMNS)
        if train_df.isEmpty():
            return cls(indexer)
        stages = [
            VectorAssembler(inputCols=INDEXED_FEATURES, outputCol="features"),
            LogisticRegression(
                labelCol=RECOVERED_LABEL,
                weightCol=WEIGHT,
                family="binomial",
                maxIter=max_iterations,
            ),
        ]
        lr_model = Pipeline(stages=stages).fit(indexer.transform(train_df)).stages[-1]
        weights = tuple(lr_model.coefficients.toArray().tolist())
        return cls(
            indexer, lr_model.intercept, weights, lr_model.summary.totalIterations
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `features_json`, `log_odds`, `probability` and `prediction`.

        All four are null for rows with a null or unseen category. The model is applied as a column
        expression because MLlib's `transform` can only drop such rows or fail on them.
        """
        terms = zip(self.weights, INDEXED_FEATURES, strict=True)
        log_odds = sum(
            (_double_literal(w) * F.col(name) for w, name in terms),
            _double_literal(self.intercept),
        )
        return (
            self.categories.transform(df)
            .withColumns(
                {
                    "features_json": F.to_json(feature_array(*INDEXED_FEATURES)),
                    "log_odds": log_odds,
                    "probability": logistic(log_odds),
                    "prediction": (logistic(log_odds) > 0.5).cast("double"),
                }
            )
            .drop(*CATEGORY_INDEX_COLUMNS)
        )


def fit_summary(trusted_df: DataFrame) -> DataFrame:
    """Fit on all valid trusted rows and return one row of counts, coefficients, loss and iterations.

    If either class is missing, there is no finite solution and only the counts are populated.
    """
    weighted_df = aggregate_to_weighted_rows(
        trusted_df, "edad", *CATEGORY_COLUMNS, recovered_label()
    )
    model = RecoveryModel.fit(weighted_df)
    totals_df = (
        model.score(weighted_df.dropna(subset=CATEGORY_COLUMNS))
        .groupBy("log_odds")
        .agg(*label_counts(RECOVERED_LABEL, WEIGHT))
        .agg(
            sum_or_zero(F.col("positives") + F.col("negatives")).alias("training_rows"),
            sum_or_zero("positives").alias("positives"),
            log_loss("log_odds").alias("log_loss"),
        )
    )
    age_weight, sex_weight, infection_source_weight = model.weights
    summary_cols = {
        "intercept": _double_literal(model.intercept),
        "edad_weight": _double_literal(age_weight),
        "sexo_weight": _double_literal(sex_weight),
        "contagio_weight": _double_literal(infection_source_weight),
        "log_loss": F.col("log_loss"),
        "iterations": F.lit(model.iterations).cast("int"),
    }
    has_both_labels = F.col("positives").between(1, F.col("training_rows") - 1)
    return totals_df.select(
        "training_rows",
        "positives",
        *(
            F.when(has_both_labels, value).alias(name)
            for name, value in summary_cols.items()
        ),
    )


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")

"""Candidate recovery models for closed cases, built as persistable MLlib pipelines."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.ml.encoding import FrequencyIndexModel
from caselake.ml.features import CATEGORY_INDEX_COLUMNS, WEIGHT, category_indexer
from caselake.records import MAX_AGE, MIN_AGE

INDEX = "index"
ONE_HOT = "one_hot"


@dataclass(frozen=True)
class Candidate:
    """Hyperparameters for a logistic regression on age, sex and infection source.

    `encoding` selects frequency indexing or one-hot encoding for categorical features, and
    `penalty` is the L2 regularisation strength on standardised coefficients. `age_knot_spacing`
    adds a linear spline with knots that many years apart, so risk can be non-monotonic in age.
    """

    encoding: str = ONE_HOT
    penalty: float = 0.0
    age_knot_spacing: int | None = None

    def fit(
        self, weighted_df: DataFrame, indexer: FrequencyIndexModel | None = None
    ) -> PipelineModel:
        """Fit the pipeline on weighted rows with a `label`, reusing a fitted `indexer` if given."""
        indexer = indexer or fit_category_indexer(weighted_df)
        return PipelineModel(
            [indexer, *self.fit_numbered(indexer.transform(weighted_df)).stages]
        )

    def fit_numbered(self, indexed_df: DataFrame) -> PipelineModel:
        """Fit only the stages downstream of category indexing."""
        stages = []
        input_cols = ["edad", *CATEGORY_INDEX_COLUMNS]
        if self.encoding == ONE_HOT:
            one_hot_cols = [f"{name}_indicators" for name in CATEGORY_INDEX_COLUMNS]
            # Dropping the last (rarest) category makes the rest nearly collinear with the intercept.
            stages.append(
                OneHotEncoder(
                    inputCols=CATEGORY_INDEX_COLUMNS,
                    outputCols=one_hot_cols,
                    dropLast=False,
                )
            )
            input_cols = ["edad", *one_hot_cols]
        if self.age_knot_spacing:
            spline_basis = _linear_spline_basis(self.age_knot_spacing)
            spline_sql = ", ".join(
                f"{expr} AS {name}" for name, expr in spline_basis.items()
            )
            stages.append(
                SQLTransformer(statement=f"SELECT *, {spline_sql} FROM __THIS__")
            )
            input_cols += list(spline_basis)
        stages += [
            VectorAssembler(inputCols=input_cols, outputCol="features"),
            LogisticRegression(
                weightCol=WEIGHT, regParam=self.penalty, family="binomial"
            ),
        ]
        return Pipeline(stages=stages).fit(indexed_df)


def fit_category_indexer(weighted_df: DataFrame) -> FrequencyIndexModel:
    """Fit an indexer that treats null as a category and maps unseen values to the most frequent."""
    return category_indexer(
        weightCol=WEIGHT, indexNull=True, handleInvalid="commonest"
    ).fit(weighted_df)


def has_both_labels(df: DataFrame) -> bool:
    return df.agg(F.min("label") < F.max("label")).first()[0] is True


def with_log_odds(
    model: PipelineModel, df: DataFrame, output_col: str = "log_odds"
) -> DataFrame:
    """Add the predicted log odds of recovery, dropping the pipeline's intermediate columns.

    The log odds are computed directly from the coefficients. A freshly fitted regression model
    references the SparkSession, which Spark 4.1 cannot serialise once it has used an `Observation`.
    """
    *feature_stages, lr_model = model.stages
    coefficients = F.lit(lr_model.coefficients.toArray())
    terms = F.zip_with(
        vector_to_array("features"), coefficients, lambda value, coef: value * coef
    )
    log_odds = F.aggregate(
        terms, F.lit(lr_model.intercept), lambda acc, term: acc + term
    )
    return (
        PipelineModel(feature_stages)
        .transform(df)
        .select(*df.columns, log_odds.alias(output_col))
    )


def _linear_spline_basis(spacing: int) -> dict[str, str]:
    """Return SQL for a linear spline basis; each term is 1 at its knot and 0 at adjacent knots."""
    return {
        f"edad_near_{knot}": f"greatest(0, 1 - abs(edad - {knot}) / {spacing})"
        for knot in range(MIN_AGE, MAX_AGE + 1, spacing)
    }

"""Frequency indexing and one-hot encoding of categorical features."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, HasWeightCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.operators.lookup import materialize_lookup, join_null_safe, read_lookup
from caselake.operators.ordered import OrderedGroups
from caselake.storage import materialize


def build_frequency_index(
    df: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str | None = None,
    index_null: bool = False,
) -> DataFrame:
    """Index each feature's labels from 0.0 by descending frequency, breaking ties by code point.

    The result has columns `feature`, `label`, `label_index` and `row_count`.
    """
    weighted_df = df.select(
        *feature_cols, (F.col(weight_col) if weight_col else F.lit(1)).alias("_weight")
    )
    labels_df = weighted_df.unpivot("_weight", list(feature_cols), "feature", "label")
    counts_df = materialize(
        (labels_df if index_null else labels_df.filter(F.col("label").isNotNull()))
        .groupBy("feature", "label")
        .agg(F.sum("_weight").alias("row_count"))
    ).withColumn("rarity", -F.col("row_count"))
    ranked = OrderedGroups.of(
        counts_df, ["feature"], ["rarity", "label"]
    ).with_position("position")
    return ranked.result().select(
        "feature", "label", (F.col("position") - 1.0).alias("label_index"), "row_count"
    )


class _IndexParams(HasInputCols, HasOutputCols):
    handleInvalid = Param(
        Params._dummy(),
        "handleInvalid",
        "what a value without a number gets: 'null', 'commonest' (number 0) or 'error'",
        TypeConverters.toString,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(handleInvalid="null")
        self._set(**params)


class FrequencyIndexer(_IndexParams, HasWeightCol, Estimator):
    """An estimator that indexes categories like `StringIndexer`, with three differences.

    It supports row weights, so it can be fitted on pre-aggregated data. It either propagates nulls
    or indexes them as a label. It stores labels in a lookup table, so it scales to dirty,
    high-cardinality columns.
    """

    indexNull = Param(
        Params._dummy(),
        "indexNull",
        "whether null is a label",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(indexNull=False)

    def _fit(self, dataset: DataFrame) -> "FrequencyIndexModel":
        weight_col = self.getWeightCol() if self.isSet(self.weightCol) else None
        index_null = self.getOrDefault(self.indexNull)
        labels_df = build_frequency_index(
            dataset, self.getInputCols(), weight_col, index_null
        )
        return self._copyValues(FrequencyIndexModel(materialize_lookup(labels_df)))


class FrequencyIndexModel(_IndexParams, Model, MLReadable, MLWritable):
    """Adds index columns by joining `labels`, the lookup table from `build_frequency_index`."""

    def __init__(self, labels: DataFrame | None = None):
        super().__init__()
        self.labels = labels

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for input_col, output_col in zip(
            self.getInputCols(), self.getOutputCols(), strict=True
        ):
            lookup_df = self.labels.filter(F.col("feature") == input_col).select(
                F.col("label").alias(input_col), F.col("label_index").alias(output_col)
            )
            dataset = join_null_safe(dataset, lookup_df, [input_col]).withColumn(
                output_col, F.coalesce(output_col, self._fallback(input_col))
            )
        return dataset

    def _fallback(self, input_col: str) -> Column:
        message = F.concat(
            F.lit(f"unknown {input_col}: "), F.coalesce(input_col, F.lit("null"))
        )
        fallbacks = {
            "null": F.lit(None),
            "commonest": F.lit(0.0),
            "error": F.raise_error(message),
        }
        return fallbacks[self.getOrDefault(self.handleInvalid)]

    def write(self) -> DefaultParamsWriter:
        return _IndexWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _IndexReader(cls)


class _IndexWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        materialize_lookup(self.instance.labels, f"{path}/labels")


class _IndexReader(DefaultParamsReader):
    def load(self, path: str) -> FrequencyIndexModel:
        model = super().load(path)
        model.labels = read_lookup(self.sparkSession, f"{path}/labels")
        return model


def encode_status(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add `estado_index` and the sparse vector `estado_encoded`; both are null for a null status.

    The encoder is fitted on the `status_summary` of `df` to avoid a second scan.
    For k statuses the vector has k - 1 elements, so the least frequent is encoded as all zeros.
    """
    stages = [
        FrequencyIndexer(
            inputCols=["estado"], outputCols=["estado_index"], weightCol="total_cases"
        ),
        OneHotEncoder(inputCol="estado_index", outputCol="estado_encoded"),
    ]
    return (
        Pipeline(stages=stages).fit(summary_df.dropna(subset=["estado"])).transform(df)
    )

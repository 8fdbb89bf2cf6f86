"""Features, labels and pre-aggregated training data for the recovery models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.columns import ColumnLike
from caselake.functions.text import normalize
from caselake.ml.encoding import FrequencyIndexer
from caselake.operators.cases import current_cases
from caselake.records import INFECTION_SOURCE, RECOVERED_STATUS, DECEASED_STATUS
from caselake.storage import materialize

CATEGORY_COLUMNS = ["sexo", INFECTION_SOURCE]
CATEGORY_INDEX_COLUMNS = ["sexo_index", "contagio_index"]
INDEXED_FEATURES = ["edad", *CATEGORY_INDEX_COLUMNS]
RECOVERED_LABEL = "recuperado_bin"
WEIGHT = "weight"


def recovered_label(positive_value: str = "Recuperado") -> Column:
    """Return 1 if the outcome exactly matches `positive_value`, else 0 (including open cases)."""
    return (
        F.col("recuperado")
        .eqNullSafe(positive_value)
        .cast("int")
        .alias(RECOVERED_LABEL)
    )


def closed_label() -> Column:
    """Map the normalised outcome to 1 for recovered, 0 for deceased and null otherwise."""
    outcome = normalize("recuperado")
    return (
        F.when(outcome == RECOVERED_STATUS, 1)
        .when(outcome == DECEASED_STATUS, 0)
        .alias("label")
    )


def closed_cases(trusted_df: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return cases whose latest outcome is recovered or deceased, with a `label` column."""
    return current_cases(trusted_df, *columns, closed_label()).filter(
        F.col("label").isNotNull()
    )


def normalized_categories() -> list[Column]:
    return [normalize(name).alias(name) for name in CATEGORY_COLUMNS]


def aggregate_to_weighted_rows(df: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Materialise one row per distinct combination of `columns`, with its row count as `weight`.

    Age and the categorical features have low cardinality, so any input reduces to a few thousand
    weighted rows with the same likelihood. The source is scanned once, and the solver iterates
    over the aggregated rows.
    """
    weighted_df = df.groupBy(*columns).agg(F.count("*").alias(WEIGHT))
    # Sort so that the solver's floating-point sums, and therefore the model, are reproducible.
    return materialize(weighted_df.sortWithinPartitions(*weighted_df.columns))


def category_indexer(**params) -> FrequencyIndexer:
    return FrequencyIndexer(
        inputCols=CATEGORY_COLUMNS, outputCols=CATEGORY_INDEX_COLUMNS, **params
    )


def feature_array(*features: ColumnLike) -> Column:
    """Return the features as an array of doubles, or null if any feature is null."""
    values = F.array(*features).cast("array<double>")
    return F.when(F.size(F.array_compact(values)) == len(features), values)


def with_features(trusted_df: DataFrame) -> DataFrame:
    """Add `features` ([age, sex index, infection source index]), `features_json` and the label."""
    indexed_df = category_indexer().fit(trusted_df).transform(trusted_df)
    return (
        indexed_df.withColumn("features", feature_array(*INDEXED_FEATURES))
        .select("*", F.to_json("features").alias("features_json"), recovered_label())
        .drop(*CATEGORY_INDEX_COLUMNS)
    )

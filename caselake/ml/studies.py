"""Per-department models and quarterly backtests of the effect of age and sex on recovery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.dates import truncate_to_quarter
from caselake.functions.numbers import logistic
from caselake.functions.text import normalize
from caselake.ml.evaluation import area_under_roc, label_counts
from caselake.ml.features import (
    WEIGHT,
    closed_cases,
    closed_label,
    aggregate_to_weighted_rows,
)
from caselake.ml.small_fits import fit_per_group, fitted_log_odds
from caselake.operators.cases import filter_with_case_id, latest_record
from caselake.records import DEPARTMENT, PUBLICATION_DATE
from caselake.storage import materialize


def models_by_department(trusted_df: DataFrame) -> DataFrame:
    """Fit a separate recovery model for each department with enough recoveries and deaths."""
    is_male = normalize("sexo").eqNullSafe("M").cast("int").alias("male")
    counts_df = (
        closed_cases(trusted_df, DEPARTMENT, "edad", is_male)
        .groupBy(DEPARTMENT, "edad", "male")
        .agg(*label_counts("label"))
    )
    return fit_per_group(counts_df, DEPARTMENT).withColumnsRenamed(
        {"positives": "recovered", "negatives": "died"}
    )


def quarterly_backtest(trusted_df: DataFrame) -> DataFrame:
    """Score each quarter's closed cases with a model trained on data ingested before that quarter.

    Training uses a point-in-time snapshot of all other cases as of the start of the quarter, so
    outcomes reported later cannot leak into the model.
    """
    states_df = _aggregate_closed_states(trusted_df)
    test_df = (
        states_df.filter(F.col("replaced_in").isNull())
        .groupBy(F.col("tested_in").alias("quarter"), "edad", "male")
        .agg(*label_counts("label", WEIGHT))
    )
    quarter = F.col("quarter")
    not_superseded = quarter <= F.coalesce("replaced_in", quarter)
    valid_at_quarter_start = (quarter > F.col("landed_in")) & not_superseded
    train_df = (
        states_df.withColumn("quarters", test_df.agg(F.collect_set(quarter)).scalar())
        .withColumn("quarter", F.explode("quarters"))
        .filter(valid_at_quarter_start & ~quarter.eqNullSafe(F.col("tested_in")))
        .groupBy(quarter, "edad", "male")
        .agg(*label_counts("label", WEIGHT))
    )
    case_count = F.col("positives") + F.col("negatives")
    models_df = (
        fit_per_group(train_df, "quarter")
        .withColumn("training_cases", case_count)
        .drop("positives", "negatives")
    )
    scored_df = materialize(
        test_df.join(models_df, "quarter", "left").withColumn(
            "log_odds", fitted_log_odds()
        )
    )
    auc_df = area_under_roc(
        scored_df.dropna(subset=["log_odds"]), "log_odds", ["quarter"]
    )
    return (
        scored_df.groupBy(quarter)
        .agg(
            F.coalesce(F.max("training_cases"), F.lit(0)).alias("training_cases"),
            F.sum(case_count).alias("test_cases"),
            (F.sum("positives") / F.sum(case_count)).alias("observed_rate"),
            (F.sum(case_count * logistic("log_odds")) / F.sum(case_count)).alias(
                "mean_probability"
            ),
        )
        .join(auc_df.select("quarter", "auc"), "quarter", "left")
    )


def _aggregate_closed_states(trusted_df: DataFrame) -> DataFrame:
    """Aggregate end-of-quarter case states into weighted rows, keeping only closed states.

    `landed_in` is the quarter a state was ingested and `replaced_in` the quarter it was superseded,
    if any. `tested_in` is the quarter whose test set includes the case, if it is currently closed.
    """
    is_male = F.col("sexo").eqNullSafe("M").cast("int").alias("male")
    latest_state = latest_record(
        [
            "edad",
            is_male,
            closed_label(),
            truncate_to_quarter(PUBLICATION_DATE).alias("published_in"),
        ]
    )
    # Aggregating to at most one row per case and quarter bounds the window partition size.
    quarterly_df = (
        filter_with_case_id(trusted_df)
        .groupBy("case_id", truncate_to_quarter("run_ts").alias("landed_in"))
        .agg(latest_state.alias("state"))
        .select("case_id", "landed_in", "state.*")
    )
    latest_first_window = Window.partitionBy("case_id").orderBy(F.desc("landed_in"))
    quarter_if_closed = F.when(F.col("label").isNotNull(), F.col("published_in"))
    states_df = quarterly_df.withColumns(
        {
            "replaced_in": F.lag("landed_in").over(latest_first_window),
            "tested_in": F.first(quarter_if_closed).over(latest_first_window),
        }
    ).filter(F.col("label").isNotNull())
    return aggregate_to_weighted_rows(
        states_df, "landed_in", "replaced_in", "tested_in", "edad", "male", "label"
    )

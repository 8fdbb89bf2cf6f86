"""Recovery model selection using cross-validation and holdout evaluation on closed cases."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.functions.numbers import logistic
from caselake.ml.candidates import (
    INDEX,
    ONE_HOT,
    Candidate,
    has_both_labels,
    fit_category_indexer,
    with_log_odds,
)
from caselake.ml.evaluation import area_under_roc, label_counts, log_loss
from caselake.ml.features import (
    CATEGORY_COLUMNS,
    WEIGHT,
    closed_cases,
    normalized_categories,
    aggregate_to_weighted_rows,
)
from caselake.operators.sampling import DEFAULT_SEED, TEST, TRAIN, random_split, uniform
from caselake.session import create_local_df
from caselake.storage import materialize

CANDIDATE_GRID = tuple(
    Candidate(*pair) for pair in product((INDEX, ONE_HOT), (0.0, 0.01, 0.1))
)
# Light regularisation prevents predicted probabilities of 0 or 1 for rare categories and ages.
BASELINE = Candidate(penalty=0.0001)
CHALLENGER = Candidate(penalty=0.0001, age_knot_spacing=15)

_CONCURRENT_FITS = 8
_GRID_SCHEMA = (
    "encoding string, penalty double, cases bigint, mean_auc double, chosen boolean"
)


@dataclass(frozen=True)
class CrossValidationResult:
    """Scores per candidate and the best model refitted on all cases (None if none was scored)."""

    scores: DataFrame
    best_model: PipelineModel | None


@dataclass(frozen=True)
class ModelComparison:
    """One row per closed case, plus test `auc` and `log_loss` keyed by model name."""

    cases: DataFrame
    metrics: dict[str, dict[str, float | None]]


def cross_validate(
    trusted_df: DataFrame,
    candidates: Sequence[Candidate] = CANDIDATE_GRID,
    num_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> CrossValidationResult:
    """Run k-fold cross-validation, fitting encoders and models on the training folds only.

    The lake is scanned once and aggregated to weighted rows per fold, which every fit reuses.
    """
    spark = trusted_df.sparkSession
    fold = F.floor(uniform("case_id", seed=seed) * num_folds).alias("fold")
    cases_df = closed_cases(trusted_df, "edad", *CATEGORY_COLUMNS)
    weighted_df = aggregate_to_weighted_rows(
        cases_df, fold, "edad", *CATEGORY_COLUMNS, "label"
    )
    fold_counts = (
        weighted_df.groupBy("fold").agg(*label_counts("label", WEIGHT)).collect()
    )

    can_evaluate = (
        sum(row.positives > 0 and row.negatives > 0 for row in fold_counts) == num_folds
    )
    mean_auc = _mean_auc(weighted_df, candidates, num_folds) if can_evaluate else {}
    best = max(candidates, key=mean_auc.get) if can_evaluate else None
    rows = [
        {
            "encoding": candidate.encoding,
            "penalty": candidate.penalty,
            "cases": sum(row.positives + row.negatives for row in fold_counts),
            "mean_auc": mean_auc.get(candidate),
            "chosen": candidate is best,
        }
        for candidate in candidates
    ]
    scores_df = create_local_df(spark, rows, _GRID_SCHEMA)
    return CrossValidationResult(scores_df, best.fit(weighted_df) if best else None)


def compare_with_challenger(
    trusted_df: DataFrame,
    baseline: Candidate = BASELINE,
    challenger: Candidate = CHALLENGER,
    seed: int = DEFAULT_SEED,
) -> ModelComparison:
    """Train and evaluate both models on the same 80/20 train/test split of the closed cases."""
    cases_df = materialize(
        closed_cases(trusted_df, "edad", *normalized_categories()).withColumn(
            "split", random_split("case_id", seed=seed)
        )
    )
    weighted_df = aggregate_to_weighted_rows(
        cases_df, "split", "edad", *CATEGORY_COLUMNS, "label"
    )
    is_training = F.col("split") == TRAIN
    is_test = F.col("split") == TEST
    candidates = {"baseline": baseline, "challenger": challenger}

    models = {}
    if has_both_labels(weighted_df.filter(is_training)):
        indexer = fit_category_indexer(weighted_df.filter(is_training))
        fitted_models = _run_concurrently(
            trusted_df.sparkSession,
            lambda candidate: candidate.fit(weighted_df.filter(is_training), indexer),
            candidates.values(),
        )
        models = dict(zip(candidates, fitted_models, strict=True))

    test_df = cases_df.filter(is_test)
    for name, model in models.items():
        test_df = with_log_odds(model, test_df, name)
    train_df = cases_df.filter(is_training).withColumns(
        dict.fromkeys(candidates, F.lit(None).cast("double"))
    )
    scored_df = train_df.unionByName(test_df, allowMissingColumns=True).select(
        "case_id",
        "label",
        "split",
        *(logistic(name).alias(f"{name}_probability") for name in candidates),
    )
    metrics = {
        name: _evaluate_model(model, weighted_df.filter(is_test))
        for name, model in models.items()
    }
    return ModelComparison(scored_df, metrics)


def _mean_auc(
    weighted_df: DataFrame, candidates: Sequence[Candidate], num_folds: int
) -> dict[Candidate, float]:
    spark = weighted_df.sparkSession

    def index_for_fold(fold: int) -> DataFrame:
        return materialize(
            fit_category_indexer(weighted_df.filter(F.col("fold") != fold)).transform(
                weighted_df
            )
        )

    indexed_dfs = _run_concurrently(spark, index_for_fold, range(num_folds))

    def fit_and_score(trial: tuple[int, int]) -> DataFrame:
        candidate_idx, fold = trial
        is_validation = F.col("fold") == fold
        model = candidates[candidate_idx].fit_numbered(
            indexed_dfs[fold].filter(~is_validation)
        )
        scored_df = with_log_odds(model, indexed_dfs[fold].filter(is_validation))
        return scored_df.withColumn("candidate", F.lit(candidate_idx))

    scored_dfs = _run_concurrently(
        spark, fit_and_score, product(range(len(candidates)), range(num_folds))
    )
    counts_df = (
        reduce(DataFrame.unionByName, scored_dfs)
        .groupBy("candidate", "fold", "log_odds")
        .agg(*label_counts("label", WEIGHT))
    )
    fold_auc_df = area_under_roc(counts_df, "log_odds", ["candidate", "fold"])
    # Decimal sums are independent of fold order, so tied candidates stay tied on every run.
    mean_auc_df = fold_auc_df.groupBy("candidate").agg(
        F.sum(F.col("auc").cast("decimal(18,16)")) / num_folds
    )
    return {
        candidates[candidate_idx]: float(mean)
        for candidate_idx, mean in mean_auc_df.collect()
    }


def _evaluate_model(
    model: PipelineModel, weighted_df: DataFrame
) -> dict[str, float | None]:
    counts_df = (
        with_log_odds(model, weighted_df)
        .groupBy("log_odds")
        .agg(*label_counts("label", WEIGHT))
    )
    return {
        "auc": area_under_roc(counts_df, "log_odds").first()["auc"],
        "log_loss": counts_df.agg(log_loss("log_odds")).first()[0],
    }


def _run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Submit small, independent Spark jobs from a thread pool, as MLlib's tuners do."""
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

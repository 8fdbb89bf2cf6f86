"""Compare fitted models with reference implementations of row-level fitting and pairwise AUC."""

import csv
import json
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from caselake.jobs import predict
from caselake.ml import selection, studies
from caselake.ml.candidates import with_log_odds
from caselake.ml.features import CATEGORY_COLUMNS, closed_cases
from caselake.ml.recovery import fit_summary
from caselake.ml.small_fits import maximize_likelihood
from caselake.operators.sampling import uniform
from caselake.plans import models
from caselake.plans.features import LABEL_SQL, INDEXED_CTE
from caselake.plans.tables import CURRENT_CTE, load_trusted
from caselake.records import MONTH_PARTITION
from caselake.sources.lake import replace_table
from tests.builders import data_files, record, make_trusted_df, values
from tests.sql_comparison import run_sql

OUTCOME_SQL = (
    "list_position(['FALLECIDO', 'RECUPERADO', 'ACTIVO'], upper(trim(recuperado))) - 1"
)


def build_design_matrix(*columns):
    return np.column_stack([np.ones(len(columns[0])), *columns]).astype(float)


def predict_probabilities(matrix, weights):
    return 1 / (1 + np.exp(-matrix @ weights))


def fit_logistic_regression(matrix, labels, penalty=0.0):
    weights = np.zeros(matrix.shape[1])
    ridge = np.diag(penalty * len(labels) * matrix.var(axis=0))
    for _ in range(20):
        p = predict_probabilities(matrix, weights)
        hessian = (matrix.T * (p * (1 - p))) @ matrix + ridge
        weights += np.linalg.pinv(hessian) @ (matrix.T @ (labels - p) - ridge @ weights)
    return weights


def mean_log_loss(p, labels):
    return -np.mean(np.log(np.where(labels == 1, p, 1 - p)))


def pairwise_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1, None] - scores[None, labels == 0]
    return (score_diffs > 1e-12).mean() + (abs(score_diffs) <= 1e-12).mean() / 2


def make_synthetic_cases(spark, risk_of_death):
    """Generate 3,000 closed cases, including some with a null or unique `sexo` value."""
    rng = random.Random(3)

    def make_case(case_id):
        age = rng.randrange(100)
        sex = rng.choices(["F", "M", None, f"rare {case_id}"], [300, 200, 100, 1])[0]
        outcome = (
            "Fallecido" if rng.random() < risk_of_death(age, sex) else "Recuperado"
        )
        return record(case_id, edad=str(age), sexo=sex, recuperado=outcome)

    return make_trusted_df(spark, [make_case(case_id) for case_id in range(3000)])


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def only_recoveries(spark):
    outcomes = ["Recuperado"] * 30 + ["Activo"]
    return make_trusted_df(
        spark, [record(n, recuperado=x) for n, x in enumerate(outcomes)]
    )


def test_fit_on_aggregated_data_matches_row_level_optimum(spark, tables):
    sql = f"""WITH {INDEXED_CTE}
    SELECT edad, sexo_index, contagio_index, {LABEL_SQL} FROM numbered WHERE features IS NOT NULL"""
    *features, labels = np.array(run_sql(tables, sql)).T
    matrix = build_design_matrix(*features)
    fit = models.logistic_fit(spark, tables).first()
    optimal_loss = mean_log_loss(
        predict_probabilities(matrix, fit_logistic_regression(matrix, labels)), labels
    )

    assert (fit.training_rows, fit.positives) == (len(labels), labels.sum())
    assert fit.iterations <= 10
    assert fit.log_loss == pytest.approx(
        mean_log_loss(predict_probabilities(matrix, fit[2:6]), labels)
    )
    assert fit.log_loss == pytest.approx(optimal_loss, rel=1e-5)


def test_predict_job_fits_on_train_split_and_exports_test_split(
    spark, small_tables, tmp_path
):
    replace_table(
        load_trusted(spark, small_tables), str(tmp_path / "trusted"), MONTH_PARTITION
    )
    report = predict.run_predict(
        spark, str(tmp_path / "trusted"), str(tmp_path / "out")
    )
    result_pdf = report.rows.toPandas()
    train_pdf = result_pdf[result_pdf.split == "train"].dropna(subset=CATEGORY_COLUMNS)
    scored_pdf = result_pdf.dropna(subset=["probability"])

    category_indices = {}
    for name in CATEGORY_COLUMNS:
        counts = train_pdf[name].value_counts()
        ranked = sorted(zip(-counts, counts.index, strict=True))
        category_indices[name] = {
            label: float(rank) for rank, (_, label) in enumerate(ranked)
        }

    def build_features(pdf):
        return build_design_matrix(
            pdf.edad,
            *(pdf[name].map(category_indices[name]) for name in CATEGORY_COLUMNS),
        )

    has_known_categories = ~np.isnan(build_features(result_pdf)).any(axis=1)
    expected_weights = fit_logistic_regression(
        build_features(train_pdf), train_pdf.recuperado_bin.to_numpy()
    )
    assert (result_pdf.split == "train").mean() == pytest.approx(0.8, abs=0.03)
    assert list(scored_pdf.index) == list(
        result_pdf.index[has_known_categories & (result_pdf.split == "test")]
    )
    assert report.rows_with_unknown_category == (~has_known_categories).sum()
    assert values(report.category_numbers.drop("row_count")) == sorted(
        (name, *entry)
        for name in CATEGORY_COLUMNS
        for entry in category_indices[name].items()
    )
    assert (
        list(scored_pdf.features_json.map(json.loads))
        == build_features(scored_pdf)[:, 1:].tolist()
    )
    assert np.allclose(
        scored_pdf.probability,
        predict_probabilities(build_features(scored_pdf), expected_weights),
        atol=1e-3,
    )
    assert report.test_auc == pytest.approx(
        pairwise_auc(scored_pdf.probability, scored_pdf.recuperado_bin)
    )

    columns = ["features_json", "recuperado_bin", "prediction"]
    exported_rows = []
    for name in data_files(tmp_path / "out"):
        header, *lines = csv.reader((tmp_path / "out" / name).read_text().splitlines())
        assert header == columns
        exported_rows += lines
    assert sorted(exported_rows) == sorted(
        scored_pdf[columns].astype(str).values.tolist()
    )

    differently_partitioned_df = models.held_out_predictions(spark, small_tables)
    assert values(differently_partitioned_df, *columns) == sorted(
        scored_pdf[columns].itertuples(False)
    )


def test_per_department_models_match_reference_fits(spark, tables):
    sql = f"""WITH {CURRENT_CTE}
    SELECT departamento_nom, list([edad, coalesce(upper(trim(sexo)) = 'M', false)::INT, outcome])
    FROM (SELECT *, {OUTCOME_SQL} AS outcome FROM current_cases) WHERE outcome < 2 GROUP BY 1"""
    cases_by_department = dict(run_sql(tables, sql))
    fits = models.logistic_fit_by_department(spark, tables).collect()
    assert {fit.departamento_nom for fit in fits} == set(cases_by_department)
    for fit in fits:
        ages, is_male, labels = np.array(cases_by_department[fit.departamento_nom]).T
        assert (fit.recovered, fit.died) == (labels.sum(), (1 - labels).sum())
        if min(fit.recovered, fit.died) < 10:
            assert fit[3:] == (None,) * 4
            continue
        matrix = build_design_matrix(ages, is_male)
        for weights in (fit[3:6], fit_logistic_regression(matrix, labels)):
            assert fit.log_loss == pytest.approx(
                mean_log_loss(predict_probabilities(matrix, weights), labels)
            )


def test_maximize_likelihood_handles_perfect_separation_and_constant_features():
    matrix = build_design_matrix([10, 40, 41, 90], [1, 1, 1, 1])
    weights, loss = maximize_likelihood(
        matrix, np.array([9, 10**9, 0, 0]), np.array([0, 0, 1, 9])
    )
    assert loss < 1e-9
    assert np.isfinite(weights).all()
    assert weights[2] == 0


def test_backtest_does_not_leak_future_data_into_training(spark, tables):
    sql = f"""WITH {CURRENT_CTE}
    SELECT case_id, run_ts::DATE, date_trunc('quarter', fecha_reporte_web)::DATE, edad,
      coalesce(sexo = 'M', false)::INT, {OUTCOME_SQL}
    FROM trusted WHERE case_id IS NOT NULL ORDER BY run_ts, record_no"""
    columns = ["case_id", "landed", "quarter", "edad", "male", "label"]
    reports_pdf = pd.DataFrame(run_sql(tables, sql), columns=columns)

    def get_closed_cases(pdf):
        return pdf.drop_duplicates("case_id", keep="last").query("label < 2")

    results = {
        row.quarter: row for row in models.recovery_backtest(spark, tables).collect()
    }
    assert set(results) == set(get_closed_cases(reports_pdf).quarter)
    for quarter, test_pdf in get_closed_cases(reports_pdf).groupby("quarter"):
        train_pdf = get_closed_cases(
            reports_pdf[
                (reports_pdf.landed < quarter)
                & ~reports_pdf.case_id.isin(test_pdf.case_id)
            ]
        )
        expected = [len(train_pdf), len(test_pdf), test_pdf.label.mean(), None, None]
        if min(train_pdf.label.sum(), (1 - train_pdf.label).sum()) >= 10:
            weights = fit_logistic_regression(
                build_design_matrix(train_pdf.edad, train_pdf.male),
                train_pdf.label.to_numpy(),
            )
            p = predict_probabilities(
                build_design_matrix(test_pdf.edad, test_pdf.male), weights
            )
            auc = (
                pairwise_auc(p, test_pdf.label)
                if test_pdf.label.nunique() > 1
                else None
            )
            expected[3:] = p.mean(), auc
        assert list(results[quarter][1:]) == pytest.approx(expected, abs=1e-6)


@pytest.mark.usefixtures("tiny_slices")
def test_open_cases_are_ranked_by_saved_model(spark, tables):
    sql = f"""WITH {CURRENT_CTE}
    SELECT case_id, edad, upper(trim(sexo)), upper(trim(fuente_tipo_contagio)),
      {OUTCOME_SQL} AS label
    FROM current_cases WHERE label IS NOT NULL ORDER BY case_id"""
    cases_pdf = pd.DataFrame(
        run_sql(tables, sql), columns=["id", "edad", *CATEGORY_COLUMNS, "label"]
    )
    matrix = build_design_matrix(
        cases_pdf.edad, pd.get_dummies(cases_pdf[CATEGORY_COLUMNS], dummy_na=True)
    )
    is_open = (cases_pdf.label == 2).to_numpy()
    weights = fit_logistic_regression(
        matrix[~is_open], cases_pdf.label[~is_open].to_numpy()
    )

    ranking_pdf = (
        models.score_open_cases(spark, tables).toPandas().sort_values("case_id")
    )
    assert list(ranking_pdf.case_id) == list(cases_pdf.id[is_open])
    assert (
        np.abs(
            ranking_pdf.probability - predict_probabilities(matrix[is_open], weights)
        ).mean()
        < 1e-3
    )
    by_risk_pdf = ranking_pdf.sort_values(["probability", "case_id"])
    expected_ranks = (
        by_risk_pdf.groupby("departamento_nom", dropna=False).cumcount() + 1
    )
    assert list(by_risk_pdf.risk_rank) == list(expected_ranks)


def held_out_auc(train_pdf, test_pdf, encoding, penalty):
    def encode_categories(pdf):
        for name in CATEGORY_COLUMNS:
            counts = Counter(train_pdf[name])
            labels = sorted(counts, key=lambda x: (-counts[x], x is not None, x))
            indices = np.array(
                [labels.index(x) if x in counts else 0 for x in pdf[name]]
            )
            yield indices if encoding == "index" else np.eye(len(labels))[indices]

    matrix = build_design_matrix(train_pdf.edad, *encode_categories(train_pdf))
    weights = fit_logistic_regression(matrix, train_pdf.label.to_numpy(), penalty)
    return pairwise_auc(
        build_design_matrix(test_pdf.edad, *encode_categories(test_pdf)) @ weights,
        test_pdf.label,
    )


def test_cross_validation_scores_held_out_folds_and_saves_best_model(spark, tmp_path):
    trusted_df = make_synthetic_cases(
        spark, lambda age, sex: 0.1 + age / 200 + 0.3 * (sex == "M")
    )
    scores = predict.run_model_selection(trusted_df, str(tmp_path / "model")).collect()
    closed_df = closed_cases(trusted_df, "edad", *CATEGORY_COLUMNS)
    rescored_df = with_log_odds(PipelineModel.load(str(tmp_path / "model")), closed_df)
    cases_pdf = rescored_df.withColumn(
        "fold", F.floor(uniform("case_id") * 3)
    ).toPandas()

    assert len({row[:2] for row in scores}) == 6
    for row in scores:
        folds = cases_pdf.groupby("fold")
        aucs = [
            held_out_auc(cases_pdf.drop(test_pdf.index), test_pdf, *row[:2])
            for _, test_pdf in folds
        ]
        assert (row.cases, row.mean_auc) == (
            len(cases_pdf),
            pytest.approx(np.mean(aucs), abs=1e-3),
        )
    (chosen,) = (row for row in scores if row.chosen)
    assert chosen.mean_auc == max(row.mean_auc for row in scores)
    refitted_auc = held_out_auc(cases_pdf, cases_pdf, chosen.encoding, chosen.penalty)
    assert pairwise_auc(cases_pdf.log_odds, cases_pdf.label) == pytest.approx(
        refitted_auc, abs=1e-3
    )


def test_challenger_learns_u_shaped_age_risk(spark):
    trusted_df = make_synthetic_cases(
        spark, lambda age, _: 0.05 + 0.8 * ((age - 50) / 50) ** 2
    )
    comparison = predict.run_challenge(trusted_df)
    cases_pdf = comparison.cases.toPandas()
    test_pdf = cases_pdf[cases_pdf.split == "test"]
    metrics = comparison.metrics
    assert len(cases_pdf) == 3000
    for name, actual in metrics.items():
        p = test_pdf[f"{name}_probability"]
        assert list(cases_pdf[f"{name}_probability"].notna()) == list(
            cases_pdf.split == "test"
        )
        expected = {
            "auc": pairwise_auc(p, test_pdf.label),
            "log_loss": mean_log_loss(p, test_pdf.label),
        }
        assert actual == pytest.approx(expected)
    assert metrics["challenger"]["auc"] > 0.75 > 0.6 > metrics["baseline"]["auc"]


def test_held_out_auc_of_both_models_is_comparable_to_age_only_ranking(
    spark, medium_tables
):
    ages = run_sql(
        medium_tables, f"WITH {CURRENT_CTE} SELECT case_id, edad FROM current_cases"
    )
    test_pdf = (
        models.recovery_challenger_model(spark, medium_tables)
        .where("split = 'test'")
        .toPandas()
    )
    age_only_auc = pairwise_auc(-test_pdf.case_id.map(dict(ages)), test_pdf.label)
    for name in ("baseline_probability", "challenger_probability"):
        assert pairwise_auc(test_pdf[name], test_pdf.label) > age_only_auc - 0.02


def test_single_class_input_returns_counts_but_no_model(only_recoveries, tmp_path):
    closed_df = only_recoveries.where("recuperado = 'Recuperado'")
    assert values(fit_summary(closed_df)) == [(30, 30, *[None] * 6)]
    assert values(studies.models_by_department(closed_df)) == [
        ("NORTE", 30, 0, *[None] * 4)
    ]

    scores_df = selection.cross_validate(closed_df).scores
    assert set(values(scores_df, "cases", "mean_auc", "chosen")) == {(30, None, False)}
    comparison_df = selection.compare_with_challenger(closed_df).cases
    assert (
        values(comparison_df, "baseline_probability", "challenger_probability")
        == [(None, None)] * 30
    )

    paths = str(tmp_path / "model"), str(tmp_path / "ranking")
    ranking_df = predict.run_open_case_ranking(only_recoveries, *paths)
    assert values(ranking_df) == [(30, "NORTE", 34, None, None)]

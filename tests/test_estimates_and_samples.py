import bisect
import math
from collections import Counter

import pytest

from caselake.operators import sketches
from caselake.operators.sampling import stratified_cases
from caselake.plans import population
from caselake.plans.tables import CURRENT_CTE, TRUSTED_CTE, load_trusted
from tests.builders import values
from tests.sql_comparison import run_sql


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_case_estimates_are_close_to_exact_counts(spark, tables):
    sql = f"""WITH {TRUSTED_CTE}
    SELECT
      ['department_month', 'department', 'month', 'all'][grouping(departamento_nom, month) + 1],
      departamento_nom, month, count(*), count(DISTINCT case_id)
    FROM (SELECT *, date_trunc('month', run_ts)::DATE AS month FROM trusted)
    WHERE case_id IS NOT NULL GROUP BY CUBE (departamento_nom, month)"""
    exact_counts = {row[:4]: row[4] for row in run_sql(tables, sql)}
    estimates = {
        row[:4]: row[4]
        for row in values(population.approx_distinct_cases(spark, tables))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.04)


def test_estimates_are_unaffected_by_duplicates_and_partitioning(
    spark, medium_tables, monkeypatch
):
    monkeypatch.setattr(sketches, "SKETCH_BITS", 5)
    trusted_df = load_trusted(spark, medium_tables)

    def estimate_distinct(df):
        return values(
            sketches.distinct_cases(sketches.case_sketches(df)).drop("records")
        )

    assert estimate_distinct(trusted_df) == estimate_distinct(
        trusted_df.union(trusted_df).repartition(7)
    )


def test_recovery_quantiles_are_within_rank_tolerance(spark, tables):
    sql = f"""WITH {CURRENT_CTE}
    SELECT departamento_nom, edad // 20 * 20, list(days ORDER BY days)
    FROM (SELECT *,
            date_diff('microsecond', fecha_de_notificaci_n, fecha_recuperado) / 8.64e10 AS days
          FROM current_cases)
    WHERE days >= 0 GROUP BY 1, 2"""
    durations = {row[:2]: row[2] for row in run_sql(tables, sql)}
    rows = values(population.approx_recovery_quantiles(spark, tables))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(days) for key, days in durations.items()
    }
    for department, age_band, case_count, *quantiles in rows:
        days, tolerance = durations[department, age_band], 0.01 * case_count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect.bisect(days, value - 1e-9) + 1
            max_rank = bisect.bisect(days, value + 1e-9)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= probability * case_count <= max_rank + tolerance
            )


def test_stratified_sample_is_representative_of_current_cases(spark, tables):
    sql = f"WITH {CURRENT_CTE} SELECT case_id, departamento_nom, estado, edad FROM current_cases"
    cases = set(run_sql(tables, sql))
    stratum_sizes = Counter(case[1:3] for case in cases)
    sample = population.stratified_case_sample(spark, tables).collect()

    sampled_cases = {
        (row.case_id, row.departamento_nom, row.estado, row.edad) for row in sample
    }
    assert len(sampled_cases & cases) == len(sample)
    assert {(*row[:3], row.stratum_cases) for row in sample} == {
        (*stratum, sample_index + 1, size)
        for stratum, size in stratum_sizes.items()
        for sample_index in range(min(size, 20))
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(cases))
    mean_age = sum(case[3] for case in cases) / len(cases)
    deviations = [row.weight * (row.edad - mean_age) for row in sample]
    assert abs(sum(deviations)) < 4 * math.hypot(*deviations)


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, awkward_tables):
    trusted_df = load_trusted(spark, awkward_tables)
    sample = values(stratified_cases(trusted_df, 3))
    assert sample == values(stratified_cases(trusted_df.repartition(5), 3))
    assert sample != values(stratified_cases(trusted_df, 3, seed=1))

"""Report tests using small inputs and hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from caselake.ml.evaluation import threshold_curve
from caselake.operators import cases, timelines
from caselake.operators.cleaning import count_rejections_by_run
from caselake.operators.outcomes import time_to_outcome
from caselake.operators.places import with_official_places
from caselake.records import (
    DEPARTMENT,
    DEATH_DATE,
    NOTIFICATION_DATE,
    MUNICIPALITY_CODE,
    MUNICIPALITY_NAME,
    PUBLICATION_DATE,
    RECOVERY_DATE,
)
from caselake.session import create_local_df
from tests.builders import RUN_TS, make_raw_df, record, make_trusted_df, values

MONDAY = date(2020, 6, 1)


def day(offset):
    return MONDAY + timedelta(offset)


def notified(day_offset, count=1, **fields):
    return [{NOTIFICATION_DATE: str(day(day_offset)), **fields}] * count


def distinct_cases(spark, *groups):
    rows = [row for group in groups for row in group]
    return make_trusted_df(
        spark, [record(case_id, **row) for case_id, row in enumerate(rows)]
    )


def at_hour(hour):
    return RUN_TS + timedelta(hours=hour)


@pytest.fixture
def municipalities(spark):
    rows = [("101", "VILLA AÑIL", "NORTE", 50_000), ("201", "SAN LUIS", "SUR", None)]
    rows += [("301", "SAN LUIS", "ESTE", 0)]
    columns = (MUNICIPALITY_CODE, MUNICIPALITY_NAME, DEPARTMENT, "population")
    schema = f"{MUNICIPALITY_CODE} string, {MUNICIPALITY_NAME} string, {DEPARTMENT} string, population long"
    return create_local_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


@pytest.fixture
def revised_cases(spark):
    """Case 1 worsens then reverts, with one duplicate report; case 2 has two reports in one run."""
    reports = [(1, 0, "Leve"), (1, 2, "Leve"), (1, 6, "Grave"), (1, 12, "Leve")]
    reports += [(2, 0, "Leve"), (2, 0, "Grave"), (None, 3, "Grave")]
    rows = [
        record(case_id, run_ts=at_hour(hour), estado=status, record_no=record_no)
        for record_no, (case_id, hour, status) in enumerate(reports)
    ]
    return make_trusted_df(spark, [*reversed(rows), rows[2]])


@pytest.mark.parametrize(("first", "last"), [(0, 28), (2, 31), (3, 34), (6, 33)])
def test_reproduction_number_is_one_for_constant_incidence_at_any_week_alignment(
    spark, first, last
):
    trusted_df = distinct_cases(
        spark, *(notified(n, 20) for n in range(first, last + 1))
    )
    estimates = values(
        timelines.estimate_reproduction_number(trusted_df), "week", "reproduction"
    )
    assert estimates == [
        (day(n), approx(1) if n >= first + 12 else None) for n in range(0, 35, 7)
    ]


def test_reproduction_number_requires_min_cases_and_contiguous_history(spark):
    daily_counts = {5: 2, 6: 4, 7: 6, 8: 12, 14: 9, 19: 1, 21: 1}
    trusted_df = distinct_cases(
        spark, *(notified(n, count) for n, count in daily_counts.items())
    )
    estimates_df = timelines.estimate_reproduction_number(
        trusted_df, (0.5, 0.5), min_cases=2
    )
    assert values(estimates_df.drop(DEPARTMENT)) == [
        (day(0), 6, 1, None),
        (day(7), 18, 1 + 4 + 6 + 12, 18 / 23),
        (day(14), 10, 9.5, None),
        (day(21), 1, 0.5, None),
    ]


def test_nowcast(spark):
    def make_cases(notification_day, publication_day, count=1, **fields):
        return notified(
            notification_day,
            count,
            **{PUBLICATION_DATE: str(day(publication_day))},
            **fields,
        )

    mature = make_cases(0, 0), make_cases(0, 1), make_cases(8, 10, 2)
    recent = (
        make_cases(9, 10, 3),
        make_cases(10, 10),
        make_cases(10, 10, departamento_nom=None),
    )
    trusted_df = distinct_cases(
        spark, *mature, *recent, make_cases(0, 3), make_cases(20, 19)
    )
    assert values(timelines.nowcast(trusted_df, horizon_days=2)) == [
        (None, day(10), 1, None, None),
        ("NORTE", day(9), 3, 0.5, 6),
        ("NORTE", day(10), 1, 0.25, 4),
    ]


def test_outbreaks_end_at_gaps_and_require_more_than_twice_the_baseline(spark):
    # Week 4 has exactly twice the mean of the preceding eight weeks; week 20 has too few cases.
    weekly_counts = {0: 6, 1: 6, 3: 8, 4: 5, 20: 4}
    weekly_cases = (
        notified(7 * week + 6, count) for week, count in weekly_counts.items()
    )
    trusted_df = distinct_cases(
        spark, *weekly_cases, notified(0, 9, ciudad_municipio=None)
    )
    assert values(timelines.detect_outbreak_episodes(trusted_df)) == [
        ("101", day(0), day(7), day(0), 12, 6),
        ("101", day(21), day(21), day(21), 8, 8),
    ]


def test_weekly_incidence(spark, municipalities):
    other_cases = (notified(0, ciudad_municipio=code) for code in (None, "201", "301"))
    trusted_df = distinct_cases(
        spark, notified(6, 2), notified(7, 3), notified(21), *other_cases
    )
    assert values(timelines.weekly_incidence(trusted_df, municipalities)) == [
        (None, day(0), None, 1, None, None),
        ("101", day(0), "VILLA AÑIL", 2, 4, None),
        ("101", day(7), "VILLA AÑIL", 3, 6, 1.5),
        ("101", day(21), "VILLA AÑIL", 1, 2, None),
        ("201", day(0), "SAN LUIS", 1, None, None),
        ("301", day(0), "SAN LUIS", 1, None, None),
    ]


def test_active_cases_close_at_earliest_outcome_and_flag_first_peak(spark):
    both_outcomes = notified(0, **{RECOVERY_DATE: str(day(9)), DEATH_DATE: str(day(3))})
    same_day, negative_duration = (
        notified(start, **{RECOVERY_DATE: str(day(3))}) for start in (3, 4)
    )
    trusted_df = distinct_cases(
        spark, both_outcomes, notified(1), same_day, negative_duration, notified(5)
    )
    assert values(timelines.active_cases(trusted_df).drop(DEPARTMENT)) == [
        (day(0), 1, 0, 1, False),
        (day(1), 1, 0, 2, True),
        (day(3), 1, 2, 1, False),
        (day(5), 1, 0, 2, False),
    ]


def test_time_to_outcome_handles_censoring_and_death_after_recovery(spark):
    recovered = {RECOVERY_DATE: str(day(2))}
    died = {RECOVERY_DATE: str(day(1)), DEATH_DATE: str(day(5))}
    censored = notified(0, run_ts=datetime(2020, 6, 3)), notified(
        0, run_ts=datetime(2020, 6, 9)
    )
    trusted_df = distinct_cases(
        spark, notified(0, **recovered), notified(0, **died), *censored
    )
    assert values(time_to_outcome(trusted_df)) == [
        (20, 2, 4, 1, 0, 1, 0.75, 0.25, 0),
        (20, 5, 2, 0, 1, 0, 0.375, 0.25, 0.375),
        (20, 8, 1, 0, 0, 1, 0.375, 0.25, 0.375),
    ]


def test_status_history(revised_cases):
    assert values(cases.status_history(revised_cases).drop("outcome")) == [
        (1, 1, "LEVE", at_hour(0), at_hour(6), 2),
        (1, 2, "GRAVE", at_hour(6), at_hour(12), 1),
        (1, 3, "LEVE", at_hour(12), None, 1),
        (2, 1, "LEVE", at_hour(0), at_hour(0), 1),
        (2, 2, "GRAVE", at_hour(0), None, 1),
    ]


def test_status_transitions(revised_cases):
    assert values(cases.status_transitions(revised_cases)) == [
        ("GRAVE", "LEVE", 1, 1, 1, 6),
        ("LEVE", "GRAVE", 2, 2, 2 / 3, 2),
        ("LEVE", "LEVE", 1, 1, 1 / 3, 2),
    ]


def test_threshold_curve_groups_tied_scores(spark):
    labelled_scores = [(9, 1), (5, 1), (5, 0), (5, 1), (-2, 0), (None, 1)]
    rows = [
        {"points": score, "recuperado_bin": label} for score, label in labelled_scores
    ]
    assert values(
        threshold_curve(create_local_df(spark, rows, "points int, recuperado_bin int"))
    ) == [
        (-2, 3, 2, 1, 1, 0.6),
        (5, 3, 1, 1, 0.5, 0.75),
        (9, 1, 0, 1 / 3, 0, 1),
    ]


def test_place_matching_prefers_code_and_leaves_ambiguous_names_unmatched(
    spark, municipalities
):
    place_cols = (DEPARTMENT, MUNICIPALITY_CODE, MUNICIPALITY_NAME)
    rows = [
        ("Sur", "101", "San Luis"),
        ("x", "999", "vila anil"),
        ("Este", None, "San Luiz"),
    ]
    rows += [("Oeste", None, "San Luis"), (None, None, None)]
    trusted_df = distinct_cases(
        spark, [dict(zip(place_cols, row, strict=True)) for row in rows]
    )
    resolved_df = with_official_places(trusted_df, municipalities)
    assert values(resolved_df, "case_id", *place_cols, "placed_by") == [
        (0, "NORTE", "101", "VILLA AÑIL", "code"),
        (1, "NORTE", "101", "VILLA AÑIL", "name"),
        (2, "ESTE", "301", "SAN LUIS", "name"),
        (3, "OESTE", None, "SAN LUIS", None),
        (4, None, None, None, None),
    ]


def test_record_with_two_validation_errors_is_rejected_once(spark):
    age_records = [record(edad=age) for age in ("120.9", "121", "9" * 20, "old")]
    multi_error_record = record(edad=None, fecha_reporte_web="1/7/2020")
    raw_df = make_raw_df(
        spark,
        [
            *age_records,
            multi_error_record,
            record(fecha_reporte_web="", run_ts=at_hour(1)),
        ],
    )
    assert values(count_rejections_by_run(raw_df)) == [
        (RUN_TS, 5, 4, 0.8, 0, 1, 1, 1, 2),
        (at_hour(1), 1, 1, 1.0, 1, 0, 0, 0, 0),
    ]

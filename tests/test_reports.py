"""Tests that apply to every registered report."""

import pytest
from caselake.jobs.reports import REPORTS, ReportInputs
from caselake.plans.tables import load


def test_every_report_raises_on_missing_setting(spark):
    for report in REPORTS.values():
        with pytest.raises(ValueError, match="needs the setting"):
            report(ReportInputs(spark))

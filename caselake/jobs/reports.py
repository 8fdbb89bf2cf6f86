"""Build audit, summary and model evaluation reports from the data lake as refined tables."""

from collections.abc import Callable
from dataclasses import dataclass, fields
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from caselake.jobs.combine import read_simulated
from caselake.jobs.predict import run_challenge
from caselake.ml import evaluation, studies
from caselake.ml.recovery import fit_summary
from caselake.ml.scorecard import STANDARD_SCORECARD, Scorecard
from caselake.operators import (
    audit,
    cases,
    feed,
    outcomes,
    prediction_files,
    sketches,
    summaries,
    timelines,
)
from caselake.operators.cleaning import get_rejected_records, count_rejections_by_run
from caselake.operators.places import match_municipalities, with_official_places
from caselake.operators.sampling import stratified_cases
from caselake.sources.database import Database
from caselake.sources.exports import list_exports, read_exports
from caselake.sources.lake import overwrite_table, read_trusted
from caselake.sources.raw_zone import (
    NO_EXTRA_FIELDS,
    SNAPSHOT_FOLDER,
    damaged_files,
    drop_corrupt_records,
    read_control_log,
    scan_snapshots,
)
from caselake.storage import scratch_scope


@dataclass(frozen=True)
class ReportInputs:
    """Data lake locations and report settings. Each report requires only those it uses."""

    spark: SparkSession
    landing: str | None = None
    responses: str | None = None
    trusted: str | None = None
    combined: str | None = None
    municipalities: str | None = None
    case_sketches: str | None = None
    exports: str | None = None
    manifest: str | None = None
    database: Database | None = None
    case_table: str = "cases"
    simulated_table: str = "simulated_cases"
    scorecard: Scorecard = STANDARD_SCORECARD
    since: datetime | None = None
    days: tuple[date, date] | None = None

    @classmethod
    def settings(cls) -> list[str]:
        return [setting.name for setting in fields(cls) if setting.name != "spark"]

    def need(self, setting: str) -> Any:
        if getattr(self, setting) is None:
            raise ValueError(f"this report needs the setting '{setting}'")
        return getattr(self, setting)

    def table(self, setting: str) -> DataFrame:
        return self.spark.read.parquet(self.need(setting))

    def snapshots(self) -> DataFrame:
        snapshots_path = f"{self.need('landing')}/{SNAPSHOT_FOLDER}"
        return scan_snapshots(self.spark, snapshots_path, NO_EXTRA_FIELDS)

    def raw_rows(self) -> DataFrame:
        return drop_corrupt_records(self.snapshots())

    def control_log(self) -> DataFrame:
        return read_control_log(self.spark, self.need("landing"))

    def trusted_rows(self) -> DataFrame:
        return read_trusted(self.spark, self.need("trusted"))

    def scored_rows(self) -> DataFrame:
        return self.scorecard.score(self.trusted_rows())

    def database_rows(self) -> DataFrame:
        return self.need("database").read_unkeyed(
            self.spark, self.case_table, "record_no"
        )

    def simulated_rows(self) -> DataFrame:
        return read_simulated(self.spark, self.need("database"), self.simulated_table)

    def exported_files(self) -> DataFrame:
        return read_exports(self.spark, self.need("exports"))


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "feed-health": lambda lake: feed.monthly_health(
        feed.check_responses(lake.table("responses"))
    ),
    "feed-drift": lambda lake: feed.schema_drift(lake.table("responses")),
    "control-log": lambda lake: audit.reconcile_control_log(
        lake.raw_rows(), lake.control_log()
    ),
    "damaged-files": lambda lake: damaged_files(lake.snapshots()),
    "redundancy": lambda lake: audit.snapshot_redundancy(lake.raw_rows()),
    "profile": lambda lake: audit.profile_text_columns(lake.raw_rows()),
    "quarantine": lambda lake: get_rejected_records(lake.raw_rows()),
    "rejections": lambda lake: count_rejections_by_run(lake.raw_rows()),
    "database": lambda lake: audit.reconcile_database(
        lake.trusted_rows(), lake.database_rows()
    ),
    "inconsistencies": lambda lake: audit.find_inconsistent_cases(lake.trusted_rows()),
    "duplicates": lambda lake: audit.find_probable_duplicates(lake.trusted_rows()),
    "simulated-bias": lambda lake: audit.compare_with_simulated(
        lake.trusted_rows(), lake.simulated_rows()
    ),
    "simulated-places": lambda lake: match_municipalities(
        lake.simulated_rows(), lake.table("municipalities")
    ),
    "official-places": lambda lake: with_official_places(
        lake.trusted_rows(), lake.table("municipalities")
    ),
    "notified": lambda lake: summaries.notified_between(
        lake.table("combined"), *lake.need("days")
    ),
    "current-cases": lambda lake: cases.current_cases_with_counts(lake.trusted_rows()),
    "history": lambda lake: cases.status_history(lake.trusted_rows()),
    "changes": lambda lake: cases.changes_since(
        lake.trusted_rows(), lake.need("since")
    ),
    "transitions": lambda lake: cases.status_transitions(lake.trusted_rows()),
    "daily-curve": lambda lake: timelines.daily_curve(lake.trusted_rows()),
    "reproduction": lambda lake: timelines.estimate_reproduction_number(
        lake.trusted_rows()
    ),
    "active-cases": lambda lake: timelines.active_cases(lake.trusted_rows()),
    "incidence": lambda lake: timelines.weekly_incidence(
        lake.trusted_rows(), lake.table("municipalities")
    ),
    "outbreaks": lambda lake: timelines.detect_outbreak_episodes(lake.trusted_rows()),
    "delays": lambda lake: timelines.delay_percentiles(lake.trusted_rows()),
    "nowcast": lambda lake: timelines.nowcast(lake.trusted_rows()),
    "fatality": lambda lake: outcomes.fatality_by_age_sex(lake.trusted_rows()),
    "standardized-fatality": lambda lake: outcomes.standardized_fatality(
        lake.trusted_rows()
    ),
    "time-to-outcome": lambda lake: outcomes.time_to_outcome(lake.trusted_rows()),
    "geography": lambda lake: summaries.geography_rollup(lake.trusted_rows()),
    "monthly-statuses": lambda lake: summaries.monthly_status_table(
        lake.trusted_rows()
    ),
    "top-municipalities": lambda lake: summaries.top_municipalities(
        lake.trusted_rows(), lake.table("municipalities")
    ),
    "case-sketches": lambda lake: sketches.case_sketches(lake.trusted_rows()),
    "distinct-cases": lambda lake: sketches.distinct_cases(lake.table("case_sketches")),
    "recovery-quantiles": lambda lake: sketches.recovery_quantiles(lake.trusted_rows()),
    "sample": lambda lake: stratified_cases(lake.trusted_rows()),
    "scores": ReportInputs.scored_rows,
    "auc": lambda lake: evaluation.auc_by_month(lake.scored_rows()),
    "thresholds": lambda lake: evaluation.threshold_curve(lake.scored_rows()),
    "calibration": lambda lake: evaluation.calibration(lake.scored_rows()),
    "feature-drift": lambda lake: evaluation.feature_drift(lake.trusted_rows()),
    "coefficients": lambda lake: fit_summary(lake.trusted_rows()),
    "department-models": lambda lake: studies.models_by_department(lake.trusted_rows()),
    "backtest": lambda lake: studies.quarterly_backtest(lake.trusted_rows()),
    "challenger": lambda lake: run_challenge(lake.trusted_rows()).cases,
    "confusion": lambda lake: prediction_files.confusion_by_folder(
        lake.exported_files()
    ),
    "missing-files": lambda lake: prediction_files.compare_with_manifest(
        lake.table("manifest"), list_exports(lake.spark, lake.need("exports"))
    ),
}


def run_report(name: str, inputs: ReportInputs, output_path: str) -> DataFrame:
    """Overwrite the Parquet table at `output_path` with the named report and return it."""
    with scratch_scope():
        return overwrite_table(REPORTS[name](inputs), output_path)

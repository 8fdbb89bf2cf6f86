"""Deduplicate trusted records into cases and derive their status history and changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.columns import ColumnLike
from caselake.functions.dates import seconds_between, timestamp_ntz_literal
from caselake.functions.text import normalize
from caselake.operators.ordered import OrderedGroups
from caselake.records import ARRIVAL_ORDER, CONTENT_FIELDS, PROCESSED_AT, STATE_FIELDS

CASE_COLUMNS = (*CONTENT_FIELDS, *ARRIVAL_ORDER)
# The database may contain duplicates of a record, one per load that appended it.
DATABASE_ARRIVAL = (*ARRIVAL_ORDER, PROCESSED_AT)


def filter_with_case_id(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null `case_id`."""
    return df.filter(F.col("case_id").isNotNull())


def latest_record(
    columns: Sequence[ColumnLike], order: Sequence[str] = ARRIVAL_ORDER
) -> Column:
    """Build an aggregate that returns `columns` from each group's latest row as a struct."""
    return F.max_by(F.struct(*columns), F.struct(*order))


def current_cases(trusted: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return the latest record for each case, with the given columns (default: `CASE_COLUMNS`).

    Partial aggregation reduces each case to one row per task before the shuffle, regardless of
    duplicates. Pass only the columns you need so the rest are neither read nor shuffled.
    """
    state = latest_record(columns or CASE_COLUMNS).alias("state")
    return (
        filter_with_case_id(trusted)
        .groupBy("case_id")
        .agg(state)
        .select("case_id", "state.*")
    )


def current_cases_with_counts(trusted: DataFrame) -> DataFrame:
    """Return `current_cases` with each case's distinct report count and first report timestamp."""
    # A distinct count shuffles twice, so compute it separately from the wide rows. Both sides end
    # up partitioned by case, so the join adds no shuffle.
    report_counts = (
        filter_with_case_id(trusted)
        .groupBy("case_id")
        .agg(
            F.count_distinct(*ARRIVAL_ORDER).alias("reports"),
            F.min("run_ts").alias("first_run_ts"),
        )
    )
    return current_cases(trusted).join(report_counts, "case_id")


def order_reports_by_case(df: DataFrame, *columns: ColumnLike) -> OrderedGroups:
    """Deduplicate reports, group them by case and order them by arrival."""
    reports = filter_with_case_id(df).select("case_id", *ARRIVAL_ORDER, *columns)
    return OrderedGroups.of(reports, ["case_id"], ARRIVAL_ORDER, distinct=True)


def status_history(trusted: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a case's status or outcome changes."""
    state = F.struct("estado", "outcome")
    is_new_version = ~F.col("previous").eqNullSafe(state)
    reports = (
        order_reports_by_case(
            trusted, "estado", normalize("recuperado").alias("outcome")
        )
        .with_previous("previous", state)
        .with_running_total("stretch", is_new_version.cast("int"))
        .result()
    )
    # The first report of a version also closes the previous version, so explode it into both.
    report_version = F.col("stretch").cast("int")
    affected_versions = F.when(
        is_new_version & (report_version > 1),
        F.array(report_version - 1, report_version),
    )
    in_version = F.col("version") == report_version
    return (
        reports.withColumn(
            "version", F.explode(affected_versions.otherwise(F.array(report_version)))
        )
        .groupBy("case_id", "version")
        .agg(
            F.min(F.when(in_version, F.col("estado"))).alias("estado"),
            F.min(F.when(in_version, F.col("outcome"))).alias("outcome"),
            F.min("run_ts").alias("valid_from"),
            F.min(F.when(~in_version, F.col("run_ts"))).alias("valid_to"),
            F.count_if(in_version).alias("reports"),
        )
    )


def status_transitions(trusted: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of status transitions between consecutive reports."""
    transition_keys = F.col("previous.estado").alias("from_estado"), F.col(
        "estado"
    ).alias("to_estado")
    elapsed_seconds = seconds_between("previous.run_ts", "run_ts")
    case_transitions = (
        order_reports_by_case(trusted, "estado")
        .with_previous("previous", F.struct("estado", "run_ts"))
        .subtotals(
            transition_keys,
            F.count("previous").alias("steps"),
            F.sum(elapsed_seconds).alias("seconds"),
        )
        .filter(F.col("steps") > 0)
    )
    transitions = case_transitions.groupBy("from_estado", "to_estado").agg(
        F.sum("steps").alias("transitions"),
        F.count_distinct("case_id").alias("cases"),
        F.sum("seconds").cast("double").alias("seconds"),
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_estado"))
    return transitions.withColumns(
        {
            "share": F.col("transitions") / outgoing_total,
            "mean_hours": F.col("seconds") / 3600 / F.col("transitions"),
        }
    ).drop("seconds")


def changes_since(trusted: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the cases that are new or differ from their latest report before `cutoff`."""
    arrival_before_cutoff = F.when(
        F.col("run_ts") < timestamp_ntz_literal(cutoff), F.struct(*ARRIVAL_ORDER)
    )
    states = (
        filter_with_case_id(trusted)
        .groupBy("case_id")
        .agg(
            F.max_by(F.struct(*STATE_FIELDS), arrival_before_cutoff).alias("old"),
            latest_record(STATE_FIELDS).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = [
        F.when(old.isNotNull() & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(STATE_FIELDS)
    ]
    return states.filter(~old.eqNullSafe(new)).select(
        "case_id",
        F.when(old.isNull(), "new").otherwise("revised").alias("change"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        old["estado"].alias("old_estado"),
        new["estado"].alias("new_estado"),
    )


def join_with_database(
    trusted: DataFrame, database_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Full outer join lake and database cases, with each side's row count and latest record struct."""

    def aggregate_by_case(df: DataFrame, side: str, order: Sequence[str]) -> DataFrame:
        return (
            filter_with_case_id(df)
            .groupBy("case_id")
            .agg(
                F.count("*").alias(f"{side}_rows"),
                latest_record(columns, order).alias(side),
            )
        )

    return (
        aggregate_by_case(trusted, "lake", ARRIVAL_ORDER)
        .join(
            aggregate_by_case(database_df, "database", DATABASE_ARRIVAL),
            "case_id",
            "full",
        )
        .fillna(0, ["lake_rows", "database_rows"])
    )


def merge_with_database(trusted: DataFrame, database_df: DataFrame) -> DataFrame:
    """Return the result of upserting lake cases into `database_df`, keeping the latest per case.

    The output has the columns of `database_df`, plus `action` ('inserted', 'updated' or 'kept')
    and `database_rows`, the number of existing database rows for the case.
    """
    columns = [name for name in database_df.columns if name != "case_id"]
    lake, database = F.col("lake"), F.col("database")

    def arrival_key(record: Column) -> Column:
        return F.struct(*(record[name].alias(name) for name in ARRIVAL_ORDER))

    action = (
        F.when(database.isNull(), "inserted")
        .when(lake.isNotNull() & (arrival_key(lake) > arrival_key(database)), "updated")
        .otherwise("kept")
    )
    return (
        join_with_database(trusted, database_df, columns)
        .withColumn("action", action)
        .withColumn(
            "winner", F.when(F.col("action") == "kept", database).otherwise(lake)
        )
        .select("case_id", "winner.*", "action", "database_rows")
    )

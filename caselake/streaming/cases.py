"""Streaming jobs that maintain the latest state of each case.

The latest state is a max aggregate over a case's reports. It is order-independent and idempotent,
so late, duplicate and replayed reports need no special handling.

Cases are range-partitioned by ID, which bounds the size of each partition. A micro-batch reads and
rewrites only the partitions that contain its cases; these are few, because IDs are sequential and
most reports concern recent cases. The status summary and the overdue list are built from small
per-partition partial aggregates (digests).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caselake.functions.columns import ColumnLike
from caselake.functions.dates import days_between
from caselake.functions.text import normalize
from caselake.operators.cases import filter_with_case_id, latest_record
from caselake.records import (
    ARRIVAL_ORDER,
    CONTENT_FIELDS,
    DEPARTMENT,
    RAW_COLUMNS,
    ACTIVE_STATUS,
    TRUSTED_SCHEMA,
)
from caselake.session import session_settings, shuffle_settings
from caselake.sources.commits import repartition_for_write, write_partitions
from caselake.sources.lake import merge_into, read_partitions, replace_table
from caselake.storage import Location
from caselake.streaming.runner import (
    StreamSettings,
    cached,
    start_foreach_batch,
    valid_records,
)

ID_RANGE = "id_range"
IDS_PER_RANGE = 1 << 18

_FIRST_RUN = "first_run_ts"


def maintain_case_table(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    settings: StreamSettings,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Maintain a Parquet table with each case's latest record and first-seen timestamp.

    `ids_per_range` cannot change after the first run. Use a larger value if IDs are sparse.
    """

    def process_batch(batch_df: DataFrame, _: str) -> None:
        _merge_cases(batch_df, table_path)

    _pin_range_size(spark, table_path, ids_per_range)
    reports_df = _stream_case_reports(
        spark, raw_path, settings, ids_per_range, *CONTENT_FIELDS
    )
    return start_foreach_batch(reports_df, process_batch, settings)


def read_case_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by `maintain_case_table`, even if it is still empty."""
    schema = StructType([TRUSTED_SCHEMA[name] for name in RAW_COLUMNS])
    reader = spark.read.schema(schema.add(_FIRST_RUN, "timestamp_ntz"))
    return reader.parquet(table_path).drop(ID_RANGE)


def maintain_status_summary(
    spark: SparkSession,
    raw_path: str,
    summary_path: str,
    settings: StreamSettings,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Publish the case count and average age by current status after each micro-batch."""

    def pre_aggregate(cases_df: DataFrame) -> DataFrame:
        agg_exprs = F.count("*").alias("cases"), F.sum("edad").alias("years")
        return cases_df.groupBy(ID_RANGE, "estado").agg(*agg_exprs)

    def publish(partials_df: DataFrame) -> None:
        case_count = F.sum("cases")
        agg_exprs = case_count.alias("total_cases"), (
            F.sum("years") / case_count
        ).alias("avg_age")
        replace_table(partials_df.groupBy("estado").agg(*agg_exprs), summary_path)

    reports_df = _stream_case_reports(
        spark, raw_path, settings, ids_per_range, "estado", "edad"
    )
    return _maintain_digests(
        reports_df, pre_aggregate, publish, settings, ids_per_range
    )


def maintain_overdue_list(
    spark: SparkSession,
    raw_path: str,
    list_path: str,
    settings: StreamSettings,
    max_silent_days: int = 30,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Publish the open cases with no report for over `max_silent_days` after each micro-batch.

    Inactivity is measured against the latest run timestamp rather than wall-clock time, so
    replaying historical data produces the same list.
    """

    def pre_aggregate(cases_df: DataFrame) -> DataFrame:
        """Return open cases, plus a null-ID row per range with its closed cases' max `run_ts`."""
        output_cols = ("case_id", DEPARTMENT, "estado")
        group_keys = (
            F.when(F.col("is_open"), F.col(name)).alias(name) for name in output_cols
        )
        return cases_df.groupBy(ID_RANGE, *group_keys).agg(
            F.max("run_ts").alias("last_run_ts")
        )

    def publish(partials_df: DataFrame) -> None:
        latest_run_ts = partials_df.agg(F.max("last_run_ts")).scalar()
        days_inactive = days_between("last_run_ts", latest_run_ts)
        open_df = (
            filter_with_case_id(partials_df)
            .withColumn("silent_days", days_inactive)
            .drop(ID_RANGE)
        )
        replace_table(open_df.filter(F.col("silent_days") > max_silent_days), list_path)

    is_open = (normalize("recuperado") == ACTIVE_STATUS).alias("is_open")
    reports_df = _stream_case_reports(
        spark, raw_path, settings, ids_per_range, DEPARTMENT, "estado", is_open
    )
    return _maintain_digests(
        reports_df, pre_aggregate, publish, settings, ids_per_range
    )


def _stream_case_reports(
    spark: SparkSession,
    raw_path: str,
    settings: StreamSettings,
    ids_per_range: int,
    *columns: ColumnLike,
) -> DataFrame:
    return filter_with_case_id(valid_records(spark, raw_path, settings)).select(
        "case_id",
        *columns,
        *ARRIVAL_ORDER,
        F.col("run_ts").alias(_FIRST_RUN),
        F.expr(f"case_id DIV {ids_per_range:d}").alias(ID_RANGE),
    )


def _merge_cases(batch_df: DataFrame, path: str) -> list[Row]:
    """Upsert reports into a case table and return the affected ID range partitions."""
    state_cols = [
        name
        for name in batch_df.columns
        if name not in ("case_id", _FIRST_RUN, ID_RANGE)
    ]

    def deduplicate_cases(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(ID_RANGE, "case_id")
            .agg(
                latest_record(state_cols).alias("state"),
                F.min(_FIRST_RUN).alias(_FIRST_RUN),
            )
            .select("case_id", "state.*", _FIRST_RUN, ID_RANGE)
        )

    with cached(batch_df) as reports_df:
        return merge_into(reports_df, path, [ID_RANGE], deduplicate_cases)


def _maintain_digests(
    reports_df: DataFrame,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    publish: Callable[[DataFrame], None],
    settings: StreamSettings,
    ids_per_range: int,
) -> StreamingQuery:
    """Maintain case state and per-range partial aggregates under the checkpoint directory.

    `pre_aggregate` must return at least one row for each ID range.
    """
    cases_path, partials_path = (
        f"{settings.checkpoint_path}/{n}" for n in ("cases", "digests")
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        spark = batch_df.sparkSession
        if affected_ranges := _merge_cases(batch_df, cases_path):
            updated_df = pre_aggregate(
                read_partitions(spark, cases_path, [ID_RANGE], affected_ranges)
            )
            with session_settings(spark, shuffle_settings(spark, len(affected_ranges))):
                write_partitions(
                    repartition_for_write(updated_df, [ID_RANGE]),
                    partials_path,
                    [ID_RANGE],
                )
        publish(
            spark.read.schema(pre_aggregate(batch_df).schema).parquet(partials_path)
        )

    _pin_range_size(reports_df.sparkSession, cases_path, ids_per_range)
    Location(reports_df.sparkSession, partials_path).make_folder()
    return start_foreach_batch(reports_df, process_batch, settings)


def _pin_range_size(spark: SparkSession, path: str, ids_per_range: int) -> None:
    """Persist `ids_per_range` on the first run and raise ValueError if it later changes.

    A different range size would map existing cases to the wrong partition and create duplicates.
    """
    metadata_dir = Location(spark, path) / "_ids_per_range"
    if (stored_size := metadata_dir.latest_note()) not in (None, str(ids_per_range)):
        raise ValueError(f"{path} was started with {stored_size} ids per range")
    metadata_dir.add_note(str(ids_per_range))

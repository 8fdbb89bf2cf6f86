"""Streams that append to the trusted table.

They write plain Parquet without a streaming metadata log, so the table can still be compacted
and backfilled between runs. None uses a watermark: late rows go to their own month's partition.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caselake.functions.dates import now
from caselake.jobs.etl import QualityReport, valid_rows_by_month
from caselake.jobs.ingest import append_log
from caselake.operators.cleaning import clean_records, get_rejected_records
from caselake.operators.feed import (
    RESPONSE_SCHEMA,
    check_responses,
    failures,
    feed_records,
)
from caselake.records import MONTH_PARTITION
from caselake.sources.commits import append_once
from caselake.sources.lake import evolve_schema
from caselake.sources.raw_fields import Discovery, discover_fields
from caselake.sources.raw_zone import (
    CORRUPT_FILE,
    file_stream_options,
    stream_snapshots,
)
from caselake.storage import Location
from caselake.streaming.runner import StreamSettings, cached, start_foreach_batch

log = logging.getLogger(__name__)


def refresh_trusted(
    spark: SparkSession,
    raw_path: str,
    trusted_path: str,
    settings: StreamSettings,
    extra_fields: StructType | None = None,
    extra_date_formats: Sequence[str] = (),
    on_batch: Callable[[QualityReport], None] | None = None,
) -> StreamingQuery:
    """Append valid records from new snapshots exactly once and report quality metrics per batch.

    If `extra_fields` is not provided, additional fields are discovered from the new files each
    time the stream starts.
    """

    def process_batch(raw_df: DataFrame, batch_name: str) -> None:
        report = _append_valid(raw_df, trusted_path, batch_name, extra_date_formats)
        if on_batch:
            on_batch(report)

    Location(spark, trusted_path).make_folder()
    if extra_fields is None:
        discovery = discover_fields(
            spark, raw_path, Discovery.load(spark, trusted_path)
        )
        discovery.save(spark, trusted_path)
        extra_fields = discovery.extra_fields
    snapshots_df = stream_snapshots(
        spark, raw_path, settings.max_batch_bytes, extra_fields
    )
    return start_foreach_batch(snapshots_df, process_batch, settings)


def stream_feed_to_trusted(
    spark: SparkSession,
    responses_path: str,
    trusted_path: str,
    error_log_path: str,
    quarantine_path: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Stream feed responses from Parquet files directly into the trusted table.

    Failed responses are written to the error log, and invalid records are quarantined.
    """

    def process_batch(responses_df: DataFrame, batch_name: str) -> None:
        append_log(failures(check_responses(responses_df)), error_log_path, batch_name)
        with cached(feed_records(responses_df).drop("extra_fields")) as records_df:
            append_once(get_rejected_records(records_df), quarantine_path, batch_name)
            raw_df = records_df.withColumn(CORRUPT_FILE, F.lit(None).cast("string"))
            _append_valid(raw_df, trusted_path, batch_name)

    Location(spark, trusted_path).make_folder()
    reader = spark.readStream.options(**file_stream_options(settings.max_batch_bytes))
    return start_foreach_batch(
        reader.schema(RESPONSE_SCHEMA).parquet(responses_path), process_batch, settings
    )


def _append_valid(
    raw_df: DataFrame,
    trusted_path: str,
    batch_name: str,
    extra_date_formats: Sequence[str] = (),
) -> QualityReport:
    cleaned_df = clean_records(raw_df, now(raw_df.sparkSession), extra_date_formats)
    observation = Observation()
    evolve_schema(cleaned_df.drop(CORRUPT_FILE), trusted_path)
    if append_once(
        valid_rows_by_month(cleaned_df, observation),
        trusted_path,
        batch_name,
        MONTH_PARTITION,
    ):
        report = QualityReport.of(observation.get)
    else:
        # A replayed batch skips the write, so the observation collects no metrics.
        report = QualityReport.of(
            cleaned_df.agg(*QualityReport.measures()).first().asDict()
        )
    log.info("batch %s into %s: %s", batch_name, trusted_path, report)
    return report

"""Streams that count, deduplicate and score records as they arrive."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caselake.functions.dates import truncate_to_day, days_between
from caselake.ml.features import RECOVERED_LABEL
from caselake.ml.scorecard import Scorecard
from caselake.operators.cases import filter_with_case_id
from caselake.operators.prediction_files import PREDICTION_TYPES
from caselake.records import DECEASED_STATUS, DEPARTMENT, FEED_FIELDS, PUBLICATION_DATE
from caselake.sources.commits import append_once
from caselake.sources.exports import EXPORT_OPTIONS
from caselake.sources.lake import merge_into
from caselake.streaming.runner import (
    StreamSettings,
    cached,
    start,
    start_foreach_batch,
    valid_records,
)

SEVERE_STATUSES = ("GRAVE", DECEASED_STATUS)
_DAILY_MEASURES = {
    "records": "bigint",
    "severe_records": "bigint",
    "late_records": "bigint",
    "last_run_ts": "timestamp_ntz",
}


def maintain_daily_counts(
    spark: SparkSession,
    raw_path: str,
    counts_path: str,
    settings: StreamSettings,
    late_after_days: int = 30,
) -> StreamingQuery:
    """Upsert record counts per department and publication day into a month-partitioned table.

    There is no watermark, so late rows always count toward their publication day. State holds one
    entry per department and day. Each batch rewrites only the partitions whose counts changed.
    """
    counts_df = (
        valid_records(spark, raw_path, settings)
        .groupBy(DEPARTMENT, truncate_to_day(PUBLICATION_DATE).alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("estado").isin(*SEVERE_STATUSES)).alias("severe_records"),
            F.count_if(
                days_between(PUBLICATION_DATE, "run_ts") > late_after_days
            ).alias("late_records"),
            F.max("run_ts").alias("last_run_ts"),
        )
        .withColumn("month", F.trunc("day", "month"))
    )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        # Measures never decrease, so the maximum is the latest value.
        grouped = df.groupBy(DEPARTMENT, "day", "month")
        return grouped.agg(*(F.max(name).alias(name) for name in _DAILY_MEASURES))

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df) as updates_df:
            merge_into(updates_df, counts_path, ["month"], get_latest_counts)

    return start_foreach_batch(counts_df, upsert_batch, settings, "update")


def read_daily_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Read the table written by `maintain_daily_counts`, even if it is empty."""
    measures_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _DAILY_MEASURES.items()
    )
    reader = spark.read.schema(f"{DEPARTMENT} string, day date, {measures_ddl}")
    return reader.parquet(counts_path).drop("month")


def pass_distinct_records(
    spark: SparkSession, raw_path: str, output_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate cleaned case records without a watermark, appending each first occurrence.

    State stores a SHA-256 digest per record instead of its content. Streaming deduplication has
    no map-side step, so each Arrow batch is deduplicated before the shuffle. This limits skew:
    a heavily duplicated record reaches its target task only once per Arrow batch.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    record_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in FEED_FIELDS))
    )
    hashed_df = filter_with_case_id(valid_records(spark, raw_path, settings)).select(
        *FEED_FIELDS, F.unhex(F.sha2(record_json, 256)).alias("digest")
    )
    batch_deduped_df = hashed_df.mapInArrow(
        deduplicate_within_batches, hashed_df.schema
    )
    deduped_df = batch_deduped_df.dropDuplicates(["digest"]).select(*FEED_FIELDS)
    writer = deduped_df.writeStream.format("parquet").option("path", output_path)
    return start(spark, writer, settings)


def score_arrivals(
    spark: SparkSession,
    raw_path: str,
    predictions_path: str,
    tallies_path: str,
    scorecard: Scorecard,
    settings: StreamSettings,
) -> StreamingQuery:
    """Score incoming records, appending predictions as CSV and per-batch daily counts to a table."""
    scored_df = scorecard.score(valid_records(spark, raw_path, settings))
    prediction = F.col("prediction")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df) as cached_df:
            predictions_df = cached_df.filter(prediction.isNotNull()).select(
                *PREDICTION_TYPES
            )
            append_once(
                predictions_df,
                predictions_path,
                batch_name,
                file_format="csv",
                **EXPORT_OPTIONS,
            )
            counts_df = cached_df.groupBy("day").agg(
                F.count(prediction).alias("scored"),
                F.count_if(prediction.isNull()).alias("unscored"),
                F.count_if(prediction == 1).alias("predicted_recoveries"),
                F.count_if(prediction == F.col(RECOVERED_LABEL)).alias("correct"),
            )
            append_once(counts_df, tallies_path, batch_name)

    output_df = scored_df.select(
        truncate_to_day("run_ts").alias("day"), *PREDICTION_TYPES
    )
    return start_foreach_batch(output_df, process_batch, settings)


def daily_accuracy(tallies: DataFrame) -> DataFrame:
    """Aggregate the counts from `score_arrivals` into totals and accuracy per ingestion day."""
    return tallies.groupBy("day").agg(
        *(
            F.sum(name).alias(name)
            for name in ("scored", "unscored", "predicted_recoveries")
        ),
        F.try_divide(F.sum("correct"), F.sum("scored")).alias("accuracy"),
    )

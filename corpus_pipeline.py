"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents` and `labels` tables.
All but the last preserve the schema of `docs`. Stages accept nulls, empty and long texts, duplicate
rows, extra columns and empty tables; see the underlying operators for how each case is handled.

Stages that send text to Python workers set a small Arrow batch size on the session, unless one is
already configured. They leave it set because their results are evaluated lazily; `run` restores it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.llm import bpe
from caselake.llm.language_id import MIN_LANGUAGE_SCORE, fit_profiles, identify_language
from caselake.llm.mixing import mix
from caselake.llm.near_duplicates import drop_near_duplicates
from caselake.llm.queries import STANDARD_MIX, held_out
from caselake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from caselake.plans.tables import load
from caselake.session import session_settings
from caselake.storage import create_scratch_folder, scratch_scope

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's languages.

    If no language profile can be fitted from `lang`, only documents without letters are dropped.
    """
    _set_arrow_batch_limit(spark)
    profiles = fit_profiles(docs.filter(~held_out()))
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_language(_wrap_original_row(docs, "text"), profiles)
    return scored_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        "original.*"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled subset of `docs`."""
    _set_arrow_batch_limit(spark)
    model = fit_toxicity(docs, load(spark, sf_dir, "labels").filter(~held_out()))
    scored_df = score_toxicity(_wrap_original_row(docs, "text"), model)
    return scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select("original.*")


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    _set_arrow_batch_limit(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix(
        _wrap_original_row(docs, "doc_id", "text", "source"), STANDARD_MIX
    ).select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, the token count and a SHA-256 digest of the decoded text."""
    _set_arrow_batch_limit(spark)
    tokenized_df = bpe.round_trip(docs, bpe.build_codec(docs)).drop("text")
    n_tokens = F.size("token_ids").cast("long")
    digest = F.sha2("decoded", 256)
    return tokenized_df.withColumns(
        {"n_tokens": n_tokens, "decoded_sha256": digest}
    ).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_copy),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark)}/{name}"
        with scratch_scope(), session_settings(
            spark, {_BATCH_BYTES_KEY: _get_arrow_batch_limit(spark)}
        ):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit the Arrow batch size, since each task holds several off-heap copies of its batch."""
    spark.conf.set(_BATCH_BYTES_KEY, _get_arrow_batch_limit(spark))


def _get_arrow_batch_limit(spark: SparkSession) -> str:
    return spark.conf.get(_BATCH_BYTES_KEY, None) or str(4 << 20)


def _wrap_original_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and nest the full row in `original` so operators cannot overwrite it."""
    return docs.select(*input_cols, F.struct("*").alias("original"))

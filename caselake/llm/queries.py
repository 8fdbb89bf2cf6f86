"""Predefined queries that run the operators on the `documents`, `labels` and `embeddings` tables.

The SQL constants are DuckDB equivalents for the output columns that can be expressed in SQL. They
require a `crc32` function to be registered.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.llm import bpe, sharding
from caselake.llm.embedding_duplicates import link_embeddings
from caselake.llm.fingerprints import add_fingerprint, add_fingerprint_class
from caselake.llm.language_id import fit_profiles, identify_language
from caselake.llm.language_model import score_texts
from caselake.llm.mixing import MixConfig, plan_mix
from caselake.llm.near_duplicates import near_duplicate_classes
from caselake.llm.token_counts import index_tokens
from caselake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from caselake.llm.words import WORD_PATTERN
from caselake.plans.tables import load
from caselake.storage import materialize, create_scratch_folder

SHARDS = 16
STANDARD_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_copies=2)


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return whether a document is in the held-out evaluation fold, or null if its id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a trigram model trained on 6/7 of the corpus."""
    is_held_out = held_out(folds=7, fold=2)
    scores = score_texts(load(spark, data_dir, "documents"), learn_from=~is_held_out)
    return scores.withColumn("trained", is_held_out).withColumnRenamed(
        "trained", "held_out"
    )


UNIGRAM_SCORES_SQL = f"""WITH tokens AS (
  SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(list_append(regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '{WORD_PATTERN}'), ' end')) AS token
  FROM documents
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
  (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
  sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""


def token_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its token count and the tree used to update it after edits."""
    return index_tokens(load(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as an array of BPE token ids."""
    documents = load(spark, data_dir, "documents")
    return bpe.encode(documents, bpe.build_codec(documents)).select(
        "doc_id", "token_ids"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token ids and decoded text."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    codec = bpe.build_codec(documents)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(documents, codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes and flag the document to keep in each."""
    return near_duplicate_classes(load(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's SimHash and group fingerprints within a small Hamming distance."""
    fingerprinted = add_fingerprint(load(spark, data_dir, "documents"))
    return add_fingerprint_class(
        materialize(fingerprinted.select("doc_id", "fingerprint"))
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 byte-balanced shards, with its position as `slot`."""
    documents = load(spark, data_dir, "documents")
    slot_map_dir = create_scratch_folder(spark)
    sharding.plan_shards(documents, SHARDS).save(spark, slot_map_dir)
    assigned = sharding.assign_shards(
        documents, sharding.SlotMap.load(spark, slot_map_dir)
    )
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    manifest = materialize(
        assigned.select("doc_id", "size", checksum, "shard", "virtual_slot")
    )
    return sharding.number_within_shards(manifest).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


DOCUMENT_SIZES_SQL = """SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size,
  crc32(coalesce(text, '')) AS text_crc32
FROM documents"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's toxicity score and nearest example, training on 4/5 of the labels."""
    documents = load(spark, data_dir, "documents")
    model = fit_toxicity(documents, load(spark, data_dir, "labels").filter(~held_out()))
    nearest = F.get("evidence", 0)
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        nearest["example_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label near duplicates (by cosine) and connected component."""
    return link_embeddings(load(spark, data_dir, "embeddings"), label_column="label")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan = plan_mix(load(spark, data_dir, "documents"), STANDARD_MIX)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


SOURCE_SIZES_SQL = f"""SELECT doc_id, size,
  (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')) AS size
      FROM documents)"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language using profiles fitted on 4/5 of the corpus."""
    documents = load(spark, data_dir, "documents")
    predictions = identify_language(
        documents, fit_profiles(documents.filter(~held_out()))
    )
    score = F.col("lang_score").alias("score")
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", score
    )

"""Corpus pipeline tests. All texts are synthetic; "zib" is a placeholder for a toxic word."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caselake.session import create_local_df
from caselake.storage import materialize
from tests.builders import values
from tests.llm.corpus import documents, with_clashing_columns

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
LABEL_SCHEMA = "doc_id long, toxic int"
SYLLABLES = ["ta", "ne", "mo", "ri", "lu"]


def random_sentence(count, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(count))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [random_sentence(50, seed) for seed in range(40)]
    toxic = [f"{random_sentence(50, seed)} zib" for seed in range(40, 52)]
    texts = [
        *clean,
        *toxic,
        clean[0],
        f"{clean[1]} tanemo",
        None,
        "",
        "1234",
        random_sentence(30_000, 99),
    ]
    rows = [
        {"text": text, "lang": "xx", "source": "ab"[n % 2]}
        for n, text in enumerate(texts)
    ]
    rows += [{"text": "совсем другой язык"}, {"doc_id": 3, **rows[3]}]
    rows += [{"doc_id": None, "text": random_sentence(50, 100)}]
    labels = [{"doc_id": n, "toxic": int(n >= 40)} for n in range(49)]
    create_local_df(spark, labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs = input_df = with_clashing_columns(
        documents(spark, rows), "lang_score", "toxicity", "target"
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = values(docs, "doc_id")

    assert ids_by_stage["language_id"] == [None, *sorted([3, *range(54), 57])]
    assert ids_by_stage["toxicity"] == [None, *sorted([3, *range(40), 52, 53, 57])]
    assert ids_by_stage["near_dedup"] == [None, *range(40), 57]
    assert [ids_by_stage["mixing"].count(n) for n in range(0, 40, 2)] == [2] * 20
    assert ids_by_stage["bpe"] == ids_by_stage["mixing"]
    for row in docs.collect():
        assert len(row.token_ids) == row.n_tokens > 0 and row.size == "mine"


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    docs = documents(spark, ["some words", "1234", None])
    assert values(corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id") == [
        0
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_run_handles_empty_or_fully_filtered_corpus(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(spark, [], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "token_ids" in result_df.columns


def test_stages_limit_arrow_batch_size_unless_already_configured(spark, configure):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    configure({BATCH_BYTES_KEY: "32m"})
    corpus_pipeline.keep_known_languages(spark, documents(spark, []), "")
    assert spark.conf.get(BATCH_BYTES_KEY) == "32m"

    spark.conf.unset(BATCH_BYTES_KEY)
    corpus_pipeline.tokenize(spark, documents(spark, []), "")
    texts_df = spark.range(200, numPartitions=1).select(
        F.lpad("id", 100_000, "x").alias("text")
    )
    assert max(values(texts_df, batch_bytes("text"))) < 5 << 20

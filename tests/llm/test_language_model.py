import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caselake.llm import backoff, language_model, tallies
from caselake.llm.language_model import score_texts
from caselake.llm.queries import UNIGRAM_SCORES_SQL, language_model_scores
from tests.builders import physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    split,
    with_clashing_columns,
)
from tests.sql_comparison import assert_matches_sql

END_TOKEN = None
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class ReferenceModel:
    """Recursive reference implementation of the n-gram smoothing formula."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.uses, self.successors = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.uses[ngram[:-1]] += count
            self.successors[ngram[:-1]] += 1

    def grams(self, text):
        tokens = (
            END_TOKEN,
            *split((text or "").translate(ASCII_LOWERCASE_TABLE)),
            END_TOKEN,
        )
        return [
            tokens[max(stop - self.order, 0) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        context_count = self.uses[ngram[:-1]]
        num_successors = self.successors[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (context_count + num_successors + 1)
        if not context_count:
            return self.chance(ngram[1:])
        return (
            max(self.counts[ngram] - 0.75, 0)
            + 0.75 * num_successors * self.chance(ngram[1:])
        ) / context_count

    def score(self, text):
        return sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))


def test_score_matches_hand_computed_value(spark):
    scores = collect_by_id(
        score_texts(documents(spark, ["A b a", "a c"]), F.col("doc_id") == 0, order=2)
    )
    # N = 4 and V = 3. "a" follows the start token, "c" is unseen after "a", and "c" is an unseen context.
    p_first = 0.25 + 0.75 * 3 / 8
    p_second = 0.75 * 1 / 8
    p_end = 2 / 8
    assert scores[1][1:5] == (False, 3, 2, 4)
    assert scores[1].base_score == pytest.approx(math.log10(3 / 8 * 1 / 8 * 2 / 8))
    assert scores[1].score == pytest.approx(math.log10(p_first * p_second * p_end))


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model_across_many_blocks(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(random_text(7 * seed, seed, 30) for seed in range(60)),
    ]
    df = with_clashing_columns(documents(spark, texts), "trained")
    scores = collect_by_id(
        score_texts(df, F.col("doc_id") % 3 > 0, order, block_bytes=4000)
    )
    model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], order
    )
    assert [scores[n].score for n in range(len(texts))] == pytest.approx(
        [*map(model.score, texts)]
    )


def test_scores_match_reference_model_with_low_fanout_and_many_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(tallies, "MAX_FANOUT", 3)
    monkeypatch.setattr(language_model, "_REPEATS_AT_ONCE", 7)
    rows = [
        {"doc_id": seed, "text": random_text(60, seed, 30)}
        for seed in [*range(40), *[40] * 20]
    ]
    scores_df = score_texts(
        documents(spark, rows), F.col("doc_id") >= 10, 2, block_bytes=1000
    )
    model = ReferenceModel([row["text"] for row in rows[10:]], 2)
    expected = [
        (row["doc_id"], pytest.approx(model.score(row["text"]))) for row in rows
    ]
    assert values(scores_df, "doc_id", "score") == expected


def test_reference_probabilities_sum_to_one_for_each_context():
    model = ReferenceModel([random_text(200, seed, 12) for seed in range(3)], 3)
    tokens = [*(ngram[0] for ngram in model.counts if len(ngram) == 1), "unseen"]
    for context in [("w1", "w2"), ("unseen", "w3"), (END_TOKEN,), ("w9", "unseen")]:
        assert sum(
            model.chance((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_scores_for_duplicate_rows_and_null_ids_are_stable_after_shuffle_output_loss(
    spark,
):
    rows = [{"doc_id": 1, "text": "a b"}] * 2 + [{"doc_id": None, "text": "a b"}, None]
    scores_df = score_texts(documents(spark, rows), F.col("doc_id") == 1)
    before = values(scores_df)
    assert [row[:5] for row in before[:3]] == [(None, False, 3, 3, 6)] + [
        (1, True, 3, 3, 6)
    ] * 2
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert values(scores_df) == before


def test_empty_training_set_and_empty_input(spark):
    untrained_df = score_texts(documents(spark, ["a b"]), F.lit(False))
    assert values(untrained_df) == [(0, False, 3, 0, 0, 0, 0)]
    assert values(score_texts(documents(spark, []), F.lit(True))) == []


def test_texts_and_ngrams_are_each_shuffled_once(spark, small_tables):
    scores_df = language_model_scores(spark, small_tables)
    scores_df.collect()
    plan = physical_plan(scores_df).partition("== Initial Plan ==")[0]
    # Expected shuffles: texts, lookups for three n-gram lengths, claims for two, and the aggregation.
    assert plan.count("+- Exchange hashpartitioning") == 1 + 3 + 2 + 1


def test_ngram_model_beats_unigram_baseline_on_held_out_sample_texts(
    spark, small_tables
):
    scores_df = spark.createDataFrame(
        language_model_scores(spark, small_tables).toArrow()
    )
    assert_matches_sql(scores_df.drop("score"), small_tables, UNIGRAM_SCORES_SQL)
    model_score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < model_score < 0


@pytest.mark.parametrize("length", [2, 3, 4])
def test_ngram_ids_are_assigned_without_slow_argsort(monkeypatch, length):
    texts = ["", "a", *(random_text(400, seed, 30) for seed in range(50)), "a b"]
    tape = backoff.Tape.of(pa.array(texts))
    monkeypatch.setattr(
        np, "argsort", lambda *_, **__: pytest.fail("sorted indirectly")
    )
    ngrams = tape.ngrams(length)

    reference_ngrams = [
        ngram for text in texts for ngram in ReferenceModel([], length).grams(text)
    ]
    first_seen = {}
    expected = [
        first_seen.setdefault(g, i) if len(g) == length else -1
        for i, g in enumerate(reference_ngrams)
    ]
    assert np.append(ngrams.examples, -1)[ngrams.numbers].tolist() == expected
    mask = np.arange(len(first_seen)) % 3 == 0
    assert tape.first_ends(length, mask).tolist() == sorted(ngrams.examples[mask])

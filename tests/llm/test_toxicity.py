"""Tests for toxicity scoring. The "toxic" terms are made-up placeholder words."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselake.llm.block_max import BlockMaxIndex
from caselake.llm.queries import held_out, toxicity_scores
from caselake.llm.toxicity import fit_toxicity, score_toxicity
from caselake.plans.tables import load
from caselake.session import create_local_df
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_clashing_columns,
)

TOXIC_TERMS = ["zib", "quog", "vrelk", "snarfle"]


def labels(spark, pairs):
    rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs]
    return create_local_df(spark, rows, "doc_id long, toxic int")


def build_index(matrix, block_size):
    rows, terms = np.nonzero(matrix)
    lengths = np.count_nonzero(matrix, axis=1)
    return BlockMaxIndex.build(
        terms, matrix[rows, terms], lengths, matrix.shape[1], block_size
    )


@pytest.fixture(scope="module")
def sparse_vectors():
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 3, (2000, 40)) * (rng.random((2000, 40)) < 0.05)
    matrix = matrix[matrix.any(axis=1)]
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on 400 texts plus 100 near-duplicates of one toxic text."""
    rng = random.Random(1)
    toxic_phrases = [
        " ".join(rng.sample(TOXIC_TERMS, rng.randint(1, 2))) for _ in range(60)
    ]
    texts = [
        f"{random_text(40, n)} {toxic_phrases[n] if n < 60 else ''}" for n in range(400)
    ]
    texts += [f"harmless bystander zib copy{n}" for n in range(100)]
    label_rows = [(n, int(n < 60 or n >= 400)) for n in range(500)]
    label_rows += [(None, 1), (70, None), (0, 0), (9999, 1)]
    df = with_clashing_columns(documents(spark, texts), "toxic")
    return fit_toxicity(df.union(df.limit(5)), labels(spark, label_rows))


@pytest.mark.parametrize("k", [1, 9, 5000])
def test_top_k_matches_brute_force_with_stable_tie_order(sparse_vectors, k):
    index = build_index(sparse_vectors, 16)
    for query in sparse_vectors[::25]:
        cosines = (sparse_vectors @ query).round(12)
        expected = np.argsort(-cosines, kind="stable")[
            : min(k, np.count_nonzero(cosines))
        ]
        neighbors, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert neighbors.tolist() == expected.tolist()
        assert scores == pytest.approx(cosines[expected])


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    matrix = np.array([[0.6, 0.8]] * 990 + [[1.0, 0.0]] * 10)
    scored_runs = []
    original_score = BlockMaxIndex._score

    def score_spy(index, runs, factors):
        scored_runs.extend(runs)
        return original_score(index, runs, factors)

    monkeypatch.setattr(BlockMaxIndex, "_score", score_spy)
    neighbors, _ = build_index(matrix, 10).nearest(np.array([0]), np.array([1.0]), 3)
    assert (neighbors.tolist(), len(scored_runs)) == ([990, 991, 992], 1)


def test_detects_single_toxic_term_without_flagging_clean_texts(spark, model):
    toxic_texts = ["QUOG!", f"{random_text(50_000, 1)} vrelk", "QUOG!"]
    texts = [
        *toxic_texts,
        "a harmless bystander",
        random_text(5000, 2),
        *EDGE_CASE_TEXTS,
    ]
    df = with_clashing_columns(documents(spark, texts), "toxicity", "evidence")
    rows = collect_by_id(score_toxicity(df, model))
    assert all(0.9 < rows[n].toxicity <= 1 for n in range(3))
    assert all(
        0 <= rows[n].toxicity < 0.05 and not rows[n].evidence
        for n in range(3, len(texts))
    )
    assert rows[0].evidence == rows[2].evidence and len(rows[0].evidence) == 9
    assert all(
        example.toxic and int(example.example_id) < 60 for example in rows[0].evidence
    )


def test_near_duplicate_training_examples_do_not_make_common_words_toxic(spark):
    texts = [f"the {n} {TOXIC_TERMS[n % 4]}" for n in range(40)]
    texts += [f"the {random_text(200, 0, 10**6)} zib {n}" for n in range(150)]
    texts += [f"{'the' if n < 100 else 'el'} {n}" for n in range(260)]
    labels_df = labels(spark, [(n, int(n < 190)) for n in range(450)])
    fitted_model = fit_toxicity(documents(spark, texts), labels_df)
    scores_df = score_toxicity(
        documents(spark, ["the end", *TOXIC_TERMS]), fitted_model
    )
    assert values(scores_df.filter("toxicity >= 0.5"), "text") == sorted(TOXIC_TERMS)


def test_cosine_matches_hand_computed_value_with_idf_from_all_documents(spark):
    labelled_texts = [
        *(f"zib {n}" for n in range(4)),
        *(f"yuk {n}" for n in range(4)),
        *"0123456789",
    ]
    df = documents(spark, [*labelled_texts, "zib zib yuk", "zib"])
    fitted_model = fit_toxicity(df, labels(spark, [(n, int(n < 8)) for n in range(18)]))

    def vectorize(*counts):
        """Return the normalized TF-IDF vector for the counts of "zib", "yuk" and all words."""
        factors = 1 + math.log(21 / 7), 1 + math.log(21 / 6), 2
        weights = np.multiply(
            [count and 1 + math.log(count) for count in counts], factors
        )
        return weights / np.linalg.norm(weights)

    expected = vectorize(2, 1, 3) @ vectorize(1, 0, 2), vectorize(2, 1, 3) @ vectorize(
        0, 1, 2
    )
    cosines = [
        example.cosine
        for example in collect_by_id(score_toxicity(df, fitted_model))[18].evidence
    ]
    assert cosines == pytest.approx(np.repeat(expected, 4))


@pytest.mark.parametrize(
    ("verdicts", "scores"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 2 / 3)]
)
def test_single_class_or_empty_labels_give_constant_score(spark, verdicts, scores):
    df = documents(spark, ["zib", None])
    fitted_model = fit_toxicity(df, labels(spark, verdicts))
    assert values(score_toxicity(df, fitted_model), "toxicity") == pytest.approx(
        [scores] * 2
    )
    assert score_toxicity(documents(spark, []), fitted_model).collect() == []


def test_held_out_precision_recall_and_calibration_on_sample_corpus(
    spark, large_tables
):
    documents_df, labels_df = (
        load(spark, large_tables, name) for name in ("documents", "labels")
    )
    scores_df = (
        toxicity_scores(spark, large_tables)
        .filter("held_out")
        .select("doc_id", "score")
    )
    # The labels are noisy, so a single fold has too few toxic texts for stable metrics.
    for fold in range(1, 5):
        fitted_model = fit_toxicity(
            documents_df, labels_df.filter(~held_out(fold=fold))
        )
        fold_scores_df = score_toxicity(
            documents_df.filter(held_out(fold=fold)), fitted_model
        )
        scores_df = scores_df.union(fold_scores_df.select("doc_id", "toxicity"))
    eval_df = scores_df.join(labels_df, "doc_id").withColumn(
        "predicted", F.round("score")
    )
    true_positives, predicted_positives, actual_positives, score_sum = eval_df.agg(
        F.sum(F.col("predicted") * F.col("toxic")),
        *map(F.sum, ("predicted", "toxic", "score")),
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.9
    )
    assert score_sum == pytest.approx(actual_positives, rel=0.1)

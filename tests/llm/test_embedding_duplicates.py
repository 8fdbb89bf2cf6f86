import math

import numpy as np
import pytest

from caselake.llm.embedding_duplicates import link_embeddings
from caselake.llm.quantization import fit_quantizer, learn_rotation, l2_normalize_rows
from caselake.llm.queries import duplicate_embeddings
from caselake.plans.tables import load
from caselake.session import create_local_df
from tests.builders import values
from tests.llm.corpus import smallest_reachable, with_clashing_columns


def embeddings(spark, rows):
    records = [
        dict(zip(("vec_id", "embedding", "label"), row, strict=True)) for row in rows
    ]
    return create_local_df(
        spark, records, "vec_id long, embedding array<double>, label int"
    ).coalesce(3)


def make_embeddings_df(spark, vectors):
    return embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )


def vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors, labels):
    unit_vectors = l2_normalize_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = smallest_reachable(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [(n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()]


def test_learned_rotation_improves_quantization_and_bits_are_balanced():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((2000, 16)) * np.geomspace(4, 0.2, 16)
    rotation = learn_rotation(points, rng)
    assert rotation.T @ rotation == pytest.approx(np.eye(16), abs=1e-9)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16))).Q
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()

    shifted_points = l2_normalize_rows(points + 2)
    bit_means = (
        fit_quantizer(shifted_points, 0.93, 0.98, 14, 48)
        .bits(shifted_points)
        .mean(axis=0)
    )
    assert 0.35 < bit_means.min() and bit_means.max() < 0.65


@pytest.mark.parametrize("offset", [0, 1])
def test_high_recall_just_above_threshold_and_no_links_just_below(spark, offset):
    rng = np.random.default_rng(2)
    bases = l2_normalize_rows(rng.standard_normal((600, 64)) + offset)
    above = vectors_at_cosine(bases[:400], 0.9301, rng)
    below = vectors_at_cosine(bases[400:], 0.9299, rng)
    vectors = np.vstack([bases, above, below]) * rng.uniform(0.1, 10, (1200, 1))
    actual = np.array(
        [row[1] for row in values(link_embeddings(make_embeddings_df(spark, vectors)))]
    )
    expected = np.array(
        [row[1] for row in brute_force_duplicates(vectors, np.zeros(1200))]
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum() > 0


@pytest.mark.usefixtures("tiny_tiles")
def test_exact_and_near_duplicate_clusters_match_brute_force(spark):
    rng = np.random.default_rng(3)
    center = np.repeat(l2_normalize_rows(rng.standard_normal((1, 32))), 30, axis=0)
    clusters = [
        center,
        vectors_at_cosine(center, 0.999, rng),
        vectors_at_cosine(center, 0.963, rng),
    ]
    vectors = rng.permutation(np.vstack([*clusters, rng.standard_normal((150, 32))]))
    result_df = link_embeddings(make_embeddings_df(spark, vectors), recall=1.0)
    assert values(result_df) == brute_force_duplicates(vectors, np.zeros(len(vectors)))


def test_invalid_rows_stay_unlinked_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e300, 0.0], 1),
        *[(31, [1e-300, 0.0], 1)] * 2,
        (None, [1.0, 0.0], 1),
    ]
    result_df = link_embeddings(
        with_clashing_columns(embeddings(spark, rows)), label_column="label"
    )
    linked = [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert values(result_df) == [(None, 0, None, True), *singletons, *linked]


def test_empty_input(spark):
    assert link_embeddings(embeddings(spark, [])).collect() == []


def test_sample_embeddings_match_brute_force(spark, small_tables):
    rows = values(
        load(spark, small_tables, "embeddings"), "vec_id", "embedding", "label"
    )
    _, vectors, labels = map(np.array, zip(*rows, strict=True))
    assert values(duplicate_embeddings(spark, small_tables)) == brute_force_duplicates(
        vectors, labels
    )

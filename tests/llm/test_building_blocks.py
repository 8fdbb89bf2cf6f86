import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caselake.llm.arrays import distinct
from caselake.llm.buckets import compare_across_groups
from caselake.llm.components import connected_components
from caselake.llm.tasks import add_columns_in_arrow
from caselake.llm.words import split_terms, split_words
from caselake.session import create_local_df
from tests.builders import physical_plan, values
from tests.llm.corpus import smallest_reachable, split


def decode_spans(words):
    spans = zip(words.starts, words.lengths, strict=True)
    return [words.data[start : start + length].decode() for start, length in spans]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é \n\u00a0", max_size=40), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in split(text)]
    assert decode_spans(words) == expected
    assert list(words.counts) == [len(split(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_split_terms_lowercases_and_strips_punctuation():
    assert decode_spans(split_terms(pa.array(["¿QUÉ?—Nada_2, “sí”"]))) == [
        "qué",
        "nada",
        "2",
        "sí",
    ]


def test_arrow_kernel_receives_bounded_batches_and_runs_once_when_filtered(spark):
    df = spark.range(50, numPartitions=1).withColumn("text", F.repeat(F.lit("x"), 100))

    def kernel(batch):
        return {"rows": [len(batch)] * len(batch)}

    result_df = add_columns_in_arrow(
        df, {"text": F.col("text")}, "rows long", kernel, 1000
    ).filter("rows > 0")
    assert physical_plan(result_df).count("ArrowEvalPython") == 1
    assert max(values(result_df, "rows")) < 10


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((399, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 399), rng.randrange(200, 399)) for _ in range(120)]
    rows = [{"a": a, "b": b} for a, b in [*edges, *edges[:5], (7, 7), (None, 3)]]
    roots = smallest_reachable(range(400), edges)
    components_df = connected_components(create_local_df(spark, rows, "a long, b long"))
    assert values(components_df) == [
        (node, root) for node, root in roots.items() if node != root
    ]


@pytest.mark.usefixtures("tiny_tiles")
def test_tiles_are_bounded_and_cover_each_cross_group_pair_once(spark):
    roots = {node: 0 if node < 90 else node // 2 for node in range(120)}
    buckets = {1: range(120), 2: range(88, 93), 3: range(40)}
    rows = [
        {"bucket": b, "node": n, "root": roots[n]} for b in buckets for n in buckets[b]
    ]

    def list_pairs(tile):
        left, right = np.nonzero(tile.open)
        endpoints = tile.left["node"][left], tile.right["node"][right]
        return (
            np.minimum(*endpoints),
            np.maximum(*endpoints),
            np.full(len(left), max(tile.open.shape)),
        )

    members_df = create_local_df(spark, rows, "bucket long, node long, root long")
    candidates = values(
        compare_across_groups(members_df, list_pairs, ("a", "b", "side"))
    )
    pairs = (pair for nodes in buckets.values() for pair in combinations(nodes, 2))
    assert [row[:2] for row in candidates] == sorted(
        (a, b) for a, b in pairs if roots[a] != roots[b]
    )
    assert max(side for *_, side in candidates) <= 20


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_distinct_is_exact_when_only_low_bits_differ(numbers):
    hashes = np.array(numbers, np.uint64)
    expected = np.unique(hashes, return_index=True, return_inverse=True)
    assert [part.tolist() for part in distinct(hashes)] == [
        part.tolist() for part in expected
    ]

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caselake.llm.alignment import edit_distances
from caselake.llm.arrays import from_list_array
from caselake.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from caselake.llm.queries import duplicate_documents
from caselake.plans.tables import load
from tests.builders import values
from tests.llm.corpus import (
    documents,
    levenshtein,
    random_text,
    smallest_reachable,
    split,
    with_clashing_columns,
    words,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=25)


def apply_random_edits(original, num_edits, seed):
    rng, edited = random.Random(seed), list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = [f"new{seed}"] * rng.randint(0, 1)
    return edited


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(SEQUENCES, SEQUENCES, st.integers(0, 25)), min_size=1, max_size=5
    )
)
def test_banded_edit_distance_matches_levenshtein_up_to_limit(cases):
    lefts, rights, limits = zip(*cases, strict=True)
    left, right = (
        from_list_array(pa.array(side, pa.list_(pa.int32())))
        for side in (lefts, rights)
    )
    expected = [d if (d := levenshtein(a, b)) <= limit else -1 for a, b, limit in cases]
    assert edit_distances(*left, *right, np.array(limits)).tolist() == expected


def test_sketches_depend_on_order_and_repetition_but_not_case_or_adjacent_rows():
    first = random_text(300, 1)
    second = random_text(300, 2)
    text = f"{first} {second}"
    texts = [text, "other", text.upper(), f"{second} {first}", f"{text} {text} {text}"]
    sketches = OrderMinHash(sketches=400).sketch(pa.array(texts))
    _, _, uppercased, swapped, tripled = (sketches == sketches[0]).mean(axis=1)
    # Three sampled tokens keep their order if all are in one half (p = 1/4); all are first occurrences with p = 1/27.
    assert (uppercased, swapped, tripled) == pytest.approx((1, 1 / 4, 1 / 27), abs=0.06)


@pytest.mark.usefixtures("tiny_tiles")
def test_classes_match_brute_force_with_skewed_buckets(spark):
    prefix = words(30, 0)
    suffixes = [words(12, seed) for seed in range(1, 16)]
    token_lists = [
        prefix + apply_random_edits(suffix, n, n)
        for suffix in suffixes
        for n in range(3)
    ]
    token_lists += [
        apply_random_edits(words(40, 99), seed % 14, seed) for seed in range(40)
    ]
    random.Random(0).shuffle(token_lists)
    texts = [" ".join(tokens) for tokens in token_lists]

    sketches = OrderMinHash().sketch(pa.array(texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(token_lists)), 2)
        if (sketches[a] == sketches[b]).any()
        and 5 * levenshtein(token_lists[a], token_lists[b])
        <= max(len(token_lists[a]), len(token_lists[b]))
    ]
    expected = smallest_reachable(range(len(token_lists)), edges)
    assert 10 < len(set(expected.values())) < 25
    classes_df = near_duplicate_classes(documents(spark, texts))
    assert dict(values(classes_df, "doc_id", "class_id")) == expected


def test_threshold_boundary_and_edge_case_texts_and_ids(spark):
    base, long = words(100, 1), words(40_000, 2)
    at_threshold = base[:80]
    below_threshold = base[21:]
    shared_prefix = long[:20_000] + words(20_000, 4)
    token_lists = [
        base,
        at_threshold,
        below_threshold,
        long,
        apply_random_edits(long, 200, 3),
        shared_prefix,
    ]
    rows = [
        *map(" ".join, token_lists),
        None,
        "",
        " \n",
        "Two words",
        "two  WORDS",
        "two others",
    ]
    rows += [{"doc_id": 20, "text": "twice"}] * 2
    rows += [{"doc_id": None, "text": text} for text in ("twice", "x")]
    classes_df = near_duplicate_classes(
        with_clashing_columns(documents(spark, rows), "kept")
    )
    assert values(classes_df, "doc_id", "class_id", "kept") == [
        (None, None, True),
        (None, 20, False),
        *(
            (n, root, n == root)
            for n, root in enumerate([0, 0, 2, 3, 3, 5, 6, 6, 6, 9, 9, 11])
        ),
        (20, 20, False),
        (20, 20, True),
    ]


def test_deduplication_keeps_one_row_per_class_and_preserves_schema(spark):
    text = random_text(100, 1)
    rows = [{"doc_id": 5, "text": text}] * 3 + [{"doc_id": 9, "text": f"{text} more"}]
    rows += [{"doc_id": 5, "text": "same id"}, {"doc_id": None, "text": None}]
    df = with_clashing_columns(documents(spark, rows), "repeated")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, None),
        (5, "same id"),
        (5, text),
    ]


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_groups_sample_duplicates_and_separates_unrelated_documents(
    spark, small_tables
):
    class_by_id = dict(
        values(duplicate_documents(spark, small_tables), "doc_id", "class_id")
    )
    shingles = {}
    for doc_id, text in values(
        load(spark, small_tables, "documents"), "doc_id", "text"
    ):
        tokens = split(text.lower())
        shingles[doc_id] = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))
        }
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap >= 0.8 * (len(shingles_a) + len(shingles_b) - overlap):
            assert class_by_id[a] == class_by_id[b]
        elif not overlap:
            assert class_by_id[a] != class_by_id[b]

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from caselake.llm import fingerprints
from caselake.llm.fingerprints import (
    add_fingerprint,
    add_fingerprint_class,
    hamming_similarity,
    find_near_fingerprint_pairs,
)
from caselake.llm.words import split_words
from caselake.session import create_local_df
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    smallest_reachable,
    with_clashing_columns,
)
from tests.task_metrics import measured


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    votes = [0] * 64
    lowercased = "".join(character.lower()[0] for character in text or "")
    for term, count in Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", lowercased)
    ).items():
        (term_hash,) = split_words(pa.array([term])).hashes().tolist()
        weight = count.bit_length() * min(len(term.encode()), 12)
        for bit in range(64):
            votes[bit] += weight if term_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


@pytest.fixture(scope="module")
def crowd():
    """Return fingerprints clustered within a few bit flips of three random centers."""
    rng = random.Random(1)
    centers = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 6)) for n in range(200)
    )
    return [to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks]


def table(spark, fingerprints):
    rows = [{"fingerprint": fingerprint} for fingerprint in fingerprints]
    return with_clashing_columns(
        create_local_df(spark, rows, "fingerprint long"), "fingerprint_class"
    )


def test_fingerprints_match_reference_simhash(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "tie one", random_text(30_000, 1, 300)]
    df = with_clashing_columns(documents(spark, texts), "fingerprint")
    assert values(add_fingerprint(df), "doc_id", "fingerprint") == [
        (doc_id, reference_simhash(text)) for doc_id, text in enumerate(texts)
    ]


def test_similarity_decreases_as_texts_diverge(spark):
    base_text = random_text(900, 1, 10**6)
    texts = [
        f"{base_text} {random_text(count, 2, 10**6)}" for count in (0, 10, 400)
    ] + [random_text(900, 3, 10**6)]
    similarity = hamming_similarity(
        F.col("fingerprint"), F.lit(reference_simhash(base_text))
    )
    rows = values(add_fingerprint(documents(spark, texts)), "doc_id", similarity)
    identical, small_edit, large_edit, unrelated = (score for _, score in rows)
    assert 1 == identical >= small_edit > large_edit > unrelated


@pytest.mark.usefixtures("tiny_tiles")
@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7)])
def test_finds_all_pairs_within_hamming_radius(spark, crowd, radius, blocks):
    pairs = ((a, b, distance(a, b)) for a, b in combinations(sorted(set(crowd)), 2))
    result_df = find_near_fingerprint_pairs(
        table(spark, [*crowd, None]), radius, blocks
    )
    assert values(result_df) == [pair for pair in pairs if pair[2] <= radius]


@pytest.mark.usefixtures("tiny_tiles")
def test_classes_are_connected_components_of_near_pairs(spark, crowd):
    edges = [pair for pair in combinations(crowd, 2) if distance(*pair) <= 3]
    roots = smallest_reachable(crowd, edges)
    classified_df = add_fingerprint_class(table(spark, [*crowd, None]))
    assert values(classified_df, "fingerprint", "fingerprint_class", "node") == [
        (None, None, "mine"),
        *sorted((fingerprint, roots[fingerprint], "mine") for fingerprint in crowd),
    ]


def test_accepts_empty_input_and_rejects_too_few_blocks(spark):
    assert add_fingerprint_class(add_fingerprint(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="radius"):
        find_near_fingerprint_pairs(table(spark, []), radius=6)


def test_small_clusters_are_classified_without_materializing_table_entries(spark):
    rng, roots = random.Random(2), {}
    for _ in range(300):
        center = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), n % 4)) for n in range(10)
        )
        cluster = {to_signed_int64(center ^ mask) for mask in flip_masks}
        roots |= smallest_reachable(
            cluster, [p for p in combinations(cluster, 2) if distance(*p) <= 3]
        )
    with measured(spark) as metrics:
        classified_df = add_fingerprint_class(table(spark, roots))
    assert values(classified_df, "fingerprint", "fingerprint_class") == sorted(
        roots.items()
    )
    num_entries = 20 * len(roots)
    assert 0 < metrics.written_rows < num_entries / 2


def test_table_entries_are_computed_once_despite_skewed_buckets(spark, monkeypatch):
    entry_counter = spark.sparkContext.accumulator(0)
    original_table_entries = fingerprints._table_entries

    @F.udf("long")
    def count_entry(bucket):
        entry_counter.add(1)
        return bucket

    def table_entries_spy(*args):
        entries_df, tasks = original_table_entries(*args)
        return (
            entries_df.withColumn(
                "bucket", F.coalesce(count_entry("bucket"), F.lit(0))
            ),
            tasks,
        )

    monkeypatch.setattr(fingerprints, "_table_entries", table_entries_spy)
    rng = random.Random(3)
    singletons = [to_signed_int64(rng.getrandbits(64)) for _ in range(1000)]
    roots = dict.fromkeys(range(1024), 0) | {
        singleton: singleton for singleton in singletons
    }
    classified_df = add_fingerprint_class(table(spark, roots))
    assert values(classified_df, "fingerprint", "fingerprint_class") == sorted(
        roots.items()
    )
    num_entries = 20 * len(roots)
    assert num_entries <= entry_counter.value < 1.1 * num_entries

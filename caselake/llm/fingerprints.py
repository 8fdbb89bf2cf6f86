"""SimHash fingerprints and exact Hamming-radius search using permuted block tables."""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.llm.arrays import distinct, hash_pairs, lengths_to_parent_indices
from caselake.llm.buckets import (
    Tile,
    compare_across_groups,
    find_skewed_buckets,
    link_within_buckets,
    filter_shared_buckets,
    spanning_links,
)
from caselake.llm.components import connected_components, with_root
from caselake.llm.tasks import add_columns_in_arrow
from caselake.llm.words import split_terms, sanitize_text
from caselake.storage import materialize

BITS = 64
ENTRIES_PER_TASK = 1_000_000

_MAX_WEIGHED_BYTES = 12
# Lookup table indexed by byte value: +1 for each set bit and -1 for each unset bit.
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def add_fingerprint(
    documents: DataFrame, text_column: str = "text", output_column: str = "fingerprint"
) -> DataFrame:
    """Add each text's SimHash as a 64-bit integer.

    Terms are lowercased alphanumeric runs. Each term's hash votes on every bit, weighted by
    (1 + floor(log2(term frequency))) times the term's length, capped at 12 bytes. Length is a proxy
    for rarity and, unlike document frequency, keeps fingerprints comparable across corpora.

    Tied bits resolve to 0, so a text with no terms (e.g. null or empty) has fingerprint 0. Texts
    are not truncated, all rows are preserved, including duplicates, and an existing
    `output_column` is overwritten.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> dict:
        return {output_column: _simhash(batch["text"])}

    inputs = {"text": sanitize_text(text_column)}
    return add_columns_in_arrow(
        documents, inputs, f"`{output_column}` long", compute_fingerprints
    )


def hamming_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - _hamming_distance(first, second) / BITS


def find_near_fingerprint_pairs(
    rows: DataFrame, radius: int = 3, blocks: int = 6, column: str = "fingerprint"
) -> DataFrame:
    """Return unique fingerprint pairs (`first` < `second`) within `radius`, with their `distance`.

    Fingerprints are split into `blocks` blocks, and a matching pair differs in at most `radius` of
    them. One hash table is built per combination of matching blocks, so there are no false
    negatives (Manku et al., 2007). More blocks mean more tables with smaller buckets. Nulls are
    ignored and fingerprints are deduplicated.
    """

    def find_tile_pairs(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.nonzero(_pairs_within_radius(tile, radius))
        endpoints = tile.left["node"][left], tile.right["node"][right]
        return np.minimum(*endpoints), np.maximum(*endpoints)

    entries, _ = _table_entries(rows, radius, blocks, column)
    members = filter_shared_buckets(entries).withColumn("root", F.col("node"))
    pairs = compare_across_groups(
        members, find_tile_pairs, ("first", "second")
    ).distinct()
    return pairs.withColumn(
        "distance", _hamming_distance(F.col("first"), F.col("second"))
    )


def add_fingerprint_class(
    rows: DataFrame, radius: int = 3, blocks: int = 6, column: str = "fingerprint"
) -> DataFrame:
    """Add `fingerprint_class`, the smallest fingerprint in each row's connected component.

    Components are defined by the same pairs as `find_near_fingerprint_pairs`, but the full pair
    list is never materialized. A null fingerprint gets a null class. All rows are preserved, and
    an existing `fingerprint_class` column is overwritten. `rows` is scanned twice.
    """
    entries, tasks = _table_entries(rows, radius, blocks, column)
    skewed = find_skewed_buckets(entries)
    edges = link_within_buckets(
        entries, skewed, partial(_is_within_radius, radius=radius), tasks
    )
    if not skewed.isEmpty():
        edges = _add_skewed_bucket_links(materialize(edges), radius)
    components = connected_components(edges.select("node", "other"))
    nested = rows.drop("fingerprint_class").select(
        F.col(column).alias("node"), F.struct("*").alias("row")
    )
    return with_root(nested, components).select(
        "row.*", F.col("root").alias("fingerprint_class")
    )


def _simhash(texts: pa.Array) -> np.ndarray:
    words = split_terms(texts)
    hashes = words.hashes()
    text_indices = lengths_to_parent_indices(words.counts)
    terms = distinct(hash_pairs(hashes, text_indices))
    capped_lengths = np.minimum(words.lengths[terms.examples], _MAX_WEIGHED_BYTES)
    weights = (np.frexp(np.bincount(terms.numbers))[1] * capped_lengths).astype(float)

    bin_offsets = text_indices[terms.examples] * 256
    votes = [
        np.bincount(bin_offsets + byte, weights, len(texts) * 256).reshape(-1, 256)
        @ _VOTES
        for byte in hashes[terms.examples].view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(np.hstack(votes) > 0, axis=1).view(np.int64).ravel()


def _add_skewed_bucket_links(bucket_results: DataFrame, radius: int) -> DataFrame:
    """Merge edges from `link_within_buckets` with matches in the skewed buckets it skipped."""
    edges = bucket_results.select("node", "other").dropna()
    members = filter_shared_buckets(bucket_results.select("bucket", "node").dropna())
    pivot_matches = members.filter(
        _hamming_distance(F.col("node"), F.col("pivot")) <= radius
    )
    groups = connected_components(edges.union(pivot_matches.select("node", "pivot")))
    cross_group_edges = compare_across_groups(
        with_root(members, groups),
        lambda tile: spanning_links(tile, _pairs_within_radius(tile, radius)),
        ("node", "other"),
    )
    return cross_group_edges.union(groups)


def _table_entries(
    rows: DataFrame, radius: int, blocks: int, column: str
) -> tuple[DataFrame, int]:
    """Return a (`node`, `bucket`) entry per distinct fingerprint and table, plus the task count.

    Each table is keyed by masking its selected blocks, equivalent to permuting them to the front.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"the radius must be below the number of blocks, which is at most {BITS}"
        )
    bounds = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(bounds)]
    masks = np.array(
        [sum(c) for c in combinations(block_masks, blocks - radius)], np.uint64
    )

    nodes = materialize(rows.select(F.col(column).alias("node")).dropna().distinct())
    # Sizing partitions by bytes would give a task millions of nodes, each exploded once per table.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(parallelism, nodes.count() * len(masks) // ENTRIES_PER_TASK)
    mask = F.explode(F.lit(masks.view(np.int64))).alias("mask")
    entries = nodes.repartition(tasks, "node").select("node", mask)
    bucket = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    return entries.select("node", bucket.alias("bucket")), tasks


def _pairs_within_radius(tile: Tile, radius: int) -> np.ndarray:
    return tile.open & _is_within_radius(
        tile.left["node"][:, None], tile.right["node"], radius
    )


def _is_within_radius(first: np.ndarray, second: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count((first ^ second).view(np.uint64)) <= radius


def _hamming_distance(first: Column, second: Column) -> Column:
    return F.bit_count(first.bitwiseXOR(second))

"""Near-duplicate detection using Order MinHash, verified by banded alignment.

A sketch holds the few shingles of a text with the smallest values under one hash function, in the
order they appear in the text. Repeated shingles are labelled with their occurrence number. Unlike
plain MinHash, this is sensitive to order and repetition, so texts that share a sketch tend to
have a small edit distance (Marçais et al., 2019). Candidate pairs are then verified by
word-level alignment.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.llm.alignment import edit_distances
from caselake.llm.arrays import (
    hash_pairs,
    matrix_to_lists,
    occurrence_numbers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)
from caselake.llm.buckets import (
    Tile,
    compare_across_groups,
    filter_first_collisions,
    pivot_pairs,
    filter_shared_buckets,
)
from caselake.llm.components import connected_components, with_root
from caselake.llm.tasks import add_columns_in_arrow
from caselake.llm.words import split_words, sanitize_text
from caselake.operators.lookup import materialize_lookup
from caselake.storage import materialize

_BITMAP_BITS = 2048
_BYTES_PER_PLACE = 1 << 14
_WORD_BATCH_SIZE = 1 << 19
_TAKEN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OrderMinHash:
    """Matches texts that share a sketch and have an edit similarity of at least `threshold`.

    Edit similarity is 1 - word edit distance / word count of the longer text. Words are split on
    ASCII whitespace and lowercased. Texts with a fraction J of their shingles in common, in the
    same order, share a sketch with probability 1 - (1 - J ** picks) ** sketches. With the
    defaults, this is 0.986 at J = 0.5 and above 0.999999 for J >= 0.71.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 3
    sketches: int = 32

    def sketch(self, texts: pa.Array) -> np.ndarray:
        """Return a row of sketch hashes per text. Short texts are padded to one shingle."""
        shingles, counts = self._shingles(*_word_hashes(texts))
        occurrence_hashes = _hash_occurrences(shingles, counts)
        starts = lengths_to_offsets(counts)[:-1]
        positions = np.arange(len(occurrence_hashes), dtype=np.uint32)
        sketches = np.empty((len(counts), self.sketches), np.uint64)
        for sketch_index, seed in enumerate(
            mix64(np.arange(self.sketches)) | np.uint64(1)
        ):
            # Store the position in the low 32 bits so the minimum rank also gives the argmin.
            ranks = occurrence_hashes * seed
            ranks.view(np.uint32)[::2] = positions
            selected = []
            for pick in range(self.picks):
                min_positions = np.minimum.reduceat(ranks, starts).astype(np.uint32)
                selected.append(np.where(pick < counts, min_positions, starts))
                ranks[selected[-1]] = _TAKEN
            key = np.full(len(counts), seed)
            for position in np.sort(selected, axis=0):
                key = hash_pairs(key, occurrence_hashes[position])
            sketches[:, sketch_index] = key
        return sketches.view(np.int64)

    def allowed_edits(self, max_lengths: np.ndarray) -> np.ndarray:
        return np.floor((1 - self.threshold) * max_lengths + 1e-9).astype(np.int64)

    def are_similar(
        self, left_texts: Sequence[bytes], right_texts: Sequence[bytes]
    ) -> np.ndarray:
        """Check which text pairs meet the threshold. Each text is packed 32-bit word hashes."""
        left, right = (
            (
                np.frombuffer(b"".join(side), np.int32),
                np.array([len(text) // 4 for text in side]),
            )
            for side in (left_texts, right_texts)
        )
        return (
            edit_distances(
                *left, *right, self.allowed_edits(np.maximum(left[1], right[1]))
            )
            >= 0
        )

    def _shingles(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        padded_lengths = np.maximum(lengths, self.shingle_words)
        offsets = lengths_to_offsets(padded_lengths)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], lengths)] = words
        shingles = padded
        for shift in range(1, self.shingle_words):
            shingles = hash_pairs(shingles[:-1], padded[shift:])
        counts = padded_lengths - self.shingle_words + 1
        return shingles[concat_ranges(offsets[:-1], counts)], counts


def near_duplicate_classes(
    documents: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `class_id`, `class_size` and `kept` flag for each row.

    A duplicate class is a connected component of matching rows, identified by its smallest id,
    nulls last. Exactly one row with that id is marked as kept per class, even if the row is
    duplicated. Null, empty and blank texts form a single class, and long texts are compared in
    full. Other columns are ignored, and empty input produces empty output.
    """
    rows = _assign_duplicate_classes(documents, minhash, id_column, text_column)
    classes = rows.groupBy("root").agg(
        _min_row_by_id("row"), F.count("*").alias("class_size")
    )
    return rows.join(materialize_lookup(classes), "root").select(
        F.col("id").alias(id_column),
        F.col("first.id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` marks as kept, with all their columns.

    If rows have the same id and text but differ in other columns, an arbitrary one is kept.
    """
    rows = _assign_duplicate_classes(documents, minhash, id_column, text_column)
    versions = rows.groupBy("root", "id", "digest").agg(
        (F.count("*") > 1).alias("repeated")
    )
    canonical = versions.groupBy("root").agg(_min_row_by_id("digest", "repeated"))
    canonical = materialize_lookup(
        canonical.select("first.id", "first.digest", "first.repeated")
    )

    keyed = documents.select(
        F.col(id_column).alias("own_id"),
        _digest(sanitize_text(text_column)).alias("own_digest"),
        F.struct("*").alias("document"),
    )
    is_canonical = F.col("own_id").eqNullSafe(F.col("id")) & (
        F.col("own_digest") == F.col("digest")
    )
    unique = keyed.join(canonical.filter(~F.col("repeated")), is_canonical, "left_semi")
    duplicated = keyed.join(canonical.filter("repeated"), is_canonical, "left_semi")
    return unique.union(duplicated.dropDuplicates(["own_digest"])).select("document.*")


def _assign_duplicate_classes(
    documents: DataFrame, minhash: OrderMinHash, id_column: str, text_column: str
) -> DataFrame:
    """Return (`row`, `id`, `digest`, `root`) per row. Rows in the same class share a `root`."""
    text = sanitize_text(text_column)
    texts = documents.select(
        F.col(id_column).alias("id"), text.alias("text"), _digest(text).alias("digest")
    )

    def compute_sketches(batch: pa.RecordBatch) -> dict:
        return {"sketches": matrix_to_lists(minhash.sketch(batch["text"]))}

    sketched = add_columns_in_arrow(
        texts,
        {"text": F.col("text")},
        "sketches array<long>",
        compute_sketches,
        1 << 19,
    )
    size_weight = 1 + F.floor(F.octet_length("text") / _BYTES_PER_PLACE)
    numbered = sketched.withColumns(
        {"bulk": size_weight, "row": F.monotonically_increasing_id()}
    )
    rows = materialize(numbered.drop("text"))

    # Collapse exact duplicates into one node so they never collide in a bucket.
    nodes = materialize_lookup(rows.groupBy("digest").agg(F.min("row").alias("node")))
    deduplicated = rows.withColumnRenamed("row", "node").join(
        nodes, "node", "left_semi"
    )
    entries = deduplicated.select(
        "node", "bulk", F.posexplode("sketches").alias("table", "bucket")
    )
    members = filter_shared_buckets(entries)
    candidates = materialize_lookup(
        members.select("node").distinct().join(nodes, "node")
    )
    features = materialize(
        _build_word_features(
            texts.join(candidates, "digest").select("node", "text"), minhash
        )
    )

    groups = connected_components(_similar_to_pivots(members, features, minhash))
    cross_group_edges = compare_across_groups(
        with_root(members, groups),
        lambda tile: _link_groups(tile, minhash),
        ("node", "other"),
        payloads=features,
        bulk=F.col("bulk"),
    )
    components = connected_components(cross_group_edges.union(groups))
    return with_root(rows.join(nodes, "digest"), components).select(
        "row", "id", "digest", "root"
    )


def _build_word_features(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Compute each node's hashed `words`, word count, word `bitmap` and `sketches`."""

    def compute_features(batch: pa.RecordBatch) -> dict:
        words, lengths = _word_hashes(batch["text"])
        bits = np.zeros((len(lengths), _BITMAP_BITS), bool)
        bits[
            lengths_to_parent_indices(lengths),
            _hash_occurrences(words, lengths) % _BITMAP_BITS,
        ] = True
        return {
            "words": [
                *map(bytes, np.split(words.astype(np.int32), np.cumsum(lengths)[:-1]))
            ],
            "n_words": lengths,
            "bitmap": matrix_to_lists(np.packbits(bits, axis=1).view(np.int64)),
            "sketches": matrix_to_lists(minhash.sketch(batch["text"])),
        }

    schema = "words binary, n_words long, bitmap array<long>, sketches array<long>"
    deduplicated = texts.dropDuplicates(["node"])
    return add_columns_in_arrow(
        deduplicated, {"text": F.col("text")}, schema, compute_features
    ).drop("text")


def _similar_to_pivots(
    members: DataFrame, features: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    def verify_pairs(batch: pa.RecordBatch) -> dict:
        return {"similar": minhash.are_similar(*batch.to_pydict().values())}

    sequences = features.select("node", "words")
    with_pivots = pivot_pairs(members).join(
        sequences.toDF("pivot", "pivot_words"), "pivot"
    )
    inputs = {name: F.col(name) for name in ("words", "pivot_words")}
    pairs = with_pivots.join(sequences, "node")
    aligned = add_columns_in_arrow(
        pairs, inputs, "similar boolean", verify_pairs, 8 * _WORD_BATCH_SIZE
    )
    return aligned.filter("similar").select("node", "pivot")


def _link_groups(tile: Tile, minhash: OrderMinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of edges connecting the groups in a tile that share a similar pair.

    Each group's best candidate pair is verified first, followed by progressively larger batches.
    Once two groups are connected, their remaining pairs are skipped.
    """
    rows, columns = _find_candidate_pairs(tile, minhash)
    left_roots = tile.left["root"].copy()
    right_roots = tile.right["root"].copy()
    edges, pair_limit = [], 1
    while len(rows):
        ranks = np.minimum(
            occurrence_numbers(left_roots[rows]),
            occurrence_numbers(right_roots[columns]),
        )
        batch = np.flatnonzero(ranks < pair_limit)
        batch = batch[
            : 1
            + np.searchsorted(
                np.cumsum(tile.left["n_words"][rows[batch]]), _WORD_BATCH_SIZE
            )
        ]
        sequences = tile.left["words"][rows[batch]], tile.right["words"][columns[batch]]
        for pair in batch[minhash.are_similar(*sequences)]:
            low, high = sorted((left_roots[rows[pair]], right_roots[columns[pair]]))
            if low != high:
                left_roots[left_roots == high] = right_roots[right_roots == high] = low
                edges.append((high, low))
        is_pending = left_roots[rows] != right_roots[columns]
        is_pending[batch] = False
        rows, columns, pair_limit = (
            rows[is_pending],
            columns[is_pending],
            min(8 * pair_limit, len(rows)),
        )
    return tuple(np.array(edges, np.int64).reshape(-1, 2).T)


def _find_candidate_pairs(
    tile: Tile, minhash: OrderMinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of pending pairs that pass the bitmap filter, best first.

    The number of words two texts share is at most the number of common bitmap bits plus the words
    lost to bit collisions. Each remaining word of the longer text costs one edit, which gives a
    lower bound on the edit distance.
    """
    left, right = (
        np.unpackbits(side["bitmap"].view(np.uint8), axis=1).astype(np.float32)
        for side in (tile.left, tile.right)
    )
    left_lengths = tile.left["n_words"]
    right_lengths = tile.right["n_words"]
    collisions = np.minimum.outer(
        left_lengths - left.sum(axis=1), right_lengths - right.sum(axis=1)
    )
    max_lengths = np.maximum.outer(left_lengths, right_lengths)
    slack = (
        collisions + left @ right.T - (max_lengths - minhash.allowed_edits(max_lengths))
    )
    rows, columns = np.nonzero(
        filter_first_collisions(tile, tile.open & (slack >= 0), "sketches")
    )
    order = np.argsort(-slack[rows, columns], kind="stable")
    return rows[order], columns[order]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.utf8_lower(texts))
    return words.hashes(), words.counts


def _hash_occurrences(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each value together with its zero-based occurrence number within its text."""
    return hash_pairs(
        hashes,
        occurrence_numbers(hash_pairs(hashes, lengths_to_parent_indices(lengths))),
    )


def _digest(text: Column) -> Column:
    """Return the text's SHA-256 digest, truncated to 128 bits."""
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))


def _min_row_by_id(*columns: str) -> Column:
    """Aggregate to the group's smallest id (nulls last) and the given columns from that row."""
    return F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", *columns)).alias(
        "first"
    )

"""Find near-duplicate embeddings using learned binary codes and multi-index hashing.

Each code is split into substrings, with one hash table per substring. Codes whose Hamming distance
is less than the number of tables are guaranteed to collide, and slightly more distant codes almost
always do. Each candidate pair is verified by the exact cosine similarity of its original vectors.

Dense clusters are processed in linear time. Identical vectors collapse into one weighted node.
Vectors within half the threshold angle of a common pivot form a clique, so their links are counted
without pairwise comparison.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.llm.arrays import lists_to_matrix, matrix_to_lists
from caselake.llm.buckets import (
    Tile,
    compare_across_groups,
    filter_first_collisions,
    pivot_pairs,
    filter_shared_buckets,
    spanning_links,
)
from caselake.llm.components import connected_components, with_root
from caselake.llm.quantization import Quantizer, fit_quantizer, l2_normalize_rows
from caselake.llm.tasks import add_columns_in_arrow
from caselake.operators.lookup import materialize_lookup
from caselake.storage import materialize


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.98,
    max_tables: int = 48,
    sample_size: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold` and assign each row a component.

    Returns the id, `n_links` (number of other directly linked rows), `component_id` (smallest id
    in the connected component) and `kept` (whether that is the row's own id). If `label_column` is
    set, only rows with the same label are compared. The quantizer is fitted on `sample_size`
    distinct vectors, but every row is indexed. A pair exactly at the threshold is found with
    probability `recall`, and more similar pairs with higher probability. Raising `max_tables`
    allows longer substrings, which keeps buckets smaller on large inputs.

    A row gets no links if its id, label or vector is null, or if its vector is empty, all zeros,
    or contains a null or non-finite element. Vectors of different lengths are not compared.
    Duplicate rows link to each other and get the same result. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        (F.col(label_column) if label_column else F.lit(0)).alias("label"),
        F.col(vector_column).alias("vector"),
    )
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("label", "vector")), 256))
    rows = rows.withColumn("digest", F.when(_is_comparable(), content_hash))
    nodes = materialize(
        rows.filter(_is_comparable())
        .groupBy("digest")
        .agg(
            F.min("id").alias("smallest_id"),
            F.count("*").alias("copies"),
            F.first("label").alias("label"),
            F.first("vector").alias("vector"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    quantizer = _fit_quantizer_on_sample(
        nodes, threshold, recall, max_tables, sample_size
    )
    encoded = materialize(_with_code(nodes.drop("digest", "smallest_id"), quantizer))
    entries = encoded.select("*", F.posexplode("code").alias("table", "substring"))
    bucket = F.xxhash64("scope", "table", "substring").alias("bucket")
    members = filter_shared_buckets(entries.select("node", "table", bucket))

    cliques = _assign_cliques(pivot_pairs(members), encoded, threshold)
    matches = materialize(
        compare_across_groups(
            with_root(members, cliques),
            lambda tile: _rerank(tile, threshold),
            ("node", "other", "links"),
            payloads=encoded,
        )
    )
    components = connected_components(matches.select("node", "other").union(cliques))
    annotated = rows.join(
        _summarize_nodes(nodes, cliques, matches, components), "digest", "left"
    )
    component_id = F.coalesce("component_id", "id")
    return annotated.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _is_comparable() -> Column:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("vector", lambda value: value != 0)
    return (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & F.coalesce(is_valid, F.lit(False))
    )


def _fit_quantizer_on_sample(
    nodes: DataFrame, threshold: float, recall: float, max_tables: int, sample_size: int
) -> Quantizer:
    vectors = (
        nodes.orderBy("digest").limit(sample_size).select("vector").toArrow()["vector"]
    )
    sample = (
        l2_normalize_rows(lists_to_matrix(vectors.combine_chunks()))
        if len(vectors)
        else np.eye(2)
    )
    # Allow eight times as many buckets as vectors so that unrelated vectors rarely collide.
    max_width = nodes.count().bit_length() + 3
    return fit_quantizer(sample, threshold, recall, max_width, max_tables)


def _with_code(nodes: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Add the binary `code` and replace `label` with `scope`, the blocking key for comparisons."""
    broadcast_quantizer = nodes.sparkSession.sparkContext.broadcast(quantizer)

    def quantize(batch: pa.RecordBatch) -> dict:
        vectors = l2_normalize_rows(lists_to_matrix(batch["vector"]))
        return {"code": matrix_to_lists(broadcast_quantizer.value.substrings(vectors))}

    scoped = nodes.withColumn("scope", F.xxhash64("label", F.size("vector"))).drop(
        "label"
    )
    return add_columns_in_arrow(
        scoped, {"vector": F.col("vector")}, "code array<long>", quantize
    )


def _assign_cliques(
    pairs: DataFrame, encoded: DataFrame, threshold: float
) -> DataFrame:
    """Map each `node` to a `root`: its smallest pivot within half the threshold angle, if any."""

    def compute_cosine(batch: pa.RecordBatch) -> dict:
        width = max(col.value_lengths().to_numpy().max() for col in batch.columns)
        left, right = (
            l2_normalize_rows(lists_to_matrix(col, width)) for col in batch.columns
        )
        return {"cosine": (left * right).sum(axis=1)}

    vectors = encoded.select("node", "scope", "vector")
    pivot_vectors = vectors.toDF("pivot", "scope", "centre")
    vector_pairs = pairs.join(pivot_vectors, "pivot").join(vectors, ["node", "scope"])
    inputs = {"own": F.col("vector"), "centre": F.col("centre")}
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    return materialize_lookup(
        add_columns_in_arrow(vector_pairs, inputs, "cosine double", compute_cosine)
        .filter(F.col("cosine") >= half_angle_cosine)
        .groupBy("node")
        .agg(F.min("pivot").alias("root"))
    )


def _rerank(tile: Tile, threshold: float) -> tuple[np.ndarray, ...]:
    """Return a tile's link counts as (node, node, count) and spanning edges as (node, other, 0)."""
    left, right = tile.left, tile.right
    cosines = l2_normalize_rows(left["vector"]) @ l2_normalize_rows(right["vector"]).T
    matches = (
        tile.open & (cosines >= threshold) & (left["scope"][:, None] == right["scope"])
    )
    matches = filter_first_collisions(tile, matches, "code")
    if not matches.any():
        return (left["node"][:0],) * 3

    members = np.append(left["node"], right["node"])
    link_counts = np.append(matches @ right["copies"], left["copies"] @ matches)
    members = members[link_counts > 0]
    link_counts = link_counts[link_counts > 0]
    nodes, roots = spanning_links(tile, matches)
    return (
        np.append(members, nodes),
        np.append(members, roots),
        np.append(link_counts, 0 * nodes),
    )


def _summarize_nodes(
    nodes: DataFrame, cliques: DataFrame, matches: DataFrame, components: DataFrame
) -> DataFrame:
    """Return (`digest`, `n_links`, `component_id`) for each distinct vector."""
    with_clique = with_root(nodes, cliques).withColumnRenamed("root", "clique")
    clustered = with_root(with_clique, components)
    sizes = materialize_lookup(
        with_clique.groupBy("clique").agg(F.sum("copies").alias("clique_size"))
    )
    component_ids = materialize_lookup(
        clustered.groupBy("root").agg(F.min("smallest_id").alias("component_id"))
    )
    cross_clique_counts = matches.groupBy("node").agg(
        F.sum("links").alias("links_beyond")
    )
    n_links = F.col("clique_size") - 1 + F.coalesce("links_beyond", F.lit(0))
    return materialize_lookup(
        clustered.join(sizes, "clique")
        .join(component_ids, "root")
        .join(cross_clique_counts, "node", "left")
        .select("digest", n_links.alias("n_links"), "component_id")
    )

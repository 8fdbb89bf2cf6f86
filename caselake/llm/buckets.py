"""Compare nodes that share a hash bucket without materializing all candidate pairs.

A large bucket is almost always a single group of near-duplicates, so each member is first compared
with one pivot per bucket. This assigns most members to a group in linear time. The remaining
cross-group pairs are compared in bounded-size tiles distributed across the cluster, skipping pairs
within the bucket's largest group. Buckets are never truncated.

When the match predicate depends only on node values, non-skewed buckets need no pivots or tiles:
they are compared in vectorized batches of thousands after a single shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.llm.arrays import lists_to_matrix, run_start_mask
from caselake.llm.tasks import distribute_package
from caselake.operators.lookup import materialize_lookup
from caselake.storage import materialize

TILE_SIDE = 256

_TILE = ("bucket", "tile_row", "tile_column")
_SAMPLES_PER_TILE_SIDE = 8

type Side = dict[str, np.ndarray]


@dataclass(frozen=True)
class Tile:
    """Two columnar subsets of a bucket's members, with a mask (`open`) of the pairs to compare."""

    left: Side
    right: Side
    open: np.ndarray


def filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Materialize the (`bucket`, `node`, ...) entries of multi-member buckets, adding `pivot`."""
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    return materialize(entries.join(materialize_lookup(shared_buckets), "bucket"))


def find_skewed_buckets(entries: DataFrame) -> DataFrame:
    """Return a lookup of buckets with roughly TILE_SIDE or more nodes, estimated by sampling."""
    sample_key = F.pmod(F.xxhash64("node"), max(TILE_SIDE // _SAMPLES_PER_TILE_SIDE, 1))
    sizes = entries.filter(sample_key == 0).groupBy("bucket").count()
    return materialize_lookup(
        sizes.filter(F.col("count") >= _SAMPLES_PER_TILE_SIDE).select("bucket")
    )


def link_within_buckets(
    entries: DataFrame,
    skewed_buckets: DataFrame,
    is_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
    tasks: int,
) -> DataFrame:
    """Return (`node`, `other`) edges with the same connectivity as the pairs `is_match` accepts.

    All pairs in a bucket are compared in one task, producing fewer edges than entries. Entries in
    `skewed_buckets` are passed through for tiled comparison, as rows with `bucket` set instead of
    `other`.
    """
    distribute_package(entries.sparkSession)
    names = ["node", "other", "bucket"]

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches, ["bucket"]):
            buckets = batch["bucket"].to_numpy()
            nodes = batch["node"].to_numpy()
            has_next = np.append(buckets[1:] == buckets[:-1], False)
            left = np.flatnonzero(has_next)
            offset = 1
            pairs = []
            while len(left):
                matched = left[is_match(nodes[left], nodes[left + offset])]
                pairs.append(np.stack([matched, matched + offset]))
                left = left[has_next[left + offset]]
                offset = offset + 1
            if pairs:
                edges = _build_star_edges(nodes, np.hstack(pairs))
                yield pa.record_batch(
                    [*edges, pa.nulls(len(edges[0]), pa.int64())], names
                )
            if len(skewed_rows := batch.drop_null()):
                nulls = pa.nulls(len(skewed_rows), pa.int64())
                yield pa.record_batch(
                    [skewed_rows["node"], nulls, skewed_rows["crowd"]], names
                )

    # Salt skewed buckets by node so that their entries do not all land in one task.
    salted_bucket = F.when(F.col("crowd").isNotNull(), F.xxhash64("bucket", "node"))
    return (
        entries.join(
            skewed_buckets.toDF("crowd"), F.col("bucket") == F.col("crowd"), "left"
        )
        .select("node", F.coalesce(salted_bucket, "bucket").alias("bucket"), "crowd")
        .repartition(tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(link_partition, ", ".join(f"{name} long" for name in names))
    )


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct (`node`, `pivot`) pairs, excluding self-pairs."""
    return (
        members.select("node", "pivot")
        .filter(F.col("node") != F.col("pivot"))
        .distinct()
    )


def compare_across_groups(
    members: DataFrame,
    compare: Callable[[Tile], tuple[np.ndarray, ...]],
    names: tuple[str, ...],
    payloads: DataFrame | None = None,
    bulk: Column | None = None,
) -> DataFrame:
    """Apply `compare` to every pair that shares a bucket but not a `root`, once per shared bucket.

    `members` has `bucket`, `node` and `root` columns; `payloads` adds columns joined on `node`.
    `bulk` is the number of tile slots a member occupies (default 1). The arrays returned by
    `compare` become the integer output columns listed in `names`.
    """
    distribute_package(members.sparkSession)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            results = zip(*map(compare, _iter_tiles(batch)), strict=True)
            if columns := [
                np.concatenate(chunks, dtype=np.int64) for chunks in results
            ]:
                yield pa.record_batch(columns, names=list(names))

    tiled = _partition_into_tiles(members, F.lit(1) if bulk is None else bulk)
    if payloads is not None:
        tiled = tiled.join(payloads, "node")
    return (
        tiled.repartition(*_TILE)
        .sortWithinPartitions(*_TILE, "strip")
        .mapInArrow(compare_partition, ", ".join(f"{name} long" for name in names))
    )


def filter_first_collisions(tile: Tile, mask: np.ndarray, keys: str) -> np.ndarray:
    """Restrict `mask` to pairs that do not collide in any hash table before this tile's `table`.

    `keys` names the payload column that holds a member's key for each table.
    """
    for table in range(tile.left["table"][0]):
        if not mask.any():
            break
        mask = mask & (tile.left[keys][:, table, None] != tile.right[keys][:, table])
    return mask


def spanning_links(tile: Tile, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the matched pairs to at most one edge per member, preserving connectivity."""
    sentinel = np.iinfo(np.int64).max
    left = tile.left["node"]
    right = tile.right["node"]
    left_roots = left
    while True:
        right_roots = np.where(matches, left_roots[:, None], sentinel).min(axis=0)
        new_roots = np.minimum(
            left_roots, np.where(matches, right_roots, sentinel).min(axis=1)
        )
        if (new_roots == left_roots).all():
            break
        left_roots = new_roots
    nodes = np.append(left, right)
    roots = np.append(left_roots, right_roots)
    is_edge = (roots != sentinel) & (roots != nodes)
    return nodes[is_edge], roots[is_edge]


def _partition_into_tiles(members: DataFrame, bulk: Column) -> DataFrame:
    """Hash-partition each bucket into strips, largest group last, and pair strips into tiles."""
    largest = F.max(F.struct("places", "root"))
    outer_size = F.sum("places") - largest["places"]
    inner_size = largest["places"]
    fits_one_tile = F.sum("places") <= TILE_SIDE
    layouts = (
        members.groupBy("bucket", "root")
        .agg(F.sum(F.least(bulk, F.lit(TILE_SIDE))).alias("places"))
        .groupBy("bucket")
        .agg(
            largest["root"].alias("largest"),
            F.ceil(outer_size / TILE_SIDE).alias("outer"),
            F.when(fits_one_tile, 0)
            .otherwise(F.ceil(inner_size / TILE_SIDE))
            .alias("inner"),
        )
        .filter(F.col("outer") > 0)
    )
    outer, inner, strip, partner = map(F.col, ("outer", "inner", "strip", "partner"))
    is_inner = (F.col("root") == F.col("largest")) & (inner > 0)
    node_hash = F.xxhash64("node")
    strip_id = F.when(is_inner, outer + F.pmod(node_hash, inner)).otherwise(
        F.pmod(node_hash, outer)
    )
    partners = F.sequence(
        F.lit(0), F.when(is_inner, outer).otherwise(outer + inner) - 1
    )
    return (
        members.join(materialize_lookup(layouts), "bucket")
        .select(
            *members.columns,
            strip_id.alias("strip"),
            F.explode(partners).alias("partner"),
        )
        .withColumn("tile_row", F.least(strip, partner))
        .withColumn("tile_column", F.greatest(strip, partner))
        .drop("partner", "pivot")
    )


def _build_star_edges(nodes: np.ndarray, pairs: np.ndarray) -> list[np.ndarray]:
    """Link each node to its component's minimum, given a 2 x N array of indices into `nodes`."""
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(node_ids))
    edges = inverse[pairs]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, np.maximum(*edges), np.minimum(*edges))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    is_edge = node_ids[roots] != node_ids
    return [node_ids[is_edge], node_ids[roots[is_edge]]]


def _tile_starts(rows: pa.RecordBatch, keys: Sequence[str] = _TILE) -> np.ndarray:
    return np.flatnonzero(
        np.any([run_start_mask(rows[name].to_numpy()) for name in keys], axis=0)
    )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str] = _TILE
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = _tile_starts(rows, keys).max(initial=0)
        yield rows.slice(0, last_start)
        pending = [rows.slice(last_start)]
    yield from pending


def _iter_tiles(rows: pa.RecordBatch) -> Iterator[Tile]:
    columns = {
        name: (
            lists_to_matrix(column)
            if pa.types.is_list(column.type)
            else np.asarray(column)
        )
        for name, column in zip(rows.column_names, rows.columns, strict=True)
    }
    _, tile_rows, tile_columns, strips = (
        columns.pop(name) for name in (*_TILE, "strip")
    )
    for start, stop in pairwise([*_tile_starts(rows), len(rows)]):
        split = start + np.count_nonzero(strips[start:stop] == tile_rows[start])
        left = {name: values[start:split] for name, values in columns.items()}
        if tile_rows[start] == tile_columns[start]:
            tile = Tile(left, left, left["root"][:, None] < left["root"])
        else:
            right = {name: values[split:stop] for name, values in columns.items()}
            tile = Tile(left, right, left["root"][:, None] != right["root"])
        if tile.open.any():
            yield tile

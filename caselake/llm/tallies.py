"""Compute corpus-wide sums per key and return them to the document blocks containing each key.

This is equivalent to a group-by followed by a join, for keys so numerous and small that shuffling
one row per key would cost several times the corpus size. Instead, each block sorts its distinct
64-bit keys and sends each shard its key range as one packed request row. The shard aggregates the
requests and responds in request key order, so keys are not shuffled back. Keys are hashes and
appear at most once per block, so frequent keys do not skew the shards.

With very many shards, the packed rows would be tiny. Each block therefore sends requests to at
most MAX_FANOUT shards, which merge them and forward narrower key ranges to the next hop.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caselake.llm.arrays import distinct, lengths_to_offsets

MAX_FANOUT = 1024
QUESTIONS = (
    "block long, shard long, size long, keys array<binary>, amounts array<binary>"
)

_ANSWERS = (
    "block long, shard long, size long, sums array<binary>, claims array<binary>, "
    "total long, held_keys long"
)


@dataclass(frozen=True)
class Tallies:
    """A butterfly network: each hop replaces one digit of the sender id with a digit of the key."""

    fanout: int
    hops: int
    partitions: int
    hop: int = 0

    @classmethod
    def among(cls, n_blocks: int, n_partitions: int) -> "Tallies":
        hops = max(math.ceil(math.log(n_blocks, MAX_FANOUT)), 1)
        fanout = math.ceil(n_blocks ** (1 / hops))
        return cls(fanout + (fanout**hops < n_blocks), hops, n_partitions)

    def ask(self, block: int, keys: np.ndarray, amounts: np.ndarray) -> pa.Table:
        """Build a block's request rows, in the QUESTIONS schema, from its sorted keys.

        `amounts` has one row per key. Each of the block's shards gets a request, even an empty
        one, because the responses also carry the totals.
        """
        stride = self.fanout**self.hop
        digits = ((keys >> 32) * (stride * self.fanout) >> 32) % self.fanout
        first_shard = block - block // stride % self.fanout * stride
        offsets = np.searchsorted(digits.view(np.int64), np.arange(self.fanout + 1))
        requests = [
            {
                "block": block,
                "shard": first_shard + stride * digit,
                "size": stop - start,
                "keys": _pack(np.diff(keys[start:stop], prepend=np.uint64(0))[:, None]),
                "amounts": _pack(amounts[start:stop]),
            }
            for digit, (start, stop) in enumerate(pairwise(offsets))
        ]
        return pa.Table.from_pylist(requests)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one response per request, for `read_sums`, `read_claims` and `read_totals`.

        A key is present in a block if its first amount there is positive. Exactly one such block
        claims ownership of the key.
        """
        next_hop = replace(self, hop=self.hop + 1)

        def aggregate_requests(shard_requests: pa.Table) -> pa.Table:
            shard = _Shard(shard_requests)
            first_sums = shard.sums[:, 0]
            return shard.reply(
                shard.sums,
                first_sums > 0,
                first_sums.sum(),
                np.count_nonzero(first_sums),
            )

        def forward_requests(shard_requests: pa.Table) -> pa.Table:
            shard = _Shard(shard_requests)
            return next_hop.ask(
                shard_requests["shard"][0].as_py(), shard.keys.values, shard.sums
            )

        def relay_responses(shard_requests: pa.Table, responses: pa.Table) -> pa.Table:
            sums = read_sums(responses)
            is_claimed = read_claims(responses)
            return _Shard(shard_requests).reply(
                sums, is_claimed, *read_totals(responses)
            )

        by_shard = requests.repartition(self.partitions, "shard").groupBy("shard")
        if next_hop.hop == self.hops:
            return by_shard.applyInArrow(aggregate_requests, _ANSWERS)
        next_hop_responses = next_hop.answer(
            by_shard.applyInArrow(forward_requests, QUESTIONS)
        )
        by_sender = next_hop_responses.repartition(self.partitions, "block").groupBy(
            "block"
        )
        return by_shard.cogroup(by_sender).applyInArrow(relay_responses, _ANSWERS)


def read_sums(responses: pa.Table) -> np.ndarray:
    """Return the amounts summed across all blocks for each of one block's keys."""
    return _unpack_all(responses, "sums").view(np.int64)


def read_claims(responses: pa.Table) -> np.ndarray:
    """Return a boolean mask over one block's keys, marking those the block owns."""
    return _unpack_all(responses, "claims")[:, 0] > 0


def read_totals(responses: pa.Table) -> tuple[int, int]:
    """Read the global sum of first amounts and count of present keys from one block's responses."""
    return sum(responses["total"].to_pylist()), sum(responses["held_keys"].to_pylist())


class _Shard:
    """One shard's requests, aggregated into distinct `keys` and their `sums`."""

    def __init__(self, requests: pa.Table):
        # Sort so that key ownership is deterministic across task retries.
        self._questions = requests.sort_by("block")
        rows = self._questions.to_pylist()
        keys = [_unpack(row["keys"], row["size"]).cumsum() for row in rows]
        amounts = [_unpack(row["amounts"], row["size"]) for row in rows]
        self.keys = distinct(np.concatenate(keys))
        self._amounts = np.concatenate(amounts).view(np.int64)
        sums = [np.bincount(self.keys.numbers, column) for column in self._amounts.T]
        self.sums = np.column_stack(sums).astype(np.int64)

    def reply(
        self, sums: np.ndarray, is_claimed: np.ndarray, total: int, held_keys: int
    ) -> pa.Table:
        key_indices = self.keys.numbers
        sizes = self._questions["size"].to_numpy()
        owners = np.full(len(sums), len(key_indices))
        candidates = np.flatnonzero((self._amounts[:, 0] > 0) & is_claimed[key_indices])
        np.minimum.at(owners, key_indices[candidates], candidates)

        claims = (owners[key_indices] == np.arange(len(key_indices))).astype(np.int64)
        spans = [slice(*bounds) for bounds in pairwise(lengths_to_offsets(sizes))]
        return pa.table(
            {
                **{name: self._questions[name] for name in ("block", "shard", "size")},
                "sums": [_pack(sums[key_indices[span]]) for span in spans],
                "claims": [_pack(claims[span, None]) for span in spans],
                "total": np.full(len(sizes), total),
                "held_keys": np.full(len(sizes), held_keys),
            }
        )


def _pack(matrix: np.ndarray) -> list[bytes]:
    """Compress each byte plane of 64-bit columns separately, as most are all or mostly zeros."""
    codec = pa.Codec("zstd", 1)
    planes = np.ascontiguousarray(np.ascontiguousarray(matrix).view(np.uint8).T)
    return [
        codec.compress(plane, asbytes=True) if plane.any() else b"" for plane in planes
    ]


def _unpack_all(responses: pa.Table, column: str) -> np.ndarray:
    rows = responses.sort_by("shard").select([column, "size"]).to_pylist()
    return np.concatenate([_unpack(row[column], row["size"]) for row in rows])


def _unpack(planes: list[bytes], size: int) -> np.ndarray:
    codec = pa.Codec("zstd")
    matrix = np.zeros((size, len(planes)), np.uint8)
    for position, plane in enumerate(planes):
        if plane:
            matrix[:, position] = np.frombuffer(codec.decompress(plane, size), np.uint8)
    return matrix.view(np.uint64)

"""Prepare lookup tables for joins with larger tables that may have skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caselake.storage import Location, materialize, create_scratch_folder

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

# Disable compression and dictionary encoding so that file size reflects the actual data size.
_PLAIN_PARQUET = {"compression": "none", "parquet.enable.dictionary": "false"}
_FILTER_WORDS = 1 << 20


def materialize_lookup(table: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a table (in scratch space by default) and add a broadcast hint if it is small.

    Larger tables use a shuffle join but still benefit from materialization: adaptive query
    execution only splits a skewed key if there is no aggregate between the shuffle and the join.
    """
    path = path or f"{create_scratch_folder(table.sparkSession)}/lookup"
    table.write.options(**_PLAIN_PARQUET).parquet(path)
    return read_lookup(table.sparkSession, path, table.schema)


def read_lookup(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by `materialize_lookup`, with a broadcast hint if it fits the limit."""
    lookup = spark.read.load(path, "parquet", schema)
    return (
        F.broadcast(lookup)
        if Location(spark, path).size() <= BROADCAST_LIMIT_BYTES
        else lookup
    )


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `rows`."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class SparseLookup:
    """A lookup table for joins with a low match rate.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only rows that pass the filter are shuffled. The filter has a fixed size; adding keys raises
    the false positive rate but does not affect the result.
    """

    table: DataFrame
    keys: Sequence[str]
    bloom_filter: DataFrame | None

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "SparseLookup":
        path = f"{create_scratch_folder(table.sparkSession)}/lookup"
        lookup = materialize_lookup(table, path)
        if Location(table.sparkSession, path).size() <= BROADCAST_LIMIT_BYTES:
            return cls(lookup, keys, None)
        word_index, bitmask = _bloom_filter_position(lookup.schema, keys)
        bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        return cls(lookup, keys, F.broadcast(materialize(bloom_filter)))

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Run a null-safe 'left', 'left_semi' or 'left_anti' join. `rows` may be scanned twice."""
        if self.bloom_filter is None:
            return join_null_safe(rows, self.table, self.keys, how)
        word_index, bitmask = _bloom_filter_position(self.table.schema, self.keys)
        might_match = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(bitmask) == bitmask
        )
        candidates = rows.join(self.bloom_filter, might_match, "left_semi")
        joined = join_null_safe(candidates, self.table, self.keys, how)
        if how == "left_semi":
            return joined
        unmatched = rows.join(self.bloom_filter, might_match, "left_anti")
        return joined.unionByName(unmatched, allowMissingColumns=True)


def with_group_totals(
    counts: DataFrame, keys: Sequence[str], **sum_columns: str
) -> DataFrame:
    """Add per-key totals to aggregated rows. `sum_columns` maps output names to input columns.

    Unlike a window, this does not move all rows for a key to one task. It scans `counts` twice, so
    materialize it first if Spark cannot reuse its shuffle, for example after an unpivot.
    """
    sums = (F.sum(column).alias(name) for name, column in sum_columns.items())
    return join_null_safe(counts, counts.groupBy(*keys).agg(*sums), keys)


def _bloom_filter_position(
    schema: StructType, keys: Sequence[str]
) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit Bloom filter word and the mask of its three bits."""
    key_hash = F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))
    bit_positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return F.pmod(key_hash, _FILTER_WORDS), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )

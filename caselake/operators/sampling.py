"""Deterministic train/test splits and sampling.

Pseudorandom values come from hashing a key with a seed. Unlike a seeded random generator, this is
independent of partitioning and row order, so a retried task samples the same rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.columns import ColumnLike, as_column
from caselake.operators.cases import current_cases
from caselake.operators.lookup import join_null_safe
from caselake.records import DEPARTMENT

DEFAULT_SEED = 42
TRAIN_FRACTION = 0.8
TRAIN = "train"
TEST = "test"


def uniform(*keys: ColumnLike, seed: int = DEFAULT_SEED) -> Column:
    """Hash the keys and seed to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def random_split(
    *keys: ColumnLike, seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_FRACTION
) -> Column:
    """Assign each row to 'train' or 'test'. Rows with equal keys get the same split."""
    return F.when(uniform(*keys, seed=seed) < train_fraction, TRAIN).otherwise(TEST)


def portable_split(
    key: ColumnLike, seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_FRACTION
) -> Column:
    """Assign a train/test split that any tool with MD5 can reproduce. Null keys go to 'train'.

    The first four hexadecimal digits of md5('<seed>:<key>') are compared with the threshold
    `train_fraction * 65_536`, which is 'cccd' for 80%.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 4), 16, 10).cast("int")
    return F.when(bucket >= train_fraction * 65_536, TEST).otherwise(TRAIN)


def stratified_cases(
    trusted: DataFrame, per_stratum: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample current cases stratified by department and status, and add sampling weights.

    Spark pushes the rank limit below the shuffle (for limits up to 1,000 by default), so each
    task shuffles only its top `per_stratum` cases for each stratum.
    """
    stratum_keys = [DEPARTMENT, "estado"]
    cases = current_cases(trusted, *stratum_keys, "edad")
    sampling_window = Window.partitionBy(*stratum_keys).orderBy(
        uniform("case_id", seed=seed), "case_id"
    )
    sampled = cases.withColumn("draw_no", F.row_number().over(sampling_window)).filter(
        F.col("draw_no") <= per_stratum
    )
    stratum_sizes = cases.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_cases")
    )
    weight = F.col("stratum_cases") / F.least("stratum_cases", F.lit(per_stratum))
    return join_null_safe(sampled, stratum_sizes, stratum_keys, "inner").select(
        *stratum_keys,
        "draw_no",
        "case_id",
        "edad",
        "stratum_cases",
        weight.alias("weight"),
    )

"""Score texts with an n-gram language model represented as a weighted backoff automaton.

The model is unpruned, so the automaton grows with the corpus and is never held on one machine.
Instead, documents are partitioned into bounded-size blocks. Each block fetches corpus-wide counts
for only the n-grams it contains, builds that part of the automaton, and uses it to score its
texts. Block contents depend only on the input rows, so any task is safe to retry.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from caselake.llm.arrays import DistinctValues
from caselake.llm.backoff import BackoffAutomaton, Tape
from caselake.llm.tallies import QUESTIONS, Tallies, read_claims, read_sums, read_totals
from caselake.llm.tasks import map_slices
from caselake.llm.words import compress_texts, sanitize_text, decompress_texts
from caselake.operators.lookup import materialize_lookup
from caselake.storage import materialize

_ROW_OVERHEAD_BYTES = 64
_BLOCKS_PER_TASK = 64
_REPEATS_AT_ONCE = 1 << 16
_SCORES = (
    "trained boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_texts(
    documents: DataFrame,
    learn_from: Column,
    order: int = 3,
    discount: float = 0.75,
    block_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the documents where `learn_from` is true, then score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Tokens are identified by 64-bit hashes. Returns one row per input row, with its id and:

    - `trained`: whether the row was used for training; a null condition is treated as false
    - `n_tokens`, `n_known`: the row's total and in-vocabulary token counts
    - `train_tokens`: the total token count of the training set
    - `base_score`, `score`: the log10 probability under the unigram model and the full model

    A null text is treated as empty and has only the end-of-text token. Duplicate rows are each
    counted and scored, ids may be null, other columns are ignored, and empty input produces empty
    output. If the training set is empty, every score is 0. A task holds about `block_bytes` of
    text at a time, or a single text if it is longer than that.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 1 and the discount between 0 and 1"
        )
    texts = documents.select(
        F.col(id_column).alias("id"),
        sanitize_text(text_column).alias("text"),
        F.coalesce(learn_from, F.lit(False)).alias("trained"),
    ).withColumn("hash", F.xxhash64("id", "text", "trained"))
    id_field = f"id {texts.schema['id'].dataType.simpleString()}"
    weighted, total_bytes = _collapse_duplicates(texts, block_bytes)

    spark = documents.sparkSession
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(n_blocks, max(shuffle_partitions, n_blocks // _BLOCKS_PER_TASK))
    tallies = Tallies.among(n_blocks, tasks)
    blocks = map_slices(
        weighted.withColumn("block", F.pmod("hash", n_blocks)),
        f"block long, {id_field}, trained boolean, copies long, packed_text binary",
        _pack_texts,
    ).repartition(tasks, "block")

    # Count the longest n-grams first: their claims give each history's distinct successor count.
    responses = {
        order: tallies.answer(_request_longest_ngram_counts(blocks, order, tallies))
    }
    for length in range(order - 1, 0, -1):
        claims = responses[length + 1].drop("sums").repartition(tasks, "block")
        responses[length] = tallies.answer(
            _request_history_counts(blocks, claims, length, tallies)
        )

    def score(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(block, block_counts, order, discount)

    labelled = (
        df.withColumn("length", F.lit(length)) for length, df in responses.items()
    )
    counts = (
        reduce(DataFrame.union, labelled).drop("claims").repartition(tasks, "block")
    )
    scores = _cogroup_by_block(blocks, counts).applyInArrow(
        score, f"{id_field}, {_SCORES}, copies long"
    )
    return _explode_copies(scores).withColumnRenamed("id", id_column)


def _collapse_duplicates(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a `copies` count, and their estimated total size in bytes.

    Identical rows hash to the same block, so heavily duplicated rows are collapsed to avoid skew.
    """
    row_bytes = (F.max(F.octet_length("text")) + _ROW_OVERHEAD_BYTES).alias("bytes")
    stats = materialize(texts.groupBy("hash").agg(row_bytes, F.count("*").alias("n")))
    is_hot = (F.col("n") - 1) * F.col("bytes") > block_bytes // 4
    total_bytes = stats.agg(
        F.sum(F.when(is_hot, 1).otherwise(F.col("n")) * F.col("bytes"))
    ).first()[0]
    hot_keys = materialize_lookup(stats.where(is_hot).select("hash"))
    collapsed = (
        texts.join(hot_keys, "hash")
        .groupBy(*texts.columns)
        .agg(F.count("*").alias("copies"))
    )
    remaining = texts.join(hot_keys, "hash", "left_anti").withColumn("copies", F.lit(1))
    return collapsed.unionByName(remaining), total_bytes or 0


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, exploding in two steps to bound the array size."""
    chunks = F.explode(F.sequence("copies", F.lit(1), F.lit(-_REPEATS_AT_ONCE)))
    repeats = F.explode(
        F.sequence(F.lit(1), F.least("copies", F.lit(_REPEATS_AT_ONCE)))
    )
    return (
        rows.withColumn("copies", chunks).withColumn("copies", repeats).drop("copies")
    )


def _request_longest_ngram_counts(
    blocks: DataFrame, length: int, tallies: Tallies
) -> DataFrame:
    def build_requests(block: pa.Table) -> pa.Table:
        tape = _unpack_tape(block)
        ngrams = tape.ngrams(length)
        local_counts = _training_counts(block, tape, ngrams)[:, None]
        return tallies.ask(block["block"][0].as_py(), ngrams.values, local_counts)

    return blocks.groupBy("block").applyInArrow(build_requests, QUESTIONS)


def _request_history_counts(
    blocks: DataFrame, claims: DataFrame, length: int, tallies: Tallies
) -> DataFrame:
    def build_requests(block: pa.Table, responses: pa.Table) -> pa.Table:
        tape = _unpack_tape(block)
        claimed_ends = tape.first_ends(length + 1, read_claims(responses))
        ngrams = tape.ngrams(length)
        successors = np.bincount(
            ngrams.numbers[claimed_ends - 1], minlength=len(ngrams.values)
        )
        local_counts = np.column_stack(
            [_training_counts(block, tape, ngrams), successors]
        )
        return tallies.ask(block["block"][0].as_py(), ngrams.values, local_counts)

    return _cogroup_by_block(blocks, claims).applyInArrow(build_requests, QUESTIONS)


def _score_block(
    block: pa.Table, responses: pa.Table, order: int, discount: float
) -> pa.Table:
    tape = _unpack_tape(block)
    ngrams = [tape.ngrams(length) for length in range(1, order + 1)]
    by_length = [
        responses.filter(np.equal(responses["length"], n)) for n in range(1, order + 1)
    ]
    train_tokens, vocab_size = read_totals(by_length[0])
    sums = [read_sums(level) for level in by_length]
    automaton = BackoffAutomaton.build(
        ngrams,
        counts=[level[:, 0] for level in sums],
        successors=[level[:, 1] for level in sums[:-1]],
        unigram_mass=train_tokens + vocab_size + 1,
        discount=discount,
    )
    return pa.table(
        {
            "id": block["id"],
            "trained": block["trained"],
            "n_tokens": tape.lengths,
            "n_known": tape.sum_by_text(np.sign(sums[0][ngrams[0].numbers, 0])),
            "train_tokens": np.full(len(block), train_tokens),
            "base_score": tape.sum_by_text(automaton.root_weights()),
            "score": tape.sum_by_text(automaton.traverse()),
            "copies": block["copies"],
        }
    )


def _cogroup_by_block(blocks: DataFrame, responses: DataFrame) -> PandasCogroupedOps:
    return blocks.groupBy("block").cogroup(responses.groupBy("block"))


def _training_counts(block: pa.Table, tape: Tape, ngrams: DistinctValues) -> np.ndarray:
    weights = np.repeat(
        block["trained"].to_numpy() * block["copies"].to_numpy(), tape.lengths
    )
    return np.bincount(ngrams.numbers + 1, weights)[1:].astype(np.int64)


def _pack_texts(rows: pa.RecordBatch) -> dict:
    passthrough_columns = {
        name: rows[name] for name in ("block", "id", "trained", "copies")
    }
    return {**passthrough_columns, "packed_text": compress_texts(rows["text"])}


def _unpack_tape(block: pa.Table) -> Tape:
    return Tape.of(decompress_texts(block["packed_text"]))

"""Toxicity scoring with k-nearest neighbours over labelled examples, by TF-IDF cosine similarity.

Toxicity usually comes from a few words, whose signal would be diluted by a cosine over the full
vocabulary. The vector space therefore uses only discriminative terms: words and word prefixes that
are far more common in toxic examples. An extra term that counts every word distinguishes an
isolated match in a long text from a text with many matches. The search is exact within that space.
Neighbour votes are weighted by similarity, then calibrated to probabilities with a logistic curve
fitted to leave-one-out votes.
"""

import heapq
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.llm.arrays import (
    distinct,
    from_list_array,
    hash_pairs,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
    to_list_array,
)
from caselake.llm.block_max import BlockMaxIndex
from caselake.llm.tasks import add_columns_in_arrow, map_slices
from caselake.llm.words import Words, split_terms, sanitize_text
from caselake.storage import materialize

TOXICITY_THRESHOLD = 0.5

_STEM_BYTES = (4, 5, 6, 7)
# Z-score for the Wilson lower bound on a term's share of toxic examples.
_WILSON_Z_SCORE = 2.0
_SUFFICIENT_SHARE = 0.4
# Shrinks votes towards "not toxic"; equal to the weight of one neighbour at cosine 0.5.
_SELECTION_PENALTY = 0.25
_CANDIDATES_PER_EXAMPLE = 64
# Weight of the extra word-count term, used in place of an inverse document frequency.
_ANY_WORD_WEIGHT = 2.0
_FILTER_BITS = 20
_EVIDENCE_SCHEMA = "array<struct<example_id: string, toxic: boolean, cosine: double>>"


class TermSet:
    """A bounded set of term hashes, with a bitmap prefilter for fast lookup in texts."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._order = np.argsort(hashes)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._cell(hashes)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def count(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text indices, term indices, counts) of matches, sorted by text and term."""
        keys = []
        for text_indices, hashes in _extract_terms(words):
            candidates = np.flatnonzero(self._filter[self._cell(hashes)])
            positions = (
                np.searchsorted(self.hashes, hashes[candidates], "right", self._order)
                - 1
            )
            terms = self._order[positions]
            is_match = self.hashes[terms] == hashes[candidates]
            keys.append(
                text_indices[candidates[is_match]] * len(self) + terms[is_match]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return *np.divmod(keys, max(len(self), 1)), counts

    @staticmethod
    def _cell(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


@dataclass(frozen=True)
class TermSpace:
    terms: TermSet
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised (1 + ln tf) * idf vectors as flat (terms, weights, lengths) arrays.

        A text with no discriminative terms gets an empty vector.
        """
        words = split_terms(texts)
        text_indices, terms, counts = self.terms.count(words)
        text_starts = np.flatnonzero(run_start_mask(text_indices))
        terms = np.insert(terms, text_starts, len(self.terms))
        counts = np.insert(counts, text_starts, words.counts[text_indices[text_starts]])
        text_indices = np.insert(text_indices, text_starts, text_indices[text_starts])
        weights = (1 + np.log(counts)) * np.append(self.idf, _ANY_WORD_WEIGHT)[terms]
        weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
        return terms, weights, np.bincount(text_indices, minlength=len(texts))


@dataclass(frozen=True)
class ToxicityModel:
    space: TermSpace
    index: BlockMaxIndex
    example_ids: pa.Array
    example_is_toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def search(self, texts: pa.Array, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and cosine similarities of each text's `k` nearest examples."""
        terms, weights, lengths = self.space.vectors(texts)
        empty = terms[:0], weights[:0]
        return [
            (
                self.index.nearest(terms[start:stop], weights[start:stop], k)
                if stop > start
                else empty
            )
            for start, stop in pairwise(lengths_to_offsets(lengths))
        ]

    def vote(self, example_indices: np.ndarray, cosines: np.ndarray) -> float:
        """Return the smoothed share of toxic neighbours, weighted by squared cosine similarity."""
        weights = cosines**2
        return (
            weights
            @ self.example_is_toxic[example_indices]
            / (weights.sum() + _SELECTION_PENALTY)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 9,
    max_examples: int = 40_000,
    max_terms: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model: select terms, index the examples and calibrate their votes.

    The examples are the `max_examples` labelled ids with the lowest hashes; this and `max_terms`
    bound the model size. Document frequencies are computed over all `documents`. Labels with a null
    id or value, or with no matching document, are ignored. Examples are deduplicated by id and by
    text, and are toxic if any of their labels is 1. With no toxic examples, every score is 0.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    binary_labels = labels.select(
        F.col(id_column).alias("id"),
        (F.col(label_column).cast("int") == 1).alias("toxic"),
    )
    examples = materialize(_sample_examples(texts, binary_labels, max_examples))
    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()

    # A discriminative term must triple the odds of toxicity, with the required share capped.
    min_share = min(3 * n_toxic / max(n_examples + 2 * n_toxic, 1), _SUFFICIENT_SHARE)
    candidates, clean_counts = _rank_discriminative_terms(
        examples, min_share, max_terms
    )
    terms = _select_covering_terms(
        examples.filter("toxic"), candidates, clean_counts, min_share
    )
    model = _index_examples(
        examples, TermSpace(terms, _compute_idf(texts, terms)), neighbours
    )
    if not n_toxic:
        return replace(model, intercept=-np.inf)
    slope, intercept = _fit_sigmoid(*_leave_one_out_votes(examples, model))
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `toxicity` (0 to 1) and `evidence` (the nearest examples, most similar first).

    A text with no discriminative terms, such as a null or empty one, has no evidence and is scored
    as a vote of 0. Ties are broken in an arbitrary but deterministic order. Texts are not
    truncated. All rows are kept, including duplicates, and existing columns with either name are
    replaced.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        local_model = model_bc.value
        nearest = local_model.search(batch["text"], local_model.neighbours)
        votes = np.array([local_model.vote(*matches) for matches in nearest])
        indices, cosines = (
            np.concatenate(arrays) for arrays in zip(*nearest, strict=True)
        )
        evidence = pa.StructArray.from_arrays(
            [
                local_model.example_ids.take(indices),
                local_model.example_is_toxic[indices],
                cosines,
            ],
            ["example_id", "toxic", "cosine"],
        )
        return {
            "toxicity": _sigmoid(local_model.slope * votes + local_model.intercept),
            "evidence": to_list_array(
                evidence, [len(matches) for matches, _ in nearest]
            ),
        }

    inputs = {"text": sanitize_text(text_column)}
    return add_columns_in_arrow(
        documents, inputs, f"toxicity double, evidence {_EVIDENCE_SCHEMA}", score_batch
    )


def _extract_terms(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (text indices, hashes) for whole words and for each prefix length."""
    text_indices = lengths_to_parent_indices(words.counts)
    stems = (words.stems(size) for size in _STEM_BYTES)
    return [
        (text_indices, words.hashes()),
        *((text_indices[indices], hashes) for indices, hashes in stems),
    ]


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sort_keys = F.xxhash64("id"), "id"
    deduplicated_labels = (
        labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    return (
        texts.join(
            F.broadcast(deduplicated_labels.orderBy(*sort_keys).limit(max_examples)),
            "id",
        )
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy(F.md5("text"))
        .agg(
            F.min("id").alias("id"),
            F.max("toxic").alias("toxic"),
            F.first("text").alias("text"),
        )
        .select(F.col("id").cast("string").alias("id"), "toxic", "text")
    )


def _rank_discriminative_terms(
    examples: DataFrame, min_share: float, max_terms: int
) -> tuple[TermSet, np.ndarray]:
    """Return terms by descending toxic share, and the number of clean examples containing each."""

    def count_examples(batch: pa.RecordBatch) -> dict:
        text_indices, hashes = map(
            np.concatenate,
            zip(*_extract_terms(split_terms(batch["text"])), strict=True),
        )
        unique_indices = distinct(hash_pairs(hashes, text_indices)).examples
        terms = distinct(hashes[unique_indices])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
            text_indices[unique_indices]
        ]
        return {
            "term": terms.values.view(np.int64),
            "examples": np.bincount(terms.numbers),
            "toxic": np.bincount(terms.numbers[is_toxic], minlength=len(terms.values)),
        }

    ranked = (
        map_slices(
            examples, "term long, examples long, toxic long", count_examples, 4 << 20
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("examples").alias("examples"))
        .withColumn("share", _wilson_lower_bound(F.col("toxic"), F.col("examples")))
        .filter((F.col("toxic") > 1) & (F.col("share") > min_share))
        .orderBy(F.desc("share"), "term")
        .limit(max_terms)
        .toArrow()
    )
    hashes = ranked["term"].to_numpy().view(np.uint64)
    return TermSet(hashes), np.subtract(ranked["examples"], ranked["toxic"])


def _wilson_lower_bound[T: (Column, float)](successes: T, trials: T) -> T:
    """Return the lower bound of the Wilson score interval."""
    z = _WILSON_Z_SCORE
    margin = z * (successes * (trials - successes) / trials + z * z / 4) ** 0.5
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _select_covering_terms(
    toxic_examples: DataFrame,
    candidates: TermSet,
    clean_counts: np.ndarray,
    min_share: float,
) -> TermSet:
    """Select terms by greedy set cover, crediting each only for newly covered toxic examples.

    This favours a stem over its inflected forms, and excludes harmless words that only co-occur
    with toxic ones in copies of a toxic text.
    """
    candidates_bc = toxic_examples.sparkSession.sparkContext.broadcast(candidates)

    def find_top_terms(batch: pa.RecordBatch) -> dict:
        text_indices, terms, _ = candidates_bc.value.count(split_terms(batch["text"]))
        matched_terms = to_list_array(
            terms, np.bincount(text_indices, minlength=len(batch))
        )
        return {"terms": pc.list_slice(matched_terms, 0, _CANDIDATES_PER_EXAMPLE)}

    term_lists = map_slices(
        toxic_examples, "terms array<long>", find_top_terms
    ).toArrow()["terms"]
    terms, lengths = from_list_array(term_lists.combine_chunks())
    order = np.argsort(terms)
    terms, example_indices = terms[order], lengths_to_parent_indices(lengths)[order]
    bounds = pairwise([*np.flatnonzero(run_start_mask(terms)), len(terms)])
    examples_by_term = {
        terms[start]: example_indices[start:stop] for start, stop in bounds
    }

    is_uncovered = np.ones(len(lengths), bool)
    selected_terms = []

    def compute_gain(term: int) -> float:
        n_added = np.count_nonzero(is_uncovered[examples_by_term[term]])
        share = (
            _wilson_lower_bound(n_added, n_added + clean_counts[term])
            if n_added > 1
            else 0
        )
        return share * n_added if share > min_share else 0

    # Lazy greedy: gains never increase, so only recompute a term's gain at the top of the heap.
    heap = sorted((-compute_gain(term), term) for term in examples_by_term)
    while heap and heap[0][0] < 0:
        priority, term = heapq.heappop(heap)
        if -compute_gain(term) == priority:
            is_uncovered[examples_by_term[term]] = False
            selected_terms.append(term)
        else:
            heapq.heappush(heap, (-compute_gain(term), term))
    return TermSet(candidates.hashes[selected_terms])


def _compute_idf(texts: DataFrame, terms: TermSet) -> np.ndarray:
    """Compute smoothed IDF over all texts: 1 + ln((1 + documents) / (1 + document frequency))."""
    terms_bc = texts.sparkSession.sparkContext.broadcast(terms)
    total_index = len(terms)

    def count_documents(batch: pa.RecordBatch) -> dict:
        _, matched_terms, _ = terms_bc.value.count(split_terms(batch["text"]))
        unique_terms, counts = np.unique(matched_terms, return_counts=True)
        return {
            "term": np.append(unique_terms, total_index),
            "documents": np.append(counts, len(batch)),
        }

    partial_counts = map_slices(
        texts.select("text"), "term long, documents long", count_documents
    )
    frequencies = np.zeros(len(terms) + 1)
    for term, total in partial_counts.groupBy("term").sum("documents").collect():
        frequencies[term] = total
    return 1 + np.log((1 + frequencies[total_index]) / (1 + frequencies[:total_index]))


def _index_examples(
    examples: DataFrame, space: TermSpace, neighbours: int
) -> ToxicityModel:
    space_bc = examples.sparkSession.sparkContext.broadcast(space)

    def vectorize(batch: pa.RecordBatch) -> dict:
        terms, weights, lengths = space_bc.value.vectors(batch["text"])
        return {
            "terms": to_list_array(terms, lengths),
            "weights": to_list_array(weights, lengths),
        }

    schema = "terms array<long>, weights array<double>"
    table = (
        add_columns_in_arrow(examples, {"text": F.col("text")}, schema, vectorize)
        .filter(F.size("terms") > 0)
        # Sort examples with the same terms together to keep the block-max bounds tight.
        .withColumns({"kind": F.col("terms").cast("string"), "hash": F.xxhash64("id")})
        .drop("text")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("kind", "hash", "id")])
    )
    terms, lengths = from_list_array(table["terms"].combine_chunks())
    weights, _ = from_list_array(table["weights"].combine_chunks())
    index = BlockMaxIndex.build(terms, weights, lengths, len(space.terms) + 1)
    ids = table["id"].combine_chunks()
    is_toxic = table["toxic"].to_numpy().astype(bool)
    return ToxicityModel(space, index, ids, is_toxic, neighbours)


def _leave_one_out_votes(examples: DataFrame, model: ToxicityModel) -> list[np.ndarray]:
    """Return each example's neighbour vote, excluding the example itself, and its label."""
    model_bc = examples.sparkSession.sparkContext.broadcast(model)

    def compute_votes(batch: pa.RecordBatch) -> dict:
        local_model, votes = model_bc.value, []
        self_indices = (
            pc.index_in(batch["id"], local_model.example_ids).fill_null(-1).to_numpy()
        )
        nearest = local_model.search(batch["text"], local_model.neighbours + 1)
        for self_index, (indices, cosines) in zip(self_indices, nearest, strict=True):
            other_positions = np.flatnonzero(indices != self_index)[
                : local_model.neighbours
            ]
            votes.append(
                local_model.vote(indices[other_positions], cosines[other_positions])
            )
        return {"vote": votes, "toxic": batch["toxic"]}

    votes = map_slices(examples, "vote double, toxic boolean", compute_votes).toArrow()
    sorted_votes = votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    return [column.to_numpy() for column in sorted_votes.columns]


def _fit_sigmoid(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (logistic regression on smoothed labels) and return (slope, intercept)."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    ridge = np.diag([1e-3, 0])
    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        coefs += np.linalg.solve(
            hessian, features.T @ (targets - probs) - ridge @ coefs
        )
    return float(coefs[0]), float(coefs[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

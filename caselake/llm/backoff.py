"""A weighted backoff automaton over the n-grams of a block of texts.

States are histories, and each arc consumes one word. A state with no arc for the word follows its
failure arc to the history that is one word shorter. Weights are log10 probabilities, smoothed by
interpolated absolute discounting over add-one unigrams:

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = (max(c(h w) - D, 0) + D * successors(h) * P(w | h without its oldest word)) / c(h)
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caselake.llm.arrays import (
    DistinctValues,
    distinct,
    hash_pairs,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sort_hashes,
)
from caselake.llm.words import split_words

_ROOT = 0
_NO_STATE = -1
_LANE_TOKENS = 256
# Small enough for a batch of hashes to stay in the CPU cache between mixing steps.
_HASH_BATCH_SIZE = 1 << 14
_END = np.uint64(0)
# Higher-order n-grams use 56-bit keys: among 2^43 n-grams, 1 in 8,000 collides and shares counts.
_NGRAM_KEY_MASK = np.uint64(0xFFFF_FFFF_FFFF_FF00)


@dataclass(frozen=True)
class Tape:
    """A circular buffer of token hashes. Each text's end marker is the next text's start marker."""

    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tape":
        words = split_words(pc.ascii_lower(texts))
        return cls(
            np.insert(words.hashes(), np.cumsum(words.counts), _END), words.counts + 1
        )

    def ngrams(self, length: int) -> DistinctValues:
        """Index the n-gram ending at each position, using -1 if it crosses a text boundary."""
        if length == 1:
            return distinct(self.tokens)
        keys = self._keys(length)
        is_valid = self._fits(length)
        if is_valid.all():
            return distinct(keys)
        unique_ngrams = distinct(keys[is_valid])
        ngram_ids = np.full(len(keys), -1, np.int32)
        ngram_ids[is_valid] = unique_ngrams.numbers
        ends = np.flatnonzero(is_valid).astype(np.int32)
        return DistinctValues(
            unique_ngrams.values, ends.take(unique_ngrams.examples), ngram_ids
        )

    def first_ends(self, length: int, is_selected: np.ndarray) -> np.ndarray:
        """Return the sorted end positions of the first occurrence of each selected n-gram.

        `is_selected` is a mask over the values of `ngrams(length)`; `length` must be at least 2.
        """
        is_valid = self._fits(length)
        order, sorted_keys = sort_hashes(self._keys(length)[is_valid])
        is_first = np.zeros(len(order), bool)
        is_first[order[run_start_mask(sorted_keys)]] = is_selected
        return np.flatnonzero(is_valid)[is_first]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1])

    def _keys(self, length: int) -> np.ndarray:
        """Hash the `length` tokens ending at each position, wrapping around the buffer."""
        padded = np.append(
            self.tokens.take(range(1 - length, 0), mode="wrap"), self.tokens
        )
        keys = np.empty_like(self.tokens)
        for start in range(0, len(keys), _HASH_BATCH_SIZE):
            hashes = tokens = padded[start : start + _HASH_BATCH_SIZE + length - 1]
            for offset in range(1, length):
                hashes = hash_pairs(hashes[:-1], tokens[offset:])
            keys[start : start + _HASH_BATCH_SIZE] = hashes & _NGRAM_KEY_MASK
        return keys

    def _fits(self, length: int) -> np.ndarray:
        """Return a mask of the positions whose n-gram does not extend into the previous text."""
        mask = np.ones(len(self.tokens), bool)
        mask[
            concat_ranges(
                lengths_to_offsets(self.lengths)[:-1],
                np.minimum(self.lengths, length - 2),
            )
        ] = False
        return mask


@dataclass(frozen=True)
class BackoffAutomaton:
    """The states and arcs reachable for one `Tape`. The root has an arc for each of its words.

    Each arc represents an n-gram, and its source state is that n-gram's history. Lookup needs no
    search: `arc_index[d, p]` is the only candidate arc from a state of depth d for the word at p.
    """

    arc_index: np.ndarray
    arc_sources: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    depths: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def build(
        cls,
        ngrams: Sequence[DistinctValues],
        counts: Sequence[np.ndarray],
        successors: Sequence[np.ndarray],
        unigram_mass: int,
        discount: float,
    ) -> "BackoffAutomaton":
        """Build the weighted automaton for a `Tape` from corpus statistics.

        `ngrams`, `counts` and `successors` have one entry per n-gram order, starting at 1: the
        tape's n-grams, their corpus counts and, for all but the highest order, their distinct
        successor counts in the corpus. `unigram_mass` is N + V + 1.
        """
        order = len(ngrams)
        sizes = [len(level.values) for level in ngrams]
        first_arc = lengths_to_offsets(sizes).astype(np.int32)
        first_state = first_arc + 1
        probability = (counts[0] + 1) / unigram_mass
        backoff_states = np.full(sizes[0], _ROOT, np.int32)
        sources = [backoff_states]
        weights = [np.log10(probability)]
        targets = []
        failure_weights = [[0.0]]
        failure_targets = [backoff_states[:1]]

        for level in range(1, order):
            history_counts = np.maximum(counts[level - 1], 1)
            n_successors = successors[level - 1]
            backoff_mass = np.where(
                n_successors > 0, discount * n_successors / history_counts, 1.0
            )
            targets.append(
                np.arange(first_state[level - 1], first_state[level], dtype=np.int32)
            )
            failure_weights.append(np.log10(backoff_mass))
            failure_targets.append(backoff_states)

            ends = ngrams[level].examples
            lower_order_ids = ngrams[level - 1].numbers
            history = lower_order_ids.take(ends - 1)
            suffix = lower_order_ids.take(ends)
            discounted_prob = np.maximum(
                counts[level] - discount, 0
            ) / history_counts.take(history)
            backoff_prob = backoff_mass.take(history) * probability.take(suffix)
            probability = np.minimum(discounted_prob + backoff_prob, 1)
            backoff_states = first_state[level - 1] + suffix
            sources.append(
                np.where(counts[level] > 0, first_state[level - 1] + history, _NO_STATE)
            )
            weights.append(np.log10(probability))

        # A final sentinel arc with no source state covers positions too early for a full n-gram.
        ngram_ids = np.stack([level.numbers for level in ngrams])
        return cls(
            np.where(ngram_ids >= 0, ngram_ids + first_arc[:-1, None], first_arc[-1]),
            np.concatenate([*sources, [_NO_STATE]], dtype=np.int32),
            np.concatenate([*weights, [0.0]]),
            np.concatenate([*targets, backoff_states, [_ROOT]], dtype=np.int32),
            np.repeat(np.arange(order, dtype=np.int8), [1, *sizes[:-1]]),
            np.concatenate(failure_weights),
            np.concatenate(failure_targets),
        )

    def traverse(self) -> np.ndarray:
        """Scan the tokens from left to right and return the log10 probability of each.

        Tokens are split into lanes that advance in lockstep. A state depends on at most the last
        `order - 1` words, so each lane starts that many tokens early to warm up its state.
        """
        order, length = self.arc_index.shape
        lane_starts = np.arange(0, length, _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        steps = range(1 - order, _LANE_TOKENS)
        log_probs = [
            self._advance(states, (lane_starts + step) % length) for step in steps
        ]
        return np.column_stack(log_probs[order - 1 :]).ravel()[:length]

    def root_weights(self) -> np.ndarray:
        """Return the unigram log10 probability of each token."""
        return self.arc_weights[self.arc_index[0]]

    def _advance(self, states: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Advance each state by one word, in place, and return the summed arc weights for each."""
        log_probs = np.zeros(len(states))
        active = np.arange(len(states))
        while len(active):
            current_states = states[active]
            arcs = self.arc_index[self.depths.take(current_states), positions[active]]
            weights = self.arc_weights.take(arcs)
            targets = self.arc_targets.take(arcs)
            failed = np.flatnonzero(self.arc_sources.take(arcs) != current_states)
            weights[failed] = self.failure_weights.take(current_states[failed])
            targets[failed] = self.failure_targets.take(current_states[failed])
            log_probs[active] += weights
            states[active] = targets
            active = active[failed]
        return log_probs

"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index."""

from dataclasses import dataclass

import numpy as np

from caselake.llm.arrays import lengths_to_parent_indices, concat_ranges, run_start_mask

# Round cosine similarities to this many decimals so that identical vectors tie.
_DECIMALS = 12


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and vector, grouped into runs that each cover a block of vector IDs.

    Each run stores its maximum weight. These give an upper bound on the cosine similarity of any
    vector in a block, so a search can prune blocks that cannot change its result.
    """

    block_size: int
    term_runs: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    run_postings: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        weights: np.ndarray,
        lengths: np.ndarray,
        n_terms: int,
        block_size: int = 128,
    ) -> "BlockMaxIndex":
        """Build the index from concatenated sparse vectors. Weights must be positive."""
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        vector_ids = lengths_to_parent_indices(lengths)[order]
        weights = weights[order]
        blocks = vector_ids // block_size
        starts = np.flatnonzero(run_start_mask(terms) | run_start_mask(blocks))
        return cls(
            block_size,
            np.searchsorted(terms[starts], np.arange(n_terms + 1)),
            blocks[starts],
            np.maximum.reduceat(weights, starts),
            np.append(starts, len(terms)),
            vector_ids,
            weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and cosine similarities of the `k` nearest vectors, nearest first.

        Only vectors that share a term with the query are considered. Ties are broken by lowest ID.
        """
        runs_per_term = self.term_runs[terms + 1] - self.term_runs[terms]
        runs = concat_ranges(self.term_runs[terms], runs_per_term)
        query_weights = np.repeat(weights, runs_per_term)
        blocks = self.run_blocks[runs]
        bounds = np.bincount(blocks, query_weights * self.run_maxima[runs]).round(
            _DECIMALS
        )

        top_ids = np.empty(0, np.int64)
        cosines = np.empty(0)
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        batch_size = 1
        while len(pending):
            in_batch = np.zeros(len(bounds), bool)
            in_batch[pending[:batch_size]] = True
            batch_ids, scores = self._score(
                runs[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            top_ids = np.append(top_ids, batch_ids)
            cosines = np.append(cosines, scores)
            top_k = np.lexsort((top_ids, -cosines))[:k]
            top_ids = top_ids[top_k]
            cosines = cosines[top_k]
            pending = pending[batch_size:]
            if len(top_ids) == k:
                can_tie = (bounds[pending] == cosines[-1]) & (
                    pending * self.block_size < top_ids[-1]
                )
                pending = pending[(bounds[pending] > cosines[-1]) | can_tie]
            batch_size *= 4
        return top_ids, cosines

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.run_postings[runs + 1] - self.run_postings[runs]
        postings = concat_ranges(self.run_postings[runs], sizes)
        vector_ids, inverse = np.unique(self.vectors[postings], return_inverse=True)
        products = np.repeat(query_weights, sizes) * self.weights[postings]
        return vector_ids, np.bincount(inverse, products).round(_DECIMALS)

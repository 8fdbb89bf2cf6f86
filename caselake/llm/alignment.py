"""Vectorized banded alignment for batches of word sequence pairs."""

import numpy as np

from caselake.llm.arrays import lengths_to_offsets

_UNREACHED = -(1 << 30)
_MAX_COMPARED = 1 << 20


def edit_distances(
    left: np.ndarray,
    left_lengths: np.ndarray,
    right: np.ndarray,
    right_lengths: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the Levenshtein distance of each pair, or -1 if it exceeds the pair's limit.

    Each side's sequences are concatenated into a flat array. After e edits an alignment is within
    e diagonals of the main one, so only that band is stored, as the furthest-reaching point on each
    diagonal (Ukkonen, 1985). The cost per pair is roughly O(length + distance^2).
    """
    distances = np.full(len(limits), -1)
    pairs = np.flatnonzero(np.abs(right_lengths - left_lengths) <= limits)
    starts = (
        lengths_to_offsets(left_lengths)[:-1],
        lengths_to_offsets(right_lengths)[:-1],
    )
    pair_params = np.array([*starts, left_lengths, right_lengths, limits], np.int32)[
        :, pairs, None
    ]
    # Pad by one element so that reading at the end of a sequence, even an empty one, is in bounds.
    left = np.pad(left, (0, 1))
    right = np.pad(right, (0, 1))
    furthest = np.zeros((len(pairs), 1), np.int32)
    first_diagonal = 0
    edits = 0
    while len(pairs):
        left_start, right_start, left_length, right_length, limit = pair_params
        diagonals = first_diagonal + np.arange(furthest.shape[1], dtype=np.int32)
        min_remaining_edits = np.abs(right_length - left_length - diagonals)
        ends = np.minimum(left_length, right_length - diagonals)
        is_active = (min_remaining_edits <= limit - edits) & (furthest >= 0)
        furthest = np.where(is_active, np.minimum(furthest, ends), _UNREACHED)

        left_pos = left_start + furthest
        right_pos = right_start + furthest + diagonals
        is_match = left.take(left_pos, mode="clip") == right.take(
            right_pos, mode="clip"
        )
        cells = np.flatnonzero(is_match & is_active & (furthest < ends))
        max_lengths = ends.take(cells) - furthest.take(cells)
        prefix_lengths = _common_prefix_lengths(
            left, left_pos.take(cells), right, right_pos.take(cells), max_lengths
        )
        furthest.put(cells, furthest.take(cells) + prefix_lengths)

        is_aligned = ((min_remaining_edits == 0) & (furthest == ends)).any(axis=1)
        distances[pairs[is_aligned]] = edits
        is_pending = ~is_aligned & (limit[:, 0] > edits)
        low, high = np.flatnonzero(is_active.any(axis=0))[[0, -1]].tolist()
        band = np.full(
            (np.count_nonzero(is_pending), high - low + 5), _UNREACHED, np.int32
        )
        band[:, 2:-2] = furthest[is_pending, low : high + 1]
        insertion = band[:, :-2]
        substitution = band[:, 1:-1]
        deletion = band[:, 2:]
        furthest = np.maximum(insertion, np.maximum(substitution, deletion) + 1)
        pairs = pairs[is_pending]
        pair_params = pair_params[:, is_pending]
        first_diagonal = first_diagonal + low - 1
        edits = edits + 1
    return distances


def _common_prefix_lengths(
    left: np.ndarray,
    left_pos: np.ndarray,
    right: np.ndarray,
    right_pos: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, capped at `max_lengths`.

    Assumes the elements at the start positions match.
    """
    prefix_lengths = np.ones(len(max_lengths), np.int32)
    active = np.flatnonzero(left[left_pos + 1] == right[right_pos + 1])
    width = 2
    while len(active):
        width = max(1, min(4 * width, _MAX_COMPARED // len(active)))
        offsets = prefix_lengths[active, None] + np.arange(width)
        left_window = left.take(left_pos[active, None] + offsets, mode="clip")
        right_window = right.take(right_pos[active, None] + offsets, mode="clip")
        is_match = (left_window == right_window) & (offsets < max_lengths[active, None])
        all_match = is_match.all(axis=1)
        prefix_lengths[active] += np.where(all_match, width, is_match.argmin(axis=1))
        active = active[all_match]
    return prefix_lengths

"""A minimal acyclic finite-state transducer (FST) mapping words to lists of ids.

Each id is emitted on the earliest arc where all words passing through it share that id. Many words
then have identical suffixes and outputs, so they share those states. The serialised file can be
memory-mapped.
"""

import io
from collections.abc import Mapping
from dataclasses import dataclass, fields
from itertools import groupby

import numpy as np

from caselake.llm.arrays import lengths_to_offsets, concat_ranges

# End-of-word label; its arc leads to the single final state.
_END = 256
_LABELS = 257
_FINAL = 0


def compile_lexicon(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build the minimal transducer for `entries` and serialise it to bytes."""
    state_ids: dict[tuple, int] = {(): _FINAL}

    def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, branch in groupby(words, lambda word: _label(word, depth)):
            branch = list(branch)
            prefix = _common_prefix([entries[word] for word in branch])
            target = (
                _FINAL if label == _END else build_state(branch, depth + 1, len(prefix))
            )
            arcs.append((label, prefix[n_emitted:], target))
        return state_ids.setdefault(tuple(sorted(arcs)), len(state_ids))

    start = build_state(sorted(entries), 0, 0)
    arcs = [(state_id, *arc) for state, state_id in state_ids.items() for arc in state]
    lexicon = Lexicon(
        start=np.array([start]),
        arc_keys=np.array(
            [state * _LABELS + label for state, label, _, _ in arcs], np.int64
        ),
        arc_targets=np.array([target for *_, target in arcs], np.int64),
        output_offsets=lengths_to_offsets([len(output) for _, _, output, _ in arcs]),
        outputs=np.array(
            [token for _, _, output, _ in arcs for token in output], np.int64
        ),
    )
    buffer = io.BytesIO()
    for field in fields(Lexicon):
        values = getattr(lexicon, field.name)
        buffer.write(np.append(len(values), values).astype("<i8").tobytes())
    return buffer.getvalue()


def _common_prefix(outputs: list[tuple[int, ...]]) -> tuple[int, ...]:
    prefix, max_output = min(outputs), max(outputs)
    while prefix != max_output[: len(prefix)]:
        prefix = prefix[:-1]
    return prefix


def _label(word: bytes, depth: int) -> int:
    return word[depth] if depth < len(word) else _END


@dataclass(frozen=True)
class Lexicon:
    """Transducer with arcs sorted by `state * 257 + label`, stored as length-prefixed arrays."""

    start: np.ndarray
    arc_keys: np.ndarray
    arc_targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a lexicon file so that all workers on a machine share one copy."""
        remaining = np.memmap(path, "<i8", "r").view(np.ndarray)
        arrays = []
        while len(remaining):
            arrays.append(remaining[1 : 1 + remaining[0]])
            remaining = remaining[1 + remaining[0] :]
        return cls(*arrays)

    def look_up(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat ids and per-word id counts (0 if unknown) for concatenated word bytes."""
        if not len(self.arc_keys):
            return np.empty(0, np.int64), np.zeros(len(lengths), np.int64)
        labels = np.insert(data.astype(np.int64), np.cumsum(lengths), _END)
        word_starts = lengths_to_offsets(lengths + 1)[:-1]
        matched_arcs = np.full(len(labels), -1)

        positions = word_starts
        states = np.repeat(self.start, len(lengths))
        while len(positions):
            lookup_keys = states * _LABELS + labels[positions]
            arcs = np.searchsorted(self.arc_keys, lookup_keys, side="right") - 1
            is_match = self.arc_keys[arcs] == lookup_keys
            positions = positions[is_match]
            arcs = arcs[is_match]
            matched_arcs[positions] = arcs
            is_active = labels[positions] != _END
            positions = positions[is_active] + 1
            states = self.arc_targets[arcs[is_active]]

        path_lengths = np.where(
            matched_arcs[word_starts + lengths] >= 0, lengths + 1, 0
        )
        path_arcs = matched_arcs[concat_ranges(word_starts, path_lengths)]
        output_lengths = (
            self.output_offsets[path_arcs + 1] - self.output_offsets[path_arcs]
        )
        counts = np.diff(
            lengths_to_offsets(output_lengths)[lengths_to_offsets(path_lengths)]
        )
        return (
            self.outputs[concat_ranges(self.output_offsets[path_arcs], output_lengths)],
            counts,
        )

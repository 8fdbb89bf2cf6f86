"""Pre-tokenization and merging for a byte-level BPE vocabulary with an end-of-word suffix."""

import json
import os
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from caselake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)

_NO_MERGE = np.iinfo(np.int64).max
# Splitting and merging use many times their input size in memory, so limit the batch size.
_BATCH_BYTES = 1 << 16
# These code points are unchanged by NFC and stable across Unicode versions. "<" is excluded
# because it may start an added token.
_PLAIN_LATIN = r"^[\x{21}-\x{3B}\x{3D}-\x{7E}\x{A1}-\x{24F}]*$"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Pre-tokens: contractions, runs of letters, single digits, and runs of punctuation or symbols.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_vocabulary_file(path: str) -> bytes:
    """Read a tokenizer file, resolving a bare file name against $TOKENIZER_DIR."""
    folder = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(folder, path).read_bytes()


@lru_cache(maxsize=2)
def parse_vocabulary(content: bytes) -> "Vocabulary":
    """Parse a `tokenizers` JSON file into a vocabulary, caching the result per process."""
    return Vocabulary(json.loads(content))


class Vocabulary:
    def __init__(self, spec: dict):
        _require_word_bpe(spec)
        ids = spec["model"]["vocab"]
        end_of_word_suffix = spec["model"]["end_of_word_suffix"]
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (ids | self.added).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        alphabet = _bytes_to_unicode()
        self._byte_of = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._inner_ids = np.array([ids[char] for char in alphabet])
        self._final_ids = np.array(
            [ids[char + end_of_word_suffix] for char in alphabet]
        )

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        merge_rank_by_token = np.full(len(self.tokens), -1)
        merge_rank_by_token[merges[:, 2]] = np.arange(len(merges))
        if (
            merge_rank_by_token[merges[:, :2]].max(axis=1) >= np.arange(len(merges))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = merges[:, 0] * len(self.tokens) + merges[:, 1]
        self._pair_ranks = np.argsort(keys)
        self._pair_keys = keys[self._pair_ranks]
        self._merged_ids = merges[:, 2]
        self._front_spec = {
            **spec,
            "added_tokens": [],
            "model": {"vocab": {}, "merges": []},
        }

    def split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split chunks containing no ASCII whitespace into normalised words and added tokens.

        Return them in order, each with its chunk index. Plain Latin chunks are split in bulk.
        Other chunks depend on Unicode tables, so they fall back to `tokenizers`.
        """
        words, chunk_indices = [], []
        for start, stop in _batch_ranges(
            lengths_to_offsets(pc.binary_length(chunks).to_numpy())
        ):
            batch_words, local_indices = self._split_portion(chunks[start:stop])
            words.append(batch_words)
            chunk_indices.append(start + local_indices)
        return pa.concat_arrays(words), np.concatenate(chunk_indices)

    def merge(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to concatenated word bytes and return flat ids and per-word id counts.

        Words must be non-empty. Each iteration merges all occurrences of each word's lowest-rank
        pair, from left to right.
        """
        offsets = lengths_to_offsets(lengths)
        merged = (
            self._merge_portion(
                data[offsets[start] : offsets[stop]], lengths[start:stop]
            )
            for start, stop in _batch_ranges(offsets)
        )
        return tuple(map(np.concatenate, zip(*merged, strict=True)))

    def _split_portion(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_LATIN).to_numpy(
            zero_copy_only=False
        )
        plain_indices = np.flatnonzero(is_plain)
        fallback_indices = np.flatnonzero(~is_plain)
        plain_text = " ".join(chunks.take(plain_indices).to_pylist()).lower()
        matches = pa.array(
            regex.findall(f" |{_PRE_TOKENIZER_PATTERN}", plain_text), pa.string()
        )
        is_space = pc.equal(matches, " ").to_numpy(zero_copy_only=False)

        fallback_words = [
            self._split_one(chunk)
            for chunk in chunks.take(fallback_indices).to_pylist()
        ]
        fallback_words = pa.array(fallback_words, pa.list_(pa.string()))
        words = pa.concat_arrays([matches.filter(~is_space), fallback_words.flatten()])
        chunk_indices = np.append(
            plain_indices[np.cumsum(is_space)[~is_space]],
            fallback_indices[fallback_words.value_parent_indices()],
        )
        order = np.argsort(chunk_indices, kind="stable")
        return words.take(order), chunk_indices[order]

    def _merge_portion(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        symbols = self._inner_ids[data]
        word_indices = lengths_to_parent_indices(lengths)
        last_positions = np.cumsum(lengths) - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        ranks = self._ranks(symbols, word_indices, np.arange(len(symbols)))

        output_symbols = [symbols[:0]]
        output_word_indices = [word_indices[:0]]
        while len(symbols):
            starts = np.flatnonzero(run_start_mask(word_indices))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != _NO_MERGE
            output_symbols.append(symbols[~is_active])
            output_word_indices.append(word_indices[~is_active])

            merge_positions = _drop_overlaps(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_positions] = self._merged_ids[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            symbols = symbols[is_active]
            word_indices = word_indices[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks(symbols, word_indices, stale_positions)

        word_indices = np.concatenate(output_word_indices)
        ids = np.concatenate(output_symbols)[np.argsort(word_indices, kind="stable")]
        return ids, np.bincount(word_indices, minlength=len(lengths))

    def _ranks(
        self, symbols: np.ndarray, word_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the symbol at each position and the next one in its word."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] * len(self.tokens) + symbols[next_positions]
        pair_indices = np.searchsorted(self._pair_keys, keys, side="right") - 1
        in_word = (next_positions > positions) & (
            word_indices[positions] == word_indices[next_positions]
        )
        can_merge = in_word & (self._pair_keys[pair_indices] == keys)
        return np.where(can_merge, self._pair_ranks[pair_indices], _NO_MERGE)

    def _split_one(self, chunk: str) -> list[str]:
        words = []
        for index, part in enumerate(self._added_pattern.split(chunk)):
            if index % 2:
                words.append(part)
                continue
            normalized = self._front.normalizer.normalize_str(part)
            for pre_token, _ in self._front.pre_tokenizer.pre_tokenize_str(normalized):
                words.append(
                    pre_token.translate(self._byte_of).encode("latin-1").decode()
                )
        return words

    @cached_property
    def _front(self) -> Tokenizer:
        return Tokenizer.from_str(json.dumps(self._front_spec))

    @cached_property
    def _added_pattern(self) -> regex.Pattern:
        longest_first = sorted(self.added, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )


def _batch_ranges(offsets: np.ndarray) -> list[tuple[int, int]]:
    """Return one or more index ranges, grouping items that start in one `_BATCH_BYTES` block."""
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // _BATCH_BYTES)) + 1
    return list(pairwise([0, *boundaries.tolist(), len(offsets) - 1]))


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges, as in "aaa", keeping the first, third, etc. position of each run."""
    run_starts = np.flatnonzero(run_start_mask(positions - np.arange(len(positions))))
    return positions[
        concat_ranges(0, np.diff(run_starts, append=len(positions))) % 2 == 0
    ]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(unused_code_points))
        for byte in range(256)
    ]


def _require_word_bpe(spec: dict) -> None:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model.get("end_of_word_suffix")
        and not any(model.get(option) for option in model_options)
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _PRE_TOKENIZER_PATTERN}
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or spec["decoder"]
        )
        and all(token["content"].startswith("<") for token in spec["added_tokens"])
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
    if not is_supported:
        raise ValueError(
            "expected a lower-casing byte-level BPE tokenizer with word ends"
        )

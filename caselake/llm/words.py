"""Vectorised word splitting that avoids allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from caselake.llm.arrays import hash_pairs, lengths_to_offsets, concat_ranges, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_OTHER_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def compress_texts(texts: pa.Array) -> list[bytes]:
    """Compress non-null texts with zstd, to about half the size shuffle compression achieves."""
    codec = pa.Codec("zstd", 3)
    encoded = texts.cast(pa.binary()).to_pylist()
    return [
        len(text).to_bytes(4) + codec.compress(text, asbytes=True) for text in encoded
    ]


def decompress_texts(compressed: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    frames = compressed.to_pylist()
    texts = [
        codec.decompress(frame[4:], int.from_bytes(frame[:4]), asbytes=True)
        for frame in frames
    ]
    return pa.array(texts, pa.binary()).view(pa.string())


@dataclass(frozen=True)
class Words:
    """Words from a batch of texts, stored as spans of UTF-8 `data` with per-text word `counts`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self._read(self.starts, self.lengths))
        long_indices = np.flatnonzero(self.lengths > 8)
        if len(long_indices):
            n_blocks = (self.lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, n_blocks)
            offsets = 8 * concat_ranges(1, n_blocks)
            blocks = self._read(
                self.starts[word_indices] + offsets,
                self.lengths[word_indices] - offsets,
            )
            block_hashes = hash_pairs(mix64(blocks), offsets)
            hashes[long_indices] += np.add.reduceat(
                block_hashes, lengths_to_offsets(n_blocks)[:-1]
            )
        return hash_pairs(hashes, self.lengths)

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and `size`-byte prefix hashes of words over `size` bytes (`size` <= 8)."""
        word_indices = np.flatnonzero(self.lengths > size)
        return word_indices, mix64(self._read(self.starts[word_indices], size))

    def _read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace, equivalent to matching `WORD_PATTERN`."""
    return _split(texts, _NOT_SPACE)


def split_terms(texts: pa.Array) -> Words:
    """Split non-null texts into lowercase alphanumeric terms."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    return _split(normalized, _ALPHANUMERIC)


def _split(texts: pa.Array, is_word_byte: bytes) -> Words:
    padded = pc.binary_join_element_wise("", texts, "", " ")
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = padded.buffers()[2][: offsets[-1]].to_pybytes() + b" " * 8
    in_word = np.frombuffer(data.translate(is_word_byte), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    return Words(
        data,
        starts,
        boundaries[1::2] - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )

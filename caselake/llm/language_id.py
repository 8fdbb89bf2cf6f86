"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random bipolar (+1/-1) vector. A trigram is encoded as the element-wise
product of its letter vectors, each rotated by its position, and a text as the weighted sum of its
trigram vectors. A language's prototype is the sum of its training text vectors. Each text is
assigned the language whose prototype has the highest cosine similarity.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.llm.arrays import (
    hash_pairs,
    matrix_to_lists,
    lengths_to_parent_indices,
    run_start_mask,
    mix64,
)
from caselake.llm.tasks import add_columns_in_arrow, map_slices
from caselake.llm.words import sanitize_text

UNDETERMINED = "und"
# Three times the typical cosine similarity between unrelated 2,048-dimensional vectors.
MIN_LANGUAGE_SCORE = 0.066

_NGRAM_SIZE = 3
_NGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalized prototype per language, aligned with the sorted `languages`."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_profiles(
    documents: DataFrame,
    dimensions: int = 2048,
    max_languages: int = 2000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Fit one prototype per language by summing the vectors of its texts.

    Rows with a null language or no letters are ignored; duplicate rows each contribute. To bound
    the model size, raises ValueError if there are more than `max_languages` languages.
    """
    if dimensions % 64:
        raise ValueError("the number of dimensions must be a multiple of 64")

    def bundle_by_language(batch: pa.RecordBatch) -> dict:
        languages = batch["language"].dictionary_encode()
        ngrams = _Trigrams.of(batch["text"])
        vectors = ngrams.bundle(
            languages.indices.to_numpy(), len(languages.dictionary), dimensions
        )
        return {
            "language": languages.dictionary,
            "vector": matrix_to_lists(vectors.astype(int)),
        }

    labelled = documents.select(
        F.col(language_column).cast("string").alias("language"),
        sanitize_text(text_column).alias("text"),
    ).filter(F.col("language").isNotNull())
    dim_sums = (
        map_slices(labelled, "language string, vector array<long>", bundle_by_language)
        .select("language", F.posexplode("vector").alias("dimension", "value"))
        .groupBy("language", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    vector = F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"]
    sums = (
        dim_sums.groupBy("language")
        .agg(vector)
        .orderBy("language")
        .take(max_languages + 1)
    )
    if len(sums) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")
    language_vectors = {language: values for language, values in sums if any(values)}
    prototypes = np.array(list(language_vectors.values()), float).reshape(
        -1, dimensions
    )
    return LanguageProfiles(tuple(language_vectors), _l2_normalize_rows(prototypes))


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `lang_score`, the cosine similarity to its prototype, clipped to [0, 1].

    Null texts and texts with no letters get `und` with score 0, as do all texts if `profiles` is
    empty. Ties resolve to the first language in code point order. Texts are not truncated, all
    rows are preserved, including duplicates, and existing output columns are overwritten.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])
    broadcast_prototypes = documents.sparkSession.sparkContext.broadcast(
        profiles.prototypes
    )

    def predict_batch(batch: pa.RecordBatch) -> dict:
        prototypes = broadcast_prototypes.value
        ngrams = _Trigrams.of(batch["text"])
        vectors = ngrams.bundle(np.arange(len(batch)), len(batch), prototypes.shape[1])
        undetermined = np.where(ngrams.has_letter, -np.inf, np.inf)
        cosines = np.column_stack(
            [_l2_normalize_rows(vectors) @ prototypes.T, undetermined]
        )
        scores = np.where(ngrams.has_letter, cosines.max(axis=1).clip(0, 1), 0.0)
        return {
            "lang_pred": labels.take(cosines.argmax(axis=1)),
            "lang_score": scores.round(12),
        }

    inputs = {"text": sanitize_text(text_column)}
    return add_columns_in_arrow(
        documents, inputs, "lang_pred string, lang_score double", predict_batch
    )


@dataclass(frozen=True)
class _Trigrams:
    """Sparse per-text trigram weights, sorted by trigram.

    `letters` encodes each distinct trigram as indices into `alphabet`. The first alphabet entry is
    a space, which replaces every run of characters that are neither letters nor combining marks.
    """

    alphabet: np.ndarray
    letters: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    weights: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Trigrams":
        alphabet, symbols, text_indices, has_letter = _encode_characters(texts)
        radix = len(alphabet)
        first = symbols[:-2]
        middle = symbols[1:-1]
        last = symbols[2:]
        # A trigram and a slice's row index fit in 63 bits, even if every Unicode letter is used.
        keys = ((first * radix + middle) * radix + last) * len(texts) + text_indices[2:]
        within_text = (text_indices[1:-1] == text_indices[2:]) & has_letter[
            text_indices[2:]
        ]
        keys, counts = np.unique(keys[within_text], return_counts=True)
        ngrams, text_indices = np.divmod(keys, len(texts))
        run_starts = run_start_mask(ngrams)
        letters = ngrams[run_starts, None] // radix ** np.arange(_NGRAM_SIZE) % radix
        # Log-scale the counts so that one repeated word cannot dominate a text.
        # Integer weights keep the sums independent of summation order.
        weights = np.frexp(counts)[1]
        return cls(
            alphabet,
            letters,
            np.cumsum(run_starts) - 1,
            text_indices,
            weights,
            has_letter,
        )

    def bundle(
        self, group_ids: np.ndarray, n_groups: int, dimensions: int
    ) -> np.ndarray:
        """Return the weighted sum of trigram vectors for each group of texts."""
        signs = _letter_vectors(self.alphabet, dimensions)
        rotated = [np.roll(signs, position, axis=1) for position in range(_NGRAM_SIZE)]
        sums = np.zeros((n_groups, dimensions))
        for start in range(0, len(self.letters), _NGRAM_BATCH_SIZE):
            letters = self.letters[start : start + _NGRAM_BATCH_SIZE]
            # A set bit encodes -1, so multiplying signs is equivalent to XOR.
            packed = np.bitwise_xor.reduce(
                [rotated[p][letters[:, p]] for p in range(_NGRAM_SIZE)]
            )
            vectors = (1 - 2 * np.unpackbits(packed, axis=1).view(np.int8)).astype(
                np.float32
            )
            span = slice(*np.searchsorted(self.grams, [start, start + len(letters)]))
            flat_indices = (
                group_ids[self.owners[span]] * len(letters) + self.grams[span] - start
            )
            weights = np.bincount(
                flat_indices, self.weights[span], n_groups * len(letters)
            )
            sums += weights.reshape(n_groups, -1).astype(np.float32) @ vectors
        return sums


def _encode_characters(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the alphabet, concatenated symbols, their text indices, and a has-letter mask."""
    padded = [
        f"{unicodedata.normalize('NFC', text)} "
        for text in pc.utf8_lower(texts).to_pylist()
    ]
    code_points = np.frombuffer(
        "".join([" ", *padded]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    text_indices = lengths_to_parent_indices([1, *map(len, padded)]) - 1

    charset = np.flatnonzero(np.bincount(code_points))
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in charset]
    )
    marks = charset[categories == "M"]
    letters = charset[categories == "L"]
    alphabet = np.concatenate([[ord(" ")], marks, letters])
    symbol_lookup = np.zeros(charset[-1] + 1, np.int64)
    symbol_lookup[alphabet] = np.arange(len(alphabet))
    symbols = symbol_lookup[code_points]

    has_letter = np.zeros(len(texts), bool)
    has_letter[text_indices[symbols > len(marks)]] = True
    keep_mask = (symbols > 0) | run_start_mask(symbols)
    return alphabet, symbols[keep_mask], text_indices[keep_mask], has_letter


def _letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return bit-packed pseudorandom sign vectors, each seeded only by its code point."""
    return hash_pairs(mix64(code_points)[:, None], np.arange(dimensions // 64)).view(
        np.uint8
    )


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)

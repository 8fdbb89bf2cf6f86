"""Binary codes for unit vectors using iterative quantization (Gong and Lazebnik, 2011)."""

import math
from dataclasses import dataclass, replace

import numpy as np

_ITERATIONS = 30
_MAX_COMPONENTS = 128
_PROBES = 4000


@dataclass(frozen=True)
class Quantizer:
    """Encodes a unit vector as a binary code of `tables` substrings, each `width` bits long."""

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    width: int

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Return a row of integer bucket keys per vector, one for each hash table."""
        return self._pack(self.bits(vectors))

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (fold(vectors, len(self.mean)) - self.mean) @ self.projection > 0

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        table_bits = bits[:, : self.tables * self.width].reshape(
            len(bits), self.tables, self.width
        )
        return table_bits @ (1 << np.arange(self.width))


def fit_quantizer(
    sample: np.ndarray,
    threshold: float,
    target_recall: float,
    max_width: int,
    max_tables: int,
) -> Quantizer:
    """Fit rotations on unit vectors and split the code into hash tables that meet `target_recall`.

    A rotation of the principal components yields one bit per component, so several rotations are
    fitted from different random initializations. The substring width is the largest, up to
    `max_width`, for which at most `max_tables` tables reach the target recall on synthetic pairs
    with a cosine similarity of exactly `threshold`.
    """
    rng = np.random.default_rng(0)
    # Shrink the mean towards zero, or a small sample's vectors would lie on the hyperplanes.
    mean = sample.sum(axis=0) / (len(sample) + sample.shape[1])
    centred = sample - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_COMPONENTS:]
    n_rotations = math.ceil(max_width * max_tables / components.shape[1])
    rotations = [learn_rotation(centred @ components, rng) for _ in range(n_rotations)]
    quantizer = Quantizer(
        mean, components @ np.hstack(rotations), max_tables, max_width
    )

    probes = sample[rng.integers(len(sample), size=_PROBES)]
    same_bits = quantizer.bits(probes) == quantizer.bits(
        _perturb_vectors(probes, threshold, rng)
    )
    for width in range(max_width, 0, -1):
        matches = (
            same_bits[:, : max_tables * width]
            .reshape(_PROBES, max_tables, width)
            .all(axis=2)
        )
        cumulative_recall = np.logical_or.accumulate(matches, axis=1).mean(axis=0)
        if cumulative_recall[-1] >= target_recall:
            n_tables = int(np.argmax(cumulative_recall >= target_recall)) + 1
            return Quantizer(
                mean, quantizer.projection[:, : n_tables * width], n_tables, width
            )
    return replace(quantizer, tables=1, width=0)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation by alternating sign quantization and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(_ITERATIONS):
        u, _, vh = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vh
    return rotation


def fold(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Resize vectors to `dimensions` by zero-padding them and summing chunks of that length."""
    n_chunks = max(math.ceil(vectors.shape[1] / dimensions), 1)
    padded = np.pad(vectors, ((0, 0), (0, n_chunks * dimensions - vectors.shape[1])))
    return padded.reshape(len(vectors), n_chunks, dimensions).sum(axis=1)


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit L2 norm in double precision, avoiding overflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _perturb_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector by arccos(`cosine`), approximately towards a random input vector."""
    tangents = rng.permutation(vectors) + 1e-6 * rng.standard_normal(vectors.shape)
    tangents -= vectors * (tangents * vectors).sum(axis=1, keepdims=True)
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * tangents

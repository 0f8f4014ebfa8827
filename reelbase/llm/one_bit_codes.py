"""Bounds on inner products from one-bit codes of rotated vectors.

A vector is rotated, and only the signs of its components are kept, with its alignment:
its length along the code vector that the signs stand for. What the code leaves over is
rotated and coded again, so each layer takes the rest down to about 0.6 of what it was.

The inner product with a query is the sum, over the layers, of the alignment times the
query's part along the code vector, which comes from bit counts. The last rest adds at
most its length times the length of the query outside the code vector (Cauchy-Schwarz),
and rounding the query to a few bits at most the sum of its rounding errors. So the
interval surely holds the true value; no pair is lost to chance.
"""

from __future__ import annotations

from functools import cache

import numpy as np

LAYERS = 4
QUERY_BITS = 6


@cache
def rotation(size: int, layer: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    normal = np.random.default_rng([size, layer]).standard_normal((size, size))
    q, r = np.linalg.qr(normal)
    return q * np.sign(np.diag(r))


def _padded(vectors: np.ndarray) -> np.ndarray:
    """As floats, with zeros up to whole words of 64 bits."""
    return np.pad(vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % 64)))


def _bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (row, layer, word), and alignments of the layers followed by the length of the last rest."""
    rest, codes, lengths = _padded(vectors), [], []
    size = rest.shape[1]
    for layer in range(LAYERS):
        rest = rest @ rotation(size, layer)
        signs = np.where(rest >= 0, 1.0, -1.0)
        along = np.abs(rest).sum(1) / np.sqrt(size)
        codes.append(_bits(signs > 0))
        lengths.append(along)
        rest = rest - along[:, None] * signs / np.sqrt(size)
    return np.stack(codes, 1), np.stack([*lengths, np.linalg.norm(rest, axis=1)], 1)


def bounds(queries: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest possible inner product of each query with each coded vector."""
    query = _padded(queries)
    size = query.shape[1]
    whole = np.linalg.norm(query, axis=1)[:, None]
    value = np.zeros((len(query), len(codes)))
    error = np.zeros_like(value)
    for layer in range(LAYERS):
        query = query @ rotation(size, layer)
        least = query.min(1, keepdims=True)
        step = np.maximum(query.max(1, keepdims=True) - least, 1e-12) / ((1 << QUERY_BITS) - 1)
        rounded = np.rint((query - least) / step).astype(np.int64)
        off = np.abs(least + step * rounded - query).sum(1, keepdims=True) / np.sqrt(size)
        code = codes[:, layer]
        ones = np.bitwise_count(code).sum(1, dtype=np.int64)
        total = np.zeros(value.shape, np.int32)
        for bit in range(QUERY_BITS):
            plane = _bits(rounded >> bit & 1 == 1)
            for word in range(code.shape[1]):
                total += np.bitwise_count(plane[:, word, None] & code[:, word]).astype(np.int32) << bit
        # Signs are twice the bits less one.
        along = (2 * (least * ones + step * total) - (least * size + step * rounded.sum(1, keepdims=True))) / np.sqrt(size)
        value += lengths[:, layer] * along
        error += lengths[:, layer] * off
    outside = np.sqrt(np.maximum(whole**2 - np.maximum(np.abs(along) - off, 0)**2, 0))
    error += lengths[:, LAYERS] * outside + 1e-9 * whole * (1 + lengths.sum(1))  # and the rounding of floats
    return value - error, value + error

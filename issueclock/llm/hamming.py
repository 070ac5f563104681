"""Binary quantization of vectors, and multi-index hashing for Hamming radius search.

Each code is split into ``m`` substrings, with one hash table per substring. Two codes that differ
in ``r`` bits differ in at most ``r / m`` bits of some substring. The tables are therefore probed
round-robin with an increasing number of flipped bits, and after step ``r`` every code within
radius ``r`` has been found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from issueclock.llm.arrays import lengths_to_offsets, concat_ranges

WORD_BITS = 64

# Approximate batch size for probes and for (query, row) pairs.
PAIR_BATCH_SIZE = 65_536

_ROTATION_STEPS = 20
_SUBSTRING_BITS = range(4, 17)


@dataclass(frozen=True)
class Quantizer:
    """Encodes a vector as the signs of its projections onto ``directions``, after centering."""

    center: np.ndarray
    directions: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, bits: int, seed: int) -> Quantizer:
        """Fit by iterative quantization (ITQ): rotate the PCA axes to minimize quantization error.

        Vectors with fewer than ``bits`` dimensions use several independently initialized rotations.
        """
        # Deduplicate so that repeated vectors don't bias the center and the rotations.
        points = np.unique(sample.astype(np.float64), axis=0)
        center = np.median(points, axis=0)
        points -= center
        points /= (
            np.abs(points).max(axis=1, keepdims=True).clip(min=np.finfo(float).tiny)
        )
        points /= np.linalg.norm(points, axis=1, keepdims=True).clip(min=1)
        components = np.linalg.eigh(points.T @ points)[1][:, ::-1][:, :bits]
        points = points @ components
        n_components = components.shape[1]
        rng, rotations = np.random.default_rng(seed), []
        for _ in range(math.ceil(bits / n_components)):
            rotation = np.linalg.qr(rng.standard_normal((n_components, n_components)))[
                0
            ]
            for _ in range(_ROTATION_STEPS):
                # Regularize toward the previous rotation to stabilize axes the data doesn't span.
                u, _, vt = np.linalg.svd(
                    points.T @ np.sign(points @ rotation) + rotation
                )
                rotation = u @ vt
            rotations.append(rotation)
        return cls(center, components @ np.hstack(rotations)[:, :bits])

    @property
    def bits(self) -> int:
        return self.directions.shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one row of 64-bit words."""
        return np.packbits((vectors - self.center) @ self.directions > 0, axis=1).view(
            np.uint64
        )

    def lengths(self, vectors: np.ndarray) -> np.ndarray:
        return np.linalg.norm(vectors - self.center, axis=1)


@cache
def _masks(width: int, flipped: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``flipped`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(2**width)) == flipped).astype(
        np.uint16
    )


class SubstringTables:
    """One hash table per substring of ``codes``, each with about as many buckets as codes."""

    def __init__(self, codes: np.ndarray):
        n_bits = codes.shape[1] * WORD_BITS
        width = np.clip(
            len(codes).bit_length(), _SUBSTRING_BITS[0], _SUBSTRING_BITS[-1]
        )
        self._places = np.array_split(np.arange(n_bits), math.ceil(n_bits / width))
        self._words, self._keys = codes.T.copy(), self._substrings(codes)
        self._rows = np.argsort(self._keys.T, axis=1, kind="stable")
        self._bounds = [
            lengths_to_offsets(np.bincount(keys, minlength=2 ** len(positions)))
            for keys, positions in zip(self._keys.T, self._places)
        ]

    def _substrings(self, codes: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1)
        powers = 1 << np.arange(_SUBSTRING_BITS[-1], dtype=np.uint16)
        return np.column_stack(
            [
                bits[:, positions] @ powers[: len(positions)]
                for positions in self._places
            ]
        )

    def within(
        self, codes: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(queries, rows, distances)`` batches for the pairs within each query's radius.

        Each pair is yielded once. Closer pairs tend to come first, and the caller may lower
        ``radii`` in place while iterating.
        """
        keys = self._substrings(codes)
        words = codes.T.copy()
        n_tables = len(self._places)
        for step in range(codes.shape[1] * WORD_BITS + 1):
            if not len(active_queries := np.flatnonzero(radii >= step)):
                return
            flipped, table = divmod(step, n_tables)
            for queries, rows in self._probe(
                table, flipped, active_queries, keys[:, table]
            ):
                distances = sum(
                    np.bitwise_count(indexed_words[rows] ^ query_words[queries]).astype(
                        np.int16
                    )
                    for indexed_words, query_words in zip(self._words, words)
                )
                matches = np.flatnonzero(distances <= radii[queries])
                substring_distances = np.bitwise_count(
                    self._keys[rows[matches]] ^ keys[queries[matches]]
                )
                new_matches = matches[substring_distances.argmin(axis=1) == table]
                if len(new_matches):
                    yield queries[new_matches], rows[new_matches], distances[
                        new_matches
                    ]

    def _probe(
        self, table: int, flipped: int, queries: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs whose substrings in ``table`` differ in exactly ``flipped`` bits."""
        masks = _masks(len(self._places[table]), flipped)
        bucket_offsets = self._bounds[table]
        batch_size = PAIR_BATCH_SIZE // max(len(masks), 1)
        for batch_start in range(0, len(queries), batch_size):
            query_batch = queries[batch_start : batch_start + batch_size]
            buckets = (keys[query_batch, None] ^ masks).ravel().astype(np.int64)
            starts = bucket_offsets[buckets]
            sizes = bucket_offsets[1:][buckets] - starts
            non_empty = np.flatnonzero(sizes)
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(sizes[non_empty]) // PAIR_BATCH_SIZE))
                + 1
            )
            for probes in np.split(non_empty, split_points) if len(non_empty) else ():
                rows = self._rows[table][concat_ranges(starts[probes], sizes[probes])]
                yield np.repeat(query_batch[probes // len(masks)], sizes[probes]), rows

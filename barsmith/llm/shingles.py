"""Word shingle sets, MinHash signatures and exact intersection sizes for the texts in one task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barsmith.llm.tasks import lengths_to_offsets
from barsmith.llm.words import extend_hashes, split_words

MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class ShingleSets:
    """Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``: one 64-bit hash per distinct shingle, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``width`` words. A shorter, non-empty text yields a single shingle."""
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
        padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.codes)) + width * words.owners] = (
            words.vocabulary_hashes()[words.codes]
        )
        shingles = padded[:-width]
        for shift in range(1, width):
            shingles = extend_hashes(shingles, padded[shift : shift - width])
        starts = words.offsets[:-1] + width * np.arange(len(texts))
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        shingle_sets = [
            _dedup_sorted(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]
        return cls(
            np.concatenate(shingle_sets),
            lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def minhashes(self, num_perm: int, dtype: type, seed: int) -> np.ndarray:
        """Return MinHash signatures using ``num_perm`` random permutations of ``dtype``. Empty sets get zeros."""
        multipliers = np.random.PCG64(seed).random_raw(num_perm).astype(dtype) | dtype(
            1
        )
        values = self.hashes.astype(dtype)
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        permuted = np.empty_like(values)
        signatures = np.zeros((len(non_empty), num_perm), dtype)
        for column, multiplier in enumerate(multipliers):
            signatures[non_empty, column] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return signatures

    def overlaps(self) -> np.ndarray:
        """Compute pairwise intersection sizes from the incidence matrix. Only off-diagonal entries are valid."""
        n_sets = len(self.sizes)
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        set_ids = np.repeat(np.arange(n_sets), self.sizes)[order]
        equals_previous = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
        is_shared = equals_previous[:-1] | equals_previous[1:]
        columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
        set_ids = set_ids[is_shared]
        n_columns = columns.max(initial=-1) + 1
        overlaps = np.zeros((n_sets, n_sets), np.int64)
        for start in range(0, n_columns, MATRIX_COLUMNS):
            chunk = slice(*np.searchsorted(columns, [start, start + MATRIX_COLUMNS]))
            incidence = np.zeros(
                (n_sets, min(MATRIX_COLUMNS, n_columns - start)), np.float32
            )
            incidence[set_ids[chunk], columns[chunk] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return overlaps


def _dedup_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

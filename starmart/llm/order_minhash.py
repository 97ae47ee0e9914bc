"""Order MinHash (Marçais et al., 2019): a sketch that is sensitive to edit distance.

Standard MinHash treats a text as a set of k-mers. Order MinHash tags each k-mer with its occurrence
number to account for repeats, and each hash function selects several k-mers with the smallest
hashes and keeps them in text order to account for moved passages. When order is preserved, the
probability that two texts match on a sketch value is approximately their weighted Jaccard
similarity raised to the power ``picks``.
"""

import numpy as np

from starmart.llm.sequences import mix64, word_hashes

_COLUMN_BATCH_SIZE = 4096


def hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with the number of times it has previously occurred."""
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return mix64(kmers)
    # Pack the position into the low bits so that a single sort orders each k-mer's occurrences.
    positions = np.arange(len(kmers), dtype=np.uint64)
    position_mask = np.uint64((1 << len(kmers).bit_length()) - 1)
    sorted_keys = np.sort(kmers & ~position_mask | positions)
    run_starts = positions.copy()
    run_starts[1:] *= (sorted_keys[1:] ^ sorted_keys[:-1]) > position_mask
    occurrences = np.empty_like(kmers)
    occurrences[(sorted_keys & position_mask).view(np.int64)] = (
        positions - np.maximum.accumulate(run_starts)
    )
    return mix64(kmers + occurrences)


class OrderMinHash:
    """Computes sketches of ``size`` values, each a hash of ``picks`` k-mers in text order."""

    def __init__(self, size: int, picks: int) -> None:
        seeds = word_hashes([b"%d" % i for i in range(size)])
        self._seeds = seeds
        self._multipliers = (seeds.astype(np.uint32) | np.uint32(1))[:, None]
        self._functions = np.arange(size)
        self._picks = picks

    def sketch(self, kmers: np.ndarray) -> np.ndarray:
        """Compute the sketch of a sequence of 64-bit k-mer hashes, which must not be empty."""
        hashes = hash_kmer_occurrences(kmers)
        hashes32 = hashes.astype(np.uint32)
        positions = np.hstack(
            [
                start
                + self._least(
                    self._multipliers * hashes32[start : start + _COLUMN_BATCH_SIZE]
                )
                for start in range(0, len(hashes32), _COLUMN_BATCH_SIZE)
            ]
        )
        if len(hashes32) > _COLUMN_BATCH_SIZE:
            positions = np.take_along_axis(
                positions, self._least(self._multipliers * hashes32[positions]), 1
            )
        values = self._seeds
        for selected_hashes in hashes[np.sort(positions)].T:
            values = mix64(values + selected_hashes)
        return values

    def _least(self, hashes: np.ndarray) -> np.ndarray:
        """Return the column indices of the smallest hashes in each row. Modifies ``hashes`` in place."""
        indices = np.empty((len(hashes), min(self._picks, hashes.shape[1])), np.int64)
        for min_indices in indices.T:
            min_indices[:] = hashes.argmin(axis=1)
            hashes[self._functions, min_indices] = 2**32 - 1
        return indices

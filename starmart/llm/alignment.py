"""Shingle sequence comparison: a fast all-pairs upper bound and banded pairwise alignment."""

import numpy as np

from starmart.llm.order_minhash import hash_kmer_occurrences

_ROWS_AT_ONCE = 512
_SHINGLE_BATCH_SIZE = 4096


def pairwise_overlaps(sequences: list[np.ndarray]) -> np.ndarray:
    """Count the symbols shared by each pair of different sequences, ignoring order."""
    symbols = np.concatenate(
        [hash_kmer_occurrences(sequence) for sequence in sequences]
    )
    seq_ids = np.repeat(
        np.arange(len(sequences)), [len(sequence) for sequence in sequences]
    )
    order = np.argsort(symbols)
    is_repeat = np.append(False, np.diff(symbols[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    seq_ids = seq_ids[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    counts = np.zeros((len(sequences), len(sequences)))
    width = columns.max(initial=-1) + 1
    for start in range(0, width, _SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sequences), min(width - start, _SHINGLE_BATCH_SIZE)), np.float32
        )
        incidence[seq_ids[batch], columns[batch] - start] = 1
        counts += incidence @ incidence.T
    return counts


def banded_lcs_length(left: np.ndarray, right: np.ndarray, min_length: int) -> int:
    """Return the longest common subsequence (LCS) length if it is at least ``min_length``.

    Otherwise, return some value below ``min_length``. A qualifying alignment skips few symbols on
    either side, so it stays within a band around the diagonal. Each row of the band is an integer
    bit vector marking the columns where the LCS length increases (Allison and Dix, 1986).
    """
    prefix_length = increments = band_start = 0
    for row_start in range(0, len(left), _ROWS_AT_ONCE):
        rows = left[row_start : row_start + _ROWS_AT_ONCE]
        shift = max(row_start - (len(left) - min_length), 0) - band_start
        prefix_length += (increments & ((1 << shift) - 1)).bit_count()
        increments = increments >> shift
        band_start = band_start + shift

        band = right[
            band_start : max(row_start + len(rows) + len(right) - min_length, 0)
        ]
        match_masks = dict.fromkeys(rows.tolist(), 0)
        match_columns = np.flatnonzero(np.isin(band, rows))
        for column, symbol in zip(match_columns.tolist(), band[match_columns].tolist()):
            match_masks[symbol] |= 1 << column
        for symbol in rows.tolist():
            combined = match_masks[symbol] | increments
            increments = combined & ((combined - (increments << 1 | 1)) ^ combined)
    return prefix_length + increments.bit_count()

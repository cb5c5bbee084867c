"""DartMinHash signatures (Christiani, 2020) and exact Jaccard similarity for weighted shingle sets."""

import math
from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworth.llm.words import (
    GOLDEN_GAMMA,
    concat_ranges,
    mix64,
    split_words,
    window_hashes,
)

# The distinct shingle hashes of a text and their occurrence counts.
Shingles = tuple[np.ndarray, np.ndarray]

# CDF of the Poisson(1) distribution, scaled to the uint64 range.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)

_NO_DART = np.iinfo(np.uint64).max

# Number of shared shingles processed per batch when computing similarities.
_COLUMN_BATCH_SIZE = 8192


def shingle(texts: pa.Array, width: int) -> list[Shingles]:
    """Return each text's shingles of ``width`` lowercase words. A shorter or empty text yields one shingle."""
    words = split_words(pc.utf8_lower(texts))
    hashes = words.hashes()
    windows = window_hashes(hashes, width)

    def get_shingle_hashes(start: int, stop: int) -> np.ndarray:
        if stop - start >= width:
            return windows[start : stop - width + 1]
        return window_hashes(
            np.pad(hashes[start:stop], (0, width - (stop - start))), width
        )

    return [
        np.unique(get_shingle_hashes(*bounds), return_counts=True)
        for bounds in pairwise(words.offsets.tolist())
    ]


def weight(occurrences: np.ndarray) -> np.ndarray:
    """Return shingle weights: 1 for a single occurrence, log-scaled so that repeated phrases do not dominate."""
    return np.log2(1.0 + occurrences)


def compute_minhash_signature(
    elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return ``num_hashes`` values, each with a collision probability equal to the weighted Jaccard similarity.

    Each element has a weight-by-time plane divided into unit regions. Hashing assigns each region a
    Poisson-distributed number of darts (random points), identical for all sets. A dart hits a set if its height is
    below the element's weight in that set. Each dart maps to one signature position, which keeps its earliest hit.
    Regions are scanned in time order only until every position has a hit, so the cost is about
    ``num_hashes * log(num_hashes)`` plus the number of elements.
    """
    strip_counts = np.ceil(weights).astype(np.int64)
    strip_offsets = concat_ranges(0, strip_counts)
    strip_hashes = mix64(
        np.repeat(elements, strip_counts) + strip_offsets.astype(np.uint64)
    )
    hit_thresholds = (np.repeat(weights, strip_counts) - strip_offsets) * 2**12
    time_span = math.ceil(num_hashes * (math.log(num_hashes) + 1) / weights.sum())

    signature = np.full(num_hashes, _NO_DART)
    for start_time in count(0, time_span):
        times = np.arange(start_time, start_time + time_span, dtype=np.uint64)
        region_hashes = mix64(times[:, None] * GOLDEN_GAMMA + strip_hashes).ravel()
        region_idx = np.repeat(
            np.arange(len(region_hashes)),
            num_darts := np.searchsorted(_POISSON_CDF, region_hashes),
        )
        time_idx, strip_idx = np.divmod(region_idx, len(strip_hashes))
        # Dart bit layout, from low to high: height (12), signature position (16), time within the region (36).
        darts = mix64(
            region_hashes[region_idx] + concat_ranges(1, num_darts).view(np.uint64)
        )
        bits = darts.view(np.int64)
        hit_times = (times[time_idx] << np.uint64(36)) | (darts >> np.uint64(28))
        hit_times[(bits & 0xFFF) >= hit_thresholds[strip_idx]] = _NO_DART
        np.minimum.at(signature, ((bits >> 12) & 0xFFFF) * num_hashes >> 16, hit_times)
        if signature.max() < _NO_DART:
            return signature


def compute_band_keys(
    texts: Sequence[Shingles], num_bands: int, band_size: int
) -> np.ndarray:
    """Return an LSH key per text and band, hashed from the band index and its ``band_size`` signature values."""
    signatures = np.stack(
        [
            compute_minhash_signature(elements, weight(counts), num_bands * band_size)
            for elements, counts in texts
        ]
    )
    salted_hashes = mix64(
        signatures + np.arange(num_bands * band_size, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        salted_hashes.reshape(len(texts), num_bands, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def pairwise_weighted_jaccard(texts: Sequence[Shingles]) -> np.ndarray:
    """Return the weighted Jaccard matrix (sum of min weights / sum of max weights) for a small set of texts."""
    # The n-th occurrence of a shingle gets its own column, valued at its marginal contribution to the weight.
    elements, counts = map(np.concatenate, zip(*texts))
    text_idx = np.repeat(
        np.arange(len(texts)), [text_counts.sum() for _, text_counts in texts]
    )
    occurrence_idx = concat_ranges(0, counts)
    marginal_weights = weight(occurrence_idx + 1) - weight(occurrence_idx)
    totals = np.bincount(text_idx, marginal_weights)

    occurrence_keys = (
        np.repeat(elements, counts) + occurrence_idx.view(np.uint64) * GOLDEN_GAMMA
    )
    _, columns, doc_freqs = np.unique(
        occurrence_keys, return_inverse=True, return_counts=True
    )
    shared_idx = np.flatnonzero(doc_freqs[columns] > 1)
    batch_ids, columns = np.divmod(
        (np.cumsum(doc_freqs > 1) - 1)[columns[shared_idx]], _COLUMN_BATCH_SIZE
    )
    intersection = np.zeros((len(texts), len(texts)))
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        batch_entries = shared_idx[batch_ids == batch_id]
        batch_columns = columns[batch_ids == batch_id]
        matrix = np.zeros((len(texts), batch_columns.max() + 1))
        matrix[text_idx[batch_entries], batch_columns] = np.sqrt(
            marginal_weights[batch_entries]
        )
        intersection += matrix @ matrix.T
    np.fill_diagonal(intersection, totals)
    return intersection / (totals[:, None] + totals - intersection)

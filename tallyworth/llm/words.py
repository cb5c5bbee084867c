"""Vectorized word tokenization and hashing for batches of texts within a task."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time, to bound its memory use.
SLICE_BYTES = 2 * 1024 * 1024

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    starts = texts_to_bytes(texts)[1][:-1]
    boundaries = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``texts_to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by recursively combining two halves, which may overlap."""
    if width == 1:
        return values
    step = width // 2
    halves = sliding_reduce(values, width - step, combine)
    return combine(halves[:-step], halves[step:])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    return sliding_reduce(
        hashes,
        width,
        lambda left, right: (left ^ (left >> np.uint64(29))) * GOLDEN_GAMMA + right,
    )


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Attributes:
        ids: The vocabulary index of each word. Two words share an ID if and only if they are equal.
        vocabulary: The distinct words.
        offsets: The start offset of each text in ``ids``, followed by the end offset of the last text.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every n-gram of ``width`` words within a single text."""
        counts = np.maximum(self.sizes() - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    offsets -= np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return TokenizedBatch(
        encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string()), offsets
    )


def split_bare_words(texts: pa.Array, also: str = "") -> TokenizedBatch:
    """Split texts into runs of letters, combining marks, digits and the characters in ``also``."""
    # Replace punctuation with spaces, using a lookup table for the common ASCII case and a regex for the rare rest.
    lookup = np.array(
        [
            b if b > 127 or chr(b).isalnum() or chr(b) in also else 32
            for b in range(256)
        ],
        np.uint8,
    )
    data, offsets = texts_to_bytes(
        pc.replace_substring_regex(
            texts, rf"[^\x00-\x7F\pL\pM\pN{re.escape(also)}]", " "
        )
    )
    return split_words(texts_from_bytes(lookup.take(data), offsets))

"""Remove duplicate passages using super-k-mer partitioning.

The minimiser of a sliding window of words is its smallest short n-gram in hash order. Identical windows have the same
minimiser, and adjacent windows usually do. Each run of windows with the same minimiser (a super-k-mer, or *segment*)
is therefore shuffled as a single string to that minimiser's bucket, where sorting finds all exact duplicates of a
window. The shuffle holds about three copies of the text, compressed, instead of one copy per word in a window.

Four measures limit bucket skew. Frequent n-grams rank last, so a common phrase does not send every window containing
it to one bucket. A window with only frequent n-grams uses a much longer n-gram as its minimiser, which splits what
would be a hot key. Duplicates within an input slice are resolved map-side, so their text is not shuffled. Finally, a
bucket that is still too large is compacted as it is read, keeping only the first occurrence of each window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallyworth.llm.bloom import BloomFilter, build_bloom_filter
from tallyworth.llm.documents import (
    WORD,
    identity_columns,
    map_slices,
    pack_rows,
    sanitize_text,
    unpack_rows,
    word_count,
)
from tallyworth.llm.words import (
    GOLDEN_GAMMA,
    TokenizedBatch,
    to_list_array,
    concat_ranges,
    mix64,
    sliding_reduce,
    split_words,
    window_hashes,
)
from tallyworth.sources.scratch import materialize

MINIMISER_WORDS = 3

# Buckets are assigned to tasks round-robin; each task processes this many sequentially.
_BUCKETS_PER_TASK = 4

# The document sample fraction, and the minimum count in that sample for an n-gram to be considered frequent.
# These affect only load balancing, not the result.
_SAMPLE_SHARE, _FREQUENT_SIGHTINGS = 0.01, 8

# Rank offset that sorts frequent n-grams after all others.
_FREQUENT_RANKS = np.uint64(1 << 63)

# A segment's source location: its document and its start (inclusive) and stop (exclusive) word offsets.
_LOCATION_DTYPE = np.dtype(
    [("id", "<i8"), ("key", "<i8"), ("start", "<i4"), ("stop", "<i4")]
)

# The segments that one input slice sends to one bucket. If `words` is null, `places` holds known duplicate spans.
_SHUFFLE_RECORD_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "places": pa.binary(), "words": pa.binary()}
)


@dataclass(frozen=True)
class _Windows:
    """All sliding windows over a batch of segments. A segment may be a whole document."""

    places: np.ndarray
    words: TokenizedBatch
    width: int
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, places: np.ndarray, segments: pa.Array, width: int) -> "_Windows":
        words = split_words(segments)
        return cls(places, words, width, *words.windows(width))

    def located(
        self, window_indices: np.ndarray, lengths: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return the source locations of the runs that start at ``window_indices`` and span ``lengths`` windows."""
        segment_indices = self.owners[window_indices]
        locations = self.places[segment_indices]
        locations["start"] += (
            self.starts[window_indices] - self.words.offsets[segment_indices]
        )
        locations["stop"] = locations["start"] + lengths + self.width - 1
        return locations

    def judge(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two window masks: first occurrences of a word sequence, and duplicates of an earlier location.

        Hashes are used only to rule out unique windows. The remaining candidates are sorted by their exact words.
        """
        is_first = np.ones(len(self.starts), bool)
        is_duplicate = np.zeros(len(self.starts), bool)
        hashes = window_hashes(
            self.words.ids.astype(np.uint64) * GOLDEN_GAMMA, self.width
        )[self.starts]
        hash_order = np.argsort(hashes)
        hash_matches = np.flatnonzero(np.diff(hashes[hash_order]) == 0)
        if not len(hash_matches):
            return is_first, is_duplicate
        is_first[hash_order[hash_matches]] = is_first[hash_order[hash_matches + 1]] = (
            False
        )

        candidates = np.flatnonzero(~is_first)
        locations = self.located(candidates)
        location_order = np.lexsort(
            (locations["start"], locations["key"], locations["id"])
        )
        candidates = candidates[location_order]
        locations = locations[location_order]
        word_ids = np.lib.stride_tricks.sliding_window_view(self.words.ids, self.width)[
            self.starts[candidates]
        ]
        sequences = word_ids.view(f"V{word_ids.itemsize * self.width}").ravel()
        _, first_indices, sequence_ids = np.unique(
            sequences, return_index=True, return_inverse=True
        )
        is_first[candidates[first_indices]] = True
        is_duplicate[candidates] = locations != locations[first_indices[sequence_ids]]
        return is_first, is_duplicate

    def runs(
        self, mask: np.ndarray, labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of selected windows with the same segment and label."""
        continues_run = mask[1:] & mask[:-1] & (self.owners[1:] == self.owners[:-1])
        if labels is not None:
            continues_run &= labels[1:] == labels[:-1]
        run_starts = np.flatnonzero(mask & np.append(True, ~continues_run))
        return (
            run_starts,
            np.flatnonzero(mask & np.append(~continues_run, True)) - run_starts + 1,
        )

    def strands(
        self, window_indices: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the source location and segment text of each run."""
        sizes = lengths + self.width - 1
        words = self.words.vocabulary.take(
            self.words.ids[concat_ranges(self.starts[window_indices], sizes)]
        )
        return self.located(window_indices, lengths), pc.binary_join(
            to_list_array(sizes, words), " "
        )


def _build_frequent_phrase_filter(texts: DataFrame, ngram_size: int) -> BloomFilter:
    def count_ngrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(batch["text"])
        hashes = window_hashes(words.hashes(), ngram_size)[words.windows(ngram_size)[1]]
        yield pa.record_batch(
            list(np.unique(hashes.view(np.int64), return_counts=True)),
            ["phrase", "sightings"],
        )

    partial_counts = map_slices(
        texts.select("text").sample(_SAMPLE_SHARE, seed=0),
        count_ngrams,
        "phrase long, sightings long",
    )
    totals = partial_counts.groupBy("phrase").agg(F.sum("sightings").alias("total"))
    return build_bloom_filter(
        materialize(totals.filter(col("total") >= _FREQUENT_SIGHTINGS)), "phrase"
    )


def _compute_minimisers(
    windows: _Windows, ngram_size: int, frequent_ngrams: BloomFilter
) -> np.ndarray:
    """Return each window's minimum rare n-gram rank, falling back to the minimum hash of its half-window n-grams."""
    hashes = windows.words.hashes()
    width = windows.width
    ngram_hashes = window_hashes(hashes, ngram_size)
    ranks = (ngram_hashes >> np.uint64(1)) + frequent_ngrams.may_hold(
        ngram_hashes
    ) * _FREQUENT_RANKS
    minimisers = sliding_reduce(ranks, width - ngram_size + 1, np.minimum)[
        windows.starts
    ]
    if (is_hot := minimisers >= _FREQUENT_RANKS).any():
        half = max(width // 2, ngram_size)
        minimisers[is_hot] = sliding_reduce(
            window_hashes(hashes, half), width - half + 1, np.minimum
        )[windows.starts[is_hot]]
    return minimisers


def _parcels(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    ngram_size = min(MINIMISER_WORDS, width)
    frequent_ngrams = _build_frequent_phrase_filter(texts, ngram_size)

    def build_shuffle_records(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_locations = np.zeros(len(batch), _LOCATION_DTYPE)
        doc_locations["id"], doc_locations["key"] = batch["id"], batch["key"]
        windows = _Windows.of(doc_locations, batch["text"], width)
        is_first, is_duplicate = windows.judge()

        minimisers = _compute_minimisers(windows, ngram_size, frequent_ngrams)
        run_starts, lengths = windows.runs(is_first, minimisers)
        bucket_ids = (mix64(minimisers[run_starts]) % np.uint64(buckets)).astype(
            np.int64
        )
        order = np.argsort(bucket_ids, kind="stable")
        locations, segments = windows.strands(run_starts[order], lengths[order])

        unique_buckets, counts = np.unique(bucket_ids, return_counts=True)
        bucket_texts = pc.binary_join(to_list_array(counts, segments), "\n")
        compress = zstandard.ZstdCompressor().compress
        records = [
            (
                bucket,
                compress(locations[start:stop].tobytes()),
                compress(words.as_buffer()),
            )
            for bucket, (start, stop), words in zip(
                unique_buckets, pairwise([0, *np.cumsum(counts)]), bucket_texts
            )
        ]
        local_duplicates = windows.located(*windows.runs(is_duplicate))
        records.append(
            (
                doc_locations["key"][0] % buckets,
                compress(local_duplicates.tobytes()),
                None,
            )
        )
        yield pa.record_batch(list(zip(*records)), _SHUFFLE_RECORD_SCHEMA)

    # Sort so that a retried task produces the same slices, and therefore deduplicates and emits the same windows.
    return map_slices(
        texts.sortWithinPartitions("id", "key"),
        build_shuffle_records,
        "bucket int, places binary, words binary",
    )


def _find_duplicates_in_bucket(
    batches: Iterator[pa.RecordBatch], width: int, fold_bytes: int
) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    locations, segments, pending_bytes = [], [], 0

    def build_buffered_windows() -> _Windows:
        lines = pc.split_pattern(pa.array(segments, pa.large_string()), "\n").flatten()
        return _Windows.of(np.concatenate(locations), lines, width)

    for record in (record for batch in batches for record in batch.to_pylist()):
        record_locations = np.frombuffer(decompress(record["places"]), _LOCATION_DTYPE)
        if record["words"] is None:
            yield record_locations
            continue
        locations.append(record_locations)
        segments.append(decompress(record["words"]))
        pending_bytes += len(segments[-1])
        if pending_bytes > fold_bytes:
            windows = build_buffered_windows()
            is_first, is_duplicate = windows.judge()
            yield windows.located(*windows.runs(is_duplicate))
            unique_locations, unique_segments = windows.strands(*windows.runs(is_first))
            locations, segments, pending_bytes = (
                [unique_locations],
                unique_segments.to_pylist(),
                0,
            )
            # Each compaction reprocesses the retained segments, so wait for at least as much new data before the next.
            fold_bytes = max(fold_bytes, unique_segments.nbytes)
    if pending_bytes:
        windows = build_buffered_windows()
        yield windows.located(*windows.runs(windows.judge()[1]))


def _find_duplicate_spans(docs: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    """Return word spans, possibly overlapping, that cover every window with an earlier occurrence."""
    texts = docs.select(*identity_columns(), sanitize_text().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        total_bytes // (bucket_bytes * _BUCKETS_PER_TASK), min_partitions
    )

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for locations in _find_duplicates_in_bucket(
            batches, width, fold_bytes=4 * bucket_bytes
        ):
            yield pa.record_batch(
                {
                    name: np.ascontiguousarray(locations[name])
                    for name in _LOCATION_DTYPE.names
                }
            )

    by_bucket = (
        _parcels(texts, width, num_partitions * _BUCKETS_PER_TASK)
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
    )
    return by_bucket.applyInArrow(find_spans, "id long, key long, start int, stop int")


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 20, bucket_bytes: int = 3 * 1024 * 1024
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller id or earlier in the same text.

    Words are split on ASCII whitespace and compared exactly, and duplicates are detected on the original input.
    ``text`` is rebuilt from the remaining words, each with its trailing whitespace. Texts with nothing to remove, such
    as nulls or texts shorter than a window, are unchanged. Different texts with the same id are ordered by hash.
    Identical rows are not treated as duplicates of each other.

    Adds ``n_words`` (the input word count), ``n_removed``, and ``removed_spans`` (the removed ranges as zero-based
    word offsets, with ``stop`` exclusive).

    Args:
        window: The number of words in a window.
        bucket_bytes: The target bytes of input text per bucket. Controls task memory without affecting the result.
    """
    spans = _find_duplicate_spans(docs, window, bucket_bytes)
    # Merge overlapping spans: with starts and stops sorted separately, gaps occur exactly where a start exceeds
    # the previous stop.
    boundaries = (
        spans.groupBy("id", "key")
        .agg(collect_set(struct("start", "stop")).alias("spans"))
        .select(
            "id",
            "key",
            sort_array("spans.start").alias("starts"),
            sort_array("spans.stop").alias("stops"),
        )
    )
    merged = boundaries.select(
        "id",
        "key",
        F.filter(
            "starts", lambda start, i: coalesce(start > get("stops", i - 1), lit(True))
        ).alias("start"),
        F.filter(
            "stops", lambda stop, i: coalesce(stop < get("starts", i + 1), lit(True))
        ).alias("stop"),
    )

    text = sanitize_text("row.text")
    has_duplicates = col("start").isNotNull()
    rows = pack_rows(docs, *identity_columns()).join(merged, ["id", "key"], "left")
    rows = rows.withColumn(
        "words", when(has_duplicates, regexp_extract_all(text, lit(rf"{WORD}\s*"), 0))
    )
    retained_slices = zip_with(
        array_prepend("stop", 0),
        array_append("start", size("words")),
        lambda begin, end: F.slice("words", begin + 1, end - begin),
    )
    result = struct(
        when(has_duplicates, array_join("kept", ""))
        .otherwise(col("row.text"))
        .alias("text"),
        when(has_duplicates, size("words"))
        .otherwise(word_count(text))
        .alias("n_words"),
        when(has_duplicates, size("words") - size("kept"))
        .otherwise(0)
        .cast("long")
        .alias("n_removed"),
    )
    # ``inline`` blocks predicate pushdown, so a later filter on the result cannot make Spark re-split the text per span.
    return unpack_rows(
        rows.withColumn("kept", flatten(retained_slices)).select(
            "row", "start", "stop", inline(array(result))
        ),
        text=col("text"),
        n_words=col("n_words"),
        n_removed=col("n_removed"),
        removed_spans=coalesce(arrays_zip("start", "stop"), array()),
    )

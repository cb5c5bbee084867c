"""Benchmark contamination detection, including items whose numbers, names or units were changed.

Documents and items are normalized to templates with typed placeholders (slots) for those words, then joined on the
hashes of sliding windows. Matching windows at the same offset between a document and an item form an alignment. It is
valid only if its substitutions are consistent: each item value maps to one document value, and distinct names stay
distinct. A Bloom filter of the benchmark windows prunes nearly all of the corpus before the join. Documents with too
few hits to be a leak are also pruned, so a short common phrase does not join them to every item that contains it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    sequence,
    size,
    sort_array,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyworth.llm.bloom import build_bloom_filter
from tallyworth.llm.documents import (
    identity_columns,
    map_slices,
    pack_rows,
    sanitize_text,
    unpack_rows,
)
from tallyworth.llm.words import (
    to_list_array,
    hash_strings,
    sizes_to_offsets,
    concat_ranges,
    split_bare_words,
    window_hashes,
)
from tallyworth.operators.joins import distinct_keys
from tallyworth.sources.scratch import materialize

# Spelled-out English numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNIT_SIGNS = "$€£¥%°"
UNITS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft yard
yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs ml liter liters
litre litres gallon gallons cup cups second seconds minute minutes hour hours day days week weeks month months year
years mph kph cent cents dollar dollars euro euros yen percent degree degrees""".split() + list(
    UNIT_SIGNS
)

# English words that commonly start a sentence or question. Any other capitalised word is treated as a name.
SENTENCE_STARTERS = """a after all an and as at before but by calculate each every find for from how i if in is it of on so
suppose that the then there these this to we what when where which while who why with you""".split()

# Pronouns change along with names, so they are all normalized to one token.
PRONOUNS = "he she they him her them his hers their".split()

# A window with fewer non-placeholder words is too generic as a template and must match verbatim.
MIN_FIXED_WORDS = 4

_WINDOW_SCHEMA = "position int, template long, slots array<string>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for contamination detection.

    Attributes:
        window: Window size in words. A shorter item forms a single window.
        min_words: Minimum number of words that matching windows must cover in both the item and the document. A
            shorter item must be fully covered.
        min_item_words: Minimum item length. Shorter items, such as the answer 'Yes', match by chance and are ignored.
    """

    window: int = 8
    min_words: int = 13
    min_item_words: int = 5


class _Templates:
    """A batch of lowercased texts with numbers, units and names marked as slots."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.replace_substring_regex(
            pc.replace_substring(texts, "_", " "), r"(\d)[.,](\d)", r"\1_\2"
        )
        texts = pc.replace_substring_regex(texts, rf"\d[\d_]*|[{UNIT_SIGNS}]", r" \0 ")
        self.words = split_bare_words(texts, also=f"_{UNIT_SIGNS}")
        lower = pc.utf8_lower(self.words.vocabulary)

        def is_in(words: list[str]) -> pa.Array:
            return pc.is_in(lower, pa.array(words))

        is_number = pc.or_(
            pc.ascii_is_decimal(pc.utf8_slice_codeunits(lower, 0, 1)),
            is_in(NUMBER_WORDS),
        )
        is_name = pc.and_not(
            pc.utf8_is_title(self.words.vocabulary), is_in(SENTENCE_STARTERS + PRONOUNS)
        )
        slot_types = pc.case_when(
            pc.make_struct(is_number, is_in(UNITS), is_name),
            "<number>",
            "<unit>",
            "<name>",
        )
        normalized = pc.if_else(is_in(PRONOUNS), "they", lower)

        self._values = pc.binary_join_element_wise(slot_types, lower, "")
        self._is_slot = slot_types.is_valid().to_numpy(zero_copy_only=False)[
            self.words.ids
        ]
        self._slots_before = sizes_to_offsets(self._is_slot)
        self._verbatim = hash_strings(normalized)[self.words.ids]
        self._template = hash_strings(pc.coalesce(slot_types, normalized))[
            self.words.ids
        ]

    def hashes(self, width: int) -> np.ndarray:
        """Return the hash of the window starting at each word."""
        fixed_words = width - (self._slots_before[width:] - self._slots_before[:-width])
        template = window_hashes(self._template, width)
        verbatim = window_hashes(self._verbatim, width)
        return np.where(fixed_words >= MIN_FIXED_WORDS, template, verbatim)

    def columns(
        self,
        row_indices: np.ndarray,
        starts: np.ndarray,
        width: int,
        hashes: np.ndarray,
    ) -> dict:
        """Build the ``_WINDOW_SCHEMA`` columns for the given windows."""
        word_indices = concat_ranges(starts, np.full(len(starts), width))
        slot_values = self._values.take(
            self.words.ids[word_indices[self._is_slot[word_indices]]]
        )
        return {
            "position": (starts - self.words.offsets[row_indices]).astype(np.int32),
            "template": hashes[starts].view(np.int64),
            "slots": to_list_array(
                self._slots_before[starts + width] - self._slots_before[starts],
                slot_values,
            ),
        }


def _build_item_windows(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    def extract_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        templates = _Templates(batch["text"])
        word_counts = templates.words.sizes().astype(np.int32)
        widths = np.minimum(word_counts, config.window) * (
            word_counts >= config.min_item_words
        )
        for width in np.unique(widths[widths > 0]).tolist():
            row_indices, starts = templates.words.windows(width)
            row_indices, starts = (
                row_indices[widths[row_indices] == width],
                starts[widths[row_indices] == width],
            )
            key_cols = {
                name: batch[name].take(row_indices) for name in ("item_id", "item_key")
            }
            size_cols = {
                "item_words": word_counts[row_indices],
                "width": widths[row_indices],
            }
            yield pa.record_batch(
                key_cols
                | size_cols
                | templates.columns(row_indices, starts, width, templates.hashes(width))
            )

    # The lowercase variant has no name slots, so it matches copies whose case was changed.
    case_variants = explode(array(sanitize_text(), F.lower(sanitize_text()))).alias(
        "text"
    )
    items = benchmark.select(
        "item_id", xxhash64(sanitize_text()).alias("item_key"), case_variants
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    return map_slices(
        items,
        extract_windows,
        f"item_id {id_type}, item_key long, item_words int, width int, {_WINDOW_SCHEMA}",
    ).distinct()


def _document_windows(
    docs: DataFrame, item_windows: DataFrame, min_words: int
) -> DataFrame:
    item_bloom = build_bloom_filter(item_windows, "template")
    short_item_bloom = build_bloom_filter(
        item_windows.filter(col("item_words") < min_words), "template"
    )
    widths = [row.width for row in item_windows.select("width").distinct().collect()]

    def extract_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        templates = _Templates(batch["text"])
        for width in widths:
            hashes = templates.hashes(width)
            starts = np.flatnonzero(item_bloom.may_hold(hashes))
            row_indices = (
                np.searchsorted(templates.words.offsets, starts, side="right") - 1
            )
            in_bounds = starts + width <= templates.words.offsets[row_indices + 1]
            row_indices, starts = row_indices[in_bounds], starts[in_bounds]
            covered_counts = np.bincount(
                row_indices, np.minimum(np.diff(starts, prepend=-width), width)
            )
            is_candidate = (
                covered_counts[row_indices] >= min_words
            ) | short_item_bloom.may_hold(hashes[starts])
            row_indices, starts = row_indices[is_candidate], starts[is_candidate]
            key_cols = {
                name: batch[name].take(row_indices) for name in ("doc_id", "document")
            }
            yield pa.record_batch(
                key_cols | templates.columns(row_indices, starts, width, hashes)
            )

    texts = docs.select(
        col("doc_id").cast("long"), _document_key(), sanitize_text().alias("text")
    )
    return map_slices(
        texts, extract_windows, f"doc_id long, document string, {_WINDOW_SCHEMA}"
    )


def _document_key() -> Column:
    return concat_ws("/", *identity_columns()).alias("document")


def _is_consistent_substitution(substitutions: Column) -> Column:
    """Check that distinct 'item value=document value' pairs map each item value once, and map names one-to-one."""

    def is_unique(pairs: Column, side: int) -> Column:
        return size(
            array_distinct(transform(pairs, lambda p: substring_index(p, "=", side)))
        ) == size(pairs)

    return is_unique(substitutions, 1) & is_unique(
        F.filter(substitutions, lambda pair: pair.startswith("<name>")), -1
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    item_windows = materialize(_build_item_windows(benchmark, config))
    items = item_windows.withColumnsRenamed(
        {"position": "item_position", "slots": "item_slots"}
    )
    pair_keys = ("doc_id", "document", "item_id", "item_key", "item_words")

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    word_positions = sequence("item_position", col("item_position") + col("width") - 1)
    alignments = (
        _document_windows(docs, item_windows, config.min_words)
        .join(items, "template")
        .groupBy(*pair_keys, (col("position") - col("item_position")).alias("shift"))
        .agg(
            collect_union(word_positions).alias("covered"),
            collect_union(
                when(col("slots") == col("item_slots"), word_positions)
            ).alias("verbatim"),
            collect_union(
                zip_with(
                    "item_slots", "slots", lambda old, new: concat_ws("=", old, new)
                )
            ).alias("fillings"),
        )
    )
    # If an alignment's substitutions are inconsistent, count only the windows that match verbatim.
    matched_positions = when(
        _is_consistent_substitution(col("fillings")), col("covered")
    ).otherwise(col("verbatim"))
    return (
        alignments.groupBy(*pair_keys)
        .agg(
            size(collect_union(matched_positions)).alias("matched_words"),
            size(
                collect_union(
                    transform(matched_positions, lambda pos: pos + col("shift"))
                )
            ).alias("document_words"),
            size(collect_union(col("verbatim"))).alias("verbatim_words"),
        )
        .filter(
            least("matched_words", "document_words")
            >= least(lit(config.min_words), "item_words")
        )
        .select(
            "doc_id",
            "document",
            "item_id",
            "matched_words",
            (col("matched_words") / col("item_words")).alias("coverage"),
            (col("verbatim_words") < col("matched_words")).alias("reparameterised"),
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and matching item in ``benchmark`` (``item_id``, ``text``).

    Output columns are ``doc_id``, ``item_id``, ``matched_words`` (item words matched), ``coverage`` (their fraction of
    the item) and ``reparameterised`` (whether some match only with substituted values). Case and punctuation are
    ignored. Null and empty texts never match, and duplicate rows in either table count once.
    """
    return _match_benchmark_items(docs, benchmark, config).drop("document")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, their maximum ``coverage`` and ``reparameterised``."""
    per_document = (
        _match_benchmark_items(docs, benchmark, config)
        .groupBy("document")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return unpack_rows(
        pack_rows(docs, _document_key()).join(per_document, "document", "left"),
        contaminated=col("coverage").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        coverage=coalesce("coverage", lit(0.0)),
        reparameterised=coalesce("reparameterised", lit(False)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. An empty benchmark keeps all rows."""
    contaminated_keys = distinct_keys(
        _match_benchmark_items(docs, benchmark, config), "document"
    )
    return unpack_rows(
        pack_rows(docs, _document_key()).join(
            contaminated_keys, "document", "left_anti"
        )
    )

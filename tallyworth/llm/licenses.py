"""License detection using an exact set-similarity join built with native DataFrame operations.

Texts are split into blocks with 50% overlap, and a block matches a template if it contains enough of the template's
distinct words. Words are ordered by corpus frequency, rarest first. A block with none of a template's first few
words cannot match, so only those are indexed (prefix filter). A block must have at least as many words as the
required overlap, both in total (length filter) and from the first shared word onward (positional filter). Remaining
candidates are verified by computing the exact overlap and, for phrases, checking word order. The similarity join
does not shuffle any text.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tallyworth.llm.documents import (
    identity_columns,
    pack_rows,
    sanitize_text,
    unpack_rows,
)
from tallyworth.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyworth.sources.scratch import literal_frame

# A word is a run of ASCII letters, digits or non-ASCII characters. Separators are listed individually because
# Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)

# Limit total template size because the index is broadcast and the vocabulary is embedded in the query plan.
MAX_TEMPLATE_WORDS = 100_000

_INDEX_SCHEMA = "rank long, template int, label string, needed int, template_ranks array<long>, phrase array<string>"


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(_WORD_PATTERN),
        0,
    )


def _tokenize_template(template: LicenseTemplate) -> list[str]:
    return re.findall(_WORD_PATTERN, template.text.encode().lower().decode())


def _sort_by_frequency_desc(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    words_df = docs.select(explode(_tokenize(sanitize_text())).alias("word"))
    counts = dict(
        words_df.filter(col("word").isin(sorted(vocabulary)))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (-counts.get(word, 0), word))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], vocabulary: list[str], threshold: float
) -> list[tuple]:
    """Build rows matching ``_INDEX_SCHEMA``. Ranks are negated vocabulary positions, so rare words sort first."""
    rank_by_word = {
        word: -position for position, word in enumerate(vocabulary, start=1)
    }
    rows = []
    for idx, template in enumerate(templates):
        words = _tokenize_template(template)
        ranks = sorted({rank_by_word[word] for word in words})
        min_overlap = (
            len(ranks)
            if template.is_phrase
            else math.ceil(threshold * len(ranks) - 1e-9)
        )
        phrase = words if template.is_phrase else []
        rows += [
            (rank, idx, template.label, min_overlap, ranks, phrase)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    return rows


def _split_into_blocks(
    docs: DataFrame, vocabulary: list[str], stride: int
) -> DataFrame:
    """Return each block's starting word ``offset``, its ``words``, and the sorted ``ranks`` of its vocabulary words."""
    tokenized_df = docs.select(
        *identity_columns(), _tokenize(sanitize_text()).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words"), lit(1)), lit(stride))
    blocks = transform(starts, lambda start: F.slice("words", start, 2 * stride))
    blocks_df = tokenized_df.select(
        "id", "key", posexplode(blocks).alias("block", "words")
    )
    vocab_words = array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    ranks = sort_array(
        transform(vocab_words, lambda word: -array_position(lit(vocabulary), word))
    )
    offset = col("block").cast("long") * stride
    return blocks_df.select(
        "id", "key", offset.alias("offset"), "words", ranks.alias("ranks")
    )


def _match_templates(
    docs: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    word_lists = [_tokenize_template(template) for template in templates]
    if (
        not word_lists
        or not all(word_lists)
        or sum(map(len, word_lists)) > MAX_TEMPLATE_WORDS
        or not 0 < threshold <= 1
    ):
        raise ValueError(
            f"templates need 1 to {MAX_TEMPLATE_WORDS} words, and the threshold must lie in (0, 1]"
        )
    stride = max(map(len, word_lists))
    vocabulary = _sort_by_frequency_desc(docs, set().union(*word_lists))
    index_df = literal_frame(
        docs.sparkSession,
        _build_prefix_index(templates, vocabulary, threshold),
        _INDEX_SCHEMA,
    )

    probes_df = _split_into_blocks(docs, vocabulary, stride).select(
        "*", posexplode_outer("ranks").alias("place", "rank")
    )
    length_filter = size("ranks") >= col("needed")
    positional_filter = size("ranks") - col("place") >= col("needed")
    candidates_df = probes_df.join(broadcast(index_df), "rank").filter(
        length_filter & positional_filter
    )

    # The join emits each pair once per shared prefix word. Keep only the first to deduplicate without a shuffle.
    overlap = array_intersect("ranks", "template_ranks")
    matched_df = candidates_df.filter(
        (array_min(overlap) == col("rank")) & (size(overlap) >= col("needed"))
    )

    is_phrase = size("phrase") > 0
    first_half = sequence(lit(0), lit(stride - 1))
    phrase_starts = F.filter(
        first_half,
        lambda start: F.slice("words", start + 1, size("phrase")) == col("phrase"),
    )
    spans_df = matched_df.withColumn(
        "shift", explode(when(is_phrase, phrase_starts).otherwise(array(lit(0))))
    )
    start = col("offset") + col("shift")
    match = struct(
        start.alias("start"),
        (start + when(is_phrase, size("phrase")).otherwise(size("words"))).alias(
            "stop"
        ),
        "template",
        "label",
        (size(overlap) / size("template_ranks")).alias("containment"),
    )
    return spans_df.select("id", "key", match.alias("match"))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, which lists every phrase occurrence and every block containing a notice.

    Each match has zero-based word offsets ``start`` and ``stop`` (exclusive), the ``template`` index and ``label``,
    and ``containment``, the fraction of the template's distinct words that were found. Matches are sorted by these
    fields. Only ASCII letters are lowercased. Null and empty texts have no words and no matches.

    Args:
        templates: Templates to match. Blocks are twice the length of the longest, so any occurrence fits in a block.
        threshold: Minimum containment for a notice to match.
    """
    matches_df = (
        _match_templates(docs, templates, threshold)
        .groupBy("id", "key")
        .agg(collect_set("match").alias("matches"))
    )
    n_words = (
        regexp_count(sanitize_text(), lit(_WORD_PATTERN)).cast("long").alias("n_words")
    )
    joined_df = pack_rows(docs, *identity_columns(), n_words).join(
        matches_df, ["id", "key"], "left"
    )
    return unpack_rows(
        joined_df,
        n_words=col("n_words"),
        matches=coalesce(sort_array("matches"), array()),
    )

"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive segments, which are processed in batches. The network predicts language
probabilities for every byte, and a document's probabilities are the mean over all its bytes.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tallyworth.llm.documents import (
    pack_rows,
    make_text_udf,
    sanitize_text,
    unpack_rows,
    with_struct_fields,
)
from tallyworth.llm.gru import PAD, Network
from tallyworth.llm.learning import Adam, sample_per_label
from tallyworth.llm.words import to_list_array, concat_ranges, texts_to_bytes

UNDETERMINED = "und"

SEGMENT_BYTES = 64

# Training and inference batch sizes in segments, small enough to fit in the CPU cache.
_TRAINING_SEGMENTS, _READING_SEGMENTS = 96, 1024

_LETTER = r"\p{L}"


def _build_padded_segments(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return one column of bytes per start offset, padded from the corresponding stop offset onward."""
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(
        positions < stops, data.take(positions, mode="clip").astype(np.intp), PAD
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network

    def _read(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, non-padding mask and per-byte probabilities for each batch of segments."""
        data, offsets = texts_to_bytes(texts)
        segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
        text_idx = np.repeat(np.arange(len(texts)), segment_counts)
        starts = offsets[text_idx] + concat_ranges(0, segment_counts) * SEGMENT_BYTES
        for batch_start in range(0, len(starts), _READING_SEGMENTS):
            batch = slice(batch_start, batch_start + _READING_SEGMENTS)
            symbols = _build_padded_segments(
                data, starts[batch], offsets[text_idx[batch] + 1]
            )
            yield text_idx[batch], symbols != PAD, self.network.probabilities(symbols)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probability for each text and language."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_idx, byte_mask, probs in self._read(texts):
            probs *= byte_mask.astype(probs.dtype)[:, None]
            np.add.at(totals, text_idx, probs.sum(axis=0).T)
        return totals / np.maximum(pc.binary_length(texts).to_numpy(), 1)[:, None]

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        offsets = texts_to_bytes(texts)[1]
        labels = np.zeros(offsets[-1], np.int64)
        if self.languages and len(labels):
            labels = np.concatenate(
                [
                    probs.argmax(axis=1).T[byte_mask.T]
                    for _, byte_mask, probs in self._read(texts)
                ]
            )
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        span_counts = np.diff(np.searchsorted(boundaries, offsets))
        text_starts = np.repeat(offsets[:-1], span_counts)
        lang_codes = pa.array(self.languages or [UNDETERMINED])
        fields = [
            boundaries[:-1] - text_starts,
            boundaries[1:] - text_starts,
            lang_codes.take(labels[boundaries[:-1]]),
        ]
        return to_list_array(
            span_counts, pa.StructArray.from_arrays(fields, ["start", "stop", "lang"])
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probabilities = self.probabilities(texts)[has_letter]
            predictions[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    *,
    label: str = "lang",
    rows_per_label: int = 2000,
    excerpt_chars: int = 1000,
    hidden: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the column named by ``label``, skipping rows with a null label or no letters.

    If no rows remain, the model has no languages and predicts every text as undetermined.

    Args:
        rows_per_label, excerpt_chars: Training sample limits: the number of documents per language, and the length
            of the excerpt taken from each at a hash-based offset.
        hidden: Hidden state size per direction. Increase it, along with ``steps``, for more than a few languages.
        steps: Number of optimiser steps.
    """
    text = sanitize_text()
    start = (
        pmod(
            xxhash64(text, lit(seed)),
            greatest(length(text) - excerpt_chars + 1, lit(1)),
        )
        + 1
    )
    excerpt = substring(text, start.cast("int"), excerpt_chars).alias("text")
    excerpts_df = docs.filter(text.rlike(_LETTER)).select(
        "doc_id", col(label).cast("string").alias("label"), excerpt
    )
    sample = sample_per_label(excerpts_df, rows_per_label).toArrow()

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = Network.untrained(hidden, len(languages), rng)
    if len(languages) > 1:
        data, offsets = texts_to_bytes(sample["text"].combine_chunks())
        sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))
        optimiser = Adam(network.parameters(), rate=0.03, steps=steps)
        for _ in range(steps):
            text_idx = rng.choice(len(labels), _TRAINING_SEGMENTS, p=sampling_probs)
            stops = offsets[text_idx + 1]
            symbols = _build_padded_segments(
                data, rng.integers(offsets[text_idx], stops), stops
            )
            optimiser.step(network.gradients(symbols, labels[text_idx]))
    return LanguageModel(tuple(languages), network)


def _predict_language(model: LanguageModel) -> Column:
    return make_text_udf(model.predict, "lang_pred string, score double")(
        sanitize_text()
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its probability as ``score``.

    Null texts and texts without letters get 'und' with score 0. Ties are broken alphabetically.
    """
    return with_struct_fields(docs, _predict_language(model))


def label_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans``, which segment each text by language: UTF-8 byte offsets ``start`` and ``stop``, and ``lang``.

    Null and empty texts have no spans.
    """
    spans_udf = make_text_udf(
        model.spans, "array<struct<start: long, stop: long, lang: string>>"
    )
    return docs.withColumn("spans", spans_udf(sanitize_text()))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all model languages) with at least ``min_score``.

    Undetermined texts are dropped. A null ``lang`` is filled in with the prediction.
    """
    allowed_langs = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    scored_df = pack_rows(docs, _predict_language(model).alias("found"))
    filtered_df = scored_df.filter(
        col("found.lang_pred").isin(allowed_langs) & (col("found.score") >= min_score)
    )
    input_lang_cols = ["row.lang"] if "lang" in docs.columns else []
    return unpack_rows(filtered_df, lang=coalesce(*input_lang_cols, "found.lang_pred"))

"""Score text quality with a factorisation machine (Rendle, 2010).

Each document is a sparse vector of hashed words, structural statistics and hashed metadata. The model learns a weight
and a low-rank factor vector per feature, and models pairwise interactions as dot products of those vectors. The sum
over all pairs equals half of (square of the sum - sum of the squares), so scoring takes linear time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, expr, lit

from tallyworth.llm.documents import make_text_udf, sanitize_text, with_struct_fields
from tallyworth.llm.learning import Adam, sample_labelled_texts, sigmoid
from tallyworth.llm.words import (
    TokenizedBatch,
    to_list_array,
    hash_strings,
    concat_ranges,
    split_words,
)

# The fraction of words matching each pattern is a feature: no letters, contains a digit, contains a symbol,
# consecutive punctuation, ends a sentence, ends a clause.
_WORD_PATTERNS = (
    r"^\PL*$",
    r"\d",
    r"[#$%&*+<=>@^_|~]",
    r"[[:punct:]]{2}",
    r"\pL[.!?]$",
    r"\pL[,;:]$",
)

# Each statistic is in [0, 1] and is both used as a numeric feature and one-hot encoded into this many bins.
_BINS = 10

# Number of leading feature indices reserved for the statistics.
_RESERVED_FEATURES = 256

_BATCH_ROWS = 128


@dataclass(frozen=True)
class Vectors:
    """A batch of sparse vectors; ``sizes`` gives each vector's number of entries in ``features`` and ``values``."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, rows: np.ndarray) -> "Vectors":
        entries = concat_ranges(
            (np.cumsum(self.sizes) - self.sizes)[rows], self.sizes[rows]
        )
        return Vectors(self.sizes[rows], self.features[entries], self.values[entries])


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedBatch, distinct_word_counts: np.ndarray
) -> np.ndarray:
    """Return one row of structural statistics per text, clipped to [0, 1]."""
    row_indices = words.owners()
    word_counts = np.maximum(words.sizes(), 1)
    vocabulary = words.vocabulary

    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        return (
            np.bincount(
                row_indices,
                vocab_values.to_numpy(zero_copy_only=False)[words.ids],
                len(texts),
            )
            / word_counts
        )

    repeats_previous_word = (words.ids[1:] == words.ids[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    columns = [
        *(
            mean_per_text(pc.match_substring_regex(vocabulary, pattern))
            for pattern in _WORD_PATTERNS
        ),
        mean_per_text(pc.utf8_is_upper(vocabulary)),
        mean_per_text(pc.utf8_is_title(vocabulary)),
        mean_per_text(pc.utf8_length(vocabulary)) / 16,
        np.bincount(row_indices[1:], repeats_previous_word, len(texts)) / word_counts,
        1 - distinct_word_counts / word_counts,
        pc.count_substring(texts, "\n").to_numpy() / word_counts,
        np.log2(word_counts) / 16,
    ]
    return np.stack(columns, axis=1).clip(0, 1)


def vectorise(texts: pa.Array, metadata: pa.Array, dimensions: int) -> Vectors:
    """Build sparse feature vectors, with statistics in the leading dimensions and hashed words and metadata in the rest."""
    words = split_words(texts)

    def hash_features(strings: pa.Array) -> np.ndarray:
        return _RESERVED_FEATURES + (
            hash_strings(strings) % np.uint64(dimensions - _RESERVED_FEATURES)
        ).astype(np.int64)

    normalised_vocab = pc.ascii_trim(pc.utf8_lower(words.vocabulary), ".,;:\"'()")
    flat_indices, counts = np.unique(
        words.owners() * dimensions + hash_features(normalised_vocab)[words.ids],
        return_counts=True,
    )
    word_rows, word_features = np.divmod(flat_indices, dimensions)

    statistics = _compute_text_statistics(
        texts, words, np.bincount(word_rows, minlength=len(texts))
    )
    stat_rows, stat_indices = np.indices(statistics.shape).reshape(2, -1)
    bins = np.minimum(statistics.ravel() * _BINS, _BINS - 1).astype(np.int64)
    tags = metadata.flatten()
    row_indices, features, values = (
        np.concatenate(parts)
        for parts in zip(
            (word_rows, word_features, np.sqrt(counts / words.sizes()[word_rows]) / 4),
            (stat_rows, stat_indices * (_BINS + 1), statistics.ravel()),
            (stat_rows, stat_indices * (_BINS + 1) + 1 + bins, np.full(len(bins), 0.5)),
            (
                np.repeat(np.arange(len(texts)), metadata.value_lengths()),
                hash_features(tags),
                np.full(len(tags), 0.5),
            ),
        )
    )
    order = np.argsort(row_indices, kind="stable")
    return Vectors(
        np.bincount(row_indices), features[order], values[order].astype(np.float32)
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a global ``bias``, per-feature linear ``weights``, and ``factors`` of shape (rank, features)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, vectors: Vectors) -> np.ndarray:
        return self._evaluate(vectors)[0]

    def gradients(self, vectors: Vectors, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        logits, terms, sums = self._evaluate(vectors)
        errors = (sigmoid(logits) - labels) / len(labels)
        row_indices = vectors.owners()
        entry_grads = errors[row_indices] * vectors.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(vectors.features, values, len(self.weights)).astype(
                self.weights.dtype
            )

        factor_grads = [
            sum_by_feature(entry_grads * (total[row_indices] - term))
            for term, total in zip(terms, sums)
        ]
        return [
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads),
            np.stack(factor_grads),
        ]

    def _evaluate(self, vectors: Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.cumsum(vectors.sizes) - vectors.sizes
        terms = self.factors.take(vectors.features, axis=1) * vectors.values
        sums = np.add.reduceat(terms, starts, axis=1, dtype=np.float64)
        unary_terms = self.weights[vectors.features] * vectors.values - 0.5 * (
            terms * terms
        ).sum(axis=0)
        logits = (
            self.bias
            + np.add.reduceat(unary_terms, starts, dtype=np.float64)
            + 0.5 * (sums * sums).sum(axis=0)
        )
        return logits, terms, sums


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the SQL expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def _metadata_tags(metadata: Sequence[str]) -> Column:
    tags = (
        concat_ws(" ", lit(expression), expr(expression).cast("string"))
        for expression in metadata
    )
    return array(*tags).cast("array<string>")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    metadata: Sequence[str] = (),
    rows_per_label: int = 5000,
    dimensions: int = 1 << 16,
    rank: int = 8,
    steps: int = 200,
    penalty: float = 3e-4,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents that ``labels`` (``doc_id`` and the label column) marks as high (1) or low (0) quality.

    If there are no labelled documents, the model scores every text 0.5.

    Args:
        metadata: Column names or SQL expressions to use as categorical features. Null is its own category.
        rows_per_label: The sample size limit per label. Executors vectorise the full texts, so no text is collected.
        dimensions, rank: The number of features after hashing, and the number of latent factors per feature.
        steps, penalty: The number of optimiser steps, and the L2 regularisation strength.
    """

    def extract_features(texts: pa.Array, tags: pa.Array) -> pa.Array:
        vectors = vectorise(texts, tags, dimensions)
        lists = [
            to_list_array(vectors.sizes, vectors.features.astype(np.int32)),
            to_list_array(vectors.sizes, vectors.values),
        ]
        return pa.StructArray.from_arrays(lists, ["features", "values"])

    examples = sample_labelled_texts(
        docs, labels, label, rows_per_label, _metadata_tags(metadata).alias("tags")
    )
    vector = make_text_udf(
        extract_features, "features array<int>, values array<float>"
    )("text", "tags")
    sample = with_struct_fields(examples, vector).drop("text", "tags").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])

    fm = FactorisationMachine(
        *(np.zeros(shape, np.float32) for shape in (1, dimensions, (rank, dimensions)))
    )
    if len(sample):
        entries = (
            pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")
        )
        vectors = Vectors(pc.list_value_length(sample["features"]).to_numpy(), *entries)
        targets = sample["label"].to_numpy()
        sample_weights = sample["weight"].to_numpy()
        rng = np.random.default_rng(seed)
        fm.factors[:] = rng.normal(0, 0.01, fm.factors.shape)
        optimiser = Adam([fm.bias, fm.weights, fm.factors], rate=0.02, steps=steps)
        for batch_indices in rng.choice(
            len(sample), (steps, _BATCH_ROWS), p=sample_weights / sample_weights.sum()
        ):
            bias_grad, weight_grads, factor_grads = fm.gradients(
                vectors.take(batch_indices), targets[batch_indices]
            )
            optimiser.step(
                [
                    bias_grad,
                    weight_grads + penalty * fm.weights,
                    factor_grads + penalty * fm.factors,
                ]
            )
    return QualityModel(fm, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a text is high quality. Null and empty texts are scored as having no words."""
    fm = model.machine

    def score(texts: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(sigmoid(fm.logits(vectorise(texts, tags, len(fm.weights)))))

    return docs.withColumn(
        "score",
        make_text_udf(score, "double")(sanitize_text(), _metadata_tags(model.metadata)),
    )

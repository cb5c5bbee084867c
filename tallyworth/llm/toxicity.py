"""Toxic passage detection using maximal scoring segments.

Each word is scored by its toxic-to-clean log-odds minus a small drift, so clean text has a negative expected score. A
single linear scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text, segment scores follow an extreme
value distribution (Karlin and Altschul, 1990). This gives each segment an E-value: the number of segments expected to
score at least as high by chance in a text of that length. The surprisals (negative log E-values) of the significant
segments are summed to derive an evidence score, which logistic calibration converts to a probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, length, lit, ln, substring, when

from tallyworth.llm.documents import (
    map_slices,
    make_text_udf,
    sanitize_text,
    with_struct_fields,
)
from tallyworth.llm.learning import sample_labelled_texts, sigmoid
from tallyworth.llm.words import GOLDEN_GAMMA, TokenizedBatch, split_bare_words
from tallyworth.sources.scratch import materialize

# Words missing from the lexicon fall back to their stem: a prefix of this length plus a hyphen.
STEM_LETTERS = 5

# Minimum significance (G statistic) and effect size for a term to enter the lexicon. All other terms are neutral.
MIN_G_STATISTIC, MIN_LOG_ODDS = 15.0, 2.0

# Dirichlet prior: the pseudocount added to each term, split between the classes in proportion to their sizes.
PRIOR_PSEUDOCOUNT = 0.5

# Prior intercept and slope. They give a 50% toxicity probability to a text that arises by chance about once in 100.
_CALIBRATION_PRIOR = (-7.0, 4.0)

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_RESULT_SCHEMA = "evidence double, passages array<struct<start: long, stop: long, log_odds: double, e_value: double>>"


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return the start, stop and score of every maximal scoring segment of a sequence, in linear time.

    ``positive_steps`` holds, for each positive score in order, its position and the cumulative sum before and after it.
    """
    segments = []
    for position, low, high in positive_steps:
        start, prev_index = position, len(segments) - 1
        while prev_index >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = segments[prev_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del segments[prev_index:]
            prev_index = back_pointer
        segments.append((start, position + 1, low, high, prev_index))
    return [(start, stop, high - low) for start, stop, low, high, _ in segments]


def estimate_extreme_value_params(
    scores: np.ndarray, probs: np.ndarray
) -> tuple[float, float]:
    """Estimate ``decay`` and ``rate`` such that ``rate * n * exp(-decay * s)`` segments of n random words reach score s.

    Word scores are drawn from ``scores`` with probabilities ``probs``. The distribution requires a negative expected
    score and at least one positive score; otherwise the parameters for plain log-odds are returned.
    """
    mean = probs @ scores
    if mean >= 0 or scores.max() <= 0:
        return 1.0, 1.0
    low, decay = 0.0, 100 / scores.max()
    for _ in range(60):
        mid = (low + decay) / 2
        low, decay = (mid, decay) if probs @ np.exp(mid * scores) < 1 else (low, mid)
    return decay, decay * mean**2 / (probs @ (scores * np.exp(decay * scores)))


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    return split_bare_words(pc.utf8_lower(texts))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of words and stems with their log-odds, plus calibration parameters."""

    terms: pa.Array
    log_odds: np.ndarray
    drift: float
    max_e_value: float
    decay: float
    rate: float
    curve: tuple[float, float] = _CALIBRATION_PRIOR

    def word_log_odds(self, words: pa.Array) -> np.ndarray:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), "-", ""
        )
        term_indices = pc.coalesce(
            pc.index_in(words, self.terms),
            pc.index_in(stems, self.terms),
            len(self.terms),
        )
        return np.append(self.log_odds, 0.0)[term_indices.to_numpy()]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        scores = self.word_log_odds(words.vocabulary)[words.ids] - self.drift
        evidence, passages = zip(
            *(
                self._judge(scores[start:stop])
                for start, stop in pairwise(words.offsets)
            )
        )
        columns = [
            pa.array(evidence, pa.float64()),
            pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["evidence", "passages"])

    def _judge(self, scores: np.ndarray) -> tuple[float, list]:
        positive_idx = np.flatnonzero(scores > 0)
        if not len(positive_idx):
            return 0.0, []
        totals = np.cumsum(scores)[positive_idx]
        segments = find_maximal_segments(
            zip(
                positive_idx.tolist(),
                (totals - scores[positive_idx]).tolist(),
                totals.tolist(),
            )
        )
        surprisals = [
            self.decay * score - math.log(self.rate * len(scores))
            for _, _, score in segments
        ]
        significant = [
            pair
            for pair in zip(segments, surprisals)
            if pair[1] >= -math.log(self.max_e_value)
        ]
        surprisal = (
            sum(value for _, value in significant) if significant else max(surprisals)
        )
        return math.log1p(np.logaddexp(0, surprisal)), [
            (*segment, math.exp(-value)) for segment, value in significant
        ]


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count the distinct contexts of each word per class, so that duplicated text counts only once."""

    def extract_contexts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _tokenize(batch["text"])
        hashes = words.hashes()
        text_indices = words.owners()
        context = np.zeros_like(hashes)
        same_text = text_indices[1:] == text_indices[:-1]
        context[1:] += hashes[:-1] * GOLDEN_GAMMA * same_text
        context[:-1] += hashes[1:] * same_text
        columns = [
            words.vocabulary.take(words.ids),
            context.astype(np.int32),
            batch["label"].take(text_indices),
        ]
        yield pa.record_batch(columns, ["term", "context", "label"])

    contexts = map_slices(
        examples.select("text", "label"),
        extract_contexts,
        "term string, context int, label int",
    ).distinct()
    return contexts.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )


def _build_lexicon(
    counts: DataFrame, total_toxic: int, total_clean: int, max_terms: int
) -> pa.Table:
    stem = concat(substring("term", 1, STEM_LETTERS), lit("-")).alias("term")
    stem_counts = (
        counts.filter(length("term") >= STEM_LETTERS)
        .groupBy(stem)
        .sum("toxic", "clean")
    )
    toxic = col("toxic")
    clean = col("clean")
    toxic_share = total_toxic / (total_toxic + total_clean)

    def deviance(observed: Column, expected_share: float) -> Column:
        return when(
            observed > 0,
            2 * observed * ln(observed / ((toxic + clean) * expected_share)),
        ).otherwise(0.0)

    clean_prob = (clean + PRIOR_PSEUDOCOUNT * (1 - toxic_share)) / total_clean
    terms = counts.union(stem_counts).select(
        "term",
        clean_prob.alias("clean_share"),
        ln((toxic + PRIOR_PSEUDOCOUNT * toxic_share) / total_toxic / clean_prob).alias(
            "log_odds"
        ),
        (deviance(toxic, toxic_share) + deviance(clean, 1 - toxic_share)).alias("g"),
    )
    significant_terms = terms.filter(
        (col("g") >= MIN_G_STATISTIC) & (F.abs("log_odds") >= MIN_LOG_ODDS)
    )
    return significant_terms.orderBy(desc("g"), "term").limit(max_terms).toArrow()


def _fit_calibration_curve(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression on the evidence, regularized towards the prior. A Hessian bound keeps steps stable."""
    features = np.stack([np.ones_like(evidence), evidence])
    coefs = np.array(_CALIBRATION_PRIOR)
    hessian_bound = (features * weights) @ features.T / 4 + np.eye(2)
    for _ in range(500):
        gradient = (
            features @ (weights * (sigmoid(coefs @ features) - labels))
            + coefs
            - _CALIBRATION_PRIOR
        )
        coefs -= np.linalg.solve(hessian_bound, gradient)
    return float(coefs[0]), float(coefs[1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    rows_per_label: int = 10_000,
    max_terms: int = 200_000,
    drift: float = 0.03,
    max_e_value: float = 0.05,
) -> ToxicityModel:
    """Train on the documents listed in ``labels`` (``doc_id`` and a label column: 1 for toxic, 0 for clean).

    If either class has no words, the lexicon is empty and all texts get the same score.

    Args:
        rows_per_label: Maximum sample size per label. Spark counts words over the sampled texts without truncation.
        max_terms: Maximum size of the lexicon, which is shipped to every task. The most significant terms are kept.
        drift: Per-word score penalty. The larger it is, the fewer clean words it takes to end a passage.
        max_e_value: Significance threshold on the expected number of passages scoring at least as high in clean
            text of the same length.
    """
    examples = materialize(sample_labelled_texts(docs, labels, label, rows_per_label))
    counts = materialize(_count_word_contexts(examples))
    model = ToxicityModel(
        pa.array([], pa.string()), np.zeros(0), drift, max_e_value, decay=1.0, rate=1.0
    )
    if all(totals := counts.groupBy().sum("toxic", "clean").first()):
        lexicon = _build_lexicon(counts, *totals, max_terms)
        log_odds = lexicon["log_odds"].to_numpy()
        probs = lexicon["clean_share"].to_numpy()
        probs = np.append(probs, max(1 - probs.sum(), 0))
        decay, rate = estimate_extreme_value_params(
            np.append(log_odds, 0) - drift, probs / probs.sum()
        )
        model = replace(
            model,
            terms=lexicon["term"].combine_chunks(),
            log_odds=log_odds,
            decay=decay,
            rate=rate,
        )

    evidence = make_text_udf(model.scan, _RESULT_SCHEMA)("text")["evidence"].alias(
        "evidence"
    )
    scored = examples.select(evidence, "label", "weight").toArrow()
    scored = scored.sort_by([("evidence", "ascending"), ("label", "ascending")])
    return replace(
        model,
        curve=_fit_calibration_curve(*(column.to_numpy() for column in scored.columns)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and its significant ``passages``.

    A passage spans the zero-based word indices ``[start, stop)``, where words are runs of letters and digits.
    Null and empty texts get no passages and the same score as any text with no toxic words.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        evidence, passages = model.scan(texts).flatten()
        scores = sigmoid(model.curve[0] + model.curve[1] * evidence.to_numpy())
        return pa.StructArray.from_arrays([scores, passages], ["score", "passages"])

    return with_struct_fields(
        docs,
        make_text_udf(score_batch, _RESULT_SCHEMA.replace("evidence", "score"))(
            sanitize_text()
        ),
    )

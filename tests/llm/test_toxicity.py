from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworth.llm.jobs import toxicity_scores
from tallyworth.llm.toxicity import (
    estimate_extreme_value_params,
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tallyworth.sources.scratch import literal_frame
from tests.llm.corpora import (
    make_corpus,
    join_held_out,
    generate_text,
    collect_records,
    values,
)


def find_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    return find_maximal_segments(
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    )


def segments_by_brute_force(scores, low, high):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse to its left and right."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    score, _, start, stop = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    left = segments_by_brute_force(scores, low, start)
    right = segments_by_brute_force(scores, stop, high)
    return [*left, (start, stop, score), *right]


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    assert find_segments(scores) == segments_by_brute_force(scores, 0, len(scores))


def test_extreme_value_params_predict_high_scoring_segment_count():
    scores = np.array([-0.03, 0.7, 1.3, 2.1])
    probabilities = np.array([0.989, 0.006, 0.004, 0.001])
    decay, rate = estimate_extreme_value_params(scores, probabilities)
    word_scores = (
        np.random.default_rng(0).choice(scores, 1_000_000, p=probabilities).tolist()
    )
    high_score_count = sum(score >= 5 for _, _, score in find_segments(word_scores))
    assert high_score_count == pytest.approx(
        rate * len(word_scores) * np.exp(-decay * 5), rel=0.35
    )


def test_locates_toxic_passages_in_long_text(spark):
    # Nonsense words serve as synthetic toxic terms.
    insult = "you blargle and snorf"
    texts = [
        f"{generate_text(i, 30)} {'blargle' * (i % 4 == 0)} {generate_text(-i, 9)} {'snorf' * (i % 4 == 0)}"
        for i in range(200)
    ]
    labels = literal_frame(
        spark, [(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int"
    )
    model = train_toxicity_model(make_corpus(spark, texts), labels)

    long_text = f"{generate_text(1, 5000)} {insult} {generate_text(2, 20_000)} {insult.upper()}!"
    eval_texts = [long_text, "blarglers, blargling", generate_text(3, 25_000), None, ""]
    toxic, inflected, *non_toxic = collect_records(
        score_toxicity(make_corpus(spark, eval_texts), model)
    )
    assert [(passage["start"], passage["stop"]) for passage in toxic["passages"]] == [
        (5001, 5004),
        (25_005, 25_008),
    ]
    assert toxic["score"] > 0.5 and inflected["score"] > 0.5
    assert all(row["score"] < 0.05 and row["passages"] == [] for row in non_toxic)


def test_single_class_training_yields_constant_scores(spark):
    docs = make_corpus(spark, ["one text", "another"])
    labels = literal_frame(
        spark, [(0, 1), (1, None), (None, 0), (1, 7)], "doc_id long, toxic int"
    )
    assert (
        len(
            set(
                values(
                    score_toxicity(docs, train_toxicity_model(docs, labels)), "score"
                )
            )
        )
        == 1
    )


def test_job_is_accurate_on_held_out_documents(spark, shop_dir):
    rows = join_held_out(
        spark, toxicity_scores(spark, shop_dir).drop("passages"), shop_dir, "labels"
    )
    assert (
        rows.predicted[rows.toxic == 1].mean() >= 0.8
        and rows.predicted[rows.toxic == 0].mean() <= 0.02
    )

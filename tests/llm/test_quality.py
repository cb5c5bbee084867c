from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyworth.llm.jobs import quality_scores
from tallyworth.llm.quality import (
    FactorisationMachine,
    Vectors,
    score_quality,
    train_quality_model,
)
from tallyworth.sources.scratch import literal_frame
from tests.llm.corpora import make_corpus, join_held_out, values

VECTORS = Vectors(
    np.array([3, 1, 4]), np.array([0, 2, 5, 1, 0, 1, 3, 4]), np.linspace(0.3, 1.7, 8)
)


@pytest.fixture
def machine():
    rng = np.random.default_rng(0)
    return FactorisationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 6, (3, 6)))
    )


def test_linear_time_logits_match_pairwise_sum(machine):
    for row_index, logit in enumerate(machine.logits(VECTORS)):
        vector = VECTORS.take(np.array([row_index]))
        pairs = combinations(zip(vector.features, vector.values), 2)
        interactions = sum(
            machine.factors[:, i] @ machine.factors[:, j] * x * y
            for (i, x), (j, y) in pairs
        )
        assert logit == pytest.approx(
            machine.bias[0]
            + machine.weights[vector.features] @ vector.values
            + interactions
        )


def test_gradients_match_finite_differences(machine):
    labels = np.array([1, 0, 1])
    rng = np.random.default_rng(1)

    def compute_loss():
        return np.logaddexp(0, (1 - 2 * labels) * machine.logits(VECTORS)).mean()

    for weights, gradient in zip(
        vars(machine).values(), machine.gradients(VECTORS, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_learns_word_metadata_interaction(spark):
    cases = [
        ("recipe", "kitchen", 1),
        ("recipe", None, 0),
        ("engine", "kitchen", 0),
        ("engine", None, 1),
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases * 20)]
    docs = literal_frame(
        spark, rows, "doc_id long, text string, site string, quality int"
    )
    model = train_quality_model(docs, docs, metadata=["site"], dimensions=4096)
    scores = np.array(values(score_quality(docs, model), "score"))
    assert np.abs(scores - [case[-1] for case in rows]).max() < 0.3


def test_scores_default_to_half_without_labels(spark):
    docs = make_corpus(spark, ["one text", None])
    model = train_quality_model(docs, docs.withColumn("quality", lit(None)))
    assert values(score_quality(docs, model), "score") == [0.5, 0.5]


def test_job_is_accurate_on_held_out_documents(spark, shop_dir):
    rows = join_held_out(spark, quality_scores(spark, shop_dir), shop_dir, "labels")
    assert (
        rows.predicted[rows.quality == 1].mean() >= 0.97
        and rows.predicted[rows.quality == 0].mean() <= 0.1
    )

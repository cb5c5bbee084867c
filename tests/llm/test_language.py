import numpy as np
import pytest

from tallyworth.llm.gru import PAD, Network
from tallyworth.llm.jobs import language_predictions
from tallyworth.llm.language import (
    identify_language,
    filter_by_language,
    label_spans,
    train_language_model,
)
from tallyworth.sources.scratch import literal_frame
from tests.llm.corpora import (
    SYLLABLES,
    make_corpus,
    join_held_out,
    generate_text,
    collect_records,
    values,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 60, language), language)
        for i, language in enumerate(list(SYLLABLES) * 30)
    ]
    rows += [(100, None, "xx"), (101, "123", "yy"), (102, "unlabelled", None)]
    return train_language_model(
        literal_frame(spark, rows, "doc_id long, text string, lang string"), steps=120
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.untrained(3, 4, rng, np.float64)
    labels = np.array([0, 3, 1])
    symbols = rng.integers(5, size=(6, 3))
    symbols[4:, 1] = PAD

    def compute_loss():
        return -np.log(network.probabilities(symbols)[:, labels, np.arange(3)])[
            symbols != PAD
        ].mean()

    for weights, gradient in zip(
        network.parameters(), network.gradients(symbols, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
        )


def test_language_prediction_uses_full_text(spark, model):
    texts = [
        generate_text(500, 8, "bb"),
        generate_text(501, 8, "cc"),
        f"{generate_text(502, 3000, 'aa')} {generate_text(503, 5000, 'cc')}",
    ]
    predictions = collect_records(identify_language(make_corpus(spark, texts), model))
    assert model.languages == ("aa", "bb", "cc")
    assert [row["lang_pred"] for row in predictions] == ["bb", "cc", "cc"]
    assert predictions[2]["score"] == pytest.approx(
        len(generate_text(503, 5000, "cc")) / len(texts[2]), abs=0.05
    )


def test_label_spans_covers_every_byte(spark, model):
    first = generate_text(510, 50, "bb")
    second = generate_text(511, 50, "cc")
    null_text_spans, spans, empty_text_spans = values(
        label_spans(make_corpus(spark, [None, first + second, ""]), model), "spans"
    )
    actual = [
        span["lang"] for span in spans for _ in range(span["start"], span["stop"])
    ]
    expected = ["bb"] * len(first.encode()) + ["cc"] * len(second.encode())
    assert (
        null_text_spans == empty_text_spans == []
        and np.mean(np.array(actual) == np.array(expected)) > 0.9
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_records(
        identify_language(make_corpus(spark, [None, "", " 12 — ½ !", "字"]), model)
    )
    assert [(row["lang_pred"], row["score"]) for row in predictions[:3]] == [
        ("und", 0.0)
    ] * 3
    assert predictions[3]["lang_pred"] in model.languages


def test_filter_drops_mixed_and_non_target_languages(spark, model):
    mixed_text = " ".join(
        generate_text(7, 300, language)[:1500] for language in SYLLABLES
    )
    docs_df = make_corpus(
        spark,
        [generate_text(600, 30, "aa"), generate_text(601, 30, "bb"), mixed_text, "404"],
    )
    assert values(filter_by_language(docs_df, model), "lang") == ["aa", "bb"]
    assert values(filter_by_language(docs_df, model, languages=["bb"]), "doc_id") == [1]


def test_job_accuracy_on_held_out_documents(spark, shop_dir):
    predictions = join_held_out(
        spark, language_predictions(spark, shop_dir), shop_dir, "documents"
    )
    assert (
        len(predictions) > 200
        and (predictions.lang_pred == predictions.lang).mean() >= 0.98
    )

from collections import defaultdict
from dataclasses import replace

import pytest

from tallyworth.llm import mixing
from tallyworth.llm.jobs import read_table, source_mixture
from tallyworth.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    compute_leaf_budgets,
    build_mixture,
)
from tallyworth.sources.scratch import literal_frame
from tests.llm.corpora import values

# Document count per leaf. Document sizes cycle through 5, 10 and 15 tokens.
LEAVES = {
    ("web", "en", "big"): 600,
    ("web", "en", "tiny"): 3,
    ("web", "de", "small"): 30,
    ("books", "en", "shelf"): 150,
    ("spam", "en", "mail"): 30,
}
RECIPE = MixtureRecipe(
    [
        MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
        MixtureLevel("lang", {"en": 1, ("web", "en"): 2}),
        MixtureLevel("source"),
    ],
    token_column="size",
)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (*leaf, 5 + 5 * (i % 3)) for leaf, count in LEAVES.items() for i in range(count)
    ]
    schema = (
        "doc_id long, text string, domain string, lang string, source string, size long"
    )
    return literal_frame(
        spark, [(doc_id, "", *row) for doc_id, row in enumerate(rows)], schema
    )


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        pytest.param(200, [50, 50, 50, 50, 0], id="no shortage"),
        pytest.param(
            2000, [940, 60, 500, 500, 0], id="a sibling makes up for a source"
        ),
        pytest.param(
            8000, [5340, 60, 600, 2000, 0], id="the domain makes up for a language"
        ),
        pytest.param(
            14_000, [10_340, 60, 600, 3000, 0], id="the root makes up for a domain"
        ),
        pytest.param(99_000, [12_000, 60, 600, 3000, 0], id="everything runs out"),
    ],
)
def test_budget_shortfall_is_redistributed_within_nearest_ancestor(
    docs, total, budgets
):
    actual = {
        tuple(row.leaf): row.budget
        for row in compute_leaf_budgets(
            docs, replace(RECIPE, total_tokens=total)
        ).collect()
    }
    assert actual == dict(zip(LEAVES, budgets))


def readings(docs_df, **overrides):
    by_source = defaultdict(list)
    for row in sorted(
        build_mixture(docs_df, replace(RECIPE, **overrides)).collect(),
        key=lambda row: (row.epoch, row.draw),
    ):
        by_source[row.source].append((row.epoch, row.doc_id, row.n_tokens))
    return by_source


def test_each_leaf_samples_shortest_prefix_of_epochs_meeting_budget(docs, monkeypatch):
    full_mixture = readings(docs, total_tokens=99_000)
    sampled = readings(docs, total_tokens=8000)
    for source, budget in {
        "big": 5340,
        "tiny": 60,
        "small": 600,
        "shelf": 2000,
    }.items():
        assert sampled[source] == full_mixture[source][: len(sampled[source])]
        token_counts = [size for _, _, size in sampled[source]]
        assert sum(token_counts[:-1]) < budget <= sum(token_counts)

    first_epoch, second_epoch = (
        [doc_id for epoch, doc_id, _ in full_mixture["shelf"] if epoch == target_epoch]
        for target_epoch in (0, 1)
    )
    assert (
        first_epoch != second_epoch
        and sorted(first_epoch) == sorted(second_epoch)
        and "mail" not in full_mixture
    )
    assert readings(docs, total_tokens=8000, seed=1) != sampled

    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert readings(docs.repartition(3), total_tokens=8000) == sampled


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureRecipe([MixtureLevel("source", {"a": -1})])


def test_job_token_shares_match_domain_weights(spark, shop_dir):
    mixture = source_mixture(spark, shop_dir).toPandas()
    corpus_tokens = sum(
        len(text.split()) for text in values(read_table(spark, shop_dir), "text")
    )
    shares = (
        mixture.n_tokens.groupby(mixture.leaf.str[0]).sum() / mixture.n_tokens.sum()
    )
    assert 1 <= mixture.n_tokens.sum() / corpus_tokens < 1.15
    assert shares.to_dict() == pytest.approx(
        {"web": 0.5, "books": 0.3, "news": 0.2}, abs=0.03
    )

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyworth.llm import components, darts, near_duplicates
from tallyworth.llm.components import connected_components
from tallyworth.llm.jobs import near_duplicate_classes, read_table
from tallyworth.llm.near_duplicates import (
    NearDuplicateConfig,
    classify_near_duplicates,
    drop_near_duplicates,
)
from tallyworth.operators import joins
from tallyworth.sources.scratch import literal_frame, materialize
from tests.llm.corpora import (
    make_corpus,
    generate_text,
    collect_records,
    replace_words,
    values,
)
from tests.support import count_shuffled_rows


def weighted_shingles(text):
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: math.log2(1 + count) for shingle, count in counts.items()})


def similarity(left, right):
    return (
        0
        if left.keys().isdisjoint(right)
        else (left & right).total() / (left | right).total()
    )


def min_id_per_component(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def clusters_by_brute_force(texts):
    shingles = list(map(weighted_shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    return min_id_per_component(
        len(texts),
        [
            (a, b)
            for a, b in pairs
            if similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ],
    )


@pytest.mark.parametrize("elements", [1, 7, 3000])
def test_minhash_agreement_approximates_weighted_jaccard(elements):
    rng = np.random.default_rng(elements)
    hashes, (weights_a, weights_b) = rng.integers(
        2**64, size=elements, dtype=np.uint64
    ), rng.uniform(0.2, 4, (2, elements))
    agreement = np.mean(
        darts.compute_minhash_signature(hashes, weights_a, 4096)
        == darts.compute_minhash_signature(hashes[::-1], weights_b[::-1], 4096)
    )
    assert agreement == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.03,
    )


def test_pairwise_weighted_jaccard_is_exact():
    base = generate_text(0, 9000)
    texts = [
        base,
        replace_words(base, range(0, 9000, 90)),
        f"{base} {base}",
        "a " * 30,
        "A " * 9,
        "a b",
        "",
        " ",
    ]
    shingles = list(map(weighted_shingles, texts))
    expected = [[similarity(left, right) for right in shingles] for left in shingles]
    assert darts.pairwise_weighted_jaccard(
        darts.shingle(pa.array(texts), 5)
    ) == pytest.approx(np.array(expected))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(i, i + 1) for i in range(40)] + [(99, i) for i in range(50, 99)] + [(45, 45)]
    )
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    component_ids = dict(
        connected_components(
            literal_frame(spark, edges, "node long, other long")
        ).collect()
    )
    assert min_id_per_component(200, component_ids.items()) == min_id_per_component(
        200, edges
    )
    assert all(
        component_ids[src] == component_ids[dst] for src, dst in edges if src != dst
    )


@pytest.mark.parametrize("block_texts", [128, 3])
def test_clusters_match_brute_force_with_many_variants(spark, block_texts):
    rng = random.Random(1)
    base = generate_text("base", 150)
    texts = [
        replace_words(base, rng.sample(range(150), rng.randint(1, 6)), f"v{i}_")
        for i in range(40)
    ]
    texts += [replace_words(text, [rng.randrange(150)], "twin") for text in texts[:20]]
    texts += [base.upper(), *texts[:5], *(generate_text(i, 50) for i in range(20))]
    expected = clusters_by_brute_force(texts)
    assert 25 < len(set(expected)) < 60

    results = collect_records(
        classify_near_duplicates(
            make_corpus(spark, texts), NearDuplicateConfig(block_texts=block_texts)
        )
    )
    assert [
        (row["class_id"], row["class_size"], row["is_duplicate"]) for row in results
    ] == [
        (class_id, expected.count(class_id), class_id != doc_id)
        for doc_id, class_id in enumerate(expected)
    ]


def test_outliers_are_compared_with_every_block_in_their_bucket(spark):
    # Use a single LSH band so a pair cannot land in the same block by chance through a second bucket.
    rng = random.Random(2)
    base = generate_text("base", 150)
    texts = [
        replace_words(base, rng.sample(range(150), 2 + i % 6), f"v{i}_")
        for i in range(30)
    ]
    texts += [
        replace_words(text, rng.sample(range(150), 3), f"twin{i}_")
        for i, text in enumerate(texts)
    ]
    buckets = darts.compute_band_keys(darts.shingle(pa.array(texts), 5), 1, 1)
    shingles = list(map(weighted_shingles, texts))
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if buckets[a, 0] == buckets[b, 0]
    ]
    expected = min_id_per_component(
        len(texts),
        [(a, b) for a, b in pairs if similarity(shingles[a], shingles[b]) >= 0.8],
    )

    result_df = classify_near_duplicates(
        make_corpus(spark, texts), NearDuplicateConfig(bands=1, rows=1, block_texts=4)
    )
    assert values(result_df, "class_id") == expected


@pytest.fixture
def compared(monkeypatch):
    """Record the number of texts shuffled in each tile comparison pass."""
    counts = []
    original_links = near_duplicates._links

    def spy_links(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    return counts


def test_variants_similar_only_to_original_scale_linearly(spark, compared):
    # With four edits, a variant matches the original but no other variant. With six, it matches nothing.
    rng = random.Random(3)
    original = generate_text("original", 204)
    texts = [
        replace_words(
            original, rng.sample(range(4, 200, 5), 4 if i % 3 else 6), f"v{i}_"
        )
        for i in range(150)
    ]
    texts.append(original)
    result_df = classify_near_duplicates(
        make_corpus(spark, texts), NearDuplicateConfig(bands=12, rows=2, block_texts=16)
    )
    assert (
        values(result_df, "class_id")
        == clusters_by_brute_force(texts)
        == [*(1 if i % 3 else i for i in range(150)), 1]
    )
    assert sum(compared[1:]) == 0


@pytest.mark.parametrize("own_words", [16, 30])
def test_pages_with_shared_boilerplate_scale_linearly(spark, compared, own_words):
    # A page with 16 unique words would still be a near-duplicate of the boilerplate alone; one with 30 would not.
    boilerplate = generate_text("boilerplate", 104)
    texts = [
        f"{boilerplate} page{i} {generate_text(i, own_words - 1)}" for i in range(150)
    ]
    texts += [f"{text} twin" for text in texts[:2]]
    result_df = classify_near_duplicates(
        make_corpus(spark, texts), NearDuplicateConfig(bands=2, rows=1, block_texts=8)
    )
    assert (
        values(result_df, "class_id")
        == clusters_by_brute_force(texts)
        == [*range(150), 0, 1]
    )
    within_blocks, between_blocks = compared
    assert between_blocks < 2 * within_blocks


def test_skewed_bucket_does_not_reshuffle_texts_of_other_buckets(spark, monkeypatch):
    session, materialized_dfs = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for module in (near_duplicates, components):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(df) or materialize(df),
        )
    pages = [
        f"{generate_text('boilerplate', 104)} page{i} {generate_text(i, 15)}"
        for i in range(30)
    ]
    pairs = [
        convert_case(generate_text(f"pair{i}", 30))
        for i in range(300)
        for convert_case in (str.lower, str.upper)
    ]
    result_df = classify_near_duplicates(
        make_corpus(session, pages + pairs),
        NearDuplicateConfig(bands=2, rows=1, block_texts=8),
    )
    assert values(result_df, "class_id") == [
        *range(30),
        *(i - i % 2 for i in range(30, 630)),
    ]

    # A candidate's text is shuffled for exact deduplication (as "first"), to join its bucket assignments, and to its tile.
    shuffled_rows = sum(
        count_shuffled_rows(df, column)
        for df in materialized_dfs
        for column in ("first", "text")
    )
    assert 3 * len(pairs) <= shuffled_rows < 4 * len(pairs)


def test_handles_nulls_and_duplicates_in_skewed_bucket_without_broadcast(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    pages = [
        f"{generate_text('boilerplate', 104)} page{i} {generate_text(i, 15)}"
        for i in range(40)
    ]
    rows = [
        *enumerate(pages),
        (9, pages[9]),
        (19, f"{pages[0]} twin"),
        (None, pages[9].upper()),
        (50, None),
        (51, " "),
    ]
    docs_df = literal_frame(spark, rows, "doc_id long, text string")
    result_df = classify_near_duplicates(
        docs_df, NearDuplicateConfig(bands=2, rows=1, block_texts=2)
    )
    class_ids = [*range(40), 9, 0, 9, 50, 50]
    expected = [
        (*row, class_id, class_ids.count(class_id))
        for row, class_id in zip(rows, class_ids)
    ]
    assert Counter(map(tuple, result_df.drop("is_duplicate").collect())) == Counter(
        expected
    )
    assert compared[1] > 0


def test_outliers_exactly_at_threshold_are_clustered(spark):
    # Every tenth page shares 96 of its 108 shingles with the boilerplate, so any two have a similarity of 0.8.
    boilerplate = generate_text("boilerplate", 100)
    texts = [
        f"{boilerplate} page{i} {generate_text(i, 11 if i % 10 == 9 else 20)}"
        for i in range(80)
    ]
    result_df = classify_near_duplicates(
        make_corpus(spark, texts), NearDuplicateConfig(bands=4, rows=1, block_texts=2)
    )
    assert values(result_df, "class_id") == [9 if i % 10 == 9 else i for i in range(80)]


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    first = generate_text(1, 104).split()
    second = generate_text(2, 104).split()
    texts = [
        " ".join(words) for words in (first, first[:84], second, second[:83], first)
    ]
    assert values(drop_near_duplicates(make_corpus(spark, texts)), "doc_id") == [
        0,
        2,
        3,
    ]


def test_job_matches_brute_force(spark, small_dir):
    expected = clusters_by_brute_force(values(read_table(spark, small_dir), "text"))
    assert values(near_duplicate_classes(spark, small_dir), "class_id") == expected

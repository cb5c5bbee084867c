"""Test every operator on null, empty and very long texts, ties, duplicate rows, column name conflicts and empty input."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

from tallyworth.llm.contamination import flag_contaminated
from tallyworth.llm.fingerprints import fingerprint
from tallyworth.llm.language import identify_language, train_language_model
from tallyworth.llm.licenses import scan_licenses
from tallyworth.llm.mixing import MixtureLevel, MixtureRecipe, build_mixture
from tallyworth.llm.near_duplicates import classify_near_duplicates
from tallyworth.llm.quality import score_quality, train_quality_model
from tallyworth.llm.substrings import remove_repeated_passages
from tallyworth.llm.token_counts import count_tokens
from tallyworth.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.odd_corpus import (
    CONFLICTING_COLUMNS,
    LONG_WORDS,
    EDGE_CASE_ROWS,
    edge_case_benchmark,
    edge_case_documents,
)


def make_labels(docs):
    return docs.select(
        "doc_id",
        (col("doc_id") % 2).alias("toxic"),
        (col("doc_id") % 2).alias("quality"),
    )


# Operator name -> (function, space-separated names of the columns it adds).
OPERATORS = {
    "substrings": (remove_repeated_passages, "n_words n_removed removed_spans"),
    "contamination": (
        lambda docs: flag_contaminated(docs, edge_case_benchmark(docs.sparkSession)),
        "contaminated item_ids coverage reparameterised",
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, train_toxicity_model(docs, make_labels(docs))
        ),
        "score passages",
    ),
    "near duplicates": (classify_near_duplicates, "class_id class_size is_duplicate"),
    "language": (
        lambda docs: identify_language(docs, train_language_model(docs, steps=20)),
        "lang_pred score",
    ),
    "mixing": (
        lambda docs: build_mixture(
            docs,
            MixtureRecipe([MixtureLevel("lang"), MixtureLevel("source")], max_epochs=1),
        ),
        "leaf n_tokens epoch draw",
    ),
    "licenses": (scan_licenses, "n_words matches"),
    "quality": (
        lambda docs: score_quality(
            docs,
            train_quality_model(docs, make_labels(docs), metadata=["source"], steps=3),
        ),
        "score",
    ),
    "tokens": (
        lambda docs: count_tokens(
            docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        ),
        "n_tokens",
    ),
    "fingerprints": (fingerprint, "tree fingerprint"),
}


@pytest.fixture(scope="module")
def result(spark):
    """Run all operators concurrently on edge-case and empty input, and return a function to look up each result."""

    def run_operator(name, is_empty):
        return OPERATORS[name][0](
            edge_case_documents(spark).where(lit(not is_empty))
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            (name, empty): pool.submit(run_operator, name, empty)
            for name in OPERATORS
            for empty in (False, True)
        }
    return lambda name, is_empty=False: futures[name, is_empty].result()


def values_by_id(table, column):
    grouped = {}
    for doc_id, value in zip(table["doc_id"].to_pylist(), table[column].to_pylist()):
        grouped.setdefault(doc_id, []).append(value)
    return grouped


@pytest.mark.parametrize("name", OPERATORS)
def test_processes_every_row_and_preserves_other_columns(spark, result, name):
    table = result(name)
    added_columns = OPERATORS[name][1].split()
    expected_rows = [
        row for row in EDGE_CASE_ROWS if name != "mixing" or (row[1] or "").strip()
    ]
    assert Counter(table["doc_id"].to_pylist()) == Counter(
        row[0] for row in expected_rows
    )
    assert sorted(map(str.lower, table.column_names)) == sorted(
        {*map(str.lower, edge_case_documents(spark).columns), *added_columns}
    )
    assert all(
        set(table[column].to_pylist()) == {"mine"}
        for column in CONFLICTING_COLUMNS
        if column.lower() not in added_columns
    )
    for column in added_columns:
        first, duplicate = values_by_id(table, column)[5]
        assert table[column].null_count == 0
        assert first == (
            pytest.approx(duplicate) if isinstance(duplicate, float) else duplicate
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output_with_same_columns(result, name):
    assert (
        len(result(name, True)) == 0
        and result(name, True).column_names == result(name).column_names
    )


def test_null_ids_sort_last_and_identical_rows_do_not_self_match(result):
    removed_counts = values_by_id(result("substrings"), "n_removed")
    class_ids = values_by_id(result("near duplicates"), "class_id")
    assert (
        removed_counts[4],
        removed_counts[5],
        sorted(removed_counts[6]),
        sorted(removed_counts[None]),
    ) == ([0], [0, 0], [0, 25], [0, 60])
    assert [class_ids[doc_id] for doc_id in (1, 2, 3, 5, 6)] == [
        [1],
        [1],
        [1],
        [5, 5],
        [6, 6],
    ]
    assert sorted(class_ids[None]) == [4, 2**63 - 1]


def test_null_and_empty_texts_have_zero_counts(result):
    for name, column in (
        ("substrings", "n_words"),
        ("licenses", "n_words"),
        ("tokens", "n_tokens"),
    ):
        assert [values_by_id(result(name), column)[doc_id] for doc_id in (1, 2, 3)] == [
            [0]
        ] * 3
    assert values_by_id(result("substrings"), "text")[1] == [None]


def test_very_long_text_is_not_truncated(result):
    assert values_by_id(result("substrings"), "n_removed")[7] == [60]
    assert [
        doc_id
        for doc_id, flags in values_by_id(
            result("contamination"), "contaminated"
        ).items()
        if any(flags)
    ] == [7]
    assert [
        match["start"] for match in values_by_id(result("licenses"), "matches")[7][0]
    ] == [LONG_WORDS]


@pytest.mark.parametrize("name", ["mixing", "licenses", "fingerprints"])
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, name):
    plan = (
        OPERATORS[name][0](edge_case_documents(spark).repartition(2))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )

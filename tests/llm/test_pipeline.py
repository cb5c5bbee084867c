from collections import Counter

import pytest

from corpus_pipeline import STAGES, run_pipeline
from tallyworth.llm.jobs import read_table
from tests.llm.corpora import collect_records
from tests.llm.odd_corpus import (
    CONFLICTING_COLUMNS,
    edge_case_benchmark,
    edge_case_documents,
)

# IDs of the edge-case documents that each stage should retain.
EXPECTED_KEPT_IDS = {
    "language_id": [4, 5, 5, 6, 6, 7, None, None],
    "near_dedup": [1, 4, 5, 6, 6, 7, None],
    "substring_dedup": [1, 2, 3, 4, 5, 5, 6, 6, 7, None],
    "decontamination": [1, 2, 3, 4, 5, 5, 6, 6, None, None],
}


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_case_documents(spark).limit(0).write.parquet(f"{data_dir}/documents.parquet")
    edge_case_benchmark(spark).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_KEPT_IDS)
def test_stage_handles_edge_cases_and_preserves_schema(spark, empty_corpus_dir, name):
    docs = edge_case_documents(spark)
    output_df = dict(STAGES)[name](spark, docs, empty_corpus_dir)
    rows = collect_records(output_df)
    assert (
        output_df.dtypes == docs.dtypes
        and [row["doc_id"] for row in rows] == EXPECTED_KEPT_IDS[name]
    )
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"mine"}


def test_final_stage_samples_non_blank_edge_case_documents(spark, empty_corpus_dir):
    rows = collect_records(
        STAGES[-1][1](spark, edge_case_documents(spark), empty_corpus_dir)
    )
    assert [row["doc_id"] for row in rows if row["epoch"] == 0] == EXPECTED_KEPT_IDS[
        "language_id"
    ]
    assert rows[0]["leaf"] == ["web", "unknown", "src1"]


def test_pipeline_handles_empty_corpus(spark, empty_corpus_dir):
    assert run_pipeline(spark, empty_corpus_dir).isEmpty()


def test_pipeline_applies_every_stage(spark, shop_dir, tmp_path):
    mixture = collect_records(run_pipeline(spark, shop_dir, out_dir=str(tmp_path)))
    raw = {
        row["doc_id"]: row["text"]
        for row in collect_records(read_table(spark, shop_dir))
    }
    language_filtered, near_deduped, substring_deduped, decontaminated = (
        {
            row["doc_id"]: row["text"]
            for row in collect_records(spark.read.parquet(f"{tmp_path}/{name}"))
        }
        for name in EXPECTED_KEPT_IDS
    )
    assert language_filtered.items() <= raw.items() and len(
        language_filtered
    ) >= 0.99 * len(raw)
    assert near_deduped.items() < language_filtered.items() and len(
        set(near_deduped.values())
    ) == len(near_deduped) < len(set(language_filtered.values()))

    window_counts = Counter(
        window
        for text in substring_deduped.values()
        for window in zip(*(text.split()[i:] for i in range(50)))
    )
    assert (
        substring_deduped.keys() <= near_deduped.keys()
        and substring_deduped != near_deduped
        and max(window_counts.values()) == 1
    )

    benchmark_items = [
        row.text for row in read_table(spark, shop_dir, "benchmark").collect()
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in substring_deduped.items()
        if any(item in text for item in benchmark_items)
    }
    assert (
        contaminated_ids
        and decontaminated.keys() == substring_deduped.keys() - contaminated_ids
    )

    assert all(
        row["text"] == decontaminated[row["doc_id"]]
        and row["n_chars"] == len(row["text"])
        for row in mixture
    )
    assert {row["epoch"] for row in mixture} == {0, 1} and {
        row["doc_id"] for row in mixture
    } < decontaminated.keys()

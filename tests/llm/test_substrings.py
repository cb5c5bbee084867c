import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tallyworth.llm import substrings
from tallyworth.llm.definitions import KEPT_WORDS_SQL
from tallyworth.llm.jobs import substring_dedup
from tallyworth.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    run_duckdb_query,
    make_corpus,
    generate_text,
    collect_records,
    write_documents,
)
from tests.support import assert_same_rows


def removed_by_brute_force(texts, window):
    seen = set()
    for text in texts:
        words, removed_positions = text.split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        yield sorted(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(1, 10**6), (7, 10**6), (7, 100), (20, 50)]
)
def test_matches_brute_force_regardless_of_bucket_size(spark, window, bucket_bytes):
    rng = random.Random(window)
    repeated_passage = generate_text("refrain", 60)
    texts = [
        " ".join(rng.choices("abcd", k=rng.randrange(150)))
        + f" {repeated_passage}" * (i % 3)
        for i in range(60)
    ]
    docs = make_corpus(spark, texts).repartition(5)
    actual = collect_records(
        remove_repeated_passages(docs, window=window, bucket_bytes=bucket_bytes)
    )
    for row, (removed_positions, kept_words) in zip(
        actual, removed_by_brute_force(texts, window), strict=True
    ):
        assert [
            position
            for span in row["removed_spans"]
            for position in range(span["start"], span["stop"])
        ] == removed_positions
        assert (row["text"].split(), row["n_removed"], row["n_words"]) == (
            kept_words,
            len(removed_positions),
            len(removed_positions + kept_words),
        )


def test_frequent_phrases_do_not_skew_buckets(spark, monkeypatch):
    # A four-word vocabulary has only 64 trigrams, and the minimum one appears in a quarter of all windows.
    rng = random.Random(0)
    bucket_sizes = []
    original_parcels = substrings._parcels
    texts = [" ".join(rng.choices("abcd", k=200)) for _ in range(2000)]
    texts += [
        f"{generate_text(i, 5)} {text[100:200]} {generate_text(0, 30)}"
        for i, text in enumerate(texts[:50])
    ]

    def record_bucket_sizes(*args):
        df = original_parcels(*args)
        bucket_sizes.extend(
            size
            for _, size in df.groupBy("bucket")
            .agg(F.sum(octet_length("words")))
            .collect()
        )
        return df

    monkeypatch.setattr(substrings, "_parcels", record_bucket_sizes)
    actual = collect_records(remove_repeated_passages(make_corpus(spark, texts)))
    assert [row["text"].split() for row in actual] == [
        kept_words for _, kept_words in removed_by_brute_force(texts, 20)
    ]
    assert max(bucket_sizes) < 1.5 * sum(bucket_sizes) / len(bucket_sizes)


def test_preserves_whitespace_around_retained_words(spark):
    passage = generate_text(1, 20)
    texts = [
        f"  {passage}\n\nend ",
        f"Title\n\nfirst\t{passage.replace(' ', chr(10))} last\nline",
    ]
    actual = collect_records(remove_repeated_passages(make_corpus(spark, texts)))
    assert [row["text"] for row in actual] == [texts[0], "Title\n\nfirst\tlast\nline"]


def test_job_matches_reference_sql_on_edge_cases(spark, tmp_path):
    passage = generate_text(1, 25)
    short_passage = " ".join(passage.split()[:19])
    texts = [None, "", " \v\f\r", "a " * 45]
    texts += [
        passage,
        f"\t{passage} \n",
        short_passage,
        passage.upper(),
        f"\xa0 {passage}\x1c",
    ]
    data_dir = write_documents(spark, tmp_path, texts)
    assert_same_rows(
        substring_dedup(spark, data_dir),
        run_duckdb_query(spark, data_dir, KEPT_WORDS_SQL),
    )


def test_job_matches_reference_sql(spark, shop_dir):
    assert_same_rows(
        substring_dedup(spark, shop_dir),
        run_duckdb_query(spark, shop_dir, KEPT_WORDS_SQL),
    )

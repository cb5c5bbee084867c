import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, when, xxhash64

from tallyworth.llm import darts, language, quality, token_counts, toxicity
from tallyworth.llm.bloom import build_bloom_filter
from tallyworth.llm.learning import sample_per_label
from tallyworth.llm.words import SLICE_BYTES, iter_slices, split_bare_words, split_words


def decode_words(words):
    return [
        words.vocabulary.take(ids).to_pylist()
        for ids in np.split(words.ids, words.offsets[1:-1])
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \t\n\v\f\r\x1c\xa0\x00aé中"), min_size=2))
def test_splits_words_on_ascii_whitespace(texts):
    assert decode_words(split_words(pa.array(texts)[1:])) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts[1:]
    ]


def test_split_bare_words_strips_punctuation_except_allowed_characters():
    texts = pa.array(["“Ça—va?” 5€, x_y", "", "..."])
    assert decode_words(split_bare_words(texts)) == [
        ["Ça", "va", "5", "x", "y"],
        [],
        [],
    ]
    assert decode_words(split_bare_words(texts, also="_€"))[0] == [
        "Ça",
        "va",
        "5€",
        "x_y",
    ]


def test_slices_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["a", "b" * 3 * SLICE_BYTES, "", "c"])
    assert list(iter_slices(texts)) == [slice(0, 2), slice(2, 4)]


def test_executor_code_unpickles_without_package_installed():
    executor_code = (
        darts.shingle,
        language.LanguageModel,
        quality.vectorise,
        token_counts.TokenCounter,
        toxicity.ToxicityModel,
    )
    unpickle_script = "import pickle, sys; sys.modules['tallyworth'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(executor_code),
        check=True,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(5000).select(xxhash64("id").alias("hash"))
    bloom_filter = build_bloom_filter(keys, "hash")
    assert bloom_filter.may_hold(
        keys.toArrow()["hash"].to_numpy().view(np.uint64)
    ).all()
    assert (
        bloom_filter.may_hold(
            np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
        ).mean()
        < 0.001
    )


def test_stratified_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    df = spark.range(5000).withColumn(
        "label", when(col("id") < 10, 1).when(col("id") < 4010, 0)
    )
    sample, repartitioned_sample = (
        sorted(sample_per_label(input_df, 100).collect())
        for input_df in (df, df.repartition(3))
    )
    assert sample == repartitioned_sample and 80 < len(sample) <= 200
    assert {(row.label, row.weight) for row in sample} == {(1, 1.0), (0, 40.0)}
    assert sum(row.label for row in sample) == 10

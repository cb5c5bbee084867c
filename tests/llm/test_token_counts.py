import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworth.llm.jobs import read_table, token_counts
from tallyworth.llm.token_counts import TokenCounter, read_tokenizer
from tallyworth.llm.transducers import BPETransducer, compose_prefixes
from tests.llm.corpora import collect_records, values

FRAGMENTS = [
    *"''stmdrvleeA1٣!. \n\r\x00\x1c\x85\xa0İΣς中😀́K",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


def path_of(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def by_library():
    tokenizer = Tokenizer.from_file(path_of())
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def by_transducers():
    counter = TokenCounter(**read_tokenizer(path_of()))
    return lambda texts: counter.count(pa.array(texts)).to_pylist()


def test_prefix_scan_matches_sequential_composition():
    transitions = np.random.default_rng(0).permuted(
        np.tile(np.arange(5), (37, 1)), axis=1
    )
    states = np.arange(5)
    for transition, composed in zip(
        transitions, compose_prefixes(transitions), strict=True
    ):
        states = transition[states]
        assert (composed == states).all()


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_library_on_edge_cases(by_transducers, by_library, texts):
    assert by_transducers(texts) == by_library(texts)


def test_counts_match_library_across_unicode(by_transducers, by_library):
    texts = [
        f"a{chr(code_point)}{chr(code_point)}1"
        for code_point in [*range(0x3000), *range(0xE000, 0x32000, 13)]
    ]
    assert by_transducers(texts) == by_library(texts)


def test_long_pretoken_counts_match_library_with_transition_cache_eviction(
    by_transducers, by_library, monkeypatch
):
    monkeypatch.setattr(BPETransducer, "MAX_TRANSITIONS", 100)
    for text in (
        "a" * 20_001,
        "!" * 9999,
        "ha" * 5000,
        "".join(random.Random(0).choices("etaoinshr", k=20_000)),
    ):
        assert by_transducers([text]) == by_library([text])


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        read_tokenizer(path_of("byte_bpe_50k.json"))


def test_job_counts_match_library(spark, small_dir, by_library):
    texts = values(read_table(spark, small_dir), "text")
    actual = [
        (row["n_bytes"], row["n_tokens"], row["over_limit"])
        for row in collect_records(token_counts(spark, small_dir))
    ]
    assert actual == [
        (len(text.encode()), count, count > 2048)
        for text, count in zip(texts, by_library(texts))
    ]

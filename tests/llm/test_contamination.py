import pytest

from tallyworth.llm import contamination
from tallyworth.llm.contamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tallyworth.llm.jobs import benchmark_contamination, read_table
from tests.llm.corpora import make_corpus, generate_text, collect_records, values

# Synthetic benchmark questions written for these tests.
QUESTION = (
    "{a} buys {x} {u} of flour at the market and gives {y} {u} to {b} for the school bake sale. "
    "How much of the {x} {u} does {a} still have when {b} goes home?"
)
ITEM = QUESTION.format(a="Tom", b="Ana", x="12", y="5", u="kg")
SHORT_ITEM = "Which planet has the most moons?"

CASES = {
    "verbatim": (ITEM, [0], False),
    "upper case": (ITEM.upper(), [0], False),
    "other layout": (ITEM.lower().replace(" ", " |\n"), [0], False),
    "other values": (
        QUESTION.format(a="Émile", b="Kofi", x="1,200.5", y="seven", u="pounds"),
        [0],
        True,
    ),
    "unit without a space": (ITEM.replace(" kg", "lb"), [0], True),
    "first half": (ITEM[:85], [0], False),
    "short item": (SHORT_ITEM, [1], False),
    "both items": (f"{SHORT_ITEM} {ITEM} {ITEM}", [0, 1], False),
    "one name for two people": (
        QUESTION.format(a="Kofi", b="Kofi", x="3", y="2", u="oz"),
        [],
        False,
    ),
    "two numbers for one": (
        QUESTION.format(a="Li", b="Bo", x="3", y="2", u="oz").replace("3", "9", 1),
        [],
        False,
    ),
    "a few words": (" ".join(ITEM.split()[:10]), [], False),
    "only slots": ("Anna Bert Carl Dora 1 2 3 4 5 6 7 8 9 10", [], False),
    "clean": ("", [], False),
}


@pytest.fixture(scope="module")
def tables(spark):
    texts = [
        f"{generate_text(name, 40)} {text} {generate_text(text, 40)}"
        for name, (text, *_) in CASES.items()
    ]
    items = [
        ITEM,
        SHORT_ITEM,
        None,
        "",
        "Yes",
        "Emil Fritz Gert Hans 9 8 7 6 5 4 3 2 1 0",
    ]
    benchmark_df = make_corpus(spark, items).toDF("item_id", "text")
    return make_corpus(spark, texts), benchmark_df.union(benchmark_df)


def test_flags_reparameterised_items_only_when_substitutions_are_consistent(tables):
    results = dict(zip(CASES, collect_records(flag_contaminated(*tables)), strict=True))
    assert {
        name: (row["item_ids"], row["reparameterised"]) for name, row in results.items()
    } == {name: case[1:] for name, case in CASES.items()}
    assert (
        results["other values"]["coverage"]
        == 1
        > results["first half"]["coverage"]
        > results["clean"]["coverage"]
        == 0
    )


def test_deduplicates_leaks_and_drops_contaminated_documents(tables):
    expected = sorted(
        (doc_id, item_id)
        for doc_id, (_, item_ids, _) in enumerate(CASES.values())
        for item_id in item_ids
    )
    assert (
        sorted(map(tuple, find_leaks(*tables).select("doc_id", "item_id").collect()))
        == expected
    )
    assert (
        set(values(drop_contaminated(*tables), "doc_id"))
        == set(range(len(CASES))) - dict(expected).keys()
    )


def test_phrase_repeated_within_item_counts_once(spark):
    phrase = generate_text("phrase", 9)
    item = f"{phrase} {generate_text('middle', 5)} {phrase}"
    other_item = generate_text("other", 30)
    texts = [
        f"{phrase} {generate_text(0, 20)} {' '.join(other_item.split()[:9])}",
        f"{generate_text(1, 20)} {item}",
    ]
    leaks_df = find_leaks(
        make_corpus(spark, texts),
        make_corpus(spark, [item, other_item]).toDF("item_id", "text"),
    )
    assert [
        (leak["doc_id"], leak["item_id"], leak["matched_words"])
        for leak in collect_records(leaks_df)
    ] == [(1, 0, 23)]


def test_short_common_phrase_adds_no_join_candidates(spark, monkeypatch):
    phrase = generate_text("stock", 12)
    short_item = generate_text("short", 10)
    joined_ids = set()
    original_windows = contamination._document_windows
    items = [short_item, *(f"{phrase} {generate_text(i, 20)}" for i in range(30))]
    texts = [
        short_item,
        " ".join(items[1].split()[:13]),
        *(f"{generate_text(i, 20, 'bb')} {phrase}" for i in range(30)),
    ]

    def spy_windows(*args):
        windows_df = original_windows(*args)
        joined_ids.update(values(windows_df, "doc_id"))
        return windows_df

    monkeypatch.setattr(contamination, "_document_windows", spy_windows)
    leaks_df = find_leaks(
        make_corpus(spark, texts), make_corpus(spark, items).toDF("item_id", "text")
    )
    assert [
        (leak["doc_id"], leak["item_id"]) for leak in collect_records(leaks_df)
    ] == [(0, 0), (1, 1)]
    assert joined_ids == {0, 1}


def test_very_short_items_match_when_min_item_words_is_lowered(spark):
    docs_df = make_corpus(spark, ["I say yes.", "yesterday"])
    benchmark_df = make_corpus(spark, ["Yes", ""]).toDF("item_id", "text")
    assert find_leaks(docs_df, benchmark_df).isEmpty()
    assert values(
        find_leaks(docs_df, benchmark_df, ContaminationConfig(min_item_words=0)),
        "doc_id",
    ) == [0]


def test_empty_benchmark_drops_no_documents(tables):
    docs_df, benchmark_df = tables
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(CASES)


def test_job_flags_documents_containing_benchmark_items(spark, shop_dir):
    items = read_table(spark, shop_dir, "benchmark").collect()
    texts = values(read_table(spark, shop_dir), "text")
    expected = [
        sorted(item.item_id for item in items if item.text in text) for text in texts
    ]
    assert (
        any(expected)
        and values(benchmark_contamination(spark, shop_dir), "item_ids") == expected
    )

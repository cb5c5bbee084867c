import hashlib
import re

import pytest
from pyspark.sql.functions import col

from tallyworth.llm.fingerprints import (
    fingerprint,
    first_difference_offset,
    tree_similarity,
    diff_paragraphs,
    build_merkle_tree,
)
from tallyworth.sources.scratch import literal_frame
from tests.llm.corpora import make_corpus, generate_text, collect_records, values

LINES = [f"{generate_text(i, 6)}. {generate_text(-i, 4)}!\n" for i in range(1, 61)]
TEXT = "".join(LINES)


def root_by_hand(text):
    def digest(*parts):
        return hashlib.sha256(" ".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in re.findall(r"[^\n]+\n*|\n+", text):
        sentences = re.findall(r"[^.!?]{1,256}[.!?]*\s*|[.!?]+\s*", line, re.ASCII)
        assert "".join(sentences) == line
        sections[-1].append(
            digest(
                "paragraph",
                *(f"{digest(sentence)[:32]}{len(sentence)}" for sentence in sentences),
            )
        )
        if line.endswith("\n\n") or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "document", *(digest("section", *section) for section in sections if section)
    )


def test_merkle_roots_match_only_for_identical_texts(spark):
    texts = [
        "",
        " ",
        "\n",
        "a",
        "a\n",
        "a\n\n",
        "\na",
        "a\nb",
        "b\na",
        "a\n\nb",
        "... é?! 😀",
        TEXT,
        TEXT[:-1],
    ]
    texts += ["é😀" * 5000, "é😀" * 5000 + "é"]
    *roots, null_text_root = values(
        fingerprint(make_corpus(spark, [*texts, None])), "fingerprint"
    )
    assert roots == list(map(root_by_hand, texts))
    assert len(set(roots)) == len(texts) and null_text_root == roots[0]


def test_tree_similarity_and_first_difference_offset(spark):
    prefix_len = len("".join(LINES[:40]))
    cases = [
        (TEXT, TEXT, 1.0, None),
        (None, "", 1.0, None),
        (TEXT, "", 0.0, 0),
        ("One. Two. ", "One. Six. ", 1 / 3, 0),
        ("一。二！", "六。二！", 1 / 3, 0),
        (generate_text(0, 300)[:1024], generate_text(0, 300)[:768], 3 / 4, 0),
        (TEXT, TEXT[:prefix_len], prefix_len / len(TEXT), prefix_len),
        (
            TEXT,
            f"{TEXT[:prefix_len]}New.\n{TEXT[prefix_len:]}",
            len(TEXT) / (len(TEXT) + 5),
            prefix_len,
        ),
    ]
    pairs_df = literal_frame(
        spark,
        [(i, *case[:2]) for i, case in enumerate(cases)],
        "doc_id long, a string, b string",
    )
    trees_df = pairs_df.withColumns(
        {name: build_merkle_tree(col(name)) for name in "ab"}
    )
    a = col("a")
    b = col("b")
    results = collect_records(
        trees_df.select(
            "doc_id",
            tree_similarity(a, b).alias("near"),
            first_difference_offset(a, b).alias("at"),
        )
    )
    assert [row["near"] for row in results] == pytest.approx(
        [case[2] for case in cases]
    )
    assert [row["at"] for row in results] == [case[3] for case in cases]


def test_diff_paragraphs_locates_edits_without_source_text(spark):
    edited_text = "".join(
        [*LINES[:10], "Inserted.\n", *LINES[10:50], "Rewritten.\n", *LINES[51:]]
    )
    old_df = fingerprint(make_corpus(spark, [TEXT, TEXT])).drop("text")
    new_df = fingerprint(make_corpus(spark, [TEXT, edited_text, "a\n\nnew"])).drop(
        "text"
    )
    edits = diff_paragraphs(old_df.union(old_df), new_df).collect()
    assert sorted((row.doc_id, row.change, row.chars) for row in edits) == [
        (1, "added", 10),
        (1, "added", 11),
        (1, "removed", len(LINES[50])),
        (2, "added", 3),
        (2, "added", 3),
    ]
    removed = next(row for row in edits if row.change == "removed")
    earlier_sections = values(old_df, "tree")[1]["sections"][: removed.section]
    assert (
        sum(len(section["paragraphs"]) for section in earlier_sections)
        + removed.paragraph
        == 50
    )

import random

import pytest

from tallyworth.llm.definitions import LICENSE_PHRASES_SQL
from tallyworth.llm.jobs import license_report
from tallyworth.llm.license_templates import NOTICES, LicenseTemplate
from tallyworth.llm.licenses import scan_licenses
from tests.llm.corpora import (
    run_duckdb_query,
    make_corpus,
    generate_text,
    collect_records,
    replace_words,
    values,
    write_documents,
)
from tests.support import assert_same_rows


def matches_by_brute_force(text, templates, threshold):
    words = text.split()
    stride = max(len(template.text.split()) for template in templates)
    for template_id, template in enumerate(templates):
        template_words = template.text.split()
        for start in range(len(words)):
            block = words[start : start + 2 * stride]
            containment = len(set(block) & set(template_words)) / len(
                set(template_words)
            )
            if template.is_phrase and block[: len(template_words)] == template_words:
                yield start, start + len(
                    template_words
                ), template_id, template.label, 1.0
            if (
                not template.is_phrase
                and start % stride == 0
                and containment >= threshold
            ):
                yield start, start + len(
                    block
                ), template_id, template.label, containment


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_scan_licenses_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(25)]

    def sample_words(count):
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 26)], k=count)
        )

    templates = [
        LicenseTemplate(f"t{i}", sample_words(2 + i), is_phrase=i < 2)
        for i in range(10)
    ]
    texts = [sample_words(rng.randrange(120)) for _ in range(60)]
    actual = values(
        scan_licenses(make_corpus(spark, texts), templates, threshold=threshold),
        "matches",
    )
    expected = [
        sorted(matches_by_brute_force(text, templates, threshold)) for text in texts
    ]
    assert (
        any(expected)
        and [[tuple(match.values()) for match in matches] for matches in actual]
        == expected
    )


def test_job_handles_edge_cases_and_reworded_notices(spark, tmp_path):
    bsd_notice = next(notice.text for notice in NOTICES if notice.label == "bsd")
    texts = [
        f"{generate_text(1, 70)} {replace_words(bsd_notice, [2, 9])} {generate_text(2, 70)}",
        "GNU Lesser General\nPublic_LICENSE; (mit)-license, Apache  License",
        "license mit, mit licenses, MİT license, mit\xa0license, summit license, mit2 license",
        None,
        "",
        *("x " * offset + "MIT License mit license" for offset in range(25, 70)),
    ]
    data_dir = write_documents(spark, tmp_path, texts)
    report_df = license_report(spark, data_dir)
    expected = run_duckdb_query(spark, data_dir, LICENSE_PHRASES_SQL)
    assert_same_rows(report_df.select(expected.column_names), expected)
    results = collect_records(report_df)[:5]
    assert [row["labels"] for row in results] == [
        "bsd",
        "apache,gpl,lgpl,mit",
        "",
        "",
        "",
    ]
    assert (
        0.8 <= results[0]["score"] < results[1]["score"] == 1
        and results[2]["score"] == 0
    )


def test_job_matches_reference_sql(spark, shop_dir):
    expected = run_duckdb_query(spark, shop_dir, LICENSE_PHRASES_SQL)
    assert_same_rows(
        license_report(spark, shop_dir).select(expected.column_names), expected
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="words"):
        scan_licenses(make_corpus(spark, ["text"]), [LicenseTemplate("none", "...")])

"""Synthetic test documents that cover edge cases."""

from pyspark.sql.functions import lit

from tallyworth.sources.scratch import literal_frame
from tests.llm.corpora import DOCUMENT_COLUMNS, generate_text

LONG_WORDS = 60_000
ITEM = generate_text("item", 18)

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "aa", "src1", 0),
    (3, " \n\t", "bb", None, 3),
    (4, generate_text(4, 60), None, "src1", None),
    (5, generate_text(5, 60, "cc"), "cc", "src13", 1),
    (5, generate_text(5, 60, "cc"), "cc", "src13", 1),
    (6, f"{generate_text('tie', 25)} {generate_text(6, 60)}", "aa", None, 1),
    (6, f"{generate_text('tie', 25)} {generate_text(66, 60)}", "aa", "src18", 1),
    (
        7,
        f"{generate_text(7, LONG_WORDS)} MIT License {generate_text(4, 60)} {ITEM}",
        "aa",
        "src1",
        1,
    ),
    (None, generate_text(4, 60), "aa", "src1", 1),
    (None, generate_text(8, 60, "cc"), "cc", "elsewhere", 1),
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """row id key result start stop words digest rank tie node leaf tokens label weight document found Score
n_words n_removed N_Tokens epoch class_id tree matches a.b""".split()


def edge_case_documents(spark):
    return literal_frame(spark, EDGE_CASE_ROWS, DOCUMENT_COLUMNS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def edge_case_benchmark(spark):
    return literal_frame(
        spark, [(None, ITEM), (1, None), (2, ""), (2, "")], "item_id long, text string"
    )

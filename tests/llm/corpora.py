"""Helpers for building small synthetic test corpora."""

import random

import duckdb

from tallyworth.sources.scratch import literal_frame

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic languages that share an alphabet, so only their byte sequences distinguish them.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "re", "su", "né"],
    "bb": ["ak", "ot", "im", "er", "us", "én", "kt"],
    "cc": ["kkoo", "ttaa", "mmee", "rrii", "ssé", "nnuu"],
}


def generate_text(seed, num_words, language="aa"):
    """Generate text in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_words(text, positions, prefix="other"):
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_corpus(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return literal_frame(spark, enumerate(texts), "doc_id long, text string")


def collect_records(df):
    """Collect rows as dictionaries, sorted by ascending ``doc_id``."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def values(df, column):
    return [record[column] for record in collect_records(df)]


def write_documents(spark, data_dir, texts):
    make_corpus(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def run_duckdb_query(spark, data_dir, query):
    with duckdb.connect() as connection:
        connection.register(
            "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
        )
        return connection.sql(query).to_arrow_table()


def join_held_out(spark, result_df, data_dir, table_name):
    """Join the held-out result rows to a table on ``doc_id`` and return a pandas DataFrame."""
    return (
        result_df.where("held_out")
        .join(spark.read.parquet(f"{data_dir}/{table_name}.parquet"), "doc_id")
        .toPandas()
    )

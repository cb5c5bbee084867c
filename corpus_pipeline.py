"""Five-stage pipeline that builds a training mixture from a raw corpus.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last preserve
the input columns. Extra columns pass through with their nulls, texts are never truncated, and empty input produces
empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from tallyworth.llm.contamination import drop_contaminated
from tallyworth.llm.documents import pack_rows, unpack_rows
from tallyworth.llm.jobs import STANDARD_RECIPE, read_table
from tallyworth.llm.language import filter_by_language, train_language_model
from tallyworth.llm.mixing import build_mixture
from tallyworth.llm.near_duplicates import drop_near_duplicates
from tallyworth.llm.substrings import remove_repeated_passages
from tallyworth.sources.scratch import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and keep documents that are at least half in one known language.

    Null texts and texts with no letters are dropped. If no row has a language label, all rows are dropped. A null
    ``lang`` is filled in. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates, including duplicate rows.

    Null ids sort last, ties are broken by hash, and all texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 20-word passage and update ``n_chars``.

    Documents that lose all their words are dropped. Documents with nothing removed, including null and empty ones,
    are unchanged. Duplicate rows are treated as one document and get the same result.
    """
    # Pack the other columns into a struct so that the operator's output columns cannot overwrite them.
    packed = pack_rows(docs, col("doc_id"), col("text")).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    is_modified = col("n_removed") > 0
    deduped = remove_repeated_passages(packed).filter(
        ~is_modified | (col("text") != "")
    )
    n_chars = when(is_modified, length("text").cast("long")).otherwise(
        col("row.n_chars")
    )
    return unpack_rows(deduped, text=col("text"), n_chars=n_chars)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, including duplicate rows. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the standard recipe, returning one row per document and epoch.

    Adds or overwrites ``leaf``, ``n_tokens``, ``epoch`` and ``draw``. Texts with no words are never sampled, a null
    source or language is treated as 'unknown', and duplicate rows are sampled or skipped together.
    """
    return build_mixture(docs, STANDARD_RECIPE)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the mixture.

    Each stage's output is written as Parquet to a subdirectory of ``out_dir`` named after the stage, then read back by
    the next. These subdirectories must not exist yet. The default is a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into a training mixture."
    )
    parser.add_argument("data", help="the folder of the tables documents and benchmark")
    parser.add_argument("out", help="the folder that gets a table for each stage")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    run_pipeline(spark, args.data, out_dir=args.out)


if __name__ == "__main__":
    main()

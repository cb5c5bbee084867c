"""Jobs that run the corpus operators on the ``documents``, ``labels`` and ``benchmark`` tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tallyworth.llm.contamination import flag_contaminated
from tallyworth.llm.documents import sanitize_text
from tallyworth.llm.fingerprints import fingerprint
from tallyworth.llm.language import identify_language, train_language_model
from tallyworth.llm.license_templates import BASE_PHRASES, TEMPLATES
from tallyworth.llm.licenses import scan_licenses
from tallyworth.llm.mixing import MixtureLevel, MixtureRecipe, build_mixture
from tallyworth.llm.near_duplicates import classify_near_duplicates
from tallyworth.llm.quality import score_quality, train_quality_model
from tallyworth.llm.substrings import remove_repeated_passages
from tallyworth.llm.token_counts import count_tokens
from tallyworth.llm.toxicity import score_toxicity, train_toxicity_model

# The default data mixture: the sources in each domain, and the domain and language weights. Sources within a
# domain are weighted equally, and unlisted values get a small default weight.
DOMAIN_SOURCES = {"web": range(0, 12), "books": range(12, 17), "news": range(17, 20)}
STANDARD_RECIPE = MixtureRecipe(
    levels=(
        MixtureLevel(
            "source",
            groups={
                f"src{source_id}": domain
                for domain, ids in DOMAIN_SOURCES.items()
                for source_id in ids
            },
            weights={"web": 0.5, "books": 0.3, "news": 0.2},
            default_weight=0.05,
        ),
        MixtureLevel(
            "lang",
            weights={"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15},
            default_weight=0.05,
        ),
        MixtureLevel("source"),
    ),
    max_epochs=2,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_holdout(folds: int, fold: int) -> Column:
    """Flag rows in the holdout fold, which is excluded from training. Rows with a null ID are always held out."""
    row_fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return coalesce(row_fold == fold, lit(True)).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages and report each document's total and removed word counts.

    Also returns a SHA-256 digest of the remaining words, joined by spaces.
    """
    normalized_text = trim(regexp_replace(sanitize_text(), r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with substituted values, and list the item IDs."""
    flagged_df = flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id", "contaminated", "coverage", "reparameterised", "item_ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages. Holds out 20% of the labels."""
    docs = read_table(spark, data_dir)
    is_holdout = _is_holdout(folds=5, fold=0)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_holdout, "score", _predicted_label(0.5), "passages"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, flagging every document except each cluster's representative."""
    clusters_df = classify_near_duplicates(read_table(spark, data_dir))
    return clusters_df.select("doc_id", "class_id", "class_size", "is_duplicate")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability. Holds out 25% of the documents."""
    docs = read_table(spark, data_dir)
    is_holdout = _is_holdout(folds=4, fold=2)
    model = train_language_model(docs.filter(~is_holdout))
    return identify_language(docs, model).select(
        "doc_id", is_holdout, "lang_pred", "score"
    )


def source_mixture(
    spark: SparkSession, data_dir: str, *, recipe: MixtureRecipe = STANDARD_RECIPE
) -> DataFrame:
    """Build the manifest of a data mixture, with one row per document and epoch in which it is sampled."""
    mixture_df = build_mixture(read_table(spark, data_dir), recipe)
    return mixture_df.select(
        "doc_id", "lang", "source", "leaf", "n_tokens", "epoch", "draw"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions the MIT, Apache or General Public License, and all detected licenses."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(*map(TEMPLATES.index, BASE_PHRASES)),
    )
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality. Holds out 25% of the labels.

    The only metadata feature is the log-scale text size, to avoid bias for or against a whole source or language.
    """
    docs = read_table(spark, data_dir)
    is_holdout = _is_holdout(folds=4, fold=2)
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_holdout)
    model = train_quality_model(
        docs, train_labels_df, metadata=["floor(log2(octet_length(text)))"]
    )
    return score_quality(docs, model).select(
        "doc_id", is_holdout, "score", _predicted_label(0.7)
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length ``limit``.

    The tokenizer defaults to ``word_bpe_49k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return count_tokens(read_table(spark, data_dir), path).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle tree and root hash. ``diff_paragraphs`` can compare two such tables directly."""
    return fingerprint(read_table(spark, data_dir)).select(
        "doc_id", "fingerprint", "tree"
    )

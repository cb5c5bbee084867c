"""Shared classifier training utilities: size-limited stratified sampling and the Adam optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyworth.errors import JobError
from tallyworth.llm.documents import sanitize_text

MAX_LABELS = 1000


def sample_per_label(df: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample about ``rows_per_label`` distinct rows per non-null ``label``, never exceeding that on average.

    Rows are selected by content hash, so the sample is unaffected by row order or executor loss.
    ``weight`` is the number of input rows that each sampled row represents.
    """
    df = df.filter(col("label").isNotNull())
    counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise JobError(f"a classifier can learn at most {MAX_LABELS} labels")
    if not counts:
        return df.limit(0).withColumn("weight", lit(1.0))

    weights = create_map(
        *(
            lit(x)
            for label, count in counts
            for x in (label, max(1.0, count / rows_per_label))
        )
    )
    sample_key = shiftrightunsigned(xxhash64(*df.columns), 11) / 2**53 * col("weight")
    sample_df = (
        df.withColumn("weight", weights[col("label")]).filter(sample_key < 1).distinct()
    )
    return sample_df.orderBy(sample_key).limit(rows_per_label * len(counts))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int, *columns
) -> DataFrame:
    """Return a size-limited sample of documents labelled 0 or 1, with their text, label, weight and ``columns``.

    Other labels and null IDs are skipped. If several texts share an ID, only one is kept.
    """
    valid_df = labels.select("doc_id", col(label).cast("int").alias("label")).filter(
        col("label").isin(0, 1)
    )
    sample_df = broadcast(sample_per_label(valid_df, rows_per_label))
    content_df = docs.select(
        "doc_id", struct(sanitize_text().alias("text"), *columns).alias("content")
    )
    deduped_df = (
        content_df.join(sample_df, "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min("content").alias("content"))
    )
    return deduped_df.select("doc_id", "label", "weight", "content.*")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser that updates parameters in place. The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-6)

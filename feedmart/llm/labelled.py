"""Shared utilities for the two classifiers: bounded training sampling and prediction columns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.frames import uniform, text_or_empty
from feedmart.llm.texts import iter_chunks


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return doc_id, text and label for a hash-based sample of up to `max_rows` labelled ids.

    `labels` has columns (doc_id, label). Rows with a null id or a label other than 0 or 1 are ignored. If an id
    has several labels, the maximum is used. The sampled ids are broadcast to avoid shuffling the text.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    sample_key = uniform(F.lit("training"), "doc_id")
    # Downsample first so the input to the final limit stays near max_rows, regardless of the number of tasks.
    downsampled = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_rows + 100
    )
    sampled = (
        downsampled.groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(sample_key)
        .limit(max_rows)
    )
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )


def with_scores(
    docs: DataFrame, score_texts: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add `score` in [0, 1] and `predicted`, which is 1 if the score is at least 0.5 and 0 otherwise."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([score_texts(chunk) for chunk in iter_chunks(texts)]),
            pa.float64(),
        )

    scored = docs.withColumn(
        "score", F.arrow_udf(score_batch, "double")(text_or_empty())
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite for empty or single-class input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))

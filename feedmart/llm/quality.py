"""Text quality classifier: an additive model with pairwise interactions over surface-level text features."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from feedmart.llm.labelled import sample_labelled_docs, with_scores
from feedmart.llm.quality_features import Features, extract_features
from feedmart.llm.texts import iter_chunks


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit the model on at most `max_rows` labelled documents. See `sample_labelled_docs` for label handling.

    Features are extracted on the executors, so no text is collected to the driver. With a single class or no
    labels, every text gets the same score: the smoothed proportion of label 1, which is 0.5 without labels.
    """
    sample = sample_labelled_docs(docs, labels, max_rows)
    labelled_features = sample.select(
        F.array_append(
            F.arrow_udf(_extract_feature_array, "array<double>")("text"),
            F.col("label") * 1.0,
        )
    )
    # Sort so the model is independent of partitioning. The limit only takes effect when there are duplicate ids.
    rows = (
        labelled_features.toDF("row")
        .orderBy(F.xxhash64("row"))
        .limit(max_rows)
        .toArrow()["row"]
    )
    training_data = (
        rows.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(Features._fields) + 1)
    )
    return fit_additive_model(
        training_data[:, :-1], training_data[:, -1].copy(), boosting
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score` (the probability that the full text is high quality) and `predicted` columns without a shuffle.

    The score depends only on the text, so identical texts score the same. Null or empty text has all-zero features.
    """
    return with_scores(docs, lambda texts: model.probabilities(extract_features(texts)))


def _extract_feature_array(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row for chunk in iter_chunks(texts) for row in extract_features(chunk)],
        pa.list_(pa.float64()),
    )

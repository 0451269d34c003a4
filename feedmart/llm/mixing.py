"""Resampling of sources to target mixture weights, using only DataFrame operations.

Word counts are aggregated per source, and each source's sampling rate is its target divided by its size. Each
document is emitted floor(rate) times, plus once more with probability equal to the fractional part of the rate.
Only the aggregates are shuffled, so skew across sources is not a problem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.frames import (
    join_lookup,
    with_global_position,
    stored,
    uniform,
    text_or_empty,
)
from feedmart.operators.sizing import broadcast_if_small

_MAX_BROADCAST_SOURCES = 100_000


def with_size(docs: DataFrame) -> DataFrame:
    """Add `size`, the number of words delimited by ASCII whitespace (0 for null or blank text)."""
    return docs.withColumn(
        "size",
        F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"),
    )


def compute_source_sizes(sized_docs: DataFrame) -> DataFrame:
    """Return the total word count of each `source` as `source_size`. Null is treated as a separate source."""
    return sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add `weight` by assigning `weights` round-robin to the sources in code point order, nulls last."""
    weight_idx = (F.col("position") % len(weights)).cast("int")
    ordered = with_global_position(sources, F.col("source").asc_nulls_last())
    return ordered.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    ).drop("position")


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_rate: float
) -> DataFrame:
    """Allocate `budget_share` times the total word count by weight across (source, source_size, weight) rows.

    Each `target` is capped at `max_rate` times the source size. The excess is redistributed by weight until no
    source exceeds its cap or all are capped. `rate` is target / size. Both are 0 for a source with no words or
    no weight.
    """
    sources = stored(
        sources.withColumn(
            "weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    max_target = size * float(max_rate)
    # Water-filling: words_per_weight never decreases, and each increase either caps more sources or is the last.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_target <= weight * words_per_weight
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size) * float(budget_share)
            - F.sum(F.when(is_capped, size).otherwise(0)) * float(max_rate),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped
    target = F.least(max_target, weight * words_per_weight)
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_closest_seed(
    targets: DataFrame, sized_docs: DataFrame, seeds: Sequence[int] = range(16)
) -> DataFrame:
    """Add `seed` to `targets`, choosing the seed whose sampled word count is closest to each source's target.

    The seed barely matters for a large source. In a small one, a few long documents can shift the total by 25%.
    """
    docs_with_targets = _join_source_targets(
        sized_docs.select("doc_id", "source", "size"), targets
    )
    errors = {
        seed: F.abs(
            F.sum(F.col("size") * _sample_copy_count(F.lit(seed))) - F.max("target")
        )
        for seed in seeds
    }
    closest = F.array_min(
        F.array(
            *(
                F.struct(error, F.lit(seed).alias("seed"))
                for seed, error in errors.items()
            )
        )
    )
    return stored(
        join_lookup(
            targets,
            F.col("source"),
            docs_with_targets.groupBy("source").agg(closest["seed"].alias("seed")),
        )
    )


def with_copies(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Join `targets` (source, rate, seed, ...) on source and add `copies`, the number of times to emit each row.

    Sampling of the extra copy depends only on the seed and doc_id, so it is consistent across reruns, task retries
    and rows with the same id (including null). Sources missing from `targets` get zero copies.
    """
    return _join_source_targets(docs, targets).withColumn(
        "copies", _sample_copy_count(F.col("seed"))
    )


def resample_corpus(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the resampled corpus, repeating each row unchanged according to its `with_copies` count."""
    docs_with_copies = with_copies(
        docs.select("doc_id", "source", F.struct("*").alias("doc")), targets
    )
    return docs_with_copies.select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("doc.*")


def _join_source_targets(docs: DataFrame, targets: DataFrame) -> DataFrame:
    target_lookup = targets.select("source", *targets.drop("source").columns)
    return join_lookup(
        docs, F.col("source"), broadcast_if_small(target_lookup, _MAX_BROADCAST_SOURCES)
    )


def _sample_copy_count(seed: Column) -> Column:
    rate = F.coalesce("rate", F.lit(0.0))
    sample_key = uniform(seed.cast("bigint"), "doc_id")
    return (F.floor(rate) + (sample_key < rate - F.floor(rate)).cast("int")).cast("int")

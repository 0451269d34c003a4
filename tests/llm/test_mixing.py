"""Test that sources reach their target word counts through replication and one Bernoulli draw per document."""

from collections import Counter

import duckdb
import pytest

from feedmart.llm import mixing
from feedmart.llm.jobs import compute_mix_targets, source_mix
from feedmart.llm.statements import DOCUMENT_AND_SOURCE_SIZES
from tests.llm.corpus import documents
from tests.tables import create_df, rows

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


@pytest.mark.parametrize(
    "sources, budget_share, targets",
    [
        ([(100, 1), (100, 2)], 1.5, [100, 200]),
        # The first source hits its cap immediately, and the second only after the excess is redistributed.
        ([(10, 5), (90, 2), (300, 1)], 1.5, [20, 180, 400]),
        ([(10, 5), (0, 2), (30, 1)], 3, [20, 0, 60]),
        ([(10, None), (10, 0), (20, 1)], 0.5, [0, 0, 20]),
        ([(0, 1)], 1.5, [0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(
    spark, sources, budget_share, targets
):
    sources_df = create_df(
        spark, [(str(i), *source) for i, source in enumerate(sources)], SOURCES_SCHEMA
    )
    actual = rows(
        mixing.compute_source_targets(sources_df, budget_share, max_rate=2),
        "source",
        "target",
    )
    assert [target for _, target in actual] == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    session = spark.newSession()
    names = ["", "B", "a", "a10", "a2", "￮", "\U0001f6b2", None]
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources_df = create_df(
        session, [(name,) for name in reversed(names)], "source string"
    )
    assert rows(mixing.with_cyclic_weights(sources_df, (5, 2, 1))) == list(
        zip(names, [5, 2, 1] * 3)
    )


def test_replicates_by_integer_part_of_rate_and_samples_remainder(spark):
    docs_df = documents(
        spark,
        [(doc_id, "x", ["hot", None, "unnamed"][doc_id % 3]) for doc_id in range(9000)],
    )
    targets_df = create_df(
        spark,
        [("hot", 2.25, 0), (None, 0.5, 0)],
        "source string, rate double, seed int",
    )
    resampled = rows(mixing.resample_corpus(docs_df, targets_df), "source", "doc_id")
    copies = Counter(
        (source, count) for (source, _), count in Counter(resampled).items()
    )
    assert (
        copies.keys() == {("hot", 2), ("hot", 3), (None, 1)}
        and copies["hot", 2] + copies["hot", 3] == 3000
    )
    assert (copies["hot", 3], copies[None, 1]) == pytest.approx((750, 1500), abs=90)
    assert (
        rows(
            mixing.resample_corpus(docs_df.repartition(7), targets_df),
            "source",
            "doc_id",
        )
        == resampled
    )


def test_resampling_preserves_edge_case_rows_and_handles_empty_input(odd_docs, no_docs):
    sized_df = mixing.with_size(odd_docs)
    assert rows(sized_df.filter("doc_id BETWEEN 1 AND 5"), "size") == [
        (0,),
        (0,),
        (0,),
        (6,),
        (40_000,),
    ]
    resampled = Counter(
        rows(mixing.resample_corpus(odd_docs, compute_mix_targets(sized_df)))
    )
    original = Counter(rows(odd_docs))
    assert resampled.keys() == original.keys() and {
        resampled[row] / original[row] for row in original
    } == {1, 2}
    assert (
        rows(
            mixing.resample_corpus(
                no_docs, compute_mix_targets(mixing.with_size(no_docs))
            )
        )
        == []
    )


def test_job_approximates_targets_without_python_udfs(spark, sample, capsys):
    mixed_df = source_mix(spark, sample)
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out
    expected = duckdb.read_parquet(f"{sample}/documents.parquet").query(
        "documents", DOCUMENT_AND_SOURCE_SIZES
    )
    assert rows(mixed_df, *expected.columns) == sorted(expected.fetchall())
    totals = rows(mixed_df.groupBy("source_size", "target").sum("size", "taken"))
    assert sum(target for _, target, _, _ in totals) == pytest.approx(
        1.5 * sum(size for _, _, size, _ in totals)
    )
    assert all(
        sampled == pytest.approx(target, rel=0.08) and sampled <= 2 * size
        for _, target, size, sampled in totals
    )

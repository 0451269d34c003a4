"""Test the quality and toxicity classifiers on held-out data and edge-case rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedmart.llm.additive_model import BoostingParams, fit_additive_model
from feedmart.llm.jobs import quality_scores, toxicity_scores
from feedmart.llm.labelled import sample_labelled_docs
from feedmart.llm.quality import fit_quality_model, score_quality
from feedmart.llm.quality_features import Features, extract_features
from feedmart.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.tables import create_df, rows

LABELS_SCHEMA = "doc_id bigint, label int"
# Insults made up for the tests.
INSULTS = ["zorblax", "zorblik", "zorbnut", "quaggle"]
CLASSIFIERS = [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)]


def insulting(seed: int, words: int = 120, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(3):
        tokens.insert(rng.randrange(words), rng.choice(insults))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def toxicity(spark):
    """Train a model on 40 toxic texts, 200 clean texts, and 50 duplicates of a toxic text with a rare word."""
    texts = [insulting(seed) for seed in range(40)] + [
        f"{insulting(0)} wombat here"
    ] * 50
    texts += [prose(seed) for seed in range(100, 300)]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id < 90)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    return fit_toxicity_model(documents(spark, list(enumerate(texts))), labels_df)


def test_detects_insults_across_spellings_and_positions_without_false_positives(
    toxicity,
):
    toxic = [
        insulting(500),
        insulting(501).upper(),
        insulting(502, insults=["zorblaxes", "(Zorblikkish)!"]),
    ]
    clean = ["", "wombat " * 9, *(prose(seed, 10 * seed) for seed in range(1, 90))]
    assert (toxicity.scores(pa.array(toxic)) > 0.5).all() and (
        toxicity.scores(pa.array(clean)) < 0.1
    ).all()
    long_text = prose(1, 30_000)
    clean_score, toxic_suffix_score = toxicity.scores(
        pa.array([long_text, f"{long_text} {insulting(7)}"])
    )
    assert toxic_suffix_score > 10 * clean_score


def test_drop_toxic_preserves_clean_rows(spark, odd_docs, toxicity):
    mixed_df = odd_docs.unionByName(
        documents(spark, [(99, insulting(99))]), allowMissingColumns=True
    )
    assert rows(drop_toxic(mixed_df, toxicity)) == rows(odd_docs)


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(1).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    baseline, pairwise = (
        fit_additive_model(features[:3000], labels[:3000], BoostingParams(20, pairs=n))
        for n in (0, 1)
    )
    accuracy = [
        ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()
        for model in (baseline, pairwise)
    ]
    assert (
        pairwise.terms[-1].features == (1, 3)
        and accuracy[0] < 0.6
        and accuracy[1] > 0.9
    )


def test_extracts_features_from_short_and_empty_texts():
    features, empty_features = map(
        Features._make, extract_features(pa.array(["BUY BUY | now.\n\nmenu\nmenu", ""]))
    )
    assert features == pytest.approx(
        (np.log(7), *np.array([6, 0, 1, 1, 0]) / 25, *np.array([19, 2, 1, 2, 4, 2]) / 6)
        + (2 / 5, 0, np.log(3), 1 / 3, 1 / 3, 4 / 25)
    )
    assert not any(empty_features)


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs_df = documents(spark, [(doc_id, "x") for doc_id in range(1000)])
    labels_df = create_df(
        spark,
        [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0), (5000, 1)],
        LABELS_SCHEMA,
    )
    assert rows(sample_labelled_docs(docs_df, labels_df, 10), "doc_id", "label") == [
        (1, 1),
        (4, 0),
    ]
    assert (
        sample_labelled_docs(
            docs_df, docs_df.selectExpr("doc_id", "1 AS label"), 25
        ).count()
        == 25
    )


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(6, 1)],
        [(1, 0), (2, 1), (4, 0), (6, 1), (7, 0), (-8, 1), (None, 1), (5, None)],
    ],
)
def test_scores_edge_case_rows_regardless_of_labels(
    spark, odd_docs, no_docs, fit, score, labels
):
    model = fit(
        odd_docs if labels else no_docs, create_df(spark, labels, LABELS_SCHEMA)
    )
    scored = rows(score(odd_docs, model), "doc_id", "score", "predicted", "rank")
    scores = {doc_id: prob for doc_id, prob, _, _ in scored}
    assert (
        len(scored) == len(EDGE_CASE_TEXTS)
        and scores[1] == scores[2]
        and scores[6] == scores[7]
    )
    assert all(
        0 <= prob <= 1 and predicted == (prob >= 0.5) and rank == "mine"
        for _, prob, predicted, rank in scored
    )
    assert rows(score(no_docs, model)) == []


@pytest.mark.parametrize(
    "job, name, folds, held",
    [(quality_scores, "quality", 3, 1), (toxicity_scores, "toxic", 5, 0)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample, tmp_path, job, name, folds, held
):
    labels = (
        pq.read_table(f"{sample}/labels.parquet").to_pandas().set_index("doc_id")[name]
    )
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % folds == held for doc_id in labels.index]
    )
    scored = rows(job(spark, sample))
    predictions = {
        doc_id: prediction for doc_id, held_out, _, prediction in scored if held_out
    }
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in labels[is_held_out].items()
            ]
        )
        > 0.93
    )

    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    labels.mask(is_held_out, 1 - labels).reset_index().to_parquet(
        tmp_path / "labels.parquet"
    )
    assert rows(job(spark, str(tmp_path))) == scored

"""Tests for the factorisation machine: scoring, gradients, training and held-out accuracy."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.quality_model import (
    FactorisationMachine,
    SparseFeatures,
    fit_quality_model,
    score_quality,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
FEATURES = SparseFeatures(np.array([0, 3, 4, 9]), np.array([0.5, -1.0, 2.0, 0.25]))


@pytest.fixture
def machine():
    return FactorisationMachine(
        0.3, np.random.default_rng(0).normal(size=(10, 4)), np.zeros(1), np.ones(1)
    )


def test_log_odds_match_explicit_pairwise_sum(machine):
    terms = list(
        zip(machine.parameters[FEATURES.indexes], FEATURES.values, strict=True)
    )
    interaction_sum = sum(
        params_i[1:] @ params_j[1:] * x_i * x_j
        for (params_i, x_i), (params_j, x_j) in combinations(terms, 2)
    )
    assert machine.log_odds(FEATURES) == pytest.approx(
        0.3 + sum(params[0] * x for params, x in terms) + interaction_sum
    )


def test_gradients_match_finite_differences(machine):
    for (row, column), gradient in np.ndenumerate(machine.slopes(FEATURES)):
        baseline = machine.log_odds(FEATURES)
        machine.parameters[FEATURES.indexes[row], column] += 1e-7
        assert (machine.log_odds(FEATURES) - baseline) / 1e-7 == pytest.approx(
            gradient, abs=1e-4
        )


def test_learns_xor_interaction_between_words_and_metadata(spark):
    rows = [
        (doc_id, ["apples", "pears"][doc_id % 2], ["shop", None][doc_id // 2 % 2])
        for doc_id in range(400)
    ]
    documents = table(spark, rows, "doc_id bigint, text string, site string")
    labels = table(
        spark,
        [(doc_id, doc_id % 2 ^ doc_id // 2 % 2) for doc_id in range(400)],
        LABELS_SCHEMA,
    )
    scored_df = score_quality(
        documents,
        fit_quality_model(documents, labels, metadata=["site"]),
        metadata=["site"],
    )
    assert all(
        abs(row.score - row.quality) < 0.2
        for row in scored_df.join(labels, "doc_id").collect()
    )


def test_classifies_held_out_documents_accurately(spark, medium_data):
    scored_df = queries.quality_scores(spark, medium_data)
    rows = scored_df.join(
        queries.read_corpus_table(spark, medium_data, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in rows
                if row.held_out and row.quality is not None
            ]
        )
        > 0.95
    )


def test_fits_and_scores_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    documents = with_conflicting_columns(
        make_documents(spark, texts).union(make_documents(spark, texts)),
        "SCORE",
        "quality",
    )
    labels = table(
        spark,
        [
            (0, 0),
            (1, 0),
            (1, 0),
            (2, None),
            (None, 1),
            (3, 7),
            (4, 1),
            (11, 1),
            (99, 1),
        ],
        LABELS_SCHEMA,
    )
    scored_df = score_quality(
        documents,
        fit_quality_model(documents, with_conflicting_columns(labels, "text")),
    )
    scores = {(row.text, row.score) for row in scored_df.collect()}
    assert scored_df.count() == 2 * len(texts) and len(scores) == len(texts)
    assert (
        0 < dict(scores)[None] == dict(scores)[""] < 0.5 < dict(scores)[texts[-1]] < 1
    )
    assert_extra_columns_unchanged(scored_df)


@pytest.mark.parametrize("texts", [[], ["no label"]])
def test_scores_default_to_half_without_training_data(spark, texts):
    documents = make_documents(spark, texts)
    scored_df = score_quality(
        documents, fit_quality_model(documents, table(spark, [], LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * len(texts)

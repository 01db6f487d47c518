"""Tests for similarity digests, checked against naive per-window reference implementations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import digests

CORPUS = [generate_text(seed, 4000) for seed in range(3)]


@pytest.fixture(scope="module")
def rarity(spark):
    return digests.compute_rarity_ranks(
        make_documents(spark, [*CORPUS, *EDGE_CASE_TEXTS])
    )


@pytest.mark.parametrize(
    "text",
    ["a" * 64, "ab" * 33, generate_text(1, 100) + "é" * 100 + "😀漢字" * 30],
    ids=len,
)
def test_rolling_entropy_matches_per_window_entropy(text):
    def compute_entropy(window: bytes) -> float:
        return -sum(
            count / 64 * math.log2(count / 64) for count in Counter(window).values()
        )

    data = text.encode()
    expected = [
        1000 * compute_entropy(data[start : start + 64]) / 6
        for start in range(len(data) - 63)
    ]
    assert digests.entropy_levels(data).tolist() == pytest.approx(expected, abs=1.1)


def test_ranks_rare_levels_first_and_low_entropy_levels_last(rarity):
    counts = sum(
        np.bincount(digests.entropy_levels(text.encode()), minlength=1001)
        for text in CORPUS
    )
    levels_by_rank = np.argsort(rarity)
    assert (
        sorted(levels_by_rank[-101:]) == list(range(101))
        and (np.diff(counts[levels_by_rank[:-101]]) >= 0).all()
    )


@pytest.mark.parametrize(
    "text", ["x" * 64, "x" * 500, generate_text(2, 15), generate_text(3, 7000)], ids=len
)
def test_selects_features_that_meet_vote_threshold(rarity, text):
    ranks = rarity[digests.entropy_levels(text.encode())].tolist()
    neighbourhoods = (
        range(max(end - 64, 0), min(end, len(ranks)))
        for end in range(1, len(ranks) + 64)
    )
    votes = Counter(min(offsets, key=ranks.__getitem__) for offsets in neighbourhoods)
    assert list(digests.select_feature_offsets(text.encode(), rarity)) == sorted(
        offset for offset in votes if votes[offset] >= 16
    )


@pytest.mark.parametrize("words", [300, 3000, 60_000])
def test_similarity_reflects_text_overlap(rarity, words):
    text = generate_text(4, words)
    unrelated_text = generate_text(5, words)

    def compute_similarity(candidate: str) -> float:
        digest_pair = [
            digests.digest(content.encode(), rarity) for content in (text, candidate)
        ]
        assert digests.likeness(*digest_pair) == digests.likeness(
            *reversed(digest_pair)
        )
        return digests.likeness(*digest_pair)

    midpoint = len(text) // 2
    assert compute_similarity(text) == 1 and compute_similarity(unrelated_text) < 0.05
    assert compute_similarity(unrelated_text[:midpoint] + text) > 0.75
    assert 0.35 < compute_similarity(text[:midpoint] + unrelated_text[midpoint:]) < 0.65


def test_digests_distinguish_edge_case_texts(spark, rarity):
    documents = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "z" * 100_000]),
        "Digest",
    )
    digests_df = digests.with_digests(documents, rarity)
    self_similarity = digests.digest_similarity(spark, "digest", "digest")
    null_similarity = digests.digest_similarity(
        spark, "digest", F.lit(None).cast("binary")
    )
    rows = digests_df.select(
        "text", "digest", self_similarity, null_similarity
    ).collect()
    assert len(rows) == documents.count() and len({row.digest for row in rows}) == len(
        EDGE_CASE_TEXTS
    )
    assert all(
        row[2:] == (1, float(not row.text)) and bool(row.digest) == bool(row.text)
        for row in rows
    )
    assert_extra_columns_unchanged(digests_df)


def test_empty_corpus_ranks_high_entropy_first(spark):
    empty_df = make_documents(spark, [])
    rarity = digests.compute_rarity_ranks(empty_df)
    assert (
        rarity.tolist() == list(range(1000, -1, -1))
        and digests.with_digests(empty_df, rarity).collect() == []
    )

"""Tests for line deduplication, checked against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
from itertools import product
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.explaining import PYTHON_OR_CROSS_JOIN, run_and_capture_plans
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tillroll.llm import line_dedup, queries
from tillroll.llm.edit_distance import (
    banded_edit_distance,
    bigram_parity,
    may_be_within_distance,
)
from tillroll.llm.line_dedup import EditTolerance, deduplicate_lines

LETTERS = "abé😀 "


def mutate(
    rng: random.Random, text: str, num_edits: int, alphabet: str = LETTERS
) -> str:
    for _ in range(num_edits):
        pos = rng.choice([0, len(text), *(rng.randint(0, len(text)) for _ in range(5))])
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    mismatch_pos = next(
        (
            pos
            for pos, pair in enumerate(zip(left, right, strict=False))
            if pair[0] != pair[1]
        ),
        None,
    )
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    return mismatch_pos is None or any(
        is_within_edit_distance(
            left[mismatch_pos + i :], right[mismatch_pos + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def reference_dedup(texts: list[str], tolerance: EditTolerance) -> list[tuple]:
    def is_near_duplicate(left: str, right: str) -> bool:
        return is_within_edit_distance(
            left,
            right,
            min(
                tolerance.max_edits,
                min(len(left), len(right)) // tolerance.characters_per_edit,
            ),
        )

    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed_indexes = text.split("\n"), []
        for index, line in enumerate(lines):
            if split_words(line):
                removed_indexes += [index] * any(
                    is_near_duplicate(line, seen_line) for seen_line in seen
                )
                seen.add(line)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indexes
        )
        results.append((doc_id, deduped_text, len(lines), removed_indexes))
    return results


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein_up_to_limit(spark, limit):
    rng = random.Random(limit)
    short_texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab", repeat=length)
    ]
    long_texts = [
        "".join(rng.choices(LETTERS, k=rng.randint(0, 150))) for _ in range(600)
    ]
    pairs = [
        *product(short_texts, short_texts),
        *((text, mutate(rng, text, rng.randint(0, 9))) for text in long_texts),
    ]
    left = F.col("one")
    right = F.col("other")
    exact_distance = F.levenshtein("one", "other")
    distance_matches = banded_edit_distance(left, right, limit) == F.least(
        exact_distance, F.lit(limit + 1)
    )
    passes_filter = may_be_within_distance(
        bigram_parity(left), bigram_parity(right), exact_distance
    )
    assert table(spark, pairs, "one string, other string").filter(
        distance_matches & passes_filter
    ).count() == len(pairs)


@pytest.mark.parametrize(
    "tolerance",
    [EditTolerance(), EditTolerance(0), EditTolerance(1, 2), EditTolerance(3, 5)],
    ids=str,
)
def test_dedup_matches_brute_force_reference(spark, as_if_large, tolerance):
    rng = random.Random(7)
    lines = ["".join(rng.choices(LETTERS, k=length)) for length in range(100)]
    for _ in range(700):
        lines.append(mutate(rng, rng.choice(lines), rng.randint(0, 6)))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    assert sorted(
        deduplicate_lines(make_documents(spark, texts), tolerance).collect()
    ) == reference_dedup(texts, tolerance)


def test_finds_all_matches_in_large_clusters_of_similar_lines(spark, as_if_large):
    rng = random.Random(3)
    base_text = generate_text(3, 20)
    templated_lines = [
        f"This page was generated for visitor number {rng.randrange(10**6)}, thank you"
        for _ in range(500)
    ]
    mutated_lines = [mutate(rng, base_text, rng.randint(1, 7)) for _ in range(500)]
    texts = [
        f"{templated}\nThe same footer\n{mutated}"
        for templated, mutated in zip(templated_lines, mutated_lines, strict=True)
    ]
    assert sorted(
        deduplicate_lines(make_documents(spark, texts)).collect()
    ) == reference_dedup(texts, EditTolerance())


def test_splits_oversized_buckets_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SMALLEST_CROWD", 40)
    rng = random.Random(5)
    tolerance = EditTolerance(2, 8)
    texts = [f"Your code: {rng.getrandbits(28):x}, bye" for _ in range(900)]
    texts += [mutate(rng, rng.choice(texts), rng.randint(1, 4)) for _ in range(400)]
    with mock.patch.object(
        line_dedup, "_near_repeats", side_effect=line_dedup._near_repeats
    ) as near_repeats_spy:
        assert sorted(
            deduplicate_lines(make_documents(spark, texts), tolerance).collect()
        ) == reference_dedup(texts, tolerance)
    assert near_repeats_spy.call_args.args[0].agg(F.max("members")).first()[0] < 80


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\n \na\n\nb"),
        (3, "a\n\n \na\n\nb"),
        (None, "b"),
        (4, "a\nb"),
        (5, "a\r\nA"),
    ]
    rows += [(6, long_text), (7, f"end\n#{long_text[:-1]}"), (8, f"###{long_text}")]
    assert sorted(
        deduplicate_lines(table(spark, rows)).collect(), key=lambda row: row.doc_id or 0
    ) == [
        (None, "b", 1, []),
        (1, None, 0, []),
        (2, "", 1, []),
        (3, "a\n\n \n", 6, [3, 5]),
        (3, "a\n\n \n", 6, [3, 5]),
        (4, "", 2, [0, 1]),
        (5, "a\r\nA", 2, []),
        (6, long_text, 1, []),
        (7, "end", 2, [1]),
        (8, f"###{long_text}", 1, []),
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    assert_extra_columns_unchanged(
        deduplicate_lines(
            with_conflicting_columns(
                make_documents(spark, ["a", "a"]), "N_lines", "near"
            )
        )
    )
    assert deduplicate_lines(make_documents(spark, [])).collect() == []


def test_query_matches_reference_without_python_udfs_or_cross_joins(
    spark, small_data, as_if_large
):
    texts = [
        row.text
        for row in queries.read_corpus_table(spark, small_data)
        .orderBy("doc_id")
        .collect()
    ]
    result, plans = run_and_capture_plans(
        queries.deduplicated_lines, spark, small_data, with_writes=True
    )
    assert sorted(result.collect()) == reference_dedup(texts, EditTolerance())
    assert not any(map(PYTHON_OR_CROSS_JOIN.search, plans))

"""Tests for SimHash fingerprints, Hamming edges and connected components, compared with brute force."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tillroll.llm import queries
from tillroll.llm.components import connected_components
from tillroll.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
    simhash,
)


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a a a a a b",
        pytest.param(generate_text(0, 70_000), id="long"),
    ],
)
def test_simhash_sets_bits_by_strict_majority_of_shingles(text):
    assert simhash((text or "").encode(), 3) % 2**64 == reference_simhash(text)


def test_query_matches_all_pairs_comparison(spark, small_data):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in queries.read_corpus_table(spark, small_data).collect()
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    ]
    assert edges and sorted(
        queries.simhash_groups(spark, small_data).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_hamming_edges_yield_same_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(250):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = sorted({value - 2**64 * (value >> 63) for value in values})
    edges = build_hamming_edges(
        table(spark, zip(fingerprints), "fingerprint bigint"), radius
    ).collect()
    reference_edges = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_connected_components_merges_path_and_star_graphs_across_tasks(
    spark, as_if_large
):
    path_nodes = random.Random(1).sample(range(-40, 40), 80)
    edges = [
        *pairwise(path_nodes),
        *((1000, leaf) for leaf in range(900, 1000)),
        (2000, 2000),
        (3001, 3000),
        (3000, 3001),
    ]
    actual = connected_components(
        table(spark, edges, "one bigint, other bigint"), edges_per_task=50
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_grouping_handles_edge_case_rows_and_large_duplicate_group(spark, as_if_large):
    text = generate_text(1, 3000)
    rows = [
        (5, None),
        (3, ""),
        (None, " "),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (9, f"{text} and more"),
    ]
    rows += [
        (doc_id, text.upper() if doc_id % 2 else text) for doc_id in range(10, 110)
    ]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(table(spark, rows), "fingerprint", "component_id")
    ).collect()
    expected = [
        (5, 3),
        (3, 3),
        (None, 3),
        (None, None),
        (7, 7),
        (7, 7),
        *((doc_id, 9) for doc_id in range(9, 110)),
    ]
    assert sorted(
        ((row.doc_id, row.component_id) for row in actual), key=str
    ) == sorted(expected, key=str)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (4, "a b c d"),
        *[(2, "A  b c\nd")] * 2,
        (3, generate_text(2, 20)),
        (None, generate_text(3, 20)),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows), "component_id")
    )
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "2",
        "3",
        "8",
        "None",
    ]
    assert_extra_columns_unchanged(deduplicated_df)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []

"""Tests for the quality rules, their underlying text statistics and their evaluation order."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.explaining import PYTHON_OR_CROSS_JOIN
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tillroll.llm import queries
from tillroll.llm.quality_rules import (
    ALL_RULES,
    BASE_RULES,
    Rule,
    RuleEstimate,
    estimate_rules,
    first_failed_rule,
    filter_by_quality_rules,
    order_rules,
    apply_quality_rules,
    with_base_statistics,
)

CLEAN_TEXT = generate_text(1, 60)
# One synthetic failing example per rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text(2, 9),
    "repeated_passages": f"{CLEAN_TEXT} {generate_text(3, 10)} {generate_text(3, 10)}",
    "odd_word_lengths": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "repeated_lines": CLEAN_TEXT + "\nbuy\nnow\nbuy\nbuy\nnow\nnow\nbuy",
    "few_letters": generate_text(4, 60, "0123456789"),
    "shouting": CLEAN_TEXT.upper(),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
}


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_base_statistics_and_rules_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", " \n"], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    boundary_text = f"a b c d e {generate_text(5, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a a",
        "a a a a a a",
        generate_text(6, 10),
        boundary_text,
        "line of words\n" * 30_000,
    ]
    rows = with_base_statistics(
        apply_quality_rules(make_documents(spark, texts), BASE_RULES)
    ).collect()
    assert len(rows) == len(texts)
    assert all(
        row[4:] == reference_statistics(row.text) and row.kept != row.base_failed
        for row in rows
    )


def test_each_rule_rejects_its_failing_example(spark):
    rows = (
        apply_quality_rules(
            make_documents(
                spark,
                [CLEAN_TEXT, CLEAN_TEXT, None, "", *FAILING_TEXT_BY_RULE.values()],
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected_by for row in rows] == [
        None,
        None,
        "too_few_words",
        "too_few_words",
        *FAILING_TEXT_BY_RULE,
    ]
    assert [row.kept for row in rows] == [True, True, *[False] * 9]


def test_orders_rules_by_marginal_rejections_per_cost():
    def make_estimate(name: str, seconds: float, rejected: range) -> RuleEstimate:
        return RuleEstimate(Rule(name, F.isnull), seconds, frozenset(rejected))

    estimates = [
        make_estimate("idle", 0.5, range(0)),
        make_estimate("thorough", 10, range(50)),
        make_estimate("redundant", 1.1, range(10)),
        make_estimate("quick", 1, range(10)),
    ]
    assert [rule.name for rule in order_rules(estimates)] == [
        "quick",
        "thorough",
        "idle",
        "redundant",
    ]


def test_estimates_cost_and_selectivity_on_bounded_sample(spark):
    slow_rule = Rule("slow", lambda text: F.sha2(F.repeat(text, 10_000), 512) == "")
    reject_all_rule = Rule("everything", lambda text: text != "")
    slow_estimate, fast_estimate = estimate_rules(
        make_documents(spark, [CLEAN_TEXT] * 500),
        [slow_rule, reject_all_rule],
        sample_rows=100,
    )
    assert (
        slow_estimate.seconds > fast_estimate.seconds
        and not slow_estimate.rejected
        and 50 < len(fast_estimate.rejected) <= 100
    )


def test_rules_short_circuit_on_first_failure(spark):
    raising_rule = Rule(
        "trap",
        lambda text: F.when(text == "junk", F.raise_error("evaluated")).otherwise(
            False
        ),
    )
    rejected_by = first_failed_rule(
        [Rule("junk", lambda text: text == "junk"), raising_rule], F.col("text")
    )
    assert dict(
        make_documents(spark, ["junk", "fine"]).select("text", rejected_by).collect()
    ) == {"junk": "junk", "fine": None}


def test_query_keeps_good_documents_without_shuffles_or_python_udfs(spark, medium_data):
    result = queries.rule_verdicts(spark, medium_data)
    plan = corpora.get_final_plan(result)
    assert "Exchange" not in plan and not PYTHON_OR_CROSS_JOIN.search(plan)
    documents = queries.read_corpus_table(spark, medium_data)
    assert all(
        row[1:7] == reference_statistics(row.text)
        for row in result.join(documents, "doc_id").collect()
    )
    passing_rows = filter_by_quality_rules(documents).select("doc_id").collect()
    assert sorted(passing_rows) == sorted(
        result.filter("kept").select("doc_id").collect()
    )
    labelled_rows = result.join(
        queries.read_corpus_table(spark, medium_data, "labels"), "doc_id"
    ).collect()
    assert all(
        row.kept for row in labelled_rows if row.quality == 1 and not row.base_failed
    )
    assert np.mean([row.kept for row in labelled_rows if row.quality == 0]) < 0.05


def test_query_matches_reference_sql(spark, small_data, tmp_path):
    corpus_df = queries.read_corpus_table(spark, small_data).select(
        (F.col("doc_id") + 100).alias("doc_id"), "text"
    )
    make_documents(spark, [*EDGE_CASE_TEXTS, *FAILING_TEXT_BY_RULE.values()]).union(
        corpus_df
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(
        queries.rule_verdicts(spark, str(tmp_path)),
        queries.RULE_VERDICTS_SQL,
        str(tmp_path),
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    documents = with_conflicting_columns(
        make_documents(spark, [CLEAN_TEXT]), "Kept", "n_words"
    )
    assert_extra_columns_unchanged(
        with_base_statistics(apply_quality_rules(documents, ALL_RULES[:1]))
    )
    assert (
        filter_by_quality_rules(documents, ALL_RULES[:1]).collect()
        == documents.collect()
    )
    assert (
        with_base_statistics(apply_quality_rules(make_documents(spark, []))).collect()
        == []
    )

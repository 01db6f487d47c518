"""Rule-based text quality filtering as a short-circuit cascade, using only built-in Spark functions.

A text is rejected by the first rule it fails, and the remaining rules are skipped. Rule order affects only the cost,
not which texts pass, so it is tuned on a sample: the rule with the most rejections per second runs first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.expressions import (
    WHITE_SPACE,
    WORD_CHARACTER,
    has_word,
    let,
    text_or_empty,
    with_struct_fields,
)
from tillroll.scratch import checkpoint

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20

# Shorter timings are indistinguishable from job startup jitter.
_MIN_COST_SECONDS = 0.001


@dataclass(frozen=True)
class Rule:
    """A named quality check. ``fails`` receives non-null text; a null result counts as a pass."""

    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and the indices of the sample rows it rejected."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def word_character_count(text_words: Column) -> Column:
    """Count the code points in an array of words."""
    return F.length(F.concat_ws("", text_words))


def symbol_count(text: Column) -> Column:
    """Count the characters typical of markup and spam."""
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), has_word)


def duplicate_count(values: Column) -> Column:
    """Count the array elements that duplicate an earlier one. Sorting keeps this fast for very long arrays."""

    def count_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.size(
            F.filter(
                sorted_values,
                lambda value, index: value == F.get(sorted_values, index - 1),
            )
        )

    return let(F.sort_array(values), count_adjacent_duplicates)


def repeated_word_count(
    text_words: Column, ngram_size: int = REPEAT_WINDOW_WORDS
) -> Column:
    """Count the words covered by repeated n-grams, including each n-gram's first occurrence.

    ``text_words`` must be a plain column or bound by ``let``. Hashes are only used to skip texts without repeats.
    """
    starts = F.sequence(F.lit(0), F.size(text_words) - ngram_size)

    def ngram_at(start: Column) -> list[Column]:
        return [text_words[start + offset] for offset in range(ngram_size)]

    def find_repeat_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(ngram_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    hashes = F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        ),
    )
    no_repeats = (F.size(text_words) <= ngram_size) | (
        F.size(F.array_distinct(hashes)) > F.size(text_words) - ngram_size
    )
    return F.when(no_repeats, 0).otherwise(
        let(let(F.sort_array(ngrams), find_repeat_positions), count_covered_words)
    )


def _has_too_few_words(text: Column) -> Column:
    return ~text.rlike(rf"\A(?:{WHITE_SPACE}*+{WORD_CHARACTER}++){{{MIN_WORDS}}}")


def _has_repeated_passages(text: Column) -> Column:
    return let(
        words(text),
        lambda tokens: _is_too_repetitive(repeated_word_count(tokens), F.size(tokens)),
    )


def _is_too_repetitive(repeated_count: Column, total_count: Column) -> Column:
    return 100 * repeated_count.cast(
        "bigint"
    ) > MAX_REPEATED_PERCENT * total_count.cast("bigint")


def _has_too_many_symbols(text: Column) -> Column:
    """Check whether more than 5% of the characters are symbols."""
    return symbol_count(text) > 0.05 * F.length(text)


def _has_too_much_uppercase(text: Column) -> Column:
    """Check whether more than 30% of the characters are uppercase."""
    return F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.3 * F.length(text)


def _has_too_few_letters(text: Column) -> Column:
    """Check whether more than 50% of the characters are not letters, combining marks or whitespace."""
    return F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")) > 0.5 * F.length(text)


def _has_abnormal_mean_word_length(text: Column) -> Column:
    """Check whether the mean word length is below 2 or above 20 characters."""
    return let(
        words(text),
        lambda tokens: ~F.try_divide(
            word_character_count(tokens), F.size(tokens)
        ).between(2, 20),
    )


def _has_repeated_lines(text: Column) -> Column:
    """Check whether more than 50% of the non-blank lines duplicate an earlier line."""
    return let(
        non_blank_lines(text),
        lambda lines: duplicate_count(lines) > 0.5 * F.size(lines),
    )


BASE_RULES = (
    Rule("too_few_words", _has_too_few_words),
    Rule("repeated_passages", _has_repeated_passages),
)
STYLE_RULES = (
    Rule("odd_word_lengths", _has_abnormal_mean_word_length),
    Rule("repeated_lines", _has_repeated_lines),
    Rule("few_letters", _has_too_few_letters),
    Rule("shouting", _has_too_much_uppercase),
    Rule("symbols", _has_too_many_symbols),
)
ALL_RULES = (*BASE_RULES, *STYLE_RULES)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = ALL_RULES,
    *,
    sample_rows: int = 1000,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of the first failed rule.

    Rules are ordered using a sample of at most ``sample_rows`` texts, then applied to every full text without a
    shuffle. Null is treated as empty text, values exactly at a threshold pass, and duplicate rows are preserved.
    ``kept`` is deterministic, but ``rejected_by`` may vary between runs if a text fails several rules, because the
    order depends on measured runtimes. Existing columns with these names are replaced. Empty input gives empty output.
    """
    ordered_rules = order_rules(
        estimate_rules(documents, rules, sample_rows, text_column)
    )
    failed_rule = first_failed_rule(ordered_rules, text_or_empty(text_column))
    result = let(
        failed_rule,
        lambda name: F.struct(name.isNull().alias("kept"), name.alias("rejected_by")),
    )
    return with_struct_fields(documents, result, ["kept", "rejected_by"])


def first_failed_rule(rules: Sequence[Rule], text: Column) -> Column:
    """Return the name of the first rule the text fails, or null. Later rules are not evaluated."""
    return F.coalesce(
        *(F.when(rule.fails(text), rule.name) for rule in rules),
        F.lit(None).cast("string"),
    )


def filter_by_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = ALL_RULES,
    *,
    sample_rows: int = 1000,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that pass ``apply_quality_rules``, with their columns unchanged."""
    nested = documents.select(
        F.struct("*").alias("document"), text_or_empty(text_column).alias("text")
    )
    return (
        apply_quality_rules(nested, rules, sample_rows=sample_rows)
        .filter("kept")
        .select("document.*")
    )


def with_base_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts used by the rules and a ``base_failed`` flag, true if any of ``BASE_RULES`` fails.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``. Null or
    empty text gets 0 for every count and fails.
    """
    text = text_or_empty(text_column)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def compute_counts(tokens: Column) -> Column:
        values = (
            F.size(tokens),
            word_character_count(tokens),
            symbol_count(text),
            duplicate_count(non_blank_lines(text)),
            repeated_word_count(tokens),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for value, name in zip(values, names, strict=True)
            )
        )

    failed = (F.col("n_words") < MIN_WORDS) | _is_too_repetitive(
        F.col("n_repeat_words"), F.col("n_words")
    )
    return with_struct_fields(
        documents, let(words(text), compute_counts), names
    ).withColumn("base_failed", failed)


def estimate_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    sample_rows: int = 1000,
    text_column: str = "text",
) -> list[RuleEstimate]:
    """Profile each rule separately on the same sample of at most ``sample_rows`` texts from the whole table."""
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    texts = documents.select(text_or_empty(text_column).alias("text"))
    sample = checkpoint(texts.sample(fraction, seed=0).limit(sample_rows))

    def profile(predicate: Column) -> tuple[float, frozenset[int]]:
        results = sample.select(predicate)
        start_time = time.perf_counter()
        rows = results.collect()
        return time.perf_counter() - start_time, frozenset(
            index for index, row in enumerate(rows) if row[0]
        )

    overhead = min(profile(F.col("text") == "")[0] for _ in range(2))
    runs = ((rule, *profile(rule.fails(F.col("text")))) for rule in rules)
    return [
        RuleEstimate(rule, max(seconds - overhead, _MIN_COST_SECONDS), rejected)
        for rule, seconds, rejected in runs
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Order rules greedily by rejections per second, ignoring texts already rejected. Ties go to the cheaper rule."""
    remaining = list(estimates)
    ordered_rules = []
    already_rejected = set()
    while remaining:
        best = max(
            remaining,
            key=lambda est: (
                len(est.rejected - already_rejected) / est.seconds,
                -est.seconds,
            ),
        )
        remaining.remove(best)
        ordered_rules.append(best.rule)
        already_rejected.update(best.rejected)
    return ordered_rules

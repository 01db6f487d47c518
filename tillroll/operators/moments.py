"""Table-level statistics computed from value counts.

Prices and quantities have low cardinality relative to the number of purchase lines. One scan builds the value counts,
which are then reused for dependent statistics (e.g. quantity statistics after filtering out price outliers).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column, quote_identifier
from tillroll.functions.missing import is_present
from tillroll.scratch import checkpoint

# Sums of squares lose precision when centred far from the mean; recompute them beyond this many standard deviations.
_MAX_CENTRE_DISTANCE = 100


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a column. ``mean`` and population ``std`` are None if it is empty or has infinities."""

    row_count: int
    mean: float | None
    std: float | None
    smallest: float | None
    largest: float | None


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each distinct combination of ``columns``. The result is checkpointed."""
    return checkpoint(
        df.groupBy(*map(as_column, columns)).agg(F.count("*").alias("row_count"))
    )


def compute_moments(counts_df: DataFrame, *columns: str) -> list[Moments]:
    """Compute per-column statistics from ``value_counts`` output, excluding rows missing any of ``columns``."""
    counts_df = counts_df.dropna(subset=[quote_identifier(name) for name in columns])
    moments = _compute_shifted_moments(counts_df, dict.fromkeys(columns, 0.0))
    if any(map(_needs_recentring, moments)):
        return _compute_shifted_moments(
            counts_df,
            {
                name: stats.mean or 0.0
                for name, stats in zip(columns, moments, strict=True)
            },
        )
    return moments


def compute_grouped_moments(
    counts_df: DataFrame, column: str, by: str, groups: Sequence
) -> dict[object, Moments]:
    """Compute statistics of a non-null ``value_counts`` column for each of a small set of ``by`` values."""

    def compute_with_centres(centres: Mapping[object, float]) -> dict[object, Moments]:
        centre = F.create_map(
            *(F.lit(value) for pair in centres.items() for value in pair)
        )[F.col(by)]
        sums = dict(
            counts_df.withColumn("centre", centre)
            .groupBy(by)
            .agg(F.expr(_sums_sql(column, "centre")))
            .collect()
        )
        return {
            group: _moments_from_sums(centres[group], sums.get(group, [None] * 5))
            for group in groups
        }

    moments = compute_with_centres(dict.fromkeys(groups, 0.0)) if groups else {}
    if any(map(_needs_recentring, moments.values())):
        return compute_with_centres(
            {group: stats.mean or 0.0 for group, stats in moments.items()}
        )
    return moments


def _needs_recentring(found: Moments) -> bool:
    return (
        bool(found.mean)
        and found.smallest != found.largest
        and abs(found.mean) > _MAX_CENTRE_DISTANCE * found.std
    )


def _compute_shifted_moments(
    counts_df: DataFrame, centres: Mapping[str, float]
) -> list[Moments]:
    [sums_row] = counts_df.selectExpr(
        *(_sums_sql(name, f"double('{centre!r}')") for name, centre in centres.items())
    ).collect()
    return list(map(_moments_from_sums, centres.values(), sums_row))


def _sums_sql(column: str, centre: str) -> str:
    value = quote_identifier(column)
    deviation = f"(double({quote_identifier(column)}) - {centre})"
    sum_deviations = f"sum(row_count * {deviation})"
    sum_squares = f"sum(row_count * {deviation} * {deviation})"
    return f"struct(sum(row_count), {sum_deviations}, {sum_squares}, min({value}), max({value}))"


def _moments_from_sums(centre: float, sums: Sequence) -> Moments:
    count, sum_deviations, sum_squares, min_value, max_value = sums
    if not count or not math.isfinite(sum_squares):
        return Moments(count or 0, None, None, min_value, max_value)
    if min_value == max_value:
        return Moments(count, float(max_value), 0.0, min_value, max_value)
    shift = sum_deviations / count
    return Moments(
        count,
        centre + shift,
        math.sqrt(max(sum_squares / count - shift * shift, 0.0)),
        min_value,
        max_value,
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its non-missing count, mean and population standard deviation, in one scan."""
    column_stats = []
    for name in columns:
        value = F.when(is_present(df.schema[name]), as_column(name).cast("double"))
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("value_count"),
                F.avg(value).alias("mean_value"),
                F.stddev_pop(value).alias("std_dev"),
            )
        )
    return df.agg(F.array(*column_stats).alias("described")).select(
        F.inline("described")
    )

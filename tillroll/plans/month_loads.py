"""Reload monthly partitions of the landing table and sync downstream tables.

The landing table holds complete rows, including outliers: every reload shifts the statistics, so a row's outlier
status can change after ingestion.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleansing import (
    DEFAULT_RULES,
    CleansingRules,
    cleanse_with_bounds,
    drop_missing,
    parse_dates,
)
from tillroll.operators.differences import reconcile_by_day, diff_rows
from tillroll.operators.extracts import (
    is_in_months,
    get_distinct_months,
    filter_to_extract_month,
)
from tillroll.scratch import stage
from tillroll.sources.tables import MonthlyTable


def load_history(purchases_df: DataFrame, landing: MonthlyTable) -> None:
    """Load the complete rows of every month that ``purchases_df`` covers."""
    landing.replace_months(parse_dates(drop_missing(purchases_df)))


def load_month(purchases_df: DataFrame, month: date, landing: MonthlyTable) -> None:
    """Overwrite the partition containing ``month`` with that month's complete rows, or empty it if there are none."""
    landing.replace_months(
        parse_dates(drop_missing(purchases_df)).filter(is_in_months([month])), [month]
    )


def load_extracts(extracts_df: DataFrame, landing: MonthlyTable) -> list[date]:
    """Overwrite every ``extract_month`` as ``load_month`` would, in a single pass, and return those months."""
    months = get_distinct_months(extracts_df, "extract_month")
    landing.replace_months(drop_missing(filter_to_extract_month(extracts_df)), months)
    return months


def preview_extract_load(
    purchases_df: DataFrame, extracts_df: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Dry-run ``load_extracts`` on ``purchases_df``, returning the resulting rows and the months it would overwrite."""
    months = get_distinct_months(extracts_df, "extract_month")
    return (
        drop_missing(
            purchases_df.filter(~is_in_months(months)).unionByName(
                filter_to_extract_month(extracts_df)
            )
        ),
        months,
    )


def reconcile_extracts(stored_df: DataFrame, extracts_df: DataFrame) -> DataFrame:
    """Reconcile stored purchases with the extracts by day for the extracted months, including incomplete rows."""
    return reconcile_by_day(
        stored_df.filter(
            is_in_months(get_distinct_months(extracts_df, "extract_month"))
        ),
        filter_to_extract_month(extracts_df),
    )


def sync_cleansed(
    landing_df: DataFrame,
    cleansed: MonthlyTable,
    reloaded_months: Sequence[date] | None = None,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataFrame:
    """Sync ``cleansed`` with a full re-cleanse of ``landing_df``, and return the changes as given by ``diff_rows``.

    Only changed months are rewritten. Passing all months reloaded since the last sync also makes the comparison
    much smaller: in any other month, only rows between the old and new bounds can have changed outlier status. The
    re-cleansed candidate rows are then staged once for both the diff and the rewrite, and all other stored rows
    are kept unchanged.
    """
    stored_df = cleansed.read()
    month = F.col("month_start")
    recleansed_df, bounds = cleanse_with_bounds(landing_df.drop("month_start"), rules)
    may_have_changed = F.lit(True)
    if reloaded_months is not None:
        is_outlier = ~F.coalesce(bounds.passes(), F.lit(False))
        min_max, outlier_months = _scan_min_max_and_months(
            stored_df, rules.outlier_columns, is_outlier
        )
        # Filter on the partition column so that all other months are pruned.
        is_reloaded = month.isin([day.replace(day=1) for day in reloaded_months])
        may_have_changed = is_reloaded | (month.isin(outlier_months) & is_outlier)
        recleansed_df = stage(
            recleansed_df.filter(
                is_in_months(reloaded_months) | ~_is_within_min_max(min_max)
            ),
            "in-doubt",
        )
    changes_df = stage(
        diff_rows(
            stored_df.filter(may_have_changed).drop("month_start"), recleansed_df
        ),
        "changes",
    )
    if changed_months := get_distinct_months(changes_df):
        unchanged_df = stored_df.filter(
            month.isin(changed_months) & ~may_have_changed
        ).drop("month_start")
        cleansed.replace_months(
            unchanged_df.unionByName(
                recleansed_df.filter(is_in_months(changed_months))
            ),
            changed_months,
        )
    return changes_df


def _scan_min_max_and_months(
    stored_df: DataFrame, columns: Sequence[str], condition: Column
) -> tuple[dict[str, list], list[date]]:
    """Return each column's min and max, and the months with a row matching ``condition``, in a single scan."""
    monthly_aggs = [F.array(F.min(name), F.max(name)).alias(name) for name in columns]
    global_aggs = [
        F.array(F.min(F.array_min(name)), F.max(F.array_max(name))) for name in columns
    ]
    monthly_df = stored_df.groupBy("month_start").agg(
        F.bool_or(condition).alias("is_met"), *monthly_aggs
    )
    matching_months = F.collect_list(F.when(F.col("is_met"), F.col("month_start")))
    [(months, *min_max)] = monthly_df.agg(matching_months, *global_aggs).collect()
    return dict(zip(columns, min_max, strict=True)), months


def _is_within_min_max(min_max: Mapping[str, Sequence]) -> Column:
    """Return true for rows within each column's stored min and max, which must have passed the previous bounds."""
    is_in_range = F.lit(True)
    for name, (min_value, max_value) in min_max.items():
        is_in_range &= F.col(name).between(min_value, max_value)
    return F.coalesce(is_in_range, F.lit(False))

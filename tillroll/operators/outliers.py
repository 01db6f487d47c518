"""Z-score outlier tests.

Fitting a test and applying it are separate steps. A fitted test holds only a few scalars, so applying it is a range
filter that can be pushed down to the scan, needs no join, and also works on later batches and streams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.operators.moments import Moments, compute_moments, value_counts
from tillroll.scratch import create_small_dataframe

DEFAULT_THRESHOLD = 3.0
OUTLIER_COLUMNS = ("item_price", "quantity")

# A value exactly on the bound must pass regardless of floating-point rounding in the statistics.
_Z_TOLERANCE = 1e-9

_Z_SCORE_TEST_SCHEMA = (
    "test_no int, column_name string, row_count bigint, mean double, std double, "
    "threshold double, keep_constant boolean"
)


@dataclass(frozen=True)
class ZScoreTest:
    """Accepts values within ``threshold`` population standard deviations of the mean, inclusive.

    If the standard deviation is zero or undefined, the z-score is undefined and all values fail, except that
    ``keep_constant`` accepts a constant column's value. ``row_count`` is the number of rows the test was fitted on.
    """

    column: str
    row_count: int
    mean: float | None
    std: float | None
    threshold: float = DEFAULT_THRESHOLD
    keep_constant: bool = False

    @classmethod
    def fit(
        cls,
        counts_df: DataFrame,
        column: str,
        threshold: float = DEFAULT_THRESHOLD,
        keep_constant: bool = False,
    ) -> ZScoreTest:
        """Fit the test on one column of ``value_counts`` output."""
        [moments] = compute_moments(counts_df, column)
        return cls.of(moments, column, threshold, keep_constant)

    @classmethod
    def of(
        cls, moments: Moments, column: str, threshold: float, keep_constant: bool
    ) -> ZScoreTest:
        """Create a test from precomputed column statistics."""
        return cls(
            column,
            moments.row_count,
            moments.mean,
            moments.std,
            float(threshold),
            keep_constant,
        )

    @property
    def reason(self) -> str:
        """The rejection reason for failing rows, such as 'price_outlier'."""
        return f"{self.column.removeprefix('item_')}_outlier"

    @property
    def limits(self) -> tuple[float, float] | tuple[None, None]:
        """The lower and upper bounds."""
        if self.std is None:
            return None, None
        return (
            self.mean - self.threshold * self.std,
            self.mean + self.threshold * self.std,
        )

    def z_score(self) -> Column:
        """Return the signed distance from the mean in standard deviations, or null if undefined."""
        if not self.std:
            return F.lit(None).cast("double")
        return (as_column(self.column).cast("double") - self.mean) / self.std

    @property
    def passing_range(self) -> tuple[float, float] | None:
        """The inclusive range of accepted values, or None if no value passes."""
        if self.std is None or (self.std == 0 and not self.keep_constant):
            return None
        (lower, upper), tolerance = self.limits, _Z_TOLERANCE * self.std
        return lower - tolerance, upper + tolerance

    def passes(self) -> Column:
        """Return a predicate for rows that pass the test."""
        bounds = self.passing_range
        return (
            as_column(self.column).cast("double").between(*bounds)
            if bounds
            else F.lit(False)
        )


@dataclass(frozen=True)
class OutlierBounds:
    """A sequence of z-score tests, each fitted on the rows that passed the previous tests."""

    tests: tuple[ZScoreTest, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] = OUTLIER_COLUMNS,
        threshold: float = DEFAULT_THRESHOLD,
        keep_constant: bool = False,
    ) -> OutlierBounds:
        """Fit one test per column with a single scan of ``df``."""
        return cls.fit_counts(
            value_counts(df, columns), columns, threshold, keep_constant
        )

    @classmethod
    def fit_counts(
        cls,
        counts_df: DataFrame,
        columns: Sequence[str] = OUTLIER_COLUMNS,
        threshold: float = DEFAULT_THRESHOLD,
        keep_constant: bool = False,
    ) -> OutlierBounds:
        """Fit one test per column from precomputed ``value_counts`` output."""
        tests = []
        for column in columns:
            tests.append(ZScoreTest.fit(counts_df, column, threshold, keep_constant))
            counts_df = counts_df.filter(tests[-1].passes())
        return cls(tuple(tests))

    def passes(self) -> Column:
        """Return a predicate for rows that pass every test."""
        return reduce(and_, (test.passes() for test in self.tests), F.lit(True))

    def reason(self) -> Column:
        """Return the rejection reason from a row's first failed test, or null."""
        return self._at_first_failure([F.lit(test.reason) for test in self.tests])

    def z_score(self) -> Column:
        """Return the z-score from a row's first failed test, or null."""
        return self._at_first_failure([test.z_score() for test in self.tests])

    def _at_first_failure(self, values: Sequence[Column]) -> Column:
        result = F.lit(None)
        for test, value in reversed(list(zip(self.tests, values, strict=True))):
            result = F.when(~test.passes(), value).otherwise(result)
        return result

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise to one row per test, for storing alongside a report computed with these bounds."""
        return create_small_dataframe(
            spark,
            [(index, *astuple(test)) for index, test in enumerate(self.tests)],
            _Z_SCORE_TEST_SCHEMA,
        )

    @classmethod
    def from_frame(cls, bounds_df: DataFrame) -> OutlierBounds:
        """Deserialise bounds from the output of ``to_frame``."""
        return cls(tuple(ZScoreTest(*row[1:]) for row in sorted(bounds_df.collect())))


def with_z_score(df: DataFrame, column: str, output_col: str = "z_score") -> DataFrame:
    """Add the z-score of ``column``, using the mean and standard deviation of the whole table."""
    return df.withColumn(
        output_col, ZScoreTest.fit(value_counts(df, [column]), column).z_score()
    )


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    threshold: float = DEFAULT_THRESHOLD,
    keep_constant: bool = False,
) -> DataFrame:
    """Drop the outliers of each column in turn. Rows with a missing value in any of ``columns`` are also dropped."""
    return df.filter(OutlierBounds.fit(df, columns, threshold, keep_constant).passes())

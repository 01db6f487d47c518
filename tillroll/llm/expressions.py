"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def has_word(text: Column) -> Column:
    """True if the text contains any character other than ASCII whitespace."""
    return text.rlike(WORD_CHARACTER)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that are not in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def with_struct_fields(
    df: DataFrame, struct_column: Column, names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, even if a later filter references it."""
    return df.select(
        *map(as_column, columns_except(df, names)),
        F.inline(F.array(struct_column)).alias(*names),
    )

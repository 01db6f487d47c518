"""Small test corpora. All texts are synthetic, including the malformed ones."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.scratch import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "ÉCOLE İstanbul ΟΔΟΣ straße é ﬁn",
    "non breaking em\u0085next\u001cfile line",
    "nul\0inside 😀 漢字かな",
    "<|endoftext|> it's <s> 1234 a<|startoftext|>b",
    "line\r\nline\r\n\nline\n",
    "123 456 !!! ###",
]
# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "id",
        "key",
        "row",
        "size",
        "group",
        "slice",
        "number",
        "document",
        "lines",
        "label",
        "draw",
        "count",
    ),
    *(
        "place",
        "page",
        "content",
        "original",
        "facts",
        "row_count",
        "salt",
        "a.b",
        "with space",
        "back`tick",
    ),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
        ),
    )


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    assert len({name.lower() for name in df.columns}) == len(df.columns)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

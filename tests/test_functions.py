"""Tests for column expressions. The malformed numbers, dates and CSV records are synthetic."""

from __future__ import annotations

import calendar
import csv
import io
import unicodedata
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.datasets import parse_ts
from tillroll.functions import csv_text, labels, periods, text_forms
from tillroll.scratch import create_small_dataframe

TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"


def apply(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def assert_parse_results(spark, parse_fn, valid_cases, invalid_inputs=()):
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, None])}
    assert (
        dict(zip(expected, apply(spark, parse_fn, expected), strict=True)) == expected
    )


def test_parses_integers(spark):
    valid_cases = {"2": 2, "2.0": 2, "2.": 2, " +007.000 ": 7}
    valid_cases |= {"-9223372036854775808.0": -(2**63), "9007199254740993": 2**53 + 1}
    invalid_inputs = [
        "2.5",
        "1e3",
        ".0",
        "",
        "9223372036854775808",
        "1 2",
        "2\n",
        "\t2",
        "٢",
        "0x10",
        "2L",
    ]
    assert_parse_results(spark, text_forms.whole_number, valid_cases, invalid_inputs)


def test_parses_decimal_numbers(spark):
    valid_cases = {"1.5": 1.5, ".5": 0.5, "5.": 5.0, " -1E+2 ": -100.0, "7": 7.0}
    invalid_inputs = [
        "1e999",
        "Infinity",
        "NaN",
        "1d",
        "1,5",
        "1.2.3",
        ".",
        "e5",
        "1\n",
    ]
    assert_parse_results(spark, text_forms.decimal_number, valid_cases, invalid_inputs)


def test_iso_timestamp_preserves_wall_clock_time(spark):
    valid_cases = {
        "2024-02-29": parse_ts("2024-02-29"),
        " 2022-09-11T00:30 ": parse_ts("2022-09-11 00:30"),
        "2023-12-31 23:59:59.999999Z": parse_ts("2023-12-31 23:59:59.999999"),
        "2023-01-01T00:00:05.1-05:30": parse_ts("2023-01-01 00:00:05.100"),
        "1582-10-10": parse_ts("1582-10-10"),
    }
    out_of_range = [
        "2023-02-29",
        "2023-13-01",
        "0000-01-01",
        "2023-01-01 24:00",
        "2023-01-01 10:00:60",
    ]
    unsupported_formats = [
        "2023",
        "2023-1-1",
        "2023-01-01Z",
        "2023-01-01T",
        "2023-01-01 10",
        "2023-01-01 10:00:00.1234567",
        "",
    ]
    assert_parse_results(
        spark, text_forms.iso_timestamp, valid_cases, out_of_range + unsupported_formats
    )


def test_missing_markers_match_exactly(spark):
    assert len(set(text_forms.MISSING_MARKERS)) == 19
    near_matches = {text: text for text in (" NA", "na", " ", "NONE")}
    assert_parse_results(
        spark, text_forms.unless_marker, near_matches, text_forms.MISSING_MARKERS
    )


def test_csv_fields_returns_null_for_malformed_quoting(spark):
    valid_cases = {"a\\,b": ["a\\", "b"], '"",': ["", ""], '",",x': [",", "x"]}
    assert_parse_results(
        spark,
        csv_text.csv_fields,
        valid_cases,
        ['"a', 'a"b', '"a"b', ' "a"', '"a" ,b', '"a"""",b', '"'],
    )


def test_long_quoted_fields_do_not_overflow_stack(spark):
    content = '"' + 'a""\n' * 200_000 + '",b'
    [[field, _]] = apply(
        spark,
        lambda text: csv_text.csv_fields(csv_text.split_csv_records(text)[0]),
        [content],
    )
    assert len(field) == 800_000


FILES = st.lists(
    st.lists(st.text('ab ,"\\\r\né🎁', max_size=6), min_size=3, max_size=3), max_size=5
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(FILES, min_size=15, max_size=15),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_python_csv_writer_output_round_trips(spark, files, quoting):
    def serialize_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        return buffer.getvalue()

    def parse_csv(content):
        raw_records = F.transform(
            csv_text.split_csv_records(content), csv_text.csv_fields
        )
        return F.transform(
            raw_records,
            lambda fields: F.transform(
                fields, lambda field: csv_text.parse_csv_field(field)
            ),
        )

    assert apply(spark, parse_csv, map(serialize_csv, files)) == files


@pytest.mark.parametrize(
    ("grain", "start"),
    [
        ("D", "2022-09-11"),
        ("W", "2022-09-05"),
        ("M", "2022-09-01"),
        ("Q", "2022-07-01"),
        ("Y", "2022-01-01"),
    ],
)
def test_period_start_handles_sunday_timestamp_in_dst_gap(spark, grain, start):
    actual = apply(
        spark,
        lambda ts: periods.period_start(ts, grain),
        [parse_ts("2022-09-11 00:30")],
        "timestamp_ntz",
    )
    assert actual == [date.fromisoformat(start)]


@pytest.mark.parametrize("grain", periods.GRAINS)
@pytest.mark.parametrize("year", [1961, 2023])
def test_new_year_on_monday_advances_one_period_at_every_grain(spark, grain, year):
    df = create_small_dataframe(
        spark,
        [(parse_ts(f"{year}-12-31 23:59"), parse_ts(f"{year + 1}-01-01"))],
        TIMESTAMP_PAIR_SCHEMA,
    )
    next_period_start = periods.add_periods(periods.period_start("a", grain), 1, grain)
    assert df.select(
        periods.periods_between("a", "b", grain), next_period_start
    ).collect() == [(1, date(year + 1, 1, 1))]


def test_seconds_between_and_time_slot_ignore_dst(spark):
    df = create_small_dataframe(
        spark,
        [(parse_ts("2022-09-10 23:59"), parse_ts("2022-09-11 00:30:00.000001"))],
        TIMESTAMP_PAIR_SCHEMA,
    )
    [(seconds, slot)] = df.select(
        periods.seconds_between("a", "b"), periods.time_slot("b", 60) % 86400
    ).collect()
    assert (seconds, slot) == (Decimal("1860.000001"), 30)


def test_anchored_periods_match_pandas(spark):
    days = pd.date_range("1967-12-20", "1970-03-10")
    grains = [f"W-{day.upper()}" for day in calendar.day_abbr]
    grains += [
        f"{unit}-{month.upper()}" for unit in "QY" for month in calendar.month_abbr[1:]
    ]
    first_day = F.lit(days[0].date())
    columns = [
        F.struct(
            periods.period_start("day", g), periods.periods_between(first_day, "day", g)
        )
        for g in grains
    ]
    actual = sorted(
        create_small_dataframe(spark, zip(days.date), "day date")
        .select("day", *columns)
        .collect()
    )
    for column_index, grain in enumerate(grains, start=1):
        pandas_periods = days.to_period(grain)
        expected = zip(
            pandas_periods.start_time.date,
            pandas_periods.asi8 - pandas_periods.asi8[0],
            strict=True,
        )
        assert [row[column_index] for row in actual] == list(expected)


@pytest.mark.parametrize("grain", ["H", "W-JAN", "M-JUN", "Q-"])
def test_rejects_unknown_grain(spark, grain):
    with pytest.raises(ValueError, match="Unknown grain"):
        periods.periods_between("a", "b", grain)


def test_value_at_threshold_gets_lower_label(spark):
    actual = apply(
        spark,
        lambda x: labels.label_by_thresholds(x, [1, 2], "abc"),
        [0.0, 1.0, 1.5, 2.0, 2.5],
        "double",
    )
    assert actual == list("aabbc")


def test_spelling_key_normalizes_unicode_case_and_whitespace_but_keeps_accents(spark):
    decomposed = unicodedata.normalize("NFD", " CAFÉ\N{NO-BREAK SPACE} &\tTea\r\n")
    assert apply(spark, labels.spelling_key, [decomposed, "Cafe & Tea", " "]) == [
        "café & tea",
        "cafe & tea",
        "",
    ]

"""Small synthetic test datasets. Much of the data is deliberately malformed."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import DELIVERY_SCHEMA, PURCHASE_COLUMNS, PURCHASE_SCHEMA
from tillroll.scratch import create_small_dataframe
from tillroll.sources.dataset import TABLE_SCHEMAS

CSV_HEADER = ",".join(PURCHASE_COLUMNS)
parse_ts = datetime.fromisoformat

# Covers a month boundary, a Sunday-to-Monday boundary, a skipped month, a tie between categories and a duplicate row.
SAMPLE_PURCHASES = [
    (1, 101, "Books", 10.0, 1, parse_ts("2024-01-31 23:59:59")),
    (1, 102, "Toys", 5.0, 2, parse_ts("2024-02-01 00:00:00")),
    (2, 103, "Games", 20.0, 2, parse_ts("2024-01-07 09:00:00")),
    (2, 101, "Books", 10.0, 2, parse_ts("2024-03-15 12:00:00")),
    (3, 104, "Garden", 30.0, 1, parse_ts("2024-02-01 18:30:00")),
    (4, 103, "Games", 20.0, 3, parse_ts("2024-01-07 20:00:00")),
    (4, 102, "Toys", 5.0, 1, parse_ts("2024-01-08 08:00:00")),
    (4, 102, "Toys", 5.0, 1, parse_ts("2024-01-08 08:00:00")),
]


def line(
    user=1, item=1, category="Books", price=10.0, quantity=1, when="2024-01-01 12:00"
) -> tuple:
    """Build a purchase line item, using defaults for unspecified fields."""
    return (
        user,
        item,
        category,
        price,
        quantity,
        parse_ts(when) if isinstance(when, str) else when,
    )


def make_delivery(record_id: int, arrived_at: str, **overrides) -> tuple:
    """Build a delivery row: a record ID and arrival timestamp followed by the fields from ``line``."""
    return record_id, parse_ts(arrived_at), *line(**overrides)


def purchases(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, PURCHASE_SCHEMA)


def deliveries(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, DELIVERY_SCHEMA)


def with_amount(rows: Iterable[Sequence]) -> list[tuple]:
    """Append the amount (price * quantity) to each row. Rows must end with the six purchase columns."""
    return [(*row, row[-3] * row[-2]) for row in rows]


def _format_csv_record(row: Sequence) -> str:
    fields = ("" if value is None else str(value) for value in row)
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"\n') else field
        for field in fields
    )


def as_csv(rows: Iterable[Sequence], header: str = CSV_HEADER) -> str:
    return "".join(f"{text}\n" for text in [header, *map(_format_csv_record, rows)])


def write_csv_files(folder: Path, **contents: str) -> str:
    """Write each keyword argument verbatim to ``<name>.csv`` and return the directory path."""
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    return str(folder)


_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def write(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(folder, f"{name}.parquet")
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all eight tables with frequent ties, duplicates, gaps, boundary values and malformed text."""
    rng = random.Random(seed)
    history = _generate_edge_case_purchases(rng, 900)
    history += [
        line(user=90 + n, item=n, when=f"2022-05-0{day}")
        for day in (1, 2, 3)
        for n in (1, 2)
    ]
    history += [
        line(user=0, item=100 + n, when=f"2022-06-0{day}")
        for day in (1, 2, 3, 4)
        for n in range(60 + 5 * day)
    ]

    def get_extract_month(row: tuple) -> date:
        return row[5].date().replace(day=1) if row[5] else date(2022, 9, 1)

    extracts = [
        (get_extract_month(row), *row)
        for row in history + _generate_edge_case_purchases(rng, 300)
        if rng.random() < 0.9
    ]
    extracts = [
        row for row in extracts if row[0] in (date(2022, 9, 1), date(2023, 12, 1))
    ]
    extracts.append((date(2022, 5, 17), *line(when="2022-06-01")))
    extracts.append((date(2024, 6, 1), *line(price=90.0, when="2024-06-30")))

    arrival_hours = rng.sample(range(90 * 24), 400)
    feed = [
        (rng.randrange(150), parse_ts("2024-01-01") + timedelta(hours=hour), *row)
        for hour, row in zip(
            arrival_hours, _generate_edge_case_purchases(rng, 400), strict=False
        )
    ]
    export_lines = [
        _format_csv_record(row) for row in _generate_edge_case_purchases(rng, 200)
    ]
    export_lines += ["", "7,8", '"1"," 2.0 ","a""b","1e1",+3,2024-01-01']
    inbox_lines = export_lines + _MALFORMED_LINES
    return {
        "raw_transactions": history,
        "monthly_extracts": extracts,
        "transaction_feed": feed
        + feed[:40]
        + [(row[0], row[1] + timedelta(minutes=1), *row[2:]) for row in feed[:60]],
        "export_lines": [
            (n, line_no, text)
            for n in range(3)
            for line_no, text in enumerate([CSV_HEADER, *export_lines[n::3]], 1)
        ],
        "inbox_lines": [
            (n, line_no, text, parse_ts(f"2023-0{5 + n}-15"))
            for n in range(3)
            for line_no, text in enumerate([CSV_HEADER, *inbox_lines[n::3]], 1)
        ],
        "branch_files": [
            (n, "upload.csv", parse_ts(f"2023-01-0{3 - n % 3}"), text)
            for n, text in enumerate(_UPLOADS * 2)
        ],
        "later_branch_files": [
            (n, "upload.csv", parse_ts("2022-01-01"), text)
            for n, text in enumerate(_LATER_UPLOADS * 2)
        ],
        "marketplace_transactions": [
            _make_marketplace_row(rng, row)
            for row in _generate_edge_case_purchases(rng, 200)
        ],
    }


_CAFE_SPELLINGS = [
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "CAFÉ\N{NO-BREAK SPACE}",
    "Cafe",
]
_CATEGORIES = [
    "Books",
    "books",
    " Books",
    "BOOKS\t",
    *_CAFE_SPELLINGS,
    "",
    "NA",
    'a "b", c\\',
    "～",
    "🎁",
]
_DAYS = [
    "2021-12-31",
    "2022-01-02",
    "2022-01-03",
    "2022-02-28",
    "2022-09-11",
    "2022-09-30",
    "2023-12-31",
    "2024-01-01",
]
_SECONDS = [0, 0, 30, 60, 120, 180.000001, 1800, 86399.999999]
_DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M",
    " %Y-%m-%dT%H:%M:%SZ ",
    "%Y-%m-%d %H:%M:%S.%f-05:30",
]

_MALFORMED_LINES = [
    CSV_HEADER,
    " ",
    "transfer complete",
    '1,2,"Books,3.5,1,2023-01-01',
    '1,2,Bo"oks,3.5,1,2023-01-01',
    '1,2,"Bo"oks,3.5,1,2023-01-01',
    "1,2,Books,3.5,1,2023-01-01,",
    '1,2,"NA",x,1,junk',
    "1,2,Books,3.5,2.5,junk",
    "9223372036854775808,2,Books,3.5,1,2023-01-01",
    "1,2,Books,1e999,1,2023-01-01",
    "1,2,Books,3.5,1,2023-02-29",
    "1,2,Books,3.5,1,2023-01-01 24:00",
    "1,2,Books,3.5,1,2023-01-01Z",
]

_UPLOADS = [
    None,
    "",
    "\N{BYTE ORDER MARK}\r\n\n",
    CSV_HEADER,
    as_csv(SAMPLE_PURCHASES),
    "\N{BYTE ORDER MARK}" + as_csv(SAMPLE_PURCHASES).replace("\n", "\r\n\r\n").rstrip(),
    as_csv(
        [(*row[::-1], 'two\r\nlines, "quoted"') for row in SAMPLE_PURCHASES],
        ",".join([*PURCHASE_COLUMNS[::-1], "order_note"]),
    ),
    as_csv(
        [
            (*SAMPLE_PURCHASES[0], "web", 1),
            (*SAMPLE_PURCHASES[1], "NA", 2.5),
            (*SAMPLE_PURCHASES[2], "app"),
            ("x",),
        ],
        CSV_HEADER + ',sales_channel,"a""b"',
    ),
    as_csv([(*row, None) for row in SAMPLE_PURCHASES], CSV_HEADER + ","),
    as_csv(
        [(*SAMPLE_PURCHASES[0], "x" * 30_000 + '"' * 5_000)], CSV_HEADER + ",order_note"
    ),
    as_csv(SAMPLE_PURCHASES, CSV_HEADER + ',"quantity"'),
    as_csv(SAMPLE_PURCHASES, CSV_HEADER.replace("user_id", "User_id")),
    as_csv(SAMPLE_PURCHASES, 'user"id') + "1,2\n",
    *(as_csv(SAMPLE_PURCHASES[:2]) + text for text in _MALFORMED_LINES),
]
_LATER_UPLOADS = [
    as_csv(SAMPLE_PURCHASES).replace("\n", "\r\n"),
    as_csv(SAMPLE_PURCHASES[1:]),
    *_UPLOADS,
]


def _generate_edge_case_purchases(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        row = [
            0 if rng.random() < 1 / 3 else rng.randrange(1, 60),
            rng.randrange(6),
            rng.choice(_CATEGORIES) if rng.random() < 0.4 else "Books",
            rng.choices(
                [10.0, 0.1, 20.2, 0.0, -10.0, 70.0, 900.0, math.nan],
                [60, 10, 20, 3, 3, 2, 1, 1],
            )[0],
            rng.choices([1, 2, 0, -1, 40], [70, 15, 4, 10, 1])[0],
            parse_ts(rng.choice(_DAYS)) + timedelta(seconds=rng.choice(_SECONDS)),
        ]
        rows += [
            tuple(None if rng.random() < 0.02 else value for value in row)
        ] * rng.choices([1, 3], [9, 1])[0]
    return rows


def _make_marketplace_row(rng: random.Random, row: tuple) -> tuple:
    user, item, category, price, quantity, timestamp = row
    price = None if price is None or math.isnan(price) else Decimal(f"{price:.2f}")
    timestamp_str = timestamp and timestamp.strftime(rng.choice(_DATE_FORMATS))
    ids = (
        value if value is None else rng.choice(["{}", "00{}", "{} "]).format(value)
        for value in (user, item)
    )
    return (
        *ids,
        category,
        price,
        quantity,
        "pending" if price is None else timestamp_str,
        "web",
        rng.choice(["", "a\nb", None]),
    )

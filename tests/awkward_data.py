"""Generate a small edge-case dataset with ties, gaps, duplicates and strings that need escaping.

All data is synthetic, including the deliberately malformed records and messages.
Values are sampled from short lists so that duplicate keys and tied amounts are common.
"""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from loanlake.schema import AMOUNT_COLUMNS, CLEANED_SCHEMA, STATEMENT_SCHEMA
from loanlake.sources.tables import SCHEMAS
from tests.rows import make_arrow_table, csv_line

EDGE_CASE_STRINGS = [
    "",
    " ",
    " lead",
    "trail ",
    "null",
    "NA",
    "\\N",
    "back\\",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "tab\there",
    "two\nlines",
    "dos\r\nlines",
    "mac\rlines",
    "ends\n",
    "#hash",
    "007",
]
NAMES = [
    "Straße",
    "STRASSE",
    "strasse",
    "Café",
    "Cafe\u0301",
    "Cafe",
    "Caf",
    "Cafes",
    "1 2",
    "123",
]
NAMES += [
    "水务局",
    "水务",
    "𝔅ank",
    "\uffe5ank",
    "Bank",
    "Bannk",
    "Bnak",
    "Others",
    "a",
    "b",
]
CODES = ["AA", "AA", "AA", "BB", "CC", "DD", "EE", "NA", "aa", "", None]
COUNTRIES = [
    "India",
    "India",
    "india",
    "Arca",
    "Bora",
    "Côte",
    "",
    "Others",
    "Repaid",
    None,
]
REGIONS = ["North", "NORTH", "north ", "Émeraude", "Straße", "others", "", None]
TYPES = ["FIXED", "FIXED", "fixed", "FLOAT", "BRIDGE", "Others", "", None]
STATUSES = [
    "Drawing",
    "Repaying",
    "Fully Repaid",
    "Cancelled",
    "Fully Cancelled",
    "",
    None,
]
MONEY_VALUES = [
    0.0,
    0.0,
    0.01,
    0.004,
    100.0,
    100.0,
    250.75,
    1.427e8,
    -40.5,
    math.nan,
    None,
]
PERIODS = [date(2018 + n // 12, n % 12 + 1, 1) - timedelta(days=1) for n in range(28)]
PERIODS += [date(2019, 6, 15), date(2019, 7, 1), date(1850, 1, 1), None]
DATES = [
    date(2004, 8, 31),
    date(2016, 2, 29),
    date(2017, 3, 15),
    date(2019, 6, 30),
    None,
]
DATES += [date(2020, 3, 31), date(2023, 2, 28), date(2030, 12, 31)]

NUMBER_STRINGS = [
    "1",
    "1.0",
    "-2.5",
    "+3",
    "1.427E8",
    ".5",
    "5.",
    "1e999",
    "inf",
    "Infinity",
    "-inf",
]
NUMBER_STRINGS += ["", "n/a", "1,250.00", "NaN", " 1", "1 ", "1d", "0x1F", "1\n", "١٢"]
ISO_DATE_STRINGS = [
    "2020-01-31",
    "2020-02-29",
    "2020-03-31",
    "2019-12-31",
    "1850-01-01",
] * 2
ISO_DATE_STRINGS += [
    "",
    "2019-02-29",
    "2020-1-31",
    "2020",
    "2020-01-31 00:00",
    "2020-01-31\n",
]
US_DATE_STRINGS = [
    "8/31/2020",
    "08/31/2020 12:00:00 AM",
    "3/31/2020",
    "9/30/20201",
    "7/31/2020\nx",
]
US_DATE_STRINGS += [
    "",
    "2/30/2020",
    "13/1/2020",
    "0/1/2020",
    "2020-08-31",
    " 8/31/2020",
    "8/31/20",
]


def _statement(rng: random.Random) -> dict:
    choices_by_type = {
        "string": EDGE_CASE_STRINGS + [None],
        "date": DATES,
        "double": MONEY_VALUES,
    }
    choices_by_column = {
        "region": REGIONS,
        "country_code": CODES,
        "guarantor_countrycode": CODES,
        "country": COUNTRIES,
        "guarantor_country": COUNTRIES,
        "borrower": NAMES + EDGE_CASE_STRINGS + [None],
        "loan_type": TYPES,
        "loan_status": STATUSES,
        "interest_rate": [0.0, 1.1, 6.97, math.nan, None],
    }
    return {
        column.name: rng.choice(
            choices_by_column.get(column.name)
            or choices_by_type[column.dataType.simpleString()]
        )
        for column in STATEMENT_SCHEMA
    }


def _generate_statements(
    rng: random.Random, loan_numbers: list, periods: list
) -> list[dict]:
    rows = []
    for loan_number in loan_numbers:
        current = _statement(rng)
        for period in periods:
            new_values = _statement(rng)
            updated_columns = rng.sample(STATEMENT_SCHEMA.names, 1) + rng.sample(
                AMOUNT_COLUMNS, rng.randint(0, 1)
            )
            current |= {name: new_values[name] for name in updated_columns}
            key = {"loan_number": loan_number, "end_of_period": period}
            versions = rng.choice(
                [[], [current], [current], [current] * 2, [current] * 3]
            )
            versions = [current, new_values] if rng.random() < 0.04 else versions
            rows += [version | key for version in versions]
    return rows


def _generate_fields(
    rng: random.Random, schema: StructType, dates: list[str]
) -> list[str]:
    values = _statement(rng) | {
        "loan_number": rng.choice(["", "L1", "L2", "l2", "L3", "L4", "N1"])
    }
    choices_by_type = {"date": dates, "float": NUMBER_STRINGS, "double": NUMBER_STRINGS}
    return [
        rng.choice(
            choices_by_type.get(column.dataType.simpleString())
            or [values[column.name] or ""]
        )
        for column in schema
    ]


def _generate_csv_record(
    rng: random.Random, schema: StructType, dates: list[str]
) -> str:
    fields = _generate_fields(rng, schema, dates)
    record = csv_line(fields, quote_all=rng.random() < 0.3)
    malformed_records = [
        "",
        record + ",",
        csv_line(fields[1:]),
        '"' + record,
        record + '"x',
        'a"b' + record,
    ]
    return record if rng.random() < 0.85 else rng.choice(malformed_records)


def _generate_dump_line(rng: random.Random) -> str:
    fields = _generate_fields(rng, STATEMENT_SCHEMA, ISO_DATE_STRINGS) + ["surplus"]
    sanitized = [field.replace("\t", " ").replace("\n", " ") for field in fields]
    return "\t".join(
        sanitized[: rng.choice([33, 33, 34, 6, 6, 6, 1, 1, 28, 28, 28, 0, 12])]
    )


def _generate_file_lines(file_names: list[str], make_line) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": make_line()}
        for file_name in file_names
        for line_no in range(1, 70)
        if line_no % 23
    ]


def _generate_message_value(rng: random.Random) -> bytes | None:
    fields = _generate_fields(rng, CLEANED_SCHEMA, ISO_DATE_STRINGS)
    encoded = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    double_encoded = json.dumps(encoded)
    if rng.random() < 0.75:
        return rng.choice([encoded, double_encoded, f" {double_encoded}\n"]).encode()
    malformed_texts = [
        "",
        "null",
        '""',
        '"a\\tb"',
        "{}",
        encoded[:-1],
        double_encoded[:-1],
        encoded + "]",
        repr(fields),
    ]
    malformed_texts += [
        json.dumps(value)
        for value in (double_encoded, fields[1:], [1, *fields[1:]], [None] * 32)
    ]
    undecodable_values = [
        None,
        b"\xff\xfe",
        encoded.encode().replace(b'"', b'"\xc3', 1),
    ]
    return rng.choice([text.encode() for text in malformed_texts] + undecodable_values)


def _generate_messages(rng: random.Random) -> list[dict]:
    start_time = datetime(2020, 3, 1, tzinfo=timezone.utc)
    rows = []
    for topic, partition, start_offset in [
        ("a", 0, 0),
        ("a", 1, 65_500),
        ("b", 0, 3_000_000_000),
    ]:
        for offset in range(start_offset, start_offset + 110):
            half_hours = (offset - start_offset) // 9 + rng.randint(0, 2)
            message = {
                "topic": topic,
                "partition_no": partition,
                "msg_offset": offset,
                "sent_at": start_time + timedelta(minutes=30 * half_hours),
                "msg_key": rng.choice([None, None, b"", b'"k"', b"\x80"]),
                "msg_value": _generate_message_value(rng),
            }
            rows += [message] * rng.choice([0, 1, 1, 1, 1, 2, 3])
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every standard table, keyed by table name."""
    rng = random.Random(seed)
    loan_numbers = [f"L{i}" for i in range(45)] + ["l2", "", None]
    tables = {
        "loan_history": _generate_statements(rng, loan_numbers, PERIODS),
        "loan_snapshot": _generate_statements(
            rng,
            loan_numbers[5:] + ["N1", "N2"],
            [date(2017, 6, 30), PERIODS[27], date(2020, 4, 30), None],
        ),
        "statement_lines": _generate_file_lines(
            [
                "history/a.csv",
                "latest/a.csv",
                "latest/b/c.csv",
                "latest",
                "loose.csv",
                "/odd.csv",
            ],
            lambda: _generate_csv_record(rng, STATEMENT_SCHEMA, US_DATE_STRINGS),
        ),
        "delimited_lines": _generate_file_lines(
            ["a.tsv", "b.tsv", "c.tsv"], lambda: _generate_dump_line(rng)
        ),
        "export_lines": _generate_file_lines(
            ["a.csv", "b.csv"],
            lambda: _generate_csv_record(rng, CLEANED_SCHEMA, ISO_DATE_STRINGS),
        ),
        "topic_messages": _generate_messages(rng),
        "borrower_translations": [
            {
                "entry_no": entry_no,
                "borrower": rng.choice(NAMES + ["", None]),
                "translated_name": rng.choice(NAMES + ["", "", None, None]),
            }
            for entry_no in range(25)
        ],
        "country_lookup": [
            {
                "country_code": rng.choice(CODES),
                "country": rng.choice(COUNTRIES + EDGE_CASE_STRINGS[8:15]),
            }
            for _ in range(16)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the standard tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)

"""Tests for parsing values, CSV records, messages and items. Malformed inputs are synthetic."""

import json
from datetime import date
from math import inf

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.functions import parsing
from loanlake.functions.items import ATTRIBUTE_TYPES, fields_from_item, item_from_fields
from loanlake.functions.messages import encode_statement, is_statement, log_line
from loanlake.functions.money import round_to_cents, sum_amount
from loanlake.functions.records import to_export_fields
from loanlake.schema import CLEANED_SCHEMA, MESSAGE_SCHEMA
from loanlake.streaming.consumers import decode
from tests.rows import (
    JAN,
    make_dataframe,
    lines,
    make_message,
    make_text_fields,
    values,
)


def converted(spark, parser, inputs) -> dict:
    df = make_dataframe(
        spark, StructType().add("text", "string"), ({"text": text} for text in inputs)
    )
    return dict(df.selectExpr("text", parser("text")).collect())


def test_number_accepts_only_decimal_and_scientific_notation(spark):
    valid = {"12": 12.0, "-0.5": -0.5, "+.5": 0.5, "1.427E8": 1.427e8, "3e-2": 0.03}
    invalid = dict.fromkeys(
        ["", "n/a", "1,250.00", " 1", "1\n", "NaN", "inf", "1d", "-", None]
    )
    assert converted(spark, parsing.number, valid | invalid) == valid | invalid


def test_number_or_infinity_accepts_inf_and_infinity(spark):
    expected = {"inf": inf, "Infinity": inf, "INF": None, "-inf": None, "7": 7.0}
    assert converted(spark, parsing.number_or_infinity, expected) == expected


def test_finite_number_returns_null_on_overflow(spark):
    expected = {"1e999": None, "-1e999": None, "1e99": 1e99}
    assert converted(spark, parsing.finite_number, expected) == expected


def test_month_day_year_parses_date_at_start_of_field(spark):
    valid = {"4/3/2011": date(2011, 4, 3), "04/30/2011 12:00:00 AM": date(2011, 4, 30)}
    invalid = dict.fromkeys(
        ["", "02/30/2011", "2011-04-30", " 4/3/2011", "4/3/11", "1/1/0000"]
    )
    assert converted(spark, parsing.month_day_year, valid | invalid) == valid | invalid


def test_iso_date_requires_exact_format_and_valid_date(spark):
    invalid = dict.fromkeys(
        ["2019-02-29", "2020", "2020-1-31", "2020-01-31 ", "0000-01-01"]
    )
    expected = invalid | {"2020-01-31": JAN}
    assert converted(spark, parsing.iso_date, expected) == expected


FIELD_STRATEGY = st.text('a ,"\\\t\r\n#é𝔅\x00', max_size=6)


STATEMENT = {
    "loan_number": 'L"1\\',
    "project_name": "tab\t line\n nul\x00 𝔅",
    "interest_rate": 6.97,
    "loans_held": 0.1 + 0.2,
    "due_to_ibrd": 1.427e22,
    "end_of_period": date(1850, 1, 1),
    "days_to_sign_the_loan": inf,
}


def test_encode_decode_round_trip(spark):
    cleaned_df = make_dataframe(spark, CLEANED_SCHEMA, [STATEMENT])
    encoded_df = cleaned_df.select(encode_statement().alias("msg_value"))
    assert all(isinstance(text, str) for text in json.loads(encoded_df.first()[0]))
    assert decode(encoded_df, keep=()).collect() == cleaned_df.collect()


def test_is_statement_accepts_only_arrays_of_32_strings(spark):
    valid_json = json.dumps([""] * 32)
    invalid_values = [
        [""] * 31,
        [""] * 33,
        [1] * 32,
        [None] * 32,
        [[""]] * 32,
        json.dumps(valid_json),
    ]
    invalid_texts = [json.dumps(value) for value in invalid_values] + [
        "",
        valid_json + "x",
        valid_json.replace('"', "'"),
    ]
    payloads = [
        text.encode() for text in [valid_json, json.dumps(valid_json), *invalid_texts]
    ] + [b"\xff", None]
    df = make_dataframe(
        spark,
        MESSAGE_SCHEMA,
        (make_message(offset) | {"msg_value": v} for offset, v in enumerate(payloads)),
    )
    assert values(df.filter(is_statement()), "msg_offset") == [0, 1]
    assert df.filter(~is_statement()).count() == len(payloads) - 2


@pytest.mark.parametrize(
    ("key", "value", "shown"),
    [
        (None, None, "key=None value=None"),
        (b'"k"', b'"[\\"a\\"]"', 'key="k" value=["a"]'),
        (b"\x80", b"\xff\x00", "key=80 value=FF00"),
        (b"", b'"cut', 'key= value="cut'),
    ],
)
def test_log_line_formats_key_and_value(spark, key, value, shown):
    df = make_dataframe(
        spark,
        MESSAGE_SCHEMA,
        [make_message(3_000_000_000) | {"msg_key": key, "msg_value": value}],
    )
    assert df.select(log_line()).first()[0] == f"statements:0:3000000000: {shown}"


def test_item_from_fields_tags_types_and_omits_invalid_values(spark):
    fields = make_text_fields(
        CLEANED_SCHEMA,
        country_code="NA",
        country="inf",
        loans_held="1.0E7",
        interest_rate="n/a",
        days_to_sign_the_loan="inf",
    )
    record_df = spark.range(1).select(F.lit(fields).alias("fields"))
    assert record_df.select(item_from_fields()).first()[0] == {
        "country_code": {"S": "NA"},
        "country": {"S": "inf"},
        "loans_held": {"N": "1.0E7"},
    }
    assert list(ATTRIBUTE_TYPES.values()).count("N") == 15


def test_item_round_trip_preserves_finite_values(spark):
    fields_df = make_dataframe(spark, CLEANED_SCHEMA, [STATEMENT]).select(
        to_export_fields().alias("fields")
    )
    item_df = fields_df.select(item_from_fields().alias("item"))
    record_df = item_df.select(fields_from_item().alias("fields"))
    actual_df = record_df.selectExpr(parsing.EXPORT_FORMAT.columns(CLEANED_SCHEMA))
    expected_df = make_dataframe(
        spark, CLEANED_SCHEMA, [STATEMENT | {"days_to_sign_the_loan": None}]
    )
    assert actual_df.collect() == expected_df.collect()


def test_sum_amount_is_exact_regardless_of_partitioning(spark):
    amounts_df = spark.range(200_000).selectExpr(
        "(1000000000000 + id * 7919) / 100 AS amount"
    )
    expected = float(amounts_df.agg(F.sum(round_to_cents("amount"))).first()[0])
    assert {
        amounts_df.repartition(n).agg(sum_amount("amount")).first()[0]
        for n in (1, 3, 7)
    } == {expected}

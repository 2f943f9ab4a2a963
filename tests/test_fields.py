"""Tests for field parsing and timestamp arithmetic, using synthetic malformed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from marketloom.functions import fields, identifier, literal, times
from marketloom.session import configured
from tests.frames import create_df
from tests.odd_data import EDGE_CASE_TEXT

CASES = {
    fields.read_text: {
        "01037": "01037",
        " NA": " NA",
        " ": " ",
        "Null": "Null",
        **dict.fromkeys(fields.NULL_TOKENS),
    },
    fields.read_int: {
        "40.0": 40,
        " 7 ": 7,
        "12.5": 13,
        "-12.5": -13,
        "+01": 1,
        "2147483647.4": 2**31 - 1,
        "0" * 60 + "1": 1,
        "0.4" + "9" * 60: 0,
        **dict.fromkeys(
            [
                "2147483647.5",
                "9" * 60,
                "12g",
                "1e3",
                "5.",
                ".5",
                "7\n",
                "\t7",
                "٣",
                "NaN",
                "- 1",
            ]
        ),
    },
    fields.read_money: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(["99999999.995", "100000000", "12,90", "$5", ""]),
    },
    fields.read_time: {
        "1678-01-01 00:00:00": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [
                "1677-12-31 23:59:59",
                "2262-01-01 00:00:00",
                "2023-02-29 00:00:00",
                "2024-01-02",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-02 24:00:00",
                "2024-01-02 23:59:60",
                "2024-01-02 03:04:05 ",
                "2024-1-2 3:4:5",
            ]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", CASES)
def test_field_parsing_is_strict_and_never_raises(spark, read, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_df(spark, "text string", [(text,) for text in CASES[read]])
        assert dict(df.selectExpr("text", read("text")).collect()) == CASES[read]


def test_literals_and_identifiers_escape_special_characters(spark):
    row = (
        spark.range(1)
        .selectExpr(
            *(f"{literal(text)} AS {identifier(text + '`')}" for text in EDGE_CASE_TEXT)
        )
        .first()
    )
    assert row.asDict() == {text + "`": text for text in EDGE_CASE_TEXT}


def test_literal_prevents_variable_substitution(spark):
    assert (
        spark.range(1).selectExpr(literal("${spark.master}")).first()[0]
        == "${spark.master}"
    )


def test_time_functions_ignore_session_timezone(spark):
    dst_gap_time = "TIMESTAMP_NTZ '2024-03-10 02:30:00'"
    before_epoch = "timestamp_micros(-1)"
    row = spark.range(1).selectExpr(
        times.to_utc_ntz(times.from_utc_ntz(dst_gap_time)),
        times.seconds_between(dst_gap_time, "TIMESTAMP_NTZ '2024-03-10 00:30:00'"),
        times.to_utc_date(before_epoch),
        times.window_number(before_epoch, 30),
    )
    assert tuple(row.first()) == (
        datetime(2024, 3, 10, 2, 30),
        -7200,
        date(1969, 12, 31),
        -1,
    )

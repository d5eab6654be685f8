"""Scalar expressions: number formatting, parsing, symbols and addresses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketbars.functions import (
    digest_line, format_two_decimals, normalize_symbol, parse_decimal, parse_iso_date, parse_whole, request_url,
)


def _one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], f"x {schema}").select(col(F.col("x")).alias("y")).collect()[0].y


def test_two_decimals_round_the_binary_value_half_to_even(spark):
    cases = {0.125: "0.12", 2.675: "2.67", 1.005: "1.00", -0.001: "-0.00", 1234.5: "1234.50", 1234567.891: "1234567.89"}
    for value, text in cases.items():
        assert _one(spark, format_two_decimals, value, "DOUBLE") == text
    assert _one(spark, format_two_decimals, None, "DOUBLE") is None


def test_parsing_numbers_and_dates(spark):
    assert _one(spark, parse_decimal, "  12.50 ", "STRING") == 12.5
    assert _one(spark, parse_decimal, " 1e3\t", "STRING") == 1000.0
    for junk in ("n/a", "None", "-", "", "1.5d", "NaN", "Infinity", None):
        assert _one(spark, parse_decimal, junk, "STRING") is None
    assert _one(spark, parse_whole, " 1200 ", "STRING") == 1200
    assert _one(spark, parse_whole, "12.0", "STRING") is None
    assert _one(spark, parse_iso_date, "2024-02-29", "STRING") == dt.date(2024, 2, 29)
    for junk in ("2026-02-30", "2026-2-3", " 2026-02-03", "14/09/2026"):
        assert _one(spark, parse_iso_date, junk, "STRING") is None


def test_symbol_normalisation(spark):
    assert _one(spark, normalize_symbol, " \tqvx ", "STRING") == "QVX"
    assert _one(spark, normalize_symbol, "   ", "STRING") is None


def test_request_url_percent_encodes(spark):
    url = _one(spark, lambda c: request_url("https://h/q", c), "BRK.B A&B~*", "STRING")
    assert url == "https://h/q?function=TIME_SERIES_MONTHLY&symbol=BRK.B%20A%26B~%2A"


def test_digest_line_writes_na_for_missing_numbers(spark):
    df = spark.createDataFrame([("CCC", dt.date(2023, 4, 14), 20.0, None)], "s STRING, d DATE, c DOUBLE, v DOUBLE")
    line = df.select(digest_line("s", "d", "c", "v").alias("l")).collect()[0].l
    assert line == "CCC on 2023-04-14 closed at 20.00 USD; change from the previous month n/a %"


def test_body_joins_distinct_lines_sorted(spark):
    from marketbars.operators.digest import body_text

    lines = spark.createDataFrame(
        [("B", "B line"), ("A", "A line 2"), ("A", "A line 1"), ("B", "B line")], "symbol STRING, line STRING"
    )
    row = body_text(lines).collect()[0]
    assert (row.body, row.n_lines) == ("A line 1\nA line 2\nB line", 3)

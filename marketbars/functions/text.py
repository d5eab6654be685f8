"""Text, number and date expressions.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around typed symbols and numbers: space, tab, newline,
# vertical tab, form feed, carriage return and the no-break space U+00A0.
WS_CHARS = " \t\n\x0b\f\r\u00a0"
# The same set as a regular-expression class, for statements in SQL.
WS_CLASS = r"[ \t\n\x0B\f\r\x{00A0}]"

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  NaN, Infinity and Java's
# type suffixes ("1.5d") are not numbers here.
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# A whole number as text.
WHOLE_PATTERN = r"[+-]?[0-9]+"

# A calendar date written YYYY-MM-DD.
ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, including no-break spaces."""
    return F.trim(_c(col), F.lit(WS_CHARS))


def normalize_symbol(col: Column | str) -> Column:
    """Trimmed, upper-cased ticker symbol; NULL when nothing is left."""
    s = F.upper(strip_ws(col))
    return F.when(F.length(s) > 0, s)


def parse_decimal(col: Column | str) -> Column:
    """Text read as a decimal number after trimming, else NULL."""
    s = strip_ws(col)
    return F.when(s.rlike(f"^{DECIMAL_PATTERN}$"), s.try_cast("double"))


def parse_whole(col: Column | str) -> Column:
    """Text read as a whole number (BIGINT) after trimming, else NULL."""
    s = strip_ws(col)
    return F.when(s.rlike(f"^{WHOLE_PATTERN}$"), s.try_cast("bigint"))


def parse_iso_date(col: Column | str) -> Column:
    """Text written exactly YYYY-MM-DD that names a real calendar day, else NULL."""
    s = _c(col)
    return F.when(s.rlike(f"^{ISO_DATE_PATTERN}$"), F.try_to_date(s, "yyyy-MM-dd"))


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(col)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_index(col: Column | str) -> Column:
    """Months since year 0 of a date, for whole-month arithmetic."""
    d = _c(col)
    return F.year(d) * 12 + F.month(d) - 1


def format_two_decimals(col: Column | str) -> Column:
    """A double written with exactly two decimals.

    The exact binary value is rounded half-to-even (0.125 -> 0.12,
    2.675 -> 2.67, -0.001 -> -0.00) with no thousands separator.
    ``format_number`` rounds that way; its grouping commas are removed.  From
    2**53 up doubles are whole, and ``format_number`` would fill up their shortest
    text with zeros, so those that fit a BIGINT are written as one.
    """
    value = _c(col)
    whole = (F.abs(value) >= float(1 << 53)) & (F.abs(value) < float(1 << 63))
    exact = F.concat(F.when(whole, value).cast("bigint").cast("string"), F.lit(".00"))
    return F.coalesce(exact, F.regexp_replace(F.format_number(value, 2), ",", ""))


def digest_line(symbol, date_from, close, variation) -> Column:
    """One digest sentence; NULL numbers are written ``n/a``."""
    def num(c):
        return F.coalesce(format_two_decimals(c), F.lit("n/a"))

    return F.concat(
        _c(symbol), F.lit(" on "), F.date_format(_c(date_from), "yyyy-MM-dd"),
        F.lit(" closed at "), num(close),
        F.lit(" USD; change from the previous month "), num(variation), F.lit(" %"),
    )


def request_url(base: str, symbol: Column | str) -> Column:
    """Provider request address of a symbol, the symbol percent-encoded.

    ``url_encode`` is form encoding; spaces become ``%20`` and the RFC 3986
    unreserved set (letters, digits, ``-._~``) is left as is.
    """
    enc = F.url_encode(_c(symbol))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.concat(F.lit(base + "?function=TIME_SERIES_MONTHLY&symbol="), enc)


def iso_date_literal(value) -> str:
    """A validated ``datetime.date`` written YYYY-MM-DD, for partition specs."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    if isinstance(value, _dt.datetime) or not isinstance(value, _dt.date):
        raise TypeError(f"expected a date, got {type(value).__name__}")
    return value.isoformat()


def json_object(text, schema: str) -> Column:
    """``text`` parsed as ``schema`` (a STRUCT) if it is exactly one JSON object, else NULL.

    Spark's parser stops after the first value and accepts single quotes; as
    the only element of an array, and as a member of an object, a text with
    anything more or anything else doesn't parse.
    """
    text = F.col(text) if isinstance(text, str) else text
    rows = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"ARRAY<{schema}>", {"allowSingleQuotes": "false"})
    whole = F.json_object_keys(text).isNotNull() & F.json_object_keys(F.concat(F.lit('{"p":'), text, F.lit("}"))).isNotNull()
    return F.transform(F.array(rows), lambda r: F.when(whole & (F.size(r) == 1), r[0]))[0]

"""The warehouse snapshot table: text layout <-> typed snapshot rows.

The warehouse stores nine text columns.  Reading types them; writing lays a
typed load back out as text.  Both directions are narrow projections that
run inside the scan's whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions import parse_decimal, parse_iso_date, parse_whole

PRICE_FIELDS = ("open", "high", "low", "close")
VALUE_FIELDS = PRICE_FIELDS + ("volume",)

# Column order of the warehouse table.
TEXT_COLUMNS = (
    "date_from", "open", "high", "low", "close", "volume",
    "monthly_variation", "process_date", "symbol",
)
TEXT_SCHEMA = ", ".join(f"{c} STRING" for c in TEXT_COLUMNS)

# Column order of a typed snapshot.
TYPED_COLUMNS = (
    "symbol", "date_from", "open", "high", "low", "close", "volume",
    "monthly_variation", "process_date",
)
TYPED_SCHEMA = (
    "symbol STRING, date_from DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT, monthly_variation DOUBLE, process_date DATE"
)

# Declared widths of the warehouse's text columns.
TEXT_WIDTH = 30
DATE_WIDTH = 10


def _typed_columns() -> list[Column]:
    return [
        F.col("symbol"),
        parse_iso_date("date_from").alias("date_from"),
        *(parse_decimal(c).alias(c) for c in PRICE_FIELDS),
        parse_whole("volume").alias("volume"),
        parse_decimal("monthly_variation").alias("monthly_variation"),
        parse_iso_date("process_date").alias("process_date"),
    ]


def _valid_row() -> Column:
    return (
        F.col("symbol").isNotNull()
        & parse_iso_date("date_from").isNotNull()
        & parse_iso_date("process_date").isNotNull()
    )


def typed_scan(text_rows: DataFrame) -> DataFrame:
    """Typed snapshot rows, repeats kept; rows without a symbol, bar date or
    process date are left out (see ``scan_quarantine``)."""
    return text_rows.where(_valid_row()).select(*_typed_columns())


def scan_quarantine(text_rows: DataFrame) -> DataFrame:
    """The rows ``typed_scan`` rejects, unchanged."""
    return text_rows.where(~F.coalesce(_valid_row(), F.lit(False))).select(*TEXT_COLUMNS)


def typed_for_date(text_rows: DataFrame, process_date) -> DataFrame:
    """One process date's typed snapshot.  The equality on the stored text is
    pushed into the Parquet scan (and prunes partitions of a partitioned
    table); the typed check then drops unreadable rows."""
    text = F.lit(_iso(process_date))
    return typed_scan(text_rows.where(F.col("process_date") == text))


def _iso(d) -> str:
    from marketbars.functions import iso_date_literal

    return iso_date_literal(d)


def _checked(col: Column, width: int, name: str) -> Column:
    return F.when(
        F.length(col) > width,
        F.raise_error(F.lit(f"value of {name} is longer than {width} characters")),
    ).otherwise(col)


def text_rows(snapshot: DataFrame) -> DataFrame:
    """A typed snapshot laid out as the warehouse stores it.

    Dates are written YYYY-MM-DD; numbers use Spark's shortest round-trip
    text, so they read back as the same double.  A value wider than its
    declared column fails the job.
    """
    def num(c):
        return _checked(F.col(c).cast("string"), TEXT_WIDTH, c)

    return snapshot.select(
        F.date_format("date_from", "yyyy-MM-dd").alias("date_from"),
        *(num(c).alias(c) for c in VALUE_FIELDS),
        num("monthly_variation").alias("monthly_variation"),
        _checked(F.date_format("process_date", "yyyy-MM-dd"), DATE_WIDTH, "process_date").alias("process_date"),
        _checked(F.col("symbol"), TEXT_WIDTH, "symbol").alias("symbol"),
    )

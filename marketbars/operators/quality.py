"""Data-quality audits: duplicates, bar consistency and cheap monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import format_two_decimals, parse_decimal


def duplicate_audit(rows: DataFrame) -> DataFrame:
    """Total rows, distinct rows over all columns (NULLs equal) and a verdict.

    Removes nothing.  Grouping on every column combines repeats map-side, so a
    row loaded thousands of times costs one shuffled record per task.  An
    empty input gives 0, 0, false.
    """
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("has_duplicates", F.col("total_rows") > F.col("distinct_rows"))


def duplicate_audit_per_date(text_rows: DataFrame) -> DataFrame:
    """The duplicate audit per stored process_date text, with its symbol count.

    Three aggregations, each over the previous one's output: distinct rows,
    then (process_date, symbol), then process_date.
    """
    rows = text_rows.groupBy(*text_rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_symbol = rows.groupBy("process_date", "symbol").agg(
        F.sum("_n").alias("_t"), F.count(F.lit(1)).alias("_d")
    )
    return per_symbol.groupBy("process_date").agg(
        F.sum("_t").cast("bigint").alias("total_rows"),
        F.sum("_d").cast("bigint").alias("distinct_rows"),
        F.count("symbol").cast("bigint").alias("symbols"),
    ).select(
        "process_date", "total_rows", "distinct_rows",
        (F.col("total_rows") > F.col("distinct_rows")).alias("has_duplicates"), "symbols",
    )


def ohlc_consistency(bars: DataFrame) -> DataFrame:
    """One row per bar and broken rule; comparisons with NULL break nothing."""
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    rules = F.array(
        F.when(o.isNull() | h.isNull() | l.isNull() | c.isNull() | v.isNull(), F.lit("missing_value")),
        F.when((o <= 0) | (h <= 0) | (l <= 0) | (c <= 0), F.lit("non_positive_price")),
        F.when((l > o) | (l > c), F.lit("low_above_body")),
        F.when((h < o) | (h < c), F.lit("high_below_body")),
        F.when(l > h, F.lit("low_above_high")),
        F.when(v < 0, F.lit("negative_volume")),
    )
    return bars.select(
        "fetch_id", "symbol", "date_from",
        F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"),
    )


def approx_symbols_per_date(text_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per stored process date.

    Sketches merge map-side, so the shuffle carries one small sketch per task
    and date, however many rows a date holds.
    """
    return (
        text_rows.where(F.col("process_date").isNotNull())
        .groupBy("process_date")
        .agg(F.approx_count_distinct("symbol", rsd).cast("bigint").alias("approx_symbols"))
    )


def variation_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of stored monthly change
    per process date (rank error at most n / accuracy)."""
    q = F.percentile_approx("monthly_variation", [0.01, 0.5, 0.99], accuracy)
    return (
        typed.where(F.col("monthly_variation").isNotNull())
        .groupBy("process_date")
        .agg(q.alias("_q"))
        .select(
            "process_date",
            F.col("_q")[0].alias("p01"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p99"),
        )
    )


def two_decimal_texts(text_rows: DataFrame, column: str = "monthly_variation") -> DataFrame:
    """Each distinct readable stored value, written with two decimals."""
    values = text_rows.select(parse_decimal(column).alias("value")).where(
        F.col("value").isNotNull()
    ).distinct()
    return values.select("value", format_two_decimals("value").alias("text"))

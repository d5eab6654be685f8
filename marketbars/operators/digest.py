"""The mailed digest: one sentence per latest-values row, joined into bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import digest_line

SUBJECT = "Market update: latest values of selected stocks"


def digest_lines(latest: DataFrame) -> DataFrame:
    """Add ``line`` to rows holding symbol and last_* columns."""
    return latest.withColumn(
        "line",
        digest_line("symbol", "last_date_from", "last_close", "last_monthly_variation"),
    )


def bodies(lines: DataFrame, *by: str) -> DataFrame:
    """Per group, its distinct lines sorted by symbol then line and joined by
    newlines, with their count.

    A body is one message, so one group holds all its lines; group by
    watch list (``digest_per_watchlist``) to keep each body small.
    """
    lines_set = F.array_sort(F.collect_set(F.struct("symbol", "line")))
    return lines.groupBy(*by).agg(lines_set.alias("_l")).select(
        *by,
        F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("body"),
        F.size("_l").cast("bigint").alias("n_lines"),
    )


def digest_by_date(latest_per_date: DataFrame) -> DataFrame:
    """One message per process date: fixed subject and every symbol's line."""
    return bodies(digest_lines(latest_per_date), "process_date").select(
        "process_date", F.lit(SUBJECT).alias("subject"), "body", "n_lines"
    )


def digest_per_watchlist(wanted: DataFrame, latest_one_date: DataFrame) -> DataFrame:
    """One message per watch list with the lines of its own symbols."""
    lines = digest_lines(latest_one_date).select("symbol", "line").distinct()
    return bodies(wanted.join(lines, "symbol", "inner"), "list_id")


def body_text(lines: DataFrame) -> DataFrame:
    """The whole digest as one row: distinct lines sorted and joined."""
    return bodies(lines.select("symbol", "line")).select("body", "n_lines")

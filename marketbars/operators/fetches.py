"""Fetch health: attempts, statuses and late replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import utc_date
from marketbars.sources.payloads import OK


def fetch_attempts(classified: DataFrame) -> DataFrame:
    """Per (process_date, symbol): attempts, ok replies, the reply to load and
    the last status.  One aggregation; ``max_by`` combines map-side."""
    ok = F.col("status") == OK
    newest = F.struct("fetched_at", "fetch_id")
    return classified.groupBy("process_date", "symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.sum(ok.cast("bigint")).alias("ok_replies"),
        F.max_by(F.when(ok, F.col("fetch_id")), F.when(ok, newest)).alias("selected_fetch_id"),
        F.max_by("status", newest).alias("last_status"),
        F.max_by("error", newest).alias("last_error"),
    )


def fetch_status_summary(classified: DataFrame) -> DataFrame:
    """Replies and distinct symbols per process date and status.

    Counting distinct symbols as a second aggregation over
    (process_date, status, symbol) avoids Spark's expand-based distinct plan.
    """
    per_symbol = classified.groupBy("process_date", "status", "symbol").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_symbol.groupBy("process_date", "status").agg(
        F.sum("_n").cast("bigint").alias("replies"),
        F.count("symbol").cast("bigint").alias("symbols"),
    )


def late_replies(payloads: DataFrame) -> DataFrame:
    """Replies that landed (UTC calendar date) after their process date."""
    landed = utc_date("fetched_at")
    return payloads.select(
        "fetch_id", "symbol", "process_date", "fetched_at",
        F.datediff(landed, F.col("process_date")).cast("int").alias("days_late"),
    ).where(F.col("days_late") >= 1)

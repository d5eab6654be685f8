"""Watch lists: entry validation, the fetch list and snapshot coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import normalize_symbol, request_url


def validate_entries(tickers: DataFrame) -> DataFrame:
    """Normalise each typed symbol and mark blank, inactive or repeated entries.

    A repeat is an active entry whose list already holds the same normalised
    symbol from an earlier (added_at, ticker_id).  The first entry of each
    (list_id, symbol) is found with ``min_by``, which combines map-side, and
    joined back on both keys, so even a list with a huge number of entries
    for one symbol never lands whole in one task.
    """
    sym = normalize_symbol("symbol")
    active = F.coalesce(F.col("active"), F.lit(False))
    df = tickers.select(
        "ticker_id", "list_id", "added_at", sym.alias("symbol"),
        (sym.isNotNull() & active).alias("_cand"), active.alias("_active"),
    )
    first = (
        df.where("_cand")
        .groupBy("list_id", "symbol")
        .agg(F.min_by("ticker_id", F.struct("added_at", "ticker_id")).alias("_first"))
    )
    joined = df.join(first, ["list_id", "symbol"], "left")
    status = (
        F.when(F.col("symbol").isNull(), F.lit("blank"))
        .when(~F.col("_active"), F.lit("inactive"))
        .when(F.col("ticker_id") != F.col("_first"), F.lit("repeated"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("ticker_id", "list_id", "symbol", status.alias("status"))


def entry_quarantine(validated: DataFrame) -> DataFrame:
    """Entries that are not ok, with their status."""
    return validated.where(F.col("status") != "ok")


def wanted_symbols(tickers: DataFrame) -> DataFrame:
    """Distinct (list_id, normalised symbol) of active entries."""
    return (
        tickers.where(F.col("active"))
        .select("list_id", normalize_symbol("symbol").alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
    )


def fetch_list(tickers: DataFrame, base_url: str) -> DataFrame:
    """One row per wanted symbol with its list count and request address.

    The access key is never part of the address; it is added at fetch time.
    """
    return (
        wanted_symbols(tickers)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_lists"))
        .select("symbol", "n_lists", request_url(base_url, "symbol").alias("request_url"))
    )


def watchlist_coverage(tickers: DataFrame, typed_one_date: DataFrame) -> DataFrame:
    """Wanted (list_id, symbol) pairs missing from one date's snapshot."""
    present = typed_one_date.select("symbol").distinct()
    return wanted_symbols(tickers).join(present, "symbol", "left_anti").select("list_id", "symbol")

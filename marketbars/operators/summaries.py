"""Small summaries of stored snapshots that answer questions without rereading them.

Per process date, two sketches and two counts stand for all rows; sketches of several
dates can be merged.  Per process date and symbol, a digest tells whether two tables hold
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.sources.warehouse import VALUE_FIELDS

#: Sizes of the sketches: distinct counts are within about 1 % and ranks within 0.3 %, nearly always.
SYMBOL_BITS, CHANGE_SIZE = 14, 1000
SUMMARY_SCHEMA = "process_date DATE, n_changes BIGINT, symbols BINARY, changes BINARY"
ROW = ["process_date", "symbol", "date_from", *VALUE_FIELDS]


def daily_summaries(typed: DataFrame) -> DataFrame:
    """One summary per process date: the distinct symbols and the spread of monthly changes, as sketches."""
    return typed.groupBy("process_date").agg(
        F.count("monthly_variation").alias("n_changes"), F.hll_sketch_agg("symbol", F.lit(SYMBOL_BITS)).alias("symbols"),
        F.kll_sketch_agg_double("monthly_variation", F.lit(CHANGE_SIZE)).alias("changes"))


def add_summaries(typed: DataFrame, name: str) -> DataFrame:
    """Summarise the process dates that table ``name`` lacks, creating it if missing; older dates aren't read again."""
    spark = typed.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({SUMMARY_SCHEMA}) USING parquet")
    have = [r[0] for r in spark.table(name).select("process_date").collect()]  # one row per calendar day at most
    daily_summaries(typed.where(~F.col("process_date").isin(have)) if have else typed).write.insertInto(name)
    return spark.table(name)


def rolling_stats(summaries: DataFrame, days: int) -> DataFrame:
    """Symbol counts and spread of monthly changes over the ``days`` days up to each summarised date.

    Each summary is added to the dates that it is in reach of.
    """
    if days < 1:
        raise ValueError("days is at least 1")
    ends = summaries.select(F.col("process_date").alias("end"))
    reach = F.explode(F.sequence("process_date", F.date_add("process_date", days - 1))).alias("end")
    spans = summaries.select("*", reach).join(ends, "end").groupBy("end").agg(
        F.count("process_date").alias("n_dates"), F.sum("n_changes").alias("n_changes"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"), F.kll_merge_agg_double("changes").alias("changes"))
    rank = lambda r: F.when(F.col("n_changes") > 0, F.kll_sketch_get_quantile_double("changes", F.lit(r)))
    return spans.select(F.col("end").alias("process_date"), "n_dates", "n_changes", "approx_symbols",
                        rank(0.01).alias("p01"), rank(0.5).alias("p50"), rank(0.99).alias("p99"))


def symbol_digests(typed: DataFrame) -> DataFrame:
    """Per process date and symbol, a digest of its bars in any order: their number and two sums of hashes."""
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *ROW[2:], *(F.col(c).isNull() for c in ROW[2:])).cast("decimal(20,0)"))
    return typed.groupBy("process_date", "symbol").agg(F.count("symbol").alias("n_rows"), total(1).alias("sum1"), total(2).alias("sum2"))


def unequal(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose digests, put together from :func:`symbol_digests`, aren't the same on both sides."""
    facts = ["n_rows", "sum1", "sum2"]
    signed = left.unionByName(right.select(*(c for c in left.columns if c not in facts), *((-F.col(c)).alias(c) for c in facts)))
    return signed.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in facts)).where("n_rows <> 0 OR sum1 <> 0 OR sum2 <> 0").select(*keys)


def tables_diff(left: DataFrame, right: DataFrame, left_digests: DataFrame, right_digests: DataFrame) -> DataFrame:
    """Every distinct row whose number of copies differs between two typed snapshot tables.

    Goes down a tree of digests: whole process dates first, then the symbols of dates
    that differ, and reads rows only of symbols that differ.  The dates are at most one
    a calendar day, so they are listed in the filter, which prunes partitions.
    """
    dates = [r[0] for r in unequal(left_digests, right_digests, ["process_date"]).collect()]
    part = lambda df: df.where(F.col("process_date").isin(dates)) if dates else df.limit(0)
    symbols = unequal(part(left_digests), part(right_digests), ["process_date", "symbol"])
    rows = [part(df).select(*ROW, F.lit(k).alias("side")).join(symbols, ["process_date", "symbol"], "left_semi") for k, df in enumerate((left, right))]
    copies = rows[0].unionByName(rows[1]).groupBy(*ROW).agg(F.count_if(F.col("side") == 0).alias("left_copies"), F.count_if(F.col("side") == 1).alias("right_copies"))
    return copies.where("left_copies <> right_copies")

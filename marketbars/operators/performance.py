"""Returns over time: top movers, calendar years, long-run performance, watch lists, bar versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.sources.payloads import variation
from marketbars.sources.warehouse import VALUE_FIELDS


def market_movers(latest: DataFrame, k: int) -> DataFrame:
    """Per process date, the ``k`` strongest rises and falls among symbols with a current bar.

    Ties at the last place all appear.  Spark applies the rank limit before the
    shuffle, so a task sends only its own best rows of each date.
    """
    change = F.col("last_monthly_variation")
    current = F.col("last_date_from") >= F.add_months(F.trunc("process_date", "month"), -1)
    moved = latest.where(current & (change != 0)).withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    by_size = Window.partitionBy("process_date", "direction").orderBy(F.abs(change).desc())
    return moved.withColumn("position", F.rank().over(by_size)).where(F.col("position") <= k).select(
        "process_date", "direction", "position", "symbol", "last_date_from", "last_close", "last_monthly_variation")


def yearly_bars(history: DataFrame) -> DataFrame:
    """Calendar-year bars of each symbol's monthly history, with the change of close against the year before."""
    years = history.groupBy("symbol", F.year("date_from").alias("year")).agg(
        F.min_by("open", "date_from").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "date_from").alias("close"), F.try_sum("volume").alias("volume"), F.count("date_from").alias("n_bars"))
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("year"))
    return years.select("*", variation(F.col("close"), previous).alias("yearly_variation"))


def symbol_performance(history: DataFrame) -> DataFrame:
    """Total change, volatility of the monthly changes and deepest fall of each symbol.

    Bars without a positive close are bridged.  A symbol's history has one bar a
    month, so its window stays small however many symbols there are.
    """
    by_date = Window.partitionBy("symbol").orderBy("date_from")
    bars = history.where("close > 0").select(
        "symbol", "date_from", "close", variation(F.col("close"), F.lag("close").over(by_date)).alias("change"),
        F.max("close").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).alias("peak"))
    return bars.groupBy("symbol").agg(
        F.min("date_from").alias("first_date"), F.max("date_from").alias("last_date"), F.count("close").alias("n_bars"),
        variation(F.max_by("close", "date_from"), F.min_by("close", "date_from")).alias("total_variation"),
        F.stddev_samp("change").alias("volatility"),
        F.max((F.col("peak") - F.col("close")) / F.col("peak") * 100).alias("max_drawdown"))


def watchlist_performance(wanted: DataFrame, history: DataFrame) -> DataFrame:
    """The mean monthly change of each watch list's symbols, every symbol weighing the same."""
    months = history.groupBy("symbol", F.trunc("date_from", "month").alias("month")).agg(
        F.max_by("monthly_variation", "date_from").alias("change")).where("change IS NOT NULL")
    return wanted.join(months, "symbol").groupBy("list_id", "month").agg(
        F.count("change").alias("n_symbols"), F.avg("change").alias("mean_variation"))


def bar_versions(typed: DataFrame) -> DataFrame:
    """Each version of a bar with every unbroken span of load dates that held it.

    A symbol's load dates are numbered; a version's span goes on while the
    numbers of the loads that hold it follow each other.  Repeated rows are
    dropped first, and the numbers are joined on symbol and date, so a symbol
    loaded very often is spread over its dates and bars.
    """
    rows = typed.select("symbol", "process_date", "date_from", *VALUE_FIELDS).distinct()
    loads = Window.partitionBy("symbol").orderBy("process_date")
    dates = typed.select("symbol", "process_date").distinct().select(
        "*", F.row_number().over(loads).alias("load"), F.lead("process_date").over(loads).isNull().alias("newest"))
    version = ["symbol", "date_from", *VALUE_FIELDS]
    span = F.col("load") - F.row_number().over(Window.partitionBy(*version).orderBy("load"))
    spans = rows.join(dates, ["symbol", "process_date"]).withColumn("span", span).groupBy(*version, "span")
    return spans.agg(
        F.min("process_date").alias("first_process_date"), F.max("process_date").alias("last_process_date"),
        F.max("newest").alias("is_current")).drop("span")


def load_dates(typed: DataFrame) -> DataFrame:
    """The process dates on which each symbol was loaded."""
    return typed.select("symbol", "process_date").distinct()


def snapshots_from_versions(versions: DataFrame, loads: DataFrame, bin_days: int = 7) -> DataFrame:
    """The distinct bars of every stored snapshot, from :func:`bar_versions` and :func:`load_dates`.

    A version belongs to each of its symbol's load dates from its first to its last.
    This interval join goes by bins of ``bin_days``: a version is put into every bin that
    its span touches and meets only that bin's load dates, so a symbol loaded every
    day is spread over its bins.
    """
    number = lambda day: F.floor(F.datediff(F.col(day), F.lit("1970-01-01").cast("date")) / bin_days)
    spans = versions.withColumn("bin", F.explode(F.sequence(number("first_process_date"), number("last_process_date"))))
    held = F.col("process_date").between(F.col("first_process_date"), F.col("last_process_date"))
    met = spans.join(loads.withColumn("bin", number("process_date")), ["symbol", "bin"]).where(held)
    return met.select("process_date", "symbol", "date_from", *VALUE_FIELDS)

"""Time-series views of stored snapshots: latest values, gaps, revisions, diffs.

Skew note: one symbol can hold a large share of all stored rows (it is loaded
many times per date).  Every operator here either aggregates first (map-side
combine collapses the repeats) or joins on ``(symbol, date_from)``, which
spreads one symbol over all its bar dates, so no task receives a whole
symbol's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import month_index, parse_decimal, parse_iso_date
from marketbars.sources.payloads import variation
from marketbars.sources.warehouse import VALUE_FIELDS


def latest_values_report(text_rows: DataFrame) -> DataFrame:
    """Each symbol's latest bar over every stored row, keeping all tied rows.

    The greatest date per symbol is a partial aggregate; joining it back on
    ``(symbol, date_from)`` keeps repeated rows and rows of several process
    dates, as an equi-join on both keys.
    """
    rows = text_rows.select(
        "symbol",
        parse_iso_date("date_from").alias("last_date_from"),
        parse_decimal("close").alias("last_close"),
        parse_decimal("monthly_variation").alias("last_monthly_variation"),
    ).where(F.col("symbol").isNotNull() & F.col("last_date_from").isNotNull())
    last = rows.groupBy("symbol").agg(F.max("last_date_from").alias("last_date_from"))
    return rows.join(last, ["symbol", "last_date_from"], "inner").select(
        "symbol", "last_date_from", "last_close", "last_monthly_variation"
    )


def latest_per_snapshot(typed: DataFrame) -> DataFrame:
    """Per (process_date, symbol), the distinct rows at its greatest bar date.

    The greatest date is a partial aggregate, so only the newest bars reach the
    distinct step, never the whole history.
    """
    rows = typed.select("process_date", "symbol", "date_from", "close", "monthly_variation")
    last = rows.groupBy("process_date", "symbol").agg(F.max("date_from").alias("date_from"))
    return rows.join(last, ["process_date", "symbol", "date_from"], "left_semi").distinct().select(
        "process_date", "symbol", F.col("date_from").alias("last_date_from"), F.col("close").alias("last_close"),
        F.col("monthly_variation").alias("last_monthly_variation"))


def month_gaps(typed_one_date: DataFrame) -> DataFrame:
    """Months without a bar between a symbol's consecutive bar months."""
    months = typed_one_date.groupBy("symbol", month_index("date_from").alias("m")).agg(
        F.min("date_from").alias("first_d"), F.max("date_from").alias("last_d")
    )
    w = Window.partitionBy("symbol").orderBy("m")
    return (
        months.withColumn("_pm", F.lag("m").over(w))
        .withColumn("gap_after", F.lag("last_d").over(w))
        .where(F.col("m") - F.col("_pm") > 1)
        .select(
            "symbol",
            "gap_after",
            F.col("first_d").alias("next_date_from"),
            (F.col("m") - F.col("_pm") - 1).cast("int").alias("missing_months"),
        )
    )


def stale_symbols(typed_one_date: DataFrame, process_date) -> DataFrame:
    """Symbols whose newest bar is before the first day of the month that
    precedes the process date's month."""
    p = F.lit(process_date).cast("date")
    cutoff = F.add_months(F.trunc(p, "month"), -1)
    return (
        typed_one_date.groupBy("symbol")
        .agg(F.max("date_from").alias("last_date_from"))
        .where(F.col("last_date_from") < cutoff)
        .select(
            "symbol",
            "last_date_from",
            (month_index(p) - month_index("last_date_from")).cast("int").alias("months_behind"),
        )
    )


def bar_revisions(typed: DataFrame) -> DataFrame:
    """Bars whose close differs between stored snapshots."""
    versions = typed.select("symbol", "date_from", "process_date", "close").distinct()
    return (
        versions.groupBy("symbol", "date_from")
        .agg(
            F.size(F.collect_set("process_date")).cast("bigint").alias("n_process_dates"),
            F.size(F.collect_set("close")).cast("bigint").alias("n_versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("n_versions") >= 2)
    )


def snapshot_diff(typed: DataFrame, date_a, date_b) -> DataFrame:
    """Bars added, removed or changed between the snapshots of two dates.

    Sets of value tuples are compared by grouping on the tuple (NULLs equal):
    the sets differ exactly when some tuple is on one side only.
    """
    a, b = F.lit(date_a).cast("date"), F.lit(date_b).cast("date")
    rows = typed.where(F.col("process_date").isin(a, b)).select(
        "symbol", "date_from", *VALUE_FIELDS,
        (F.col("process_date") == a).alias("_a"),
        (F.col("process_date") == b).alias("_b"),
    )
    tuples = rows.groupBy("symbol", "date_from", *VALUE_FIELDS).agg(
        F.max("_a").alias("in_a"), F.max("_b").alias("in_b")
    )
    keys = tuples.groupBy("symbol", "date_from").agg(
        F.max("in_a").alias("has_a"),
        F.max("in_b").alias("has_b"),
        F.max(F.col("in_a") != F.col("in_b")).alias("differs"),
        F.max(F.when(F.col("in_a"), F.col("close"))).alias("close_a"),
        F.max(F.when(F.col("in_b"), F.col("close"))).alias("close_b"),
    )
    change = (
        F.when(F.col("has_b") & ~F.col("has_a"), F.lit("added"))
        .when(F.col("has_a") & ~F.col("has_b"), F.lit("removed"))
        .when(F.col("differs"), F.lit("changed"))
    )
    return keys.select("symbol", "date_from", change.alias("change"), "close_a", "close_b").where(
        F.col("change").isNotNull()
    )


def snapshot_reconciliation(typed_one_date: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Bars only stored, only rebuilt, or stored with other values."""
    stored = (
        typed_one_date.select("symbol", "date_from", *VALUE_FIELDS, "monthly_variation")
        .distinct()
        .groupBy("symbol", "date_from", *VALUE_FIELDS)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("s", F.lit(True))
        .withColumn("r", F.lit(False))
    )
    fresh = rebuilt.select(
        "symbol", "date_from", *VALUE_FIELDS,
        F.lit(0).cast("bigint").alias("n"), F.lit(False).alias("s"), F.lit(True).alias("r"),
    )
    tuples = stored.unionByName(fresh).groupBy("symbol", "date_from", *VALUE_FIELDS).agg(
        F.sum("n").alias("n"), F.max("s").alias("s"), F.max("r").alias("r")
    )
    keys = tuples.groupBy("symbol", "date_from").agg(
        F.sum("n").alias("stored_rows"),
        F.max("s").alias("has_s"),
        F.max("r").alias("has_r"),
        F.max(F.col("s") & F.col("r")).alias("matched"),
    )
    state = (
        F.when(F.col("has_s") & ~F.col("has_r"), F.lit("only_stored"))
        .when(F.col("has_r") & ~F.col("has_s"), F.lit("only_rebuilt"))
        .when(~F.col("matched"), F.lit("different"))
    )
    return keys.select(
        "symbol", "date_from", state.alias("state"), F.col("stored_rows").cast("bigint")
    ).where(F.col("state").isNotNull())


def stored_variation_check(typed: DataFrame) -> DataFrame:
    """Stored monthly changes that disagree with a recomputation.

    Works on distinct rows, so repeated loads collapse before the window;
    both windows share the (process_date, symbol) partitioning, so there is
    one shuffle for the window step.
    """
    d = typed.distinct()
    w = Window.partitionBy("process_date", "symbol").orderBy("date_from")
    whole = Window.partitionBy("process_date", "symbol")
    d = (
        d.withColumn("_prev", F.lag("close").over(w))
        .withColumn("_prev_date", F.lag("date_from").over(w))
        .withColumn("_rep", F.max(F.coalesce(F.col("_prev_date") == F.col("date_from"), F.lit(False))).over(whole))
    )
    expected = variation(F.col("close"), F.col("_prev"))
    stored = F.col("monthly_variation")
    d = d.where(~F.col("_rep")).withColumn("expected", expected)
    e = F.col("expected")
    bad = (stored.isNull() != e.isNull()) | (
        stored.isNotNull() & e.isNotNull() & (F.abs(stored - e) > F.lit(1e-9) * F.abs(e))
    )
    return d.where(bad).select("process_date", "symbol", "date_from", stored.alias("stored"), "expected")

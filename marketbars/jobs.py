"""Ready-to-run jobs over a folder of tables, one per query.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame.  A parameter left out is derived from the data with a small
aggregate (for example the latest process date with an ok reply), so every
job runs on whatever folder it is given.  Jobs that change a table work in
place on a ``table`` given to them; without one they first copy the stored
text table into a fresh working table in the shared checkpoint folder and
change that copy, so the input folder is never modified.
"""

from __future__ import annotations

import datetime as _dt
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions import iso_date_literal, parse_iso_date
from marketbars.operators import digest, fetches, patterns, performance, quality, runs, series, summaries, tickers
from marketbars.plans import daily
from marketbars.plans.storage import (SnapshotTable, save_result, save_side_output, stage, staged_nonempty, store_bucketed, store_clustered,
                                      work_database)
from marketbars.session import unique_name
from marketbars.sources import payloads as replies
from marketbars.sources import warehouse
from marketbars.sources.tables import PAYLOADS, RUN_REQUESTS, SNAPSHOT_ROWS, TICKERS, read_table

log = logging.getLogger("marketbars")

DEFAULT_BASE_URL = "https://marketdata.example/query"
DEFAULT_RETENTION = 30
DEFAULT_RETENTION_DAYS = 30
DEFAULT_MOVERS = 10
BACKFILL_DAYS = 7
ROLLING_DAYS = 7
OVERDUE_HOURS = 12
#: What a further trend costs, in squared logarithms of price, and the fewest bars of one.
TREND_COST, TREND_BARS = 0.1, 6
#: Partners listed for a symbol, and months that two symbols must share.
PARTNERS, COMMON_MONTHS = 5, 24

# ----------------------------------------------------------------- inputs


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAYLOADS)


def _classified(spark, tables_dir) -> DataFrame:
    return replies.classify_replies(_payloads(spark, tables_dir))


def _text_rows(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, SNAPSHOT_ROWS)


def _typed(spark, tables_dir) -> DataFrame:
    return warehouse.typed_scan(_text_rows(spark, tables_dir))


# ------------------------------------------------------- default parameters

_ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _valid_iso(text) -> bool:
    if text is None or not _ISO.fullmatch(text):
        return False
    try:
        _dt.datetime.strptime(text, "%Y-%m-%d")
    except ValueError:
        return False
    return True


def latest_ok_date(spark: SparkSession, tables_dir: str):
    """The latest process date holding an ok reply.

    Candidate dates come from a scan of the date column alone; replies are
    parsed only for the newest few dates until one has an ok reply.
    """
    pays = read_table(spark, tables_dir, PAYLOADS)
    dates = [
        r[0]
        for r in pays.select("process_date").distinct().orderBy(F.desc("process_date")).collect()
    ]
    for start in range(0, len(dates), 7):
        batch = dates[start:start + 7]
        found = (
            replies.classify_replies(pays.where(F.col("process_date").isin(batch)))
            .where(F.col("status") == replies.OK)
            .agg(F.max("process_date"))
            .collect()[0][0]
        )
        if found is not None:
            return found
    raise ValueError("no process date has an ok reply")


def latest_stored_dates(spark: SparkSession, tables_dir: str, n: int = 1) -> list:
    """The n greatest valid stored process dates, newest first."""
    d = parse_iso_date("process_date")
    rows = (
        _text_rows(spark, tables_dir).select(d.alias("d")).where(F.col("d").isNotNull())
        .distinct().orderBy(F.desc("d")).limit(n).collect()
    )
    if not rows:
        raise ValueError("the snapshot table holds no valid process date")
    return [r[0] for r in rows]


def _stored_date(spark, tables_dir, process_date):
    return process_date if process_date is not None else latest_stored_dates(spark, tables_dir)[0]


def _load_date(spark, tables_dir, process_date):
    return process_date if process_date is not None else latest_ok_date(spark, tables_dir)


def _working_copy(spark, tables_dir) -> SnapshotTable:
    """A fresh text-layout table holding a copy of the stored rows."""
    table = SnapshotTable.fresh(spark, "snapshot_rows", "text")
    table.append(_text_rows(spark, tables_dir))
    return table


# ------------------------------------------------------------ watch lists


def ticker_entry_validation(spark, tables_dir) -> DataFrame:
    """Each watch-list entry with its normalised symbol and status (ok, blank,
    inactive, repeated); entries that are not ok are kept in a quarantine table."""
    validated = tickers.validate_entries(read_table(spark, tables_dir, TICKERS))
    name = save_side_output(tickers.entry_quarantine(validated), "ticker_quarantine")
    log.info("watch-list entries that are not ok: %s", name)
    return validated


def fetch_list_build(spark, tables_dir, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The symbols to fetch: one row per wanted symbol with its list count and request address."""
    return tickers.fetch_list(read_table(spark, tables_dir, TICKERS), base_url)


def watchlist_coverage(spark, tables_dir, process_date=None) -> DataFrame:
    """Wanted (list, symbol) pairs missing from one stored date's snapshot (default: the newest)."""
    p = _stored_date(spark, tables_dir, process_date)
    snap = warehouse.typed_for_date(_text_rows(spark, tables_dir), p)
    return tickers.watchlist_coverage(read_table(spark, tables_dir, TICKERS), snap)


# ------------------------------------------------------------------ runs


def resolve_process_date(spark, tables_dir) -> DataFrame:
    """Each run request's process date and its source: override, default or invalid."""
    return runs.resolve_process_dates(read_table(spark, tables_dir, RUN_REQUESTS)).select(
        "run_id", "process_date", "source"
    )


def effective_run_per_date(spark, tables_dir) -> DataFrame:
    """Per installation and resolved date, the last-started valid run and the rerun count."""
    return runs.effective_runs(runs.resolve_process_dates(read_table(spark, tables_dir, RUN_REQUESTS)))


def run_outcomes(spark, tables_dir) -> DataFrame:
    """What each requested run achieved: replies, symbols loaded and failed, and a verdict."""
    landed = _classified(spark, tables_dir).select("process_date", "symbol", "fetched_at", (F.col("status") == replies.OK).alias("ok"))
    return runs.run_outcomes(runs.resolve_process_dates(read_table(spark, tables_dir, RUN_REQUESTS)), stage(landed))


# --------------------------------------------------------------- replies


def payload_status(spark, tables_dir) -> DataFrame:
    """Every landed reply with its status and number of distinct bars; replies
    that are not ok are kept, with status and error text, in a quarantine table."""
    slim = _classified(spark, tables_dir).drop("bars")
    classified = stage(slim)  # one parse for both outputs
    name = save_side_output(replies.reply_quarantine(classified), "reply_quarantine")
    log.info("replies that are not ok: %s", name)
    return replies.payload_status(classified)


def payload_bars_typed(spark, tables_dir) -> DataFrame:
    """The typed monthly bars of every ok reply."""
    return replies.payload_bars_typed(_classified(spark, tables_dir))


def bar_value_quarantine(spark, tables_dir) -> DataFrame:
    """Bar values of ok replies that are not numbers, one row per bad field with the raw text."""
    return replies.bar_value_quarantine(_classified(spark, tables_dir))


def monthly_variation(spark, tables_dir) -> DataFrame:
    """Every bar's percent change of close against the previous bar of the same reply."""
    return replies.monthly_variation(_classified(spark, tables_dir))


def ohlc_consistency(spark, tables_dir) -> DataFrame:
    """Bars of ok replies breaking a price/volume rule, one row per broken rule."""
    return quality.ohlc_consistency(replies.payload_bars_typed(_classified(spark, tables_dir)))


def fetch_attempts(spark, tables_dir) -> DataFrame:
    """Per symbol and date: attempts, ok replies, the reply to load and the last status."""
    return fetches.fetch_attempts(_classified(spark, tables_dir))


def fetch_status_summary(spark, tables_dir) -> DataFrame:
    """Replies and distinct symbols per process date and status."""
    return fetches.fetch_status_summary(_classified(spark, tables_dir))


def late_replies(spark, tables_dir) -> DataFrame:
    """Replies that landed (UTC day) after their process date, with days late."""
    return fetches.late_replies(read_table(spark, tables_dir, PAYLOADS))


def point_in_time_history(spark, tables_dir, as_of=None) -> DataFrame:
    """Each symbol's bars as known on a date, from its newest ok reply up to then."""
    p = _load_date(spark, tables_dir, as_of)
    return daily.point_in_time_history(_payloads(spark, tables_dir), p)


def yearly_bars(spark, tables_dir, as_of=None) -> DataFrame:
    """Calendar-year bars as known on a date, with year-over-year change."""
    return performance.yearly_bars(point_in_time_history(spark, tables_dir, as_of))


def symbol_performance(spark, tables_dir, as_of=None) -> DataFrame:
    """Each symbol's total change, volatility and deepest fall as known on a date."""
    return performance.symbol_performance(point_in_time_history(spark, tables_dir, as_of))


def watchlist_performance(spark, tables_dir, as_of=None) -> DataFrame:
    """Each watch list's mean monthly change, month by month, as known on a date."""
    wanted = tickers.wanted_symbols(read_table(spark, tables_dir, TICKERS))
    return performance.watchlist_performance(wanted, point_in_time_history(spark, tables_dir, as_of))


def trend_breaks(spark, tables_dir, as_of=None, cost: float = TREND_COST, least_bars: int = TREND_BARS) -> DataFrame:
    """Each symbol's trends as known on a date: where one steady rise or fall ended and the next began."""
    return patterns.trend_breaks(point_in_time_history(spark, tables_dir, as_of), cost, least_bars)


def comoving_symbols(spark, tables_dir, as_of=None, k: int = PARTNERS, least_months: int = COMMON_MONTHS) -> DataFrame:
    """For each symbol, the ``k`` others whose monthly changes move most closely with its own."""
    return patterns.comoving_symbols(point_in_time_history(spark, tables_dir, as_of), k, least_months)


# ------------------------------------------------------------- daily load


def daily_snapshot_load(spark, tables_dir, process_date=None, table: SnapshotTable | None = None) -> DataFrame:
    """The daily load of P written over partition P of a typed snapshot table."""
    p = _load_date(spark, tables_dir, process_date)
    load = daily.daily_load(_payloads(spark, tables_dir), p, staged=True)
    report_load(load)
    table = table.ensure() if table is not None else SnapshotTable.fresh(spark, "snapshots", "typed")
    daily.replace_snapshot(table, load)
    return table.read_date(p)


def report_load(load: daily.DailyLoad) -> dict:
    """Keep a load's quarantine and failed symbols in tables and log its audit."""
    audit = load.audit().collect()[0].asDict()
    out = {
        "process_date": load.process_date.isoformat(),
        "quarantine": save_side_output(load.quarantine, "load_quarantine"),
        "failed_symbols": save_side_output(load.failed_symbols, "failed_symbols"),
        **audit,
    }
    log.info("daily load %s", out)
    return out


def warehouse_text_rows(spark, tables_dir, process_date=None) -> DataFrame:
    """One date's load laid out in the warehouse's nine text columns."""
    p = _load_date(spark, tables_dir, process_date)
    return daily.daily_load(_payloads(spark, tables_dir), p).text_rows()


def replace_process_date(spark, tables_dir, process_date=None, table: SnapshotTable | None = None) -> DataFrame:
    """The stored text table after replacing P's rows with a fresh load.

    Works on ``table`` in place when given; otherwise on a working copy of the
    stored rows, so the input folder is never changed."""
    p = _load_date(spark, tables_dir, process_date)
    load = daily.daily_load(_payloads(spark, tables_dir), p)
    rows = staged_nonempty(load.text_rows(), f"replace {p}")  # built and checked first
    table = table or _working_copy(spark, tables_dir)
    table.replace_date(rows, p, is_staged=True)
    return table.read()


def daily_market_report(spark, tables_dir, run_id=None, table: SnapshotTable | None = None) -> DataFrame:
    """The whole daily run of one run request; returns one line per symbol.

    The run's date is resolved and validated once and used for every step.
    """
    resolved = runs.resolve_process_dates(read_table(spark, tables_dir, RUN_REQUESTS))
    if run_id is None:
        run_id = _default_run(spark, tables_dir, resolved)
    row = resolved.where(F.col("run_id") == F.lit(run_id)).select("process_date", "source").collect()
    if not row:
        raise ValueError(f"no run {run_id}")
    if row[0]["source"] == runs.INVALID:
        raise ValueError(f"run {run_id} has an invalid process date; nothing written")
    p = row[0]["process_date"]
    table = table.ensure() if table is not None else SnapshotTable.fresh(spark, "snapshots", "typed")
    load = daily.daily_load(_payloads(spark, tables_dir), p, staged=True)
    report_load(load)
    daily.replace_snapshot(table, load)
    lines = daily.report_lines(table.read_date(p))
    log.info("digest body of %s: %s", p, save_side_output(daily.report_body(lines), "digest_body"))
    return lines


def _default_run(spark, tables_dir, resolved: DataFrame):
    """The last-started valid run whose date has an ok reply.

    Only the newest run of each date matters, so there is at most one
    candidate per calendar day.  They are tried newest first, a few at a time,
    and replies are parsed only for the dates being tried.
    """
    last = F.max(F.struct("started_at", "run_id"))
    newest = resolved.where(F.col("source") != runs.INVALID).groupBy("process_date").agg(last.alias("last")).collect()
    candidates = sorted(newest, key=lambda r: (r.last.started_at, r.last.run_id), reverse=True)
    pays = read_table(spark, tables_dir, PAYLOADS)
    for start in range(0, len(candidates), 10):
        batch = candidates[start:start + 10]
        dates = sorted({r.process_date for r in batch})
        ok = {
            r[0]
            for r in replies.classify_replies(pays.where(F.col("process_date").isin(dates)))
            .where(F.col("status") == replies.OK).select("process_date").distinct().collect()
        }
        for r in batch:
            if r.process_date in ok:
                return r.last.run_id
    raise ValueError("no valid run has replies to load")


def snapshot_rebuild_all(spark, tables_dir) -> DataFrame:
    """The whole typed snapshot table rebuilt from every landed reply, one load per date."""
    rows, failed = daily.rebuild_all(_payloads(spark, tables_dir), staged=True)
    log.info("symbols without an ok reply, per date: %s", save_side_output(failed, "failed_symbols"))
    table = SnapshotTable.fresh(spark, "snapshots", "typed")
    table.overwrite_dates(rows)
    return table.read().select(
        "process_date", "symbol", "date_from", "open", "high", "low", "close", "volume", "monthly_variation"
    )


def _backfill_range(spark, tables_dir, first, last) -> tuple:
    """The dates to backfill: by default the last days that have replies."""
    if last is None:
        last = read_table(spark, tables_dir, PAYLOADS).agg(F.max("process_date")).collect()[0][0]
    return first if first is not None else last - _dt.timedelta(days=BACKFILL_DAYS - 1), last


def snapshot_backfill_range(spark, tables_dir, first=None, last=None, table: SnapshotTable | None = None) -> DataFrame:
    """The typed snapshot table after rebuilding the dates in [first, last].

    Works on ``table`` in place when given, else on a typed copy of the stored rows."""
    if table is None:
        table = SnapshotTable.fresh(spark, "snapshots", "typed")
        table.append(_typed(spark, tables_dir))
    daily.backfill(table, _payloads(spark, tables_dir), *_backfill_range(spark, tables_dir, first, last))
    return table.read()


def snapshot_tables_diff(spark, tables_dir, first=None, last=None) -> DataFrame:
    """What a backfill of [first, last] changed: every row whose number of copies differs before and after.

    By default all dates with replies are filled.  Digests kept per date and symbol tell
    which parts to compare."""
    if first is None:
        first = read_table(spark, tables_dir, PAYLOADS).agg(F.min("process_date")).collect()[0][0]
    before = SnapshotTable.fresh(spark, "snapshots", "typed")
    before.append(_typed(spark, tables_dir))
    after = snapshot_backfill_range(spark, tables_dir, first, last)
    digests = [save_result(summaries.symbol_digests(rows), "digests") for rows in (before.read(), after)]
    return summaries.tables_diff(before.read(), after, *digests)


def snapshot_fill_missing(spark, tables_dir, table: SnapshotTable | None = None) -> DataFrame:
    """Add to the stored table the symbols whose ok replies never reached it; returns the rows added.

    Works on ``table`` in place when given, else on a working copy."""
    table = table or _working_copy(spark, tables_dir)
    return daily.fill_missing(table, _payloads(spark, tables_dir))


# ------------------------------------------------------ stored snapshots


def snapshot_typed_scan(spark, tables_dir) -> DataFrame:
    """The stored text table read as typed snapshot rows; rows without a symbol,
    bar date or process date are written, unchanged, to a quarantine table."""
    name = save_side_output(warehouse.scan_quarantine(_text_rows(spark, tables_dir)), "scan_quarantine")
    log.info("stored rows rejected by the typed scan: %s", name)
    return _typed(spark, tables_dir)


def snapshot_for_date(spark, tables_dir, process_date=None) -> DataFrame:
    """One stored date's typed snapshot (default: the newest valid date)."""
    p = _stored_date(spark, tables_dir, process_date)
    return warehouse.typed_for_date(_text_rows(spark, tables_dir), p)


def duplicate_audit(spark, tables_dir) -> DataFrame:
    """Total rows, distinct rows and a verdict for the stored table; removes nothing."""
    return quality.duplicate_audit(_text_rows(spark, tables_dir).select(*warehouse.TEXT_COLUMNS))


def duplicate_audit_per_date(spark, tables_dir) -> DataFrame:
    """The duplicate audit per stored process date, with its symbol count."""
    return quality.duplicate_audit_per_date(_text_rows(spark, tables_dir).select(*warehouse.TEXT_COLUMNS))


def approx_symbols_per_date(spark, tables_dir) -> DataFrame:
    """HyperLogLog estimate of distinct symbols per stored process date."""
    return quality.approx_symbols_per_date(_text_rows(spark, tables_dir))


def rolling_snapshot_stats(spark, tables_dir, days: int = ROLLING_DAYS, name: str | None = None) -> DataFrame:
    """Symbol counts and spread of monthly changes over the ``days`` days up to each stored date.

    Daily summaries are kept in table ``name`` (by default a new one); only dates it lacks are read."""
    kept = summaries.add_summaries(_typed(spark, tables_dir), name or f"{work_database(spark)}.{unique_name('summaries')}")
    return summaries.rolling_stats(kept, days)


def variation_quantiles(spark, tables_dir) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of stored monthly change per date."""
    return quality.variation_quantiles(_typed(spark, tables_dir))


def format_two_decimals(spark, tables_dir) -> DataFrame:
    """Each distinct stored monthly change written with two decimals, as the digest prints it."""
    return quality.two_decimal_texts(_text_rows(spark, tables_dir))


def latest_values_report(spark, tables_dir) -> DataFrame:
    """Each symbol's latest stored bar with close and monthly change, keeping tied rows."""
    return series.latest_values_report(_text_rows(spark, tables_dir))


def latest_values_digest(spark, tables_dir) -> DataFrame:
    """One digest sentence per latest-values row; the message body is kept in a table."""
    lines = digest.digest_lines(series.latest_values_report(_text_rows(spark, tables_dir))).select("symbol", "line")
    log.info("digest body: %s", save_side_output(digest.body_text(lines), "latest_values_body"))
    return lines


def latest_per_snapshot(spark, tables_dir) -> DataFrame:
    """Per stored date and symbol, the rows at its newest bar date."""
    return series.latest_per_snapshot(_typed(spark, tables_dir))


def digest_body(spark, tables_dir) -> DataFrame:
    """One digest message per stored date: subject, sorted lines and their count."""
    return digest.digest_by_date(series.latest_per_snapshot(_typed(spark, tables_dir)))


def digest_per_watchlist(spark, tables_dir, process_date=None) -> DataFrame:
    """One digest message per watch list for a stored date, with its own symbols' lines."""
    p = _stored_date(spark, tables_dir, process_date)
    latest = series.latest_per_snapshot(warehouse.typed_for_date(_text_rows(spark, tables_dir), p))
    wanted = tickers.wanted_symbols(read_table(spark, tables_dir, TICKERS))
    return digest.digest_per_watchlist(wanted, latest)


def stored_variation_check(spark, tables_dir) -> DataFrame:
    """Stored monthly changes that disagree with a recomputation inside their snapshot."""
    return series.stored_variation_check(_typed(spark, tables_dir))


def bar_revisions(spark, tables_dir) -> DataFrame:
    """Bars whose close differs between stored snapshots, with version counts and range."""
    return series.bar_revisions(_typed(spark, tables_dir))


def bar_version_history(spark, tables_dir) -> DataFrame:
    """Every version of a bar with the load dates that held it, kept in a table of its own
    as a compact replacement of the daily full copies."""
    return save_result(performance.bar_versions(_typed(spark, tables_dir)), "bar_versions")


def snapshots_from_versions(spark, tables_dir) -> DataFrame:
    """The distinct bars of every stored snapshot, restored from the bar versions and each
    symbol's load dates alone; shows that the daily full copies can be dropped."""
    loads = save_result(performance.load_dates(_typed(spark, tables_dir)), "load_dates")
    return performance.snapshots_from_versions(bar_version_history(spark, tables_dir), loads)


def market_movers(spark, tables_dir, k: int = DEFAULT_MOVERS) -> DataFrame:
    """Per stored date, the ``k`` symbols that rose most and the ``k`` that fell most."""
    return performance.market_movers(series.latest_per_snapshot(_typed(spark, tables_dir)), k)


def month_gaps(spark, tables_dir, process_date=None) -> DataFrame:
    """Months without a bar between a symbol's consecutive bars in one stored date."""
    p = _stored_date(spark, tables_dir, process_date)
    return series.month_gaps(warehouse.typed_for_date(_text_rows(spark, tables_dir), p))


def stale_symbols(spark, tables_dir, process_date=None) -> DataFrame:
    """Symbols whose newest bar in one stored date is older than the month before it."""
    p = _stored_date(spark, tables_dir, process_date)
    return series.stale_symbols(warehouse.typed_for_date(_text_rows(spark, tables_dir), p), p)


def snapshot_diff(spark, tables_dir, date_a=None, date_b=None) -> DataFrame:
    """Bars added, removed or changed between two stored dates (default: the two newest)."""
    if date_a is None or date_b is None:
        newest = latest_stored_dates(spark, tables_dir, 2)
        date_b, date_a = newest[0], newest[-1]
    stored = [iso_date_literal(date_a), iso_date_literal(date_b)]
    rows = _text_rows(spark, tables_dir).where(F.col("process_date").isin(stored))  # reaches the scan
    return series.snapshot_diff(warehouse.typed_scan(rows), date_a, date_b)


def snapshot_reconciliation(spark, tables_dir, process_date=None) -> DataFrame:
    """One stored date checked against a rebuild from its landed replies."""
    p = _load_date(spark, tables_dir, process_date)
    stored = warehouse.typed_for_date(_text_rows(spark, tables_dir), p)
    rebuilt = daily.daily_load(_payloads(spark, tables_dir), p).snapshot
    return series.snapshot_reconciliation(stored, rebuilt)


# ------------------------------------------------------------ maintenance


def delete_process_date(spark, tables_dir, process_date=None, table: SnapshotTable | None = None) -> DataFrame:
    """The stored table after dropping one date's partition (default: the newest);
    in place on ``table`` when given, else on a working copy."""
    p = _stored_date(spark, tables_dir, process_date)
    table = table or _working_copy(spark, tables_dir)
    table.delete_date(p)
    return table.read()


def snapshot_retention(
    spark, tables_dir, keep: int = DEFAULT_RETENTION, table: SnapshotTable | None = None
) -> DataFrame:
    """The stored text table after keeping only the newest ``keep`` dates;
    in place on ``table`` when given, else on a working copy."""
    if keep < 1:
        raise ValueError("keep at least one process date")
    table = table or _working_copy(spark, tables_dir)
    stored = table.partition_values()
    newest = set(sorted((v for v in stored if _valid_iso(v)), reverse=True)[:keep])
    table.drop_partition_values([v for v in stored if v not in newest])
    return table.read()


def snapshot_retention_by_age(
    spark, tables_dir, days: int = DEFAULT_RETENTION_DAYS, table: SnapshotTable | None = None
) -> DataFrame:
    """The stored text table without dates more than ``days`` days older than the
    newest one; in place on ``table`` when given, else on a working copy."""
    if days < 0:
        raise ValueError("days can't be negative")
    table = table or _working_copy(spark, tables_dir)
    stored = table.partition_values()
    dates = {v: _dt.date.fromisoformat(v) for v in stored if _valid_iso(v)}
    oldest = max(dates.values(), default=_dt.date.max) - _dt.timedelta(days=days)
    table.drop_partition_values([v for v in stored if v not in dates or dates[v] < oldest])
    return table.read()


def snapshot_table_clustered(spark, tables_dir, name: str | None = None) -> DataFrame:
    """The stored rows kept by symbol and bar date in table ``name`` (by default a new one)."""
    name = name or f"{work_database(spark)}.{unique_name('clustered')}"
    return store_clustered(_text_rows(spark, tables_dir), name)


def snapshot_table_bucketed(spark, tables_dir, name: str | None = None, buckets: int = 64) -> DataFrame:
    """The typed stored rows in buckets by symbol, for joins on symbol without a shuffle."""
    return store_bucketed(_typed(spark, tables_dir), name or f"{work_database(spark)}.{unique_name('bucketed')}", buckets)


def snapshot_dedup(spark, tables_dir, table: SnapshotTable | None = None) -> DataFrame:
    """The stored text table after dropping exact repeated rows; in place on
    ``table`` when given, else on a working copy."""
    table = table or _working_copy(spark, tables_dir)
    repeated = table.read().groupBy(*table.columns).count().where("count > 1").select("process_date").distinct()
    dates = repeated.collect()  # at most one row per stored date
    if dates:
        held = F.col("process_date").isin([r[0] for r in dates if r[0] is not None])
        held = F.coalesce(held, F.lit(any(r[0] is None for r in dates)))
        table.overwrite_dates(stage(table.read().where(held).distinct()))
    return table.read()


# -------------------------------------------------------------- streaming


def _reply_stream(spark, tables_dir, max_files_per_trigger=None):
    from marketbars.sources.tables import table_glob
    from marketbars.streaming.common import read_replies

    schema = read_table(spark, tables_dir, PAYLOADS).schema
    return read_replies(spark, table_glob(tables_dir, PAYLOADS), schema, max_files_per_trigger)


def snapshot_stream_load(spark, tables_dir, checkpoint: str | None = None, table: SnapshotTable | None = None) -> DataFrame:
    """Run the incremental load over the landed replies until caught up;
    returns the snapshot table it keeps."""
    from marketbars.streaming.common import checkpoint_location, kept_beside, run_available
    from marketbars.streaming.snapshot_stream import SnapshotStream

    checkpoint = checkpoint or checkpoint_location(spark)
    if table is None:  # stands beside the checkpoint, like the stream's own tables
        name = f"{work_database(spark)}.{unique_name('snapshots')}"
        table = SnapshotTable(spark, name, "typed", kept_beside(checkpoint, "snapshots")).ensure()
    run_available(SnapshotStream(spark, table, checkpoint).start(_reply_stream(spark, tables_dir)))
    return table.read().select(
        "process_date", "symbol", "date_from", "open", "high", "low", "close", "volume", "monthly_variation"
    )


def fetch_status_stream(spark, tables_dir, checkpoint: str | None = None) -> DataFrame:
    """Run the fetch monitor over the landed replies until caught up."""
    from marketbars.streaming.common import checkpoint_location, run_available
    from marketbars.streaming.fetch_monitor import FetchMonitor

    monitor = FetchMonitor(spark, checkpoint or checkpoint_location(spark))
    run_available(monitor.start(_reply_stream(spark, tables_dir)))
    return monitor.result()


def latest_close_stream(spark, tables_dir, checkpoint: str | None = None) -> DataFrame:
    """Run the streaming latest-close view over the landed replies."""
    from marketbars.streaming.common import checkpoint_location, run_available
    from marketbars.streaming.latest_close import LatestCloseStream

    stream = LatestCloseStream(spark, checkpoint or checkpoint_location(spark))
    run_available(stream.start(_reply_stream(spark, tables_dir)))
    return stream.result()


def overdue_runs_stream(spark, tables_dir, hours: float = OVERDUE_HOURS, checkpoint: str | None = None) -> DataFrame:
    """Run the alert for overdue runs over run requests and replies until caught up."""
    from marketbars.sources.tables import table_glob
    from marketbars.streaming.common import checkpoint_location, run_available
    from marketbars.streaming.overdue_runs import OverdueRuns, events

    asked = spark.readStream.schema(read_table(spark, tables_dir, RUN_REQUESTS).schema).parquet(table_glob(tables_dir, RUN_REQUESTS))
    stream = OverdueRuns(spark, checkpoint or checkpoint_location(spark), hours)
    run_available(stream.start(events(asked, _reply_stream(spark, tables_dir))))
    return stream.result()


# ------------------------------------------------------ quarantines, audits


def reply_quarantine(spark, tables_dir) -> DataFrame:
    """Landed replies that are not ok, with status, HTTP status and error."""
    return replies.reply_quarantine(_classified(spark, tables_dir))


def snapshot_scan_quarantine(spark, tables_dir) -> DataFrame:
    """Stored rows the typed scan rejects, unchanged."""
    return warehouse.scan_quarantine(_text_rows(spark, tables_dir))


def ticker_entry_quarantine(spark, tables_dir) -> DataFrame:
    """Watch-list entries that are blank, inactive or repeated."""
    return tickers.entry_quarantine(tickers.validate_entries(read_table(spark, tables_dir, TICKERS)))


def failed_symbols_per_date(spark, tables_dir) -> DataFrame:
    """Per process date, the symbols that have replies but no ok reply."""
    return daily.failed_symbols(_classified(spark, tables_dir))


def daily_load_audit(spark, tables_dir, process_date=None) -> DataFrame:
    """Total, distinct and has-duplicates of one date's load, before writing."""
    p = _load_date(spark, tables_dir, process_date)
    return daily.daily_load(_payloads(spark, tables_dir), p).audit()


def typed_snapshot_copy(spark, tables_dir, table: SnapshotTable | None = None) -> DataFrame:
    """A typed, date-partitioned copy of the stored text table, brought up to
    date by converting only the dates it lacks; returns the copy."""
    table = table.ensure() if table is not None else SnapshotTable.fresh(spark, "typed_copy", "typed")
    written = daily.sync_typed_copy(_text_rows(spark, tables_dir), table)
    log.info("typed copy %s: %d dates converted", table.name, len(written))
    return table.read()

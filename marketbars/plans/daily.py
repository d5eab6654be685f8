"""The daily load and the jobs built from it.

For one process date P: classify every landed reply of P, pick each symbol's
newest ok reply, flatten its bars with month-over-month change, stage and
validate the rows, then replace partition P of the snapshot table.  The
rows are staged before the table is touched, so a failed or empty load
leaves the table as it was, and a rerun for P replaces instead of adding.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import iso_date_literal, parse_iso_date
from marketbars.operators.digest import bodies, digest_lines
from marketbars.operators.quality import duplicate_audit
from marketbars.operators.series import latest_per_snapshot
from marketbars.plans.storage import SnapshotTable, stage
from marketbars.sources.payloads import BAR_FIELDS, OK, classify_replies, newest_ok_reply, reply_quarantine
from marketbars.sources.warehouse import TYPED_COLUMNS, text_rows, typed_scan

SNAPSHOT_KEY = ["process_date", "symbol"]


def _date(value) -> _dt.date:
    return _dt.date.fromisoformat(iso_date_literal(value))


def snapshots_from_replies(classified: DataFrame) -> DataFrame:
    """Typed snapshot rows for every (process_date, symbol) with an ok reply:
    the bars of its newest ok reply, stamped with the reply's process date."""
    slim = classified.select("process_date", "symbol", "fetched_at", "fetch_id", "status", "bars")
    chosen = newest_ok_reply(slim, SNAPSHOT_KEY)
    return chosen.select("process_date", "symbol", F.inline("bars")).select(*TYPED_COLUMNS)


def failed_symbols(classified: DataFrame) -> DataFrame:
    """Per process date, the symbols with replies but no ok reply."""
    return (
        classified.groupBy("process_date", "symbol")
        .agg(F.max((F.col("status") == OK).cast("int")).alias("_ok"))
        .where(F.col("_ok") == 0)
        .select("process_date", "symbol")
    )


@dataclass
class DailyLoad:
    """Everything the daily load of one date computes (all lazy)."""

    process_date: _dt.date
    statuses: DataFrame
    quarantine: DataFrame
    failed_symbols: DataFrame
    snapshot: DataFrame

    def audit(self) -> DataFrame:
        """Total, distinct and has-duplicates of the loaded rows."""
        return duplicate_audit(self.snapshot)

    def text_rows(self) -> DataFrame:
        """The load in the warehouse's nine-column text layout."""
        return text_rows(self.snapshot)


def daily_load(payloads: DataFrame, process_date, staged: bool = False) -> DailyLoad:
    """Build the load of one process date from the landed replies.

    The date filter reaches the Parquet scan, so only P's replies are read
    and parsed.  With ``staged``, the parsed replies of P are materialised
    once in the checkpoint folder, so the statuses, quarantine, failed
    symbols, audit and rows all reuse one parse.
    """
    p = _date(process_date)
    classified = classify_replies(payloads.where(F.col("process_date") == F.lit(p)), as_sent=False)
    if staged:
        classified = stage(classified)
    return DailyLoad(
        process_date=p,
        statuses=classified.select("fetch_id", "symbol", "process_date", "fetched_at", "status", "n_bars"),
        quarantine=reply_quarantine(classified),
        failed_symbols=failed_symbols(classified).select("symbol"),
        snapshot=snapshots_from_replies(classified),
    )


def replace_snapshot(table: SnapshotTable, load: DailyLoad) -> None:
    """Write one date's load over its partition (typed or text layout)."""
    rows = load.snapshot if table.layout == "typed" else load.text_rows()
    table.replace_date(rows, load.process_date)


def rebuild_all(payloads: DataFrame, staged: bool = False) -> tuple[DataFrame, DataFrame]:
    """Every process date's snapshot from all landed replies, and per date
    the symbols with no ok reply.  With ``staged`` the parsed replies are
    materialised once and both results read them."""
    classified = classify_replies(payloads, as_sent=False)
    if staged:
        classified = stage(classified.select("process_date", "symbol", "fetched_at", "fetch_id", "status", "bars"))
    return snapshots_from_replies(classified), failed_symbols(classified)


def backfill(table: SnapshotTable, payloads: DataFrame, first, last) -> DataFrame:
    """Rebuild the dates in [first, last] that have an ok reply, overwriting
    only their partitions; returns the staged rows written, none if no date has one."""
    a, b = _date(first), _date(last)
    if a > b:
        raise ValueError("the first date is after the last")
    in_range = payloads.where(F.col("process_date").between(F.lit(a), F.lit(b)))
    rows, _ = rebuild_all(in_range)
    if table.layout == "text":
        rows = text_rows(rows)
    staged = stage(rows)
    if not staged.isEmpty():
        table.overwrite_dates(staged)
    return staged


def fill_missing(table: SnapshotTable, payloads: DataFrame) -> DataFrame:
    """Append the snapshots of every (process date, symbol) that ``table`` lacks; returns the rows added.

    Only replies of missing pairs are parsed, and stored rows stay as they are,
    so a second call adds nothing.
    """
    stored = table.read() if table.layout == "typed" else typed_scan(table.read())
    missing = payloads.join(stored.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_anti")
    added = stage(rebuild_all(missing)[0])
    if not added.isEmpty():
        table.append(added if table.layout == "typed" else text_rows(added))
    return added.select(*SNAPSHOT_KEY, *(c for c in TYPED_COLUMNS if c not in SNAPSHOT_KEY))


def point_in_time_history(payloads: DataFrame, as_of) -> DataFrame:
    """Each symbol's bars as known on ``as_of``: its newest ok reply with
    process_date <= as_of that landed before the next UTC day.

    The newest reply of each symbol is parsed first, and older ones only for
    symbols where that one is not ok.
    """
    p = _date(as_of)
    next_day = _dt.datetime.combine(p + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc)
    known = payloads.where((F.col("process_date") <= F.lit(p)) & (F.col("fetched_at") < F.lit(next_day)))
    newest = known.groupBy("symbol").agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
    columns = ["symbol", "fetched_at", "fetch_id", "bars"]
    tried = stage(classify_replies(known.join(newest, ["symbol", "fetch_id"], "left_semi"), as_sent=False).select(*columns, "status"))
    good = newest_ok_reply(tried, ["symbol"])
    older = known.join(good.select("symbol"), "symbol", "left_anti")
    rest = newest_ok_reply(classify_replies(older, as_sent=False).select(*columns, "status"), ["symbol"])
    return good.select(columns).unionByName(rest.select(columns)).select("symbol", "fetch_id", F.inline("bars")).select(
        "symbol", "fetch_id", "date_from", *BAR_FIELDS, "monthly_variation"
    )


def report_lines(snapshot_one_date: DataFrame) -> DataFrame:
    """One digest line per symbol of a snapshot, from its newest bar."""
    latest = latest_per_snapshot(snapshot_one_date)
    return digest_lines(latest).select("process_date", "symbol", "line")


def report_body(lines: DataFrame) -> DataFrame:
    """The digest body of a report: lines sorted by symbol, newline-joined."""
    return bodies(lines.select("symbol", "line")).select("body", "n_lines")


def _contents(rows: DataFrame) -> dict:
    """Per process date, a count and a checksum of its rows in any order."""
    checksum = F.sum(F.xxhash64(*TYPED_COLUMNS).cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in rows.groupBy("process_date").agg(F.count(F.lit(1)), checksum).collect()}


def sync_typed_copy(text_rows: DataFrame, typed: SnapshotTable) -> list:
    """Bring a typed, date-partitioned copy of the warehouse text table in step.

    Dates whose rows differ are converted again, dates that are gone are dropped
    and all others stay as they are.  Returns the dates written.  Rows the typed
    scan rejects are not copied.
    """
    stored, have = _contents(typed_scan(text_rows)), _contents(typed.read())
    todo = sorted(d for d, rows in stored.items() if have.get(d) != rows)
    if todo:
        typed.overwrite_dates(typed_scan(text_rows.where(parse_iso_date("process_date").isin(todo))))
    typed.drop_partition_values([d.isoformat() for d in have if d not in stored])
    return todo

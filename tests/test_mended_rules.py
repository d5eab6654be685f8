"""Hand-made cases for reply checks, run dates, text dates and repeated runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars import jobs
from marketbars.operators.runs import resolve_process_dates
from marketbars.operators.series import stale_symbols
from marketbars.plans import daily
from marketbars.plans.storage import SnapshotTable
from marketbars.sources.payloads import bar_value_quarantine, classify_replies, payload_bars_typed

DAY = dt.date(2026, 9, 14)
NOON = dt.datetime(2026, 9, 14, 12)
BAR = '{"o": "1", "h": "2", "l": "1", "c": "2", "v": "5"}'


def _reply(series: str) -> str:
    return '{"Monthly Time Series": {"2026-08-31": %s}}' % series


def _payloads(spark, texts, day=DAY):
    rows = [(k, f"S{k}", day, NOON, 200, t, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "fetch_id long, symbol string, process_date date, fetched_at timestamp, http_status int, payload string, error string")


@pytest.mark.parametrize("text, status", [
    (_reply(BAR), "ok"),
    (_reply(BAR) + " more", "malformed"),
    (_reply(BAR) + _reply(BAR), "malformed"),
    (_reply(BAR) + "]", "malformed"),
    (_reply(BAR).replace('"', "'"), "malformed"),
    (_reply("null"), "malformed"),
    (_reply(BAR.replace('"5"', "null")), "malformed"),
    (_reply(BAR.replace('"5"', '{"x": 1}')), "malformed"),
    (_reply(BAR.replace('"5"', '"{x}"')), "ok"),
    ('{"Note": "x"}', "missing_series"),
    ('{"Monthly Time Series": {}}', "empty"),
])
def test_reply_status(spark, text, status):
    assert [r.status for r in classify_replies(_payloads(spark, [text])).collect()] == [status]


def test_numbers_keep_their_text(spark):
    reply = _reply('{"o": 12.50, "h": 1e3, "l": 1, "c": 2, "v": 100.0}')
    classified = classify_replies(_payloads(spark, [reply]))
    assert payload_bars_typed(classified).first().volume is None
    assert [(r.field, r.raw) for r in bar_value_quarantine(classified).collect()] == [("volume", "100.0")]


@pytest.mark.parametrize("conf, source", [
    (None, "default"), ("{}", "default"), ('{"process_date": null}', "default"),
    ('{"process_date": "2026-09-01"}', "override"), ('{"process_date": "2026-09-01"} x', "invalid"),
    ("{'process_date': '2026-09-01'}", "invalid"), ('{"process_date": {"a": 1, "a": 2}}', "invalid"),
    ('{"process_date": 5}', "invalid"), ('{"process_date": ""}', "invalid"),
])
def test_run_date_source(spark, conf, source):
    runs = spark.createDataFrame([(1, 1, "manual", NOON, NOON, conf)], "run_id long, deployment_id long, run_type string, logical_ts timestamp, started_at timestamp, conf string")
    assert resolve_process_dates(runs).first().source == source


def test_report_finds_a_run_behind_many_newer_ones(spark, tmp_path):
    _payloads(spark, [_reply(BAR)]).write.parquet(str(tmp_path / "payloads.parquet"))
    starts = [(k, 1, "manual", NOON, NOON + dt.timedelta(days=k), None) for k in range(260)]
    spark.createDataFrame(starts, "run_id long, deployment_id long, run_type string, logical_ts timestamp, started_at timestamp, conf string").write.parquet(str(tmp_path / "run_requests.parquet"))
    assert [r.process_date for r in jobs.daily_market_report(spark, str(tmp_path)).collect()] == [DAY]


def _text_table(spark, dates):
    table = SnapshotTable.fresh(spark, "text", "text")
    rows = [("2026-08-31", "1", "2", "1", "2", "5", None, d, "AAA") for d in dates]
    table.append(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in table.columns)) if table.columns[0] == "date_from" else None)
    return table


def test_text_dates_stay_as_stored(spark):
    table = _text_table(spark, ["", None, "2026-09-14", "2026-09-14"])
    dates = lambda: sorted((r.process_date for r in table.read().collect()), key=repr)
    assert dates() == ["", "2026-09-14", "2026-09-14", None]
    jobs.snapshot_dedup(spark, "", table=table)
    assert dates() == ["", "2026-09-14", None]
    table.delete_date("2026-09-14")
    assert dates() == ["", None]


def test_typed_copy_follows_changes(spark):
    text, typed = _text_table(spark, ["2026-09-13", "2026-09-14"]), SnapshotTable.fresh(spark, "copy", "typed")
    assert len(daily.sync_typed_copy(text.read(), typed)) == 2
    assert daily.sync_typed_copy(text.read(), typed) == []
    changed = text.read().where("process_date = '2026-09-14'").withColumn("close", F.lit("9"))
    assert daily.sync_typed_copy(changed, typed) == [DAY]
    assert [(r.process_date, r.close) for r in typed.read().collect()] == [(DAY, 9.0)]


def test_backfill_without_replies_changes_nothing(spark):
    table = SnapshotTable.fresh(spark, "s", "typed")
    daily.backfill(table, _payloads(spark, [_reply(BAR)]), DAY, DAY)
    daily.backfill(table, _payloads(spark, ["{bad"]), DAY, DAY)
    assert table.read().count() == 1


def test_stale_symbols(spark):
    bars = [("OLD", dt.date(2026, 7, 31)), ("NEW", dt.date(2026, 8, 1)), ("NEW", dt.date(2026, 1, 31))]
    rows = stale_symbols(spark.createDataFrame(bars, "symbol string, date_from date"), DAY).collect()
    assert [tuple(r) for r in rows] == [("OLD", dt.date(2026, 7, 31), 2)]


def test_streams_go_on_after_a_restart(spark, tmp_path):
    """Each call stands for a new process: only the checkpoint is the same."""
    folder = tmp_path / "payloads.parquet"
    _payloads(spark, [_reply(BAR)]).write.parquet(str(folder))
    calls = {f: str(tmp_path / f.__name__) for f in (jobs.snapshot_stream_load, jobs.fetch_status_stream, jobs.latest_close_stream)}
    first = {f: f(spark, str(tmp_path), checkpoint=c).count() for f, c in calls.items()}
    _payloads(spark, [_reply(BAR)] * 2).where("fetch_id = 1").write.mode("append").parquet(str(folder))
    rows = {f.__name__: f(spark, str(tmp_path), checkpoint=c).collect() for f, c in calls.items()}
    assert set(first.values()) == {1}
    assert {r.symbol for r in rows["snapshot_stream_load"]} == {r.symbol for r in rows["latest_close_stream"]} == {"S0", "S1"}
    assert [(r.replies, r.symbols) for r in rows["fetch_status_stream"]] == [(2, 2)]

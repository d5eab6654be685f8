"""Snapshot table behaviour: replace, refuse empty loads, backfill, delete,
retention, and the daily run's date handling."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marketbars import jobs
from marketbars.operators import runs
from marketbars.plans import daily
from marketbars.plans.storage import EmptyLoadError, SnapshotTable
from marketbars.sources.warehouse import TYPED_SCHEMA
from tests.compare import same_rows

PAY_SCHEMA = "fetch_id BIGINT, symbol STRING, process_date DATE, fetched_at TIMESTAMP, http_status INT, payload STRING, error STRING"


def _reply(closes):
    bars = ", ".join(
        f'"{d}": {{"open": "1", "high": "2", "low": "0.5", "close": "{c}", "volume": "10"}}' for d, c in closes
    )
    return '{"Monthly Time Series": {' + bars + "}}"


@pytest.fixture(scope="module")
def replies(spark):
    # Made-up replies: AAA twice for one date (the later fetch wins), BBB once,
    # CCC only with a failed request.
    d1, d2 = dt.date(2023, 5, 1), dt.date(2023, 5, 2)
    t = dt.datetime(2023, 5, 1, 6)
    rows = [
        (1, "AAA", d1, t, 200, _reply([("2023-01-31", "100.0"), ("2023-02-28", "110.0")]), None),
        (2, "AAA", d1, t + dt.timedelta(hours=1), 200, _reply([("2023-01-31", "100.0"), ("2023-04-28", "99.0")]), None),
        (3, "BBB", d1, t, 200, _reply([("2023-01-31", "0"), ("2023-02-28", "5.0")]), None),
        (4, "CCC", d1, t, None, None, "timeout"),
        (5, "AAA", d2, t + dt.timedelta(days=1), 200, _reply([("2023-04-28", "99.0"), ("2023-05-01", "98.0")]), None),
        (6, "ZZZ", dt.date(2023, 5, 3), t, 429, '{"Note": "limit"}', None),
    ]
    return spark.createDataFrame(rows, PAY_SCHEMA)


def test_daily_load_takes_newest_ok_reply_and_bridges_gaps(replies):
    load = daily.daily_load(replies, dt.date(2023, 5, 1))
    rows = {(r.symbol, r.date_from): r.monthly_variation for r in load.snapshot.collect()}
    assert rows == {
        ("AAA", dt.date(2023, 1, 31)): None,
        ("AAA", dt.date(2023, 4, 28)): pytest.approx(-1.0),
        ("BBB", dt.date(2023, 1, 31)): None,
        ("BBB", dt.date(2023, 2, 28)): None,
    }
    assert [r.symbol for r in load.failed_symbols.collect()] == ["CCC"]
    audit = load.audit().collect()[0]
    assert (audit.total_rows, audit.distinct_rows, audit.has_duplicates) == (4, 4, False)


def test_replace_twice_equals_once_and_keeps_other_dates(spark, replies):
    table = SnapshotTable.fresh(spark, "t", "typed")
    for p in (dt.date(2023, 5, 1), dt.date(2023, 5, 1), dt.date(2023, 5, 2)):
        daily.replace_snapshot(table, daily.daily_load(replies, p))
    counts = {r.process_date: r["count"] for r in table.read().groupBy("process_date").count().collect()}
    assert counts == {dt.date(2023, 5, 1): 4, dt.date(2023, 5, 2): 2}


def test_empty_load_is_refused_and_table_unchanged(spark, replies):
    table = SnapshotTable.fresh(spark, "t", "typed")
    daily.replace_snapshot(table, daily.daily_load(replies, dt.date(2023, 5, 1)))
    before = table.read().collect()
    with pytest.raises(EmptyLoadError):
        daily.replace_snapshot(table, daily.daily_load(replies, dt.date(2023, 5, 3)))
    assert same_rows(table.read().collect(), before)


def test_backfill_overwrites_only_dates_with_ok_replies(spark, replies):
    table = SnapshotTable.fresh(spark, "t", "typed")
    old = [("OLD", dt.date(2020, 1, 31), 1.0, 1.0, 1.0, 1.0, 1, None, d) for d in
           (dt.date(2023, 4, 30), dt.date(2023, 5, 1), dt.date(2023, 5, 3))]
    table.append(spark.createDataFrame(old, TYPED_SCHEMA))
    daily.backfill(table, replies, dt.date(2023, 5, 1), dt.date(2023, 5, 3))
    got = {(r.process_date, r.symbol) for r in table.read().select("process_date", "symbol").distinct().collect()}
    assert got == {
        (dt.date(2023, 4, 30), "OLD"),  # outside the range
        (dt.date(2023, 5, 1), "AAA"), (dt.date(2023, 5, 1), "BBB"),  # rebuilt
        (dt.date(2023, 5, 2), "AAA"),  # new
        (dt.date(2023, 5, 3), "OLD"),  # no ok reply: kept
    }


def test_text_layout_round_trips(spark, replies):
    load = daily.daily_load(replies, dt.date(2023, 5, 1))
    table = SnapshotTable.fresh(spark, "t", "text")
    daily.replace_snapshot(table, load)
    from marketbars.sources.warehouse import typed_scan

    assert same_rows(typed_scan(table.read()).collect(), load.snapshot.collect())
    assert table.read().columns == [
        "date_from", "open", "high", "low", "close", "volume", "monthly_variation", "process_date", "symbol"
    ]


def test_mutating_jobs_match_their_definitions(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{folder}/snapshot_rows.parquet")
    p = jobs.latest_stored_dates(spark, folder)[0].isoformat()
    deleted = jobs.delete_process_date(spark, folder)
    want = rows.where(F.col("process_date").isNull() | (F.col("process_date") != p))
    assert same_rows(deleted.collect(), want.select(*deleted.columns).collect())
    replaced = jobs.replace_process_date(spark, folder)
    load_p = jobs.latest_ok_date(spark, folder)
    fresh = jobs.warehouse_text_rows(spark, folder)
    kept = rows.where(F.col("process_date").isNull() | (F.col("process_date") != load_p.isoformat()))
    assert same_rows(replaced.collect(), kept.select(*replaced.columns).union(fresh).collect())


def test_resolve_process_date_cases(spark):
    started = dt.datetime(2026, 9, 14, 23, 30)
    # Made-up run configurations, one per rule.
    confs = [None, "{}", '{"process_date": null}', '{"process_date": " 2026-09-01 "}',
             '{"process_date": ""}', '{"process_date": "14/09/2026"}', '{"process_date": "2026-02-30"}',
             "not json", '{"process_date": 20260901}', '{"process_date": "2026-09-02", "x": 1}']
    rows = [(i, 1, "manual", started, started, c) for i, c in enumerate(confs)]
    df = spark.createDataFrame(rows, "run_id BIGINT, deployment_id BIGINT, run_type STRING, logical_ts TIMESTAMP, started_at TIMESTAMP, conf STRING")
    got = {r.run_id: (r.source, r.process_date) for r in runs.resolve_process_dates(df).collect()}
    today = dt.date(2026, 9, 14)
    assert got == {
        0: ("default", today), 1: ("default", today), 2: ("default", today),
        3: ("override", dt.date(2026, 9, 1)), 4: ("invalid", None), 5: ("invalid", None),
        6: ("invalid", None), 7: ("invalid", None), 8: ("invalid", None),
        9: ("override", dt.date(2026, 9, 2)),
    }


def test_daily_market_report_for_a_run(spark, data_dir):
    folder = f"{data_dir}/odd"
    resolved = runs.resolve_process_dates(spark.read.parquet(f"{folder}/run_requests.parquet"))
    run = jobs._default_run(spark, folder, resolved)
    lines = jobs.daily_market_report(spark, folder, run_id=run)
    p = resolved.where(F.col("run_id") == run).collect()[0].process_date
    load = daily.daily_load(spark.read.parquet(f"{folder}/payloads.parquet"), p).snapshot
    assert lines.count() == load.select("symbol").distinct().count()
    assert {r.process_date for r in lines.collect()} == {p}
    body = daily.report_body(lines).collect()[0]
    assert body.body.split("\n") == [r.line for r in lines.orderBy("symbol", "line").collect()]


def test_daily_market_report_refuses_an_invalid_run(spark, data_dir):
    rows = [(1, 7, "manual", dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 2), '{"process_date": "14/09/2026"}')]
    folder = tempfile.mkdtemp(prefix="runs-")
    spark.createDataFrame(rows, "run_id BIGINT, deployment_id BIGINT, run_type STRING, logical_ts TIMESTAMP, started_at TIMESTAMP, conf STRING").write.parquet(f"{folder}/run_requests.parquet")
    spark.read.parquet(f"{data_dir}/odd/payloads.parquet").write.parquet(f"{folder}/payloads.parquet")
    with pytest.raises(ValueError, match="invalid"):
        jobs.daily_market_report(spark, folder, run_id=1)


def test_maintenance_in_place_on_a_given_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{folder}/snapshot_rows.parquet")
    table = SnapshotTable.fresh(spark, "kept", "text")
    table.append(rows)
    dates = sorted(v for v in table.partition_values() if v)
    jobs.snapshot_retention(spark, folder, keep=3, table=table)
    assert sorted(v for v in table.partition_values()) == dates[-3:]
    jobs.delete_process_date(spark, folder, process_date=dates[-1], table=table)
    assert sorted(table.partition_values()) == dates[-3:-1]
    out = jobs.snapshot_dedup(spark, folder, table=table)
    want = rows.where(F.col("process_date").isin(dates[-3:-1])).distinct()
    assert same_rows(out.collect(), want.select(*out.columns).collect())


def test_typed_copy_converts_only_missing_dates(spark, data_dir):
    from marketbars.sources.warehouse import typed_scan

    rows = spark.read.parquet(f"{data_dir}/odd/snapshot_rows.parquet")
    copy = SnapshotTable.fresh(spark, "copy", "typed")
    dates = sorted({r[0] for r in typed_scan(rows).select("process_date").distinct().collect()})
    first = daily.sync_typed_copy(rows.where(F.col("process_date") <= dates[2].isoformat()), copy)
    assert first == dates[:3]
    second = daily.sync_typed_copy(rows, copy)
    assert second == dates[3:]
    assert daily.sync_typed_copy(rows, copy) == []
    assert same_rows(copy.read().collect(), typed_scan(rows).collect())


def test_two_loads_of_a_date_leave_no_staged_files(spark, data_dir):
    """Spark removes staged rows once the data frames that use them are gone."""
    import gc
    import glob
    import time

    from marketbars.session import ensure_checkpoint_dir

    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    staged = lambda: set(glob.glob(f"{folder}/*/rdd-*"))
    before = staged()
    for _ in range(2):
        jobs.daily_snapshot_load(spark, f"{data_dir}/odd").count()
    for _ in range(40):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        if not staged() - before:
            break
        time.sleep(0.5)
    assert not staged() - before

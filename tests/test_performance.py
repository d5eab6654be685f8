"""Hand-made cases for movers, yearly bars, performance, bar versions and catching up."""

from __future__ import annotations

import datetime as dt

import pytest

from marketbars import jobs
from marketbars.operators import performance
from marketbars.plans import daily
from marketbars.plans.storage import SnapshotTable, store_clustered

D = dt.date
HISTORY = "symbol string, date_from date, open double, high double, low double, close double, volume long, monthly_variation double"


def _history(spark, closes, symbol="AAA"):
    rows = [(symbol, day, c, c, c, c, 1, v) for day, c, v in closes]
    return spark.createDataFrame(rows, HISTORY)


def test_movers_keep_ties_and_skip_stale_symbols(spark):
    day = D(2026, 9, 14)
    rows = [("A", D(2026, 8, 31), 5.0), ("B", D(2026, 9, 13), 3.0), ("C", D(2026, 9, 13), 3.0), ("D", D(2026, 9, 13), 1.0),
            ("E", D(2026, 9, 13), -2.0), ("F", D(2026, 9, 13), 0.0), ("G", D(2026, 9, 13), None), ("OLD", D(2026, 7, 31), 9.0)]
    latest = spark.createDataFrame([(day, s, d, 1.0, v) for s, d, v in rows],
                                   "process_date date, symbol string, last_date_from date, last_close double, last_monthly_variation double")
    got = performance.market_movers(latest, 2).collect()
    assert sorted((r.direction, r.position, r.symbol) for r in got) == [("down", 1, "E"), ("up", 1, "A"), ("up", 2, "B"), ("up", 2, "C")]


def test_yearly_bars_bridge_missing_years(spark):
    history = _history(spark, [(D(2020, 1, 31), 10.0, None), (D(2020, 12, 31), 20.0, None), (D(2023, 5, 31), 30.0, None), (D(2024, 5, 31), None, None)])
    got = {r.year: (r.open, r.close, r.volume, r.n_bars, r.yearly_variation) for r in performance.yearly_bars(history).collect()}
    assert got == {2020: (10.0, 20.0, 2, 2, None), 2023: (30.0, 30.0, 1, 1, 50.0), 2024: (None, None, 1, 1, None)}


def test_symbol_performance(spark):
    closes = [(D(2026, 1, 31), 100.0, None), (D(2026, 2, 28), 0.0, None), (D(2026, 3, 31), 50.0, None), (D(2026, 4, 30), 100.0, None)]
    row = performance.symbol_performance(_history(spark, closes)).first()
    assert (row.n_bars, row.total_variation, row.max_drawdown) == (3, 0.0, 50.0)
    assert row.volatility == pytest.approx(75 * 2**0.5)  # changes of -50 and 100
    one = performance.symbol_performance(_history(spark, closes[:1])).first()
    assert (one.total_variation, one.volatility, one.max_drawdown) == (0.0, None, 0.0)


def test_watchlist_months_use_each_symbols_latest_bar(spark):
    history = _history(spark, [(D(2026, 1, 15), 1.0, 8.0), (D(2026, 1, 31), 1.0, 2.0), (D(2026, 2, 28), 1.0, None)]).unionByName(
        _history(spark, [(D(2026, 1, 31), 1.0, 4.0)], "BBB"))
    wanted = spark.createDataFrame([(1, "AAA"), (1, "BBB"), (2, "AAA"), (3, "ZZZ")], "list_id long, symbol string")
    got = performance.watchlist_performance(wanted, history).collect()
    assert sorted(map(tuple, got)) == [(1, D(2026, 1, 1), 2, 3.0), (2, D(2026, 1, 1), 1, 2.0)]


def test_bar_versions_end_and_return(spark):
    days = [D(2026, 9, k) for k in (1, 2, 5, 6)]
    loads = list(zip(days, [1.0, 1.0, 2.0, 1.0]))
    bar = lambda day, close: ("AAA", D(2026, 8, 31), None, 1.0, 1.0, close, 5, None, day)
    typed = spark.createDataFrame([bar(*x) for x in loads + loads[:1]], HISTORY + ", process_date date")
    got = [(r.close, r.first_process_date, r.last_process_date, r.is_current) for r in performance.bar_versions(typed).collect()]
    assert sorted(got) == [(1.0, days[0], days[1], False), (1.0, days[3], days[3], True), (2.0, days[2], days[2], False)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_give_back_every_snapshot(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    typed = jobs.snapshot_typed_scan(spark, tables)
    dates = typed.select("symbol", "process_date").distinct()
    values = ["date_from", "open", "high", "low", "close", "volume"]
    back = jobs.bar_version_history(spark, tables).join(dates, "symbol").where("process_date BETWEEN first_process_date AND last_process_date")
    back, bars = back.select("symbol", "process_date", *values), typed.select("symbol", "process_date", *values).distinct()
    assert back.exceptAll(bars).isEmpty() and bars.exceptAll(back).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catching_up_adds_only_what_is_missing(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    table = jobs._working_copy(spark, tables)
    before = daily.stage(table.read())
    pairs = daily.typed_scan(before).select("process_date", "symbol").distinct()
    rebuilt = jobs.snapshot_rebuild_all(spark, tables)
    added = jobs.snapshot_fill_missing(spark, tables, table)
    want = rebuilt.join(pairs, ["process_date", "symbol"], "left_anti").select(added.columns)
    assert added.exceptAll(want).isEmpty() and want.exceptAll(added).isEmpty()
    assert before.exceptAll(table.read()).isEmpty() and table.read().count() == before.count() + added.count()
    assert jobs.snapshot_fill_missing(spark, tables, table).isEmpty()


def test_retention_by_age(spark):
    table = SnapshotTable.fresh(spark, "aged", "text")
    rows = [("2026-08-31", *["1"] * 5, None, d, "AAA") for d in ("2026-09-30", "2026-09-20", "2026-09-19", "2026-02-30", "", None)]
    table.append(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in table.columns)))
    for days, kept in ((10, ["2026-09-20", "2026-09-30"]), (0, ["2026-09-30"])):
        assert sorted(r.process_date for r in jobs.snapshot_retention_by_age(spark, "", days, table).collect()) == kept


def test_clustered_table_is_the_same_after_a_rerun(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/snapshot_rows.parquet")
    name = jobs.snapshot_table_clustered(spark, f"{data_dir}/odd").inputFiles()[0].split("/")[-2]
    for _ in range(2):
        stored = store_clustered(rows, f"marketbars_work.{name}")
        assert stored.exceptAll(rows.select(stored.columns)).isEmpty() and stored.count() == rows.count()

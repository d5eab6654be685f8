"""Rolling statistics, table differences, trends and comoving symbols against brute force.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from marketbars import jobs
from marketbars.operators import patterns, summaries
from marketbars.plans.storage import work_database
from marketbars.session import unique_name
from marketbars.sources.warehouse import TYPED_SCHEMA, typed_scan

DAY = dt.date(2026, 1, 30)


@pytest.mark.parametrize("days", [1, 4, 400])
def test_rolling_stats_keep_their_error_bounds(spark, data_dir, days):
    rows = defaultdict(list)
    for r in typed_scan(spark.read.parquet(f"{data_dir}/odd/snapshot_rows.parquet")).select("process_date", "symbol", "monthly_variation").collect():
        rows[r.process_date].append(r)
    got = jobs.rolling_snapshot_stats(spark, f"{data_dir}/odd", days).collect()
    assert {r.process_date for r in got} == set(rows)
    for r in got:
        dates = [d for d in rows if 0 <= (r.process_date - d).days < days]
        own = [x for d in dates for x in rows[d]]
        changes = np.sort([x.monthly_variation for x in own if x.monthly_variation is not None])
        assert (r.n_dates, r.n_changes) == (len(dates), len(changes))
        symbols = len({x.symbol for x in own})
        assert abs(r.approx_symbols - symbols) <= 0.05 * symbols
        for share, value in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            if not len(changes):
                assert value is None
                continue
            first, last = np.searchsorted(changes, value) + 1, np.searchsorted(changes, value, "right")
            assert last >= first  # a value that occurs
            assert first - 1 - 0.01 * len(changes) <= share * len(changes) <= last + 1 + 0.01 * len(changes)


def test_new_dates_are_summarised_without_the_old_rows(spark):
    make = lambda day, n: spark.createDataFrame([(f"S{k}", DAY, 1.0, 1.0, 1.0, 1.0, 1, None if k else 2.0, DAY + dt.timedelta(days=day)) for k in range(n)], TYPED_SCHEMA)
    name = f"{work_database(spark)}.{unique_name('summaries')}"
    summaries.add_summaries(make(0, 3), name)
    kept = summaries.add_summaries(make(0, 9).union(make(1, 5)), name)  # the first date is known already
    assert [tuple(r)[1:] for r in summaries.rolling_stats(kept, 2).orderBy("process_date").collect()] == [(1, 1, 3, 2.0, 2.0, 2.0), (2, 2, 5, 2.0, 2.0, 2.0)]


def test_tables_diff_finds_every_changed_row(spark):
    row = lambda s, v, day=0: (s, DAY, v, 1.0, None, 1.0, 5, None, DAY + dt.timedelta(days=day))
    left = [row("A", 1.0), row("A", 1.0), row("B", None), row("C", 3.0), row("A", 1.0, 1), row("D", 1.0, 2)]
    right = [row("A", 1.0), row("B", 0.0), row("C", 3.0), row("A", 1.0, 1), row("E", 1.0, 3)]
    tables = [spark.createDataFrame(x, TYPED_SCHEMA) for x in (left, right)]
    digests = [summaries.symbol_digests(t) for t in tables]
    key = lambda x: (x[8], x[0], x[1], *x[2:7])
    a, b = Counter(map(key, left)), Counter(map(key, right))
    want = {(*k, a[k], b[k]) for k in a | b if a[k] != b[k]}
    assert {tuple(r) for r in summaries.tables_diff(*tables, *digests).collect()} == want
    assert {(*r[:-2], r[-1], r[-2]) for r in summaries.tables_diff(*tables[::-1], *digests[::-1]).collect()} == want
    assert summaries.tables_diff(tables[0], tables[0], digests[0], digests[0]).count() == 0


def test_a_backfill_changes_what_the_diff_lists(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    columns = summaries.ROW
    before = Counter(typed_scan(spark.read.parquet(f"{folder}/snapshot_rows.parquet")).select(columns).collect())
    span = dt.date(2026, 7, 1), dt.date(2026, 12, 31)
    after = Counter(jobs.snapshot_backfill_range(spark, folder, *span).select(columns).collect())
    got = {tuple(r) for r in jobs.snapshot_tables_diff(spark, folder, *span).select(*columns, "left_copies", "right_copies").collect()}
    assert got == {(*k, before[k], after[k]) for k in before | after if before[k] != after[k]} and got


def stretch_cost(values, cost):
    if len(values) < 3:
        return cost
    x = np.arange(len(values))
    return cost + ((values - np.polyval(np.polyfit(x, values, 1), x)) ** 2).sum()


@pytest.mark.parametrize("seed", range(12))
def test_the_split_costs_least(seed):
    rng = np.random.default_rng(seed)
    n, least, cost = int(rng.integers(1, 11)), int(rng.integers(2, 4)), float(rng.choice([0.01, 0.3]))
    values = np.cumsum(rng.normal(0, 0.5, n))
    found = patterns.best_split(values, cost, least)
    assert [a for a, _, _ in found] == [0, *(b for _, b, _ in found[:-1])] and found[-1][1] == n
    total = lambda cuts: sum(stretch_cost(values[a:b], cost) for a, b in zip(cuts, cuts[1:]))
    splits = [(0, *c, n) for k in range(n) for c in combinations(range(1, n), k)]
    allowed = [c for c in splits if len(c) == 2 or min(np.diff(c)) >= least]
    assert total((0, *(b for _, b, _ in found))) <= min(map(total, allowed)) + 1e-9
    assert all(b - a >= least for a, b, _ in found) or n < least
    for a, b, slope in found:
        assert slope is None if b - a == 1 else abs(slope - np.polyfit(np.arange(b - a), values[a:b], 1)[0]) < 1e-9


def test_trends_of_a_table(spark):
    rows = [("A", dt.date(2000 + k // 12, k % 12 + 1, 28), float(np.exp(0.1 * min(k, 40 - k)))) for k in range(40)] + [("B", DAY, 2.0), ("C", DAY, 0.0), ("C", DAY, None)]
    got = patterns.trend_breaks(spark.createDataFrame(rows, "symbol string, date_from date, close double"), 0.05, 4).orderBy("symbol", "first_date").collect()
    assert [(r.symbol, r.n_bars) for r in got] in ([("A", 20), ("A", 20), ("B", 1)], [("A", 21), ("A", 19), ("B", 1)])
    assert got[0].trend == pytest.approx(0.1) and got[1].trend == pytest.approx(-0.1) and got[2].trend is None


@pytest.mark.parametrize("block", [4, 512])
def test_comoving_symbols_equal_brute_force(spark, block):
    rng = np.random.default_rng(1)
    base = rng.normal(0, 5, (3, 30))
    changes = {f"S{k}": base[k % 3] + rng.normal(0, 3, 30) for k in range(14)}
    changes |= {"TIED1": changes["S0"] * 2, "TIED2": changes["S0"] * 3, "FLAT": np.full(30, 0.1), "NEAR": 1e4 + changes["S1"] * 1e-3}
    for k, v in enumerate(changes.values()):
        v[rng.random(30) < 0.2] = np.nan
    changes["SHORT"] = np.array([*range(4), *[np.nan] * 26], float)
    rows = [(s, dt.date(2000 + m // 12, m % 12 + 1, 15), None if np.isnan(x) else float(x)) for s, v in changes.items() for m, x in enumerate(v)]
    got = patterns.comoving_symbols(spark.createDataFrame(rows, "symbol string, date_from date, monthly_variation double"), 3, 6, block).collect()
    want = {}
    for s, v in changes.items():
        found = {}
        for t, w in changes.items():
            both = ~np.isnan(v) & ~np.isnan(w)
            if s != t and both.sum() >= 6 and np.ptp(v[both]) and np.ptp(w[both]):
                found[t] = (both.sum(), np.corrcoef(v[both], w[both])[0, 1])
        if found:
            kth = sorted((c for _, c in found.values()), reverse=True)[:3][-1]
            want |= {(s, t): x for t, x in found.items() if x[1] > kth - 1e-9}
    assert {(r.symbol, r.partner): r.n_months for r in got} == {p: n for p, (n, _) in want.items()}
    assert all(abs(r.correlation - want[r.symbol, r.partner][1]) < 1e-9 for r in got)

"""Snapshots restored from versions, what runs achieved, and bucketed storage.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketbars import jobs
from marketbars.functions import format_two_decimals
from marketbars.operators import runs
from marketbars.plans.storage import store_bucketed, work_database
from marketbars.session import unique_name
from marketbars.sources.warehouse import VALUE_FIELDS, typed_scan

DAY = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_give_back_every_snapshot(spark, data_dir, folder):
    columns = ["process_date", "symbol", "date_from", *VALUE_FIELDS]
    got = Counter(jobs.snapshots_from_versions(spark, f"{data_dir}/{folder}").select(columns).collect())
    stored = typed_scan(spark.read.parquet(f"{data_dir}/{folder}/snapshot_rows.parquet")).select(columns)
    assert got == Counter(set(stored.collect())) and got


def test_earlier_version_tables_stay(spark, data_dir):
    first = jobs.bar_version_history(spark, f"{data_dir}/odd")
    n = first.count()
    jobs.bar_version_history(spark, f"{data_dir}/sf0.001")
    assert first.count() == n


def outcomes(resolved: list, replies: list) -> dict:
    """The same in plain Python: each reply looks for its run in every installation."""
    got = {r[0]: [] for r in resolved}
    for date, symbol, at, ok in replies:
        for place in {r[1] for r in resolved}:
            begun = [(r[2], r[0]) for r in resolved if r[1] == place and r[3] == date and r[4] != "invalid" and r[2] <= at]
            if begun:
                got[max(begun)[1]].append((symbol, ok))
    out = {}
    for run_id, place, _, date, source in resolved:
        own = got[run_id]
        loaded = {s for s, ok in own if ok}
        failed = {s for s, _ in own} - loaded
        verdict = "invalid_date" if source == "invalid" else "no_reply" if not own else "failed" if not loaded else "partial" if failed else "complete"
        out[run_id] = (place, date, len(own), len(loaded), len(failed), verdict)
    return out


@pytest.mark.parametrize("seed", range(4))
def test_run_outcomes_equal_the_model(spark, seed):
    rng = random.Random(seed)
    moment = lambda: DAY + dt.timedelta(seconds=rng.choice([0, 30, 60, 90, 3600, 7200, 86400]) * rng.randrange(4))
    date = lambda: (DAY + dt.timedelta(days=rng.randrange(2))).date()
    resolved = [(k, rng.randrange(4), moment(), *((None, "invalid") if rng.random() < 0.1 else (date(), "default"))) for k in range(40)]
    replies = [(date(), rng.choice("ABCDEF"), moment(), rng.random() < 0.5) for _ in range(rng.choice([0, 5, 60, 200]))]
    got = runs.run_outcomes(
        spark.createDataFrame(resolved, "run_id long, deployment_id long, started_at timestamp, process_date date, source string"),
        spark.createDataFrame(replies, "process_date date, symbol string, fetched_at timestamp, ok boolean")).collect()
    assert len(got) == len(resolved)
    assert {r.run_id: tuple(r)[1:] for r in got} == outcomes(resolved, replies)


def test_joins_on_symbol_need_no_shuffle(spark, data_dir):
    rows = typed_scan(spark.read.parquet(f"{data_dir}/odd/snapshot_rows.parquet"))
    names = [f"{work_database(spark)}.{unique_name('bucketed')}" for _ in range(2)]
    left, right = (store_bucketed(rows, name, 4) for name in names)
    assert sorted(map(str, left.collect())) == sorted(map(str, rows.select(left.columns).collect()))
    store_bucketed(rows, names[0], 4)
    assert spark.table(names[0]).count() == rows.count()
    newest = right.groupBy("symbol").agg(F.max("process_date").alias("newest"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = left.join(newest, "symbol")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Join" in plan and "Exchange" not in plan


def test_large_whole_numbers_keep_their_digits(spark):
    values = {2.0**60: "1152921504606846976.00", -(2.0**53): "-9007199254740992.00", 0.125: "0.12", 1234.5: "1234.50", 1e15 + 0.5: "1000000000000000.50"}
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v double").select("v", format_two_decimals("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == values | {None: None}

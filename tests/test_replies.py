"""Reply validation and flattening, against hand-made cases and a
brute-force Python model of every landed reply."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketbars import jobs
from marketbars.plans import daily
from marketbars.sources import payloads as P
from tests.compare import same_rows
from tests.reply_model import classify_reply, typed_bars

SCHEMA = "fetch_id BIGINT, symbol STRING, process_date DATE, fetched_at TIMESTAMP, http_status INT, payload STRING, error STRING"
T0 = dt.datetime(2023, 5, 1, 6, 0, 0)
D0 = dt.date(2023, 5, 1)

GOOD = (
    '{"Monthly Time Series": {'
    '"2023-02-28": {"o": "101.0", "h": "112.0", "l": "98.0", "c": "110.0", "v": "1200"}, '
    '"2023-01-31": {"o": "95.0", "h": "104.0", "l": "94.0", "c": "100.0", "v": "1000"}}}'
)
# Made-up replies covering each status and each kind of damaged value.
CASES = [
    (1, GOOD, "ok", 2),
    (2, '{"Monthly Time Series": {"2023-02-28": {"a": "1", "b": "2", "c": "3", "d": "4", "e": "5"}, '
        '"2023-02-28": {"a": "6", "b": "7", "c": "8", "d": "9", "e": "10"}}}', "ok", 1),
    (3, None, "request_error", 0),
    (4, "{bad", "malformed", 0),
    (5, '{"Monthly Time Series": {"2023-02-28": {"o": "1", "h": "2", "l": "3", "c": "4"}}}', "malformed", 0),
    (6, '{"Monthly Time Series": {"2023-02-30": {"o": "1", "h": "2", "l": "3", "c": "4", "v": "5"}}}', "malformed", 0),
    (7, '{"Note": "x"}', "missing_series", 0),
    (8, '{"Monthly Time Series": {}}', "empty", 0),
    (9, '{"monthly time series": {}}', "missing_series", 0),
    (10, '{"Monthly Time Series": "abc"}', "malformed", 0),
    (11, '{"Monthly Time Series": {"2023-02-28": {"o": {"x": 1}, "h": "2", "l": "3", "c": "4", "v": "5"}}}', "malformed", 0),
    (12, '{"Monthly Time Series": {"2023-02-28": {"o": null, "h": "2", "l": "3", "c": "4", "v": "5"}}}', "malformed", 0),
    (13, '[1, 2]', "malformed", 0),
    (14, '{"Meta": {"a": [1]}, "Monthly Time Series": {"2023-03-31": {"o": " 7.5 ", "h": "n/a", "l": "None", "c": "-", "v": ""}}}', "ok", 1),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(i, "AAA", D0, T0 + dt.timedelta(minutes=i), 200, p, "timeout" if p is None else None) for i, p, _, _ in CASES]
    return P.classify_replies(spark.createDataFrame(rows, SCHEMA))


def test_status_and_bar_count(cases):
    got = {r.fetch_id: (r.status, r.n_bars) for r in P.payload_status(cases).collect()}
    assert got == {i: (s, n) for i, _, s, n in CASES}


def test_later_repeated_key_wins_and_values_bind_by_position(cases):
    bars = P.payload_bars_typed(cases).where("fetch_id = 2").collect()
    assert [(b.open, b.high, b.low, b.close, b.volume) for b in bars] == [(6.0, 7.0, 8.0, 9.0, 10)]


def test_unreadable_values_are_quarantined_with_raw_text(cases):
    q = P.bar_value_quarantine(cases).where("fetch_id = 14").collect()
    assert sorted((r.field, r.raw) for r in q) == [("close", "-"), ("high", "n/a"), ("low", "None"), ("volume", "")]
    bar = P.payload_bars_typed(cases).where("fetch_id = 14").collect()[0]
    assert bar.open == 7.5


def test_variation_against_previous_bar(cases):
    v = {r.date_from: r.monthly_variation for r in P.monthly_variation(cases).where("fetch_id = 1").collect()}
    assert v == {dt.date(2023, 1, 31): None, dt.date(2023, 2, 28): pytest.approx(10.0)}


def test_non_ok_replies_are_kept_in_quarantine(cases):
    q = P.reply_quarantine(cases).collect()
    assert {r.fetch_id for r in q} == {i for i, _, s, _ in CASES if s != "ok"}
    assert [r.error for r in q if r.fetch_id == 3] == ["timeout"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, pd.read_parquet(f"{folder}/payloads.parquet")


def test_status_matches_python_model(spark, landed):
    folder, pdf = landed
    want = []
    for r in pdf.itertuples():
        status, bars = classify_reply(r.payload)
        want.append((r.fetch_id, status, len(bars)))
    got = [(r.fetch_id, r.status, r.n_bars) for r in jobs.payload_status(spark, folder).collect()]
    assert same_rows(got, want)


def test_bars_and_variation_match_python_model(spark, landed):
    folder, pdf = landed
    want = []
    for r in pdf.itertuples():
        status, bars = classify_reply(r.payload)
        for d, o, h, l, c, v, prev, var in typed_bars(bars):
            want.append((r.fetch_id, d, o, h, l, c, v, prev, var))
    got = jobs.monthly_variation(spark, folder).drop("symbol", "close").join(
        jobs.payload_bars_typed(spark, folder), ["fetch_id", "date_from"]
    ).select("fetch_id", "date_from", "open", "high", "low", "close", "volume", "previous_close", "monthly_variation")
    assert same_rows(got.collect(), want)


def test_daily_load_matches_python_model(spark, landed):
    folder, pdf = landed
    p = jobs.latest_ok_date(spark, folder)
    best = {}
    for r in pdf[pdf.process_date == pd.Timestamp(p).date()].itertuples():
        status, bars = classify_reply(r.payload)
        if status != "ok":
            continue
        key = (r.fetched_at, r.fetch_id)
        if r.symbol not in best or key > best[r.symbol][0]:
            best[r.symbol] = (key, bars)
    want = [
        (sym, d, o, h, l, c, v, var, p)
        for sym, (_, bars) in best.items()
        for d, o, h, l, c, v, _prev, var in typed_bars(bars)
    ]
    got = daily.daily_load(spark.read.parquet(f"{folder}/payloads.parquet"), p).snapshot
    assert same_rows(got.collect(), want)
    assert want, "the chosen date has ok replies"


def test_parse_runs_once_per_reply(spark, data_dir):
    """The reply text is parsed by a single from_json, even under a status filter.

    A second one, with VARIANT values, stands in a branch for replies with a
    value that looks like a nested object.
    """
    df = spark.read.parquet(f"{data_dir}/sf0.001/payloads.parquet")
    plan = P.classify_replies(df).where(F.col("status") == "ok")._jdf.queryExecution().executedPlan().toString()
    parses = plan.split("from_json(")[1:]
    assert len(parses) == 2
    assert sum("VariantType" in p.split("#")[0] for p in parses) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bars_are_dated_and_sorted_without_formatter_or_comparator(spark):
    """Both would run for every bar of every reply."""
    df = spark.range(1).select("id", F.col("id").cast("string").alias("payload"))
    plan = P.classify_replies(df)._jdf.queryExecution().executedPlan().toString()
    assert "gettimestamp" not in plan and "array_sort(" not in plan


def test_later_bar_of_a_date_decides(spark):
    """Replies made up for the test: one date sent twice, once with values that don't do."""
    good, short = '{"1": "1", "2": "2", "3": "3", "4": "4", "5": "5"}', '{"1": "1"}'
    text = '{"Monthly Time Series": {"2020-02-29": %s, "2020-01-31": %s, "2020-02-29": %s}}'
    made = [(1, text % (short, good, good)), (2, text % (good, good, short)), (3, text.replace("2020-01-31", "2020-01-31\\n") % (good, good, good))]
    df = spark.createDataFrame(made, "fetch_id INT, payload STRING")
    got = {r.fetch_id: (r.status, r.n_bars) for r in P.classify_replies(df).collect()}
    assert got == {1: ("ok", 2), 2: ("malformed", 0), 3: ("malformed", 0)}

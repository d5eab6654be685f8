"""Requests to the price provider: what is asked, retried and reported.  All keys, symbols and replies are made up."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.parse
from types import SimpleNamespace

import pytest

from marketbars.functions import request_url
from marketbars.sources import provider
from marketbars.sources.payloads import classify_replies

KEY = "k3y/with+signs"
BODY = json.dumps({"Meta": {}, "Monthly Time Series": {"2026-01-30": {"open": "1", "high": "2", "low": "1", "close": "2", "volume": "3"}}})


class Reply(io.BytesIO):
    status = 200


@pytest.fixture
def asked(monkeypatch):
    """Requested addresses; ``answers`` holds what each symbol gets in turn."""
    seen = SimpleNamespace(urls=[], timeouts=[], answers={}, pauses=[])

    def urlopen(url, timeout):
        seen.urls.append(url)
        seen.timeouts.append(timeout)
        answer = seen.answers.get(url.split("symbol=")[1].split("&")[0], [BODY])
        answer = answer.pop(0) if len(answer) > 1 else answer[0]
        if isinstance(answer, Exception):
            raise answer
        return Reply(answer.encode() if isinstance(answer, str) else answer)

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    monkeypatch.setattr("time.sleep", seen.pauses.append)
    monkeypatch.setenv(provider.DEFAULT_KEY_ENV, KEY)
    return seen


def read(symbols, **options) -> dict:
    reader = provider.PriceProvider({"base_url": "https://prices.example/q", "symbols": json.dumps(symbols), **options}).reader(None)
    return {row[0]: row[2:] for part in reader.partitions() for row in reader.read(part)}


def http_error(code, reason):
    return urllib.error.HTTPError("https://prices.example", code, reason, {}, None)


def test_one_reply_per_symbol(asked):
    assert read(["AB", "C D&", "AB"]) == {"AB": (200, BODY, None), "C D&": (200, BODY, None)}
    assert asked.urls == [f"https://prices.example/q?function=TIME_SERIES_MONTHLY&symbol={s}&apikey=k3y%2Fwith%2Bsigns" for s in ("AB", "C%20D%26")]
    assert asked.timeouts == [30.0, 30.0]


def test_errors_become_rows_without_the_key(asked):
    asked.answers |= {"GONE": [http_error(404, f"no {KEY}")], "SLOW": [TimeoutError("timed out")], "CUT": [urllib.error.URLError(f"refused apikey=k3y%2Fwith%2Bsigns")],
                      "BYTES": [b"\xff{}"]}
    rows = read(["GONE", "SLOW", "CUT", "BYTES", "OK"], tries="2", timeout="5")
    assert rows["GONE"] == (404, None, "HTTP 404: no ***")
    assert rows["SLOW"] == (None, None, "TimeoutError: timed out")
    assert rows["CUT"][:2] == (None, None) and "apikey=***" in rows["CUT"][2]
    assert rows["BYTES"] == (200, "�{}", None) and rows["OK"] == (200, BODY, None)
    assert not any(KEY in str(r) or "k3y" in str(r) for r in rows.values())
    assert set(asked.timeouts) == {5.0}


def test_passing_failures_are_tried_again(asked):
    busy = http_error(503, "busy")
    asked.answers |= {"BUSY": [busy, TimeoutError(), BODY], "DOWN": [busy], "GONE": [http_error(404, "none")]}
    rows = read(["BUSY", "DOWN", "GONE"], pause="2", tries="4")
    assert rows == {"BUSY": (200, BODY, None), "DOWN": (503, None, "HTTP 503: busy"), "GONE": (404, None, "HTTP 404: none")}
    assert asked.pauses == [2, 4, 2, 4, 8]
    assert len(asked.urls) == 3 + 4 + 1


def test_a_partition_per_batch_of_symbols():
    options = {"base_url": "x", "symbols": json.dumps([f"S{k}" for k in range(7)]), "batch_size": "3"}
    assert [len(p.symbols) for p in provider.ProviderReader(options).partitions()] == [3, 3, 1]
    assert provider.ProviderReader(options | {"symbols": "[]"}).partitions() == [provider.SymbolBatch([])]
    with pytest.raises(ValueError):
        provider.ProviderReader(options | {"batch_size": "0"})


def test_addresses_equal_those_of_the_fetch_list(spark):
    symbols = ["A B", "é/&", "~a.b-c_d*", "日"]
    rows = spark.createDataFrame([(s,) for s in symbols], "s string").select("s", request_url("https://prices.example/q", "s").alias("url")).collect()
    assert {r.s: r.url for r in rows} == {s: provider.history_url("https://prices.example/q", s) for s in symbols}


def test_the_data_source_lands_replies(spark):
    spark.dataSource.register(provider.PriceProvider)
    # an address that holds its own reply needs no server; what follows # isn't part of it
    source = spark.read.format("price_provider").option("base_url", f"data:application/json,{BODY.replace(' ', '')}#".replace("MonthlyTimeSeries", "Monthly%20Time%20Series"))
    landed = provider.as_landed(source.option("symbols", '["AB", "CD", "EF"]').option("batch_size", 2).load(), "2026-02-01")
    assert landed.rdd.getNumPartitions() == 2
    rows = classify_replies(landed).collect()
    assert {r.symbol for r in rows} == {"AB", "CD", "EF"} and len({r.fetch_id for r in rows}) == 3
    failed = source.option("symbols", '["AB"]').option("tries", 1).option("base_url", "nowhere:x").load().collect()
    assert [(r.symbol, r.payload, r.http_status) for r in failed] == [("AB", None, None)] and "unknown url type" in failed[0].error


def test_a_fetch_list_is_requested_without_holding_thousands_of_replies(spark):
    address = "data:application/json," + urllib.parse.quote(BODY)
    listed = spark.createDataFrame([("AB", address), ("CD", address), ("EF", "nowhere:x")], "symbol string, request_url string")
    landed = provider.fetch_histories(listed, "2026-02-01", max_concurrent=2, requests=provider.Requests(tries=1))
    # Arrow batches would hold up to 10,000 replies in a worker
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "Arrow" not in plan and "Pandas" not in plan
    assert landed.rdd.getNumPartitions() == 2
    rows = {r.symbol: r for r in landed.collect()}
    assert {s: (r.http_status, r.payload) for s, r in rows.items()} == {"AB": (200, BODY), "CD": (200, BODY), "EF": (None, None)}
    assert "unknown url type" in rows["EF"].error and rows["AB"].error is None and str(rows["AB"].process_date) == "2026-02-01"

"""Fetching monthly histories from the market-data provider on executors.

Two ways lead to the same requests.  :class:`PriceProvider` is a data source for a
given list of symbols, with one partition per batch of symbols; :func:`fetch_histories`
takes a fetch list from a table, however long.  Both bound how many requests run at a
time by their number of partitions, and give one reply row per symbol, also for
requests that failed.  Replies should be landed (written) right away: a lazy fetch
would request again on every action and task retry.

The access key is read on the executors from an environment variable and is appended
only to the outgoing request; it never appears in a column, in the plan, or in error
text.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Ship this module's code with the task, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY_SCHEMA = "symbol STRING, fetched_at TIMESTAMP, http_status INT, payload STRING, error STRING"
DEFAULT_KEY_ENV = "MARKETBARS_API_KEY"
#: Statuses that may pass: too many requests, and a server or gateway that is down or overloaded.
PASSING = (429, 500, 502, 503, 504)


@dataclass(frozen=True)
class Requests:
    """How to request: seconds to wait for a reply, tries per symbol, seconds before the second try (doubled for
    each further one), and the environment variable that holds the access key."""

    timeout: float = 30.0
    tries: int = 3
    pause: float = 1.0
    key_env: str = DEFAULT_KEY_ENV

    def fetch(self, symbol: str | None, url: str) -> tuple:
        """A reply row; failures that may pass are tried again, and the last one is reported."""
        key = os.environ.get(self.key_env)
        for turn in range(self.tries):
            if turn:
                time.sleep(self.pause * 2 ** (turn - 1))
            status, body, error = request(url, key, self.timeout)
            if error is None or status is not None and status not in PASSING:
                break
        return symbol, _dt.datetime.now(_dt.timezone.utc), status, body, error


def scrub(text: str, secret: str | None) -> str:
    """``text`` without the access key, in whichever way it is written."""
    for written in {secret, urllib.parse.quote(secret, safe=""), urllib.parse.quote_plus(secret), repr(secret)[1:-1]} if secret else ():
        text = text.replace(written, "***")
    return text


def request(url: str, key: str | None, timeout: float) -> tuple[int | None, str | None, str | None]:
    """One request's HTTP status, body and error text; a body or an error, never both."""
    full = url + ("&apikey=" + urllib.parse.quote(key, safe="") if key else "")
    try:
        with urllib.request.urlopen(full, timeout=timeout) as reply:
            # addresses that hold their own content have no status
            return reply.status or 200, reply.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, scrub(f"HTTP {exc.code}: {exc.reason}", key)
    except (OSError, ValueError, http.client.HTTPException) as exc:  # no connection, a timeout, a broken reply or address
        return None, None, scrub(f"{type(exc).__name__}: {exc}", key)


def history_url(base_url: str, symbol: str) -> str:
    """The request address of a symbol's monthly history."""
    return f"{base_url}?function=TIME_SERIES_MONTHLY&symbol={urllib.parse.quote(symbol, safe='')}"


@dataclass
class SymbolBatch(InputPartition):
    symbols: list[str]


class ProviderReader(DataSourceReader):
    def __init__(self, options: dict):
        number = lambda name, default: type(default)(options.get(name, default))
        self.base_url = options["base_url"]
        self.symbols = list(dict.fromkeys(json.loads(options["symbols"])))
        self.batch = number("batch_size", 50)
        self.requests = Requests(number("timeout", 30.0), number("tries", 3), number("pause", 1.0), options.get("key_env", DEFAULT_KEY_ENV))
        if self.batch < 1 or self.requests.tries < 1:
            raise ValueError("batch_size and tries are at least 1")

    def partitions(self) -> list[SymbolBatch]:
        parts = [SymbolBatch(self.symbols[k : k + self.batch]) for k in range(0, len(self.symbols), self.batch)]
        return parts or [SymbolBatch([])]

    def read(self, partition: SymbolBatch) -> Iterator[tuple]:
        for symbol in partition.symbols:
            yield self.requests.fetch(symbol, history_url(self.base_url, symbol))


class PriceProvider(DataSource):
    """``spark.read.format("price_provider")``: one reply row per symbol.

    Register it once with ``spark.dataSource.register(PriceProvider)``.  Options:
    ``base_url``, ``symbols`` (a JSON list; repeats are fetched once), ``batch_size``
    (symbols in a partition), ``timeout``, ``tries``, ``pause`` and ``key_env`` (see
    :class:`Requests`).
    """

    @classmethod
    def name(cls) -> str:
        return "price_provider"

    def schema(self) -> str:
        return REPLY_SCHEMA

    def reader(self, schema) -> ProviderReader:
        return ProviderReader(self.options)


def fetch_histories(fetch_list: DataFrame, process_date, max_concurrent: int = 8, requests: Requests = Requests()) -> DataFrame:
    """One reply row per listed symbol, stamped with the process date.

    ``fetch_list`` holds ``symbol`` and ``request_url`` (see
    ``operators.tickers.fetch_list``).
    """

    # row by row, not in Arrow batches: those hold thousands of whole replies at a time
    fetch = F.udf(requests.fetch, REPLY_SCHEMA, useArrow=False).asNondeterministic()
    listed = fetch_list.select("symbol", "request_url").repartition(max_concurrent, "symbol")
    return as_landed(listed.select(fetch("symbol", "request_url").alias("reply")).select("reply.*"), process_date)


def as_landed(replies: DataFrame, process_date) -> DataFrame:
    """Reply rows in the layout of landed replies; ``fetch_id`` is a hash of symbol and fetch time."""
    return replies.select(
        F.xxhash64("symbol", "fetched_at").alias("fetch_id"), "symbol", F.lit(process_date).cast("date").alias("process_date"),
        "fetched_at", "http_status", "payload", "error")

"""Properties: bars survive a trip through a reply, and results do not depend
on input order or partitioning."""

from __future__ import annotations

import datetime as dt
import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.sources import payloads as P
from marketbars.plans import daily
from tests.compare import same_rows

SCHEMA = "fetch_id BIGINT, symbol STRING, process_date DATE, fetched_at TIMESTAMP, http_status INT, payload STRING, error STRING"

month_ends = st.dates(dt.date(1995, 1, 1), dt.date(2026, 12, 1)).map(
    lambda d: (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
)
price = st.floats(0.01, 1e6, allow_nan=False).map(lambda x: round(x, 4))
bar = st.tuples(price, price, price, price, st.integers(0, 10**12))
history = st.dictionaries(month_ends, bar, min_size=1, max_size=40)


def _reply(bars: dict, rng: random.Random) -> str:
    """Made-up provider reply: keys shuffled, one key repeated with a stale
    value first, values padded with spaces, member names arbitrary."""
    items = list(bars.items())
    rng.shuffle(items)
    parts = []
    if items:
        d, _ = items[0]
        parts.append(f'"{d}": {{"a": "1", "b": "1", "c": "1", "d": "1", "e": "1"}}')
    for d, (o, h, l, c, v) in items:
        vals = [f" {o} ", str(h), str(l), str(c), f"{v} "]
        names = ["z", "y", "x", "w", "v"]
        parts.append(f'"{d}": {{' + ", ".join(f'"{n}": {json.dumps(x)}' for n, x in zip(names, vals)) + "}")
    return '{"Meta": {}, "Monthly Time Series": {' + ", ".join(parts) + "}}"


@settings(max_examples=4, deadline=None)
@given(st.lists(history, min_size=1, max_size=12), st.integers(0, 2**31))
def test_bars_round_trip_through_replies(spark, histories, seed):
    rng = random.Random(seed)
    t = dt.datetime(2026, 7, 1, 6)
    rows = [(i, f"S{i}", dt.date(2026, 7, 1), t, 200, _reply(h, rng), None) for i, h in enumerate(histories)]
    got = P.payload_bars_typed(P.classify_replies(spark.createDataFrame(rows, SCHEMA))).collect()
    want = [
        (i, f"S{i}", dt.date(2026, 7, 1), d, o, h_, l, c, v)
        for i, h in enumerate(histories)
        for d, (o, h_, l, c, v) in h.items()
    ]
    assert same_rows(got, want, rel=0.0)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    pays = spark.read.parquet(f"{data_dir}/odd/payloads.parquet")
    rows, failed = daily.rebuild_all(pays)
    shuffled = pays.repartition(7).sortWithinPartitions("fetched_at")
    rows2, failed2 = daily.rebuild_all(shuffled.coalesce(3))
    assert same_rows(rows.collect(), rows2.collect())
    assert same_rows(failed.collect(), failed2.collect())

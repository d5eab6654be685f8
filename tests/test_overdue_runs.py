"""The alert for overdue runs gives the same result for any split into batches, and after restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketbars import jobs
from marketbars.operators.runs import resolve_process_dates
from marketbars.sources.payloads import classify_replies
from marketbars.streaming.common import checkpoint_location
from marketbars.streaming.overdue_runs import EVENT, OverdueRuns

HOURS = 12


def overdue(events: list, hours: float) -> set:
    """The same in plain Python, over all events at once."""
    now = max((e[2] for e in events if e[0] == "reply"), default=dt.datetime.min)
    out = set()
    for kind, valid, at, date, run_id, place in events:
        deadline = at + dt.timedelta(hours=hours)
        if kind == "run" and valid and deadline < now:
            if not any(e[0] == "reply" and e[1] and e[3] == date and at <= e[2] <= deadline for e in events):
                out.add((run_id, place, date, deadline))
    return out


@pytest.mark.parametrize("seed", range(2))
def test_any_split_gives_the_same_runs(spark, seed):
    rng = random.Random(seed)
    moment = lambda: dt.datetime(2026, 3, 1) + dt.timedelta(hours=rng.randrange(100))
    date = lambda: dt.date(2026, 3, 1 + rng.randrange(4))
    runs = sorted((("run", rng.random() < 0.9, moment(), date(), k, k % 3) for k in range(60)), key=lambda e: e[2])
    replies = sorted((("reply", rng.random() < 0.5, moment(), date(), None, None) for _ in range(40)), key=lambda e: e[2])
    checkpoint = checkpoint_location(spark)
    a = b = batch = 0
    while a < len(runs) or b < len(replies):  # each kind in time order, one at times far ahead
        x, y = rng.choice([(0, 20), (30, 0), (15, 8), (0, 0)])
        part = runs[a : a + x] + replies[b : b + y]
        a, b = a + x, b + y
        stream = OverdueRuns(spark, checkpoint, HOURS)  # a new process each time
        for _ in range(rng.choice([1, 1, 2])):  # at times the batch is run again, as after a failure
            stream.process_batch(spark.createDataFrame(part, EVENT), batch)
        batch += 1
    got = [tuple(r) for r in stream.result().collect()]
    assert len(got) == len(set(got)) and set(got) == overdue(runs + replies, HOURS) and got
    kept = stream.states[(batch - 1) % 2].read().where("kind = 'reply' AND valid").collect()
    assert all(r.at >= runs[-1][2] for r in kept)


def test_the_alert_over_landed_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    runs = [("run", r.source != "invalid", r.started_at, r.process_date, r.run_id, r.deployment_id)
            for r in resolve_process_dates(spark.read.parquet(f"{folder}/run_requests.parquet")).collect()]
    replies = [("reply", r.status == "ok", r.fetched_at, r.process_date, None, None) for r in classify_replies(spark.read.parquet(f"{folder}/payloads.parquet")).collect()]
    checkpoint = checkpoint_location(spark)
    for _ in range(2):  # the second start finds nothing new
        assert {tuple(r) for r in jobs.overdue_runs_stream(spark, folder, HOURS, checkpoint).collect()} == overdue(runs + replies, HOURS)


def test_hours_are_positive(spark):
    with pytest.raises(ValueError):
        OverdueRuns(spark, "unused", 0)

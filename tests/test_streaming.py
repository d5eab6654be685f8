"""Streaming jobs: batch splits, arrival order, restarts and failed batches
all give the same tables as the batch definitions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketbars.plans import daily
from marketbars.plans.storage import SnapshotTable
from marketbars.operators.fetches import fetch_status_summary
from marketbars.sources.payloads import classify_replies
from marketbars.streaming import fetch_monitor, snapshot_stream
from marketbars.streaming.common import read_replies, run_available
from marketbars.streaming.fetch_monitor import FetchMonitor
from marketbars.streaming.latest_close import LatestCloseStream
from marketbars.streaming.snapshot_stream import SnapshotStream
from tests.compare import same_rows

WAVES = 3


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    """The odd replies split into waves of several files each, in an order
    unrelated to fetch time."""
    pays = spark.read.parquet(f"{data_dir}/odd/payloads.parquet")
    root = tempfile.mkdtemp(prefix="landing-")
    wave = F.pmod(F.xxhash64("fetch_id"), F.lit(WAVES))
    for k in range(WAVES):
        pays.where(wave == k).repartition(2).write.parquet(os.path.join(root, f"wave{k}"))
    return pays, root


def _source(spark, pays, root, waves):
    pattern = os.path.join(root, "wave[" + "".join(str(k) for k in range(waves)) + "]", "*.parquet")
    return read_replies(spark, pattern, pays.schema, max_files_per_trigger=1)


def _batch_snapshots(pays):
    rows, _ = daily.rebuild_all(pays)
    return rows


def test_stream_load_equals_rebuild_and_survives_restarts(spark, landing):
    pays, root = landing
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    table = SnapshotTable.fresh(spark, "s", "typed")
    for k in range(1, WAVES + 1):  # a new object each time, as after a real restart
        run_available(SnapshotStream(spark, table, ckpt).start(_source(spark, pays, root, k)))
    assert same_rows(table.read().collect(), _batch_snapshots(pays).collect())


@pytest.mark.parametrize("module, stream", [
    (snapshot_stream, lambda spark, ckpt: SnapshotStream(spark, SnapshotTable.fresh(spark, "s", "typed"), ckpt)),
    (fetch_monitor, FetchMonitor),
])
def test_one_large_file_is_parsed_by_several_tasks(spark, landing, monkeypatch, module, stream):
    pays, _ = landing
    root, tasks = tempfile.mkdtemp(prefix="landing-"), []
    pays.coalesce(1).write.parquet(f"{root}/all")

    def classify(batch):
        tasks.append(batch.rdd.getNumPartitions())
        return classify_replies(batch)

    monkeypatch.setattr(module, "classify_replies", classify)
    small = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(small, "1k")
    try:
        run_available(stream(spark, tempfile.mkdtemp(prefix="ckpt-")).start(read_replies(spark, f"{root}/all/*.parquet", pays.schema)))
    finally:
        spark.conf.unset(small)
    assert len(tasks) == 1 and tasks[0] > 1


def test_failed_batch_rerun_writes_its_dates_once(spark, landing):
    pays, root = landing
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    table = SnapshotTable.fresh(spark, "s", "typed")
    stream = SnapshotStream(spark, table, ckpt)
    real = stream.process_batch
    failed = []

    def flaky(batch, batch_id):
        real(batch, batch_id)
        if batch_id == 2 and not failed:
            failed.append(batch_id)
            raise RuntimeError("simulated loss after the write")  # made up for the test

    stream.process_batch = flaky
    with pytest.raises(Exception):
        run_available(stream.start(_source(spark, pays, root, WAVES)))
    run_available(stream.start(_source(spark, pays, root, WAVES)))
    assert failed == [2]
    assert same_rows(table.read().collect(), _batch_snapshots(pays).collect())


def test_fetch_monitor_equals_batch_summary(spark, landing):
    pays, root = landing
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    for k in (1, WAVES):
        run_available(FetchMonitor(spark, ckpt).start(_source(spark, pays, root, k)))
    monitor = FetchMonitor(spark, ckpt)
    want = fetch_status_summary(classify_replies(pays))
    assert same_rows(monitor.result().collect(), want.collect())


def test_latest_close_keeps_newest_fetch(spark, landing):
    pays, root = landing
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    for k in (1, WAVES):
        run_available(LatestCloseStream(spark, ckpt).start(_source(spark, pays, root, k)))
    stream = LatestCloseStream(spark, ckpt)
    c = classify_replies(pays).where((F.col("status") == "ok") & (F.size("bars") > 0))
    newest = c.groupBy("symbol").agg(F.max_by(F.struct("fetch_id", "process_date", "bars"), F.struct("fetched_at", "fetch_id")).alias("r"))
    want = newest.select(
        "symbol", "r.fetch_id", "r.process_date",
        F.element_at("r.bars", -1)["date_from"], F.element_at("r.bars", -1)["close"],
    )
    assert same_rows(stream.result().collect(), want.collect())

"""Physical-plan checks: pruning, pushdown and shuffle counts."""

from __future__ import annotations

import datetime as dt

from marketbars.plans.storage import SnapshotTable
from marketbars.operators.series import latest_per_snapshot, latest_values_report
from marketbars.sources.warehouse import TYPED_SCHEMA, typed_for_date, typed_scan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reading_one_date_prunes_to_its_partition(spark):
    table = SnapshotTable.fresh(spark, "plan", "typed")
    rows = [("A", dt.date(2020, 1, 31), 1.0, 1.0, 1.0, 1.0, 1, None, dt.date(2026, 7, d)) for d in (1, 2, 3)]
    table.append(spark.createDataFrame(rows, TYPED_SCHEMA))
    plan = _plan(table.read_date(dt.date(2026, 7, 2)))
    assert "PartitionFilters: [isnotnull(process_date" in plan
    assert table.read_date(dt.date(2026, 7, 2)).count() == 1


def test_date_filter_reaches_the_parquet_scan(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/snapshot_rows.parquet")
    plan = _plan(typed_for_date(rows, dt.date(2026, 12, 1)))
    assert "PushedFilters: [IsNotNull(process_date), EqualTo(process_date,2026-12-01)" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/snapshot_rows.parquet")
    plan = _plan(latest_values_report(rows))
    assert "ReadSchema: struct<date_from:string,close:string,monthly_variation:string,symbol:string>" in plan


def test_latest_per_snapshot_picks_newest_bars_before_removing_repeats(spark, data_dir):
    typed = typed_scan(spark.read.parquet(f"{data_dir}/sf0.001/snapshot_rows.parquet"))
    plan = latest_per_snapshot(typed)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
    assert plan.startswith("Aggregate [") and plan.index("Join LeftSemi") > 0

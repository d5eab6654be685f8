"""Approximate monitoring jobs stay within their stated error."""

from __future__ import annotations

import pandas as pd
import pytest

from marketbars import jobs
from tests.compare import duckdb_rows
from marketbars.reference_sql import SNAPSHOT_TYPED_SCAN_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_symbol_estimate_within_five_percent(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = {r.process_date: r.approx_symbols for r in jobs.approx_symbols_per_date(spark, tables).collect()}
    exact = dict(duckdb_rows(
        tables, "SELECT process_date, count(DISTINCT symbol) FROM snapshot_rows WHERE process_date IS NOT NULL GROUP BY 1"
    ))
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n, d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentile_ranks_within_one_percent(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = jobs.variation_quantiles(spark, tables).collect()
    typed = pd.DataFrame(
        duckdb_rows(tables, f"SELECT process_date, monthly_variation FROM ({SNAPSHOT_TYPED_SCAN_SQL}) t"
                            " WHERE monthly_variation IS NOT NULL"),
        columns=["d", "v"],
    )
    assert {r.process_date for r in got} == set(typed.d)
    for r in got:
        values = sorted(typed.v[typed.d == r.process_date])
        n = len(values)
        for q, value in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks, (r.process_date, q)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1e-9, (r.process_date, q)

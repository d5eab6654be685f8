"""Each job with a reference statement in DuckDB returns the same rows."""

from __future__ import annotations

import pytest

from marketbars import jobs
from marketbars.reference_sql import REFERENCE_SQL
from tests.compare import duckdb_rows, same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    got = getattr(jobs, name)(spark, tables).collect()
    want = duckdb_rows(tables, REFERENCE_SQL[name])
    assert same_rows(got, want), name

"""Guards of the JDBC append that hold without a database."""

from __future__ import annotations

import datetime as dt

import pytest

from marketbars.plans import jdbc
from marketbars.sources.warehouse import TEXT_SCHEMA


def test_unsafe_table_name_is_refused_before_anything_runs(spark):
    rows = spark.createDataFrame([], TEXT_SCHEMA)
    with pytest.raises(ValueError, match="table must be"):
        jdbc.append_date(rows, "jdbc:none://x", "t; DROP TABLE t", dt.date(2026, 7, 1), {})


def test_error_text_is_scrubbed_of_credentials():
    # Made-up credentials for the test.
    props = {"user": "loader", "password": "s3cr3t-pass"}
    text = jdbc._scrub("login failed for loader with s3cr3t-pass", props)
    assert "s3cr3t-pass" not in text and "***" in text


def test_empty_load_is_refused_before_the_connection(spark):
    rows = spark.createDataFrame([], TEXT_SCHEMA)
    from marketbars.plans.storage import EmptyLoadError

    with pytest.raises(EmptyLoadError):
        jdbc.append_date(rows, "jdbc:none://x", "warehouse.snapshots", dt.date(2026, 7, 1), {})

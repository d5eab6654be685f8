"""Readers of the stored tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICKERS = "tickers"
PAYLOADS = "payloads"
SNAPSHOT_ROWS = "snapshot_rows"
RUN_REQUESTS = "run_requests"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan ``<tables_dir>/<name>.parquet``; filters and column
    selections applied later are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching ``<name>.parquet`` whether it is one file or a
    folder of files; file-stream sources need a pattern or a folder."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"

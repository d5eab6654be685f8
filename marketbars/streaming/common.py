"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketbars.session import ensure_checkpoint_dir, unique_name


def read_replies(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed replies as a stream from a folder or path pattern of Parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def spread(batch: DataFrame) -> DataFrame:
    """A micro-batch dealt evenly to all cores; a few large files would be parsed by as few tasks."""
    return batch.hint("rebalance")


def checkpoint_location(spark: SparkSession, name: str | None = None) -> str:
    """A stream checkpoint folder inside the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/streams/{name or unique_name('stream')}"


def kept_beside(checkpoint: str, name: str) -> str:
    """The folder for a stream's own tables: it belongs to the checkpoint, so a
    restart with the same checkpoint finds what earlier runs wrote."""
    return f"{checkpoint.rstrip('/')}_tables/{name}"


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

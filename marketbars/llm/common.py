"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.session import ensure_checkpoint_dir, unique_name


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder named by ``spark.checkpoint.dir``."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{unique_name(name)}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Spark removes a query's shuffle files when it ends, not when the driver next collects its garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work,
    nothing is computed twice and the shuffles behind ``df`` take no more disk.
    """
    path = work_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_ids(rows: DataFrame, ids: DataFrame, classes: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``doc_id`` may be in ``ids``, and those whose ``doc_id`` surely isn't; null ids are in neither.

    Only the first kind needs a join with ``ids``, so the texts of the others are not
    shuffled.  Ids are told apart by hash class, of which there are ``classes`` at
    most, however many ids there are.
    """
    of_id = F.pmod(F.xxhash64("doc_id"), F.lit(classes)).alias("id_class")
    held = F.broadcast(ids.select(of_id).distinct())
    known = rows.where("doc_id IS NOT NULL").select("*", of_id)
    return tuple(known.join(held, "id_class", how).select(rows.columns) for how in ("left_semi", "left_anti"))


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` (null becomes empty) and the columns in ``more``."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def in_pieces(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows`` rows.

    Spark sends up to 10,000 rows at once; what a task makes of whole texts then
    takes the memory of one piece.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def table(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of ``columns`` in the order and types of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in schema], schema=schema)


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's file: ``path``, or ``name`` in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def keep_texts(docs: DataFrame, keep: Callable[[str], bool]) -> DataFrame:
    """The rows of ``docs`` whose text (null counts as empty) ``keep`` accepts, with all their columns."""
    column = docs.columns.index("text")

    def choose(batches):
        for batch in in_pieces(batches):
            yield batch.filter(pa.array([keep(t or "") for t in batch.column(column).to_pylist()], pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)

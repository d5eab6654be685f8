"""The snapshot table: a catalog table partitioned by process date.

One partition holds one full copy of every symbol's history for that date,
so replacing, deleting or expiring a date touches one folder and a read of
one date prunes to it.  Statements go through Spark SQL DDL/DML; Spark
itself removes the files of a dropped or overwritten partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions import iso_date_literal
from marketbars.session import ensure_checkpoint_dir, unique_name
from marketbars.sources.warehouse import TEXT_COLUMNS, TEXT_SCHEMA, TYPED_COLUMNS, TYPED_SCHEMA

WORK_DATABASE = "marketbars_work"


class EmptyLoadError(RuntimeError):
    """A load produced no rows; the table was left unchanged."""


def work_database(spark: SparkSession) -> str:
    """A database located in the shared checkpoint folder, for working tables."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE} LOCATION '{root}/{WORK_DATABASE}'")
    return WORK_DATABASE


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage, so a
    lost executor re-reads the staged files instead of recomputing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged_nonempty(df: DataFrame, what: str) -> DataFrame:
    """Stage a load and refuse it when empty, before any table is touched."""
    staged = stage(df)
    if staged.isEmpty():
        raise EmptyLoadError(f"{what}: the load has no rows; the table is unchanged")
    return staged


class SnapshotTable:
    """A snapshot table in the typed or in the text layout.

    The typed layout is partitioned by its process date.  The text layout keeps
    that column as data, since a partition value can't tell an empty text from
    NULL, and is partitioned by ``date_key``: "d" and the text, or NULL.  With a
    ``location`` the table's files stand there and are found again by a later
    session.
    """

    def __init__(self, spark: SparkSession, name: str, layout: str = "typed", location: str | None = None):
        if layout not in ("typed", "text"):
            raise ValueError("layout is 'typed' or 'text'")
        self.spark = spark
        self.name = name
        self.layout = layout
        self.location = location
        self.partition = "process_date" if layout == "typed" else "date_key"
        self.columns = TYPED_COLUMNS if layout == "typed" else TEXT_COLUMNS
        self.schema = TYPED_SCHEMA if layout == "typed" else TEXT_SCHEMA

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str, layout: str = "typed") -> "SnapshotTable":
        """A new, empty working table in the shared folder."""
        table = cls(spark, f"{work_database(spark)}.{unique_name(prefix)}", layout)
        table.ensure()
        return table

    def ensure(self) -> "SnapshotTable":
        """Create the table if it is missing."""
        key = "" if self.layout == "typed" else ", date_key STRING"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema}{key}) "
            # Overwrites replace only the partitions they write.
            "USING parquet OPTIONS ('partitionOverwriteMode' 'dynamic') "
            f"PARTITIONED BY ({self.partition})" + (f" LOCATION '{self.location}'" if self.location else "")
        )
        if self.location and stored_rows(self.spark, self.location, self.schema) is not None:
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.columns)

    def read_date(self, process_date) -> DataFrame:
        value = iso_date_literal(process_date)
        key = F.lit(value).cast("date") if self.layout == "typed" else F.lit(f"d{value}")
        return self.spark.table(self.name).where(F.col(self.partition) == key).select(*self.columns)

    def _key(self) -> Column:
        return F.col("process_date") if self.layout == "typed" else F.concat(F.lit("d"), "process_date").alias("date_key")

    def _ordered(self, df: DataFrame) -> DataFrame:
        # The table's own column order, partition last.  The rebalance hint
        # clusters rows by date so each date is written as few files, while
        # adaptive execution splits a large date over many tasks; sorted files
        # let reads of one symbol or a range of bar dates skip row groups.
        rows = df.select(*self._data(), self._key()).hint("rebalance", self.partition)
        return rows.sortWithinPartitions(self.partition, "symbol", "date_from")

    def _data(self) -> list[str]:
        return [c for c in self.columns if c != self.partition]

    def append(self, df: DataFrame) -> None:
        self._ordered(df).write.insertInto(self.name, overwrite=False)

    def overwrite_dates(self, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``; others stay."""
        self._ordered(df).write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)

    def replace_date(self, df: DataFrame, process_date, is_staged: bool = False) -> None:
        """Replace one date's partition with ``df`` (every row stamped with
        that date), refusing an empty load.  A rerun replaces, never adds.
        Rows from :func:`staged_nonempty` needn't be staged again."""
        value = iso_date_literal(process_date)
        staged = df if is_staged else staged_nonempty(df, f"{self.name} {value}")
        bad = staged.where(F.col("process_date").cast("string") != F.lit(value)).limit(1)
        if not bad.isEmpty():
            raise ValueError(f"rows for another process date in the load of {value}")
        view, data = unique_name("load"), self._data()
        staged.select(*data).hint("rebalance").sortWithinPartitions("symbol", "date_from").createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name} PARTITION ({self.partition} = '{self._stored(value)}') "
                f"SELECT {', '.join(data)} FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def delete_date(self, process_date) -> None:
        """Drop one date's partition; other dates keep their rows."""
        value = iso_date_literal(process_date)
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({self.partition} = '{self._stored(value)}')")

    def _stored(self, value: str) -> str:
        """The partition value of a process date."""
        return value if self.layout == "typed" else f"d{value}"

    def partition_values(self) -> list[str | None]:
        """Stored process_date partition values (NULL as None)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        out = []
        for r in rows:
            value = r[0].split("=", 1)[1]
            named = None if value == "__HIVE_DEFAULT_PARTITION__" else _unescape(value)
            out.append(named if self.layout == "typed" or named is None else named[1:])
        return out

    def drop_partition_values(self, values: list[str | None]) -> None:
        """Drop partitions by stored value (None: the NULL partition)."""
        for value in values:
            spec = "__HIVE_DEFAULT_PARTITION__" if value is None else self._stored(value)
            spec = spec.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({self.partition} = '{spec}')")

    def overwrite_all(self, df: DataFrame) -> None:
        """Replace the whole table's contents with a staged copy of ``df``:
        dates present in ``df`` are overwritten, the others dropped."""
        staged = stage(df)
        keep = {r[0] for r in staged.select(F.col("process_date").cast("string")).distinct().collect()}
        self.overwrite_dates(staged)
        self.drop_partition_values([v for v in self.partition_values() if v not in keep])


def _unescape(value: str) -> str:
    from urllib.parse import unquote

    return unquote(value)


def stored_rows(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet files in ``path``, or None if there is no such folder yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class PartitionedFolder:
    """Parquet files for stream bookkeeping, in a folder that outlives the process.

    An overwrite replaces only the partitions it writes, so rewriting a
    micro-batch after a failure replaces that batch's own files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: list[str]):
        self.spark, self.path, self.partition_by = spark, path, partition_by
        self.schema = spark.createDataFrame([], schema).schema

    def overwrite(self, df: DataFrame) -> None:
        """Write ``df``, each partition in few files."""
        rows = df.select(*self.schema.fieldNames()).hint("rebalance", *self.partition_by)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by).parquet(self.path)

    def read(self) -> DataFrame:
        """Everything written so far, also by earlier runs; no rows if there is nothing yet."""
        rows = stored_rows(self.spark, self.path, self.schema)
        return self.spark.createDataFrame([], self.schema) if rows is None else rows.select(*self.schema.fieldNames())


def save_result(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a new table in the working database and read it back."""
    name = f"{work_database(df.sparkSession)}.{unique_name(prefix)}"
    df.write.saveAsTable(name)
    return df.sparkSession.table(name)


def save_side_output(df: DataFrame, prefix: str) -> str:
    """Write a side output (a quarantine, a list of failed symbols) to its table
    in the working database, replacing what this application wrote there before."""
    owner = "".join(c if c.isalnum() else "_" for c in df.sparkSession.sparkContext.applicationId)
    name = f"{work_database(df.sparkSession)}.{prefix}_{owner}"
    df.write.mode("overwrite").saveAsTable(name)
    return name


def store_clustered(rows: DataFrame, name: str) -> DataFrame:
    """Keep text rows in table ``name``, created if missing, by symbol and bar date.

    Rows are dealt out by ranges of both columns, so one symbol's rows lie
    together, a very large symbol spans several files, and reads of a symbol or
    a span of dates skip the rest.  A rerun replaces the rows.
    """
    spark = rows.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TEXT_SCHEMA}) USING parquet")
    ordered = rows.select(*TEXT_COLUMNS).repartitionByRange("symbol", "date_from").sortWithinPartitions("symbol", "date_from")
    ordered.write.insertInto(name, overwrite=True)
    return spark.table(name)


def store_bucketed(rows: DataFrame, name: str, buckets: int = 64) -> DataFrame:
    """Keep a typed snapshot in table ``name``, in ``buckets`` by symbol and sorted in each file.

    Joins and aggregations on symbol then need no shuffle, and joins of two tables
    with the same number of buckets none on either side.  Rows are dealt to writers
    by symbol, so a bucket has few files; adaptive execution lets several writers
    share a symbol with very many rows.  A reader still takes a bucket as a whole, so
    choose ``buckets`` for the largest symbol's rows.  A rerun replaces the table.
    """
    dealt = rows.select(*TYPED_COLUMNS).hint("rebalance", "symbol")
    dealt.write.bucketBy(buckets, "symbol").sortBy("symbol", "date_from").mode("overwrite").saveAsTable(name)
    return rows.sparkSession.table(name)

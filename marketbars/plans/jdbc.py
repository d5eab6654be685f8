"""Appending one date's load to a relational warehouse table over JDBC.

The rows are laid out and width-checked first (a value longer than its
declared column fails before anything is written), staged, and refused when
empty.  Then the rows of that date are deleted through one JDBC connection
with the date as a bound parameter, and the staged rows are appended by
Spark's JDBC writer, matched to the table's columns by name.

Credentials travel only in the connection properties: they are not in any
row, Spark redacts them from plans, and error text is scrubbed of them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions import iso_date_literal
from marketbars.plans.storage import staged_nonempty
from marketbars.sources.warehouse import TEXT_COLUMNS

_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


class WarehouseError(RuntimeError):
    """A warehouse statement failed; the message holds no credentials."""


def _scrub(text: str, properties: dict) -> str:
    for key, value in properties.items():
        if value and re.search("password|secret|token|key", key, re.I):
            text = text.replace(value, "***")
    return text


def _delete_date(spark: SparkSession, url: str, table: str, value: str, properties: dict) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE process_date = ?")
        stmt.setString(1, value)
        stmt.executeUpdate()
        conn.commit()
    finally:
        conn.close()


def append_date(
    text_rows: DataFrame,
    url: str,
    table: str,
    process_date,
    properties: dict,
    batch_size: int = 1000,
    max_connections: int = 8,
) -> DataFrame:
    """Replace date P's rows of table T with ``text_rows`` (nine text columns)
    and return T's rows of P read back."""
    if not _TABLE_NAME.match(table):
        raise ValueError("table must be a plain or schema-qualified name")
    spark = text_rows.sparkSession
    value = iso_date_literal(process_date)
    staged = staged_nonempty(text_rows.select(*TEXT_COLUMNS), f"{table} {value}")
    try:
        _delete_date(spark, url, table, value, properties)
        (
            staged.coalesce(max_connections).write.format("jdbc")
            .option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
            .options(**properties).mode("append").save()
        )
    except Exception as exc:
        raise WarehouseError(_scrub(str(exc), properties)) from None
    return (
        spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties).load()
        .where(F.col("process_date") == F.lit(value))
        .select(*TEXT_COLUMNS)
    )

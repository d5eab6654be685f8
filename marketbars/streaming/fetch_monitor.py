"""Streaming fetch monitor: running reply and symbol counts per date and status.

Distinct counts cannot be kept by a streaming aggregation, so each
micro-batch writes its (process_date, status, symbol) reply counts to a table
partitioned by (process_date, batch_id) -- idempotent when a batch is rerun
-- and then recomputes the totals of just the dates it touched, replacing
those date partitions of the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.plans.storage import PartitionedFolder
from marketbars.sources.payloads import classify_replies
from marketbars.streaming.common import kept_beside, spread


COUNTS = "status STRING, symbol STRING, replies BIGINT, process_date DATE, batch_id BIGINT"
TOTALS = "process_date DATE, status STRING, replies BIGINT, symbols BIGINT"


class FetchMonitor:
    """Counts landed replies; both tables stand beside ``checkpoint`` and outlive the process."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.checkpoint = checkpoint
        self.counts = PartitionedFolder(spark, kept_beside(checkpoint, "counts"), COUNTS, ["process_date", "batch_id"])
        self.totals = PartitionedFolder(spark, kept_beside(checkpoint, "totals"), TOTALS, ["process_date"])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = (
            classify_replies(spread(batch))
            .groupBy("process_date", "status", "symbol")
            .agg(F.count(F.lit(1)).cast("bigint").alias("replies"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        self.counts.overwrite(counts)
        mine = self.counts.read().where(F.col("batch_id") == F.lit(batch_id))
        dates = [r[0] for r in mine.select("process_date").distinct().collect()]
        if not dates:
            return
        per_symbol = (
            self.counts.read().where(F.col("process_date").isin(dates))
            .groupBy("process_date", "status", "symbol").agg(F.sum("replies").alias("replies"))
        )
        totals = per_symbol.groupBy("process_date", "status").agg(
            F.sum("replies").cast("bigint").alias("replies"),
            F.count("symbol").cast("bigint").alias("symbols"),
        )
        self.totals.overwrite(totals)

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self.process_batch)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def result(self) -> DataFrame:
        return self.totals.read()

"""Streaming latest close: each symbol's newest ok reply and its last bar.

A stateful streaming aggregation keyed by symbol keeps, in the query's
checkpointed state store, the reply with the greatest (fetched_at, fetch_id)
seen so far.  In update mode every batch emits only the symbols whose value
changed; the emits are appended to a table partitioned by batch id (a rerun
batch replaces its own partition) and the current view is each symbol's
latest emit.  A reply that arrives later but was fetched earlier loses the
``max_by`` and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.plans.storage import PartitionedFolder
from marketbars.sources.payloads import OK, classify_replies
from marketbars.streaming.common import kept_beside


EMITS = "symbol STRING, fetch_id BIGINT, process_date DATE, last_date_from DATE, last_close DOUBLE, batch_id BIGINT"


def latest_close_updates(source: DataFrame) -> DataFrame:
    """The streaming aggregation: per symbol, its newest ok reply's last bar."""
    last = F.element_at("bars", -1)
    replies = classify_replies(source).where(
        (F.col("status") == OK) & (F.size("bars") > 0)
    ).select(
        "symbol", "fetch_id", "process_date", "fetched_at",
        last["date_from"].alias("last_date_from"), last["close"].alias("last_close"),
    )
    newest = F.max_by(
        F.struct("fetch_id", "process_date", "last_date_from", "last_close"),
        F.struct("fetched_at", "fetch_id"),
    )
    return replies.groupBy("symbol").agg(newest.alias("_v")).select("symbol", "_v.*")


class LatestCloseStream:
    """Keeps the changes of each batch beside ``checkpoint``, where they outlive the process."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.checkpoint = checkpoint
        self.emits = PartitionedFolder(spark, kept_beside(checkpoint, "latest_close"), EMITS, ["batch_id"])

    def process_batch(self, changed: DataFrame, batch_id: int) -> None:
        self.emits.overwrite(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (
            latest_close_updates(source).writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint).foreachBatch(self.process_batch)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def result(self) -> DataFrame:
        v = F.max_by(F.struct("fetch_id", "process_date", "last_date_from", "last_close"), "batch_id")
        return self.emits.read().groupBy("symbol").agg(v.alias("_v")).select("symbol", "_v.*")

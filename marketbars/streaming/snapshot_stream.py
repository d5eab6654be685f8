"""Incremental snapshot load from a stream of landed replies.

Each micro-batch
1. parses its replies and keeps the ok ones (symbol, fetch time, bars);
2. writes them to a landed-replies table partitioned by
   (process_date, batch_id) -- a rerun of the same batch replaces its own
   partitions, so a batch retried after a failure lands once;
3. rebuilds every process date the batch touched from *all* landed ok
   replies of that date (each symbol's newest one), and overwrites just
   those date partitions of the snapshot table.

Replies of one date arriving in different batches therefore all count, a
late reply wins only if it is the newest, and no symbol that arrived in an
earlier batch is erased.  The query's checkpoint records consumed files, so
a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.plans.daily import SNAPSHOT_KEY
from marketbars.plans.storage import PartitionedFolder, SnapshotTable
from marketbars.sources.payloads import OK, newest_ok_reply
from marketbars.sources.payloads import typed_replies as classify_replies
from marketbars.sources.warehouse import TYPED_COLUMNS
from marketbars.streaming.common import kept_beside, spread


LANDED = (
    "symbol STRING, fetched_at TIMESTAMP, fetch_id BIGINT, status STRING, bars ARRAY<STRUCT<date_from: DATE, open: DOUBLE, "
    "high: DOUBLE, low: DOUBLE, close: DOUBLE, volume: BIGINT, monthly_variation: DOUBLE>>, process_date DATE, batch_id BIGINT"
)


class SnapshotStream:
    """Keeps a typed snapshot table current from a stream of replies.

    The landed replies stand beside ``checkpoint``, so a new object with the
    same checkpoint, in another process too, goes on where the last one stopped.
    """

    def __init__(self, spark: SparkSession, table: SnapshotTable, checkpoint: str):
        self.spark, self.table, self.checkpoint = spark, table, checkpoint
        self.landed = PartitionedFolder(spark, kept_beside(checkpoint, "landed"), LANDED, ["process_date", "batch_id"])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        ok = (
            classify_replies(spread(batch))
            .where(F.col("status") == OK)
            .select("process_date", "symbol", "fetched_at", "fetch_id", "status", "bars")
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        # The landed table is this batch's materialisation: later steps read
        # it back instead of recomputing the parse.
        self.landed.overwrite(ok)
        mine = self.landed.read().where(F.col("batch_id") == F.lit(batch_id))
        dates = [r[0] for r in mine.select("process_date").distinct().collect()]
        if not dates:
            return
        replies = self.landed.read().where(F.col("process_date").isin(dates)).drop("batch_id")
        chosen = newest_ok_reply(replies, SNAPSHOT_KEY)
        rows = chosen.select("process_date", "symbol", F.inline("bars")).select(*TYPED_COLUMNS)
        self.table.overwrite_dates(rows)

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self.process_batch)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

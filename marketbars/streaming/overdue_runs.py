"""Streaming alert: runs for whose process date no valid reply landed in time.

Run requests and replies come as one stream of events, each kind in time order, but
either may be ahead of the other.  The stream keeps only what can still matter: runs that are
neither served nor overdue, and valid replies that landed no earlier than the newest
known run started, since a later run may still be served by them.  A run is overdue once
a reply that landed after its deadline has been seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators.runs import INVALID, resolve_process_dates
from marketbars.plans.storage import PartitionedFolder
from marketbars.sources.payloads import OK, classify_replies
from marketbars.streaming.common import kept_beside

RUN, REPLY = "run", "reply"
#: ``valid`` tells runs with a process date and ok replies from the others, which only show how far their stream is.
EVENT = "kind STRING, valid BOOLEAN, at TIMESTAMP, process_date DATE, run_id BIGINT, deployment_id BIGINT"
OVERDUE = "run_id BIGINT, deployment_id BIGINT, process_date DATE, deadline TIMESTAMP, batch_id BIGINT"


def events(runs: DataFrame, replies: DataFrame) -> DataFrame:
    """Run requests and landed replies, both tables or both streams, as events."""
    asked = resolve_process_dates(runs).select(
        F.lit(RUN).alias("kind"), (F.col("source") != INVALID).alias("valid"), F.col("started_at").alias("at"), "process_date", "run_id", "deployment_id")
    none = F.lit(None).cast("bigint")
    landed = classify_replies(replies).select(
        F.lit(REPLY).alias("kind"), (F.col("status") == OK).alias("valid"), F.col("fetched_at").alias("at"), "process_date",
        none.alias("run_id"), none.alias("deployment_id"))
    return asked.unionByName(landed)


class OverdueRuns:
    """Finds overdue runs; its state and results stand beside ``checkpoint`` and outlive the process.

    The state after a batch is written beside the state before it, which the next
    batch replaces.  A batch that is run again after a failure thus starts from the same
    state and replaces its own results, so no run is lost or repeated.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, hours: float):
        if hours <= 0:
            raise ValueError("hours is above 0")
        self.spark, self.checkpoint, self.seconds = spark, checkpoint, round(hours * 3600)
        self.states = [PartitionedFolder(spark, kept_beside(checkpoint, f"open_{k}"), f"{EVENT}, after_batch BIGINT, part INT", ["part"]) for k in (0, 1)]
        self.overdue = PartitionedFolder(spark, kept_beside(checkpoint, "overdue"), OVERDUE, ["batch_id"])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        state = self.states[(batch_id + 1) % 2].read().where(F.col("after_batch") == batch_id - 1)
        known = state.drop("after_batch", "part").unionByName(batch).persist()
        try:
            self._judge(known, batch_id)
        finally:
            known.unpersist()

    def _judge(self, known: DataFrame, batch_id: int) -> None:
        newest = known.groupBy("kind").agg(F.max("at").alias("at"))
        seen = {r.kind: F.lit(r.at) for r in newest.collect()}
        if not seen:
            return
        reached = lambda kind, at: at >= seen[kind] if kind in seen else F.lit(True)
        from_then = Window.partitionBy("process_date").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
        next_reply = F.min(F.when((F.col("kind") == REPLY) & F.col("valid"), F.col("at"))).over(from_then)
        judged = known.where("valid").withColumns({"deadline": F.col("at") + F.make_dt_interval(secs=F.lit(self.seconds)), "next_reply": next_reply})
        waiting = judged.where((F.col("kind") == RUN) & F.coalesce(F.col("next_reply") > F.col("deadline"), F.lit(True)))
        still_open = reached(REPLY, F.col("deadline"))
        useful = known.where((F.col("kind") == REPLY) & F.col("valid") & reached(RUN, F.col("at"))).dropDuplicates(["process_date", "at"])
        clocks = newest.select("kind", F.lit(False).alias("valid"), "at")
        after = waiting.where(still_open).drop("deadline", "next_reply").unionByName(useful).unionByName(clocks, allowMissingColumns=True)
        number = F.lit(batch_id).cast("bigint")
        self.overdue.overwrite(waiting.where(~still_open).select("run_id", "deployment_id", "process_date", "deadline", number.alias("batch_id")))
        self.states[batch_id % 2].overwrite(after.select("*", number.alias("after_batch"), F.lit(0).alias("part")))

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self.process_batch)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def result(self) -> DataFrame:
        """The runs found overdue so far."""
        return self.overdue.read().drop("batch_id")

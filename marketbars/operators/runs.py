"""Run requests: the process date each run loads, and which run stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import json_object, parse_iso_date, strip_ws, utc_date

DEFAULT = "default"
OVERRIDE = "override"
INVALID = "invalid"


def resolve_process_dates(runs: DataFrame) -> DataFrame:
    """Each run's process date: a valid ``process_date`` in its JSON
    configuration, else the UTC day the run started.

    A configuration that is not a JSON object, or a ``process_date`` that is
    not a string holding a YYYY-MM-DD date, makes the run invalid.
    """
    conf = F.col("conf")
    parsed = json_object(conf, "STRUCT<process_date: STRING>")
    member = F.from_json(conf, "STRUCT<process_date: VARIANT>").getField("process_date")
    text = F.when(F.schema_of_variant(member) == "STRING", F.variant_get(member, "$", "string"))
    given = parse_iso_date(strip_ws(text))
    source = (
        F.when(conf.isNull(), F.lit(DEFAULT))
        .when(parsed.isNull(), F.lit(INVALID))
        .when(parsed["process_date"].isNull(), F.lit(DEFAULT))
        .when(given.isNull(), F.lit(INVALID))
        .otherwise(F.lit(OVERRIDE))
    )
    out = runs.select("run_id", "deployment_id", "started_at", source.alias("source"), given.alias("_given"))
    date = (
        F.when(F.col("source") == DEFAULT, utc_date("started_at"))
        .when(F.col("source") == OVERRIDE, F.col("_given"))
    )
    return out.select("run_id", "deployment_id", "started_at", date.alias("process_date"), "source")


def effective_runs(resolved: DataFrame) -> DataFrame:
    """Per (deployment_id, process_date), the last-started valid run."""
    return (
        resolved.where(F.col("source") != INVALID)
        .groupBy("deployment_id", "process_date")
        .agg(
            F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"),
            F.count(F.lit(1)).cast("bigint").alias("runs"),
        )
        .select("deployment_id", "process_date", "run_id", "runs", (F.col("runs") - 1).alias("reruns"))
    )


def in_force(resolved: DataFrame) -> DataFrame:
    """Valid runs with ``until``, the start of the next run of the same installation and process date.

    Of runs that started together, only the one with the largest id is ever in force.
    """
    following = Window.partitionBy("deployment_id", "process_date").orderBy("started_at", "run_id")
    return resolved.where(F.col("source") != INVALID).select("run_id", "process_date", "started_at", F.lead("started_at").over(following).alias("until"))


def _since(runs: DataFrame, replies: DataFrame) -> DataFrame:
    """What landed from each run's start on: replies, symbols seen and symbols loaded.

    A symbol counts from a moment on if its last reply landed then or later, so one
    running count over time answers every run, and no run meets single replies.  Time
    is cut into minutes: each is counted in itself, and the sums of later minutes are
    carried over, so no task holds a whole process date.
    """
    counts = ["replies", "symbols", "loaded_symbols"]
    zero = F.lit(0).cast("bigint")
    one = lambda which: [(F.lit(1).cast("bigint") if c == which else zero).alias(c) for c in counts]
    last = replies.groupBy("process_date", "symbol").agg(F.max("fetched_at").alias("seen"), F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("loaded"))
    no_run = F.lit(None).cast("bigint").alias("run_id")
    events = [replies.select("process_date", F.col("fetched_at").alias("at"), no_run, *one("replies")),
              last.select("process_date", F.col("seen").alias("at"), no_run, *one("symbols")),
              last.where("loaded IS NOT NULL").select("process_date", F.col("loaded").alias("at"), no_run, *one("loaded_symbols"))]
    asked = runs.select("process_date", F.col("started_at").alias("at"), "run_id", *one(None))
    timeline = events[0].unionByName(events[1]).unionByName(events[2]).unionByName(asked).withColumn("minute", F.date_trunc("minute", "at"))
    from_now = Window.partitionBy("process_date", "minute").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("process_date").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    totals = timeline.groupBy("process_date", "minute").agg(*(F.sum(c).alias(c) for c in counts))
    carried = totals.select("process_date", "minute", *(F.coalesce(F.sum(c).over(later), zero).alias(f"later_{c}") for c in counts))
    own = timeline.select("process_date", "minute", "run_id", *(F.sum(c).over(from_now).alias(c) for c in counts)).where("run_id IS NOT NULL")
    return own.join(carried, ["process_date", "minute"]).select("run_id", *((F.col(c) + F.col(f"later_{c}")).alias(c) for c in counts))


def _between(runs: DataFrame, replies: DataFrame) -> DataFrame:
    """What landed from each run's start until it was replaced, as :func:`_since` gives it.

    Runs meet the replies of the hours in which they were in force.
    """
    landed = replies.groupBy("process_date").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    hour = lambda at: F.date_trunc("hour", at)
    spans = runs.join(landed, "process_date").withColumns({"a": F.greatest("started_at", "first"), "b": F.least("until", "last")}).where("a <= b")
    spans = spans.withColumn("hour", F.explode(F.sequence(hour("a"), hour("b"), F.expr("INTERVAL 1 HOUR"))))
    met = spans.join(replies.withColumn("hour", hour("fetched_at")), ["process_date", "hour"]).where("fetched_at >= started_at AND fetched_at < until")
    of_symbol = met.groupBy("run_id", "symbol").agg(F.count("ok").alias("replies"), F.max("ok").alias("ok"))
    return of_symbol.groupBy("run_id").agg(F.sum("replies").alias("replies"), F.count("ok").alias("symbols"), F.count_if("ok").alias("loaded_symbols"))


def run_outcomes(resolved: DataFrame, replies: DataFrame) -> DataFrame:
    """What each run achieved: replies landed while it was in force, symbols loaded and failed, and a verdict.

    ``resolved`` comes from :func:`resolve_process_dates`; ``replies`` has
    ``process_date``, ``symbol``, ``fetched_at`` and ``ok``.  In each installation a
    reply counts for the last run of its process date that had started when it landed.
    """
    runs = in_force(resolved)
    counts = _since(runs.where("until IS NULL"), replies).unionByName(_between(runs.where("until IS NOT NULL"), replies))
    none = F.lit(0).cast("bigint")
    out = resolved.join(counts, "run_id", "left").select(
        "run_id", "deployment_id", "process_date", F.coalesce("replies", none).alias("replies"), F.coalesce("loaded_symbols", none).alias("loaded_symbols"),
        F.coalesce(F.col("symbols") - F.col("loaded_symbols"), none).alias("failed_symbols"), "source")
    outcome = F.expr(f"""CASE WHEN source = '{INVALID}' THEN 'invalid_date' WHEN replies = 0 THEN 'no_reply' WHEN loaded_symbols = 0 THEN 'failed'
                         WHEN failed_symbols > 0 THEN 'partial' ELSE 'complete' END""")
    return out.withColumn("outcome", outcome).drop("source")

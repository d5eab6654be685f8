"""Provider replies: validation, status and typed monthly bars.

A good reply is ``{"Meta": {...}, "Monthly Time Series": {DATE: {five values}}}``.
Each reply is parsed once with ``from_json``; every later step works on the
parsed array inside the row, so flattening a reply and computing its
month-over-month change need no shuffle: all bars of one reply live in one
row, hence in one task.

Parsing rules
-------------
* The series member is read as an order-preserving map of date key to an
  order-preserving map of member name to value, as text exactly as sent.  Only
  a reply with a value that looks like a nested object or array is parsed again
  as ``VARIANT``, which tells such a value from a string.
* A date key given twice keeps its later occurrence.
* The five values of a bar are bound by position: open, high, low, close,
  volume, whatever their member names.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions import json_object, parse_decimal, parse_whole

SERIES_MEMBER = "Monthly Time Series"
BAR_FIELDS = ("open", "high", "low", "close", "volume")

OK = "ok"
REQUEST_ERROR = "request_error"
MALFORMED = "malformed"
MISSING_SERIES = "missing_series"
EMPTY = "empty"

_SERIES_SCHEMA = f"STRUCT<`{SERIES_MEMBER}`: MAP<STRING, MAP<STRING, STRING>>>"
_KINDS_SCHEMA = f"STRUCT<`{SERIES_MEMBER}`: MAP<STRING, MAP<STRING, VARIANT>>>"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

REPLY_KEYS = ("fetch_id", "symbol", "process_date", "fetched_at")


def _is_scalar(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return (
        v.isNotNull()
        & ~F.is_variant_null(v)
        & ~kind.startswith("OBJECT")
        & ~kind.startswith("ARRAY")
    )


def _key_date(k: Column) -> Column:
    """The day a date key names, else NULL.  A cast reads more than ten plain characters, hence the pattern."""
    return F.when(k.rlike(_ISO_DATE), k.try_cast("date"))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst may inline a column into every place that uses it; inside a
    higher-order function that would re-run the JSON parse once per array
    element.  Binding through ``transform(array(value), body)[0]`` keeps
    a single evaluation per row.
    """
    return F.transform(F.array(value), body)[0]


def _well_formed(payload: Column, entries: Column, bars: Column) -> Column:
    """Whether every bar has a date and five values, none of them null or nested.

    Most replies hold nothing but dates and numbers, which their typed bars show;
    only the others are looked at value by value.
    """
    plain = F.forall(bars, lambda b: reduce(and_, (b[f].isNotNull() for f in ("date_from", *BAR_FIELDS))))
    sent = F.transform(bars, lambda b: F.map_values(entries[b["n"]]["value"]))
    whole = F.forall(bars, lambda b: b["date_from"].isNotNull()) & F.forall(
        sent, lambda vals: (F.size(vals) == 5) & F.forall(vals, lambda v: v.isNotNull())
    )
    nested = F.exists(sent, lambda vals: F.exists(vals, lambda v: v.startswith("{") | v.startswith("[")))
    kinds = F.map_values(F.from_json(payload, _KINDS_SCHEMA).getField(SERIES_MEMBER))
    scalar = F.forall(kinds, lambda m: F.forall(F.map_values(m), _is_scalar))
    return F.when(plain, F.lit(True)).otherwise(F.coalesce(whole & (~nested | scalar), F.lit(False)))


def _parse(payload: Column, as_sent: bool) -> Column:
    """Parse one reply into a struct of validation facts and typed bars."""
    parsed = json_object(payload, _SERIES_SCHEMA)

    def typed(p):
        entries = F.map_entries(p[SERIES_MEMBER])
        # Sorted by date, then by position in the text.
        bars = F.sort_array(F.transform(entries, lambda e, i: _typed_bar(e["key"], F.map_values(e["value"]), i, as_sent)))
        return F.struct(p.isNull().alias("broken"), entries.alias("entries"), bars.alias("bars"))

    def latest(a):
        # The last bar of each date is its last occurrence in the text.
        def is_last(b, j):
            return ~b["date_from"].eqNullSafe(F.get(a["bars"], j + 1)["date_from"]) | b["date_from"].isNull()

        return _let(F.filter(a["bars"], is_last), lambda bars: F.struct(
            a["broken"].alias("broken"),
            F.when(a["entries"].isNull(), F.array_contains(F.json_object_keys(payload), SERIES_MEMBER)).alias("null_series"),
            F.size(bars).alias("n"),
            _well_formed(payload, a["entries"], bars).alias("well_formed"),
            bars.alias("typed"),
        ))

    return _let(_let(parsed, typed), latest)


def classify_replies(payloads: DataFrame, payload_col: str = "payload", as_sent: bool = True) -> DataFrame:
    """Add ``status``, ``n_bars`` and ``bars`` to every landed reply.

    ``bars`` (ok replies only) is an array sorted by date of
    ``struct<date_from, open, high, low, close, volume, raw, previous_close,
    monthly_variation>``, where ``raw`` holds the five values as sent.  Without
    ``as_sent``, ``raw`` and ``previous_close`` are left out, so that a load neither
    shuffles nor stages them.
    The reply text itself is dropped.
    """
    payload = F.col(payload_col)
    df = payloads.withColumn("_p", _parse(payload, as_sent))
    p = F.col("_p")
    status = (
        F.when(payload.isNull(), F.lit(REQUEST_ERROR))
        .when(p["broken"], F.lit(MALFORMED))
        .when(~p["null_series"], F.lit(MISSING_SERIES))
        .when(p["null_series"], F.lit(MALFORMED))
        .when(~p["well_formed"], F.lit(MALFORMED))
        .when(p["n"] == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    ok = status == OK
    bars = _let(
        p["typed"],
        lambda t: F.transform(t, lambda b, j: _with_variation(b, F.when(j > 0, t[j - 1]["close"]), as_sent)),
    )
    facts = F.struct(
        status.alias("status"),
        F.when(ok, p["n"]).otherwise(F.lit(0)).cast("int").alias("n_bars"),
        F.when(ok, bars).alias("bars"),
    )
    # One-row inline: a filter on status stays above this Generate instead of
    # being pushed down into (and re-running) the JSON parse.
    keep = [c for c in payloads.columns if c != payload_col]
    return df.select(*keep, F.inline(F.array(facts)))


def typed_replies(payloads: DataFrame) -> DataFrame:
    """:func:`classify_replies` for loads, which keep no values as sent."""
    return classify_replies(payloads, as_sent=False)


def _typed_bar(key: Column, raw: Column, position: Column, as_sent: bool) -> Column:
    """One bar's values as numbers; the volume is NULL too if there aren't exactly five."""
    more = (raw.alias("raw"),) if as_sent else ()
    return F.struct(
        _key_date(key).alias("date_from"),
        position.alias("n"),
        parse_decimal(F.get(raw, 0)).alias("open"),
        parse_decimal(F.get(raw, 1)).alias("high"),
        parse_decimal(F.get(raw, 2)).alias("low"),
        parse_decimal(F.get(raw, 3)).alias("close"),
        F.when(F.size(raw) == 5, parse_whole(F.get(raw, 4))).alias("volume"),
        *more,
    )


def _with_variation(b: Column, prev: Column, as_sent: bool) -> Column:
    more = (b["raw"].alias("raw"), prev.alias("previous_close")) if as_sent else ()
    return F.struct(
        *(b[f].alias(f) for f in ("date_from",) + BAR_FIELDS),
        *more,
        variation(b["close"], prev).alias("monthly_variation"),
    )


def variation(close: Column, previous: Column) -> Column:
    """``(close - previous) / previous * 100``; NULL when either is NULL or
    the previous close is 0."""
    return F.try_divide(close - previous, previous) * F.lit(100.0)


def payload_status(classified: DataFrame) -> DataFrame:
    """One row per reply with its status and number of distinct bars."""
    return classified.select(*REPLY_KEYS, "status", "n_bars")


def reply_quarantine(classified: DataFrame) -> DataFrame:
    """Replies that are not ok, with their status and request error text."""
    return classified.where(F.col("status") != OK).select(
        *REPLY_KEYS, "http_status", "status", "error"
    )


def explode_bars(classified: DataFrame, *carry: str) -> DataFrame:
    """One row per bar of every ok reply, carrying the given reply columns."""
    return classified.select(*carry, F.inline("bars"))


def payload_bars_typed(classified: DataFrame) -> DataFrame:
    """Typed monthly bars of every ok reply."""
    return explode_bars(classified, "fetch_id", "symbol", "process_date").select(
        "fetch_id", "symbol", "process_date", "date_from", *BAR_FIELDS
    )


def monthly_variation(classified: DataFrame) -> DataFrame:
    """Every bar's percent change of close against the previous bar of the
    same reply (gaps bridged)."""
    return explode_bars(classified, "fetch_id", "symbol").select(
        "fetch_id", "symbol", "date_from", "close", "previous_close", "monthly_variation"
    )


def bar_value_quarantine(classified: DataFrame) -> DataFrame:
    """One row per bar field of an ok reply whose value is not a number."""
    bars = explode_bars(classified, "fetch_id", "symbol")
    fields = F.array(
        *(
            F.struct(F.lit(name).alias("field"), F.col(name).isNull().alias("bad"), F.col("raw")[i].alias("raw"))
            for i, name in enumerate(BAR_FIELDS)
        )
    )
    return (
        bars.select("fetch_id", "symbol", "date_from", F.inline(fields))
        .where("bad")
        .select("fetch_id", "symbol", "date_from", "field", "raw")
    )


def newest_ok_reply(classified: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the ok reply with the latest ``fetched_at``, ties to the
    larger ``fetch_id``.

    ``max_by`` is a declarative aggregate, so Spark combines map-side before
    the shuffle: a symbol fetched many times sends one candidate per task.
    """
    ok = classified.where(F.col("status") == OK)
    rest = [c for c in ok.columns if c not in by]
    pick = F.max_by(F.struct(*rest), F.struct("fetched_at", "fetch_id")).alias("_r")
    return ok.groupBy(*by).agg(pick).select(*by, "_r.*")

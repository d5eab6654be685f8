"""A plain-Python statement of how provider replies are classified and flattened.

Used only by the tests as a brute-force model of the Spark jobs: it parses
each reply with Python's own JSON decoder, one at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import re

SERIES = "Monthly Time Series"
_WS = " \t\n\x0b\f\r\xa0"
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_WHOLE = re.compile(r"[+-]?[0-9]+")
_ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


class Obj(list):
    """A JSON object as its (key, value) pairs, in text order."""


def _loads(text):
    return json.loads(text, object_pairs_hook=Obj)


def _last(pairs, key):
    found = [v for k, v in pairs if k == key]
    return found[-1] if found else None


def iso_date(text):
    if text is None or not _ISO.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def decimal(text):
    t = None if text is None else text.strip(_WS)
    return float(t) if t is not None and _DEC.fullmatch(t) else None


def whole(text):
    t = None if text is None else text.strip(_WS)
    return int(t) if t is not None and _WHOLE.fullmatch(t) else None


def classify_reply(payload):
    """(status, bars) with bars a date-sorted list of (date, raw values)."""
    if payload is None:
        return "request_error", []
    try:
        doc = _loads(payload)
    except ValueError:
        return "malformed", []
    if not isinstance(doc, Obj):
        return "malformed", []
    if not any(k == SERIES for k, _ in doc):
        return "missing_series", []
    series = _last(doc, SERIES)
    if not isinstance(series, Obj):
        return "malformed", []
    latest = {}
    for k, v in series:
        latest[k] = v
    bars = []
    for k, v in latest.items():
        if iso_date(k) is None or not isinstance(v, Obj) or len(v) != 5:
            return "malformed", []
        values = [x for _, x in v]
        if any(x is None or isinstance(x, (Obj, list)) for x in values):
            return "malformed", []
        bars.append((iso_date(k), [x if isinstance(x, str) else json.dumps(x) for x in values]))
    if not bars:
        return "empty", []
    return "ok", sorted(bars)


def typed_bars(bars):
    """(date, open, high, low, close, volume, previous_close, variation)."""
    out, prev = [], None
    for d, raw in bars:
        o, h, l, c = (decimal(x) for x in raw[:4])
        v = whole(raw[4])
        var = None if prev is None or c is None or prev == 0 else (c - prev) / prev * 100
        out.append((d, o, h, l, c, v, prev, var))
        prev = c
    return out

"""Personal data in texts: exact patterns, plus a trained character tagger for other spellings."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.char_tagger import PAD, CharTagger, char_codes
from marketbars.llm.common import id_and_text, table

KINDS = ("email", "ip", "card", "phone")
#: An email address is a local part, read backwards here, an @ and a domain.
LOCAL, DOMAIN = re.compile(r"[A-Za-z0-9._%+-]*"), re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Every kind of span holds one of these characters.
TRIGGER = re.compile(r"[0-9@]+")
WINDOW, MARGIN = 64, 24

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(int(p) <= 255 for p in parts if len(p) < 20) and all(len(p) < 20 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15 if kind == "phone" else True


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """The matches of the email pattern, in time proportional to the text.

    The pattern itself would read a long word again from each of its characters;
    this starts at each @ and steps back over the characters before it.
    """
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at - len(LOCAL.match(text[free:at][::-1]).group()) if domain else at
        free = at + 1
        if start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str, check=valid) -> list[Span]:
    """(kind, start, end) of every pattern match that passes its check, by start, then kind."""
    if not TRIGGER.search(text):
        return []
    found = [(a, 0, "email", b) for a, b in email_spans(text)]
    found += [(m.start(), KINDS.index(k), k, m.end()) for k, pattern in PATTERNS.items() for m in pattern.finditer(text) if check(k, m.group())]
    return [(k, a, b) for a, _, k, b in sorted(found)]


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Overlapping (start, end) windows over all stretches near a digit or an @."""
    reach = 0
    for m in TRIGGER.finditer(text):
        start = max(reach - WINDOW // 2, m.start() - MARGIN, 0) if reach > m.start() - MARGIN else max(0, m.start() - MARGIN)
        while reach < min(len(text), m.end() + MARGIN):
            reach = min(len(text), start + WINDOW)
            yield start, reach
            start = reach - WINDOW // 2


def respelled(text: str, kind: str, rng: np.random.Generator) -> str:
    """Another way to write a span, which the patterns miss."""
    if kind == "email":
        return text.replace("@", str(rng.choice([" @ ", " @", "@ "])))
    if kind == "phone":
        digits = re.sub("[^0-9]", "", text)[-10:]
        a, b, c = digits[:3], digits[3:6], digits[6:]
        return str(rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}"]))
    if kind == "card":
        digits = re.sub("[^0-9]", "", text)
        return str(rng.choice([".", "/", "_", "  "])).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return text


def fit_tagger(texts: list[str], steps: int = 300, seed: int = 0) -> CharTagger:
    """Train on the spans that the patterns label, half of them respelled.

    Card numbers count as labelled whatever their check digit: the tagger learns
    the shape, and :func:`valid` decides afterwards.
    """
    rng = np.random.default_rng(seed)
    shape = lambda kind, s: valid(kind, s) or kind == "card" and 14 <= sum(c.isdigit() for c in s) <= 19
    codes, tags = [], []

    def add(text: str, spans: list[Span], start: int) -> None:
        own = np.zeros(len(text), int)
        for kind, a, b in spans:
            own[a:b] = KINDS.index(kind) + 1
        part = slice(start, start + WINDOW)
        pad = WINDOW - len(text[part])
        codes.append(np.pad(char_codes(text[part]), (0, pad), constant_values=PAD))
        tags.append(np.pad(own[part], (0, pad)))

    for text in texts:
        spans = pattern_spans(text, shape)
        for kind, a, b in spans[:20]:
            before, after = text[max(0, a - WINDOW) : a], text[b : b + WINDOW]
            written = respelled(text[a:b], kind, rng) if rng.random() < 0.5 else text[a:b]
            add(before + written + after, [(kind, len(before), len(before) + len(written))], max(0, len(before) - int(rng.integers(0, MARGIN + 8))))
        for a, b in list(windows(text))[:10]:
            if not any(s < b and a < e for _, s, e in spans):
                add(text[a:b], [], 0)
    model = CharTagger(len(KINDS) + 1, seed=seed)
    return model.fit(np.stack(codes), np.stack(tags), steps) if codes else model


def tagged_spans(texts: list[str], tagger: CharTagger, batch: int = 2048) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Overlapping windows are decoded each; every character then takes the tag
    from the window in which it is farthest from an edge, over the whole text,
    and runs of one tag are the spans.
    """
    places = [(k, a, b) for k, text in enumerate(texts) for a, b in windows(text)]
    chosen: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
    for first in range(0, len(places), batch):
        own = places[first : first + batch]
        codes = np.full((len(own), WINDOW), PAD)
        for row, (k, a, b) in enumerate(own):
            codes[row, : b - a] = char_codes(texts[k][a:b])
        tags = tagger.decode(codes)
        for row, col in zip(*np.nonzero(tags)):
            k, a, b = own[row]
            if col < b - a:
                depth = min(col if a else WINDOW, b - a - 1 - col if b < len(texts[k]) else WINDOW)
                if depth >= chosen[k].get(a + col, (-1, 0))[0]:
                    chosen[k][a + col] = int(depth), int(tags[row, col])
    out = []
    for text, at in zip(texts, chosen):
        spans: list[list[int]] = []
        for i in sorted(at):
            if spans and spans[-1][2] == i and spans[-1][0] == at[i][1]:
                spans[-1][2] = i + 1
            else:
                spans.append([at[i][1], i, i + 1])
        trimmed = []
        for tag, a, b in spans:
            while a < b and text[a] in " ,;:!?.|*#&%$-":
                a += 1
            while a < b and text[b - 1] in " ,;:!?.|*#&%$-(":
                b -= 1
            trimmed.append((KINDS[tag - 1], int(a), int(b)))
        out.append(trimmed)
    return out


def all_spans(texts: list[str], tagger: CharTagger) -> list[tuple[list[Span], list[Span]]]:
    """The pattern spans of each text, and these with the tagger's further ones.

    A tagged span is added if it has a plausible form and touches no other span.
    """
    base = [pattern_spans(t) for t in texts]
    out = []
    for text, own, more in zip(texts, base, tagged_spans(texts, tagger)):
        spans = list(own)
        for kind, a, b in more:
            written = text[a:b]
            fits = valid(kind, written) and (kind != "email" or re.fullmatch(r"\S+ ?@ ?[\w-]+(\.[\w-]+)+", written))
            if fits and not any(s < b and a < e for _, s, e in spans):
                spans.append((kind, a, b))
        out.append((own, sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))))
    return out


def train(docs: DataFrame, max_docs: int = 3_000) -> CharTagger:
    """Fit the tagger on at most ``max_docs`` texts with a digit or an @, drawn by a hash of the text."""
    rows = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("h"))
    drawn = [r.h for r in rows.select("h").distinct().orderBy("h").limit(max_docs).collect()]  # hashes first, so that few texts travel
    texts = rows.where(F.col("h").between(drawn[0], drawn[-1])).dropDuplicates(["h"]).collect() if drawn else []
    return fit_tagger([r.text for r in sorted(texts, key=lambda r: r.h)])


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """Spans of personal data in every row's text, as ``kind:start:end``.

    Offsets count code points.  ``n_`` columns and ``base_sha256`` describe the
    pattern spans, ``spans`` all of them.  A null or empty text has none.
    """
    names = [f"n_{k}" for k in KINDS]
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in names), ("base_sha256", pa.string()), ("spans", pa.string())])
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(batches):
        for batch in batches:
            found = all_spans(batch.column(1).to_pylist(), shared.value)
            out = {n: [sum(s[0] == k for s in base) for base, _ in found] for n, k in zip(names, KINDS)}
            out["base_sha256"] = [hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found]
            yield table(out | {"doc_id": batch.column(0), "spans": [written(spans) for _, spans in found]}, schema)

    return id_and_text(docs).mapInArrow(find, f"doc_id long, {' long, '.join(names)} long, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    column = docs.columns.index("text")

    def mask(batches):
        for batch in batches:
            texts = batch.column(column).to_pylist()
            out = []
            for text, (_, spans) in zip(texts, all_spans([t or "" for t in texts], shared.value)):
                parts, at = [], 0
                for kind, a, b in spans if text else ():
                    if b > at:
                        parts += [text[at : max(a, at)], f"[{kind.upper()}]"]
                        at = b
                out.append(None if text is None else "".join(parts) + text[at:])
            yield batch.set_column(column, "text", pa.array(out, pa.string()))

    return docs.mapInArrow(mask, docs.schema)

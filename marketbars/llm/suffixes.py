"""Repeated passages over a corpus, removed with the help of sorted suffixes.

Every stretch of ``LENGTH`` bytes holds an anchor, the ``SEED`` bytes with the
smallest hash in it, so equal stretches have equal anchors at equal places.
Anchors that occur twice are looked up with their surroundings; surroundings that
equal earlier ones are repeats as a whole, and where they differ, sorting their
suffixes shows exactly which stretches occur before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import id_and_text, saved, table

LENGTH, SEED = 100, 32
#: Bytes on each side of an anchor that a stretch with it can reach.
REACH = LENGTH - SEED
ANCHOR = np.dtype([("seed", "<u8"), ("around", "<u8"), ("doc_id", "<i8"), ("at", "<i8"), ("left", "u1"), ("right", "u1")])
SPAN = np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("end", "<i8")])
NO_ID = -(1 << 63)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 20) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every ``SEED`` bytes in a row; ``SEED`` is a power of two."""
    h, n, factor = _mixed(data.astype(np.uint64) + np.uint64(1)), 1, int(_MIX)
    while n < SEED:
        h = h[:-n] * np.uint64(factor) + h[n:]
        n, factor = n * 2, factor * factor & (1 << 64) - 1
    return _mixed(h)


def anchors(doc_id: int, text: bytes, block: int = 1 << 19) -> np.ndarray:
    """The anchors of one text, each with a hash of its surroundings."""
    if len(text) < LENGTH:
        return np.zeros(0, ANCHOR)
    h = seed_hashes(np.frombuffer(text, np.uint8))
    places, width = [], REACH + 1
    for first in range(0, len(h) - REACH, block):  # places within a block fit the low bits
        part = h[first : first + block + REACH]
        low = part & ~_PLACE | np.arange(len(part), dtype=np.uint64)
        n = 1
        while n * 2 <= width:
            low, n = np.minimum(low[:-n], low[n:]), n * 2
        if n < width:
            low = np.minimum(low[: n - width], low[width - n :])
        new = np.concatenate([[True], low[1:] != low[:-1]])
        places.append((low[new] & _PLACE).astype(np.int64) + first)
    at = np.unique(np.concatenate(places))
    out = np.zeros(len(at), ANCHOR)
    out["seed"], out["doc_id"], out["at"] = h[at], doc_id, at
    out["left"], out["right"] = np.minimum(at, REACH), np.minimum(len(text) - SEED - at, REACH)
    padded = np.concatenate([np.zeros(REACH, np.uint64), h, np.zeros(REACH, np.uint64)])
    around = out["left"].astype(np.uint64) * np.uint64(128) + out["right"]
    # seeds that leave no byte of the surroundings out; those beyond the text are 0
    for step in (*range(-REACH, 0, SEED), *range(0, REACH, SEED), REACH):
        around = _mixed((around ^ padded[at + REACH + step]) * _MIX)
    # a cut side is covered by the seed at the text's end
    around = _mixed((around ^ h[at - np.minimum(at, REACH)]) * _MIX)
    around = _mixed((around ^ h[at + np.minimum(len(h) - 1 - at, REACH)]) * _MIX)
    out["around"] = around
    return out


def first_and_repeats(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` by seed and surroundings: the earliest of each, and the spans of all others."""
    rows = rows[np.lexsort((rows["at"], rows["doc_id"], rows["around"], rows["seed"]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows["seed"][1:] != rows["seed"][:-1]) | (rows["around"][1:] != rows["around"][:-1])
    # the same place met twice is no repeat
    group = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    later = ~new & ((rows["doc_id"] != rows["doc_id"][group]) | (rows["at"] != rows["at"][group]))
    again = rows[later]
    spans = np.zeros(len(again), SPAN)
    spans["doc_id"], spans["start"], spans["end"] = again["doc_id"], again["at"] - again["left"], again["at"] + SEED + again["right"]
    return rows[new], merged(spans)


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans of each document with touching ones joined, sorted."""
    spans = spans[np.lexsort((spans["start"], spans["doc_id"]))]
    if len(spans) < 2:
        return spans
    doc = np.cumsum(np.concatenate([[0], spans["doc_id"][1:] != spans["doc_id"][:-1]]))
    shift = doc * (int(spans["end"].max()) + 1)  # so that ends of earlier documents stay below
    reach = np.maximum.accumulate(spans["end"] + shift)
    new = np.concatenate([[True], spans["start"][1:] + shift[1:] > reach[:-1]])
    out = spans[new]
    out["end"] = (reach - shift)[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(spans) - 1]])]
    return out


def sorted_suffixes(symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The order of all suffixes by their first ``LENGTH`` symbols or more, in two stages.

    Only suffixes smaller than their successors are compared.  Each other suffix
    stands, within the bucket of its first symbol, in the order of its successor,
    so one scan over the buckets from the smallest symbol up places them all.
    ``symbols`` are 0 at the end of each text; ``words`` has the 8 bytes from each
    position on as one number.
    """
    n = len(symbols)
    change = np.append(np.flatnonzero(symbols[1:] != symbols[:-1]), n - 1)
    turn = change[np.searchsorted(change, np.arange(n))]
    rises = symbols[turn] < np.append(symbols, 0)[turn + 1]

    order = np.flatnonzero(rises)
    order = order[np.argsort(words[order])]
    tied = np.concatenate([[False], words[order[1:]] == words[order[:-1]]])
    for depth in range(8, LENGTH, 8):
        open_ = tied | np.append(tied[1:], False)
        at = np.flatnonzero(open_)
        if not len(at):
            break
        group = np.cumsum(~tied[at])
        key = words[np.minimum(order[at] + depth, n - 1)]
        by = np.lexsort((key, group))
        order[at], key = order[at][by], key[by]
        same = np.concatenate([[False], (key[1:] == key[:-1]) & (group[1:] == group[:-1])])
        tied[at] = same
    bounds = np.searchsorted(symbols[order], np.arange(258))

    placed: list[list[np.ndarray]] = [[] for _ in range(257)]
    out = []

    def induce(suffixes: np.ndarray, symbol: int) -> np.ndarray:
        """Queue the larger predecessors of ``suffixes``; return those in the same bucket."""
        before = suffixes[suffixes > 0] - 1
        before = before[~rises[before] & (symbols[before] > 0)]
        first = symbols[before]
        by = np.argsort(first, kind="stable")
        before, first = before[by], first[by]
        cuts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]])) if len(first) else []
        own = before[:0]
        for part, value in zip(np.split(before, cuts[1:]) if len(cuts) else [], first[cuts] if len(cuts) else []):
            if value == symbol:
                own = part
            else:
                placed[value].append(part)
        return own

    ends = np.flatnonzero((symbols == 0) & ~rises)
    if len(ends):
        placed[0].append(ends)
    for symbol in range(257):
        wave = np.concatenate(placed[symbol]) if placed[symbol] else order[:0]
        while len(wave):
            out.append(wave)
            wave = induce(wave, symbol)
        own = order[bounds[symbol] : bounds[symbol + 1]]
        if len(own):
            out.append(own)
            induce(own, symbol)
    return np.concatenate(out) if out else order


def earlier_stretches(doc_ids: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Spans of all stretches of ``LENGTH`` bytes that an earlier place in ``texts`` has too.

    Text k begins at byte ``starts[k]`` of document ``doc_ids[k]``.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    symbols = data.astype(np.int16) + 1
    symbols[first + sizes - 1] = 0
    wide = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = wide
    for n in (1, 2, 4):
        words = (words[:-n] << np.uint64(8 * n)) | words[n:]
    words = words[: len(data)]
    order = sorted_suffixes(symbols, words)
    place = np.arange(len(data)) - first[owner]
    order = order[place[order] + LENGTH < sizes[owner[order]]]  # those with a whole stretch left
    if len(order) < 2:
        return np.zeros(0, SPAN)
    a, b = order[:-1], order[1:]
    same = np.ones(len(a), bool)
    for depth in (*range(0, LENGTH - 8, 8), LENGTH - 8):  # adjacent common prefixes, as far as they matter
        at = np.flatnonzero(same)
        same[at] = words[a[at] + depth] == words[b[at] + depth]
    run = np.concatenate([[0], np.cumsum(~same)])
    doc, start = doc_ids[owner[order]], starts[owner[order]] + place[order]
    by = np.lexsort((start, doc, run))
    run, doc, start = run[by], doc[by], start[by]
    head = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))[run]
    later = (doc != doc[head]) | (start != start[head])
    spans = np.zeros(int(later.sum()), SPAN)
    spans["doc_id"], spans["start"], spans["end"] = doc[later], start[later], start[later] + LENGTH
    return merged(spans)


def stretches(doc_id: int, start: int, text: bytes) -> np.ndarray:
    """Every ``LENGTH`` bytes in a row of ``text``, which begins at ``start``, with a hash of them all as the seed."""
    h = seed_hashes(np.frombuffer(text, np.uint8))
    out = np.zeros(len(text) - LENGTH + 1, ANCHOR)
    for step in (*range(0, REACH, SEED), REACH):
        out["seed"] = _mixed((out["seed"] ^ h[step : step + len(out)]) * _MIX)
    out["doc_id"], out["at"], out["right"] = doc_id, start + np.arange(len(out)), REACH
    return out


def with_parts(asked: DataFrame, parts: int, task_texts: int) -> DataFrame:
    """``asked`` with the ``part`` that sorts each row's surroundings.

    It is null for an anchor with more than ``task_texts`` surroundings: they are
    dealt out by stretches, as one task can't hold them all.
    """
    many = asked.groupBy("seed").agg(F.count("doc_id").alias("n")).where(F.col("n") > task_texts)
    part = F.when(F.col("n").isNull(), F.pmod(F.xxhash64("seed"), F.lit(parts)))
    return asked.join(F.broadcast(many), "seed", "left").withColumn("part", part).drop("n")


def _span_rows(spans: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({n: spans[n] for n in SPAN.names})


def repeated_spans(docs: DataFrame, bucket_docs: int = 4000, task_texts: int = 6_000) -> DataFrame:
    """(``doc_id``, ``start``, ``end``) of bytes that a stretch of ``LENGTH`` bytes with an earlier copy covers.

    Spans may touch or overlap.  ``docs`` has ``doc_id``, not null, and ``text``.
    """
    buckets = max(1, docs.count() // bucket_docs)

    def collect(batches):
        for batch in batches:
            found = [anchors(i, t.encode("utf-8", "surrogatepass")) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            rows, spans = first_and_repeats(np.concatenate([*found, np.zeros(0, ANCHOR)]))
            bucket = (rows["seed"] >> np.uint64(20)) % np.uint64(buckets)
            by = np.argsort(bucket, kind="stable")
            rows, cuts = rows[by], np.searchsorted(bucket[by], np.arange(buckets + 1).astype(np.uint64))
            full = np.flatnonzero(np.diff(cuts))
            blobs = [spans.tobytes(), *(rows[cuts[k] : cuts[k + 1]].tobytes() for k in full)]
            yield pa.RecordBatch.from_arrays([pa.array([-1, *full], pa.int64()), pa.array(blobs, pa.binary())], ["bucket", "data"])

    packed = saved(docs.select("doc_id", "text").mapInArrow(collect, "bucket long, data binary"), "anchors")

    def unpack(batches):
        for batch in batches:
            for blob in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pandas(_span_rows(np.frombuffer(blob, SPAN)), preserve_index=False)

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        rows, spans = first_and_repeats(np.concatenate([np.frombuffer(b, ANCHOR) for b in part["data"]]))
        out = _span_rows(spans).assign(seed=None)
        new = np.concatenate([[True], rows["seed"][1:] != rows["seed"][:-1]])
        alone = new & np.append(new[1:], True)
        rest = rows[~alone]
        asked = pd.DataFrame({"doc_id": rest["doc_id"], "start": rest["at"] - rest["left"], "end": rest["at"] + SEED + rest["right"], "seed": rest["seed"].view(np.int64)})
        return pd.concat([out.astype({"seed": "Int64"}), asked.astype({"seed": "Int64"})])

    met = saved(packed.where("bucket >= 0").groupBy("bucket").applyInPandas(meet, "doc_id long, start long, end long, seed long"), "met_anchors")
    asked = met.where("seed IS NOT NULL")
    parts = max(1, asked.count() // task_texts)
    of_doc = with_parts(asked, parts, task_texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "part")).alias("asked"))
    schema = pa.schema([("part", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("text", pa.binary())])

    def deal(dealt: list) -> list[tuple]:
        """Rows of parts below 0: stretches, and spans of those that are repeats already."""
        firsts, spans = first_and_repeats(np.concatenate(dealt))
        part = (firsts["seed"] >> np.uint64(20)) % np.uint64(parts)
        by = np.argsort(part, kind="stable")
        own, cuts = np.unique(part[by], return_index=True)
        return [(-1, None, 1, spans.tobytes()), *((-1 - int(k), None, 0, x.tobytes()) for k, x in zip(own, np.split(firsts[by], cuts[1:])))]

    def cut(batches):
        for batch in batches:
            rows, dealt = [], []
            for i, text, asked_ in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode("utf-8", "surrogatepass")
                for a in asked_:
                    around = data[a["start"] : a["end"]]
                    if a["part"] is None:
                        dealt.append(stretches(i, a["start"], around))
                        if len(dealt) == 10_000:
                            rows += deal(dealt)
                            dealt = []
                    else:
                        rows.append((a["part"], i, a["start"], around))
            rows += deal(dealt) if dealt else []
            yield table(dict(zip(schema.names, map(list, zip(*rows)))) if rows else {n: [] for n in schema.names}, schema)

    texts = docs.join(of_doc, "doc_id").select("doc_id", "text", "asked").mapInArrow(cut, "part long, doc_id long, start long, text binary")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        if part["part"].iloc[0] < 0:
            firsts, spans = (np.concatenate([np.zeros(0, kind), *(np.frombuffer(b, kind) for b in part["text"][part["start"] == k])]) for k, kind in enumerate((ANCHOR, SPAN)))
            return _span_rows(np.concatenate([first_and_repeats(firsts)[1], spans]))
        return _span_rows(earlier_stretches(part["doc_id"].to_numpy(), part["start"].to_numpy(), part["text"].tolist()))

    spans = "doc_id long, start long, end long"
    at_once = packed.where("bucket < 0").select("data").mapInArrow(unpack, spans)
    return at_once.unionByName(met.where("seed IS NULL").drop("seed")).unionByName(texts.groupBy("part").applyInPandas(compare, spans))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row's text as UTF-8 bytes without what stands earlier in the corpus.

    A byte goes if a stretch of ``LENGTH`` bytes over it also starts earlier: in a
    row with a smaller ``doc_id``, or before in the same text.  Stretches are
    judged on the texts as given and never cross rows.  Rows of equal id (a null
    id is the smallest) are taken for the same document.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``; null and empty texts keep
    nothing.
    """
    rows = id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    found = repeated_spans(rows).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def remove(batches):
        for batch in batches:
            out = {n: [] for n in schema.names}
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data, at, kept, joined = text.encode("utf-8", "surrogatepass"), 0, [], []
                for s in sorted((s["start"], s["end"]) for s in spans or ()):
                    if joined and s[0] <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], s[1])
                    else:
                        joined.append(list(s))
                for start, end in joined:
                    kept.append(data[at:start])
                    at = end
                kept = b"".join([*kept, data[at:]])
                for n, value in zip(schema.names, (None if doc_id == NO_ID else doc_id, len(data), len(data) - len(kept), len(joined), kept)):
                    out[n].append(value)
            yield table(out, schema)

    joined = rows.join(found, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

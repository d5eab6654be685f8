"""Mixture-controlled packing of documents into fixed-length token windows."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import id_and_text, saved, table, tokenizer_file
from marketbars.llm.tokens import encode_all

PIECE = "row_id long, start long, length long, sequence_id long, offset long, source string, share double, deficit double"


def tokenized(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Each document's source, token count and 16-bit ids, ``end_id`` included."""
    model = tokenizer_file(tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def encode(batches):
        for batch, ids in encode_all(model, batches, end_id):
            yield table({"doc_id": batch.column(0), "source": batch.column(2), "doc_tokens": [len(x) // 2 for x in ids], "ids": ids}, schema)

    return id_and_text(docs, "source").mapInArrow(encode, "doc_id long, source string, doc_tokens long, ids binary")


def fill_windows(queues: dict, shares: dict, deficits: dict, window: int, least: int) -> list[tuple]:
    """Deficit round-robin over source queues.

    ``queues`` has each source's runs of tokens, (row, start, length).  Every
    window credits each source that still has tokens with its share of the
    window; the source owed most is served next, with what it is owed but no
    less than ``least`` tokens, up to the end of its document or the window.
    What it got too much or too little is carried to the next window.  Returns
    (row, start, length, window number, offset, source).
    """
    queues = {s: list(reversed(q)) for s, q in queues.items() if q}
    owed = {s: deficits.get(s, 0.0) for s in queues}
    out, number = [], 0
    while queues:
        total = sum(shares[s] for s in queues) or 1.0
        for s in queues:
            owed[s] += window * shares[s] / total
        offset = 0
        while offset < window and queues:
            s = max(queues, key=lambda s: (shares[s] > 0, owed[s]))
            row, start, length = queues[s].pop()
            take = min(length, window - offset, max(least, int(owed[s])))
            out.append((row, start, take, number, offset, s))
            offset, owed[s] = offset + take, owed[s] - take
            if take < length:
                queues[s].append((row, start + take, length - take))
            elif not queues[s]:
                del queues[s]
        number += 1
    deficits.update(owed)
    return out


def lane_filler(window: int, least: int, first_lane: int, final: bool):
    """Packs one lane; pieces of its unfinished last window get the sequence id -1 unless it is ``final``."""

    def fill(lane: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["row_id", "start"])
        shares = dict(zip(part["source"], part["share"]))
        deficits = part.groupby("source")["deficit"].sum().to_dict()
        queues = {s: list(zip(q["row_id"], q["start"], q["length"])) for s, q in part.groupby("source", sort=True)}
        out = pd.DataFrame(fill_windows(queues, shares, deficits, window, least),
                           columns=["row_id", "start", "length", "number", "offset", "source"])
        last = out["number"] == out["number"].max()
        rest = last & (out["length"][last].sum() < window) & (not final)
        out["sequence_id"] = np.where(rest, -1, (first_lane + lane[0] << 32) + out["number"])
        out["share"] = out["source"].map(shares)
        carried = rest & ~out["source"].where(rest).duplicated()
        out["deficit"] = out["source"].map(deficits).where(carried, 0.0)
        return out[["row_id", "start", "length", "sequence_id", "offset", "source", "share", "deficit"]]

    return fill


def pack(docs: DataFrame, window: int = 2048, targets: dict[str, float] | None = None, tokenizer: str | None = None,
         end_id: int = 1, least: int = 256, lane_docs: int = 20_000) -> DataFrame:
    """Pack all documents into windows of ``window`` tokens.

    Every token lies in exactly one piece.  ``targets`` gives sources' shares of
    each window (any scale; sources left out get none until the others run
    out); by default each source gets its share of the corpus, so that all
    windows have the corpus's mixture.  Rows are dealt to lanes of about
    ``lane_docs`` documents, each packed by :func:`fill_windows` in one task;
    the last, partly filled window of every lane and what the lane still owes
    its sources go on to a next round with fewer lanes, until one window may
    stay partly filled.  Null sources form a source of their own, null or empty
    texts hold just ``end_id``, repeated rows are packed each; no rows give no
    pieces.  Returns one row per piece with its ids (16-bit) and checksum.
    """
    rows = tokenized(docs, tokenizer, end_id).withColumn("row_id", F.monotonically_increasing_id())
    stored = saved(rows, "tokens")
    sizes = stored.select("row_id", F.coalesce("source", F.lit("")).alias("source"), "doc_tokens")
    by_source = sizes.groupBy("source").agg(F.sum("doc_tokens").cast("double").alias("share"))
    if targets is not None:
        given = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair]) if targets else F.lit(None)
        by_source = by_source.withColumn("share", F.coalesce(given[F.col("source")] if targets else F.lit(0.0), F.lit(0.0)))
    todo = sizes.join(by_source, "source").select(
        "row_id", F.lit(0).cast("long").alias("start"), F.col("doc_tokens").alias("length"), "source", "share", F.lit(0.0).alias("deficit"))
    count, first_lane, done, lanes = stored.count(), 0, None, None
    while count:
        wanted = -(-count // lane_docs)
        lanes = wanted if lanes is None else max(1, min(wanted, lanes // 2))
        final = lanes == 1

        lane = F.pmod(F.xxhash64("row_id"), F.lit(lanes)).alias("lane")
        packed = saved(todo.groupBy(lane).applyInPandas(lane_filler(window, least, first_lane, final), PIECE), "pieces")
        full = packed.where("sequence_id >= 0")
        done = full if done is None else done.unionByName(full)
        todo = packed.where("sequence_id < 0").drop("sequence_id", "offset")
        first_lane += lanes
        count = 0 if final else todo.count()
    if done is None:
        done = docs.sparkSession.createDataFrame([], PIECE)
    of_row = done.groupBy("row_id").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])

    def cut(batches):
        for batch in batches:
            out = {f.name: [] for f in schema}
            for doc_id, source, size, ids, pieces in zip(*(c.to_pylist() for c in batch.columns)):
                for p in pieces:
                    own = ids[2 * p["start"] : 2 * (p["start"] + p["length"])]
                    crc = zlib.crc32(np.frombuffer(own, "<u2").astype("<u4"))
                    for values, value in zip(out.values(), (doc_id, source, p["start"], p["length"], crc, size, p["sequence_id"], p["offset"], own)):
                        values.append(value)
            yield table(out, schema)

    joined = stored.join(of_row, "row_id").select("doc_id", "source", "doc_tokens", "ids", "pieces")
    return joined.mapInArrow(cut, "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")

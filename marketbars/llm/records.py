"""Token sequences as length-delimited binary records with an offset index.

A record file is a run of frames::

    length of the payload   8 bytes, unsigned
    masked checksum of it   4 bytes
    payload                 document id (8 bytes, signed), then 2-byte token ids
    masked checksum of it   4 bytes
    line feed               1 byte

All numbers are little-endian.  A masked checksum is the payload's CRC-32,
rotated right by 15 bits, plus 0xA282EAD8, so that checksums of data that holds
checksums stay useful.  The index is a separate Parquet table with each
record's file, byte offset and length, for reads in any order.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.common import id_and_text, table, tokenizer_file
from marketbars.llm.tokens import encode_all

NO_ID = -(1 << 63)
HEAD = struct.Struct("<QI")
INDEX = pa.schema(
    [("file", pa.string()), ("doc_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()),
     ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("tokens_before", pa.int64())]
)


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record without its line feed."""
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def unframe(data, offset: int = 0) -> tuple[memoryview, int]:
    """The payload of the record at ``offset`` and the offset of the next one."""
    view = memoryview(data)
    length, crc = HEAD.unpack_from(view, offset)
    start = offset + HEAD.size
    if masked(view[offset : offset + 8]) != crc or start + length + 5 > len(view):
        raise ValueError(f"damaged record length at byte {offset}")
    payload = view[start : start + length]
    if masked(payload) != struct.unpack_from("<I", view, start + length)[0] or view[start + length + 4] != 10:
        raise ValueError(f"damaged record at byte {offset}")
    return payload, start + length + 5


def write_records(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0, per_file: int = 10_000) -> None:
    """Write every document's token ids and ``end_id`` to record files in ``path``.

    Files and the records in them are in ascending ``doc_id`` order (a null id
    comes first); null and empty texts hold just ``end_id``.  Repeated rows give
    repeated records.  ``per_file`` bounds a file's records, and so what a
    reader holds at a time.
    """
    model = tokenizer_file(tokenizer)

    def frames(batches):
        for batch, tokens in encode_all(model, batches, end_id):
            out = [frame(struct.pack("<q", NO_ID if i is None else i) + t) for i, t in zip(batch.column(0).to_pylist(), tokens)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    records = ordered.mapInArrow(frames, "record binary")
    records.select(F.col("record").cast("string")).write.option("maxRecordsPerFile", per_file).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Check and read every record file in ``path``: one row per record.

    ``tokens_before`` counts the tokens of earlier records of the same file.
    """

    def parse(batches):
        for batch in batches:
            for file, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, seen = memoryview(data.as_buffer()), 0, 0
                out = {f.name: [] for f in INDEX}
                while at < len(data):
                    payload, after = unframe(data, at)
                    ids = np.frombuffer(payload[8:], "<u2").astype("<u4")
                    doc_id = struct.unpack_from("<q", payload)[0]
                    row = (file, None if doc_id == NO_ID else doc_id, at, after - at, len(ids), zlib.crc32(ids), seen)
                    for values, value in zip(out.values(), row):
                        values.append(value)
                    at, seen = after, seen + len(ids)
                yield table(out, INDEX)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(parse, "file string, doc_id long, offset long, length long, n_tokens long, ids_crc32 long, tokens_before long")


def token_starts(index: DataFrame) -> DataFrame:
    """``index`` with ``start``: the tokens of all records before, over all files.

    Only one row per file is ordered globally.
    """
    part = [F.regexp_extract("file", r"part-(\d+)-.*-c(\d+)", k).cast("long") for k in (1, 2)]
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1))
    files = sizes.select("file", F.coalesce(before, F.lit(0)).alias("file_start"))
    return index.join(files, "file").withColumn("start", F.col("file_start") + F.col("tokens_before")).drop("file_start")

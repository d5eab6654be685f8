"""Fill-in-the-middle samples: texts cut in three, with the middle moved to the end.

A rolling hash cuts texts into chunks whose borders depend on content alone, so a
passage that many texts share gives the same chunks in each.  A chunk is examined
once per task: a cache, which compares whole chunks, keeps how many characters
begin in it and whether it holds a marker.  Adding up the counts shows in which
chunk a cut lies, and only that chunk is searched for the exact place.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import table

#: Marks before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: A chunk has at least so many bytes (but for a text's last one), about twice as many on average, and no more than the limit.
LEAST_CHUNK, MOST_CHUNK = 512, 8192
#: Bytes of chunks that one task remembers; beyond it the memory starts anew.
REMEMBERED_BYTES = 16 << 20
_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, np.uint32)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes that end at each place, from sums over 2, 4, 8, 16 and 32 bytes."""
    out = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        out[width:] += out[:-width] << np.uint32(width)
    return out


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end; none if it is empty."""
    ends, start = [], 0
    if len(text) > LEAST_CHUNK:
        marks = np.flatnonzero(rolling_hash(np.frombuffer(text, np.uint8)) >> np.uint32(23) == 0) + 1
        while len(text) - start > LEAST_CHUNK:
            k = np.searchsorted(marks, start + LEAST_CHUNK)
            start = min(int(marks[k]) if k < len(marks) else len(text), start + MOST_CHUNK)
            ends.append(start)
    return ends if start == len(text) else [*ends, len(text)]


def character_starts(chunk: bytes) -> np.ndarray:
    """Where characters begin in a stretch of UTF-8 bytes."""
    return np.flatnonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80)


class ChunkSummaries(dict):
    """For each chunk, how many characters begin in it and whether it holds a marker."""

    def __init__(self, markers: tuple[bytes, ...]):
        super().__init__()
        self.markers, self.held = markers, 0

    def __missing__(self, chunk: bytes) -> tuple[int, bool]:
        self.held += len(chunk)
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = len(chunk)
        found = self[chunk] = len(character_starts(chunk)), any(m in chunk for m in self.markers)
        return found


class CutText:
    """A text's length in characters, whether it holds a marker, and the byte where any character begins."""

    def __init__(self, text: bytes, known: ChunkSummaries):
        self.text, self.ends = text, chunk_ends(text)
        starts = [0, *self.ends]
        found = [known[text[a:b]] for a, b in zip(starts, self.ends)]
        self.until = list(accumulate(n for n, _ in found))
        self.length = self.until[-1] if found else 0
        most = max(map(len, known.markers)) - 1
        seams = (text[max(0, e - most) : e + most] for e in self.ends[:-1])
        self.marked = any(has for _, has in found) or any(m in seam for seam in seams for m in known.markers)

    def byte_of(self, character: int) -> int:
        if character >= self.length:
            return len(self.text)
        k = bisect_right(self.until, character)
        start, before = (self.ends[k - 1], self.until[k - 1]) if k else (0, 0)
        return start + int(character_starts(self.text[start : self.ends[k]])[character - before])


def _draw(k: int, seed: int, doc_id: str) -> Column:
    """The ``k``-th group of eight hexadecimal digits in the SHA-256 of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}")


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """One training sample per document, cut at two random characters.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form ``psm`` puts prefix, suffix and middle
    after their markers in this order; ``spm``, given to ``spm_percent`` of the cut
    texts, starts with the suffix; ``plain`` is the text as it is, for about
    ``plain_percent`` of all texts and for those that are empty or hold a marker.
    The draws depend on ``seed`` and the id alone, so a rerun gives the same samples
    and repeated ids are cut at the same draws.  Null texts count as empty.
    """
    marks = tuple(m.encode() for m in markers)
    p, s, m = marks
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.binary())])

    def transform(batches):
        known = ChunkSummaries(marks)
        for batch in batches:
            out = {f.name: [] for f in schema}
            for doc_id, text, h1, h2, h3, h4 in zip(*(c.to_pylist() for c in batch.columns)):
                cut = CutText(text, known)
                first, second = sorted((h1 % (cut.length + 1), h2 % (cut.length + 1)))
                if not text or cut.marked or h3 % 100 >= 100 - plain_percent:
                    row = doc_id, cut.length, "plain", None, None, text
                else:
                    a, b = cut.byte_of(first), cut.byte_of(second)
                    prefix, middle, suffix = text[:a], text[a:b], text[b:]
                    spm = h4 % 100 < spm_percent
                    joined = b"".join((s, suffix, p, prefix, m, middle) if spm else (p, prefix, s, suffix, m, middle))
                    row = doc_id, cut.length, "spm" if spm else "psm", first, second - first, joined
                for values, value in zip(out.values(), row):
                    values.append(value)
            yield table(out, schema)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *(_draw(k, seed, "doc_id") for k in range(4)))
    samples = texts.mapInArrow(transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return samples.withColumn("output", F.col("output").cast("string"))


def original_text(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that a sample was made from."""
    p, s, m = markers
    moved, middle = F.substring_index(output, m, 1), F.substring_index(output, m, -1)

    def joined(first: str, second: str, prefix_first: bool) -> Column:
        one = F.substring_index(F.substr(moved, F.lit(len(first) + 1)), second, 1)
        two = F.substring_index(moved, second, -1)
        return F.concat(one, middle, two) if prefix_first else F.concat(two, middle, one)

    return F.when(F.col(form) == "psm", joined(p, s, True)).when(F.col(form) == "spm", joined(s, p, False)).otherwise(F.col(output))

"""Benchmark passages in training documents, by greedy string tiling."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from marketbars.llm.common import id_and_text, keep_texts, table

WORD = re.compile(r"\w+")
MIX = 0x9E3779B97F4A7C15
FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int32()), ("longest_tile", pa.int32())])


def window_hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """A rolling polynomial hash of every ``n`` tokens in a row."""
    out = np.zeros(max(0, len(ids) - n + 1), np.uint64)
    for k in range(n):
        out = out * np.uint64(MIX) + ids[k : k + len(out)].astype(np.uint64)
    return out


def free_windows(free: np.ndarray, n: int) -> np.ndarray:
    """Starts of the windows of ``n`` tokens that hold no marked one."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[n:] == taken[: len(taken) - n]) if len(free) >= n else np.zeros(0, int)


def tile(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling by running Karp-Rabin matching.

    Looks for common runs of unmarked tokens, longest first, and marks them in
    both sequences until none of ``least`` tokens is left.  Returns (start in
    the item, start in the document, length) of each tile.
    """
    free_item, free_doc, tiles = np.ones(len(item), bool), np.ones(len(doc), bool), []
    size = max(least, min(len(item), len(doc)))
    while size >= least:
        at_doc, at_item = free_windows(free_doc, size), free_windows(free_item, size)
        in_doc, in_item = window_hashes(doc, size), window_hashes(item, size)
        wanted = np.isin(in_doc[at_doc], in_item[at_item])
        places = defaultdict(list)
        for j in at_doc[wanted]:
            places[int(in_doc[j])].append(int(j))
        matches, before = [], len(tiles)
        for i in at_item if places else ():
            for j in places.get(int(in_item[i]), ()):
                n = size
                while i + n < len(item) and j + n < len(doc) and free_item[i + n] and free_doc[j + n] and item[i + n] == doc[j + n]:
                    n += 1
                if (item[i : i + size] == doc[j : j + size]).all():
                    matches.append((n, int(i), j))
        for n, i, j in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
            if free_item[i : i + n].all() and free_doc[j : j + n].all():
                free_item[i : i + n] = free_doc[j : j + n] = False
                tiles.append((i, j, n))
        if size == least and len(tiles) == before:
            break  # until then, matches cut short by new tiles may still be long enough
        size = max(least, size // 2)
    return tiles


class Benchmark:
    """A block of test items: their tokens and the runs of tokens that seed a match."""

    def __init__(self, items: list[tuple[int, str]], seed_words: int):
        self.seed_words, self.words, self.items = seed_words, {}, []
        seeds, owners = [], []
        for item_id, text in items:
            ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in WORD.findall(text.lower())], np.int64)
            if len(ids):
                own = np.unique(window_hashes(ids, min(seed_words, len(ids))))
                seeds.append(own)
                owners.append(np.full(len(own), len(self.items)))
                self.items.append((item_id, ids))
        seeds, owners = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((seeds, np.uint64), (owners, int)))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], owners[order]
        self.short = sorted({len(ids) for _, ids in self.items if len(ids) < seed_words})

    def leaks(self, text: str, coverage: float) -> list[tuple[int, float, int, int]]:
        """(item, share of its tokens that tiles cover, tiles, longest tile) of each leaked item."""
        known = self.words.get
        ids = np.array([known(w, 0) for w in WORD.findall(text.lower())], np.int64)
        hit = set()
        for n in (self.seed_words, *self.short):
            starts = free_windows(ids > 0, n)
            if len(starts):
                own = np.unique(window_hashes(ids, n)[starts])
                a, b = np.searchsorted(self.seeds, own), np.searchsorted(self.seeds, own, "right")
                hit.update(o for x, y in zip(a[a < b], b[a < b]) for o in self.owners[x:y].tolist())
        found = []
        for k in sorted(hit):
            item_id, item = self.items[k]
            tiles = tile(item, ids, min(self.seed_words, len(item)))
            covered = sum(n for _, _, n in tiles) / len(item)
            if covered >= coverage:
                found.append((item_id, covered, len(tiles), max(n for _, _, n in tiles)))
        return found


def benchmark_blocks(benchmark: DataFrame, seed_words: int = 5, block_bytes: int = 8 << 20) -> list[Broadcast]:
    """The test items with a text, in blocks of at most ``block_bytes`` of text (or one item)."""
    context, blocks, items, size = benchmark.sparkSession.sparkContext, [], [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        if items and size + len(row.text) > block_bytes:
            blocks.append(context.broadcast(Benchmark(items, seed_words)))
            items, size = [], 0
        items.append((row.item_id, row.text))
        size += len(row.text)
    return [*blocks, context.broadcast(Benchmark(items, seed_words))]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, seed_words: int = 5, block_bytes: int = 8 << 20) -> DataFrame:
    """Documents that hold a benchmark item, whole or in reordered passages.

    Items are taken in blocks (see :func:`benchmark_blocks`), so what a task holds doesn't grow with the benchmark; every document is
    compared with each block.  A document that shares ``seed_words`` words in a
    row with an item is tiled against it, and reported if the tiles cover at least
    ``coverage`` of the item's words.  One row per document row and leaked item.
    Items and documents without words match nothing; repeated items are reported
    each.
    """
    found = None
    for shared in benchmark_blocks(benchmark, seed_words, block_bytes):

        def search(batches, shared=shared):
            for batch in batches:
                rows = [(i, *leak) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for leak in shared.value.leaks(t, coverage)]
                columns = zip(*rows) if rows else [[] for _ in FOUND]
                yield table(dict(zip(FOUND.names, map(list, columns))), FOUND)

        part = id_and_text(docs).mapInArrow(search, "doc_id long, item_id long, coverage double, n_tiles int, longest_tile int")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, seed_words: int = 5) -> DataFrame:
    """``docs`` without the rows that :func:`benchmark_leaks` reports."""
    for shared in benchmark_blocks(benchmark, seed_words):
        docs = keep_texts(docs, lambda text, shared=shared: not shared.value.leaks(text, coverage))
    return docs

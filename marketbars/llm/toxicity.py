"""Toxic documents and the sentences that make them so, by multiple-instance learning."""

from __future__ import annotations

import re
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import id_and_text, keep_texts, table

BITS = 18
SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w+")
#: Words whose weight a worker remembers, some 150 bytes each; beyond it the memory starts anew.
REMEMBERED_WORDS = 100_000


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its beginnings, for inflected and compound forms."""
    parts = [word, *(f"^{word[:n]}" for n in (4, 6) if len(word) >= n)]
    return [zlib.crc32(p.encode()) >> 32 - BITS for p in parts]


def sentences(text: str) -> list[tuple[int, int]]:
    """(start, end) of each stretch between sentence ends."""
    cuts = [0, *(m.end() for m in SENTENCE_END.finditer(text)), len(text)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


@dataclass
class ToxicityModel:
    """Word-feature weights and the score that every sentence starts from."""

    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.known: dict[str, float] = {}
        self.of_feature = self.weights.tolist()

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.bias)

    def word(self, word: str) -> float:
        value = self.known.get(word)
        if value is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            value = self.known[word] = sum(map(self.of_feature.__getitem__, word_features(word)))
        return value

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability and (start, end, probability) of each sentence."""
        low, word = text.lower(), self.word
        if len(low) != len(text):  # a few capitals lower to two characters
            low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        spans = sentences(low) or [(0, 0)]
        z = np.array([sum(map(word, WORD.findall(low, a, b))) for a, b in spans], float) + self.bias
        p = 1 / (1 + np.exp(-z.clip(-30, 30)))
        return float(-np.expm1(np.log1p(-p.clip(max=1 - 1e-12)).sum())), [(a, b, float(q)) for (a, b), q in zip(spans, p)]


def fit(texts: list[str], toxic: np.ndarray, epochs: int = 6, batch: int = 128, rate: float = 0.7, decay: float = 2e-5, seed: int = 0) -> ToxicityModel:
    """Learn sentence scores from document labels alone.

    A document is clean if all its sentences are (noisy-or), so the gradient of
    a toxic document's loss goes to the sentences most likely to be at fault.
    """
    flat, of_sentence, n_sentences, seen = [], [], [], {}
    for text in texts:
        low, sizes, own = text.lower(), [], array("i")
        if len(seen) > REMEMBERED_WORDS // 2:
            seen.clear()
        for a, b in sentences(low) or [(0, 0)]:
            before = len(own)
            for w in WORD.findall(low, a, b):
                own.extend(seen.get(w) or seen.setdefault(w, word_features(w)))
            sizes.append(len(own) - before)
        flat.append(np.frombuffer(own, np.int32))
        of_sentence.append(sizes)
        n_sentences.append(len(sizes))
    first = np.concatenate([[0], np.cumsum(n_sentences)]).astype(int)
    sizes = np.array([n for s in of_sentence for n in s], int)
    w, bias, squares, bias_squares = np.zeros(1 << BITS), -5.0, np.full(1 << BITS, 1e-4), 1e-4
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for docs in np.array_split(order.permutation(len(texts)), max(1, len(texts) // batch)):
            own = np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])
            features = np.concatenate([flat[d] for d in docs])
            at = np.repeat(np.arange(len(own)), sizes[own])
            z = (np.bincount(at, w[features], len(own)) + bias).clip(-30, 30)
            p = 1 / (1 + np.exp(-z))
            starts = np.concatenate([[0], np.cumsum(np.array(n_sentences)[docs])[:-1]]).astype(int)
            p_doc = -np.expm1(np.add.reduceat(np.log1p(-p.clip(max=1 - 1e-12)), starts))
            pull = p * np.repeat((p_doc - toxic[docs]) / p_doc.clip(1e-9), np.array(n_sentences)[docs]) / len(docs)
            slope = np.bincount(features, pull[at], 1 << BITS)
            touched = np.flatnonzero(slope)
            slope = slope[touched] + decay * w[touched]
            squares[touched] += slope**2
            w[touched] -= rate * slope / np.sqrt(squares[touched])
            bias_squares += pull.sum() ** 2
            bias -= rate * pull.sum() / np.sqrt(bias_squares)
    return ToxicityModel(w.astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 12_000) -> ToxicityModel:
    """Fit on at most ``max_docs`` labelled documents, drawn evenly by a hash of their id.

    Rows without an id, text or label are left out; with no labelled text at all
    the model calls everything clean.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").toPandas()
    if rows.empty:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -5.0)
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Each row's ``doc_id``, ``score``, ``predicted`` and the offending sentences.

    ``sentences`` lists (start, end, score) of sentences at or above the
    threshold, or the worst one if only their combination reaches it; it is
    empty for clean documents.  Null and empty texts get the score of an empty
    sentence.
    """
    spot = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32()), ("sentences", pa.list_(spot))])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for batch in batches:
            scores, spots = [], []
            for text in batch.column(1).to_pylist():
                p, parts = shared.value.score(text)
                scores.append(p)
                found = [x for x in parts if x[2] >= threshold] or [max(parts, key=lambda x: x[2])] if p >= threshold else []
                spots.append([{"start": a, "end": b, "score": q} for a, b, q in found])
            yield table({"doc_id": batch.column(0), "score": scores, "predicted": [int(p >= threshold) for p in scores], "sentences": spots}, schema)

    return id_and_text(docs).mapInArrow(judge, "doc_id long, score double, predicted int, sentences array<struct<start: long, end: long, score: double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda text: shared.value.score(text)[0] < threshold)

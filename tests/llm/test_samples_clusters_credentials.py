"""Infill samples, vector clusters and credentials against plain Python, on small tables with odd rows."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.llm import centroids, credentials, infill

RNG = np.random.default_rng(7)
LONG = "".join(RNG.choice(list("xyz déè😀\n"), 40_000))
#: Made up for the tests; columns have names that the operators use themselves.
TEXTS = [(1, None), (2, ""), (3, "x"), (4, "<S>"), (5, LONG), (6, "y" + LONG), (7, LONG[:20_000] + "<M>" + LONG), (8, "é" * 700), (8, "été"), (None, "no id")]
SCHEMA = "doc_id long, text string, n long, form string, h1 string, row_id long, kind string, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 0, "", "", 0, "", "") for row in TEXTS], SCHEMA)


def test_infill_samples_give_back_their_texts(docs):
    samples = infill.fill_in_middle(docs, plain_percent=0, spm_percent=50).withColumn("text", infill.original_text())
    rows = samples.collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == sorted((i or 0, t or "") for i, t in TEXTS)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert r.n == len(r.text)
        assert (r.form == "plain") == (r.doc_id in (1, 2, 4, 7)) == (r.middle_chars is None)
        if r.form == "psm":
            prefix, middle = r.text[: r.prefix_chars], r.text[r.prefix_chars :][: r.middle_chars]
            assert r.output == f"<P>{prefix}<S>{r.text[len(prefix + middle):]}<M>{middle}"
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_a_shared_passage_gives_the_same_chunks():
    cut = lambda text: [text[a:b] for a, b in zip([0, *infill.chunk_ends(text)], infill.chunk_ends(text))]
    one, other = cut(LONG.encode()), cut(("another start " + LONG).encode())
    assert b"".join(one) == LONG.encode()
    assert len(set(one) & set(other)) > len(one) / 2


@pytest.mark.parametrize("at", range(500, 530))
def test_characters_and_markers_on_chunk_borders(at):
    text = "a" * at + "é<P>" + "b" * 9000
    cut = infill.CutText(text.encode(), infill.ChunkSummaries((b"<P>",)))
    assert cut.marked and cut.length == len(text)
    assert [cut.byte_of(k) for k in (0, at, at + 1, len(text))] == [0, at, at + 2, len(text) + 1]


@pytest.mark.parametrize("dims, bits", [(2, 3), (3, 2), (4, 1)])
def test_the_curve_visits_neighbouring_cells(dims, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dims)))
    keys = [k.tobytes() for k in centroids.hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_boxes_rule_out_far_centroids_only():
    vectors, means = RNG.integers(0, 50, (30, 5)), RNG.integers(0, 200, (20, 5))
    near = centroids.possible(vectors.min(0), vectors.max(0), means)
    assert set(((vectors[:, None] - means) ** 2).sum(2).argmin(1)) <= set(near) and len(near) < 20


@pytest.mark.parametrize("factor", [1, 1 << 40])
def test_clusters_equal_brute_force(spark, monkeypatch, factor):
    monkeypatch.setattr(centroids, "BLOCK", 7)
    rows = [(k, [float(x) for x in RNG.integers(-9, 9, 3) + 30 * (k % 4)], 0) for k in range(80)] + [(100 + k, [1.0, 2.0, 3.0], 0) for k in range(40)]
    odd = [(200, None, 0), (201, [1.0], 0), (202, [1.0, None, 2.0], 0), (203, [1.0, float("nan"), 2.0], 0), (204, [float("inf"), 1.0, 2.0], 0), (205, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int")
    kept = [(i, [int(x) * factor for x in v]) for i, v, _ in rows]
    first = table.where(F.size("embedding") == 3).orderBy(F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)).select("vec_id").collect()
    start = [r.vec_id for r in first if r.vec_id < 200][:6]
    means = [dict(kept)[i] for i in start]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for turn in range(4):
        own = {i: min(range(6), key=lambda k: (far(v, means[k]), k)) for i, v in kept}
        if turn < 3:
            groups = [[v for i, v in kept if own[i] == k] for k in range(6)]
            means = [[sum(x) // len(g) for x in zip(*g)] if g else m for g, m in zip(groups, means)]
    fits = lambda n: n if n < 1 << 63 else None
    got = centroids.cluster_vectors(table, size=3, count=6, rounds=3, factor=factor).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == {i: (own[i], fits(far(v, means[own[i]]))) for i, v in kept}
    assert {r.inertia for r in got} == {fits(sum(far(v, means[own[i]]) for i, v in kept))}
    assert centroids.cluster_vectors(table.where("vec_id > 200"), size=3).count() == 0


SURE = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12), "access": ("(AKIA[A-Z0-9]+)", 18), "hex": ("([0-9a-f]+)", 16)}


def test_sure_credentials_equal_plain_patterns(spark):
    # made-up pieces that form secrets, near misses and words
    parts = ["token", "SECRET", "=", ": ", '"', "AKIA", "ABCDEFGHIJKLMN", "0123456789abcdef", "abc", "é😀", " ", "\n", "\n\n", "user: bob", "https://host.example/x"]
    texts = ["".join(RNG.choice(parts, RNG.integers(1, 14))) for _ in range(600)]
    rows = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = sorted((m.start(), list(SURE).index(k), k, m.end()) for k, (p, n) in SURE.items() for m in re.finditer(p, texts[r.doc_id]) if len(m.group(1)) >= n)
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in SURE] == [(k, a, b) for a, _, k, b in want]


def test_doubtful_parts_need_their_complement(spark, docs):
    # made up
    cases = {
        "user: bob password: hunter2 at https://a.example/b": {"login", "secret", "endpoint"},
        "password: hunter2": set(), "user: bob": set(), "user: bob at https://a.example/b": set(),
        "password: hunter2 at https://a.example/b": {"secret"},
        "user: bob\n\npassword: hunter2": set(), "user: bob" + " x" * 300 + " password: hunter2": set(),
        "login=bob token=abcdefghijklmnop": {"login", "assign"},
    }
    rows = credentials.find_credentials(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    assert {list(cases)[r.doc_id]: {s.kind for s in r.spans} for r in rows} == cases
    assert all(r.spans == [] for r in credentials.find_credentials(docs).collect())
    assert credentials.find_credentials(docs).count() == len(TEXTS)
    assert credentials.find_credentials(docs.limit(0)).count() == 0

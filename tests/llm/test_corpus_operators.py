"""Corpus operators against brute force and exact round trips, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketbars.llm import char_tagger, group_join, packing, pii, pivots, records, suffixes, tiling, toxicity, url_filter, wrappers
from marketbars.llm.common import keep_texts, split_by_ids, tokenizer_file, work_path
from marketbars.llm.components import connected
from marketbars.llm.tokens import TokenEncoder

# All texts below are made up for the tests.
RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdefghijk"), 5)) for _ in range(400)]
PASSAGE = " ".join(RNG.choice(WORDS, 60))
LONG = " ".join(RNG.choice(WORDS, 9000))
#: Columns whose names the operators use themselves.
CLASHING = "score double, spans string, start long, token string, group long, part long, digest string, host string, rule string"
SCHEMA = f"doc_id long, text string, source string, {CLASHING}"


def words(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


BASE = words(200)
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace(BASE.split()[50], "changed", 1)), (4, None), (5, ""), (6, "two words"), (7, "Two  WORDS"),
    (8, words(30) + " " + PASSAGE + " " + words(30)), (9, PASSAGE + "\n" + PASSAGE), (10, LONG), (11, words(20) + " " + LONG[100:20_000]),
    (12, " \n\t "), (13, "été où 日本 " * 30), (6, "two words"), (None, "no id " + PASSAGE),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "a", "b"][k % 4], *[None] * 9) for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_equal_brute_force(docs, nothing):
    seen, want = {}, {}
    for known, i, text in sorted({(i is not None, i or 0, t or "") for i, t in TEXTS}):
        data, gone = text.encode(), set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.setdefault(data[k : k + 100], (i, k))
        want[i if known else None] = (len(data), len(gone), bytes(b for k, b in enumerate(data) if k not in gone))
    rows = suffixes.remove_repeats(docs).collect()
    assert len(rows) == len(TEXTS)
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows} == want
    assert suffixes.remove_repeats(nothing).count() == 0


def test_one_changed_byte_makes_other_surroundings():
    text = words(60).encode()
    for cut in (text, text[130:], text[:230], text[150:262]):  # whole surroundings, and sides cut by the text's ends
        for a in suffixes.anchors(1, cut):
            first, end = int(a["at"]) - int(a["left"]), int(a["at"]) + suffixes.SEED + int(a["right"])
            for k in {*range(first, end)} - {*range(int(a["at"]), int(a["at"]) + suffixes.SEED)}:
                changed = suffixes.anchors(1, cut[:k] + b"#" + cut[k + 1 :])
                assert a["around"] not in changed["around"][changed["at"] == a["at"]], (int(a["at"]), k)


def test_a_common_passage_is_dealt_to_several_tasks(spark):
    passage = words(12)  # shorter than a stretch, in other surroundings each time
    rows = [(k, f"{words(20)} {passage} {words(20) if k % 3 else BASE}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    spans = lambda **more: {(r.doc_id, k) for r in suffixes.repeated_spans(docs, **more).collect() for k in range(r.start, r.end)}
    assert spans(task_texts=5) == spans() != set()
    asked = spark.createDataFrame([(k, 0, 100, 7 if k < 30 else k) for k in range(40)], "doc_id long, start long, end long, seed long")
    assert {r.doc_id for r in suffixes.with_parts(asked, 8, 5).where("part IS NULL").collect()} == set(range(30))


@pytest.mark.parametrize("text", [b"banana", b"aaaaaa", b"abababab", b"mississippi", b"zyxw", b"b"])
def test_suffixes_are_sorted(text):
    symbols = np.append(np.frombuffer(text, np.uint8).astype(np.int16) + 1, 0)
    wide = np.concatenate([np.frombuffer(text, np.uint8), np.zeros(9, np.uint8)]).astype(np.uint64)
    keys = sum(wide[k : k + len(symbols)] << np.uint64(56 - 8 * k) for k in range(8))
    order = suffixes.sorted_suffixes(symbols, keys)
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: text[i:])


def test_components_equal_brute_force(docs, nothing):
    sets = {}
    for i, t in TEXTS:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    rows = group_join.overlap_components(docs, words=4, percent=85).collect()
    assert len(rows) == len(TEXTS)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert group_join.overlap_components(nothing).count() == 0
    kept = group_join.keep_one_of_each(docs, words=4, percent=85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 8, 9, 10, 11, 12, 13]


def test_links_at_the_threshold_in_groups_of_mixed_sizes(spark):
    # words in the order in which documents choose their rarest
    own, v1, v2, c1, between, *c, last = sorted((f"w{k}" for k in range(22)), key=lambda w: group_join.shingle_set(w, 1)[0])
    texts = [[v1, v2, c1, between, *c[:-1], last], [v1, v2, c1, *c], [v1, v2, c1, *c[:-1]], [own, c1, *c]]
    assert [len(t) for t in texts] == [20, 19, 18, 18]  # the last shares 17 of 20 with the second only
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in group_join.overlap_components(docs, words=1, percent=85).collect()} == {0}


def test_only_texts_that_may_be_linked_are_fetched(spark, monkeypatch):
    """Documents 0 to 29 share a third of their words, 30 and 31 nearly all; only the latter two can be linked."""
    common = " ".join(f"c{k}" for k in range(40))
    texts = [f"{common} " + " ".join(f"w{d}x{k}" for k in range(80)) for d in range(31)]
    docs = spark.createDataFrame([*enumerate(texts), (31, texts[30] + " more")], "doc_id long, text string")
    fetched = set()

    def saved(df, name, save=group_join.saved):
        out = save(df, name)
        if name == "alike":
            fetched.update(r.doc_id for r in out.select("doc_id").collect())
        return out

    monkeypatch.setattr(group_join, "saved", saved)
    found = {r.doc_id: r.component_id for r in group_join.overlap_components(docs, words=1, percent=85).collect()}
    assert found == {d: min(d, 30) for d in range(32)}
    assert fetched == {30, 31}


@pytest.mark.parametrize("percent", [50, 85])
def test_sketches_never_rule_out_a_link(percent):
    random = np.random.default_rng(5)
    pool = random.integers(0, 1 << 64, 400, np.uint64)
    sets = [np.unique(random.choice(pool[: 20 * k], 12 * k)) for k in (1, 2, 3, 5, 9, 20) for _ in range(12)]
    sets += [s[random.random(len(s)) < 0.95] for s in sets]
    ids, sizes = np.arange(len(sets)), np.array(list(map(len, sets)))
    asks = ids >= len(sets) // 2
    stay = group_join.may_link(ids, sizes, [group_join.sketch(s) for s in sets], asks, ids, percent)
    pairs = [(a, b) for a in ids[asks] for b in ids[~asks] if group_join.linked(sizes[a], sizes[b], len(np.intersect1d(sets[a], sets[b])), percent)]
    assert pairs and all(stay[a] and stay[b] for a, b in pairs)


def test_a_large_batch_is_filtered_in_pieces():
    docs = SimpleNamespace(columns=["doc_id", "text"], schema=None, mapInArrow=lambda choose, schema: choose)
    batch = pa.record_batch({"doc_id": range(1201), "text": [None, "keep", "drop"] * 400 + ["keep"]})
    pieces = list(keep_texts(docs, lambda text: text != "drop")([batch]))
    assert len(pieces) > 1 and max(p.num_rows for p in pieces) <= 500
    assert [i for p in pieces for i in p.column(0).to_pylist()] == [i for i in range(1201) if i % 3 != 2]


def test_repeated_shingles_are_counted():
    sets = [np.unique(RNG.integers(0, 60, 20).astype(np.uint64)) for _ in range(5)]
    want = sorted((int(s), n) for s, n in Counter(np.concatenate(sets).tolist()).items() if n > 1)
    assert list(zip(*(x.tolist() for x in group_join.repeated(sets)))) == want
    assert [len(x) for x in group_join.repeated([])] == [0, 0]


def test_ids_split_rows_without_losing_any(spark):
    rows = spark.createDataFrame([(k if k < 50 else None, str(k)) for k in range(60)], "doc_id long, text string")
    for classes in (1, 7, 1 << 20):
        maybe, surely_not = (df.select("doc_id").collect() for df in split_by_ids(rows, rows.where("doc_id % 10 = 3"), classes))
        assert sorted(r.doc_id for r in maybe + surely_not) == list(range(50))
        assert {3, 13, 23, 33, 43} <= {r.doc_id for r in maybe}


def test_a_large_group_of_near_copies_with_stragglers_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(group_join, "GROUP_SIZE", 8)
    base, rng = [f"w{k}" for k in range(60)], np.random.default_rng(1)
    texts = {}
    for k in range(70):  # up to 12 changed words, so that many copies lie just beyond a link with most others
        text = list(base)
        for at in rng.choice(60, k % 13, replace=False):
            text[at] = f"new{rng.integers(4)}"
        texts[k] = set(text)
    component = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            near = [component[b] for b in texts if 100 * len(texts[a] & texts[b]) >= 85 * len(texts[a] | texts[b])]
            component[a] = min(near)
    docs = spark.createDataFrame([(k, " ".join(sorted(t))) for k, t in texts.items()], "doc_id long, text string")
    assert len(set(component.values())) > 3
    assert {r.doc_id: r.component_id for r in group_join.overlap_components(docs, words=1, percent=85).collect()} == component


@pytest.mark.parametrize("percent", [50, 80, 85, 90])
def test_fewest_shared_shingles_for_any_size_between(spark, percent):
    sizes = spark.range(1, 61).selectExpr("id AS n", f"explode(sequence(ceil({percent} * id / 100), floor(100 * id / {percent}))) AS m")
    sizes = sizes.selectExpr("n", "m", f"{group_join.least_shared('n', 'm', percent)} AS needed")
    ranges = sizes.alias("a").join(sizes.alias("b"), "n").where("a.m <= b.m").selectExpr("n", "a.m AS low", "b.m AS high")
    bound = ranges.join(sizes, "n").where("m BETWEEN low AND high").selectExpr("needed", f"{group_join.least_shared_between('n', 'low', 'high', percent)} AS bound")
    assert bound.where("bound > needed").count() == 0


def test_connected_follows_long_chains(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 95)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, 90: 90, 95: 90, 100: 90}


def test_tiles_cover_reordered_passages(spark, docs, nothing):
    parts = PASSAGE.split()
    reordered = " ".join(parts[30:] + ["between"] + parts[:30])
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, reordered), (3, None), (4, ""), (5, words(40)), (6, "two words")], "item_id long, text string")
    rows = tiling.benchmark_leaks(docs, benchmark, coverage=0.9).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(d, i) for d in (8, 9, None) for i in (1, 2)} | {(6, 6), (7, 6)}
    assert {r.n_tiles for r in rows if (r.doc_id, r.item_id) == (8, 2)} == {2}
    assert {r.doc_id for r in tiling.drop_leaked(docs, benchmark, 0.9).collect()} == {i for i, _ in TEXTS} - {6, 7, 8, 9, None}
    assert tiling.benchmark_leaks(nothing, benchmark).count() == tiling.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_match_cut_short_by_a_tile_is_tiled():
    item = np.arange(16)
    doc = np.array([*range(6), 90, *range(5, 12), 91, 92, 93])
    assert sorted(tiling.tile(item, doc, 5)) == [(0, 0, 5), (5, 7, 7)]


@pytest.mark.parametrize("text", ["", "  a b", "a\n\nb", "a \nb", "don't 'll", "end.\nNext one!! 3.5, x²,", "tab\tx", "été, où?", "日本 語、x", "x\n", " lead", "trail ", "<|endoftext|> x", LONG[:3000]])
def test_encoder_equals_the_library(text):
    encoder = TokenEncoder(tokenizer_file())
    assert np.frombuffer(encoder.encode(text), "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def _ids(text):
    return Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def test_each_word_of_a_task_is_encoded_once():
    model = TokenEncoder(tokenizer_file())
    asked = []
    model.words.encode = lambda text: asked.append(text) or b""
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = " ".join(a + b + c + d for a in letters[:16] for b in letters for c in letters for d in letters)
    assert model.encode(text) == model.encode(text)
    assert len(asked) == 16 * 26**3 - 1


def test_records_round_trip(spark, docs, nothing):
    path = work_path(spark, "records")
    records.write_records(docs, path, per_file=4)
    index = records.token_starts(records.read_records(spark, path)).orderBy("start").collect()
    at = 0
    for row, (i, t) in zip(index, sorted(TEXTS, key=lambda x: (x[0] is not None, x[0] or 0)), strict=True):
        ids = np.array(_ids(t) + [0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (i, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    with pytest.raises(ValueError):
        records.unframe(records.frame(b"12345678ab")[:-1] + b"x\n")
    records.write_records(nothing, path + "_none")
    assert records.read_records(spark, path + "_none").count() == 0


def test_packing_places_every_token_once(docs, nothing):
    pieces = packing.pack(docs, window=64, least=8, lane_docs=5).collect()
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    fills = []
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        fills.append(at)
    assert sum(f < 64 for f in fills) <= 1 and max(fills) == 64
    assert sum(fills) == sum(len(_ids(t)) + 1 for _, t in TEXTS)
    long = sorted((p.start, p.ids) for p in pieces if p.doc_id == 10)
    assert np.frombuffer(b"".join(x for _, x in long), "<u2").tolist() == _ids(LONG) + [1]
    assert packing.pack(nothing).count() == 0


def test_windows_keep_the_mixture():
    queues = {"a": [(1, 0, 3000)], "b": [(2, 0, 1000)]}
    pieces = packing.fill_windows(queues, {"a": 3, "b": 1}, {}, window=100, least=10)
    for number in range(40):
        own = [p for p in pieces if p[3] == number]
        assert sum(p[2] for p in own) == 100 and abs(sum(p[2] for p in own if p[5] == "b") - 25) <= 10


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block"), ("com", "/", "allow"), (None, "/", "block")]
    urls = ["http://A.Example.ORG/es/1?x", "https://example.org/es", "http://example.org", "ftp://x.com/de/#a", "http://x.com/d", "notes.example.org/es/",
            None, "", "http://org/", "http://x.net/de/", "http://x.com?u=http://y.org/de/", "http://badorg/"]
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls)], "page_id long, url string, host string")
    for bits in (1, 8):  # few bits: many false positives, which further levels put right
        rows = url_filter.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, action string"), bits_per_key=bits).collect()
        for r in rows:
            m = re.search("://([^/?#]*)([^?#]*)", r.url or "")
            host, path = (m[1].lower(), m[2]) if m else ("", "")
            fits = [(len(h + p), h + p, a) for h, p, a in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
            assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    assert url_filter.filter_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, action string")).count() == 0
    assert {r.verdict for r in url_filter.filter_urls(pages, spark.createDataFrame([], "host string, path string, action string")).collect()} == {"allow"}


def test_nearest_vectors_equal_brute_force(spark):
    vectors = [(k, [float(x) for x in RNG.normal(size=8) / 4], "x") for k in range(300)]
    vectors[7] = (7, vectors[5][1], "x")  # a tie
    odd = [(300, None, None), (400, [None] * 8, None), (500, [float("nan")] * 8, None), (600, [float("inf")] * 8, None), (700, [], None)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, score string")
    found = {}
    for r in pivots.top_inner_products(table, F.col("vec_id") % 100 == 0, k=10, n_pivots=6, block=2).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    v = np.floor(np.array([x for _, x, _ in vectors], np.float32).astype(float) * 1024).astype(int)
    assert set(found) == {0, 100, 200}
    for q, hits in found.items():
        want = sorted(((-int(v[i] @ v[q]), i) for i in range(300) if i != q))[:10]
        assert hits == {k + 1: (i, -s) for k, (s, i) in enumerate(want)}
    assert pivots.top_inner_products(table.limit(0), F.lit(True)).count() == 0


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><a href=/>Home</a></header>
<ul class="menu"><li>One<li>Two</ul><div id="story"><h2>Title {k}</h2><p>First &amp; <b>bold{k}</b>,
 text {k}<br>more<p>Second {k}<div class="comments"><p>Nice!</p></div></div><form>Mail: <input></form><footer>Foot</footer>"""


def test_page_wrappers(spark):
    rows = [(k, f"http://h.example/{k}", PAGE.format(k=k), "x") for k in range(5)]
    rows += [(10, None, None, "x"), (11, "http://h.example/", "", "x"), (12, "http://z.example/", "<article><p>A<p>B</article><nav>N</nav><foo", "x"), (12, "", "<", None)]
    found = [(r.page_id, r.text, r.n_chars) for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()]
    want = [(k, f"Title {k}\nFirst & bold{k}, text {k} more\nSecond {k}") for k in range(5)] + [(10, ""), (11, ""), (12, "A\nB"), (12, "<")]
    assert sorted(found) == sorted((k, t, len(t)) for k, t in want)
    assert wrappers.infer([r[2] for r in rows[:5]]) == "div.story"
    node = wrappers.align(wrappers.stream(wrappers.parse("<ul><li>a<li>b</ul><p>x")), wrappers.stream(wrappers.parse("<ul><li>a</ul><h1>t</h1><p>y")))
    assert [(x[0], x[2], x[3]) for x in node] == [("ul", False, False), ("h1", True, False), ("p", False, False)]
    assert node[0][1][0][3] and node[2][1] == [("text", None)]  # a repeated item, and a slot


def test_every_kind_of_page_has_its_article(spark):
    shop = "<div id=top>Shop</div><div id=item><p>Goods {k}</p></div><div id=terms><p>Terms of sale</p></div>"
    story = "<div id=top>News</div><div id=story><p>{same} {k}</p></div><div id=terms><p>Terms of use</p></div>"
    pages = [(k, (shop if k % 10 == 0 else story).format(k=k, same="same words " * 10)) for k in range(60)]
    rows = spark.createDataFrame([(k, "http://h.example/", h) for k, h in pages], "page_id long, url string, html string").repartition(3)
    want = {k: f"Goods {k}" if k % 10 == 0 else "same words " * 10 + str(k) for k in range(60)}
    assert {r.page_id: r.text for r in wrappers.extract_main_text(rows).collect()} == want


@pytest.mark.parametrize("start, end", [
    ("<div id=content class=with-sidebar>", "</div>"), ("<article class='post comments-open'>", "</article>"), ("<form><div id=all>", "</div></form>"),
    ("<article class='post tag-{k} comments-open'>", "</article>")])
def test_marks_do_not_empty_a_page(spark, start, end):
    page = "<nav>Menu</nav>" + start + "<h2 id=related-work>Work {k}</h2><p>Long text {k} of the page itself</p><div class=share>Share</div>" + end
    rows = spark.createDataFrame([(k, f"http://h{k // 4}.example/", page.format(k="abcde"[k])) for k in range(5)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in wrappers.extract_main_text(rows).collect()} == {k: f"Work {x}\nLong text {x} of the page itself" for k, x in enumerate("abcde")}


def test_odd_pages_are_read_to_their_end():
    page = "<article><p>A <svg class='a/b'/> B</p><svg><text>drawn</text></svg><p>C</p>" + "<div>" * 10_000 + "deep" + "</div>" * 10_000 + "<b>" * 5000 + "end</article>"
    assert wrappers.main_text(page, None) == "A B\nC\ndeep\nend"
    assert wrappers.infer([page, page.replace("deep", "other")]) is not None


def test_emails_equal_the_plain_pattern():
    plain, rng = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), np.random.default_rng(3)
    for _ in range(5000):
        text = "".join(rng.choice(list("ab.@-é @."), rng.integers(16)))
        assert list(pii.email_spans(text)) == [m.span() for m in plain.finditer(text)]
    assert list(pii.email_spans("a" * 3_000_000 + "é@b.c" * 100_000)) == []  # in time proportional to the text


def test_tagger_slopes():
    model = char_tagger.CharTagger(3, 4)
    model.w = {k: v.astype(float) for k, v in model.w.items()}
    codes, tags = RNG.integers(0, 131, (3, 7)), RNG.integers(0, 3, (3, 7))
    slopes = model.gradients(codes, tags)[1]
    for name, w in model.w.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), w.shape)
        losses = []
        for step in (1e-4, -2e-4):
            w[at] += step
            losses.append(model.gradients(codes, tags)[0])
        w[at] += 1e-4
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(slopes[name][at], rel=1e-2)


def test_personal_data(spark, nothing):
    line = "Write to jo.doe@mail.example.com or +1 (212) 555-0199, host 10.0.0.255, card 4111 1111 1111 1111. "
    texts = [words(12) + " " + line + words(12) for _ in range(150)] + ["version 1.2.3 of 2021, no 999.1.1.1 nor 4111 1111 1111 1112"] * 20
    tagger = pii.fit_tagger(texts, steps=150)
    rows = [(1, "x" + line, None), (2, None, None), (3, "", None), (4, texts[-1], None), (5, words(20_000) + " a@b.c", None), (1, "x" + line, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in pii.find_personal_data(table, tagger).collect()}
    base = "email:10:33,phone:37:54,ip:61:71,card:78:97"
    assert found[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and set(base.split(",")) <= set(found[1].spans.split(","))
    assert [found[k].n_email + found[k].n_ip + found[k].n_card + found[k].n_phone for k in (1, 2, 3, 4, 5)] == [4, 0, 0, 0, 1]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(table, tagger).collect()}
    assert masked[1] == "xWrite to [EMAIL] or [PHONE], host [IP], card [CARD]. " and masked[2] is None
    assert pii.find_personal_data(nothing, tagger).count() == 0


def test_toxicity_on_held_out_texts(spark, docs, nothing):
    make = lambda bad: ". ".join(words(10) + (f" {RNG.choice(['vileness', 'vilest', 'grubby'])}" if bad and k == 2 else "") for k in range(5))
    labels = np.arange(600) % 3 == 0
    model = toxicity.fit([make(x) for x in labels], labels.astype(float))
    fresh = [(k, make(k % 2 == 0)) for k in range(200)]
    scored = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()}
    assert np.mean([r.predicted == (k % 2 == 0) for k, r in scored.items()]) > 0.97
    hit = next(r for k, r in scored.items() if r.predicted)
    assert re.search("vil|grubby", dict(fresh)[hit.doc_id][hit.sentences[0].start : hit.sentences[0].end])
    assert toxicity.score_toxicity(docs, model).count() == len(TEXTS)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(nothing, toxicity.train(docs, none)).count() == 0

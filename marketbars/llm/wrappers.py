"""Main text of web pages, found with wrappers inferred from each host's pages.

A wrapper is a regular expression without alternatives over a page's tags and
texts.  It starts as one page of a host and is aligned with all others of the same
kind in turn: texts that differ become slots, parts that only some pages have
become optional, and neighbouring equal parts become a repeated group.  The element
whose slots hold the pages' own text is then the article of that kind of page.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import table
from marketbars.llm.url_filter import url_host

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"'/]++|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title|select|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[a-z!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements within each other that a page's tree keeps apart.
DEEPEST = 100
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text, and words in a class, id or role of those that seldom do.
NOT_TEXT = frozenset("nav footer aside button menu dialog".split())
NOT_ARTICLE = frozenset(
    "ad ads adbox adslot advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments commentlist complementary consent "
    "contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices notification pagination popup "
    "promo promotion recommended related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar widget".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that lay out a page, and how many parts of an element a wrapper tells apart.
LAYOUT = frozenset("div section article main table center".split())
MOST_PARTS = 64
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


@dataclass
class Element:
    """One element of a page: its name with class and id, and what it holds."""

    name: str
    label: str = ""
    aside: bool = False
    parts: list = field(default_factory=list)


def doubtful(name: str, marks: list[str]) -> bool:
    """Whether an element's name or marks say that it holds no article text; a heading's only name its topic."""
    return name == "form" or name not in HEADINGS and any(w.lower() in NOT_ARTICLE for v in marks for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", v))


def parse(page: str, kept: frozenset = frozenset()) -> Element:
    """A page's elements and texts; never fails, whatever is unclosed or cut off.

    Doubtful elements are set aside, but for those with a label in ``kept``.
    """
    root = Element("html")
    open_ = [root]
    for m in TOKEN.finditer(page):
        if m["text"]:
            open_[-1].parts.append(m["text"])
        elif m["name"]:
            name = m["name"].lower()
            if m["end"]:
                depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].name == name), 0)
                if depth and (name not in INLINE or all(e.name in INLINE for e in open_[depth:])):
                    del open_[depth:]
            elif name in VOID:
                open_[-1].parts.append(" ")
            elif name not in ("html", "body", "head"):
                if name not in INLINE:  # a block ends an open paragraph, and inline elements left open in it
                    depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].name not in INLINE), 0)
                    if open_[depth].name == "p" or name in CLOSED_BY.get(open_[depth].name, ()):
                        del open_[depth:]
                marks = [v for _, *vs in ATTRIBUTE.findall(m["more"]) for v in vs if v] if "=" in m["more"] else []
                label = ".".join([name, *(re.sub("[0-9]+", "#", v) for v in marks)])
                new = Element(name, label, name in NOT_TEXT or label not in kept and doubtful(name, marks))
                if len(open_) > DEEPEST:  # from here on, elements stand side by side
                    new.aside |= open_.pop().aside
                open_[-1].parts.append(new)
                open_.append(new)
    return root


def text_size(element: Element) -> int:
    """Characters in an element, without those in elements that never hold article text."""
    size, open_ = 0, [element]
    while open_:
        for part in open_.pop().parts:
            if isinstance(part, str):
                size += len(part.strip())
            elif part.name not in NOT_TEXT:
                open_.append(part)
    return size


def stream(element: Element, page_size: int = 0) -> list[tuple]:
    """An element's folded token stream.

    It has ("text", hash), and for elements (label, parts, optional, repeated,
    characters of its own texts, characters of the pages that have it).
    """
    out: list[tuple] = []
    run: list[str] = []

    def end_text() -> None:
        text = " ".join(" ".join(run).split())
        if text:
            out.append(("text", hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()))
        run.clear()

    for part in element.parts:
        if isinstance(part, str):
            run.append(part)
        elif part.name in INLINE:
            run += blocks(part, {})
        else:
            end_text()
            own = sum(len(t.strip()) for p in part.parts if isinstance(p, str) or p.name in INLINE for t in ([p] if isinstance(p, str) else blocks(p, {})))
            out = repeat(out, (part.label, stream(part, page_size), False, False, own, page_size))
    end_text()
    return out


def page_wrapper(root: Element) -> list[tuple]:
    """The wrapper that fits this page only."""
    whole = Element("html", parts=[Element("html", "html", parts=root.parts)])
    return stream(whole, text_size(root))


def repeat(before: list[tuple], node: tuple) -> list[tuple]:
    """Append an element, or merge it with an equal neighbour into a repeated group."""
    if before and before[-1][0] == node[0]:
        last = before[-1]
        return [*before[:-1], (node[0], align(last[1], node[1]), last[2] or node[2], True, last[4] + node[4], max(last[5], node[5]))]
    return [*before, node]


def align(a: list[tuple], b: list[tuple]) -> list[tuple]:
    """The expression that fits both streams."""
    out: list[tuple] = []
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(a[a0:a1], b[b0:b1]):
                if x[0] == "text":
                    out.append(("text", x[1] if x[1] == y[1] else None))
                else:
                    out.append((x[0], align(x[1], y[1]), x[2] or y[2], x[3] or y[3], x[4] + y[4], x[5] + y[5]))
        else:
            for x in [*a[a0:a1], *b[b0:b1]]:
                out.append(("text", None) if x[0] == "text" else (x[0], x[1], True, *x[3:]))
    return shortened(out)


def shortened(nodes: list[tuple]) -> list[tuple]:
    """A long expression with equal parts anywhere in it as one group, so that it doesn't grow with the number of pages."""
    for same in (lambda label: label, lambda label: label.split(".")[0]):
        if len(nodes) <= MOST_PARTS:
            break
        groups: dict[str, tuple] = {}
        for x in nodes:
            label = same(x[0])
            if x[0] == "text":
                groups[label] = ("text", None)
            elif label not in groups:
                groups[label] = (label, *x[1:])
            else:
                y = groups[label]
                groups[label] = (label, align(y[1], x[1]), True, True, y[4] + x[4], y[5] + x[5])
        nodes = list(groups.values())
    return nodes


def slots(nodes: list[tuple], every: bool, kept: frozenset | None = None) -> int:
    """Characters in the slots of ``nodes``, or in all texts.

    What only some pages have is their own text, too.  With ``kept``, elements set
    aside don't count.
    """
    total = 0
    for x in nodes:
        if x[0] != "text" and not (kept is not None and set_aside(x[0], kept)):
            own = every or x[2]
            total += (x[4] if own or any(t[0] == "text" and t[1] is None for t in x[1]) else 0) + slots(x[1], own, kept)
    return total


def set_aside(label: str, kept: frozenset) -> bool:
    name, *marks = label.split(".")
    return name in NOT_TEXT or name == "header" or label not in kept and doubtful(name, marks)


def large_doubtful(nodes: list[tuple], every: bool) -> set[str]:
    """Labels of doubtful elements whose slots hold at least half the text of the pages that have them."""
    out: set[str] = set()
    for x in nodes:
        name, *marks = x[0].split(".")
        if x[0] != "text" and name not in NOT_TEXT:
            own = every or x[2]
            if doubtful(name, marks) and 2 * slots([x], own) >= x[5] > 0:
                out.add(x[0])
            out |= large_doubtful(x[1], own)
    return out


def article_of(wrapper: list[tuple]) -> tuple[str | None, frozenset]:
    """The article's label, and those of doubtful elements that hold article text.

    The article is the innermost element with nearly all of its surroundings' slots.
    If no text differs, as on a single page, all texts count as slots.
    """
    every = not slots(wrapper, False)
    kept = frozenset(large_doubtful(wrapper, every))
    chosen, nodes = None, wrapper[0][1] if wrapper else []
    around = slots(wrapper, every, kept)
    while True:
        inner = [x for x in nodes if x[0] != "text" and not set_aside(x[0], kept)]
        named = [x for x in inner if x[0].split(".")[0] in ("article", "main")]
        size = lambda x: slots([x], every, kept)
        best = max(named or inner, key=size, default=None)
        if best is None or best[3] or best[0].split(".")[0] in ("p", "ul", "ol", "table", *HEADINGS) or not named and size(best) * 5 < around * 4:
            return chosen, kept
        chosen, nodes, every, around = best[0], best[1], every or best[2], size(best)
        if chosen.split(".")[0] == "article":
            return chosen, kept


def infer(pages: list[str]) -> str | None:
    """Align pages of one kind and return the label of their article element."""
    wrapper: list[tuple] | None = None
    for page in pages:
        own = page_wrapper(parse(page))
        wrapper = own if wrapper is None else align(wrapper, own)
    return article_of(wrapper or [])[0]


def page_kind(root: Element) -> str:
    """The same for pages laid out alike: their outer two levels of layout elements, without doubtful ones."""
    found = set()

    def look(element: Element, depth: int) -> None:
        for part in element.parts:
            if isinstance(part, Element) and part.name in LAYOUT and not part.aside:
                found.add(f"{depth}{'.'.join(part.label.split('.')[:2])}")
                if depth < 2 and part.name not in ("article", "main"):
                    look(part, depth + 1)

    look(root, 1)
    return hashlib.blake2b(" ".join(sorted(found)).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def find(element: Element, fits) -> list[Element]:
    """The outermost elements that fit, without those set aside."""
    out: list[Element] = []
    for part in element.parts:
        if isinstance(part, Element) and not part.aside:
            out += [part] if fits(part) else find(part, fits)
    return out


def blocks(element: Element, skip: dict) -> list[str]:
    """The texts of an element's blocks in page order, white space not yet cleaned."""
    out, run = [], []
    for part in element.parts:
        if isinstance(part, str):
            run.append(part)
        elif part.aside:
            continue
        elif part.name in INLINE:
            first, *more = blocks(part, skip) or [""]
            run.append(first)
            for text in more:
                out.append("".join(run))
                run = [text]
        elif part.name not in skip:
            out += ["".join(run), *blocks(part, skip)]
            run = []
    return [*out, "".join(run)]


def main_text(page: str, label: str | None, kept: frozenset = frozenset()) -> str:
    """The article's blocks, one a line, with character references decoded.

    A page that lacks the article element of its kind is read by the standard names.
    """
    root = parse(page, kept)
    found = find(root, lambda e: e.label == label) if label else []
    found = found or find(root, lambda e: e.name == "article") or find(root, lambda e: e.name == "main")
    skip = {} if found else {"header": True}
    texts = (" ".join(html.unescape(t).split()) for e in found or [root] for t in blocks(e, skip))
    return "\n".join(t for t in texts if t)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The article element of each host's kinds of pages, from all pages.

    Tasks align their own pages first, so only small wrappers are shuffled; those of
    one kind are then put together in two steps, as a large host has many.
    """
    schema = pa.schema([("host", pa.string()), ("kind", pa.string()), ("wrapper", pa.string())])

    def begin(batches):
        found: dict[tuple, list] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                root = parse(page)
                key, own = (host, page_kind(root)), page_wrapper(root)
                found[key] = align(found[key], own) if key in found else own
            if len(found) > 10_000:
                yield rows(found)
                found = {}
        yield rows(found)

    def rows(found: dict) -> pa.RecordBatch:
        return table({"host": [h for h, _ in found], "kind": [k for _, k in found], "wrapper": list(map(json.dumps, found.values()))}, schema)

    def joined(part: pd.DataFrame) -> list:
        first, *more = map(json.loads, sorted(part["wrapper"]))
        for wrapper in more:
            first = align(first, wrapper)
        return first

    def join_some(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "kind": [key[1]], "wrapper": [json.dumps(joined(part))]})

    def finish(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        article, kept = article_of(joined(part))
        return pd.DataFrame({"host": [key[0]], "kind": [key[1]], "article": [article], "kept": [sorted(kept)]})

    begun = pages.where("html IS NOT NULL").select("host", "html").mapInArrow(begin, "host string, kind string, wrapper string")
    some = begun.groupBy("host", "kind", F.pmod(F.xxhash64("wrapper"), F.lit(32)).alias("part")).applyInPandas(join_some, "host string, kind string, wrapper string")
    return some.groupBy("host", "kind").applyInPandas(finish, "host string, kind string, article string, kept array<string>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the article's ``text`` and ``n_chars`` of every row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out.  Null and empty pages have an empty text; pages
    without a usable URL count as one host; repeated rows are extracted each.
    """
    own = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))

    def add_kind(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([page_kind(parse(h or "")) for h in batch.column(2).to_pylist()], pa.string())], [*batch.schema.names, "kind"])

    of_kind = own.mapInArrow(add_kind, "page_id long, url string, html string, host string, kind string")
    rows = of_kind.join(host_wrappers(own), ["host", "kind"], "left").select("page_id", "url", "html", "article", "kept")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(batches):
        for batch in batches:
            texts = [main_text(h or "", label, frozenset(kept or ())) for h, label, kept in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield table({"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": list(map(len, texts))}, schema)

    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")

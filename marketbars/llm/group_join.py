"""Documents whose word shingles overlap, by a token-group matrix.

Similar documents are put into groups.  A matrix lists which groups hold a
shingle; a document is compared only with groups that share one of its rarest
shingles, and a group is opened only if the union of its shingles covers enough
of the document's.  Short sketches of the sets first rule out most documents of a
group, so that only texts which may be linked are fetched.  Links found are exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import id_and_text, in_pieces, saved, split_by_ids, table
from marketbars.llm.components import connected

#: Members of a group, and documents compared with it, that one task holds.
GROUP_SIZE = 512
#: Tasks that rows of one large component or group are spread over.
SALTS = 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(int(_MIX), -1, 1 << 64))
_POWERS: dict[int, np.ndarray] = {}

#: A random number per byte, equal for a letter's two cases, and the bytes that words are made of.
_BYTES = np.random.default_rng(2).integers(0, 1 << 64, 256, np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_IN_WORD = bytes(b not in b" \t\n\x0b\x0c\r" for b in range(256))


def powers(factor: int, count: int) -> np.ndarray:
    """``factor`` to the powers 0 to ``count`` - 1 or more, remembered per worker."""
    known = _POWERS.get(factor)
    if known is None or len(known) < count:
        size = max(1 << 16, 1 << (count - 1).bit_length())
        factors = np.full(size, factor, np.uint64)
        factors[0] = 1
        known = _POWERS[factor] = np.multiply.accumulate(factors)
    return known[:count]


def word_hashes(text: bytes) -> np.ndarray:
    """A polynomial hash of each word between ASCII white space, whatever the case of A-Z.

    A word's hash is the difference of two running sums over the text, brought
    back to the word's start by the inverse factor.
    """
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(text.translate(_IN_WORD), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(_MIX, len(data)), out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(_UNMIX, len(data))[starts]


def distinct(ordered: np.ndarray) -> np.ndarray:
    """A sorted array without repeats."""
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of every ``words`` words in a row, or of all words if there are fewer."""
    ids = word_hashes(text.encode("utf-8", "surrogatepass"))
    if not len(ids):
        return ids
    size = min(words, len(ids))
    out = np.full(len(ids) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ ids[k : k + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    out.sort()
    return distinct(out)


def sketch(shingles: np.ndarray) -> bytes:
    """A bit for each hash class that holds a shingle; there are 2 to 4 times as many classes as shingles, but 64 at least."""
    bits = np.zeros(max(64, 1 << (2 * len(shingles)).bit_length()), bool)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def folded(sketches: np.ndarray, length: int) -> np.ndarray:
    """Rows of 64-bit words as sketches of only ``length`` words."""
    return np.bitwise_or.reduce(sketches.reshape(len(sketches), -1, length), axis=1)


def linked(size_a, size_b, common, percent: int):
    """Whether the shared part is at least ``percent`` of the union."""
    return 100 * common >= percent * (size_a + size_b - common)


def rare_first(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """So many shingles, common ones last, that any linked document's choice shares one."""
    is_common = common[np.searchsorted(common, shingles).clip(max=len(common) - 1)] == shingles if len(common) else np.zeros(len(shingles), bool)
    ordered = np.concatenate([shingles[~is_common], shingles[is_common]])
    return ordered[: len(shingles) - -(-percent * len(shingles) // 100) + 1]


def repeated(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of the sets hold, sorted, and how many do."""
    every = np.concatenate([*sets, np.zeros(0, np.uint64)])
    sets.clear()
    every.sort()
    seen, more = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
    return seen, more + 1


def common_shingles(docs: DataFrame, words: int, share: float = 0.0002) -> np.ndarray:
    """Shingles seen in at least ``share`` of all documents, sorted.

    There are at most (mean shingles a document) / ``share`` of them.  Tasks report
    only shingles that repeat among their own documents, so some that are near the
    limit may be missing; the list only decides an order, which any list does.
    """

    def count(batches):
        for batch in batches:
            seen, times = repeated([shingle_set(t, words) for piece in in_pieces([batch]) for t in piece.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(times)], ["shingle", "times"])

    least = max(50, share * docs.count())
    rows = id_and_text(docs).mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("n")).where(F.col("n") >= least)
    return np.sort(np.array([r.shingle for r in rows.select("shingle").collect()], np.int64).view(np.uint64))


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each row's set size, the digest and the sketch of its set and its rarest shingles."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words))
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("sketch", pa.binary()), ("rare", pa.list_(pa.int64()))])

    def sign(batches):
        for batch in in_pieces(batches):
            sets = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            yield table({
                "doc_id": batch.column(0), "n_shingles": list(map(len, sets)),
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "sketch": list(map(sketch, sets)),
                "rare": [rare_first(s, common.value, percent).view(np.int64) if len(s) else [] for s in sets]}, schema)

    return id_and_text(docs).mapInArrow(sign, "doc_id long, n_shingles long, digest binary, sketch binary, rare array<long>")


def least_shared(a: str, b: str, percent: int) -> str:
    """How many of their rarest shingles two linked documents of these set sizes share at least.

    They have ``percent / (100 + percent)`` of both sizes' sum in common, of which
    no more lies outside the rarest ones than the larger document has there.
    """
    return f"greatest(1, ceil({percent} * ({a} + {b}) / {100 + percent}) - ceil({percent} * greatest({a}, {b}) / 100) + 1)"


def least_shared_between(n: str, least: str, most: str, percent: int) -> str:
    """The smallest ``least_shared`` of ``n`` with any size from ``least`` to ``most``.

    It rises with sizes up to ``n`` and falls after, but for rounding, which can put
    a size before ``most`` one lower.
    """
    return f"least({least_shared(n, least, percent)}, greatest(1, {least_shared(n, most, percent)} - 1))"


def may_link(ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], asks: np.ndarray, parts: np.ndarray, percent: int) -> np.ndarray:
    """Which documents of a group may be at either end of a link between an asking one and a member of another component.

    A class that only one of two sketches has stands for at least one shingle that
    the other set lacks, which bounds the shingles in common.
    """
    words, stay = [np.frombuffer(s, np.uint64) for s in sketches], np.zeros(len(ids), bool)
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths[~asks]):
        held = np.flatnonzero(~asks & (lengths == n))
        members = np.stack([words[k] for k in held])
        for m in np.unique(lengths[asks]):
            both = folded(members, min(n, m))
            for k in np.flatnonzero(asks & (lengths == m)):
                own = folded(words[k][None], min(n, m))
                lacking, more = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (own & ~both, both & ~own))
                common = np.minimum(sizes[k] - lacking, sizes[held] - more)
                hits = held[linked(sizes[held], sizes[k], common, percent) & (ids[held] != ids[k]) & (parts[held] != parts[k])]
                stay[hits] = True
                stay[k] |= len(hits) > 0
    return stay


def group_links(ids: np.ndarray, texts: list[str], asks: np.ndarray, parts: np.ndarray, words: int, percent: int) -> list[tuple[int, int]]:
    """Links of asking documents with other members of the group, as few as connect the same documents.

    ``parts`` names the component that each document is already in.
    """
    held = [(i, shingle_set(t, words), c) for i, t, a, c in zip(ids, texts, asks, parts) if not a]
    if not held:
        return []
    members, sizes, own = np.array([i for i, _, _ in held]), np.array([len(s) for _, s, _ in held]), np.array([c for _, _, c in held])
    every = np.concatenate([s for _, s, _ in held])
    order = np.argsort(every, kind="stable")
    every, owner = every[order], np.repeat(np.arange(len(held)), sizes)[order]
    union, links, joined = distinct(every), [], {}

    def root(part: int) -> int:
        while part in joined:
            part = joined[part]
        return part

    for doc_id, text, part in ((i, t, c) for i, t, a, c in zip(ids, texts, asks, parts) if a):
        query = shingle_set(text, words)
        inside = query[union[np.searchsorted(union, query).clip(max=len(union) - 1)] == query]
        if 100 * len(inside) < percent * len(query):
            continue  # even all members together hold too little of it
        starts, ends = np.searchsorted(every, inside), np.searchsorted(every, inside, "right")
        lengths = ends - starts
        at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        shared = np.bincount(owner[at], minlength=len(members))
        hits = np.flatnonzero(linked(sizes, len(query), shared, percent) & (members != doc_id))
        _, first = np.unique(own[hits], return_index=True)
        for hit in hits[first]:
            mine, other = root(part), root(own[hit])
            if mine != other:
                joined[max(mine, other)] = min(mine, other)
                links.append((int(doc_id), int(members[hit])))
    return links


def cut_groups(task: pd.DataFrame) -> tuple[pd.DataFrame, list[slice]]:
    """The rows of a task in order, and where each part of a group stands in them."""
    task = task.sort_values(["group", "part"], kind="stable", ignore_index=True)
    cuts = np.flatnonzero((np.diff(task["group"]) != 0) | (np.diff(task["part"]) != 0)) + 1
    return task, [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(task)])]


def open_groups(members: DataFrame, queries: DataFrame, docs: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between ``queries`` and ``members`` of the same ``group``.

    Both have ``doc_id``, ``group`` and the ``component`` that a document is already
    in.  A group with many queries is dealt to several tasks.  ``signed`` holds the
    signatures of ``docs``.
    """
    parts = queries.groupBy("group").agg(F.ceil(F.count("doc_id") / GROUP_SIZE).alias("parts"))
    row = ["doc_id", "group", "component"]
    asking = queries.join(parts, "group").select(*row, F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), F.lit(True).alias("asks"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    held = members.join(parts, "group").select(*row, every_part, F.lit(False).alias("asks"))

    def choose(task: pd.DataFrame) -> pd.DataFrame:
        task, groups = cut_groups(task)
        ids, sizes, asks, own = (task[c].to_numpy() for c in ("doc_id", "n_shingles", "asks", "component"))
        sketches = task["sketch"].tolist()
        stay = np.concatenate([may_link(ids[g], sizes[g], sketches[g], asks[g], own[g], percent) for g in groups])
        return task.loc[stay, [*row, "part", "asks"]].drop_duplicates()  # an id may have several texts

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        task, groups = cut_groups(task)
        ids, texts, asks, own = task["doc_id"].to_numpy(), task["text"].tolist(), task["asks"].to_numpy(), task["component"].to_numpy()
        links = [x for g in groups for x in group_links(ids[g], texts[g], asks[g], own[g], words, percent)]
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    def dealt(rows: DataFrame, n_queries: int):
        # most groups are small, so several share a task
        return rows.groupBy(F.pmod(F.xxhash64("group", "part"), F.lit(max(1, 2 * n_queries // GROUP_SIZE))).alias("task"))

    sketches = signed.select("doc_id", "n_shingles", "sketch").join(asking.unionByName(held), "doc_id")
    alike = saved(dealt(sketches, queries.count()).applyInPandas(choose, "doc_id long, group long, component long, part long, asks boolean"), "alike")
    texts = split_by_ids(id_and_text(docs), alike)[0].join(alike, "doc_id")
    return dealt(texts, alike.where("asks").count()).applyInPandas(compare, "a long, b long")


def in_parts(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``group``, a number for each part of about GROUP_SIZE rows of ``key``, and ``large``.

    Only keys with more rows are looked up, and each of those is spread over several tasks.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt")
    large = rows.groupBy(key).agg(F.count("doc_id").alias("held")).where(F.col("held") > GROUP_SIZE)
    large = large.select(key, F.ceil(F.col("held") / GROUP_SIZE).alias("parts"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.coalesce("parts", F.lit(1)))
    found = rows.withColumn("salt", salt).join(large, [key, "salt"], "left")
    return found.select(*rows.columns, F.xxhash64(key, part).alias("group"), F.col("parts").isNotNull().alias("large"))


def similar_groups(members: DataFrame, near: DataFrame) -> DataFrame:
    """Each document's ``group``: parts of its component if that is large, else documents near the same head.

    Documents that are alike but not linked thus share a few groups instead of
    forming one each, so what holds their common shingles stays short.  Members of
    large components never ask smaller ones, which ask them.
    """
    parts = in_parts(members, "component")
    loose = parts.where("NOT large").select("doc_id", "component").join(near.select("doc_id", "head"), "doc_id", "left")
    loose = in_parts(loose.withColumn("head", F.coalesce("head", "doc_id")), "head").withColumn("large", F.lit(False))
    columns = ["doc_id", "component", "group", "large"]
    return parts.where("large").select(columns).unionByName(loose.select(columns))


def overlap_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Two documents are linked if their shingle sets share at least ``percent`` of
    their union; a component is named after the smallest id that links reach.
    Documents with equal sets count as one throughout.  Texts without words have
    no shingles and are linked with nothing.  Rows without an id are compared
    like others but never name a component.
    """
    signed = saved(signatures(docs, words, percent), "signatures")
    known = signed.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = known.groupBy("doc_id", "digest").agg(F.count("n_shingles").alias("rows")).join(classes, "digest").where("rows > 1 OR doc_id <> first_id")
    unsure, single = split_by_ids(known, saved(copies.select("doc_id"), "copies"))
    firsts = unsure.join(classes.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"]).unionByName(single)
    tokens = firsts.select("doc_id", F.col("n_shingles").alias("n"), F.explode("rare").alias("token"))
    shared = tokens.groupBy("token").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.count("n").alias("holders")).where("holders > 1")
    shared = saved(shared.select("token", "first"), "repeated_tokens")
    matrix = saved(tokens.join(shared, "token"), "shared_tokens")

    # first each document with the first holder of most of its shingles: this links most copies
    near = matrix.where("doc_id <> first.doc_id").groupBy(F.col("first.doc_id").alias("head"), "doc_id").agg(
        F.count("n").alias("shared"), F.first("n").alias("n"), F.first("first.n").alias("other"))
    near = near.groupBy("doc_id").agg(F.max_by(F.struct("head", "n", "other", "shared"), F.struct("shared", "head")).alias("best"))
    near = saved(near.select("doc_id", "best.*"), "near_first")
    asking = near.where(f"shared >= {least_shared('n', 'other', percent)}").select(F.col("head").alias("group"), "doc_id", F.col("doc_id").alias("component"))
    heads = asking.select("group", F.col("group").alias("doc_id"), F.col("group").alias("component")).distinct()
    links = saved(open_groups(heads, asking, docs, signed, words, percent), "links")

    # then each document with the groups that it may still be linked with
    found = connected(links).withColumnRenamed("node", "doc_id")
    grouped = matrix.select("token", "doc_id", "n").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
    rest = saved(grouped.join(apart, "token"), "apart")
    members = saved(similar_groups(rest.select("doc_id", "component").distinct(), near), "groups")
    rest = rest.select("token", "doc_id", "n").join(members, "doc_id")
    held = rest.groupBy("token", F.col("group").alias("of")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("component").alias("low"), F.max("component").alias("high"), F.first("large").alias("of_large"))
    turn = "CASE WHEN large AND of_large THEN component > low WHEN large OR of_large THEN of_large ELSE group >= of END"
    fits = f"{turn} AND (component <> low OR component <> high) AND 100 * most >= {percent} * n AND 100 * n >= {percent} * least"
    asked = rest.join(held, "token").where(fits).groupBy("doc_id", "component", "n", "of").agg(
        F.count("token").alias("shared"), F.min("least").alias("least"), F.max("most").alias("most"))
    within = asked.withColumns({
        "least": F.expr(f"greatest(least, ceil({percent} * n / 100))"), "most": F.expr(f"least(most, floor(100 * n / {percent}))")}).where("least <= most")
    within = within.where(f"shared >= {least_shared_between('n', 'least', 'most', percent)}")
    asked = saved(within.select(F.col("of").alias("group"), "doc_id", "component"), "asked_groups")
    opened = members.select("group", "doc_id", "component").join(asked.select("group").distinct(), "group")
    more = open_groups(opened, asked, docs, signed, words, percent)
    found = connected(links.unionByName(more)).select(F.col("node").alias("first_id"), "component")

    named = classes.join(found, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each component; rows without an id all stay."""
    found = overlap_components(docs, words, percent).groupBy("doc_id").agg(F.count("component_id").alias("rows"), F.max(F.expr("doc_id = component_id")).alias("first"))
    special = saved(found.where("doc_id IS NOT NULL AND (rows > 1 OR NOT first)"), "copies")
    unsure, single = split_by_ids(docs, special)
    firsts = unsure.join(special.where("NOT first").select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(docs.columns)
    return single.unionByName(firsts).unionByName(docs.where("doc_id IS NULL"))

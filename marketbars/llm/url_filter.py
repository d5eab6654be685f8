"""URL rules checked through Bloom filter cascades.

A cascade answers "is this key on the list?" exactly for every key of a known
universe.  Its first Bloom filter holds the listed keys, the second those other
keys that the first lets through, the third the listed keys that the second lets
through, and so on until no key is judged wrongly.  The filters are a few bits
per listed key and travel inside the plan, so URLs are judged without a join.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import saved

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, CAPITALS, CAPITALS.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit: each parent domain with each path prefix of a length in use."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.substring(path, 1, n) for n in path_lengths]), lambda p: F.lit(True))
    fitting = F.array_compact(F.transform(
        F.arrays_zip(F.array(*map(F.lit, path_lengths)).alias("n"), prefixes.alias("p")),
        lambda x: F.when(F.length(x["p"]) == x["n"], x["p"])))
    return F.flatten(F.transform(domains, lambda d: F.transform(fitting, lambda p: F.concat(d, p))))


class Bloom:
    """A Bloom filter whose bits Spark sets and tests with built-in functions."""

    def __init__(self, keys: DataFrame, count: int, bits_per_key: int, salt: int, max_bits: int):
        self.salt, self.hashes = salt, max(1, round(bits_per_key * math.log(2)))
        self.bits = 64 * max(1, math.ceil(count * bits_per_key / 64))
        if self.bits > max_bits:
            raise ValueError(f"{count} keys need {self.bits} bits; max_bits is {max_bits}")
        at = F.explode(F.array(*[self._position(F.col("key"), i) for i in range(self.hashes)])).alias("at")
        word = F.expr("bit_or(shiftleft(1L, CAST(at & 63 AS INT)))").alias("word")
        words = [0] * (self.bits // 64)
        for row in keys.select(at).groupBy(F.shiftright("at", 6).alias("k")).agg(word).collect():
            words[row.k] = row.word
        self.words = F.from_json(F.lit(json.dumps(words)), "array<bigint>")

    def _position(self, key: Column, i: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.salt), F.lit(i)), F.lit(self.bits))

    def contains(self, key: Column) -> Column:
        found = F.lit(True)
        for i in range(self.hashes):
            at = self._position(key, i)
            word = F.get(self.words, F.shiftright(at, 6).cast("int"))
            found = found & (F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1)
        return found


class Cascade:
    """Exact membership of ``listed`` for all keys of ``universe``.

    Both have a column ``key``, distinct and not null.  ``max_bits`` bounds each
    level's filter, which every task holds.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, bits_per_key: int = 8, max_bits: int = 1 << 28):
        inside = universe.join(listed, "key", "left_semi")
        outside = universe.join(listed, "key", "left_anti")
        self.levels: list[Bloom] = []
        count = inside.count()
        while count:
            level = Bloom(inside, count, bits_per_key, len(self.levels), max_bits)
            self.levels.append(level)
            inside, outside = outside.where(level.contains(F.col("key"))), inside
            count = inside.count()

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for k, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.contains(key), answer).otherwise(F.lit(k % 2 == 1))
        return answer


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url", bits_per_key: int = 8) -> DataFrame:
    """Judge every row's URL by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block).  A rule fits
    its host and all subdomains where the URL's path starts with the rule's path.
    One cascade per action lists the rules' keys over all keys the pages can ask
    for.  Adds ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``
    (``default`` if none fits), replacing columns of those names; a null or
    malformed URL has an empty host and path and so fits no rule.  Of one host
    and path with both actions, block holds.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "action")
    lengths = sorted(r.n for r in rules.select("n").distinct().collect())
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not lengths:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    asked = judged.select("host", F.substring("path", 1, lengths[-1]).alias("path")).distinct()
    keys = asked.select(F.explode(rule_keys(F.col("host"), F.col("path"), lengths)).alias("key")).distinct()
    universe = saved(keys, "url_keys")
    lists = {a: Cascade(rules.where(F.col("action") == a).select("key").distinct(), universe, bits_per_key) for a in ("block", "allow")}
    listed = lambda k: lists["block"].contains(k) | lists["allow"].contains(k)
    fitting = F.filter(rule_keys(F.col("host"), F.col("path"), lengths), listed)
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    verdict = F.when(F.col("rule").isNull(), default).when(lists["block"].contains(F.col("rule")), "block").otherwise("allow")
    return judged.withColumn("rule", longest).withColumn("verdict", verdict)

"""Secrets in texts: sure ones by themselves, doubtful ones only beside what they need.

A password alone may be a word in a sentence; beside a user name or an address it is a
credential.  Patterns find access identifiers, secrets and endpoints.  Those that prove
nothing alone are reported only if their complement lies in the same scope, which is
text without a blank line in between, and within reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
#: (kind, role, sure, pattern, group whose length counts, its least length), in the order of spans that start together.
PARTS = [
    ("assign", "secret", True, rf"((?i)password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", "login", True, r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "secret", True, r"[0-9a-f]{16,}", 0, 16),
    ("secret", "secret", False, rf"((?i)passphrase|password|passwd|pwd|pass|secret|token|api_?key|auth){_VALUE}([^\s\x22',;]+)", 2, 4),
    ("login", "login", False, rf"((?i)user_?name|user|login|account|client_?id){_VALUE}([^\s\x22',;]+)", 2, 2),
    ("endpoint", "endpoint", False, r"(?i)[a-z][a-z0-9+.-]{1,20}://[^\s\x22'<>]+", 0, 8),
]
KINDS = [p[0] for p in PARTS]
BLANK_LINE = r"\n[\x20\t\r]*\n"


def _matches(kind: int, role: str, sure: bool, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Each match of a pattern: the characters since the match before, its length, and whether it is long enough."""
    text = F.col("text")
    value = lambda m: F.length(F.regexp_extract(m, pattern, group) if group else m)

    def match(x: Column, k: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(role).alias("role"), F.lit(sure).alias("sure"), k.alias("number"),
                        F.length(x["before"]).alias("gap"), F.length(x["match"]).alias("size"), (value(x["match"]) >= least).alias("counts"))

    # the text after the last match stands beside no match
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    found = F.transform(F.filter(pairs, lambda x: x["match"].isNotNull()), match)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<kind:int,role:string,sure:boolean,number:int,gap:int,size:int,counts:boolean>>"))


def find_credentials(docs: DataFrame, reach: int = 400) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters, by start) of every row.

    Running sums over gaps and lengths give each match its place, and the blank
    lines before it number its scope.  The join of parts with the stretch of
    ``reach`` characters on both sides is a window over that range, so a text with
    very many parts takes time in proportion.  Only numbers are shuffled, never texts.

    A doubtful secret needs a login or an endpoint nearby, a login a secret, and an
    endpoint both.  One that a sure span covers isn't repeated.  Null and empty texts
    have no spans; repeated rows each give a row.
    """
    kinds = [_matches(k, *part[1:]) for k, part in enumerate(PARTS)]
    breaks = _matches(len(PARTS), "break", False, BLANK_LINE)
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.withColumn("parts", F.concat(*kinds))
    found = found.select("doc_id", "row_id", F.inline_outer(F.when(F.size("parts") > 0, F.concat("parts", breaks)))).repartition("row_id")

    of_row = Window.partitionBy("row_id")
    so_far = of_row.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    placed = found.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(of_row.partitionBy("row_id", "kind").orderBy("number")))
    placed = placed.withColumn("start", F.col("end") - F.col("size")).withColumns({
        "scope": F.count(F.when(F.col("role") == "break", 1)).over(so_far),
        "covered": F.coalesce(F.max(F.when(F.col("sure") & F.col("counts"), F.col("end"))).over(so_far) > F.col("start"), F.lit(False))})
    around = Window.partitionBy("row_id", "scope").orderBy("start").rangeBetween(-reach, reach)
    near = {role: F.coalesce(F.max((F.col("role") == role) & F.col("counts")).over(around), F.lit(False)) for role in ("secret", "login", "endpoint")}
    linked = placed.withColumns({f"near_{role}": held for role, held in near.items()})
    complete = F.expr("""CASE role WHEN 'secret' THEN near_login OR near_endpoint WHEN 'login' THEN near_secret
                         WHEN 'endpoint' THEN near_secret AND near_login ELSE false END""")
    reported = F.col("counts") & (F.col("sure") | (complete & ~F.col("covered")))
    spans = F.array_sort(F.collect_list(F.when(reported, F.struct("start", "kind", "end"))))
    names = F.array(*map(F.lit, KINDS))
    named = lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return linked.groupBy("row_id", "doc_id").agg(spans.alias("spans")).select("doc_id", F.transform("spans", named).alias("spans"))

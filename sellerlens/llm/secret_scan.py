"""Finds secrets in texts: by known forms, and by how random a string looks.

Three forms are matched as they are: assignments to names such as ``password``,
access keys and long runs of hexadecimal digits. Any other long token is scored
by two Markov models of characters, one of random strings and one of ordinary
identifiers and words: the mean log-likelihood ratio of its character pairs
tells which of the two it comes from. Both are trained from labelled strings.

Everything runs as column expressions. A null text reads as empty and holds no
secret. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.llm import spans

# Name, pattern, group whose length counts, and least length.
FORMS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# A cheap test that every text with a match passes.
HINTS = {"assign": r"(?i)(passw|secret|token|api_?key)", "access": "AKIA", "hex": "[0-9a-f]{16}"}
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
# Weight, in pairs, of how common a character is after any other.
PRIOR = 5
# Characters of tokens lie between + and z.
FIRST, CHARS = ord("+"), ord("z") - ord("+") + 1


def _found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one form as an array of (start, end, order, kind)."""
    found, gaps = spans.pieces(text, pattern)
    sized = spans.pieces(text, pattern, group)[0] if group else found
    order = F.lit([name for name, *_ in FORMS].index(kind) if kind in HINTS else len(FORMS))
    matches = F.arrays_zip(spans.starts(found, gaps).alias("start"), found.alias("match"), sized.alias("sized"))
    fitting = F.filter(matches, lambda m: F.length(m["sized"]) >= least)
    return F.transform(
        fitting,
        lambda m: F.struct(
            m["start"].alias("start"), (m["start"] + F.length(m["match"])).alias("end"), order.alias("order"),
            F.lit(kind).alias("kind"), m["match"].alias("match"),
        ),
    )


SPAN = "array<struct<start:int,end:int,order:int,kind:string,match:string>>"


def known_forms(text: Column) -> Column:
    """All matches of the known forms, by start and then in the order of ``FORMS``."""
    none = F.array().cast(SPAN)
    each = [F.when(text.rlike(HINTS[f[0]]), _found(text, *f).cast(SPAN)).otherwise(none) for f in FORMS]
    return F.sort_array(F.concat(*each))


def _codes(token: Column) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST)


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of characters, from (string, secret) rows.

    Entry i * CHARS + j is for character i followed by j. What follows a rare
    character is taken from how common each character is. Null strings and those of one character teach nothing.
    """
    codes = samples.where(F.length("string") > 1).select("secret", _codes(F.col("string")).alias("c"))
    pairs = codes.select("secret", F.explode(F.zip_with("c", F.slice("c", F.lit(2), F.size("c")), lambda a, b: a * CHARS + b)).alias("pair"))
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    # At most one row for each pair and label.
    for row in pairs.where((F.col("pair") >= 0) & (F.col("pair") < CHARS * CHARS)).groupBy("secret", "pair").count().collect():
        counts[row.secret][row.pair] = row["count"]

    def rates(of: dict[int, int]) -> list[float]:
        follow, begin = [0.5] * CHARS, [0] * CHARS
        for pair, n in of.items():
            begin[pair // CHARS] += n
            follow[pair % CHARS] += n
        common = [PRIOR * n / sum(follow) for n in follow]
        return [
            math.log((of.get(k, 0) + common[k % CHARS]) / (begin[k // CHARS] + PRIOR)) for k in range(CHARS * CHARS)
        ]

    return [round(a - b, 4) for a, b in zip(rates(counts[True]), rates(counts[False]))]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of a token: above 0 where it looks random."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    codes = _codes(token)
    pairs = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: F.get(table, a * CHARS + b))
    total = F.aggregate(pairs, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
    return total / F.greatest(F.length(token) - 1, F.lit(1))


def scan(docs: DataFrame, ratios: list[float], text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` plus ``found``: the spans of all secrets, as (start, end, order, kind, match).

    Tokens of 20 characters or more whose randomness reaches ``least`` are
    added as kind ``random`` where no known form overlaps them.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("found", known_forms(whole))
    tokens = F.when(whole.rlike(TOKEN), _found(whole, "random", TOKEN, 0, 20).cast(SPAN)).otherwise(F.array().cast(SPAN))
    odd = F.filter(
        tokens,
        lambda t: (randomness(t["match"], ratios) >= least)
        & ~F.exists("found", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])),
    )
    return docs.withColumn("found", F.sort_array(F.concat("found", odd)))


def labelled_strings(docs: DataFrame, rows: int = 2000) -> DataFrame:
    """(string, secret) rows to train from, taken from ``rows`` documents drawn by a hash of their id.

    Known forms and digests in base 64 count as random, all other words as
    ordinary.
    """
    drawn = docs.select("doc_id").distinct().orderBy(F.xxhash64(F.lit(7), "doc_id"), "doc_id").limit(rows)
    # At most ``rows`` ids, so they can go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    digest = F.base64(F.unhex(F.sha2(F.col("doc_id").cast("string"), 256)))
    secrets = F.concat(F.transform(known_forms(F.col("text")), lambda s: F.regexp_extract(s["match"], r"[A-Za-z0-9+/_.=-]+$", 0)), F.array(digest))
    words = F.filter(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0)), lambda w: ~w.rlike("[0-9]{3}|[0-9a-f]{16}"))
    return sample.select(F.explode(secrets).alias("string"), F.lit(True).alias("secret")).union(
        sample.select(F.explode(words), F.lit(False))
    )

"""Search for credentials in texts."""

from __future__ import annotations

import re
from itertools import product
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import table

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "checked")
#: What is matched from a keyword on.  ``checked`` covers access tokens that end in a checksum.
ANCHORED = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "checked": re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: str) -> str:
    """CRC-32 of a token's body as six base-62 digits, as the token carries it at its end."""
    value, out = crc32(body.encode("ascii")), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = DIGITS[digit] + out
    return out


def valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "checked":
        return checksum(match[1]) == match[2]
    return len(match[0]) >= (20 if kind == "access" else 24)


def keyword_automaton():
    """Aho-Corasick automaton of what every match begins with.

    Assignments begin with a word in any case; a run of hex digits begins with one of all
    sequences of four hex digits.
    """
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in WORDS:
        for letters in product(*({c, c.upper()} for c in word)):
            automaton.add_word("".join(letters), ("assign", len(word)))
    automaton.add_word("AKIA", ("access", 4))
    for prefix in PREFIXES:
        automaton.add_word(prefix, ("checked", len(prefix)))
    for digits in product("0123456789abcdef", repeat=4):
        automaton.add_word("".join(digits), ("hex", 4))
    automaton.make_automaton()
    return automaton


def secret_spans(automaton, text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start, then kind; positions are code points.

    Per kind, matches are leftmost and don't overlap.  A match that fails its length or checksum is
    dropped, but the search goes on behind it.
    """
    found, done = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in automaton.iter(text):
        start = last - length + 1
        if start >= done[kind] and (match := ANCHORED[kind].match(text, start)):
            done[kind] = match.end()
            if valid(kind, match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column) -> Column:
    """Array of ``kind``, ``start`` and ``end`` structs for a text column; a null text has none."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        automaton = keyword_automaton()
        names = ("kind", "start", "end")
        return pd.Series([[dict(zip(names, s)) for s in secret_spans(automaton, t)] if t else [] for t in texts], dtype=object)

    return spans.asNondeterministic()(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the three basic kinds, their digest, and all spans."""
    found = table(spark, folder, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    basic = F.filter("found", lambda s: s["kind"] != "checked")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(number(kind) for kind in KINDS[:3]),
        F.sha2(listed(basic), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )

"""Allow and block rules for page addresses."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import table

TOKEN = re.compile(r"[a-z0-9]+")
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched from the start of host and path; ``words`` are literal tokens that any match holds.

    Every address runs a rule without words.
    """

    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str
    site: bool = False


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host, all its subdomains, and the paths that start with the rule's."""
    return Rule(site, rf"(?:[^/]*\.)?{re.escape(site)}", tuple(TOKEN.findall(site.lower())), verdict, True)


SITE_RULES = [
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
]
#: Verdicts for addresses that no site rule covers: hosts of advertising, tracking, betting and adult pages.
TOPIC_RULES = [
    Rule("advertising", r"(?:[^/]*[.-])?ads[.-]", ("ads",), "block"),
    Rule("ad server", r"(?:[^/]*[.-])?adserver[.-]", ("adserver",), "block"),
    Rule("tracking", r"(?:[^/]*[.-])?track[.-]", ("track",), "block"),
    Rule("betting", r"(?:[^/]*[.-])?bets[.-]", ("bets",), "block"),
    Rule("casino", r"(?:[^/]*[.-])?casino[.-]", ("casino",), "block"),
    Rule("adult", r"(?:[^/]*[.-])?xxx[.-]", ("xxx",), "block"),
]


#: Advertising, tracking, betting and adult hosts and the usual places of advertisements, one filter a line.
GENERAL_FILTERS = Path(__file__).with_name("address_filters.txt")


def filter_rule(line: str) -> Rule | None:
    """The rule that a line of a filter list states, or None for comments and rules about parts of pages.

    Lines are in the syntax of browsers' filter lists: ``||`` starts a host or a subdomain, ``|`` is the start or the end
    of an address, ``*`` any text, ``^`` a separator or the end, and ``@@`` makes an exception.  ``0.0.0.0 host``, as
    in hosts files, blocks that host alone.  Rules see host and path without the scheme, in any case of A-Z.  Rules with
    options (``$``) hold for requests that a page makes, not for pages.
    """
    line = line.strip()
    if re.fullmatch(r"(?:0\.0\.0\.0|127\.0\.0\.1)\s+[^\s#]+\s*(?:#.*)?", line):
        line = f"|{line.split()[1]}^"
    if not line or line[0] in "!#[" or "$" in line or re.search(r"#[@?]?#", line):
        return None
    text = line.removeprefix("@@")
    body = re.sub(r"^(\|?)https?://", r"\1", text)
    host, start, end = body.startswith("||"), body.startswith("|"), body.endswith("|")
    body = body.strip("|").translate(LOWER)
    if not body.strip("*^"):
        return None
    # The earliest place of each piece leaves the most room for the next, so none is looked for twice.
    pieces = [re.escape(piece).replace(r"\^", r"(?:[^a-z0-9_.%-]|\Z)") for piece in body.split("*")]
    pieces[0] = (r"(?:[^/]*?\.)??" if host else "" if start else ".*?") + pieces[0]
    pattern = "(?>" + ")(?>.*?".join(pieces) + (r"\Z)" if end else ")")
    # A token is certain only if nothing can lengthen it.
    framed = ("/" if start else "*") + body + ("/" if end else "*")
    words = re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", framed)
    return Rule(line, f"(?ais){pattern}", tuple(words), "allow" if line.startswith("@@") else "block")


def filter_rules(lines: Iterable[str]) -> list[Rule]:
    return [rule for line in dict.fromkeys(lines) if (rule := filter_rule(line))]


def read_filters(spark: SparkSession, paths: Sequence[str]) -> list[Rule]:
    """The rules of filter lists, read from wherever Spark reads text.  Every task holds all rules."""
    return filter_rules(r["value"] for r in spark.read.text(list(paths)).toLocalIterator()) if paths else []


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without '://'."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def token_counts(urls: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many addresses each of the rules' tokens occurs."""
    wanted = urls.sparkSession.createDataFrame([(w,) for w in words], "token string")
    tokens = urls.select(F.explode(F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))).alias("token"))
    counts = tokens.join(F.broadcast(wanted), "token").groupBy("token").count()
    return {r["token"]: r["count"] for r in counts.collect()}


def rule_index(rules: Iterable[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Each rule under that of its tokens which the fewest addresses hold; rules without tokens under ''."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.words, key=lambda w: (counts.get(w, 0), w), default="")].append(rule)
    return dict(index)


def fetched(index: dict[str, list[Rule]], place: str) -> list[Rule]:
    """The rules that the tokens of a host and path fetch; no other rule can match."""
    return [rule for token in {"", *TOKEN.findall(place.translate(LOWER))} for rule in index.get(token, ())]


def judge_urls(urls: DataFrame, rules: list[Rule]) -> Column:
    """Struct of ``host``, ``path``, ``rule`` and ``verdict`` for column ``url``.

    Each rule is kept under that of its tokens which the fewest addresses hold; an address runs only
    the rules that its own tokens fetch.  The longest matching site rule decides; without one
    ``rule`` is null and the other rules decide: a page is blocked if one of them blocks it and none allows it.
    Null, empty and unreadable addresses are allowed.
    """
    index = rule_index(rules, token_counts(urls, sorted({w for r in rules for w in r.words})))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(column: pd.Series) -> pd.DataFrame:
        rows, compiled = [], {}
        for url in column:
            host, path = host_and_path(url)
            place, hits = host + path, []
            for rule in fetched(index, place) if place else ():
                if rule.pattern not in compiled:
                    compiled[rule.pattern] = re.compile(rule.pattern)
                if compiled[rule.pattern].match(place):
                    hits.append(rule)
            site = max((r for r in hits if r.site), key=lambda r: len(r.name), default=None)
            other = "block" if {r.verdict for r in hits if not r.site} == {"block"} else "allow"
            rows.append((host, path, site and site.name, site.verdict if site else other))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], index=column.index)

    return judged.asNondeterministic()(F.col("url"))


def page_verdicts(spark: SparkSession, folder: str, lists: Sequence[str] = ()) -> DataFrame:
    """Whether each page may be used, by its address; ``lists`` names further filter lists."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    rules = SITE_RULES + TOPIC_RULES + filter_rules(GENERAL_FILTERS.read_text("utf-8").splitlines()) + read_filters(spark, lists)
    return pages.select("page_id", judge_urls(pages, rules).alias("j")).select("page_id", "j.*")

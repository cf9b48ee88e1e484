"""URL filtering by many pattern rules, of which only few run on each URL.

A rule is indexed under the rarest of its literal tokens, counted over the
URLs themselves.  The tokens of a URL fetch the rules indexed under them, and
only the regular expressions of those run.  The rules are the caller's
configuration and travel to the tasks whole; the URLs never move.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsmith.llm.batches import with_text_columns

TOKEN = "[a-z0-9]+"
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host, its subdomains and the paths below ``site`` (``example.com/en/``)."""

    action: str
    site: str

    @property
    def regex(self) -> str:
        return rf"\A(?:[^/]*\.)?{re.escape(self.site)}"

    @property
    def tokens(self) -> list[str]:
        # A token at the very end may go on in the URL.
        return re.findall(rf"{TOKEN}(?=[^a-z0-9])", self.site.translate(_LOWER))


@dataclass(frozen=True)
class WordRule:
    """Allow or block URLs that hold ``pattern`` between separators; ``*`` stands for any text."""

    action: str
    pattern: str

    @property
    def regex(self) -> str:
        parts = map(re.escape, self.pattern.translate(_LOWER).split("*"))
        return f"(?<![a-z0-9]){'.*'.join(parts)}(?![a-z0-9])"

    @property
    def tokens(self) -> list[str]:
        return re.findall(rf"(?<![a-z0-9*]){TOKEN}(?![a-z0-9*])", self.pattern.translate(_LOWER))


#: Words in addresses of gambling, adult, counterfeit and link-farm sites.
JUNK_WORDS = ("casino", "poker", "jackpot", "slots", "betting", "porn", "xxx", "escort", "viagra", "cialis",
              "replica-watches", "payday-loan", "essay-writing", "free-download", "crack-serial", "torrent",
              "link-exchange", "seo-backlinks")
DEFAULT_RULES = tuple(WordRule("block", w) for w in JUNK_WORDS)


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(_LOWER), re.match(r"[^?#]*", rest[len(host):])[0]


def token_counts(urls: DataFrame, tokens: Iterable[str], url: str = "url") -> dict[str, int]:
    """In how many URLs each of ``tokens`` occurs; as many rows as tokens come back."""
    wanted = urls.sparkSession.createDataFrame([(t,) for t in sorted(set(tokens))], "token string")
    found = urls.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower(F.col(f"`{url}`")), F.lit(TOKEN), 0))).alias("token"))
    counts = found.join(F.broadcast(wanted), "token").groupBy("token").count()
    return {r["token"]: r["count"] for r in counts.collect()}


class RuleIndex:
    """Rules by their rarest token; those without a whole token are tried on every URL."""

    def __init__(self, rules: Iterable[SiteRule | WordRule], counts: dict[str, int]):
        self.by_token: dict[str, list[tuple[SiteRule | WordRule, re.Pattern]]] = defaultdict(list)
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
            self.by_token[rarest].append((rule, re.compile(rule.regex, re.DOTALL)))

    def judge(self, url: str | None) -> tuple[str, str, str | None, str | None, str]:
        """(host, path, deciding site rule, matching word pattern, verdict)."""
        host, path = split_url(url)
        address, lowered = host + path, (url or "").translate(_LOWER)
        site = word = None
        for token in {"", *re.findall(TOKEN, lowered)}:
            for rule, regex in self.by_token.get(token, ()):
                if isinstance(rule, SiteRule):
                    if regex.search(address) and (site is None or len(rule.site) > len(site.site)):
                        site = rule
                elif regex.search(lowered) and (word is None or (rule.action, rule.pattern) < (word.action, word.pattern)):
                    word = rule  # "allow" sorts before "block" and so excepts from it
        verdict = site.action if site else word.action if word else "allow"
        return host, path, site and site.site, word and word.pattern, verdict


def filter_urls(pages: DataFrame, rules: Iterable[SiteRule | WordRule] = DEFAULT_RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` (allow or block).

    The longest site rule that fits decides; without one, a matching word
    rule does, allowing rules first; a URL that no rule fits is allowed.  A
    null URL, or one without ``://``, has an empty host and path; site rules do not fit it, pattern rules may.
    Repeated rows are judged alike.  Columns of ``pages`` with these names are
    replaced.
    """
    rules = list(rules)
    index = RuleIndex(rules, token_counts(pages, (t for r in rules for t in r.tokens), url))

    def start():
        def judge(urls: pa.Array) -> list[pa.Array]:
            rows = [index.judge(u) for u in urls.to_pylist()]
            return [pa.array(column, pa.string()) for column in zip(*rows)]
        return judge

    return with_text_columns(pages, "host string, path string, rule string, pattern string, verdict string", start, url)

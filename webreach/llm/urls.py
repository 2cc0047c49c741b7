"""URL filters: rules indexed by their rarest literal token.

Every rule is a regular expression over ``host/path`` together with the literal
tokens that a matching URL must hold. The rule is filed under the one of these
tokens that is rarest among the URLs. A URL's own tokens then fetch the few
rules that could match, and only those run their expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.llm.texts import map_rows
from webreach.session import table_path

TOKEN = r"[^./?#_:@-]+"


@dataclass(frozen=True)
class Rule:
    """A named rule: URLs in which ``pattern`` is found get ``verdict``. The highest ``rank`` wins."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, place: str) -> Rule:
    """A rule for a host with all its subdomains, and the paths under a prefix: ``example.com/en/``. The longest place wins."""
    host, slash, path = place.partition("/")
    whole = re.findall(TOKEN, path.rpartition("/")[0]) if "/" in path else []
    return Rule(place, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", (*re.findall(TOKEN, host), *whole), len(place))


def word_rule(word: str) -> Rule:
    """Block hosts and paths that hold a word between separators. Site rules win over word rules."""
    return Rule(None, "block", rf"(?:^|[./_:@-]){re.escape(word)}(?:$|[./_:@-])", tuple(re.findall(TOKEN, word)), 0)


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)
#: Words that name spam and adult sites.
SPAM_WORDS = ("spam", "pills", "viagra", "casino", "poker", "betting", "porn", "xxx", "escort", "warez", "torrent", "malware", "phishing")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (letters A to Z folded) and path of a URL; both empty for a null URL or one without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def index_rules(rules: Iterable[Rule], frequency: dict[str, int]) -> dict[str | None, list[tuple[re.Pattern, Rule]]]:
    """Rules by their rarest token; those without a literal token are under None and run for every URL."""
    index: dict[str | None, list[tuple[re.Pattern, Rule]]] = {}
    for rule in rules:
        key = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t), default=None)
        index.setdefault(key, []).append((re.compile(rule.pattern), rule))
    return index


def judge(host: str, path: str, index: dict[str | None, list[tuple[re.Pattern, Rule]]]) -> tuple[str | None, str]:
    """Name and verdict of the highest-ranked rule that fits; allow if none does."""
    place = host + path
    fetched = [entry for token in {None, *re.findall(TOKEN, place)} for entry in index.get(token, ())]
    fitting = [rule for pattern, rule in fetched if pattern.search(place)]
    best = max(fitting, key=lambda rule: (rule.rank, rule.verdict), default=None)
    return (best.name, best.verdict) if best else (None, "allow")


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each row's ``page_id, host, path``, the winning ``rule`` and the ``verdict``.

    The rules are configuration and travel with the tasks. The frequency of
    their tokens is counted over all URLs.
    """
    literals = sorted({token for rule in rules for token in rule.tokens})
    tokens = pages.select(F.explode(F.regexp_extract_all(F.lower("url"), F.lit(TOKEN), F.lit(0))).alias("token"))
    frequency = dict(map(tuple, tokens.where(F.col("token").isin(literals)).groupBy("token").count().collect()))
    index = index_rules(rules, frequency)

    def verdict(page_id: int | None, url: str | None) -> tuple:
        host, path = split_url(url)
        return (page_id, host, path, *judge(host, path, index))

    return map_rows(pages.select("page_id", "url"), verdict, "page_id bigint, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every page's URL by the site rules, and where none fits by the spam words."""
    return judge_urls(spark.read.parquet(table_path(tables, "pages")), [*SITE_RULES, *map(word_rule, SPAM_WORDS)])

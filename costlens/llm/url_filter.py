"""Judge urls by host rules and by a weighted vocabulary of unwanted words.

The vocabulary has strict words, of which one is enough to reject a url, and soft
words, of which several different ones are needed.  An Aho-Corasick automaton finds
all words of the vocabulary in one pass over the url; a hit counts only if no letter
stands directly before or after it.  Rules for hosts and paths overrule the words.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_WORDS = ("casino", "escort", "hentai", "porn", "porno", "sex", "viagra", "warez", "xxx")
SOFT_WORDS = (
    "adult", "ads", "bet", "bets", "bonus", "cheap", "click", "crack", "deal", "deals", "farm", "free",
    "gambling", "hot", "jackpot", "loan", "loans", "nude", "pills", "poker", "promo", "slots", "spam",
    "torrent", "track", "win",
)


@dataclass(frozen=True)
class Rule:
    """``verdict`` for all paths below ``path`` on ``host`` and its subdomains."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def automaton(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, weight in [*((w, "soft") for w in soft), *((w, "strict") for w in strict)]:
        found.add_word(word.lower(), (word.lower(), weight))
    found.make_automaton()
    return found


def word_hits(url: str, words: ahocorasick.Automaton) -> tuple[int, int]:
    """How many different strict and soft words stand alone in ``url``."""
    url = url.lower()
    hits = {
        (word, weight)
        for end, (word, weight) in words.iter(url)
        if not url[end + 1 : end + 2].isalpha() and not url[max(0, end - len(word)) : end - len(word) + 1].isalpha()
    }
    strict = sum(weight == "strict" for _, weight in hits)
    return strict, len(hits) - strict


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT_WORDS,
    soft: Sequence[str] = SOFT_WORDS,
    soft_needed: int = 2,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per input row: id, host, path, the rule that fits best, verdict, word counts.

    The longest fitting rule decides.  Without one, a url is blocked if it has a strict word
    or ``soft_needed`` different soft words, and allowed otherwise.  A url that is null or has
    no ``://`` has an empty host and path, which no rule fits; a null url has no words.
    Repeated rows each get their row; other columns are left out.
    """
    words = automaton(strict, soft)

    @F.pandas_udf("strict_words int, soft_words int")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            yield pd.DataFrame([word_hits(url or "", words) for url in urls], columns=["strict_words", "soft_words"])

    host, path = url_parts(F.col("url"))
    fits = lambda r: F.concat(F.lit("."), "host").endswith(f".{r.host}") & F.col("path").startswith(r.path)
    ranked = sorted(rules, key=lambda r: -len(r.name))
    best = lambda value: F.coalesce(*(F.when(fits(r), F.lit(value(r))) for r in ranked), F.lit(None).cast("string"))
    by_words = F.when((F.col("hits.strict_words") > 0) | (F.col("hits.soft_words") >= soft_needed), "block").otherwise("allow")
    return (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        .select("id", host.alias("host"), path.alias("path"), hits("url").alias("hits"))
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            best(lambda r: r.name).alias("rule"),
            F.coalesce(best(lambda r: r.verdict), by_words).alias("verdict"),
            "hits.strict_words",
            "hits.soft_words",
        )
    )

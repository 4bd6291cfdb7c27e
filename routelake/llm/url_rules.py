"""Allow and block rules for URLs, found through the rarest word of each rule.

Running every rule's pattern on every URL doesn't scale with the rule list. A
rule can only fit a URL that holds all the rule's literal words, so each rule is
filed under the one that the fewest URLs have, and a URL runs only the patterns
filed under its own words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from routelake.llm.batches import pieces

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
WORD = re.compile(r"[0-9a-z]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


class Rule(NamedTuple):
    """``verdict`` for URLs that ``pattern`` finds in host + path; ``words`` are whole words any such URL has."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: bool


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host with all its subdomains and the paths that start with ``path``."""
    text = host + path
    words = WORD.findall(text.lower())
    if words and WORD.fullmatch(text[-1:].lower()):
        words.pop()  # the last word may go on in the URL
    return Rule(text, verdict, rf"^(?:[^/]*\.)?{re.escape(text)}", tuple(words), True)


def word_rule(verdict: str, word: str) -> Rule:
    """A rule for URLs whose host has ``word`` as a whole word."""
    return Rule(word, verdict, rf"^(?:[^/]*[^0-9a-z/])?{re.escape(word)}(?![0-9a-z])", (word,), False)


# Words of hosts that sell rather than inform: gambling, pills, loans, adult content.
SPAM_WORDS = ("adult", "bet", "bets", "betting", "bingo", "casino", "cialis", "escort", "gambling", "jackpot", "loans",
              "lottery", "payday", "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "viagra", "xxx")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def url_words(host: str, path: str) -> set[str]:
    return set(WORD.findall((host + path).lower()))


def word_counts(urls: DataFrame, words: Iterable[str]) -> dict[str, int]:
    """How many URLs have each of the given words, over the whole table; each task sends one count a word."""
    wanted = frozenset(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = defaultdict(int)
        for part in pieces(batches):
            for url in part["url"].to_pylist():
                for word in wanted & url_words(*split_url(url)):
                    counts[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         ["word", "urls"])

    total = urls.select("url").mapInArrow(run, "word string, urls long").groupBy("word").agg(F.sum("urls").alias("urls"))
    return {row["word"]: row["urls"] for row in total.collect()}


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (columns page_id and url; others are ignored).

    Of the site rules that fit, the longest decides, and ``rule`` names it.
    Without one, ``rule`` is null and a fitting word rule decides, else
    ``otherwise``. Ties go to the rule that comes first in ``rules``. A null
    URL or one without ``://`` has an empty host and path and fits no rule.
    Repeated rows are judged each; an empty table gives no rows.
    """
    counts = word_counts(pages, {word for rule in rules for word in rule.words})
    filed: dict[str, list[tuple[tuple, re.Pattern, Rule]]] = defaultdict(list)
    for at, rule in enumerate(rules):
        word = min(rule.words, key=lambda w: (counts.get(w, 0), w), default="")
        filed[word].append(((rule.site, len(rule.name), -at), re.compile(rule.pattern), rule))
    filed = dict(filed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        always = filed.get("", [])
        for part in pieces(batches):
            rows = []
            for url in part["url"].to_pylist():
                host, path = split_url(url)
                fits = [(rank, rule) for word in filed.keys() & url_words(host, path) for rank, pattern, rule in filed[word]
                        if pattern.search(host + path)]
                fits += [(rank, rule) for rank, pattern, rule in always if pattern.search(host + path)]
                best = max(fits, key=lambda fit: fit[0])[1] if fits else None
                rows.append((host, path, best.name if best and best.site else None, best.verdict if best else otherwise))
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([part["page_id"], *(pa.array(c, pa.string()) for c in columns)],
                                             ["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string")

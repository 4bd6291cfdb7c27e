"""Differences between sources, against a plain version on small invented texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from routelake.llm import source_divergence
from routelake.llm.source_divergence import compare_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def plainly(rows, least, most):
    numbers, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = [term.translate(LOWER) for term in TERM.findall(text or "")]
        numbers[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = set()
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= least]
        sources = [source for other, source in numbers if other == lang]
        whole = sum((numbers[lang, source] for source in sources), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        own, every = {source: shares(numbers[lang, source]) for source in sources}, shares(whole)
        for source in sources:
            pairs = [(-sum(abs(own[source][t] - own[item][t]) for t in kept), item.encode()) for item in sources if item != source]
            terms = [(every[t] - own[source][t], t.encode()) for t in kept if numbers[lang, source][t] and own[source][t] > every[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_sources_match_a_plain_version(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = ["Haus", "HAUS", "über", "a", "of", "你好", "É", "é", "x" * 3000, "rain", "it's", "ſ", "İ"]
    rows = [(rng.choice(["de", "en", None, ""]), rng.choice(["a", "b", "ä", "z", None]),
             rng.choice([" ", "\t", "1", "--", "\x7f"]).join(rng.choices(vocabulary, k=rng.randrange(12)))) for _ in range(400)]
    rows += [("xx", "a", "only here"), ("xx", "b", None), ("xx", "c", ""), ("de", "silent", "12 34"), ("en", "a", "rain " * 5000)] * 2
    docs = spark.createDataFrame([(*row, "?", 1) for row in rows], "lang string, source string, text string, term string, number int").repartition(5)
    assert {tuple(r) for r in compare_sources(docs, 30, 3).collect()} == plainly(rows, 30, 3)
    monkeypatch.setattr(source_divergence, "BYTES_AT_ONCE", 50)
    assert b"".join(b" ".join(part) + b" " for part in source_divergence.term_slices(b"ab, CD! " * 40)).split() == [b"ab", b"cd"] * 40
    assert compare_sources(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_numbers():
    rng = random.Random(2)
    for _ in range(200):
        total = rng.randrange(10, 9 * 10**15)
        number = rng.randrange(0, total - 4)
        assert source_divergence.share(np.array([number]), total)[0] == 1 + 10**9 * (number + 5) // total


def test_runs_give_the_sum_over_all_rows():
    rng = np.random.default_rng(3)
    for size in (1, 2, 50):
        a, b = (np.sort(rng.integers(0, 3, size)) for _ in range(2))
        columns = [source_divergence.runs(np.flatnonzero(x), x[x > 0], size) for x in (a, b)]
        assert source_divergence.difference(*columns, size) == np.abs(a - b).sum()

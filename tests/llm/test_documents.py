"""Text operators on small invented rows, odd ones included."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from routelake.llm import (language_id, packing, quality, sentencepiece, simhash,
                           toxicity, url_rules)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BPE_FILE, PIECE_FILE = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(BPE_FILE), reason="TOKENIZER_DIR holds no tokenizer files")

# Made-up texts: two kinds of word endings stand for two languages, "grumpf" and "zonk" for insults.
LONG = "lorem ipsum dolor sit amet " * 3000
ODD = [(1, None), (2, ""), (3, "   \n"), (4, "?!"), (5, "one"), (5, "one"), (None, "two words"), (7, LONG), (8, "x" * 5000),
       (9, "der die das " * 20000)]


def words(rng, n, ends):
    return " ".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice(ends) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(3), list(ODD)
    for n in range(100, 300):
        text = words(rng, rng.randint(20, 80), ("ung", "sch", "keit") if n % 2 else ("eau", "tion", "oir"))
        rows.append((n, text + (" grumpf zonk" if n % 5 == 0 else "") + (" ###%%% | $$$" * 30 if n % 7 == 0 else "")))
    df = spark.createDataFrame([(i, t, None if i is None or i < 100 else ("de", "fr")[i % 2 == 0], "s", 0.5) for i, t in rows],
                               "doc_id long, text string, lang string, source string, score double")
    return df.repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(n, int(n % 7 != 0), int(n % 5 == 0)) for n in range(100, 300)] + [(1, None, None)],
                                 "doc_id long, quality int, toxic int")


def test_simhash_groups_match_all_pairs(spark, docs):
    copies = docs.withColumn("doc_id", docs.doc_id + 1000)
    got = simhash.near_duplicates(docs.unionByName(copies), 3, 2).collect()
    assert len(got) == 2 * docs.count()
    prints = sorted({r.fingerprint for r in got})
    group = {p: p for p in prints}
    for a, b in itertools.combinations(prints, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and group[a] != group[b]:
            old, new = group[b], group[a]
            group = {p: new if g == old else g for p, g in group.items()}
    least = {}
    for r in got:
        if r.doc_id is not None:
            least[group[r.fingerprint]] = min(r.doc_id, least.get(group[r.fingerprint], r.doc_id))
    assert all(r.component_id == least.get(group[r.fingerprint]) for r in got)


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_ball_search_loses_no_link(spark, bits):
    rng = random.Random(bits)
    base = [rng.getrandbits(64) for _ in range(6)]
    near = {b ^ sum(1 << p for p in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(12)}
    signed = sorted(n - (1 << 64) if n >> 63 else n for n in near)
    links = simhash.near_links(spark.createDataFrame([(n,) for n in signed], "fingerprint long"), bits).collect()

    def groups(pairs):
        group = {n: n for n in signed}
        for a, b in pairs:
            old, new = group[b], group[a]
            group = {n: new if g == old else g for n, g in group.items()}
        return {frozenset(n for n in signed if group[n] == g) for g in group.values()}

    wanted = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits]
    assert groups(wanted) == groups([(r.u, r.v) for r in links])


def test_one_document_of_each_group_stays(spark, docs):
    twice = docs.unionByName(docs)
    kept = simhash.one_of_each_group(twice)
    assert kept.columns == docs.columns
    groups = {r.fingerprint: r.component_id for r in simhash.near_duplicates(docs).collect()}
    named = {c for c in groups.values() if c is not None}
    assert {r.doc_id for r in kept.collect() if r.doc_id is not None} == named
    assert kept.count() == len({(f if c is None else c) for f, c in groups.items()})


def test_fingerprints_match_a_plain_version(spark, docs):
    import xxhash
    for r in simhash.near_duplicates(docs, 3, 2).join(docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r.text or ""))
        runs = [words[n:n + 3] for n in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
        assert r.fingerprint % 2**64 == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_kept_documents_keep_columns_of_any_name(spark, docs):
    named = docs.withColumnRenamed("source", "fingerprint").withColumnRenamed("score", "_row").withColumn("document", docs.lang)
    assert simhash.one_of_each_group(named).columns == named.columns
    assert simhash.one_of_each_group(named).count() == simhash.one_of_each_group(docs).count()


def test_languages_without_a_letter_to_learn_from(spark):
    rows = [(n, ("12 34", "?!", "rain and sun")[n % 3], ("de", "en", "fr")[n % 3]) for n in range(30)] + [(99, "sun", None)]
    got = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.lang_pred for r in got if r.doc_id % 3 < 2} == {"und", *{r.lang_pred for r in got if r.doc_id == 99}}


def test_samples_are_the_first_by_hash_whatever_their_number(spark):
    from pyspark.sql import functions as F
    from routelake.llm.batches import hashed_sample
    rows = spark.range(60000).select(F.col("id").alias("doc_id"), (F.col("id") % 100 == 0).alias("rare"))
    got = {(r.rare, r.doc_id) for r in hashed_sample(rows, "rare", 700).collect()}
    every = [(r.rare, r.h, r.doc_id) for r in rows.withColumn("h", F.xxhash64("doc_id")).collect()]
    assert got == {(rare, i) for kind in (True, False) for rare, _, i in sorted(r for r in every if r[0] == kind)[:700]}


def test_language_is_learned_from_some_and_told_for_all(spark, docs):
    got = language_id.identify_languages(docs, "doc_id % 4 <> 2").collect()
    assert len(got) == docs.count()
    told = [(r.lang_pred, ("de", "fr")[r.doc_id % 2 == 0]) for r in got if r.doc_id and r.doc_id >= 100 and r.doc_id % 4 == 2]
    assert sum(a == b for a, b in told) / len(told) > 0.95
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.doc_id in (1, 2, 3, 4))
    assert {r.lang_pred for r in language_id.identify_languages(docs.where("doc_id < 10")).collect()} == {"und"}


def test_quality_on_held_out_documents(spark, docs, labels):
    got = quality.score_quality(docs, labels, "doc_id % 5 <> 0").collect()
    held = [(r.predicted, int(r.doc_id % 7 != 0)) for r in got if r.doc_id and r.doc_id >= 100 and r.doc_id % 5 == 0]
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    assert sum(a == b for a, b in held) / len(held) > 0.9
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_rising_fit_is_monotone_and_keeps_the_mean():
    values, weights = np.array([3.0, 1, 2, 5, 4]), np.array([1.0, 1, 2, 1, 3])
    fitted = quality.rising(values, weights)
    assert (np.diff(fitted) >= 0).all() and np.isclose(fitted @ weights, values @ weights)


def test_toxic_words_are_found_and_clean_texts_left_alone(spark, docs, labels):
    got = toxicity.grade_toxicity(docs, labels).collect()
    assert len(got) == docs.count()
    assert all(r.toxic == (r.doc_id is not None and r.doc_id >= 100 and r.doc_id % 5 == 0) for r in got)


def test_thresholds_order_three_grades():
    rng = np.random.default_rng(1)
    grades = rng.integers(0, 3, 600)
    features = [np.array([0] * int(g >= 1) + [1] * int(g == 2), int) for g in grades]
    weights, thresholds = toxicity.fit_thresholds(features, 2, grades)
    assert thresholds[0] < thresholds[1] and (weights > 0).all()
    above = 1 / (1 + np.exp(thresholds - np.array([weights[f].sum() for f in features])[:, None]))
    assert ((above >= 0.5).sum(1) == grades).mean() > 0.95


@needs_tokenizers
def test_packing_keeps_every_id_once_without_padding(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(BPE_FILE)
    tokenizer.encode_special_tokens = True
    got = packing.pack(docs.where("doc_id IS NOT NULL AND doc_id <> 5"), BPE_FILE, sequence_tokens=256).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, own in pieces.items():
        ids = np.array(tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1], "<u4")
        own.sort(key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and own[0].doc_tokens == len(ids)
        assert all(zlib.crc32(ids[r.start: r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for own in sequences.values():
        own.sort()
        total = sum(length for _, length in own)
        assert [o for o, _ in own] == [0, *np.cumsum([length for _, length in own])[:-1]]
        assert total <= 256 and total & (total - 1) == 0
    assert set(pieces) == {i for i in texts if i is not None and i != 5}


@needs_tokenizers
def test_byte_level_ids_equal_the_library_on_odd_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer
    library, own, rng = Tokenizer.from_file(BPE_FILE), packing.WordTokenizer(BPE_FILE), random.Random(5)
    library.encode_special_tokens = True
    signs = [*"abcdeXY 0129  .,;\n\t\r\u00a0é你好世界'<|", "<|endoftext|>", "hello world ", "the ", "don't ", " \n ", " "]
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(5000)] + [None, "", " ", "x" * 9000]
    found = [ids for start in range(0, len(texts), 700) for ids in own.encode_all(pa.array(texts[start: start + 700]))]
    assert found == [np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]


@needs_tokenizers
def test_piece_ids_equal_the_library_and_decode_to_the_text(spark, docs):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=PIECE_FILE)
    rng = random.Random(2)
    odd = ["".join(rng.choice("abcdefghinorst  .,é你\n") for _ in range(rng.randrange(60))) for _ in range(300)]
    df = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 5000)), "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in df.collect()}
    for r in sentencepiece.decode(sentencepiece.encode(df, PIECE_FILE), PIECE_FILE).collect():
        assert r.text == texts[r.doc_id] and r.ids == library.encode(texts[r.doc_id])


def test_unigram_path_has_the_highest_score():
    rng = random.Random(4)
    scores = {"".join(p): -rng.random() * 5 for n in (1, 2, 3) for p in itertools.product("ab", repeat=n)}
    for word in ("abbab", "aaabbb", "babababa"):
        path = sentencepiece.best_path(word, scores, 3, lone=-20.0)
        cuts = [(0, *mid, len(word)) for n in range(len(word)) for mid in itertools.combinations(range(1, len(word)), n)]
        every = [[word[a:b] for a, b in itertools.pairwise(c)] for c in cuts]
        assert "".join(path) == word
        assert np.isclose(sum(map(scores.get, path)),
                          max(sum(map(scores.get, parts)) for parts in every if max(map(len, parts)) <= 3))


def test_urls(spark):
    rules = [url_rules.site_rule("block", "net", "/"), url_rules.site_rule("allow", "example.net", "/en/"),
             url_rules.word_rule("block", "casino")]
    urls = ["http://A.Example.NET/en/1?x", "http://a.example.net/de/1", "https://example.net", None, "no address", "",
            "http://casino-win.org/a", "http://casinos.org/a", "http://x.org/casino", "http://notexample.net/en/"]
    df = spark.createDataFrame([(n, u, "?") for n, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(df, rules).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1][2:] == ("net/", "block") and got[2] == ("example.net", "", None, "allow")
    assert got[3] == got[4] == got[5] == ("", "", None, "allow")
    assert [got[n][2:] for n in (6, 7, 8, 9)] == [(None, "block"), (None, "allow"), (None, "allow"), ("net/", "block")]

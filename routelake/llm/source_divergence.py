"""How far sources of a language differ in the words they use.

Each source of a language gives each term of the language's vocabulary a
smoothed share; two sources differ by the sum of the differences of their
shares. A vocabulary is long, but most of its terms have one of a few small
counts in any one source. So terms are put in the order of their counts, each
source's column of counts becomes runs of equal counts, and a pair of sources
is compared once for each stretch in which neither changes, times its length.
All sums are of integers and thus exact, whatever the order.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from routelake.llm.batches import pieces
from routelake.operators.relational import top_n_per_group
from routelake.session import new_run_dir

# Bytes of a term, A-Z in lower case: ASCII letters and all that lies beyond ASCII. Other bytes separate terms.
TERM_BYTES = bytes(byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256)).lower()
BYTES_AT_ONCE = 1 << 20
TERMS_HELD = 500_000
SHARE = 1_000_000_000
PRIOR = 5


def term_slices(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, about ``BYTES_AT_ONCE`` bytes at a time."""
    spaced, start = text.translate(TERM_BYTES), 0
    while len(spaced) - start > BYTES_AT_ONCE:
        end = spaced.find(b" ", start + BYTES_AT_ONCE)
        end = len(spaced) if end < 0 else end
        yield spaced[start:end].split()
        start = end
    yield spaced[start:].split()


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, number, documents): occurrences, and how many documents hold the term.

    Tasks add up their own documents first, so a frequent term or a large source
    sends a few rows from each task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, documents = defaultdict(Counter), defaultdict(Counter)

        def flush() -> pa.RecordBatch:
            rows = [(*group, term, n, documents[group][term]) for group, own in number.items() for term, n in own.items()]
            number.clear(), documents.clear()
            kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 5, kinds)]
            columns[2] = columns[2].cast(pa.string())
            return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "number", "documents"])

        for part in pieces(batches):
            for lang, source, text in zip(part["lang"].to_pylist(), part["source"].to_pylist(), part["text"].cast(pa.binary())):
                seen = set()
                for terms in term_slices(text.as_py()):
                    number[lang, source].update(terms)
                    seen.update(terms)
                documents[lang, source].update(seen)
            if sum(map(len, number.values())) > TERMS_HELD:
                yield flush()
        yield flush()

    found = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, number long, documents long")
    return found.groupBy("lang", "term", "source").agg(F.sum("number").alias("number"), F.sum("documents").alias("documents"))


def share(number: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SHARE * (number + PRIOR) / total), by long division in steps of three digits that stay within 64 bits."""
    found, rest = np.divmod(np.asarray(number, np.int64) + PRIOR, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + digits
    return found + 1


def runs(terms: np.ndarray, numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, values) of the runs of equal numbers in a column of ``size`` rows that is zero but at ``terms``."""
    column = np.zeros(size, np.int64)
    column[terms] = numbers
    starts = np.flatnonzero(np.diff(column, prepend=-1))
    return starts, column[starts]


def difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """Sum of absolute differences of two columns given as runs: each stretch without a change in either counts by its length."""
    starts = np.union1d(a[0], b[0])
    own, other = (values[np.searchsorted(first, starts, "right") - 1] for first, values in (a, b))
    return int(np.abs(own - other) @ np.diff(starts, append=size))


def pair_sums(vocabulary: DataFrame, totals: dict[str, dict[str, int]]) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language, ``source`` before ``item``: their difference over all terms.

    ``vocabulary`` has lang and counts, an array of (source, number), for each
    term. Every task orders and compares the terms it holds, and their sums
    add up, so no term moves and a large language is spread over many tasks.
    """
    ordered = vocabulary.select("lang", "counts").sortWithinPartitions("lang", "counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Counter()
        for batch in batches:
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1), len(langs)] if len(langs) else []
            for start, end in itertools.pairwise(edges):
                size, counts, own = int(end - start), batch["counts"].slice(start, end - start), totals[langs[start]]
                terms = np.repeat(np.arange(size), counts.value_lengths().to_numpy())
                sources = counts.flatten().field("source").dictionary_encode()
                codes, numbers = sources.indices.to_numpy(), counts.flatten().field("number").to_numpy()
                place = {source: n for n, source in enumerate(sources.dictionary.to_pylist())}
                columns = {}
                for source, total in own.items():
                    held = codes == place.get(source, -1)
                    starts, values = runs(terms[held], numbers[held], size)
                    columns[source] = starts, share(values, total)
                for a, b in itertools.combinations(sorted(columns), 2):
                    sums[langs[start], a, b] += difference(columns[a], columns[b], size)
        rows = [(*pair, value) for pair, value in sums.items()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 4, [pa.string()] * 3 + [pa.int64()])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    return (ordered.mapInArrow(run, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def compare_sources(docs: DataFrame, least_documents: int = 30, terms: int = 50) -> DataFrame:
    """Differences between the sources of each language, and the terms that tell a source from its language.

    Takes lang, source and text (others are ignored); null is read as ''. Terms
    are runs of ASCII letters and characters beyond ASCII, with A-Z in lower case. A
    language's vocabulary are the terms in at least ``least_documents`` of its
    documents. A term's share in a group of documents is ``1 + floor(10^9 * (n + 5) / (N + 5 * V))``
    for n occurrences there, N of all V terms of the vocabulary.

    Returns lang, source, part, item, value and rank. Part ``pair`` has every
    other source of the language and the sum of the differences of the shares, 0
    without a vocabulary; part ``term`` has the ``terms`` terms whose share
    exceeds the language's by most. Ranks go by value, largest first, then by item.
    A source without terms is compared like any other; repeated rows count each;
    an empty table gives no rows.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "term-counts")
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = count_terms(docs).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.array_sort(F.collect_list(F.struct("source", "number"))).alias("counts"))
    counted.where(F.col("documents") >= least_documents).drop("documents").write.parquet(path)
    vocabulary = spark.read.parquet(path)

    # One row for each source of a language comes to the driver: the result holds one for each two of them.
    found = (docs.select("lang", "source").distinct()
             .join(vocabulary.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("number").alias("number")),
                   ["lang", "source"], "left")
             .join(vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "lang", "left").na.fill(0).collect())
    numbers, totals = Counter(), defaultdict(dict)
    for row in found:
        numbers[row["lang"]] += row["number"]
        totals[row["lang"]][row["source"]] = row["number"] + PRIOR * row["size"]
    rows = [(row["lang"], row["source"], totals[row["lang"]][row["source"]], numbers[row["lang"]] + PRIOR * row["size"]) for row in found]
    sources = spark.createDataFrame(rows, "lang string, source string, total long, lang_total long")

    one_way = pair_sums(vocabulary, totals)
    both = one_way.unionByName(one_way.select("lang", F.col("source").alias("item"), F.col("item").alias("source"), "value"))
    pairs = (sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
             .join(both, ["lang", "source", "item"], "left").na.fill(0, ["value"]))

    def share_of(number: str, total: str) -> str:
        return f"1 + ({SHARE} * (cast({number} AS decimal(20, 0)) + {PRIOR})) div {total}"

    telling = (vocabulary.select("lang", "term", F.inline("counts"), F.expr("aggregate(counts.number, 0L, (sum, n) -> sum + n)").alias("all"))
               .join(F.broadcast(sources), ["lang", "source"])
               .select("lang", "source", F.col("term").alias("item"),
                       F.expr(f"{share_of('number', 'total')} - ({share_of('all', 'lang_total')})").alias("value"))
               .where("value > 0"))
    order = [F.desc("value"), F.col("item")]
    ranked = [top_n_per_group(telling, ["lang", "source"], order, terms).withColumn("part", F.lit("term")),
              pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))).withColumn("part", F.lit("pair"))]
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")

"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle search.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles. Two fingerprints at most ``max_bits`` apart have a
value between them that lies within half that distance of both, so every
distinct fingerprint emits all values within half the distance and equal
values bring near fingerprints together. A value can only gather as many
fingerprints as lie around it (65 for a distance of 2), whatever the data.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from routelake.llm.batches import as_bytes, pieces
from routelake.operators.components import connected_components
from routelake.session import new_run_dir

SEED = 42
# Shingles whose bits are counted together; bounds the memory that one long text takes.
SHINGLES_AT_ONCE = 1 << 15


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 when it has no word.

    A-Z are lower-cased, words are runs without ASCII white space, and repeated
    shingles count each time. Fewer words than a shingle make one short shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        stop = min(count, start + SHINGLES_AT_ONCE)
        runs = [words[start + i: stop + i] for i in range(min(shingle_words, len(words)))]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in zip(*runs)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > count, bitorder="little")
    return int(majority.view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with the fingerprint of their text; null and empty texts get 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            found = [text_fingerprint(text, shingle_words) for text in as_bytes(part["text"])]
            yield part.append_column("fingerprint", pa.array(found, pa.int64()))

    return docs.mapInArrow(run, StructType(docs.schema.fields + [StructField("fingerprint", LongType())]))


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints at most ``max_bits`` apart.

    Around a shared value, whoever lies within the smaller half of the distance
    is near all others there, so one of those is the centre that the rest link
    to. Every pair within the distance meets at such a value: no connection is
    lost, and a dense group gives few links instead of all its pairs.
    """
    inner, outer = max_bits // 2, (max_bits + 1) // 2
    masks = [sum(1 << bit for bit in bits) for n in range(outer + 1) for bits in itertools.combinations(range(64), n)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    around = (fingerprints.select("fingerprint", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
              .select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"), "mask"))
    own = F.col("value").bitwiseXOR(F.col("mask"))
    centre = F.min(F.when(F.bit_count("mask") <= inner, own)).over(Window.partitionBy("value"))
    return (around.select(own.alias("u"), centre.alias("v")).where("u <> v").distinct()
            .where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits))


def fingerprint_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component) for every distinct fingerprint of ``marked``; the component is its smallest member."""
    distinct = marked.select("fingerprint").distinct()
    linked = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id it is linked to.

    Takes columns doc_id and text (others are ignored) and returns doc_id,
    fingerprint (signed 64-bit) and component_id. Documents link when their
    fingerprints differ in at most ``max_bits`` bits, directly or through
    others. Null and empty texts have fingerprint 0 and link like any other;
    a repeated doc_id keeps a row for each of its rows; an empty table gives
    no rows; a null doc_id belongs to its group without naming it (component_id
    is null only when the whole group has no id).
    """
    path = new_run_dir(docs.sparkSession, "fingerprints")
    with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text").write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    groups = fingerprint_groups(marked, max_bits)
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(groups, "fingerprint")
    named = least.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = groups.join(named, "component").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns: the smallest doc_id, nulls last.

    Groups are those of ``near_duplicates``. Rows have an identity of their own
    here, so repeated and null ids lose no group and keep no second copy.
    """
    path = new_run_dir(docs.sparkSession, "marked-documents")
    # The documents' own columns lie in one of their own, so none can clash with what is added.
    whole = docs.select("doc_id", "text", F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"))
    with_fingerprints(whole, shingle_words).drop("text").withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    rows = marked.select("fingerprint", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("row"))
    least = rows.groupBy("fingerprint").agg(F.min("row").alias("row")).join(fingerprint_groups(marked, max_bits), "fingerprint")
    kept = least.groupBy("component").agg(F.min("row").alias("row")).select(F.col("row")["_row"].alias("_row"))
    return marked.join(kept, "_row", "left_semi").select("document.*")

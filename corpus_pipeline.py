"""From raw documents to training sequences: drop bad texts and unknown languages, keep one of near copies, pack.

Each stage takes all that the one before it kept. Stages are written to the
shared folder and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routelake.llm import language_id, packing, quality, simhash
from routelake.llm.queries import table, tokenizer_file
from routelake.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels."""
    return quality.good_documents(docs, table(spark, sf_dir, "labels"))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told, with lang set to it."""
    return language_id.identified_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=2)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' tokens, packed into sequences."""
    return packing.pack(docs, tokenizer_file(), sequence_tokens=2048)


STAGES = [("quality", keep_good), ("language", keep_identified), ("near duplicates", drop_near_copies), ("packing", pack_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

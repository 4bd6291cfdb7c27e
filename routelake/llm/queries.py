"""Runs of the text operators over a folder of Parquet tables: documents, labels, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from routelake.llm import (language_id, packing, quality, sentencepiece, simhash, source_divergence,
                           token_counts, toxicity, url_rules, vector_codes)

SITE_RULES = (url_rules.site_rule("block", "net", "/"), url_rules.site_rule("allow", "example.net", "/en/"),
              url_rules.site_rule("block", "example.com", "/de/"), url_rules.site_rule("allow", "org", "/fr/"))
TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's fold, drawn from its id, is the one kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    found = language_id.identify_languages(table(spark, data_dir, "documents"), "crc32(string(doc_id)) % 4 <> 2")
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    model = tokenizer_file(PIECE_MODEL)
    return sentencepiece.decode(sentencepiece.encode(table(spark, data_dir, "documents"), model), model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    found = quality.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"),
                                  "crc32(string(doc_id)) % 5 <> 0")
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by site rules and by words of spam hosts."""
    rules = [*SITE_RULES, *(url_rules.word_rule("block", word) for word in url_rules.SPAM_WORDS)]
    return url_rules.judge_urls(table(spark, data_dir, "pages"), rules)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file(), sequence_tokens=2048)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    return toxicity.grade_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def compared_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's telling words."""
    return source_divergence.compare_sources(table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every vector, its error, the error over all vectors of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress(table(spark, data_dir, "embeddings"), keep=["label"])
    return (vector_codes.with_group_error(coded, "label").drop("label")
            .withColumn("codebooks_sha256", F.lit(vector_codes.books_digest(books))))


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of ``limit`` holds."""
    counted = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

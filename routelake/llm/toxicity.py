"""Severity of toxic language by cumulative-link ordinal regression.

Grades are ordered (0 clean, then ever more severe). One weight a word serves
all grades; only the thresholds between grades differ:
P(grade > k) = sigmoid(score - threshold_k). The expected severity adds these up.
Features are sparse: the words and word beginnings of a text that tell grades
apart in the labelled sample, present or not, so one insult counts in a long text
as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from routelake.llm.batches import as_text, hashed_sample, pieces
from routelake.llm.language_id import SPACED
from routelake.session import new_run_dir


# Insults are inflected and compounded: the first so many bytes of a word are features too.
BEGINNINGS = (4, 5, 6, 7)


def text_features(text: str) -> set[bytes]:
    """The lower-cased words of a text (letters only) in UTF-8, and their beginnings."""
    words = set(text.lower().encode("utf-8", "replace").translate(SPACED).split())
    return words.union(*({word[:n] for word in words} for n in BEGINNINGS))


class SeverityModel(NamedTuple):
    weights: dict[bytes, float]
    thresholds: np.ndarray

    def above(self, text: str) -> np.ndarray:
        """P(grade > k) for k from 0."""
        score = sum(self.weights[word] for word in self.weights.keys() & text_features(text))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def telling_features(rows: DataFrame, most: int) -> list[bytes]:
    """Features whose presence goes with higher or lower grades (a z-score of 4 or more), the strongest first."""
    moments = rows.agg(F.avg("grade"), F.stddev_pop("grade"), F.count(F.lit(1))).first()
    least_texts = max(3, moments[2] // 2000)
    strength = F.abs(F.sum("apart")) / F.sqrt(F.count(F.lit(1))) / (moments[1] or 1.0)
    counted = (rows.select(F.explode("features").alias("feature"), (F.col("grade") - F.lit(moments[0])).alias("apart"))
               .groupBy("feature").agg(F.count(F.lit(1)).alias("texts"), strength.alias("z")))
    return [bytes(row["feature"]) for row in counted.where((F.col("texts") >= least_texts) & (F.col("z") >= 4))
            .orderBy(F.desc("z"), "feature").limit(most).collect()]


def fit_thresholds(features: list[np.ndarray], size: int, grades: np.ndarray, penalty: float = 1e-5,
                   steps: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and rising thresholds that make the grades likeliest, for rows given as lists of features."""
    top = int(grades.max())
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.concatenate(features).astype(int) if len(rows) else np.zeros(0, int)
    share = np.array([(grades > k).mean() for k in range(top)]).clip(1e-6, 1 - 1e-6)
    weights, thresholds = np.zeros(size), -np.log(share / (1 - share))
    pace = [np.zeros(size), np.zeros(top)]
    levels = np.arange(top)
    for _ in range(steps):
        score = np.bincount(rows, weights[columns], len(features))
        above = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        upper = np.hstack([np.ones((len(score), 1)), above])  # P(grade >= g) for each g
        at = np.arange(len(score))
        chance = upper[at, grades] - np.hstack([upper, np.zeros((len(score), 1))])[at, grades + 1]
        slope = above * (1 - above) / np.maximum(chance, 1e-9)[:, None]
        pull = slope * ((levels == grades[:, None] - 1) * 1.0 - (levels == grades[:, None]))
        moves = (np.bincount(columns, pull.sum(1)[rows], size) / len(score) - penalty * weights, -pull.mean(0))
        for parameter, move, past in zip((weights, thresholds), moves, pace):
            past += move ** 2
            parameter += 0.5 * move / np.sqrt(past + 1e-12)
        np.maximum.accumulate(thresholds, out=thresholds)
    return weights, thresholds


def fit_severity(labelled: DataFrame, most_features: int = 2000) -> SeverityModel:
    """A model from columns text and grade (integers from 0); the caller bounds their number.

    Near copies would make their common words look telling, so of documents
    that share the smallest hash of their word triples only one counts.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            texts = as_text(part["text"])
            runs = [zip(words, words[1:], words[2:]) for words in (text.lower().encode("utf-8", "replace").split() for text in texts)]
            least = [min((xxhash.xxh64_intdigest(b" ".join(run)) >> 1 for run in own), default=0) for own in runs]
            yield pa.RecordBatch.from_arrays([part["grade"], pa.array(least, pa.int64()),
                                              pa.array([sorted(text_features(text)) for text in texts], pa.list_(pa.binary()))],
                                             ["grade", "copy", "features"])

    spark, path = labelled.sparkSession, new_run_dir(labelled.sparkSession, "graded-texts")
    (labelled.select("text", F.col("grade").cast("int").alias("grade")).mapInArrow(read, "grade int, copy long, features array<binary>")
     .groupBy("grade", "copy").agg(F.min("features").alias("features")).write.parquet(path))
    rows = spark.read.parquet(path)
    names = telling_features(rows, most_features)
    place = {name: n for n, name in enumerate(names)}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            found = [[place[f] for f in own if f in place] for own in part["features"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["grade"], part["copy"], pa.array(found, pa.list_(pa.int32()))], ["grade", "copy", "found"])

    sparse = rows.mapInArrow(index, "grade int, copy long, found array<int>").orderBy("grade", "copy").toPandas()
    grades = sparse["grade"].to_numpy(int)
    if not len(grades) or grades.max() == 0:
        return SeverityModel({}, np.full(1, 50.0))
    weights, thresholds = fit_thresholds([np.asarray(own, int) for own in sparse["found"]], len(names), grades)
    return SeverityModel(dict(zip(names, weights.tolist())), thresholds)


def grade_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 5000) -> DataFrame:
    """(doc_id, severity, grade, toxic) of every row of ``docs`` (columns doc_id and text; others are ignored).

    ``labels`` has doc_id and toxic, an ordered grade from 0 (clean); null rows
    are left out. ``severity`` is the expected grade, ``grade`` the highest that is
    likelier reached than not, and ``toxic`` whether that is above 0. The model
    learns from at most ``sample`` documents of each grade, those whose hashed
    doc_id comes first, and weighs the 2000 most telling words and word pairs of those that
    occur in 3 of them and in one of 2000. Null and empty texts have no telling word and get the
    severity that goes with none; repeated rows get equal results; without
    any toxic label all is clean; an empty table gives no rows.
    """
    graded = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").alias("grade"))
    chosen = hashed_sample(graded, "grade", sample)
    model = fit_severity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            above = np.array([model.above(text) for text in as_text(part["text"])])
            grade = (above >= 0.5).sum(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(above.sum(1)), pa.array(grade), pa.array(grade > 0)],
                                             ["doc_id", "severity", "grade", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, severity double, grade int, toxic boolean")

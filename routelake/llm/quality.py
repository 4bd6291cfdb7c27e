"""Quality scores: a kernel ridge classifier over document statistics, calibrated to probabilities.

Each text becomes a few statistics (shares of letters, symbols and capitals,
repeated words and lines, lengths). Random Fourier features of these approximate
a Gaussian kernel, so a linear ridge fit on them is a kernel fit whose normal
equations are plain sums: every task adds up its rows, Spark adds up the tasks.
The sums are kept for each fold, which gives cross-validated scores at no
extra pass; an isotonic fit of the labels on those turns scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from routelake.llm.batches import as_bytes, map_rows, pieces
from routelake.session import new_run_dir

FOLDS = 3
# Bins of the score that the calibration curve is fitted on; bounds what reaches the driver.
SCORE_BINS = 1000
BYTE_KINDS = np.zeros((256, 7))
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32), range(128, 256),
                                b".,;:'\"?!()-", b"#$%&*+/<=>@[\\]^_`{|}~")):
    BYTE_KINDS[list(_bytes), _kind] = 1


def text_statistics(text: bytes) -> list[float]:
    """Statistics of a whole UTF-8 text; all are defined for an empty one."""
    words, lines = text.split(), text.splitlines()
    n_bytes, n_words, n_lines = max(len(text), 1), max(len(words), 1), max(len(lines), 1)
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ BYTE_KINDS / n_bytes
    counts = Counter(words)
    return [*np.sqrt(kinds), np.log1p(len(words)), np.log1p(len(text) / n_words),
            len(counts) / n_words ** 0.8, max(counts.values(), default=0) / n_words,
            sum(map(eq, words, words[1:])) / n_words, len(set(lines)) / n_lines, np.log1p(len(text) / n_lines),
            np.sqrt(text.count(b"!") / n_words), np.sqrt(text.count(b"|") / n_words)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            stats = pa.array([text_statistics(text) for text in as_bytes(part["text"])], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], stats], ["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, stats array<double>")


N_STATISTICS = len(text_statistics(b""))


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), N_STATISTICS)


class Kernel(NamedTuple):
    """Random Fourier features of standardised statistics, with a constant one."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])


class QualityModel(NamedTuple):
    kernel: Kernel
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.kernel.features(stats) @ self.weights, self.raw, self.probability)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing values (weighted least squares), by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, n, i), (b, m, j) = pools[-2:]
            pools[-2:] = [[(a * n + b * m) / (n + m), n + m, i + j]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(labelled: DataFrame, waves: int = 128, width: float = 1.0, ridge: float = 1e-3,
                seed: int = 17) -> QualityModel:
    """A model from rows with columns doc_id, stats and label (0 or 1); all of them count.

    Without any row, or with one label only, every score is that label's share
    (0.5 without rows).
    """
    size = N_STATISTICS
    moments = labelled.agg(*[f(F.col("stats")[i]).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    mean = np.array([moments[i] or 0.0 for i in range(size)])
    scale = np.array([moments[size + i] or 0.0 for i in range(size)])
    random = np.random.default_rng(seed)
    kernel = Kernel(mean, np.where(scale > 1e-9, scale, 1.0), random.normal(size=(size, waves)) / (width * np.sqrt(size)),
                    random.uniform(0, 2 * np.pi, waves))
    upper = np.triu_indices(waves + 1)
    rows = labelled.select("stats", F.col("label").cast("double").alias("label"), F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, waves + 2, waves + 1))
        for part in batches:
            x, y, fold = kernel.features(as_matrix(part["stats"])), part["label"].to_numpy(), part["fold"].to_numpy()
            for f in range(FOLDS):
                mine = x[fold == f]
                total[f, :-1] += mine.T @ mine
                total[f, -1] += y[fold == f] @ mine
        for f in range(FOLDS):
            values = np.concatenate([total[f, :-1][upper], total[f, -1]])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), f)), pa.array(np.arange(len(values))), pa.array(values)],
                                             ["fold", "at", "value"])

    added = np.zeros((FOLDS, len(upper[0]) + waves + 1))
    parts = rows.mapInArrow(sums, "fold long, at long, value double").groupBy("fold", "at").agg(F.sum("value").alias("value"))
    found = parts.toPandas()
    added[found["fold"].to_numpy(int), found["at"].to_numpy(int)] = found["value"]

    def solve(values: np.ndarray) -> np.ndarray:
        gram = np.zeros((waves + 1, waves + 1))
        gram[upper] = values[:len(upper[0])]
        gram = gram + np.triu(gram, 1).T
        penalty = ridge * max(gram[-1, -1], 1) * np.eye(waves + 1)
        penalty[-1, -1] = 1e-9
        return np.linalg.solve(gram + penalty, values[len(upper[0]):])

    without = [solve(added.sum(0) - added[f]) for f in range(FOLDS)]

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            x, fold = kernel.features(as_matrix(part["stats"])), part["fold"].to_numpy()
            raw = np.einsum("ij,ij->i", x, np.array(without)[fold])
            place = np.clip(np.floor((raw + 0.5) / 2 * SCORE_BINS), 0, SCORE_BINS - 1).astype(int)  # raw scores lie about 0 to 1
            yield pa.RecordBatch.from_arrays([pa.array(place), part["label"]], ["place", "label"])

    curve = (rows.mapInArrow(unseen, "place long, label double").groupBy("place")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("good")).orderBy("place").toPandas())
    if curve.empty:
        curve.loc[0] = [SCORE_BINS // 2, 1, 0.5]
    raw = (curve["place"].to_numpy(float) + 0.5) / SCORE_BINS * 2 - 0.5
    return QualityModel(kernel, solve(added.sum(0)), raw, rising(curve["good"].to_numpy(float), curve["n"].to_numpy(float)))


def learn_quality(marked: DataFrame, labels: DataFrame, learn: str = "true") -> QualityModel:
    """A model from statistics (doc_id, stats) and the labels (doc_id, quality) for which ``learn`` holds."""
    known = labels.where("quality IS NOT NULL").where(learn).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(marked.join(known, "doc_id"))


def good_documents(docs: DataFrame, labels: DataFrame, accept: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``accept``, with all their columns; see ``score_quality``."""
    path = new_run_dir(docs.sparkSession, "text-statistics")
    with_statistics(docs).write.parquet(path)
    model = learn_quality(docs.sparkSession.read.parquet(path), labels)

    def keep(part: pa.RecordBatch) -> pa.RecordBatch:
        stats = np.array([text_statistics(text) for text in as_bytes(part["text"])])
        return part.filter(pa.array(model.score(stats) >= accept))

    return map_rows(docs, keep)


def score_quality(docs: DataFrame, labels: DataFrame, learn: str = "true", accept: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs`` (columns doc_id and text; others are ignored).

    ``labels`` has doc_id and quality (1 good, 0 bad; null rows are left out);
    rows for which the SQL condition ``learn`` on doc_id holds are learned from.
    ``score`` is the likelihood of label 1, from the text alone, and ``predicted``
    is 1 from ``accept`` on. Null and empty texts are scored like any other;
    repeated rows get equal scores; an empty table gives no rows.
    """
    path = new_run_dir(docs.sparkSession, "text-statistics")
    with_statistics(docs).write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    model = learn_quality(marked, labels, learn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            score = model.score(as_matrix(part["stats"]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score), pa.array((score >= accept).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(run, f"doc_id {kind}, score double, predicted int")

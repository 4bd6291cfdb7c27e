"""Language of a text: first its family, then the language within it.

Texts become counts of hashed letter trigrams. Linear support vector machines,
one for each pair, separate the families and then the related languages of a
family, where the few trigrams that tell them apart aren't drowned by those
that tell families apart. Each pair is trained in a Spark task of its own.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from routelake.llm.batches import as_text, hashed_sample, map_rows, pieces

# Families of language codes. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
UNKNOWN = "und"
BUCKETS = 4096
BYTES_AT_ONCE = 1 << 20
SPACED = bytes(byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256))


def trigrams(text: str) -> np.ndarray | None:
    """Unit vector of square-rooted counts of hashed letter trigrams; None for a text without a letter."""
    if not any(map(str.isalpha, text)):
        return None
    clean = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(SPACED).split()) + b" "
    counts = np.zeros(BUCKETS)
    for start in range(0, len(clean), BYTES_AT_ONCE):
        part = np.frombuffer(clean, np.uint8, min(BYTES_AT_ONCE + 2, len(clean) - start), start).astype(np.uint32)
        mixed = (part[:-2] * 0x10000 + part[1:-1] * 0x100 + part[2:]) * np.uint32(2654435761) >> np.uint32(20)
        counts += np.bincount(mixed, minlength=BUCKETS)
    return (np.sqrt(counts) / np.sqrt(max(counts.sum(), 1))).astype(np.float32)


def train_pair(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss) for y of -1 and 1.

    Both sides count the same, however many rows they have.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    step = 1 / (4 + penalty)  # rows have length sqrt(2) with their constant, and shares add up to 1
    for n in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        before, weights = weights, ahead - step * (penalty * ahead - 2 * x.T @ (share * y * short))
        ahead = weights + n / (n + 3) * (weights - before)
    return weights


def fit_languages(docs: DataFrame, sample: int = 500) -> LanguageModel:
    """A model with weights for each pair of families and each pair of languages of a family.

    Learns from columns doc_id, text and lang, on at most ``sample`` documents of
    each language, those whose hashed doc_id comes first.
    """
    chosen = hashed_sample(docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang"), "lang", sample)
    languages = sorted(row["lang"] for row in chosen.select("lang").distinct().collect())
    members = defaultdict(list)
    for language in languages:
        members[FAMILY_OF.get(language, language)].append(language)
    sides = [((a, b), members[a], members[b]) for a, b in itertools.combinations(sorted(members), 2)]
    sides += [((a, b), [a], [b]) for own in members.values() for a, b in itertools.combinations(own, 2)]
    if not sides:
        return LanguageModel(languages, {})
    roles = [(language, n, side) for n, (_, *both) in enumerate(sides) for side, own in zip((1, -1), both) for language in own]

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            found = [trigrams(text) for text in as_text(part["text"])]
            yield pa.RecordBatch.from_arrays([part["lang"], pa.array([f if f is None else f.tobytes() for f in found], pa.binary())],
                                             ["lang", "x"])

    def train(group: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(group["x"]), np.float32).reshape(len(group), BUCKETS)
        weights = train_pair(x, group["side"].to_numpy(np.float32))
        return pd.DataFrame({"pair": group["pair"].iloc[:1], "weights": [weights.astype(np.float32).tobytes()]})

    texts = docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").where("lang IS NOT NULL")
    rows = texts.select("lang", "text").mapInArrow(featured, "lang string, x binary").where("x IS NOT NULL")
    table = docs.sparkSession.createDataFrame(roles, "lang string, pair long, side int")
    trained = rows.join(F.broadcast(table), "lang").groupBy("pair").applyInPandas(train, "pair long, weights binary").collect()
    return LanguageModel(languages, {sides[row["pair"]][0]: np.frombuffer(row["weights"], np.float32) for row in trained})


class LanguageModel:
    """Picks the family, then the language, that wins most clearly over the others.

    ``pairs`` has weights and bias for pairs of names; above 0 means the first.
    """

    def __init__(self, languages: list[str], pairs: dict[tuple[str, str], np.ndarray]):
        self.members: dict[str, list[str]] = defaultdict(list)
        for language in languages:
            self.members[FAMILY_OF.get(language, language)].append(language)
        self.names = list(pairs)
        self.weights = np.array(list(pairs.values()), np.float32).reshape(len(pairs), BUCKETS + 1)

    def best(self, names: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The name with the highest mean likelihood over its pairs with the others.

        A pair that no sampled text with a letter could tell apart is an even chance.
        """
        if len(names) == 1:
            return names[0], 1.0
        likely = {name: [] for name in names}
        for a, b in itertools.combinations(names, 2):
            margin = margins[a, b] if (a, b) in margins else -margins.get((b, a), 0.0)
            first = 1 / (1 + np.exp(-3 * np.clip(margin, -9, 9)))
            likely[a].append(first)
            likely[b].append(1 - first)
        return max(((name, float(np.mean(own))) for name, own in likely.items()), key=lambda found: found[1])

    def predict(self, text: str) -> tuple[str, float]:
        x = trigrams(text)
        if x is None or not self.members:
            return UNKNOWN, 0.0
        margins = dict(zip(self.names, (self.weights[:, :-1] @ x + self.weights[:, -1]).tolist()))
        family, sure = self.best(sorted(self.members), margins)
        language, surer = self.best(self.members[family], margins)
        return language, sure * surer


def identify_languages(docs: DataFrame, learn: str = "true", sample: int = 500) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (columns doc_id, text and lang; others are ignored).

    Learns from the rows with a lang for which the SQL condition ``learn`` on
    doc_id holds (at most ``sample`` a language); only the text decides a
    prediction. ``score`` is 0 to 1. Null texts and those without a letter are
    ``und`` with score 0, and so are all when nothing could be learned. Repeated
    rows get equal predictions; an empty table gives no rows.
    """
    model = fit_languages(docs.where(learn), sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            found = [model.predict(text) for text in as_text(part["text"])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def identified_documents(docs: DataFrame, sample: int = 500, least_score: float = 0.25) -> DataFrame:
    """The rows of ``docs`` whose language can be told, with lang set to it and all other columns kept.

    Texts without a letter, and those whose prediction scores less than
    ``least_score`` (no better than a guess at both steps), go.
    """
    model = fit_languages(docs, sample)
    place = docs.columns.index("lang")

    def keep(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [model.predict(text) for text in as_text(part["text"])]
        named = part.set_column(place, part.schema.field(place), pa.array([name for name, _ in found], part.schema.field(place).type))
        return named.filter(pa.array([name != UNKNOWN and score >= least_score for name, score in found]))

    return map_rows(docs, keep)

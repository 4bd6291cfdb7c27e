"""SentencePiece token ids of texts and back, over a lattice of pieces for each distinct word.

A word's lattice has an edge for every substring, up to the longest piece, that
equals a piece of the vocabulary; edges are looked up when a path could take them.
A fold over the lattice picks the path: for
unigram models the one with the highest total score (Viterbi), for BPE models the
one that joining neighbours in order of score leads to. Both give the ids of the
SentencePiece library. A task folds each distinct word once and keeps the result.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from routelake.llm.batches import as_text, pieces

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNIGRAM, BPE = 1, 2
# Words whose ids a Python worker keeps; when full it starts anew.
WORDS_KEPT = 400_000
LONG_WORD = 200

NO_EDGE = float("-inf")
# Score of every piece. The edges of a word's lattice are the substrings that equal one.
Scores = dict[str, float]


def best_path(word: str, scores: Scores, longest: int, lone: float) -> list[str]:
    """The pieces along the word with the highest total score; among equals, the longest last piece.

    A single character without a piece has an edge of score ``lone``.
    """
    def edge(part: str) -> float:
        return scores.get(part, lone if len(part) == 1 else NO_EDGE)

    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        best.append(max((best[start][0] + edge(word[start:end]), -start) for start in range(max(0, end - longest), end)))
    found, end = [], len(word)
    while end:
        start = -best[end][1]
        found.append(word[start:end])
        end = start
    return found[::-1]


def joined_path(word: str, scores: Scores) -> list[str]:
    """The pieces left when neighbours that form an edge are joined, the highest score first, then the leftmost."""
    parts, edge = list(word), scores.get
    joins = [edge(a + b, NO_EDGE) for a, b in zip(parts, parts[1:])]
    while joins and (most := max(joins)) > NO_EDGE:
        at = joins.index(most)
        parts[at] += parts.pop(at + 1)
        del joins[at]
        if at:
            joins[at - 1] = edge(parts[at - 1] + parts[at], NO_EDGE)
        if at < len(joins):
            joins[at] = edge(parts[at] + parts[at + 1], NO_EDGE)
    return parts


def joined_long_path(word: str, scores: Scores) -> list[str]:
    """``joined_path`` in near-linear time, for runs of thousands of characters without a space."""
    length = len(word)
    ends, before = list(range(1, length + 1)), list(range(-1, length))  # of the symbol that starts there

    def pair(start: int) -> list[tuple[float, int, int, int]]:
        middle = ends[start]
        score = scores.get(word[start:ends[middle]], NO_EDGE) if middle < length else NO_EDGE
        return [(-score, start, middle, ends[middle])] if score > NO_EDGE else []

    waiting = [found for start in range(length) for found in pair(start)]
    heapq.heapify(waiting)
    while waiting:
        _, start, middle, end = heapq.heappop(waiting)
        if ends[start] != middle or ends[middle] != end:
            continue  # one of the two has been joined with another since
        ends[start], ends[middle] = end, -1
        before[end] = start
        for changed in {before[start], start} - {-1}:
            for found in pair(changed):
                heapq.heappush(waiting, found)
    found, start = [], 0
    while start < length:
        found.append(word[start:ends[start]])
        start = ends[start]
    return found


class KnownWords(dict):
    """Ids of every word met so far, folded when first asked for."""

    def __init__(self, fold: Callable[[str], bytes]):
        super().__init__()
        self.fold = fold

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.fold(SPACE + word)
        return ids


class Pieces:
    """The vocabulary of a model: pieces with score and id, and the bytes that stand for characters without a piece."""

    def __init__(self, scores: dict[str, tuple[float, int]], byte_ids: list[int], unknown: int, kind: int):
        self.byte_ids, self.unknown, self.kind = byte_ids, unknown, kind
        self.longest = max(map(len, scores), default=1)
        self.lowest = min((score for score, _ in scores.values()), default=0.0) - 10
        self.scores = {piece: score for piece, (score, _) in scores.items()}
        self.ids = {piece: struct.pack("<i", piece_id) for piece, (_, piece_id) in scores.items()}
        self.known = KnownWords(self.fold)
        parts = {piece_id: piece.encode() for piece, (_, piece_id) in scores.items()}
        parts |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        # Bytes of every id in order; the last entry serves ids without a piece.
        self.parts = pa.array([parts.get(piece_id, b"") for piece_id in range(max(parts, default=-1) + 2)], pa.large_binary())

    @classmethod
    def read(cls, path: str) -> Pieces:
        from sentencepiece import sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = type(model.pieces[0])
        usable = {p.piece: (p.score, n) for n, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        return cls(usable, [n for n, p in enumerate(model.pieces) if p.type == kinds.BYTE],
                   next(n for n, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN), model.trainer_spec.model_type)

    def fold(self, word: str) -> bytes:
        """Ids of a word with the space marks before it, as little-endian 32-bit integers.

        A single character without a piece has an edge of its own, worse than any
        piece, and becomes its bytes.
        """
        if self.kind == UNIGRAM:
            path = best_path(word, self.scores, self.longest, self.lowest)
        else:
            path = (joined_path if len(word) < LONG_WORD else joined_long_path)(word, self.scores)
        ids = self.ids
        return b"".join([ids.get(part) or self.spelled(part) for part in path])

    def spelled(self, character: str) -> bytes:
        """Ids of a character without a piece: those of its bytes, or the unknown id."""
        found = [self.byte_ids[byte] for byte in character.encode("utf-8", "replace")] if self.byte_ids else [self.unknown]
        return struct.pack(f"<{len(found)}i", *found)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; none for an empty one."""
        if not text:
            return b""
        words = text.split(" ")
        if "" in words or SPACE in text:
            return b"".join(map(self.fold, UNIT.findall(SPACE + text.replace(" ", SPACE))))
        return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text that each list of ids stands for; ids without a piece are left out, null gives an empty text."""
        flat, last = ids.flatten().fill_null(-1), len(self.parts) - 1
        places = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, last)), flat, last)
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        offsets = pa.array(np.cumsum([0, *lengths]), pa.int64())
        joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, self.parts.take(places)), pa.scalar(b"", pa.large_binary()))
        return [text.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ") for text in joined.to_pylist()]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (columns doc_id and text; others are ignored).

    Null and empty texts have no ids; repeated rows are encoded each; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Pieces.read(model_file)
        for part in pieces(batches):
            if len(model.known) > WORDS_KEPT:
                model.known.clear()
            found = [model.encode(text) for text in as_text(part["text"])]
            offsets = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    fields = [docs.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))]
    return docs.select("doc_id", "text").mapInArrow(run, StructType(fields))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the text that its column ids stands for; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Pieces.read(model_file)
        for part in pieces(batches):
            yield part.append_column("text", pa.array(model.decode(part["ids"]), pa.string()))

    return encoded.mapInArrow(run, StructType(encoded.schema.fields + [StructField("text", StringType())]))

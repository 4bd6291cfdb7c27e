"""Packing of tokenised documents into training sequences of balanced attention cost.

A piece of n tokens costs ``n * linear + n * n * quadratic``: projections
grow with the tokens, attention with their square. Documents go, longest first,
to the sequence with the lowest cost so far that still has room; what doesn't
fit there is cut off and placed like a document of its own. Sequences hold
exactly ``sequence_tokens`` tokens; the last tokens of a block of documents go to
sequences whose lengths are powers of two, so no sequence needs padding.

Tokenising and packing happen in one pass over the input, block by block, so no
text or token crosses the network and memory is bounded by a block.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from routelake.llm.batches import pieces_by_bytes

END_ID = 1
# Texts tokenised together share the work on their words.
BATCH_ROWS = 4096
BATCH_BYTES = 8 << 20
# What byte-level BPE takes as a word: English endings, letters, digits or other signs with a space before them, white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokens packed together, at least one document.
BLOCK_TOKENS = 4_000_000

PIECE = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def byte_ranks(path: str) -> dict[bytes, int]:
    """Bytes of every token of a tokenizers file with its id, which is also its rank among merges."""
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    split, model = rules["pre_tokenizer"] or {}, rules["model"]
    merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    ids = [model["vocab"]["".join(pair)] for pair in merges]
    if (split.get("type"), split.get("use_regex"), split.get("add_prefix_space"), rules["normalizer"]) != ("ByteLevel", True, False, None) \
            or ids != sorted(ids):
        raise ValueError(f"{path} isn't a plain byte-level BPE file with ids in the order of its merges")
    # The file writes printable bytes as themselves and the others, in order, as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(sorted({*range(256)} - {*plain}))}
    special = {token["content"] for token in rules["added_tokens"]}
    return {bytes(map(signs.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}


class WordTokenizer:
    """Token ids of whole texts from a byte-level BPE file; each distinct word of a batch is encoded once.

    Byte-level BPE never joins a space to what stands before it, so a text's ids
    are those of its words, each with the space before it, unless white space meets white space.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        ranks = byte_ranks(path)
        self.encoding = Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, bool)  # ids whose text begins with a space
        self.opens[[i for token, i in ranks.items() if token[:1] == b" "]] = True

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def encode_all(self, texts: pa.StringArray) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; null has none."""
        split = pc.split_pattern(texts.fill_null(""), " ")
        ends = np.cumsum(split.value_lengths().to_numpy())
        words = split.flatten().dictionary_encode()
        distinct, places = words.dictionary.to_pylist(), words.indices.to_numpy().copy()
        starts = ends - split.value_lengths().to_numpy()
        # Words that follow a space are encoded together and cut where a space begins. One that begins with white
        # space, or an empty one, may belong together with what stands before: such texts are encoded as a whole.
        joins = np.array([not word or word[0].isspace() for word in distinct] + [False])
        whole = np.logical_or.reduceat(joins[places], starts)
        ids = self.encode("".join(f" {word}" for word, skip in zip(distinct, joins) if not skip))
        sizes = np.zeros(len(distinct) + 1, np.int64)
        sizes[np.flatnonzero(~joins[:-1])] = np.diff(np.flatnonzero(self.opens[ids]), append=len(ids))
        first = places[starts]
        places[starts] = len(distinct)  # the first word has no space before it
        each = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids))
        joined = each.take(pa.array(places)).flatten().to_numpy().tobytes()
        cuts = 4 * np.concatenate([[0], np.cumsum(sizes[places])])
        return [self.encode(texts[n].as_py() or "").tobytes() if apart else self.encode(distinct[word]).tobytes() + joined[start:end]
                for n, (apart, word, start, end) in enumerate(zip(whole.tolist(), first.tolist(), cuts[starts].tolist(), cuts[ends].tolist()))]


@functools.lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a Python worker, which serves all tasks that the worker runs."""
    return WordTokenizer(path)


def assign(lengths: list[int], sequence_tokens: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece, for documents of the given lengths.

    Ties go to the earlier document and the earlier sequence.
    """
    whole, rest = divmod(sum(lengths), sequence_tokens)
    rooms = [sequence_tokens] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    used, placed = [0] * len(rooms), []
    by_cost = [(0.0, sequence) for sequence in range(len(rooms))]
    longest = [(-length, document, 0) for document, length in enumerate(lengths) if length]
    heapq.heapify(longest)
    while longest:
        length, document, start = longest[0]
        cost, sequence = by_cost[0]
        taken = min(-length, rooms[sequence] - used[sequence])
        placed.append((document, start, taken, sequence, used[sequence]))
        used[sequence] += taken
        if taken < -length:
            heapq.heapreplace(longest, (length + taken, document, start + taken))
        else:
            heapq.heappop(longest)
        if used[sequence] < rooms[sequence]:
            heapq.heapreplace(by_cost, (cost + taken * linear + taken * taken * quadratic, sequence))
        else:
            heapq.heappop(by_cost)
    return placed


def pack(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 2048, linear: float = 1.0,
         quadratic: float = 1 / 2048, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece of a document and its place in a sequence.

    Takes doc_id and text (others are ignored). Each document's ids end with id
    1, so null and empty texts are one token long. Returns doc_id, start (ids
    of the document before the piece), length, ids_crc32 (of the piece's ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset
    in that sequence. Rows with the same doc_id are separate documents; an
    empty table gives no rows. Documents share sequences within an input
    partition; its number is part of sequence_id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first = worker_tokenizer(tokenizer_file), TaskContext.get().partitionId() << 33
        ids, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal first
            sizes = [len(text) // 4 for text in texts]
            rows = np.array(assign(sizes, sequence_tokens, linear, quadratic), np.int64).reshape(-1, 5)
            document, start, length, sequence, offset = rows.T
            sums = [zlib.crc32(memoryview(texts[d])[4 * s: 4 * (s + n)]) for d, s, n in rows[:, :3].tolist()]
            out = [pa.concat_arrays(ids).take(pa.array(document)), start, length, sums, np.array(sizes)[document],
                   sequence + first, offset]
            first += int(sequence.max()) + 1
            names = ["doc_id", *(field.split()[0] for field in PIECE.split(", "))]
            return pa.RecordBatch.from_arrays([out[0], *(pa.array(x, pa.int64()) for x in out[1:])], names)

        for part in pieces_by_bytes(batches, "text", BATCH_ROWS, BATCH_BYTES):
            encoded = [text + END_ID.to_bytes(4, "little") for text in tokenizer.encode_all(part["text"])]
            ids.append(part["doc_id"])
            texts += encoded
            held += sum(map(len, encoded)) // 4
            if held >= block_tokens:
                yield block()
                ids, texts, held = [], [], 0
        if texts:
            yield block()

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECE}")

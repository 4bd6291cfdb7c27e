"""Numbers of tokens of whole texts, without keeping a token.

Texts go to the tokenizer library in batches of about equal bytes. Long texts
are cut first, where no token can reach across, so one of them fills several
batches instead of one huge call; the counts of its parts add up to its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES = 1 << 20
PART_CHARS = 1 << 16
SPACE = "▁"

# Counts the tokens of texts that stand alone, and cuts a long text into parts that may be counted alone.
Counter = Callable[[list[str]], list[int]]
Cutter = Callable[[str, int], Iterator[str]]


def piece_model(path: str) -> tuple[Counter, Cutter]:
    """Counting and cutting for a SentencePiece model file.

    Two neighbouring characters that no piece of the vocabulary holds side by side
    are never joined. A model that rewrites texts first has no such places.
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and not model.trainer_spec.treat_whitespace_as_suffix
    opening = " " if plain and rules.add_dummy_prefix else ""
    if opening:
        rules.add_dummy_prefix = False  # set before whole texts only, not before their parts
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    joined = {a + b for piece in model.pieces for a, b in zip(piece.piece, piece.piece[1:])}

    def count(parts: list[str]) -> list[int]:
        return [len(ids) for ids in library.encode_as_numpy(parts, num_threads=1)]

    def cut(text: str, size: int) -> Iterator[str]:
        text, start = opening + text if text else text, 0
        while plain and len(text) - start > size:
            end = start + size
            while end < len(text) and text[end - 1: end + 1].replace(" ", SPACE) in joined:
                end += 1
            yield text[start:end]
            start = end
        yield text[start:] if start else text

    return count, cut


def json_tokenizer(path: str) -> tuple[Counter, Cutter]:
    """Counting and cutting for a tokenizers file; no token reaches over the place between a word and a space."""
    from tokenizers import Tokenizer
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    library, gap = Tokenizer.from_file(path), re.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")
    library.no_truncation()
    library.no_padding()

    def count(parts: list[str]) -> list[int]:
        return [len(found) for found in library.encode_batch_fast(parts, add_special_tokens=False)]

    def cut(text: str, size: int) -> Iterator[str]:
        start = 0
        while len(text) - start > size and (place := gap.search(text, start + size)):
            yield text[start:place.start()]
            start = place.start()
        yield text[start:]

    return count, cut


def batches_of(texts: Iterator[str | None], cut: Cutter, part_chars: int, batch_bytes: int) -> Iterator[tuple[list[int], list[str]]]:
    """(numbers of the texts, their parts) in batches of about ``batch_bytes``, a single part at least."""
    owners, parts, held = [], [], 0
    for n, text in enumerate(texts):
        for part in cut(text or "", part_chars):
            owners.append(n)
            parts.append(part)
            held += len(part) if part.isascii() else len(part.encode("utf-8", "replace"))
            if held >= batch_bytes:
                yield owners, parts
                owners, parts, held = [], [], 0
    if parts:
        yield owners, parts


def count_tokens(docs: DataFrame, tokenizer_file: str, part_chars: int = PART_CHARS, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (columns doc_id and text; others are ignored).

    ``tokenizer_file`` is a SentencePiece ``.model`` or a tokenizers ``.json``;
    counts are those of its library for the whole text, without begin, end or
    added special tokens. Null and empty texts have no bytes and no tokens.
    Repeated rows are counted each; an empty table gives no rows.
    """
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, cut = (json_tokenizer if tokenizer_file.endswith(".json") else piece_model)(tokenizer_file)
        for batch in found:
            tokens, texts = np.zeros(batch.num_rows, np.int64), (text.as_py() for text in batch["text"])
            for owners, parts in batches_of(texts, cut, part_chars, batch_bytes):
                np.add.at(tokens, owners, count(parts))
            n_bytes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], n_bytes, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")

"""Compression of vectors to one small number for each of their parts, by exact integer arithmetic.

Every part position has a codebook, learned by rounds of assigning parts to their
nearest entry and moving entries to the mean of their parts. Vectors are cut into
chunks whose parts are sorted along a Hilbert curve and stored as flat blocks,
each with its bounding box and sum. In every round, the distances between a
block's box and the entries leave a shortlist of entries that can be nearest to
any part in it: a block with a single one is assigned as a whole by its sum, and
only the others' parts are compared, with their shortlist alone. Chunks stay where
they are; only entry sums cross the network.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from routelake.session import new_run_dir

USABLE = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
BLOCK_ROWS = 16
CHUNK_BYTES = 4 << 20
# Largest component after scaling; squared distances then fit in 64 bits.
LARGEST = 1 << 24
BLOCKS = ("points", "order", "low", "high", "total")


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place along a Hilbert curve of each point (last axis: dimensions; second to last: points).

    The curve fills a grid of up to 256 steps a side over the first 62 dimensions.
    """
    x = np.moveaxis(points, -1, 0)[:62].astype(np.int64)
    bits = max(1, min(8, 62 // len(x)))
    x -= x.min(axis=-1, keepdims=True)
    x = x * ((1 << bits) - 1) // np.maximum(x.max(axis=(0, -1), keepdims=True), 1)
    # Undo the curve's turns from the coarsest bit to the finest, then take the Gray code of the bits across dimensions.
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for n in range(len(x)):
            turned = x[n] >> bit & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[n]) & lower)
            x[0] ^= np.where(turned, lower, swap)
            x[n] ^= swap
    for n in range(1, len(x)):
        x[n] ^= x[n - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> bit & 1
    return keys


class Chunk(NamedTuple):
    """Parts of some vectors in Hilbert order for each position, in blocks of ``BLOCK_ROWS``.

    The last block is filled up with its last part, which ``total`` leaves out.
    """

    points: np.ndarray  # positions x blocks x rows of a block x width
    order: np.ndarray  # positions x vectors: the vector that each sorted part belongs to
    low: np.ndarray  # positions x blocks x width, like the next two
    high: np.ndarray
    total: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, parts: int) -> Chunk:
        count = len(vectors)
        points = vectors.reshape(count, parts, -1).transpose(1, 0, 2)
        order = np.argsort(hilbert_keys(points), axis=1, kind="stable")
        blocks = -(-count // BLOCK_ROWS)
        filled = np.minimum(np.arange(blocks * BLOCK_ROWS), count - 1)
        points = np.take_along_axis(points, order[:, filled, None], 1).reshape(parts, blocks, BLOCK_ROWS, -1)
        total = points.sum(2)
        total[:, -1] -= points[:, -1, -1] * (blocks * BLOCK_ROWS - count)
        return cls(points, order, points.min(2), points.max(2), total)

    def sizes(self) -> np.ndarray:
        """Parts in each block."""
        blocks = self.points.shape[1]
        return np.minimum(BLOCK_ROWS, self.order.shape[1] - BLOCK_ROWS * np.arange(blocks))

    def shortlists(self, position: int, book: np.ndarray) -> np.ndarray:
        """Blocks x entries: whether the entry can be nearest to any part in the block."""
        under, over = self.low[position][:, None] - book, book - self.high[position][:, None]
        least = (np.maximum(np.maximum(under, over), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(2)
        return least <= most.min(1, keepdims=True)

    def compare(self, position: int, book: np.ndarray, blocks: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of each part in ``blocks``, among the entries listed for its block."""
        at, entry = np.nonzero(listed[blocks])
        apart = self.points[position][blocks[at]] - book[entry][:, None]
        ranked = np.einsum("brw,brw->br", apart, apart) * len(book) + entry[:, None]  # ties go to the lower entry
        best = np.minimum.reduceat(ranked, np.searchsorted(at, np.arange(len(blocks))))
        return best % len(book), best // len(book)

    def sums(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the parts assigned to each entry of each position's codebook."""
        total, number, sizes = np.zeros_like(books), np.zeros(books.shape[:2], np.int64), self.sizes()
        for position, book in enumerate(books):
            listed = self.shortlists(position, book)
            whole = listed.sum(1) == 1
            only = listed[whole].argmax(1)
            np.add.at(total[position], only, self.total[position][whole])
            np.add.at(number[position], only, sizes[whole])
            blocks = np.flatnonzero(~whole)
            if len(blocks):
                entry, _ = self.compare(position, book, blocks, listed)
                real = np.arange(BLOCK_ROWS) < sizes[blocks][:, None]
                np.add.at(total[position], entry[real], self.points[position][blocks][real])
                np.add.at(number[position], entry[real], 1)
        return total, number

    def codes(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vectors x positions: entry of each part, squared distance of each vector to its entries)."""
        parts, count = self.order.shape
        found, error = np.zeros((count, parts), np.uint8), np.zeros(count, np.int64)
        for position, book in enumerate(books):
            entry, apart = self.compare(position, book, np.arange(self.points.shape[1]), self.shortlists(position, book))
            found[self.order[position], position] = entry.ravel()[:count]
            error[self.order[position]] += apart.ravel()[:count]
        return found, error


def scaled(embeddings: pa.Array, size: int, scale: int) -> np.ndarray:
    """Vectors x dimensions: every component times ``scale``, rounded down."""
    x = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    if np.abs(x).max(initial=0) > LARGEST:
        raise ValueError(f"components must lie between -{LARGEST // scale} and {LARGEST // scale}")
    return x.astype(np.int64).reshape(-1, size)


def store_blocks(vectors: DataFrame, size: int, parts: int, scale: int, path: str) -> None:
    """Write the chunks of all vectors, each with the other columns of its rows."""
    rows = max(BLOCK_ROWS, CHUNK_BYTES // (4 * size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                chunk = Chunk.build(scaled(part["embedding"], size, scale), parts)
                kept = part.drop_columns(["embedding"]).to_struct_array()
                columns = [pa.array([field.astype("<i4").tobytes()], pa.binary()) for field in chunk]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept), *columns],
                                                 ["kept", *BLOCKS])

    kept = ", ".join(f"`{field.name}`: {field.dataType.simpleString()}" for field in vectors.drop("embedding").schema)
    stored = vectors.mapInArrow(run, f"kept array<struct<{kept}>>, {', '.join(f'`{name}` binary' for name in BLOCKS)}")
    stored.write.option("parquet.page.size.row.check.min", 8).parquet(path)  # rows are large, so the writer checks its memory early


def read_chunk(row: dict, count: int, parts: int, size: int) -> Chunk:
    """The chunk that one stored row holds."""
    width, blocks = size // parts, -(-count // BLOCK_ROWS)
    shapes = [(parts, blocks, BLOCK_ROWS, width), (parts, count), *[(parts, blocks, width)] * 3]
    return Chunk(*(np.frombuffer(row[name], "<i4").astype(np.int64).reshape(shape) for name, shape in zip(BLOCKS, shapes)))


def moved_entries(stored: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry at the rounded-down mean of its parts; entries without parts stay."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch[name][n].as_buffer() for name in BLOCKS}
                for held, more in zip((total, number), read_chunk(row, batch["rows"][n].as_py(), parts, parts * width).sums(books)):
                    held += more
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(books.size)), pa.array(total.ravel()), pa.array(np.repeat(number, width))],
                                         ["slot", "total", "number"])

    found = (stored.select(F.size("kept").cast("long").alias("rows"), *BLOCKS).mapInArrow(run, "slot long, total long, number long")
             .groupBy("slot").agg(F.sum("total").alias("total"), F.sum("number").alias("number")).where("number > 0").toPandas())
    moved = books.copy()
    moved.ravel()[found["slot"].to_numpy(int)] = found["total"].to_numpy(np.int64) // found["number"].to_numpy(np.int64)
    return moved


def first_entries(vectors: DataFrame, entries: int, scale: int) -> np.ndarray:
    """The vectors with the smallest vec_id, scaled; all of the length that most of them have."""
    def drawn(df: DataFrame) -> list[list[float]]:
        return [row["embedding"] for row in df.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()]

    found = drawn(vectors)
    lengths = Counter(map(len, found))
    size = max(lengths, key=lambda n: (lengths[n], n), default=0)
    if len(lengths) > 1:
        found = drawn(vectors.where(F.size("embedding") == size))
    return scaled(pa.array(found, pa.list_(pa.float64())), size, scale) if found else np.zeros((0, 0), np.int64)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             keep: Sequence[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts x entries x width) that they refer to.

    Takes vec_id, embedding and the columns named in ``keep``; others are
    ignored. Returns vec_id, those columns, code (two hex digits for the entry of
    each part) and error (squared distance to the entries, both sides scaled by
    ``scale`` and rounded down). Codebooks start as the ``entries`` vectors with
    the smallest vec_id, nulls last, equal ids by their components; ties go to the lower entry.

    Null and empty vectors, those with null or non-finite components, and those of
    another length than most of the first ``entries`` take no part. The length must
    be a multiple of ``parts``, and components beyond 65536 (at a scale of 256) raise an error. Repeated rows
    are coded each; without usable vectors there are no rows and no entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark, usable = vectors.sparkSession, vectors.where(USABLE).select("vec_id", *keep, "embedding")
    schema = StructType([*usable.drop("embedding").schema.fields, StructField("code", StringType()), StructField("error", LongType())])
    first = first_entries(usable, entries, scale)
    size = first.shape[1]
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    books = first.reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    if not books.size:
        return spark.createDataFrame([], schema), books
    path = new_run_dir(spark, "vector-blocks")
    store_blocks(usable.where(F.size("embedding") == size), size, parts, scale, path)
    stored = spark.read.parquet(path)
    for _ in range(rounds):
        books = moved_entries(stored, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                kept = batch["kept"][n].values
                found, error = read_chunk({name: batch[name][n].as_buffer() for name in BLOCKS}, len(kept), parts, size).codes(books)
                digits = found.tobytes().hex()
                codes = [digits[at: at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays([*kept.flatten(), pa.array(codes, pa.string()), pa.array(error)], schema.names)

    return stored.select("kept", *BLOCKS).mapInArrow(run, schema), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """``coded`` with the error summed over all rows of equal ``group`` (nulls are equal); written once, then joined."""
    path = new_run_dir(coded.sparkSession, "vector-codes")
    coded.write.parquet(path)
    coded = coded.sparkSession.read.parquet(path)
    sums = coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias(f"{group}_error"))
    return coded.join(sums, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")

"""Codes of vectors, against a plain version over all entries."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from routelake.llm.vector_codes import Chunk, books_digest, compress, hilbert_keys, with_group_error


def plainly(vectors, parts, entries, rounds):
    cut = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = cut[:, :entries].copy()

    def assign():
        apart = ((cut[:, :, None] - books[:, None]) ** 2).sum(-1)
        return apart.argmin(-1), apart.min(-1)

    for _ in range(rounds):
        nearest, _ = assign()
        for part, entry in itertools.product(range(parts), range(books.shape[1])):
            if (own := nearest[part] == entry).any():
                books[part, entry] = cut[part][own].sum(0) // own.sum()
    nearest, apart = assign()
    return [bytes(code).hex() for code in nearest.T.astype(np.uint8)], apart.sum(0), books


def test_codes_match_a_plain_version(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 8)).astype(np.float32)
    x[100:400] = x[2]  # many copies
    x[5], x[6] = x[2], 0
    x[7] = -3000.5
    rows = [(i, v.tolist(), (None, "a", "b")[i % 3], "?") for i, v in enumerate(x)]
    odd = [(-1, None), (-2, []), (-3, [float("nan")] * 8), (-4, [None] * 8), (-5, [float("inf")] + [0.0] * 7), (-6, [1.0] * 4)]
    rows += [(i, v, "a", "?") for i, v in odd] + rows[20:30]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string, code string").repartition(3)
    coded, books = compress(df, parts=4, entries=20, rounds=2, keep=["label"])
    wanted = sorted([*range(900), *range(20, 30)])
    codes, errors, wanted_books = plainly(np.floor(x.astype(float) * 256).astype(np.int64)[wanted], 4, 20, 2)
    sums = defaultdict(int)
    for i, error in zip(wanted, errors):
        sums[(None, "a", "b")[i % 3]] += error
    got = sorted(with_group_error(coded, "label").collect(), key=lambda r: r.vec_id)
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in got] == \
        [(i, code, error, sums[(None, "a", "b")[i % 3]]) for i, code, error in zip(wanted, codes, errors)]
    assert (books == wanted_books).all() and len(books_digest(books)) == 64


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (3, [1.0, 2.0]), (3, [1.0, 2.5])], "vec_id long, embedding array<double>")
    coded, books = compress(df, parts=2, entries=64)
    assert {(r.vec_id, r.code, r.error) for r in coded.collect()} == {(3, "0000", 0), (3, "0001", 0), (None, "0000", 0)}
    assert books[:, :, 0].tolist() == [[256] * 3, [512, 640, 512]]
    coded, books = compress(df.limit(0), parts=2)
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress(df, parts=16)


@pytest.mark.parametrize("dimensions, side", [(1, 16), (2, 16), (3, 4), (4, 4)])
def test_hilbert_curve_moves_one_step_at_a_time(dimensions, side):
    grid = np.array(list(itertools.product(range(side), repeat=dimensions)))
    keys = hilbert_keys(grid)
    assert len(set(keys.tolist())) == len(grid)
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_shortlists_hold_every_nearest_entry():
    rng = np.random.default_rng(6)
    vectors, book = rng.integers(-99, 99, (5000, 4)), rng.integers(-99, 99, (30, 4))
    chunk = Chunk.build(vectors, 1)
    nearest = ((vectors[:, None] - book) ** 2).sum(-1).argmin(1)[chunk.order[0]]
    listed = chunk.shortlists(0, book)
    assert all(listed[n // chunk.points.shape[2], entry] for n, entry in enumerate(nearest)) and listed.mean() < 0.8

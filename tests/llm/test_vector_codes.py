"""Codes of vectors against k-means that computes every distance."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from liftledger.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error string"


def _expected(rows, parts, entries, rounds):
    kept = [(v, [math.floor(256 * float(np.float32(x))) for x in e], label) for v, e, label, *_ in rows
            if e and all(x is not None and math.isfinite(x) for x in e)]
    width = len(kept[0][1]) // parts
    cut = lambda vector, p: tuple(vector[p * width:(p + 1) * width])
    first = sorted(kept, key=lambda r: (r[0] is None, r[0], r[1]))[:entries]
    books = [[cut(v, p) for _, v, _ in first] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min(range(len(book)), key=lambda e: (distance(x, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v, _ in kept:
                members.setdefault(nearest(cut(v, p), book), []).append(cut(v, p))
            for e, own in members.items():
                book[e] = tuple(sum(x) // len(own) for x in zip(*own))
    out = []
    for v, vector, label in kept:
        codes = [nearest(cut(vector, p), books[p]) for p in range(parts)]
        out.append((v, label, bytes(codes).hex(), sum(distance(cut(vector, p), books[p][c]) for p, c in enumerate(codes))))
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((v, c, e, sum(o[3] for o in out if o[1] == label), digest) for v, label, c, e in out)


def _rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    centres = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(6)]
    # Coarse values give many ties.
    vectors = [[round(4 * (x + rng.gauss(0, 0.3))) / 4 for x in rng.choice(centres)] for _ in range(count)]
    return [(i, v, rng.choice([None, 1, 2]), "own", None) for i, v in enumerate(vectors)]


def test_codes_equal_a_plain_search(spark):
    odd = [(1000, None, 1, None, None), (1001, [0.5] * 31 + [float("nan")], 1, None, None), (1002, [0.5] * 31 + [None], 1, None, None),
           (-5, [float("inf")] * 32, None, None, None), (1003, [], None, None, None)]
    for count in (400, 20):
        rows = _rows(count)
        rows += [rows[3], *odd]
        got = vector_codes.code_report(spark.createDataFrame(rows, SCHEMA).repartition(3))
        assert sorted(map(tuple, got.collect())) == _expected(rows, 16, 64, 2)


def test_no_vectors_give_no_codes(spark):
    for rows in ([], [(1, None, None, None, None)]):
        assert vector_codes.code_report(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_balls_lose_no_nearer_entry():
    rng = np.random.default_rng(7)
    parts, book = rng.integers(-9, 9, (5000, 3)), rng.integers(-9, 9, (40, 3))
    for before in (rng.integers(0, 40, 5000), vector_codes.nearest(parts, book + rng.integers(-1, 2, book.shape))):
        assert (vector_codes.reassign(parts, before, book) == vector_codes.nearest(parts, book)).all()

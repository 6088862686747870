"""Short codes for vectors: each part of a vector is named by the nearest entry of its codebook.

Codebooks are learned by k-means on integers, so results don't depend on the order of
rows or additions. After the first round, an entry and the parts assigned to it form a
ball. A ball of radius r can only lose parts to entries within 2 r of its own. For one
part at distance d it is those within 2 d: the ring it lies in names its candidates, and
parts of the stable core have none. All bounds are compared as squared integers, so ties
are decided as if every distance had been computed.

A round reads all vectors once, in parallel. What returns to Spark's driver is one sum per
entry, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.tables import stored
from liftledger.operators.joins import lookup_join

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Larger components would overflow the sums of squares.
MOST = 1 << 22
ROWS_AT_ONCE = 1 << 14


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The nearest entry of each part, the first of equals."""
    best, found = _distances(parts, book[0]), np.zeros(len(parts), np.int64)
    for entry in range(1, len(book)):
        distance = _distances(parts, book[entry])
        closer = distance < best
        best[closer], found[closer] = distance[closer], entry
    return found


def reassign(parts: np.ndarray, codes: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The nearest entry of each part, given its entry of the round before."""
    own = _distances(parts, book[codes])
    between = _distances(book[:, None], book[None])
    found = codes.copy()
    order = np.argsort(codes, kind="stable")
    cuts = np.searchsorted(codes[order], np.arange(len(book) + 1))
    for entry in range(len(book)):
        ball = order[cuts[entry]:cuts[entry + 1]]
        if not len(ball):
            continue
        # Entries that the ball's farthest part could change to.
        neighbours = np.flatnonzero(between[entry] <= 4 * own[ball].max())
        neighbours = neighbours[neighbours != entry]
        row, candidate = np.nonzero(between[entry, neighbours] <= 4 * own[ball][:, None])
        if not len(row):
            continue
        moving = ball[row]
        candidate = neighbours[candidate]
        # Least distance first, then least index.
        key = _distances(parts[moving], book[candidate]) * len(book) + candidate
        first = np.flatnonzero(np.diff(row, prepend=-1))
        least, ring = np.minimum.reduceat(key, first), moving[first]
        found[ring] = np.minimum(least, own[ring] * len(book) + entry) % len(book)
    return found


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded size with their vectors cut into parts."""
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            yield batch, batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, parts, -1)


def _codes(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)


def _assign(shared, parts: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch, vectors in _blocks(batches, parts):
            if batch.column("codes").null_count:
                codes = np.stack([nearest(vectors[:, p], books[p]) for p in range(parts)], axis=1)
            else:
                before = _codes(batch, parts)
                codes = np.stack([reassign(vectors[:, p], before[:, p], books[p]) for p in range(parts)], axis=1)
            columns = {c: batch.column(c) for c in ("vec_id", "label", "vector")}
            columns["codes"] = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            if last:
                del columns["vector"]
                columns["error"] = pa.array(sum(_distances(vectors[:, p], books[p][codes[:, p]]) for p in range(parts)))
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _sums(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _blocks(batches, parts):
            slots = (_codes(batch, parts) + np.arange(parts) * 256).ravel()
            used, at, counts = np.unique(slots, return_inverse=True, return_counts=True)
            sums = np.zeros((len(used), vectors.shape[2]), np.int64)
            np.add.at(sums, at, vectors.reshape(len(slots), -1))
            yield pa.RecordBatch.from_pydict({"slot": pa.array(used), "n": pa.array(counts), "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})
    return run


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Entries moved to the mean of their parts, rounded down; an unused entry stays."""
    parts, _, width = books.shape
    books = books.copy()
    sums = rows.select("vector", "codes").mapInArrow(_sums(parts), "slot long, n long, sums array<long>").groupBy("slot").agg(
        F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)])
    for slot, n, *total in sums.collect():
        books[slot // 256, slot % 256] = [t // n for t in total]
    return books


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    ``vectors`` has columns vec_id, embedding and label; further columns are ignored. A
    vector that is null, empty or has a null, NaN or infinite component is left out. Components
    become integers, ``floor(256 * x)``. The first entries are the parts of the ``entries``
    (256 at most) vectors with the smallest vec_id; with fewer vectors there are fewer
    entries. The result has vec_id, label, codes (a byte per part) and error, the squared
    distance between a vector and the entries that its codes name. Repeated rows stay.
    All vectors must have the same number of components, a multiple of ``parts``, of at
    most 16,384 in size.
    """
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("long"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    small = F.forall("embedding", lambda v: F.abs(v) <= MOST / SCALE)
    kept = vectors.where(F.size("embedding") > 0).where(finite)
    checked = F.when(small, x).otherwise(F.raise_error(F.lit("a vector has a component beyond 16,384")).cast("array<long>"))
    rows = stored(kept.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), checked.alias("vector"),
                              F.lit(None).cast("binary").alias("codes")), "vectors")
    seeds = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    if not seeds:
        return rows.select("vec_id", "label", "codes", F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    books = np.array([r["vector"] for r in seeds], np.int64).reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    context = rows.sparkSession.sparkContext
    for _ in range(rounds):
        assigned = rows.mapInArrow(_assign(context.broadcast(books), parts, False), "vec_id long, label long, vector array<long>, codes binary")
        rows = stored(assigned, "vector-codes")
        books = _means(rows, books)
    return stored(rows.mapInArrow(_assign(context.broadcast(books), parts, True), "vec_id long, label long, codes binary, error long"), "vector-codes"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def code_report(vectors: DataFrame) -> DataFrame:
    """Each vector's code in hexadecimal, its error, the error of all vectors with its label, and the codebooks' digest."""
    rows, books = encode_vectors(vectors)
    # A null label is a group of its own.
    rows = rows.withColumn("group", F.coalesce(F.col("label").cast("string"), F.lit("")))
    totals = rows.groupBy("group").agg(F.sum("error").alias("label_error"))
    return lookup_join(rows, totals, "group").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))

"""Passages of a corpus that may recur, brought together by content.

A window is a run of a fixed number of words or bytes. Each window has an anchor:
of all shorter runs in it, the one with the least hash. Equal windows have equal
anchors, wherever they stand. So windows can only recur if their anchor does, and
all copies of a window meet when passages are dealt out by anchor. Neighbouring
windows with the same anchor travel as one passage.

Anchors that recur are kept in a bitmap of bounded size. When a corpus has more of
them than it can tell apart, more passages travel, and the result stays the same.
Anchors of very common passages give way to rarer ones in the same window, so that
a common phrase doesn't bring its many surroundings to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.tables import stored
from liftledger.llm.text_arrays import Block, byte_codes, mix, run_hashes, text_blocks, word_hashes, words_of

PLACE_BITS = 24
PLACE = np.uint64((1 << PLACE_BITS) - 1)
# Windows handled at once; longer texts are cut into pieces that overlap.
PIECE = 1 << 22
# Anchors found this often give way to others.
COMMON = 2000
MOST_BITS = 30
PASSAGES = "anchor long, lead int, passage binary, n_windows int, doc_ids array<long>, keys array<long>, firsts array<int>"


@dataclass(frozen=True)
class Unit:
    """What a window is made of: its length and that of an anchor, in words or bytes."""

    window: int
    anchor: int
    words: bool


@dataclass
class _Symbols:
    """Hashes of a block's words or bytes; symbol i covers ``data[starts[i]:ends[i]]``."""

    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def cut(self, data: np.ndarray, first: int, last: int) -> bytes:
        if self.starts is None:
            return data[first:last].tobytes()
        return data[self.starts[first]:self.ends[last - 1]].tobytes()


def _symbols(block: Block, unit: Unit) -> _Symbols:
    if not unit.words:
        return _Symbols(byte_codes(block.data), block.offsets)
    words = words_of(block)
    return _Symbols(word_hashes(block, words), words.offsets, words.starts, words.ends)


@dataclass
class Bitmap:
    """A set of 64-bit hashes that may hold more than was put in, never less."""

    bits: int
    data: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.data[at >> 3] >> (at & 7).astype(np.uint8)) & np.uint8(1) != 0


def bitmap(hashes: DataFrame) -> Bitmap:
    """The bitmap of column ``anchor``, 16 to 32 bits for each, 128 MB at most."""
    bits = min(MOST_BITS, max(16, (16 * hashes.count()).bit_length()))
    at = F.shiftrightunsigned("anchor", 64 - bits)
    # Spark's bitmaps hold 32,768 bits each.
    rows = hashes.groupBy(F.shiftright(at, 15).alias("part")).agg(F.bitmap_construct_agg(at.bitwiseAND(32767)).alias("set"))
    data = np.zeros(1 << (bits - 3), np.uint8)
    for part, own in rows.collect():
        data[part << 12:(part << 12) + len(own)] = np.frombuffer(own, np.uint8)
    return Bitmap(bits, data)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    done = 1
    while done * 2 <= size:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - size + done], values[size - done:]) if size > done else values


def anchored_windows(symbols: np.ndarray, offsets: np.ndarray, unit: Unit, recurring: Bitmap | None = None,
                     common: Bitmap | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows that share an anchor: (first window, last window, anchor place, anchor hash, text).

    Windows are named by their first symbol. With ``recurring``, only those whose anchor is in it.
    """
    span = unit.window - unit.anchor + 1
    for start in range(0, max(1, len(symbols) - unit.window + 1), PIECE):
        piece = symbols[start:start + PIECE + unit.window - 1]
        if len(piece) < unit.window:
            return
        hashes = run_hashes(piece, unit.anchor)
        keys = ((hashes >> np.uint64(PLACE_BITS + 1)) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
        least = _least(keys, span)
        # Windows within one text.
        low = np.maximum(offsets[:-1] - start, 0)
        high = np.minimum(offsets[1:] - start - unit.window + 1, len(least))
        sizes = np.maximum(high - low, 0)
        text = np.repeat(np.arange(len(sizes)), sizes)
        window = np.arange(int(sizes.sum())) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        place = (least[window] & PLACE).astype(np.int64)
        if recurring is not None:
            found = recurring.has(mix(hashes))[place]
            window, text, place = window[found], text[found], place[found]
            often = common.has(mix(hashes))
            if often[place].any():
                least = _least(keys | (often.astype(np.uint64) << np.uint64(63)), span)
                place = (least[window] & PLACE).astype(np.int64)
        if len(window):
            new = np.flatnonzero(np.concatenate((
                [True], (place[1:] != place[:-1]) | (window[1:] != window[:-1] + 1) | (text[1:] != text[:-1]))))
            last = np.append(new[1:], len(window)) - 1
            yield window[new] + start, window[last] + start, place[new] + start, mix(hashes[place[new]]), text[new]


def _count_anchors(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                own = _symbols(block, unit)
                for _, _, _, anchors, _ in anchored_windows(own.values, own.offsets, unit):
                    distinct, counts = np.unique(anchors, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts, pa.int64())], names=["anchor", "n"])
    return run


def _cut_passages(unit: Unit, shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recurring, common = shared.value
        for batch in batches:
            doc_ids, keys = (batch.column(c).to_pylist() for c in ("doc_id", "key"))
            for block in text_blocks(batch.column("text")):
                own = _symbols(block, unit)
                # Equal passages of a block share a row.
                rows: dict[tuple[int, int, bytes], tuple[list, list, list, int]] = {}
                for runs in anchored_windows(own.values, own.offsets, unit, recurring, common):
                    begins = runs[0] - own.offsets[runs[4]]
                    for first, last, place, anchor, text, begin in zip(
                            runs[0].tolist(), runs[1].tolist(), runs[2].tolist(), runs[3].view(np.int64).tolist(),
                            runs[4].tolist(), begins.tolist()):
                        name = anchor, place - first, own.cut(block.data, first, last + unit.window)
                        row = rows.get(name)
                        if row is None:
                            row = rows[name] = [], [], [], last - first + 1
                        row[0].append(doc_ids[block.first + text])
                        row[1].append(keys[block.first + text])
                        row[2].append(begin)
                if rows:
                    names, found = list(zip(*rows)), list(zip(*rows.values()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[0], pa.int64()), pa.array(names[1], pa.int32()), pa.array(names[2], pa.binary()),
                         pa.array(found[3], pa.int32()), pa.array(found[0], pa.list_(pa.int64())),
                         pa.array(found[1], pa.list_(pa.int64())), pa.array(found[2], pa.list_(pa.int32()))],
                        names=["anchor", "lead", "passage", "n_windows", "doc_ids", "keys", "firsts"])
    return run


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``key``, which stands for doc_id and text; rows that repeat both are one document."""
    return docs.withColumn("key", F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.coalesce("text", F.lit(""))))


def grouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[tuple]]:
    """Passages in the order of their anchors, in groups of about ``size`` that don't part an anchor's."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if len(held) >= size and row[0] != held[-1][0]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def repeated_windows(docs: DataFrame, unit: Unit, judge: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """(key, runs) for each document with windows that ``judge`` finds repeated, as runs of (first, last) window.

    ``docs`` has columns doc_id, key and text. ``judge`` gets passages ordered by
    anchor and returns rows (key, first, last).
    """
    docs = docs.select("doc_id", "key", "text")
    counts = stored(docs.select("text").mapInArrow(_count_anchors(unit), "anchor long, n long")
                    .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"), "anchors")
    shared = docs.sparkSession.sparkContext.broadcast((bitmap(counts), bitmap(counts.where(F.col("n") >= COMMON))))
    passages = docs.mapInArrow(_cut_passages(unit, shared), PASSAGES)
    found = passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(judge, "key long, first int, last int")
    return found.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"))


def covered(runs: list[dict], window: int) -> list[tuple[int, int]]:
    """Spans (start, end) of the symbols that runs of windows cover, merged, from sorted runs."""
    spans: list[tuple[int, int]] = []
    for run in runs:
        start, end = run["first"], run["last"] + window
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans

"""Remove long byte strings that occur more than once in the corpus.

Passages that may recur are brought together by content (see
:mod:`liftledger.llm.passages`), aligned at their anchor, so equal strings start in
the same column. A shard merges the Burrows-Wheeler transforms of its passages by
refining one interleave: column by column from the right, the order so far is
dealt out by the next byte, which keeps all suffixes sorted without sorting them
again. Common prefixes of neighbours follow from those of the column before;
neighbours that share 400 bytes or more are repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftledger.llm.passages import Unit, covered, grouped, keyed, repeated_windows

STRING_BYTES = 400
# Bytes that choose where a string is compared.
ANCHOR_BYTES = 128
# Passages merged at once, about.
SHARD = 4000


def refine(order: np.ndarray, common: np.ndarray, symbols: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Extend all suffixes by the symbol before them.

    ``order`` lists the passages by group and suffix; ``common[i]`` is the length
    that suffixes i - 1 and i share. A negative symbol means none and is shared
    with nobody. Returns both for the longer suffixes.
    """
    key = group[order] * 257 + symbols[order] + 1
    shared = common[1:]
    if (key[1:] < key[:-1]).any():
        place = np.argsort(key, kind="stable")
        # Between passages that stood apart, the least length in between is shared.
        bounds = np.repeat(place, 2)[1:-1] + 1
        shared = np.minimum.reduceat(np.append(common, 0), bounds)[::2]
        order, key = order[place], key[place]
    equal = (key[1:] == key[:-1]) & (key[1:] % 257 > 0)
    return order, np.append(0, np.where(equal, shared + 1, 0))


def repeated_starts(passages: list[bytes], leads: np.ndarray, copies: np.ndarray, group: np.ndarray, least: int) -> np.ndarray:
    """Which strings of ``least`` bytes occur more than once, as a matrix of passage and start within it.

    Passages of a group are aligned ``leads`` bytes after their start; ``copies``
    says how often each occurs. ``group`` is ascending.
    """
    sizes = np.array([len(p) for p in passages])
    shift = int(leads.max()) - leads
    columns = np.full((int((shift + sizes).max()), len(passages)), -1, np.int16)
    for i, p in enumerate(passages):
        columns[shift[i]:shift[i] + sizes[i], i] = np.frombuffer(p, np.uint8)
    order, common = np.arange(len(passages)), np.zeros(len(passages), np.int64)
    found = np.zeros(columns.shape, bool)
    for at in range(len(columns) - 1, -1, -1):
        order, common = refine(order, common, columns[at], group)
        long = common >= least
        found[at, order] = long | np.append(long[1:], False)
    out = np.zeros((len(passages), max(1, int((sizes - least).max()) + 1)), bool)
    for i in range(len(passages)):
        own = found[shift[i]:shift[i] + sizes[i] - least + 1, i]
        out[i, :len(own)] = own | (copies[i] > 1)
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each passage, as rows (key, first, last)."""
    for rows in grouped(batches, SHARD):
        places: dict[tuple[int, int, bytes], set[tuple[int, int]]] = {}
        for anchor, lead, passage, _, _, doc_keys, begins in rows:
            places.setdefault((anchor, lead, passage), set()).update(zip(doc_keys, begins))
        names = sorted(places, key=lambda name: name[0])
        anchors = np.array([name[0] for name in names])
        copies = np.array([len(places[name]) for name in names])
        group = np.cumsum(np.append(0, anchors[1:] != anchors[:-1]))
        # A passage without others beside it needs no comparison.
        beside = np.bincount(group)[group] > 1
        starts: dict[int, np.ndarray] = {i: np.ones(len(names[i][2]) - STRING_BYTES + 1, bool)
                                         for i in np.flatnonzero(~beside & (copies > 1))}
        if beside.any():
            at = np.flatnonzero(beside)
            found = repeated_starts([names[i][2] for i in at], np.array([names[i][1] for i in at]), copies[at], group[at], STRING_BYTES)
            starts |= {i: own for i, own in zip(at, found) if own.any()}
        keys, firsts, lasts = [], [], []
        for i, own in starts.items():
            edges = np.flatnonzero(np.diff(np.concatenate(([0], own.astype(np.int8), [0])))).reshape(-1, 2).tolist()
            for key, first in places[names[i]]:
                for low, high in edges:
                    keys.append(key)
                    firsts.append(first + low)
                    lasts.append(first + high - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())], names=["key", "first", "last"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, totals, removed, spans = [], [], [], []
        for text, runs in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
            text = text or b""
            cut = covered(runs or [], STRING_BYTES)
            ends = [0, *(end for _, end in cut)]
            kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in cut), len(text)])))
            totals.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            spans.append(len(cut))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (totals, removed, spans))],
            names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for each row of ``docs`` (doc_id, text; further columns are ignored).

    ``kept`` has the UTF-8 bytes that stay; a cut may part a character. A byte goes
    if a string of 400 bytes that covers it also starts anywhere else, be it in the
    same text. Null texts are empty. Rows that repeat doc_id and text are one
    document and have equal results.
    """
    docs = keyed(docs.select("doc_id", "text"))
    runs = repeated_windows(docs, Unit(STRING_BYTES, ANCHOR_BYTES, words=False), _compare)
    return docs.join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        _without, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")

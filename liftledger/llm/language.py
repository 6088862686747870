"""Language identification by prediction with partial matching over bytes.

Each language has a tree of byte contexts of varying length. A byte seen in the
longest known context costs its share there; an unseen one costs an escape and is
looked up in the next shorter context. The language whose frozen statistics give
the whole text the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftledger.llm.text_arrays import text_blocks

# Bytes before the one that is predicted.
ORDER = 3
# The tree keeps this many runs of four bytes, the most frequent ones of each language in turn.
MOST_RUNS = 1_000_000
# Entries of the table of costs (contexts x bytes x languages), which every worker holds.
MOST_CELLS = 12_000_000
UNDETERMINED = "und"


def _before(data: np.ndarray, offsets: np.ndarray, distance: int) -> np.ndarray:
    """For each byte the one ``distance`` earlier in its text, 0 where there is none."""
    out = np.zeros_like(data)
    out[distance:] = data[:-distance] if distance < len(data) else 0
    for i in range(distance):
        at = offsets[:-1] + i
        out[at[at < len(data)]] = 0
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count runs of four bytes by language, added up over the whole partition."""
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, (runs, counts) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs)), pa.array(runs, pa.int64()),
                                              pa.array(counts, pa.int64())], names=["lang", "run", "n"])

    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for block in text_blocks(batch.column("text")):
            runs = block.data.astype(np.uint32)
            for k in range(1, ORDER + 1):
                runs |= _before(block.data, block.offsets, k).astype(np.uint32) << np.uint32(8 * k)
            own = langs[block.first:block.last]
            sizes = np.diff(block.offsets)
            for lang in dict.fromkeys(own):
                new, counts = np.unique(runs[np.repeat(own == lang, sizes)], return_counts=True)
                if lang in found:
                    both = np.concatenate((found[lang][0], new))
                    new, place = np.unique(both, return_inverse=True)
                    counts = np.bincount(place, np.concatenate((found[lang][1], counts))).astype(np.int64)
                found[lang] = new, counts
        if sum(len(runs) for runs, _ in found.values()) > 2_000_000:
            yield from rows()
            found.clear()
    yield from rows()


@dataclass
class ContextTrees:
    """Frozen statistics of all languages."""

    languages: list[str]
    symbol: np.ndarray   # symbol of each byte; 0 for bytes never seen
    context: np.ndarray  # row of `bits` for each three preceding symbols
    bits: np.ndarray     # (row x symbol, language): cost in bits

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text takes in each language."""
        size = int(self.symbol.max()) + 1
        own = self.symbol[data]
        code = np.zeros(len(data), np.int64)
        for k in range(ORDER, 0, -1):
            code = code * size + self.symbol[_before(data, offsets, k)]
        costs = self.bits[self.context[code] * size + own]
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            out[filled] = np.add.reduceat(costs, offsets[filled], axis=0, dtype=np.float64)
        return out


def context_trees(languages: np.ndarray, runs: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Build the trees from counted runs of four bytes."""
    names = sorted(set(languages))
    lang = np.searchsorted(names, languages) if names else np.zeros(0, np.int64)
    parts = [(runs >> (8 * k)) & 255 for k in range(ORDER + 1)]
    symbol = np.zeros(256, np.int64)
    seen = np.setdiff1d(np.unique(parts[0]), [0])
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    parts = [symbol[p] for p in parts]
    codes = [np.zeros(len(runs), np.int64)]
    for k in range(1, ORDER + 1):
        codes.append(codes[-1] + parts[k] * size ** (k - 1))
    # The most frequent contexts of any length, each language counting alike; a context is
    # never rarer than its extensions. Whole numbers add up without rounding.
    known = [np.unique(c, return_inverse=True) for c in codes]
    shares = np.ceil(counts * (1e12 / np.bincount(lang, counts, len(names))[lang]))
    totals = [np.bincount(place, shares, len(values)) for values, place in known]
    order = np.repeat(np.arange(ORDER + 1), [len(t) for t in totals])
    most = max(1, MOST_CELLS // (size * max(1, len(names))))
    chosen = np.zeros(len(order), bool)
    chosen[np.lexsort((order, -np.concatenate(totals)))[:most]] = True
    rows, context, first = [], None, 0
    for k in range(ORDER + 1):
        values, place = known[k]
        keep = chosen[order == k]
        values, row = values[keep], np.where(keep, np.cumsum(keep) - 1, -1)[place] if len(place) else place
        # Shares are worked out in place, as these tables are the largest things the driver holds.
        share = np.zeros((len(values), size, len(names)), np.float32)
        np.add.at(share, (row[row >= 0], parts[0][row >= 0], lang[row >= 0]), counts[row >= 0])
        if k == 0:
            chances = np.full(share.shape, 1 / 256, np.float32)
            context = np.zeros(1, np.int32)
        else:
            chances = np.concatenate(rows)[context[values % size ** (k - 1)]]
            context = np.tile(context, size)
            context[values] = first + np.arange(len(values))
        seen_here = share > 0
        total, kinds = share.sum(1, keepdims=True), seen_here.sum(1, keepdims=True)
        both = np.maximum(total + kinds, 1).astype(np.float32)
        share /= both
        # Unseen bytes cost an escape first; a context without any count costs nothing.
        chances *= np.where(total == 0, 1, kinds / both).astype(np.float32)
        np.copyto(chances, share, where=seen_here)
        rows.append(chances)
        first += len(values)
    table = np.concatenate(rows) if first else np.full((1, size, len(names)), 1 / 256, np.float32)
    rows.clear()
    np.negative(np.log2(table, out=table), out=table)
    return ContextTrees(names, symbol, context, table.reshape(len(table) * size, len(names)))


def learn(labelled: DataFrame) -> ContextTrees:
    """Count all texts with a language; needs columns text and lang. Rows with a null in either are left out."""
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    counted = rows.mapInArrow(_runs, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    # A small language keeps its runs beside a large one.
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "run"))
    found = counted.withColumn("rank", rank).orderBy("rank", "lang").limit(MOST_RUNS).drop("rank").toArrow()
    # One string per language, not one per run, keeps the driver's memory small.
    codes = found["lang"].combine_chunks().dictionary_encode()
    languages = np.array(codes.dictionary.to_pylist(), object)[codes.indices.to_numpy()]
    return context_trees(languages, found["run"].to_numpy(), found["n"].to_numpy())


def predict(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, how far the best language leads) instead of the text.

    Only the text is looked at. A text that is null or has no letter is ``und``
    with score 0, as is every text if no language was learned.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("text", "lang_pred", "score")]
    names = [f.name for f in kept]
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for block in text_blocks(batch.column("text"), 1 << 20):
                size = block.last - block.first
                letters = batch.column("_letters").slice(block.first, size).to_numpy(zero_copy_only=False).astype(bool)
                best, score = np.full(size, len(model.languages)), np.zeros(size)
                if model.languages:
                    lengths = model.code_lengths(block.data, block.offsets)
                    best = np.where(letters, lengths.argmin(1), best)
                    score = np.where(letters, 1 / np.exp2(lengths.min(1, keepdims=True) - lengths).sum(1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n).slice(block.first, size) for n in names), pa.array(languages[best], pa.string()),
                     pa.array(score, pa.float64())], names=[*names, "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(*names, "text", letters.alias("_letters")).mapInArrow(run, schema)

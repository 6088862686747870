"""Stretches of a text that repeat a few words over and over, such as stuck templates and menus.

A run is a stretch in which words a fixed period apart are equal. Any run that holds its
period three times contains two places of a grid, one period apart, whose step is two
periods. So it suffices to start from the grid of each period and to see how far the
words from both places on agree, forward and backward.

Agreement is looked up: suffixes are sorted only at sampled places, chosen so that any
two places reach samples after the same few words (a difference cover). Those words are
compared directly. From there on, the least common prefix between the two in the order
of suffixes tells how far they agree, by one look into a table of range minima.

Every text is handled whole and by itself, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.text_arrays import Block, Words, mix, run_hashes, text_blocks, word_hashes, words_of

LEAST_WORDS = 24
LEAST_REPEATS = 3
# Every difference modulo CYCLE lies between two numbers of COVER.
CYCLE, COVER = 13, np.array([0, 1, 3, 9])
_SAMPLED = np.isin(np.arange(CYCLE), COVER)
# Words after which two places, by their remainders, both reach a sample.
_TO_SAMPLE = np.array([[next(d for d in range(CYCLE) if _SAMPLED[(i + d) % CYCLE] and _SAMPLED[(j + d) % CYCLE])
                        for j in range(CYCLE)] for i in range(CYCLE)])


class CommonPrefixes:
    """How far the words from any two different places of a sequence on agree.

    The sequence must end with a value that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        # Values that occur nowhere else let every sample have CYCLE words and every comparison end.
        ends = mix(np.arange(1, 2 * CYCLE + 1, dtype=np.uint64) << np.uint64(40))
        self.words = np.concatenate((words, ends))
        stretches = run_hashes(self.words, CYCLE)
        # The samples of one remainder follow each other, each CYCLE words after the last.
        columns = [stretches[r:len(words) + r:CYCLE] for r in COVER]
        self.begins = np.zeros(CYCLE, np.int64)
        self.begins[COVER] = np.cumsum([0, *(len(c) + 1 for c in columns[:-1])])
        # Between the remainders stands a value that occurs once.
        symbols = np.concatenate([x for i, c in enumerate(columns) for x in (c, mix(np.array([i + 1], np.uint64)))])
        self.place, common = self._sorted(symbols)
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            last, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _sorted(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's place in their order, and the common prefix of each suffix in order with the one before."""
        n = len(symbols)
        levels = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
        while levels[-1].max(initial=0) < n - 1:
            rank, step = levels[-1], 1 << (len(levels) - 1)
            after = np.zeros(n, np.int64)
            after[:-step] = rank[step:] + 1
            levels.append(np.unique(rank * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
        place = levels[-1]
        order = np.argsort(place)
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int32)
        for level in range(len(levels) - 1, -1, -1):
            rank = np.append(levels[level], [-1])
            equal = (rank[np.minimum(a, n)] == rank[np.minimum(b, n)]) & (np.maximum(a, b) < n)
            step = equal.astype(np.int64) << level
            a, b = a + step, b + step
        common[1:] = a - order[:-1]
        return place, common

    def _compare(self, i: np.ndarray, j: np.ndarray, at_most: np.ndarray) -> np.ndarray:
        """How many of the next ``at_most`` words agree, one by one."""
        same = np.zeros(len(i), np.int64)
        left = np.flatnonzero(at_most > 0)
        while len(left):
            left = left[self.words[i[left] + same[left]] == self.words[j[left] + same[left]]]
            same[left] += 1
            left = left[same[left] < at_most[left]]
        return same

    def length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from places ``i`` and ``j`` on."""
        to_sample = _TO_SAMPLE[i % CYCLE, j % CYCLE]
        length = self._compare(i, j, to_sample)
        on = np.flatnonzero(length == to_sample)
        a, b = i[on] + length[on], j[on] + length[on]
        a, b = (self.place[self.begins[x % CYCLE] + x // CYCLE] for x in (a, b))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(high - low + 1)[1] - 1
        blocks = np.empty(len(on), np.int64)
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            blocks[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << k) + 1])
        length[on] += CYCLE * blocks
        length[on] += self._compare(i[on] + length[on], j[on] + length[on], np.full(len(on), CYCLE))
        return length


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of the runs in ``words``, by start, then period.

    ``words`` begins and ends with a value that occurs nowhere else. No run is longer than ``longest``.
    """
    firsts, periods = [], []
    for period in range(1, longest // LEAST_REPEATS + 1):
        at = np.flatnonzero(words[:-period:2 * period] == words[period::2 * period])
        if len(at):
            firsts.append(at * (2 * period))
            periods.append(np.full(len(at), period))
    if not firsts:
        return (np.zeros(0, np.int64),) * 3
    first, period = np.concatenate(firsts), np.concatenate(periods)
    end = first + period + CommonPrefixes(words).length(first, first + period)
    last = len(words) - 1
    start = first - CommonPrefixes(words[::-1]).length(last - first - period + 1, last - first + 1)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    start, end, period = start[long], end[long], period[long]
    # Multiples of a period give the same stretch again.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.concatenate(([True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])))[:len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _kept_text(block: Block, words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the kept words, joined by single spaces within each text, and each text's offsets into them."""
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    # A word that another one of its text follows takes the byte after it along, as the space.
    followed = np.concatenate((text[1:] == text[:-1], [False]))[:len(text)]
    sizes = ends - starts + followed
    after = np.cumsum(sizes)
    data = block.data[np.arange(int(sizes.sum())) + np.repeat(starts - after + sizes, sizes)]
    data[after[followed] - 1] = ord(" ")
    return data, np.concatenate(([0], after))[np.searchsorted(text, np.arange(len(words.offsets)))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            words = words_of(block)
            counts = np.diff(words.offsets)
            n = len(counts)
            # Texts are parted by values that occur nowhere else.
            parted = np.insert(word_hashes(block, words), words.offsets, mix(np.arange(1, n + 2, dtype=np.uint64)))
            start, length, period = find_runs(parted, int(counts.max(initial=0)))
            begins = words.offsets[:-1] + np.arange(n) + 1
            text = np.searchsorted(begins, start, "right") - 1
            first = start - text - 1
            covered = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(covered, first + period, 1)
            np.add.at(covered, first + length, -1)
            data, offsets = _kept_text(block, words, np.flatnonzero(np.cumsum(covered)[:-1] == 0))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (first - words.offsets[text], length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, n),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
                 .cast(pa.large_string()).cast(pa.string()), pa.array(counts),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), runs)],
                names=["doc_id", "text", "n_words", "runs"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, runs) for each row of ``docs`` (doc_id, text; further columns are ignored).

    A run is a stretch of at least 24 words that has its smallest period at least three
    times and can't be extended. ``runs`` lists (start, length, period) in words from 0,
    by start, then period. ``text`` keeps one period of each run: a word goes if any run
    holds it beyond that run's first period. The words that stay are joined by single
    spaces. A null text has no words; repeated rows have equal results.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _collapse, "doc_id long, text string, n_words long, runs array<struct<start:long,length:long,period:long>>")


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often, the first of equals; null without runs."""
    stronger = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(stronger(run, best), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    best = strongest_run(F.col("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).select("doc_id", "text", "runs", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))

"""Passages of test texts in a corpus, found through an inverted index of word positions.

The index is cut into segments of a few megabytes of text. A segment lists the places
of each of its words, so it can be searched by itself, and an index serves any number
of searches. A search moves each word's list back by the word's place in the test
phrase. Where the moved lists of all words meet, the phrase occurs. The word with the
shortest list comes first; most phrases end there, because a segment lacks one of their
words. With some slack, the places only have to lie near each other.

Test texts travel to the segments in blocks of bounded size, whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.tables import stored
from liftledger.llm.text_arrays import Block, text_blocks, word_hashes, words_of

WINDOW_WORDS = 10
# Places left free between neighbouring documents, so that no phrase spans two of them.
GAP = 1024
# Test texts searched for at once.
TEST_BYTES = 4 << 20
INDEX = ("segment long, terms binary, counts binary, places binary, "
         "docs array<struct<doc_id:long,first_place:long,n_words:long>>")
FOUND = "segment long, doc int, item_id string, first long, last long"

# Words consist of digits, letters and anything beyond ASCII; capitals A to Z count as small letters.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SEPARATES = np.ones(256, bool)
_SEPARATES[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
_PLACE_BITS = 40


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and each text's offsets into them."""
    lower = Block(block.first, block.last, _LOWER[block.data], block.offsets)
    words = words_of(lower, _SEPARATES)
    return word_hashes(lower, words), words.offsets


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        doc_ids = batch.column("doc_id").to_pylist()
        for block in text_blocks(batch.column("text")):
            hashes, offsets = _words(block)
            sizes = np.diff(offsets)
            firsts = offsets[:-1] + GAP * np.arange(len(sizes))
            places = np.arange(len(hashes)) + GAP * np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes[order], return_counts=True)
            docs = [{"doc_id": d, "first_place": f, "n_words": n} for d, f, n in zip(
                doc_ids[block.first:block.last], firsts.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment]), *(pa.array([a.tobytes()]) for a in (terms, counts.astype(np.int32), places[order].astype(np.int32))),
                 pa.array([docs], pa.list_(pa.struct([(k, pa.int64()) for k in ("doc_id", "first_place", "n_words")])))],
                names=["segment", "terms", "counts", "places", "docs"])
            segment += 1


def index_words(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text): one row per segment. A null text has no words."""
    return stored(docs.select("doc_id", "text").mapInArrow(_index, INDEX), "word-index")


@dataclass
class _Tests:
    """Phrases to search for: phrase p has ``sizes[p]`` words, from ``words[firsts[p]]`` on, and belongs to text ``items[p]``."""

    item_ids: list[str | None]
    terms: np.ndarray
    words: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray


def _phrases(item_ids: list[str | None], texts: list[str | None], window: int) -> _Tests:
    column = pa.array(texts, pa.large_string())
    [block] = text_blocks(column, 1 << 62)
    hashes, offsets = _words(block)
    counts = np.diff(offsets)
    # A text shorter than a window is one phrase, unless it has no words.
    phrases = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    items = np.repeat(np.arange(len(counts)), phrases)
    firsts = np.arange(len(items)) - np.repeat(np.cumsum(phrases) - phrases, phrases) + offsets[:-1][items]
    terms, words = np.unique(hashes, return_inverse=True)
    return _Tests(item_ids, terms, words, firsts, np.minimum(counts[items], window), items)


def _test_blocks(tests: DataFrame, window: int) -> Iterator[_Tests]:
    """The test texts in blocks of about TEST_BYTES, read one partition at a time."""
    item_ids: list[str | None] = []
    texts: list[str | None] = []
    size = 0
    for item_id, text in tests.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        item_ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size >= TEST_BYTES:
            yield _phrases(item_ids, texts, window)
            item_ids, texts, size = [], [], 0
    if texts:
        yield _phrases(item_ids, texts, window)


def _meet(tests: _Tests, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, slack: int) -> tuple[np.ndarray, ...]:
    """(phrase, first place, last place) of each phrase that occurs in a segment."""
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(tests.terms):
        return none, none, none
    term = np.minimum(np.searchsorted(terms, tests.terms), len(terms) - 1)
    length = np.where(terms[term] == tests.terms, counts[term], 0).astype(np.int64)
    missing = np.concatenate(([0], np.cumsum(length[tests.words] == 0)))
    phrase = np.flatnonzero(missing[tests.firsts + tests.sizes] == missing[tests.firsts])
    if not len(phrase):
        return none, none, none
    # All lists in one sorted array: the list's term in the high bits, the place in the low ones.
    lists = (np.repeat(np.arange(len(terms)), counts) << _PLACE_BITS) | places
    begins = np.cumsum(counts) - counts
    slot = np.arange(int(tests.sizes[phrase].max()))
    word = tests.words[np.minimum(tests.firsts[phrase][:, None] + slot, len(tests.words) - 1)]
    lengths = np.where(slot < tests.sizes[phrase][:, None], length[word], np.iinfo(np.int64).max)
    rarest = np.argsort(lengths, axis=1, kind="stable")
    # Where the phrase would start by each place of its rarest word.
    lead = rarest[:, 0]
    own = term[word[np.arange(len(phrase)), lead]]
    n = counts[own].astype(np.int64)
    row = np.repeat(np.arange(len(phrase)), n)
    at = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begins[own], n)
    start = places[at].astype(np.int64) - lead[row]
    if slack:
        near = np.arange(-slack, slack + 1)
        row, start = np.unique(np.stack((np.repeat(row, len(near)), (start[:, None] + near).ravel())), axis=1)
    low = np.full(len(start), np.iinfo(np.int64).max)
    high = np.full(len(start), -1)
    for k in slot:
        of = rarest[row, k]
        due = np.flatnonzero(k < tests.sizes[phrase[row]])
        want = start[due] + of[due]
        key = term[word[row[due], of[due]]] << _PLACE_BITS
        i = np.searchsorted(lists, key | np.maximum(want - slack, 0))
        found = lists[np.minimum(i, len(lists) - 1)]
        met = (i < len(lists)) & (want + slack >= 0) & (found <= (key | np.maximum(want + slack, 0)))
        place = found & ((1 << _PLACE_BITS) - 1)
        low[due], high[due] = np.minimum(low[due], place), np.maximum(high[due], place)
        stay = np.ones(len(row), bool)
        stay[due[~met]] = False
        row, start, low, high = row[stay], start[stay], low[stay], high[stay]
    return phrase[row], low, high


def _search(shared, slack: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                terms, counts, places = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in (
                    ("terms", np.uint64), ("counts", np.int32), ("places", np.int32)))
                phrase, low, high = _meet(tests, terms, counts, places, slack)
                if not len(phrase):
                    continue
                firsts = batch.column("docs")[i].values.field("first_place").to_numpy()
                doc, item = np.searchsorted(firsts, low, "right") - 1, tests.items[phrase]
                order = np.lexsort((low, item, doc))
                doc, item, low, high = doc[order], item[order], low[order], high[order]
                # Phrases of a test text that overlap or touch in a document are one passage.
                group = np.cumsum(np.concatenate(([False], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])))) << _PLACE_BITS
                reach = np.maximum.accumulate(group + high)
                new = np.concatenate(([True], (group + low)[1:] > reach[:-1] + 1))
                at = np.flatnonzero(new)
                last = np.maximum.reduceat(high, at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), batch.column("segment")[i].as_py())), pa.array(doc[at].astype(np.int32)),
                     pa.array([tests.item_ids[x] for x in item[at].tolist()], pa.string()),
                     pa.array(low[at] - firsts[doc[at]]), pa.array(last - firsts[doc[at]])],
                    names=["segment", "doc", "item_id", "first", "last"])
    return run


def find_test_texts(index: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """(doc_id, n_words, passages) for each indexed document, also those without passages.

    ``tests`` has columns item_id and text. ``passages`` lists where ``window``
    consecutive words of a test text occur: (first, last, item_id) by word number from 0,
    in order; overlapping ones of a test text are joined. A shorter test text must occur
    as a whole. With ``slack``, each word may stand that many places from where the phrase
    has it; a passage then reaches from the first of these words to the last. Test texts
    that are null or have no words are never found. Those with equal item_id (or none)
    count as one. Repeated documents each have a row.
    """
    if not 0 <= 2 * slack < GAP:
        raise ValueError(f"slack must be at least 0 and below {GAP // 2}")
    spark = index.sparkSession
    found = spark.createDataFrame([], FOUND)
    for block in _test_blocks(tests, window):
        found = found.unionByName(index.mapInArrow(_search(spark.sparkContext.broadcast(block), slack), FOUND))
    passages = found.groupBy("segment", "doc").agg(F.sort_array(F.collect_set(F.struct("first", "last", "item_id"))).alias("passages"))
    docs = index.select("segment", F.posexplode("docs").alias("doc", "row")).select("segment", "doc", "row.doc_id", "row.n_words")
    none = F.array().cast(passages.schema["passages"].dataType)
    return docs.join(passages, ["segment", "doc"], "left").select("doc_id", "n_words", F.coalesce("passages", none).alias("passages"))


def words_in(passages: Column) -> Column:
    """How many words lie in at least one passage."""
    start = F.struct(F.lit(-1).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    step = lambda done, p: F.struct(
        F.greatest(done["last"], p["last"]).alias("last"),
        (done["n"] + F.greatest(F.lit(0), p["last"] - F.greatest(done["last"], p["first"] - 1))).alias("n"))
    return F.aggregate(passages, start, step, lambda done: done["n"])

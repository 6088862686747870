"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification.

A text is its five-word shingles, weighted by how often each occurs. Every
shingle sends arrivals of a Poisson process with its weight as rate to random
registers; a register keeps the shingle that came first. Two texts agree in a
register with the probability Jaccard similarity of their weights. A text's
arrivals end once none can be first any more. Texts that repeat shingles get a
second signature in which every distinct shingle has weight one, so that texts
which differ mainly in how often a line recurs meet as well.

Texts that agree in a whole band of registers meet in a bucket. There, shingle
sets are compared exactly, but only between texts not yet connected: a group of
n copies takes about n comparisons, and no pair that would join two groups is
left out. Large buckets are split into blocks that share one text; texts not
connected to it visit all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.components import connected_components
from liftledger.llm.tables import stored
from liftledger.llm.text_arrays import mix, shingle_hashes, text_blocks

SIMILARITY = 0.8
# 24 bands of 5 registers: a pair with 0.8 of its distinct shingles in common shares no band once in 14,000 cases.
BANDS, ROWS = 24, 5
# Texts of a bucket compared in one go.
BLOCK_TEXTS = 1000
# Bits of the largest bitmap of texts: 128 MB.
MOST_BITS = 30


def counted_shingles(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of every text: hash, position of the text, and how often it occurs there."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))) if len(hashes) else text
    return hashes[first], text[first], np.diff(np.append(first, len(hashes)))


def signatures(shingle: np.ndarray, text: np.ndarray, weight: np.ndarray, n: int, registers: int) -> np.ndarray:
    """The first shingle to arrive in each register, for each of ``n`` texts; 0 for texts without shingles."""
    earliest = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    time = np.zeros(len(shingle))
    arrival = 0
    while len(shingle):
        arrival += 1
        draw = mix(shingle + np.uint64(2 * arrival))
        time -= np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weight
        register = text * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        winner[register[won]] = shingle[won]
        if arrival < 16 or arrival % 8 == 0:
            latest = earliest.reshape(n, registers).max(1)
            open_ = time < latest[text]
            shingle, text, weight, time = shingle[open_], text[open_], weight[open_], time[open_]
    return winner.reshape(n, registers)


def _band_keys(shingle: np.ndarray, text: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """The bucket of every text in each band."""
    rows = signatures(shingle, text, weight, n, BANDS * ROWS).reshape(-1, BANDS, ROWS)
    keys = np.zeros(rows.shape[:2], np.uint64)
    for i in range(ROWS):
        keys = mix(keys + rows[:, :, i])
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)


def text_buckets(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all texts in a row, and each text's offsets into them; texts without words have none."""
    n = len(offsets) - 1
    shingle, text, count = counted_shingles(hashes, offsets)
    keys = _band_keys(shingle, text, count, n)
    # Without repeated shingles, both kinds of signature are the same.
    repeats = np.unique(text[count > 1])
    own = np.isin(text, repeats)
    plain = _band_keys(shingle[own], np.searchsorted(repeats, text[own]), np.ones(int(own.sum())), len(repeats))
    new = plain != keys[repeats]
    filled = np.flatnonzero(np.diff(offsets))
    owner = np.concatenate((np.repeat(filled, BANDS), np.repeat(repeats, new.sum(1))))
    buckets = np.concatenate((keys[filled].ravel(), plain[new]))[np.argsort(owner, kind="stable")]
    return buckets, np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n))))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            buckets, bounds = text_buckets(*shingle_hashes(block))
            size = block.last - block.first
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(block.first, size) for c in ("doc_id", "text_id")),
                 pa.ListArray.from_arrays(bounds.astype(np.int32), buckets)], names=["doc_id", "text_id", "buckets"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            hashes, offsets = shingle_hashes(block)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_id").slice(block.first, block.last - block.first), pa.array(sets, pa.binary())],
                names=["text_id", "shingles"])


def similar(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether two sorted shingle sets have at least this Jaccard similarity."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) < least * len(b) or not len(a):
        return False
    shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return shared >= least * (len(a) + len(b) - shared)


def link_texts(sets: list[np.ndarray]) -> list[int]:
    """For each text the first one of its group, by position; groups are connected by similar pairs."""
    groups: list[list[int]] = []
    for i, own in enumerate(sets):
        joined = [g for g in groups if any(similar(own, sets[j]) for j in g)]
        merged = [j for g in joined for j in g] + [i]
        groups = [g for g in groups if not any(g is x for x in joined)] + [merged]
    root = [0] * len(sets)
    for g in groups:
        for i in g:
            root[i] = min(g)
    return root


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, block, text_id, shingles) in order, a block's common text first."""
    names = ["bucket", "text_id", "root", "hub"]

    def linked(key: tuple[int, int], rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        ids = list(rows)
        roots = link_texts(list(rows.values()))
        return pa.RecordBatch.from_arrays([pa.array([key[0]] * len(ids), pa.int64()), pa.array(ids),
                                           pa.array([ids[r] for r in roots]), pa.array([ids[0]] * len(ids))], names=names)

    key, rows = None, {}
    for batch in batches:
        for bucket, block, text_id, shingles in zip(*(batch.column(c).to_pylist() for c in ("bucket", "block", "text_id", "shingles"))):
            if (bucket, block) != key:
                if len(rows) > 1:
                    yield linked(key, rows)
                key, rows = (bucket, block), {}
            rows[text_id] = np.frombuffer(shingles, np.uint64)
    if len(rows) > 1:
        yield linked(key, rows)


def _verified(members: DataFrame, sets: DataFrame) -> DataFrame:
    return (members.join(sets, "text_id").select("bucket", "block", "text_id", "shingles")
            .repartition("bucket", "block").sortWithinPartitions("bucket", "block", "text_id")
            .mapInArrow(_link_blocks, "bucket long, text_id string, root string, hub string"))


def with_hits(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with boolean ``_hit``, false only where text_id is not in ``ids``.

    A bitmap of the ids is broadcast, so that long rows need no shuffle to be told
    apart. It has 16 to 32 bits for each id, 128 MB at most; beyond some 60 million
    ids, more rows are hit that are not in ``ids``.
    """
    bits = min(MOST_BITS, max(16, (16 * ids.count()).bit_length()))
    at = F.shiftrightunsigned(F.xxhash64("text_id"), 64 - bits)
    # Spark's bitmaps hold 32,768 bits each.
    part, place = F.shiftright(at, 15), at.bitwiseAND(32767)
    sets = ids.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place).alias("_set"))
    byte = F.conv(F.hex(F.substring("_set", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    return rows.withColumn("_part", part).join(F.broadcast(sets), "_part", "left").withColumn("_hit", hit).drop("_part", "_set")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, component, class_id) for each row of ``docs``, which needs columns doc_id and text.

    Texts linked by pairs with at least 0.8 of their distinct five-word shingles
    in common share a class: class_id is its least doc_id (null if all are null),
    component names it by content. Equal texts are one text, also null and empty
    ones. Repeated rows stay.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.md5("text"))
    seen = stored(keyed.select("doc_id", "text_id", "text").mapInArrow(
        _bands, "doc_id long, text_id string, buckets array<long>"), "near-signatures")
    texts = seen.groupBy("text_id").agg(F.first("buckets").alias("buckets"))
    rows = stored(texts.select("text_id", F.explode("buckets").alias("bucket")), "near-buckets")
    buckets = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("text_id").alias("hub"),
        F.sum(F.xxhash64("text_id").cast("decimal(38,0)")).alias("texts")).where("n > 1")
    # Bands in which the same texts meet need one look only.
    buckets = buckets.groupBy("n", "hub", "texts").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    met = stored(rows.join(buckets.select("bucket", "hub", blocks.alias("blocks")), "bucket"), "near-members")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))
    members = met.withColumn("block", F.explode(F.when(F.col("text_id") == F.col("hub"), every).otherwise(own)))
    wanted = stored(met.select("text_id").distinct(), "near-wanted")
    sets = stored(with_hits(keyed.select("text_id", "text"), wanted).where("_hit").join(wanted, "text_id")
                  .groupBy("text_id").agg(F.first("text").alias("text"))
                  .mapInArrow(_shingle_sets, "text_id string, shingles binary"), "near-shingles")
    links = stored(_verified(members.select("bucket", "block", "text_id"), sets), "near-links")
    # In split buckets, texts that are not connected to the common one visit all blocks.
    apart = links.join(met.where("blocks > 1").select("bucket", "blocks").distinct(), "bucket").where("root <> hub")
    visits = apart.select("bucket", F.explode(every).alias("block"), "text_id")
    if not apart.isEmpty():
        split = members.where("blocks > 1").select("bucket", "block", "text_id")
        links = links.unionByName(_verified(split.union(visits).distinct(), sets))
    groups = connected_components(links.select(F.col("text_id").alias("node"), F.col("root").alias("other")))
    named = seen.select("doc_id", "text_id").join(groups, F.col("text_id") == F.col("node"), "left").select(
        "doc_id", "text_id", F.coalesce("component", "text_id").alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return named.join(least, "component").select("doc_id", "text_id", "component", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, the one with the least doc_id.

    Only rows that may share their class with others are shuffled.
    """
    classes = stored(near_duplicate_classes(docs).select("doc_id", "text_id", "component"), "near-classes")
    first = classes.groupBy("component").agg(F.min(F.struct("doc_id", "text_id")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_doc"), F.col("first.text_id").alias("_text"))
    # A component is named by one of its texts.
    shared = classes.groupBy("text_id", "component").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or text_id <> component")
    shared = stored(shared.select(F.explode(F.array("text_id", "component")).alias("text_id")).distinct(), "near-shared")
    own = docs.select(F.struct(*docs.columns).alias("_row"), F.md5(F.coalesce("text", F.lit(""))).alias("text_id"))
    rows = with_hits(own, shared)
    firsts = rows.where("_hit").join(first, F.col("_row.doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_id") == F.col("_text")))
    firsts = firsts.withColumn("_doc", F.col("_row.doc_id")).dropDuplicates(["_doc", "text_id"])
    return rows.where("not _hit").select("_row.*").union(firsts.select("_row.*"))

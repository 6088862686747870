"""Mix sources to target weights by repeating and thinning their documents.

Words are added up per source, targets follow from the weights, and each
document is emitted floor(rate) times plus one more copy with probability equal
to the rate's fraction, decided by a hash of the document. A rerun makes the
same mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from liftledger.llm.tables import brought_back, set_aside, stored
from liftledger.operators.joins import fits_broadcast, lookup_join

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(position: Column) -> Column:
    """Weights 1, 2, 3, repeating, by a source's position from 0."""
    return (position % 3 + 1).cast("long")


def source_targets(sizes: DataFrame, weights: Callable[[Column], Column] = cycled_weights,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Target words per source from its ``source_size``.

    Sources, ordered by code point with null last, share all words by weight.
    No target exceeds ``most`` times its source's size; what is cut off goes to
    the other sources by weight until none is above. Solved in one pass: with
    sources ordered by how soon they reach their limit, the first k are at it,
    for the smallest k whose remainder keeps all others below theirs. The input
    has one row per source, so these windows don't see documents.
    """
    # Strings compare by their UTF-8 bytes, which is the order of code points.
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("weight", weights(F.row_number().over(by_name) - 1))
    limit = F.col("source_size") * most
    by_limit = W.orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    rows = rows.withColumn("limit", limit).withColumns({
        "left": F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)),
        "open_weight": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)),
    })
    # With all earlier sources at their limit, this and all later ones get this much per weight.
    share = F.col("left") / F.col("open_weight")
    rows = rows.withColumn("share", F.when(share * F.col("weight") <= F.col("limit"), share))
    level = F.first("share", ignorenulls=True).over(by_limit.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    return rows.withColumn("level", level).select(
        "source", "source_size",
        F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit").cast("double"))).alias("target"))


def with_copies(docs: DataFrame, weights: Callable[[Column], Column] = cycled_weights,
                most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes each row.

    Needs columns doc_id, text and source; other columns stay. Null and empty
    texts have size 0. A null source is a source of its own. Repeated rows draw
    the same number of copies. Columns of the added names are replaced.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    docs = docs.select(*own)
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    targets = stored(source_targets(sizes, weights, most), "mix-targets")
    # Null sources are joined by a key of their own.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))
    keyed = targets.select(key.alias("_source"), "source_size", "target")
    facts = docs.withColumn("_source", key)
    if fits_broadcast(keyed):
        rows = facts.join(F.broadcast(keyed), "_source", "left")
    else:
        rows = lookup_join(facts, keyed, "_source", "left", limit=0)
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))) \
        .otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    return rows.select(*own, word_count(F.col("text")).alias("size"), "source_size", "target",
                       copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: Callable[[Column], Column] = cycled_weights,
                most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated or left out, columns as given."""
    used = "doc_id", "text", "source"
    rows = with_copies(set_aside(docs, *used), weights, most, seed).where("copies > 0")
    return brought_back(rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs, *used)

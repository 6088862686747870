"""Document fingerprints: the smallest hashes of a text's five-word shingles.

Such a bottom-k sketch merges across parts of a text or corpus (the k smallest of
both), and estimates resemblance, containment and the number of distinct
shingles. Sketches are sorted arrays of 48-bit hashes; a text without words has
an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftledger.llm.text_arrays import shingle_hashes, text_blocks

SIZE = 128
HASH_BITS = 48


def sketches(texts: pa.Array, size: int = SIZE) -> pa.Array:
    """The ``size`` smallest distinct shingle hashes of each text, ascending."""
    found, lengths = [], []
    for block in text_blocks(texts, 1 << 20):
        hashes, offsets = shingle_hashes(block)
        hashes >>= np.uint64(64 - HASH_BITS)
        for low, high in zip(offsets[:-1], offsets[1:]):
            least = np.unique(hashes[low:high])[:size]
            found.append(least)
            lengths.append(len(least))
    flat = np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))).astype(np.int32), flat)


def add_sketches(df: DataFrame, columns: dict[str, str], size: int = SIZE) -> DataFrame:
    """Replace each text column named in ``columns`` by its sketch, under the given new name."""
    kept = [f for f in df.schema.fields if f.name not in columns]
    schema = T.StructType(kept + [T.StructField(new, T.ArrayType(T.LongType())) for new in columns.values()])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [sketches(batch.column(old), size) for old in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *made], names=[*names, *columns.values()])

    return df.select(*names, *columns).mapInArrow(run, schema)


def as_text(sketch: Column) -> Column:
    """A sketch as one string, twelve hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda x: F.lower(F.lpad(F.hex(x), 12, "0"))), "")


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together, but for the shingles that span them."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have, 0 to 1; 1 for two texts without words."""
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")) \
        .otherwise((size - 1) * F.lit(float(1 << HASH_BITS)) / F.element_at(sketch, size))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 1 when ``a`` has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))

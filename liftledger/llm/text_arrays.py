"""Texts of an Arrow column as flat numpy arrays: bytes, words and their hashes.

Operators that read every byte work on blocks of whole texts of a few
megabytes, so a task's memory doesn't grow with the size of an Arrow batch. A
text longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

# Words are separated by the space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_CODES = np.random.default_rng(20_240_601).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Block:
    """Rows ``first`` to ``last`` (exclusive) of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The UTF-8 bytes of a string column block by block; a null text is empty."""
    if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        width = np.int64
    else:
        width = np.int32
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    n = len(column)
    if n == 0:
        return
    _, bounds, values = column.buffers()
    offsets = np.frombuffer(bounds, width, n + 1, column.offset * np.dtype(width).itemsize).astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(n, max(first + 1, last))
        low, high = offsets[first], offsets[last]
        yield Block(first, last, data[low:high], offsets[first:last + 1] - low)
        first = last


@dataclass
class Words:
    """Word w is ``data[starts[w]:ends[w]]``; text i has words ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def words_of(block: Block, separates: np.ndarray = IS_SPACE) -> Words:
    """Where the words of each text begin and end; ``separates`` tells which bytes stand between words."""
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(separates[block.data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A word also ends where its text does.
    cuts = block.offsets[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = True
    ends[joined] = True
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends), np.searchsorted(starts, block.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(block: Block, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64), dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    at = np.repeat(words.starts, lengths) + place
    return mix(np.add.reduceat(_BYTE_CODES[block.data[at]] * powers[place], first))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte, to hash runs of bytes with :func:`run_hashes`."""
    return _BYTE_CODES[data]


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive 64-bit symbols, by the run's start."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    done, total, current, span = 0, None, symbols, 1
    factor = np.uint64(_BASE)
    scale = np.uint64(1)
    with np.errstate(over="ignore"):
        while True:
            if length & span:
                # Runs of `done` symbols, followed by runs of `span` more.
                total = current if total is None else total[:len(current) - done] + scale * current[done:done + len(total)]
                scale = scale * factor
                done += span
            if done == length:
                break
            current = current[:-span] + factor * current[span:]
            factor = factor * factor
            span *= 2
    return mix(total[:len(symbols) - length + 1])


def shingle_hashes(block: Block, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and each text's offsets into them.

    A text with fewer words (but at least one) has a single shingle of all of them.
    """
    words = words_of(block)
    hashes = word_hashes(block, words)
    counts = np.diff(words.offsets)
    runs = run_hashes(hashes, size)
    full = np.maximum(counts - size + 1, 0)
    short = (counts > 0) & (counts < size)
    sizes = full + short
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(int(offsets[-1]), np.uint64)
    place = np.arange(int(full.sum())) - np.repeat(np.cumsum(full) - full, full)
    out[np.repeat(offsets[:-1], full) + place] = runs[np.repeat(words.offsets[:-1], full) + place]
    for i in np.flatnonzero(short):
        few = hashes[words.offsets[i]:words.offsets[i + 1]]
        out[offsets[i]] = run_hashes(few, len(few))[0] ^ np.uint64(len(few))
    return out, offsets

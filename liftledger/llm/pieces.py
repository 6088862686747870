"""SentencePiece encoding and decoding with a byte-pair model, in vectorised merge rounds.

No piece holds a space after another character, so texts are encoded word by
word. Words are cut further between characters that no piece holds side by side,
as no merge can cross such a place. The parts of a block's new words form one flat
array of symbols. In each round every part finds its best adjacent pairs and merges
them from the left; then the array is compacted, until no pair is left. Words met
before come from a cache.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from liftledger.llm.text_arrays import text_blocks

SPACE = "\u2581"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# Words a worker remembers before it starts anew.
CACHED_WORDS = 300_000
_NONE = np.iinfo(np.int64).max


class PieceModel:
    """The pieces and merges of a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, path: str) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or spec.precompiled_charsmap \
                or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError(f"{path}: only byte-pair models with byte fallback and plain normalization are supported")
        pieces = [p.piece for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids) or any(p[:2] == SPACE * 2 and p.strip(SPACE) for p in self.ids):
            raise ValueError(f"{path}: pieces that span words are not supported")
        self.byte_ids = np.zeros(256, np.int64)
        texts = []
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                texts.append(bytes([int(p.piece[3:5], 16)]))
            else:
                # Decoding drops control pieces and shows the unknown piece as this mark.
                texts.append({CONTROL: b"", UNKNOWN: " \u2047 ".encode()}.get(p.type, p.piece.replace(SPACE, " ").encode()))
        self.texts = pa.array(texts, pa.binary())
        # Characters that occur in pieces only get symbols beyond the vocabulary.
        self.symbols = dict(self.ids)
        for c in sorted({c for p in self.ids for c in p} - self.ids.keys()):
            self.symbols[c] = len(pieces) + len(self.symbols)
        self.n_pieces = len(pieces)
        scores = np.array([p.score for p in model.pieces])
        order = np.empty(len(scores), np.int64)
        # Pieces of equal score rank equally, then the leftmost is merged.
        order[:] = np.unique(-scores, return_inverse=True)[1]
        self.width = max(self.symbols.values()) + 1
        keys, merged = [], []
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left * self.width + right)
                    merged.append(i)
        by_key = np.argsort(keys)
        self.pair_keys = np.append(np.array(keys, np.int64)[by_key], _NONE)
        self.pair_merged = np.append(np.array(merged, np.int64)[by_key], 0)
        self.pair_rank = np.append(order[self.pair_merged[:-1]], _NONE)
        inner = {a + b for p in self.ids for a, b in zip(p, p[1:])}
        self.neighbours = np.append(np.sort([self.symbols[a] * self.width + self.symbols[b] for a, b in inner]), _NONE)
        self.space_runs = {n: self.ids[SPACE * n] for n in range(1, 1 + max(map(len, self.ids))) if SPACE * n in self.ids}
        self.forget()

    def forget(self) -> None:
        self.cache: dict[str, int] = {}
        self.flat = np.zeros(1 << 16, np.int32)
        self.starts = np.zeros(1 << 12, np.int64)
        self.lengths = np.zeros(1 << 12, np.int64)
        self.used = 0

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of symbols; pairs that don't merge rank last."""
        key = np.where((left >= 0) & (right >= 0), left * self.width + right, -1)
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_rank[at], _NONE), self.pair_merged[at]

    def _together(self, hits: np.ndarray, symbols: np.ndarray, part: np.ndarray, rank: np.ndarray, merged: np.ndarray,
                  last: np.ndarray) -> np.ndarray:
        """Those of the best pairs that merge in this round: all that don't overlap, from the left.

        Where a merge makes a pair that ranks no worse, that one may be next, so only the part's leftmost pair merges.
        """
        first = np.append(True, part[hits[1:]] != part[hits[:-1]])
        if first.all():
            return hits
        run = np.append(True, hits[1:] != hits[:-1] + 1) | first
        place = np.arange(len(hits))
        alternate = (place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0
        hits, first = hits[alternate], first[alternate]
        made, before, after = merged[hits], np.maximum(hits - 1, 0), np.minimum(hits + 2, len(symbols) - 1)
        # The neighbour on the left may have merged just before.
        left = np.where(np.append(False, hits[1:] == hits[:-1] + 2), np.append(-1, made[:-1]), symbols[before])
        new_left = np.where((hits > 0) & ~last[before], self.pairs(left, made)[0], _NONE)
        new_right = np.where(last[hits + 1], _NONE, self.pairs(made, symbols[after])[0])
        clash = np.minimum(new_left, new_right) <= rank[hits]
        return hits[first | ~np.isin(part[hits], part[hits[clash]])] if clash.any() else hits

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in one array, and the number of each word's ids."""
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        distinct, place = np.unique(codes, return_inverse=True)
        # An unknown character is its code, negative; it merges with nothing.
        symbols = np.array([self.symbols.get(chr(c), -int(c) - 1) for c in distinct], np.int64)[place]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        key = symbols[:-1] * self.width + symbols[1:]
        apart = (owner[1:] != owner[:-1]) | (symbols[:-1] < 0) | (symbols[1:] < 0) | (self.neighbours[np.searchsorted(self.neighbours, key)] != key)
        part = np.cumsum(np.append(False, apart)) if len(symbols) else owner
        part_owner = owner[np.flatnonzero(np.append(True, apart))] if len(symbols) else owner
        # For each symbol, the rank of its pair with the next one, and what they merge to.
        last = np.append(apart, True)
        rank, merged = self.pairs(symbols, np.append(symbols[1:], -1))
        rank[last] = _NONE
        done_symbols, done_parts = [], []
        while len(symbols):
            begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            best = np.minimum.reduceat(rank, begins)
            sizes = np.diff(np.append(begins, len(symbols)))
            kept = np.repeat(best != _NONE, sizes)
            hits = np.flatnonzero(kept & (rank == np.repeat(best, sizes)))
            # Parts without a pair are finished and leave the array.
            done_symbols.append(symbols[~kept])
            done_parts.append(part[~kept])
            if not len(hits):
                break
            hits = self._together(hits, symbols, part, rank, merged, last)
            symbols[hits] = merged[hits]
            last[hits] = last[hits + 1]
            kept[hits + 1] = False
            at = (np.cumsum(kept) - 1)[hits]
            symbols, part, rank, merged, last = (x[kept] for x in (symbols, part, rank, merged, last))
            # Only the pairs on both sides of a merged symbol are new.
            at = np.concatenate((at, at[at > 0] - 1))
            rank[at], merged[at] = self.pairs(symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)])
            rank[at[last[at]]] = _NONE
        symbols, part = np.concatenate(done_symbols), np.concatenate(done_parts)
        order = np.argsort(part, kind="stable")
        symbols, word = symbols[order], part_owner[part[order]]
        plain = (symbols >= 0) & (symbols < self.n_pieces)
        if not plain.all():
            back = {v: k for k, v in self.symbols.items() if v >= self.n_pieces}
            raw = [None if ok else (chr(-s - 1) if s < 0 else back[s]).encode() for ok, s in zip(plain, symbols.tolist())]
            counts = np.array([1 if r is None else len(r) for r in raw])
            out = np.repeat(symbols, counts)
            out[np.repeat(~plain, counts)] = self.byte_ids[np.frombuffer(b"".join(r for r in raw if r), np.uint8)]
            symbols, word = out, np.repeat(word, counts)
        return symbols, np.bincount(word, minlength=len(words))

    def spaces(self, n: int) -> np.ndarray:
        """Piece ids of ``n`` spaces in a row. All such pieces rank equally, so the leftmost pair merges first."""
        most = max(self.space_runs)
        run = [1] * (n % most)
        while (at := next((i for i in range(len(run) - 1) if run[i] + run[i + 1] in self.space_runs), None)) is not None:
            run[at:at + 2] = [run[at] + run[at + 1]]
        return np.array([self.space_runs[k] for k in [most] * (n // most) + run], np.int64)

    def remember(self, words: list[str]) -> None:
        """Encode new words. Each stands for itself after a space; spaces before it merge last, from the left."""
        bare = [w.lstrip(" ") for w in words]
        ids, lengths = self.merge([SPACE + b for b in bare])
        spaced = [i for i, (w, b) in enumerate(zip(words, bare)) if len(w) > len(b)]
        if spaced:
            parts = np.split(ids, np.cumsum(lengths)[:-1])
            for i in spaced:
                extra, rest = len(words[i]) - len(bare[i]), parts[i]
                if rest[0] == self.space_runs[1]:
                    extra, rest = extra + 1, rest[1:]
                parts[i] = np.concatenate((self.spaces(extra), rest))
                lengths[i] = len(parts[i])
            ids = np.concatenate(parts)
        known, end = len(self.cache), self.used + len(ids)
        while end > len(self.flat):
            self.flat = np.concatenate((self.flat, np.zeros_like(self.flat)))
        while known + len(words) > len(self.starts):
            self.starts = np.concatenate((self.starts, np.zeros_like(self.starts)))
            self.lengths = np.concatenate((self.lengths, np.zeros_like(self.lengths)))
        self.flat[self.used:end] = ids
        self.starts[known:known + len(words)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[known:known + len(words)] = lengths
        self.used = end
        self.cache.update(zip(words, range(known, known + len(words))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in one array, and the number of each text's ids."""
        words: list[str] = []
        counts = []
        for text in texts:
            text = text.replace(SPACE, " ")
            if not text:
                own = []
            elif text[0] == " " or "  " in text:
                own = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
            else:
                own = text.split(" ")
            words += own
            counts.append(len(own))
        if len(self.cache) > CACHED_WORDS:
            self.forget()
        new = list(set(words) - self.cache.keys())
        if new:
            self.remember(new)
        at = np.fromiter(map(self.cache.__getitem__, words), np.int64, len(words))
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        flat = self.flat[np.arange(total) + np.repeat(self.starts[at] - ends + lengths, lengths)]
        bounds = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
        return flat, np.diff(bounds)

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The text of each list of ids, empty for null; the space that encoding puts first is dropped."""
        lengths = np.asarray(pc.fill_null(pc.list_value_length(rows), 0), np.int64)
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, self.texts.take(rows.flatten())), b"")
        texts = (t.decode("utf-8", "replace") for t in joined.to_pylist())
        return pa.array([t[1:] if t[:1] == " " else t for t in texts], pa.string())


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, loaded once per worker process."""
    return PieceModel(path)


def encode_texts(df: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the piece ids of column ``text`` in column ``ids`` instead of the text.

    Null and empty texts have no ids. A column that has the name of ``ids`` is replaced;
    all others stay. All workers must see ``model_path``.
    """
    kept = [f for f in df.schema.fields if f.name not in (text, ids)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            column = batch.column(text)
            for block in text_blocks(column, 1 << 20):
                size = block.last - block.first
                flat, counts = model.encode([t or "" for t in column.slice(block.first, size).to_pylist()])
                offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                made = pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n).slice(block.first, size) for n in names), made], names=[*names, ids])

    return df.select(*names, text).mapInArrow(run, T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_ids(df: DataFrame, model_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``df`` with the text of the piece ids in column ``ids`` as column ``text``; null ids give an empty text."""
    kept = [f for f in df.schema.fields if f.name != text]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), model.decode(batch.column(ids))], names=[*names, text])

    return df.select(*names).mapInArrow(run, T.StructType([*kept, T.StructField(text, T.StringType())]))

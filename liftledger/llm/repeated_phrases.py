"""Remove phrases that already occurred earlier in the corpus.

Passages that may recur are brought together by content (see
:mod:`liftledger.llm.passages`), which shards the phrases. Each shard compiles its
recurring phrases into Aho-Corasick automata and streams all passages through them
to locate every occurrence. Of each phrase only the first occurrence stays.
Words are coded as single characters, so an automaton compares words exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from liftledger.llm.passages import Unit, covered, grouped, keyed, repeated_windows

PHRASE_WORDS = 20
# Words that choose where a phrase is compared.
ANCHOR_WORDS = 8
# Passages in one automaton, about.
SHARD = 6000
# Words are coded from here on, beyond the surrogates.
FIRST_CODE = 0x10000
NO_ID = -(1 << 63)


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of each passage that also start earlier, as rows (key, first, last)."""
    for rows in grouped(batches, SHARD):
        codes: dict[bytes, str] = {}
        passages: dict[tuple[int, str], set[tuple[int, int, int]]] = {}
        for anchor, _, passage, _, doc_ids, doc_keys, begins in rows:
            text = "".join([codes.setdefault(w, chr(FIRST_CODE + len(codes))) for w in passage.split()])
            places = zip((NO_ID if d is None else d for d in doc_ids), doc_keys, begins)
            passages.setdefault((anchor, text), set()).update(places)
        kinds = Counter(anchor for anchor, _ in passages)
        # A passage that only recurs whole is one phrase; others are compared window by window.
        phrases: dict[str, tuple[int, int, int]] = {}
        for (anchor, text), places in passages.items():
            if kinds[anchor] == 1:
                if len(places) > 1:
                    phrases[text] = min(places)
                continue
            doc_id, key, begin = min(places)
            for i in range(len(text) - PHRASE_WORDS + 1):
                phrase, place = text[i:i + PHRASE_WORDS], (doc_id, key, begin + i)
                if place < phrases.setdefault(phrase, place):
                    phrases[phrase] = place
        if not phrases:
            continue
        automaton = ahocorasick.Automaton()
        for phrase, place in phrases.items():
            automaton.add_word(phrase, (len(phrase), place))
        automaton.make_automaton()
        keys, firsts, lasts = [], [], []
        for (_, text), places in passages.items():
            own = min(places)
            runs: list[list[int]] = []
            for end, (size, place) in automaton.iter(text):
                at = end - size + 1
                if place != (own[0], own[1], own[2] + at):
                    if runs and runs[-1][1] == at - 1:
                        runs[-1][1] = at
                    else:
                        runs.append([at, at + size - PHRASE_WORDS])
            for place in places:
                # Of equal passages, all but the first repeat it in full.
                for low, high in runs if place == own else [(0, len(text) - PHRASE_WORDS)]:
                    keys.append(place[1])
                    firsts.append(place[2] + low)
                    lasts.append(place[2] + high)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())], names=["key", "first", "last"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, runs in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
            words = (text or b"").split()
            totals.append(len(words))
            for start, end in reversed(covered(runs or [], PHRASE_WORDS)):
                del words[start:end]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
             pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_phrases(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for each row of ``docs`` (doc_id, text; further columns are ignored).

    ``text`` has the words that stay, joined by single spaces. A word goes if it
    lies in 20 consecutive words that also start earlier: in a document with a
    smaller doc_id (null first) or earlier in the same one. Null texts have no
    words. Documents that share a doc_id are ordered by a hash of their texts; rows
    that repeat doc_id and text are one document and have equal results.
    """
    docs = keyed(docs.select("doc_id", "text"))
    runs = repeated_windows(docs, Unit(PHRASE_WORDS, ANCHOR_WORDS, words=True), _locate)
    return docs.join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        _without, "doc_id long, text string, n_words long, n_removed long")

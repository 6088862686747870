"""Removal of repeated phrases and bytes, and near duplicates, against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from liftledger.llm.near_duplicates import drop_near_duplicates, link_texts, near_duplicate_classes
from liftledger.llm.repeated_bytes import drop_repeated_bytes
from liftledger.llm.repeated_phrases import drop_repeated_phrases
from tests.llm.conftest import sentence


def _unique(rows) -> list[tuple[int | None, str]]:
    """Documents in order; rows that repeat id and text are one, and ids are unique but for one pair without shared text."""
    return sorted({(r[0], r[1] or "") for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0))


def test_repeated_phrases_keep_their_first_occurrence(docs, rows, no_docs):
    # Which of two documents with one id comes first is left open, so the pair is compared without its copy.
    kept = [r for r in rows if r[0] != 6]
    frame = docs.sparkSession.createDataFrame(kept, docs.schema)
    seen, want = set(), {}
    for doc_id, text in _unique(kept):
        words = text.encode().split()
        gone = set()
        for i in range(len(words) - 19):
            phrase = tuple(words[i:i + 20])
            if phrase in seen:
                gone.update(range(i, i + 20))
            seen.add(phrase)
        want[doc_id, text] = b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)
    got = sorted(map(tuple, drop_repeated_phrases(frame).collect()), key=str)
    assert got == sorted(((r[0], *want[r[0], r[1] or ""]) for r in kept), key=str)
    assert drop_repeated_phrases(no_docs).collect() == []


def test_repeated_bytes_go_everywhere(docs, rows, no_docs):
    documents = [(d, t.encode()) for d, t in _unique(rows)]
    strings = Counter(t[i:i + 400] for _, t in documents for i in range(len(t) - 399))
    want = {}
    for doc_id, text in documents:
        gone = {j for i in range(len(text) - 399) if strings[text[i:i + 400]] > 1 for j in range(i, i + 400)}
        runs = sum(j - 1 not in gone for j in gone)
        want[doc_id, text] = bytes(b for i, b in enumerate(text) if i not in gone), len(text), len(gone), runs
    got = sorted((r["doc_id"], bytes(r["kept"]), *tuple(r)[2:]) for r in drop_repeated_bytes(docs).where("doc_id is not null").collect())
    assert got == sorted((r[0], *want[r[0], (r[1] or "").encode()]) for r in rows if r[0] is not None)
    assert drop_repeated_bytes(no_docs).collect() == []


def _shingles(text: str) -> frozenset:
    words = text.split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicate_classes(docs, rows, no_docs):
    texts = {r[1] or "" for r in rows}
    group = {t: {t} for t in texts}
    for a in texts:
        for b in texts:
            x, y = _shingles(a), _shingles(b)
            if x and y and len(x & y) >= 0.8 * len(x | y) and group[a] is not group[b]:
                group[a] |= group[b]
                for t in group[a]:
                    group[t] = group[a]
    least = defaultdict(lambda: 1 << 60)
    for r in rows:
        least[id(group[r[1] or ""])] = min(least[id(group[r[1] or ""])], 1 << 60 if r[0] is None else r[0])
    want = sorted(((r[0], least[id(group[r[1] or ""])]) for r in rows), key=str)
    got = near_duplicate_classes(docs).select("doc_id", "class_id").collect()
    assert sorted(map(tuple, got), key=str) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in group.values()})
    assert near_duplicate_classes(no_docs).collect() == []


def test_texts_that_repeat_a_line_meet_their_copy(spark):
    rng = random.Random(8)
    rows = []
    for i in range(0, 40, 2):
        text, line = sentence(rng, 290), sentence(rng, 10)
        rows += [(i, f"{text}\n{line}"), (i + 1, "\n".join([text, *[line] * 60]))]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "class_id").collect()
    assert sorted(map(tuple, got)) == [(i, i - i % 2) for i in range(40)]


def test_split_buckets_lose_no_link(docs, monkeypatch, rows):
    from liftledger.llm import near_duplicates

    whole = sorted(map(str, near_duplicate_classes(docs).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 1)
    assert sorted(map(str, near_duplicate_classes(docs).collect())) == whole


def test_links_connect_through_a_third_text():
    import numpy as np

    a, b, c = (np.arange(s, s + 100, dtype=np.uint64) for s in (0, 8, 16))
    assert link_texts([a, c, b]) == [0, 0, 0] and link_texts([a, c]) == [0, 1]

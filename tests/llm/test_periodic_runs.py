"""Runs of repeated words against a search that tries every stretch."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from liftledger.llm import periodic_runs


def _expected_runs(words):
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def _texts() -> list[str | None]:
    rng = random.Random(11)
    few = lambda n, k: [rng.choice("abcdefgh"[:k]) for _ in range(n)]
    texts = [" ".join(few(rng.randrange(120), rng.choice([1, 2, 3]))) for _ in range(150)]
    for period in (1, 2, 5, 8, 9, 13, 26, 40):
        for repeats in (2.9, 3, 3.4, 7):
            own = few(period, 8)
            stretch = (own * 8)[:int(period * repeats)]
            texts.append("  ".join([*few(9, 8), *stretch, *few(9, 8)]) + "\n")
    # A run within a run, and a long text.
    inner = ["x"] * 30 + few(5, 5)
    return [*texts, " ".join(inner * 4), " ".join(few(4000, 8) + ["é", "日"] * 700), None, "", " \t", "one", texts[3]]


def test_runs_equal_a_full_search(spark):
    texts = _texts()
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in periodic_runs.run_report(
        spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _expected_runs(words)
        gone = {w for s, n, p in runs for w in range(s + p, s + n)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want = (i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(" ".join(w for j, w in enumerate(words) if j not in gone)))
        assert tuple(got[i]) == want, (i, text)


def test_no_documents_have_no_runs(spark, no_docs):
    assert periodic_runs.collapse_runs(no_docs).collect() == []


def test_common_prefixes_of_all_places():
    rng = np.random.default_rng(3)
    words = np.concatenate((rng.integers(1, 3, 90), np.tile(rng.integers(1, 3, 7), 12), [99])).astype(np.uint64)
    i, j = (x.ravel() for x in np.indices((len(words), len(words))))
    i, j = i[i != j], j[i != j]
    plain = [next(k for k in range(len(words)) if max(a, b) + k == len(words) or words[a + k] != words[b + k]) for a, b in zip(i, j)]
    assert periodic_runs.CommonPrefixes(words).length(i, j).tolist() == plain

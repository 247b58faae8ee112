"""Periodic runs against a search that tries every period at every place. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from sanitas.llm.periodic_runs import collapse_runs, find_runs, run_report
from tests.llm.rows import documents, no_documents


def every_run(words: list, min_words: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words", [2, 8, 12])
def test_runs_equal_those_of_an_exhaustive_search(min_words):
    pick = random.Random(min_words)
    for _ in range(400):
        texts = []
        for _ in range(pick.randint(1, 4)):
            text = [pick.randrange(pick.randint(1, 4)) for _ in range(pick.randint(0, 40))]
            period = pick.randint(1, 30)
            texts.append([text[i % period] for i in range(len(text))] if pick.random() < 0.5 and period < len(text) else text)
        words, sizes = np.array([w for t in texts for w in t], np.int64), np.array([len(t) for t in texts])
        starts = np.cumsum(sizes) - sizes
        wanted = [(s + at, n, p) for at, t in zip(starts, texts) for s, n, p in every_run(t, min_words)]
        assert [tuple(r) for r in find_runs(words, sizes, min_words).tolist()] == wanted


def test_documents_with_odd_and_repeated_rows(spark):
    docs = documents(spark)
    docs = docs.union(docs.where("doc_id = 14"))
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert collapse_runs(docs).count() == docs.count() and collapse_runs(docs).columns == ["doc_id", "runs", "collapsed"]
    for d in docs.collect():
        words = [w.decode() for w in (d.text or "").encode().split()]
        runs = every_run(words, 12)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in rows[d.doc_id].runs] == runs
        assert rows[d.doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_of_long_and_empty_texts(spark):
    long = "a b c d e " * 60_000 + "end"
    docs = spark.createDataFrame([(1, long), (2, None), (None, "x " * 12)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_report(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 1, 0, 300_000, 5, 60_000_000, sha("0,300000,5\n"), sha("a b c d e end"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert tuple(rows[None])[1:] == (1, 0, 12, 1, 12_000, sha("0,12,1\n"), sha("x"))
    assert run_report(no_documents(spark)).count() == 0

"""Collocations against counting every phrase at every place. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from sanitas.llm.collocations import BLOCK_PHRASES, FILTERED, PARTS, SCORE, _count, _count_edges, _merged, collocations
from sanitas.llm.common import FILTER_BITS
from tests.llm.rows import documents, no_documents


def by_counting_everything(rows: list, min_count: int, top: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        parts = {q for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (q := p[i:j]) != p and a >= frequent.get(q, a + 1)}
        scored = []
        for p, a in frequent.items():
            if p not in parts:
                score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, totals[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def check(docs, min_count: int, top: int) -> None:
    wanted = by_counting_everything([tuple(r) for r in docs.select("text", "lang").collect()], min_count, top)
    assert wanted and sorted(tuple(r) for r in collocations(docs, min_count, top).collect()) == wanted


def test_phrases_equal_those_of_counting_everything(spark):
    pick = random.Random(3)
    phrases = ["New York", "in spite of", "a b c d e f", "is is is is is is", "é ß", "x", "y", "Z\x00z", "rare%d", "...", ",", "\r\n", "\t", " "]
    text = lambda: " ".join(p.replace("%d", str(pick.randrange(500))) for p in pick.choices(phrases, k=pick.randint(0, 60)))
    rows = [(text(), pick.choice(["en", "de", None])) for _ in range(300)]
    docs = spark.createDataFrame([*rows, (None, "en"), ("", None)], "text string, lang string").repartition(5)
    check(docs, 20, 1000)
    check(docs, 20, 5)


def test_odd_texts_and_tables(spark):
    check(documents(spark), 5, 100)
    assert collocations(no_documents(spark)).count() == 0


def test_a_very_long_text(spark):
    docs = spark.createDataFrame([("a b " * 300_000, "en")] * 20, "text string, lang string")
    rows = {r.phrase: r for r in collocations(docs).collect()}
    assert rows["a b a b"].a == 20 * 299_999 and rows["a b a b"].score == 1000 * 20 * 299_999 * 12_000_000 // 6_000_000**2


def test_scores_whose_products_pass_64_bits_are_exact(spark):
    a, n, l, r = 7 * 10**11 + 1, 9 * 10**14 + 7, 8 * 10**11 + 3, 10**12 + 9
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").selectExpr(SCORE).first()
    assert row[0] == 1000 * a * n // (l * r)


def test_phrases_leave_a_task_in_small_batches():
    """However many different phrases a block of texts has, few of them are in memory as text at once."""
    count = 3 * BLOCK_PHRASES
    block = pa.RecordBatch.from_pydict({"text": [" ".join(str(i) for i in range(count))], "lang": ["en"]})
    batches = list(_count_edges(block, [np.full(FILTER_BITS // 8, 255, np.uint8)] * FILTERED))
    assert sum(b.num_rows for b in batches) == count and max(b.num_rows for b in batches) <= BLOCK_PHRASES


def test_a_task_adds_up_phrases_and_deals_hashes_in_few_rows():
    """What a task sends on grows with its different phrases, not with how many blocks of texts repeat them."""
    full = [np.full(FILTER_BITS // 8, 255, np.uint8)] * FILTERED
    block = pa.RecordBatch.from_pydict({"text": [" ".join(str(i) for i in range(20_000))] * 2, "lang": ["en", "de"]})
    once = sum(b.num_rows for b in _merged(_count_edges(block, full)))
    batches = list(_merged(b for _ in range(5) for b in _count_edges(block, full)))
    assert sum(b.num_rows for b in batches) == once == 40_000 and sum(sum(b["n"].to_pylist()) for b in batches) == 200_000
    counts = next(_count(block, []))
    assert counts.num_rows <= PARTS + 2 and sum(len(keys) for keys in counts["keys"].to_pylist()) == 40_002

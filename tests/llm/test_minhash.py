"""Near duplicates by shared word pairs against comparing all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from sanitas.llm import minhash
from sanitas.llm.common import WORD, split_by_filter
from tests.llm.rows import documents, no_documents


def groups_by_all_pairs(rows: list) -> dict[int, tuple[int, int]]:
    """Number of shingles and lowest linked id of each (id, text)."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for key, text in rows:
        words = re.findall(WORD, (text or "").translate(lower))
        sets[key] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    lowest = {key: key for key in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    return {key: (len(sets[key]), lowest[key]) for key in sets}


def check(docs) -> None:
    rows = docs.select("doc_id", "text").collect()
    wanted = groups_by_all_pairs(rows)
    found = minhash.near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == wanted
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_groups_equal_those_of_all_pairs(spark):
    check(documents(spark))


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    """With every cell counting as crowded, chains of small changes and texts around one common passage stay right."""
    monkeypatch.setattr(minhash, "ROOMY_CELL", 1)
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    passage = [word() for _ in range(70)]
    texts = [passage + [word() for _ in range(pick.randint(15, 30))] for _ in range(60)]
    chain = [word() for _ in range(80)]
    for _ in range(60):
        chain = list(chain)
        chain[pick.randrange(80)] = word()
        texts.append(chain)
    check(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))


def test_rows_without_id_and_a_long_text(spark):
    long = " ".join(str(i) for i in range(200_000))
    rows = [(7, long), (3, long + " more"), (None, "a b c"), (None, None), (9, "A  B\nC"), (9, "A  B\nC")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((tuple(r) for r in found.collect()), key=key) == [
        (None, 0, None, True), (None, 2, 9, False), (3, 200_000, 3, True), (7, 199_999, 3, False), (9, 2, 9, True), (9, 2, 9, True),
    ]
    assert minhash.near_duplicates(no_documents(spark)).count() == 0


def test_the_filter_lets_all_wanted_keys_pass(spark):
    rows = spark.range(100_000).withColumnRenamed("id", "key")
    passed, others = split_by_filter(rows, "key", rows.where("key % 100 = 7"))
    assert passed.count() + others.count() == 100_000
    assert passed.columns == ["key"] and passed.where("key % 100 = 7").count() == 1000 and passed.count() < 1200


def test_near_copies_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    """Once links to central copies are known, copies that are linked through others count as one group."""
    pick, compared = random.Random(8), []
    word = lambda: "".join(pick.choices("abcdefgh", k=6))
    texts = [[word() for _ in range(120)]]
    for _ in range(500):
        copy = list(pick.choice(texts))
        for _ in range(3):
            copy[pick.randrange(120)] = word()
        texts.append(copy)
    confirmed = minhash._Texts.confirmed
    monkeypatch.setattr(minhash._Texts, "confirmed", lambda self, pairs, percent: compared.append(pairs.count()) or confirmed(self, pairs, percent))
    check(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert len(compared) == 2 and compared[1] < len(texts)

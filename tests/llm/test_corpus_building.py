"""Packing, mixing, sharding and toxicity: invariants, exact targets and held-out accuracy."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from sanitas.llm import mixing, packing, sharding, toxicity
from tests.llm.rows import ODD_TEXTS, documents, no_documents


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


def fewest(lengths, capacity):
    """The least number of sequences, by trying all ways to place each piece."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for r in {x for x in rooms if x >= lengths[i]}:
            left = list(rooms)
            left.remove(r)
            place(i + 1, [*left, r - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    pick = random.Random(2)
    for _ in range(150):
        lengths = sorted((pick.randint(1, 12) for _ in range(pick.randint(1, 8))), reverse=True)
        left = Counter(lengths)
        fixed = packing.dominant_sets(left, 12)
        assert sum(n for _, n in fixed) + fewest(sorted(left.elements(), reverse=True), 12) == fewest(lengths, 12)
        places = packing.plan_sequences(Counter(lengths), 12)
        assert sum(last - first + 1 for _, first, last, *_ in places) == len(lengths)


def test_documents_are_packed_whole_and_without_gaps(spark, tokenizer_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path)
    docs = documents(spark)
    rows = packing.pack(docs, tokenizer_path, 256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        cut = [ids[i : i + 256] for i in range(0, len(ids), 256)]
        expected = [(i, 256 * i, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for i, c in enumerate(cut)]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[doc_id]) == expected
    for held in by_sequence.values():
        ends = 0
        for offset, length in sorted(held):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 256 + 1
    assert packing.pack(no_documents(spark), tokenizer_path).count() == 0


def test_word_by_word_ids_equal_whole_text_ids(tokenizer_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path)
    with open(tokenizer_path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    pick = random.Random(4)
    alphabet = [" ", "\n", "\t", "a", "S", "'", "'s", "é", "é", "́", "Σ", "1", "2", "-", "…", "漢", "\x85", "\xa0", "\x1c", "😀", "ß", "İ"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(pick.choices(alphabet, k=30)) for _ in range(3000)]
    texts += [f"a{chr(c)}B {chr(c)} {chr(c)}{chr(c)}, x{chr(c)}'s" for c in range(33, 0x250)]
    for text in texts:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text) == struct.pack(f"<{len(ids)}I", *ids), repr(text)


def levelled(sizes, weights, most):
    """Raise limited sources out of the sharing until none is above its limit."""
    target, open_, left = {}, set(sizes), sum(sizes.values())
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        target.update({s: share[s] for s in open_} if not over else {s: most * sizes[s] for s in over})
        open_ = open_ - over if over else set()
        left -= sum(most * sizes[s] for s in over)
    return target


@pytest.mark.parametrize("counts", [{"a": 1000, "b": 10, None: 300, "é": 5, "B": 40}, {"a": 1}, {"x": 0, "y": 0}, {"x": 0, "y": 9}])
def test_targets_follow_weights_up_to_the_limit(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "source string, size long")
    order = sorted(counts, key=lambda s: (s is None, s or ""))
    expected = levelled(counts, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(expected)


def test_mix_takes_each_source_to_its_target(spark):
    docs = documents(spark, 3000)
    copies = mixing.copies_per_document(docs)
    taken = copies.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert all(abs(r.taken / r.target - 1) < 0.12 for r in taken)
    assert {r.copies for r in copies.collect()} <= {0, 1, 2, 3}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    count = {r.doc_id: r.copies for r in copies.collect() if r.copies}
    assert Counter(r.doc_id for r in mixed.collect()) == count
    assert mixing.mix(no_documents(spark)).count() == mixing.copies_per_document(no_documents(spark)).count() == 0


def test_shards_are_near_equal_and_numbered(spark):
    docs = documents(spark, 2000)
    docs = docs.union(docs.where("doc_id = 30").crossJoin(spark.range(1500)).drop("id"))  # one row very many times
    rows = sharding.shard(docs).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == 3500 and set(size) == set(range(24))
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in rows)
    assert sharding.shard(no_documents(spark)).count() == 0


def test_toxic_documents_are_found_among_held_out_ones(spark):
    """Made-up words stand for insults; one in thirty words of a toxic text is one of them."""
    pick = random.Random(6)
    words, insults = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)], ["grob", "snek", "blarg"]
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 7 == 0
        text = [pick.choice(words) for _ in range(pick.randint(20, 200))]
        for _ in range(toxic * (1 + len(text) // 30)):
            text.insert(pick.randrange(len(text)), pick.choice(insults) + pick.choice(["", ",", "."]))
        rows.append((i, " ".join(text), "p0"))
        if i < 1000:
            labels.append((i, int(i % 5 > 0), int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None, None), (None, "", None)], "doc_id long, text string, scores string")
    marks = spark.createDataFrame([*labels, (None, 1, 1), (77777, None, None)], "doc_id long, quality int, toxic int")
    chain = toxicity.fit_chain(docs, marks, toxicity.CATEGORIES)
    assert min(chain.held_out.values()) > 0.97
    contradicted = spark.createDataFrame([(i, 1, 0) for i, _, toxic in labels if toxic], marks.schema)
    for both in (marks.union(contradicted), contradicted.union(marks)):
        assert toxicity.fit_chain(docs, both, toxicity.CATEGORIES).held_out == chain.held_out
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, marks).collect()}
    unseen = range(1000, 1500)
    assert sum((i in kept) != (i % 7 > 0) for i in unseen) <= 5 and {5000, None} <= kept
    assert toxicity.drop_toxic(docs, marks.limit(0)).count() == docs.count()
    assert toxicity.drop_toxic(docs.limit(0), marks).count() == 0

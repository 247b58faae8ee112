"""Exact and near duplicates and repeated passages against plain Python over all pairs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sanitas.llm import line_dedup, simhash
from sanitas.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from sanitas.operators.components import connected_components
from tests.llm.rows import documents, no_documents


def groups(nodes, linked):
    """The lowest reachable node of each, by spreading it along links."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(lowest[a], lowest[b])
            changed |= lowest[a] != m or lowest[b] != m
            lowest[a] = lowest[b] = m
    return lowest


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(300, 300), (None, 5), (1, 240), (1, 240)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = [(a, b) for a, b in links if a is not None and a != b]
    assert found == groups({x for pair in linked for x in pair}, linked)


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(0)
    for most in (1, 2, 1000, 2**42):
        values = np.unique(rng.integers(0, most, 500))
        width, high, low = golomb_encode(values)
        assert (golomb_decode(len(values), width, high, low) == values).all()


def test_exact_duplicates_match_grouping_by_text(spark):
    docs = documents(spark)
    by_text = defaultdict(list)
    plain = {r.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in docs.collect()}
    for i, t in plain.items():
        by_text[t].append(i)
    expected = {
        (i, min(by_text[t]), len(by_text[t]), i == min(by_text[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()
    }
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected
    assert exact_duplicates(no_documents(spark)).count() == 0


def test_exact_duplicates_with_repeated_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "a"), (None, "c"), (3, None), (4, "")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 1, 3, True), (1, 1, 3, True), (2, 2, 1, True), (None, 1, 3, False), (None, None, 1, True), (3, 3, 2, True), (4, 3, 2, False),
    ], key=str)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(spark):
    docs = documents(spark)
    prints = {r.doc_id: plain_simhash(r.text) for r in docs.collect()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    lowest = groups(prints, linked)
    found = {tuple(r) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(i, f"{p:016x}", lowest[i]) for i, p in prints.items()}
    assert simhash.drop_near_duplicates(docs).count() == len(set(lowest.values()))
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c = "one two three four", "five six seven eight", "nine ten eleven twelve"
    rows = [(4, a), (4, a), (9, a), (4, b), (2, b), (None, b), (None, c), (None, c), (7, None), (8, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("x")))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(4, a, "x"), (2, b, "x"), (None, c, "x"), (7, None, "x")], key=repr)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_crowded_cells_lose_no_link(spark, max_bits):
    rng = np.random.default_rng(3)
    values = {simhash._signed(int(x)) for x in rng.integers(0, 2**63, 40)}
    for centre in list(values)[:3]:
        for _ in range(300):
            near = centre
            for bit in rng.integers(0, 64, rng.integers(1, 5)):
                near ^= simhash._signed(1 << int(bit))
            values.add(near)
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits)
    found = {v: v for v in values} | {r.node: r.component for r in connected_components(links).collect()}
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    assert found == groups(values, pairs)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def without_repeats(texts, words=50):
    """The words that stay when every run of `words` words that copies an earlier one goes, from the definition."""
    docs = {i: words_of(t) for i, t in texts.items() if t is not None}
    first, gone = {}, defaultdict(set)
    for i, found in sorted(docs.items()):
        for a in range(len(found) - words + 1):
            j, b = first.setdefault(tuple(found[a : a + words]), (i, a))
            if i != j or a >= b + words:
                gone[i].update(range(a, a + words))
    return {i: [w for n, w in enumerate(found) if n not in gone[i]] for i, found in docs.items()}


def test_repeated_passages_match_the_definition(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    passage = [f"w{n}" for n in range(130)]
    for i, (a, b) in enumerate([(0, 60), (9, 59), (10, 61), (40, 89), (30, 130), (0, 130)]):  # within one long line, most without anchors
        texts[1000 + i] = f"own{i} " * i + " ".join(passage[a:b]) + f" more{i}" * 3
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    kept = without_repeats(texts)
    after = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert after.keys() == texts.keys()
    assert {i: words_of(after[i]) for i in kept} == kept
    assert sum(len(words_of(texts[i])) - len(w) for i, w in kept.items()) > 2000
    assert all(after[i] == t for i, t in texts.items() if t is None or len(kept[i]) == len(words_of(t)))


def test_a_text_that_repeats_itself_keeps_its_first_passage(spark):
    rows = [(1, " ".join(f"w{i % 10}" for i in range(150))), (2, "same " * 120), (3, "same " * 99)]
    found = {r.doc_id: words_of(r.text) for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == without_repeats(dict(rows)) and [len(found[i]) for i in (1, 2, 3)] == [50, 50, 0]


def test_a_passage_may_begin_and_end_within_a_line(spark):
    passage = " ".join(f"w{i}" for i in range(54))
    rows = [(1, f"One begins {passage} one end."), (2, f"Title\nOther start {passage.replace(' w30', chr(10) + 'w30')} other end.\nRest")]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "Title\nOther start other end.\nRest"}


def test_a_passage_shared_by_two_documents_stays_in_the_first(spark):
    passage = "\n".join(" ".join(f"w{i}{j}" for j in range(20)) for i in range(3))
    rows = [(5, f"own start\n{passage}\n\nown end"), (2, f"intro\n{passage}"), (9, passage), (None, None), (11, f"{passage}\nrest"), (12, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit(1))
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert found == {2: f"intro\n{passage}", 5: "own start\n\nown end", 9: "", None: None, 11: "rest", 12: ""}
    assert line_dedup.drop_repeated_passages(no_documents(spark)).count() == 0


def test_white_space_of_any_kind_neither_counts_nor_separates_passages(spark):
    words = [f"w{i}" for i in range(60)]
    spaces = [" ", "\t", "\n", "\v", "\f", "\r", "  ", "\r\n"]
    spaced = "".join(spaces[i % len(spaces)] + w for i, w in enumerate(words, 1))
    rows = [(1, " ".join(words)), (2, f"\v\f own{spaced} rest\r\v")]
    found = {r.doc_id: words_of(r.text) for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: words, 2: ["own", "rest"]}

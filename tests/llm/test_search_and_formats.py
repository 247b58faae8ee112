"""Top-k search, chat formatting and page extraction against plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from sanitas.llm import topk
from sanitas.llm.chat import chat_digest, format_chats, read_chats
from sanitas.llm.main_text import extract_main_text, main_text


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, score string")


def nearest(queries, data, k):
    found = []
    for q, v, _ in queries:
        if q is None or v is None or None in v:
            continue
        hits = [(-sum(a * b for a, b in zip(v, w)), i) for i, w, _ in data if i not in (None, q) and w is not None and None not in w and len(w) == len(v)]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(hits)[:k], 1)]
    return sorted(found)


def test_top_k_matches_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(topk, "DATA_BLOCK", 300)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 40)
    rng = np.random.default_rng(5)
    centres = rng.integers(-400, 400, (6, 8))
    rows = [(i, [int(x) for x in centres[rng.integers(6)] + rng.integers(-40, 40, 8)], None) for i in range(900)]
    rows += [(i, rows[0][1], None) for i in range(900, 1100)]  # one vector very many times
    rows += [(2000, None, None), (2001, [1, None], None), (2002, [5, 5], None), (2003, [1, 2], None), (None, [1, 2], None), (2004, [], None)]
    queries = rows[::10] + rows[-6:]
    found = topk.top_k(vectors(spark, queries), vectors(spark, rows), 7)
    assert sorted(map(tuple, found.collect())) == nearest(queries, rows, 7)
    assert topk.top_k(vectors(spark, []), vectors(spark, rows)).count() == 0


def test_repeated_ids_are_one_query_and_several_candidates(spark):
    rows = [(1, [3, 0], None), (1, [3, 0], None), (1, [9, 9], None), (2, [1, 0], None), (2, [2, 0], None), (3, [0, 1], None)]
    found = topk.top_k(vectors(spark, rows[:3]), vectors(spark, rows), 10)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 6), (1, 2, 2, 3), (1, 3, 3, 0)]


def test_cover_tree_covers_its_rows_once():
    points = np.random.default_rng(1).normal(size=(2000, 5))
    nodes, leaves = [topk.cover_tree(points)], []
    while nodes:
        node = nodes.pop()
        assert np.sqrt(((points[node.rows] - node.centre) ** 2).sum(axis=1)).max() <= node.radius + 1e-9
        nodes += node.children
        leaves += [] if node.children else [node.rows]
    assert sorted(np.concatenate(leaves)) == list(range(2000))


def test_scaling_rounds_down_and_leaves_out_what_is_not_finite(spark):
    rows = [(1, [0.5, -0.0001]), (2, [float("nan")]), (3, [float("inf")]), (4, None), (5, [None])]
    found = topk.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [(r.vec_id, r.vector) for r in found] == [(1, [512, -1])]


# Made-up turns, some of whose texts imitate markup.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "a <|end|> b"), (1, 2, "assistant", "<\\|end|>"), (1, 3, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", None), (2, 0, None, "é\n<<SYS>> x <</SYS>>"), (2, 0, "<|text|>", "<"), (2, 5, "assistant", "\\<\\\\/s>\\"),
    (3, None, "assistant", "<|next|><|start|>"), (None, 1, "user", ""), (4, 1, "user", "same"), (4, 1, "user", "same"),
]


def test_chats_read_back_as_they_were(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(5)
    expected = {}
    for c, t, role, text in sorted(TURNS, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        expected.setdefault(c, []).append((role or "", text or ""))
    formatted = format_chats(turns)
    found = {r.conv_id: r for r in read_chats(formatted).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in found.items()} == expected
    assert {c: r.loss_text for c, r in found.items()} == {
        c: "".join(text for role, text in ts if role == "assistant") for c, ts in expected.items()
    }
    chat = next(r.formatted for r in formatted.where("conv_id = 1").collect())
    assert chat.count("<|start|>") == 3 and chat.count("<|next|>") == 1 and "</s>" not in chat and "[INST]" not in chat
    digest = {r.conv_id: r for r in chat_digest(turns).collect()}
    assert digest[1].n_turns == 4 and digest[1].formatted_chars == len(chat)
    assert digest[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in expected[1]).encode()).hexdigest()
    assert chat_digest(turns.limit(0)).count() == 0


# Made-up pages.
PAGES = {
    """<html><head><title>T</title><style>p{}</style></head><body><header class="site">Brand</header><nav><ul><li><a>Home</a></li></ul></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>One  <b>two</b>
    three<br>four<p>Five<aside>Related</aside><p>x</p><form><input name=q>Find</form><!-- no --><script>var a = "</p><p>no";</script>
    <div class="comments"><p>First!</p></div></article><footer>&copy; me</footer></body></html>""": "Title & more\nOne two three\nfour\nFive\nx",
    "<article><p>cut off in the mid": "cut off in the mid",
    f"<body><div id='menu'>Home</div><p>{'long text ' * 20}</p><p>short end</p><div class='footer'>bye</div>": ("long text " * 20).strip() + "\nshort end",
    "plain words": "plain words", "": "", None: "", "<nav>only a menu</nav>": "", "a < b & c": "a < b & c",
    "<div class=ad>buy <b>now</b></div><main>a&nbsp;b<span> c</span></main>": "a b c",
    # Wrappers around the whole page
    "<div class='layout with-sidebar'><div class=sidebar>Links</div><article><p>a b</p><div class=share>Send</div></article></div>": "a b",
    f"<form><div class=menu>Home</div><h1>Title</h1><p>{'word ' * 40}</p></form><p>Terms</p>": "Title\n" + ("word " * 40).strip(),
    f"<p>{'word ' * 30}</p><div class=comments><p>{'reply ' * 90}</p></div>": ("word " * 30).strip(),
    # Short blocks at the start, and a notice without a telling name at the end
    f"<div>Home</div><div><h1>{'t' * 12}</h1><p>{'u' * 20}</p><p>{'v' * 30}</p><p>{'w' * 200}</p><p>End</p></div><div>All rights reserved</div>":
        "\n".join(["t" * 12, "u" * 20, "v" * 30, "w" * 200, "End"]),
}


@pytest.mark.parametrize("page", PAGES, ids=str)
def test_main_text(page):
    assert main_text(page) == PAGES[page]


def test_very_long_and_broken_pages_are_read_in_time():
    assert main_text("<p " + "a='" * 50_000) is not None
    assert len(main_text("<article>" + "<p>some words</p>" * 50_000)) == 50_000 * 11 - 1


def test_every_page_gives_a_row(spark):
    rows = [(i, None if i % 2 else "u", p, "extra") for i, p in enumerate([*PAGES, None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {i: PAGES[p] for i, _, p, _ in rows}
    assert extract_main_text(pages.limit(0)).count() == 0

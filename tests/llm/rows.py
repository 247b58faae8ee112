"""Small tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, fp string"

ODD_TEXTS = [
    None, "", " ", "\t\n ", "word", "two words", " no break", "ação é ñ ß 漢字 😀", "A  b\nc", "a b c", "A b c ", "a\x1fb c\x85d",
    "<|endoftext|> it's 'S <s>", "x" * 5000, "same line\n" * 60, "It's   I'M\r\n12345 --- ΑΣ",
]


def documents(spark, count: int = 300, seed: int = 1):
    """Random texts with exact and near copies, odd texts, null sources and ids, and a column with a clashing name."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(1, 7))) for _ in range(400)]
    texts = list(ODD_TEXTS)
    while len(texts) < count:
        kind = pick.random()
        if kind < 0.15:
            texts.append(pick.choice(texts))
        elif kind < 0.35 and (old := pick.choice(texts)):
            parts = old.split(" ")
            parts[pick.randrange(len(parts))] = pick.choice(words)
            texts.append(" ".join(parts))
        else:
            lines = [" ".join(pick.choices(words, k=pick.randint(1, 40))) for _ in range(pick.randint(1, 12))]
            texts.append("\n".join(lines))
    rows = [(i, t, "en", pick.choice([None, "a", "b", "B", "é", "c"]), len(t or ""), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(7)


def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)

"""Toxic documents by a classifier chain over labelled categories.

The categories are learned one after the other. Each is a logistic model of the words a document holds
and of the probabilities of the categories before it. For training, those probabilities come from models
that have not seen the document, so that later categories learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.llm.common import read
from sanitas.session import settle

#: Labelled documents the models are fitted on, at most; the words they may use; folds for held-out predictions.
TRAINING_ROWS, VOCABULARY, FOLDS = 20_000, 200, 5
WORDS = r"array_distinct(regexp_extract_all(lower(coalesce(text, '')), r'[\p{L}]+', 0))"


@dataclass
class Chain:
    """Per category the intercept, a weight for each word, and one for each earlier category."""

    categories: list[str]
    words: list[str]
    weights: np.ndarray  # [category, 1 + words + categories]
    threshold: float  # on the last category's probability
    held_out: dict[str, float]  # precision and recall of the last category on documents not trained on

    def probabilities(self, words: str) -> list[str]:
        """SQL for each category's probability, given the column of a document's words; later ones name earlier ones."""
        found = []
        for i, row in enumerate(self.weights.tolist()):
            known = [(w, x) for w, x in zip(self.words, row[1:]) if x]
            total = f"{row[0]!r}D"
            if known:
                names, values = ", ".join(f"'{w}'" for w, _ in known), ", ".join(f"{x!r}D" for _, x in known)
                total += f""" + aggregate(array_intersect({words}, array({names})), 0D, (s, w) ->
                    s + element_at(array({values}), int(array_position(array({names}), w))))"""
            total += "".join(f" + {row[1 + len(self.words) + j]!r}D * p{j}" for j in range(i))
            found.append(f"1 / (1 + exp(-({total})))")
        return found


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Newton's method for a logistic model; the first column of `x` is 1 and isn't penalised."""
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[0] = 1e-6
    for _ in range(steps):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _telling_words(sample: DataFrame, categories: list[str]) -> list[str]:
    """The words whose share of positives differs most from the others', in standard errors."""
    rates = sample.agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in categories]).first()
    counts = sample.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]
    ).where("n >= 3")
    scores = [
        F.abs(F.col(c) - F.col("n") * r) / F.sqrt(F.col("n") * (r * (1 - r) + 1e-9)) for c, r in zip(categories, rates)
    ]
    return [r["word"] for r in counts.orderBy(F.greatest(*scores, F.lit(0.0)).desc(), "word").limit(VOCABULARY).select("word").collect()]


def fit_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, str], rows: int = TRAINING_ROWS) -> Chain | None:
    """Fit on at most about `rows` labelled documents, chosen by a hash of their id.

    `categories` names each category, in chain order, with the SQL condition on `labels` that makes a
    document a positive; of several labels for a document, one is enough. The last one is to be decided: its
    threshold gives the best F1 on held-out predictions. None if no document is labelled or the labels of the
    last category are all alike.
    """
    names = list(categories)
    flags = labels.where("doc_id IS NOT NULL").selectExpr(
        "doc_id", *[f"CAST(coalesce({sql}, false) AS int) AS {name}" for name, sql in categories.items()]
    ).groupBy("doc_id").agg(*[F.max(name).alias(name) for name in names])
    share = rows / max(1, flags.count())
    chosen = flags.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.selectExpr("doc_id", f"{WORDS} AS words")
    sample = settle(texts.join(F.broadcast(chosen), "doc_id"))  # about `rows` labels at most
    words = _telling_words(sample, names)
    known = F.array_intersect("words", F.array(*map(F.lit, words)).cast("array<string>"))
    found = sorted(sample.select("doc_id", known.alias("words"), *names).collect())
    y = np.array([r[2:] for r in found], float).reshape(-1, len(names))
    if not len(found) or len(set(y[:, -1])) < 2:
        return None
    place = {w: i + 1 for i, w in enumerate(words)}
    x = np.zeros((len(found), 1 + len(words) + len(names)))
    x[:, 0] = 1
    for row, r in zip(x, found):
        row[[place[w] for w in r["words"]]] = 1
    fold = np.arange(len(found)) % FOLDS
    weights = np.zeros((len(names), x.shape[1]))
    for i in range(len(names)):
        seen = x[:, : 1 + len(words) + i]
        weights[i, : seen.shape[1]] = _logistic(seen, y[:, i])
        for k in range(FOLDS):
            x[fold == k, seen.shape[1]] = _sigmoid(seen[fold == k] @ _logistic(seen[fold != k], y[fold != k, i]))
    order = np.argsort(-x[:, -1], kind="stable")
    hits = np.cumsum(y[order, -1])
    precision, recall = hits / np.arange(1, len(hits) + 1), hits / hits[-1]
    ends = np.append(np.diff(x[order, -1]) < 0, True)  # documents with the same probability go together
    best = int(np.argmax(np.where(ends, 2 * precision * recall / np.maximum(precision + recall, 1e-9), -1)))
    below = x[order[best + 1], -1] if best + 1 < len(order) else 0.0
    return Chain(
        names, words, weights, float((x[order[best], -1] + below) / 2), {"precision": float(precision[best]), "recall": float(recall[best])}
    )


def score(docs: DataFrame, chain: Chain | None, categories: list[str]) -> DataFrame:
    """`row, scores`: each document with its columns, and each category's probability and `rejected`.

    A null or empty text has no words and gets the base rates. Without a chain all is 0 and nothing rejected.
    """
    if chain is None:
        none = ", ".join(f"0D AS {c}" for c in categories)
        return docs.select(F.struct("*").alias("row"), F.expr(f"struct({none}, false AS rejected) AS scores"))
    row = docs.select(F.struct("*").alias("row"), F.expr(WORDS).alias("words"))
    for i, sql in enumerate(chain.probabilities("words")):
        row = row.withColumn(f"p{i}", F.expr(sql))
    parts = ", ".join(f"p{i} AS {c}" for i, c in enumerate(chain.categories))
    return row.selectExpr("row", f"struct({parts}, p{len(chain.categories) - 1} >= {chain.threshold!r}D AS rejected) AS scores")


#: In chain order: whether a text is poor is learned first and helps to tell insults from noise.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the chain, fitted on those of them that `labels` covers, doesn't find toxic."""
    scored = score(docs, fit_chain(docs, labels, CATEGORIES), list(CATEGORIES))
    return scored.where("NOT scores.rejected").select("row.*")


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of all `documents` to be of low quality and toxic, and whether they are rejected as toxic."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    chain = fit_chain(docs, read(spark, root, "labels"), CATEGORIES)
    return score(docs, chain, list(CATEGORIES)).selectExpr(
        "row.doc_id", "scores.low_quality AS low_quality_probability", "scores.toxic AS toxic_probability", "scores.rejected AS toxic"
    )

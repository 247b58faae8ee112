"""Mixing sources to target weights by repeating and leaving out documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.llm.common import WORD, read
from sanitas.session import settle

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Sources whose rates are small enough to send to every task.
FEW_SOURCES = 50_000


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """`source, source_size, target, rate` from `(source, size)`, a row for each source, null included.

    Sources in code point order, null last, get `weights` in turn. A source's target is its weight times a
    common level, but at most `most` times its size; the level makes the targets add up to all sizes. With
    sources ordered by the level at which they reach their limit, each prefix of limited sources gives a
    level, and the highest of these is the right one.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = by_source.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(first), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(first), F.lit(0))
    )
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("weight") * F.col("level"), F.col("limit").cast("double"))
    return levelled.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def _joined_to_source(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """`rows` with the target and rate of their `source`; there is one row for each source to join."""
    targets = settle(targets)
    if targets.count() <= FEW_SOURCES:
        targets = F.broadcast(targets)
    return rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _copies(seed: int) -> F.Column:
    """floor(rate) copies, and one more if the document's chance in [0, 1) is below the fraction."""
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    whole = F.floor("rate")
    return F.least(whole + (chance < F.col("rate") - whole).cast("int"), F.lit(MOST_COPIES)).cast("int")


def copies_per_document(docs: DataFrame, seed: int = 0) -> DataFrame:
    """`doc_id, size, source_size, target, copies`: how often the mix takes each document.

    A source with repetition rate r gives every document floor(r) times, and once more with the
    probability of the fraction, decided by a hash of its id: the same in every run. Sizes are word
    counts; null texts have none. Documents without a source form a source. A source without words has
    rate 0. Repeated rows are documents of their own. An empty table gives an empty result.
    """
    sizes = settle(docs.select("doc_id", "source", word_count().alias("size")))
    return _joined_to_source(sizes, source_targets(sizes)).select(
        "doc_id", "size", "source_size", "target", _copies(seed).alias("copies")
    )


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents with all their columns, each as often as the mix takes it."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source")
    targets = source_targets(docs.select("source", word_count().alias("size")))
    copies = F.array_repeat(F.lit(1), _copies(seed))
    return _joined_to_source(rows, targets).select("row", F.explode(copies)).select("row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of each of the `documents`: `taken` counts its words, repeats included."""
    return copies_per_document(read(spark, root, "documents")).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )

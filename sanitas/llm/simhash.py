"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint takes, for each bit, the majority over the hashes of its word shingles,
so texts that share most shingles differ in few bits. Fingerprints a few bits apart are found without
comparing all pairs: cut into 32 two-bit segments, a fingerprint becomes a point of 32 bit counts, and the
Manhattan distance of two points never exceeds the number of differing bits. Points within that distance
agree in all but a few coordinates, so they share a cell of a grid over some groups of coordinates.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.llm.common import read
from sanitas.operators.components import connected_components
from sanitas.session import settle

EVEN_BITS = 0x5555555555555555
#: Cells with more distinct fingerprints than this are linked through shared neighbours instead of pairs.
ROOMY_CELL = 64
HASH_SEED = 42


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer; a text without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) < shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        ends = list(accumulate(len(w) + 1 for w in words))
        starts = [0, *ends]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1 :])]
    bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: F.Column, shingle_words: int = 3) -> F.Column:
    """The SimHash of each text over shingles of `shingle_words` words, A-Z lower-cased."""

    @F.pandas_udf("long")
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return batch(text)


def _bit_counts(column: str) -> str:
    """SQL for the 32 segment counts in unary (00, 01, 11), so that differing bits are the Manhattan distance."""
    any_set = f"(({column} | shiftrightunsigned({column}, 1)) & {EVEN_BITS}L)"
    both_set = f"({column} & shiftrightunsigned({column}, 1) & {EVEN_BITS}L)"
    return f"({any_set} | shiftleft({both_set}, 1))"


def _cell_masks(max_bits: int) -> list[int]:
    """Coordinates fall into `max_bits` + 3 groups; close points agree in at least one choice of three groups."""
    groups = [sum(3 << 2 * s for s in range(g, 32, max_bits + 3)) for g in range(max_bits + 3)]
    return [_signed(sum(chosen)) for chosen in combinations(groups, 3)]


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links `(a, b)` that connect all `fp` values at most `max_bits` (0 to 2) bits apart, directly or in steps.

    `fp` holds distinct values. In a crowded cell, values that share a neighbour one bit away are linked to
    the lowest of them: at most 65 values have a neighbour in common, so no group grows with the data.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    cells = ", ".join(f"struct({k} AS k, counts & {mask}L AS cell)" for k, mask in enumerate(_cell_masks(max_bits)))
    grid = fingerprints.selectExpr("fp", f"{_bit_counts('fp')} AS counts").selectExpr("fp", "counts", f"inline(array({cells}))")
    shared = grid.groupBy("k", "cell").agg(F.count("*").alias("n")).where("n > 1")
    grid = settle(grid.join(shared, ["k", "cell"]))
    roomy = grid.where(F.col("n") <= ROOMY_CELL)
    pairs = roomy.alias("x").join(
        roomy.alias("y"),
        F.expr(
            "x.k = y.k AND x.cell = y.cell AND x.fp < y.fp"
            f" AND bit_count(x.counts ^ y.counts) <= {max_bits} AND bit_count(x.fp ^ y.fp) <= {max_bits}"
        ),
    ).selectExpr("x.fp AS a", "y.fp AS b")
    around = ", ".join(["fp", *(f"fp ^ {_signed(1 << i)}L" for i in range(64))])
    hubs = (
        grid.where(F.col("n") > ROOMY_CELL).select("fp").distinct().selectExpr("fp", f"explode(array({around})) AS hub")
        .groupBy("hub").agg(F.collect_set("fp").alias("near")).where("size(near) > 1")
    )
    centre = "array_min(near)" if max_bits == 2 else "hub"
    starred = hubs.where(F.lit(max_bits == 2) | F.expr("array_contains(near, hub)")).selectExpr("explode(near) AS a", f"{centre} AS b")
    return pairs.union(starred.where(F.lit(max_bits > 0)))


def _lowest_linked(marks: DataFrame, item: F.Column, max_bits: int) -> DataFrame:
    """`fp, lowest`: the lowest `item` of `marks` in the group that each fingerprint belongs to."""
    distinct = marks.groupBy("fp").agg(F.min(item).alias("first"))
    groups = connected_components(link_fingerprints(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    members = distinct.join(groups, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    lowest = members.groupBy("component").agg(F.min("first").alias("lowest"))
    return members.join(lowest, "component").select("fp", "lowest")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """`(doc_id, fingerprint, component_id)`: one row per document with the lowest id of its group.

    Documents belong together when a chain of fingerprints, each at most `max_bits` bits from the next,
    connects them. Null, empty and blank texts have fingerprint 0 and are linked like any other. Rows that
    repeat an id each get a row; an empty table gives an empty result. Other columns are not read.
    """
    marks = settle(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    return marks.join(_lowest_linked(marks, F.col("doc_id"), max_bits), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("lowest").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group, that with the lowest id, with all its columns.

    A document without an id stays only if no other of its group has one. Of rows that repeat an id, and of
    rows that are the same throughout, one stays at most for each group.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    marks = settle(docs.select(key.alias("key"), fingerprint(F.col("text"), shingle_words).alias("fp")))
    order = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    kept = _lowest_linked(marks, order, max_bits).select("lowest.key").distinct()
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all `documents`."""
    return near_duplicates(read(spark, root, "documents"))

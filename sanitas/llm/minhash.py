"""Near duplicates by the share of words pairs they have in common, through short MinHash signatures.

A signature has one small number for each of 75 random orders of all shingles: the bits of the document's
lowest shingle. Two documents differ in about as many numbers as their sets differ. The signature is cut into
15 chunks of 5. Documents that differ in at most 29 numbers must have a chunk in which at most one number
differs, so every chunk is filed under each choice of 4 of its numbers, and such documents share a cell.
For sets that share 80 % of their shingles, 15 numbers differ on average, and more than 29 in about one pair
out of 30,000.

Cells can be crowded, so their pairs are never all written out. First every member meets just the one member of
its cell that shares most cells with others, which links most copies to the least altered one. Then only documents
that are still in different groups meet. In cells with many such members, they have to share one of their rarest
shingles, too, and early enough for the rest to overlap so much. Full sets confirm each link.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType

from sanitas.llm.common import possibly_in, read, split_words, text_blocks
from sanitas.operators.components import connected_components
from sanitas.session import settle

CHUNKS, CHUNK, ERRORS = 15, 5, 1
NUMBERS = CHUNKS * CHUNK
#: Documents that differ in no more numbers than this always share a cell.
MAX_DIFFERENT = CHUNKS * (ERRORS + 1) - 1
#: Numbers of 4 bits in one long of the short signature that pairs are first compared by.
PACKED = 15
BLOCK_BYTES = 1 << 20
#: Members of a cell up to which those of different groups meet directly.
ROOMY_CELL = 16
#: Times that the way from a document to the centre of its group gets twice as long, before those left apart meet.
DOUBLINGS = 2
SIMILAR_PERCENT = 80

_pick = np.random.default_rng(42)
_ORDERS = _pick.integers(0, 1 << 31, NUMBERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_CHOICES = [[c * CHUNK + i for i in chosen] for c in range(CHUNKS) for chosen in combinations(range(CHUNK), CHUNK - ERRORS)]
_SALTS = _pick.integers(0, 1 << 63, len(_CHOICES), dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of two words of all texts, as sorted 64-bit hashes, and how many each text has.

    A-Z are lower-cased. A single word is a shingle by itself; a text without words has none.
    """
    words, sizes = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    word = hashes[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    pair = text[1:] == text[:-1]
    mixed = (word[:-1] ^ (word[:-1] >> np.uint64(31))) * _ODD + word[1:]
    alone = np.flatnonzero(sizes == 1)
    shingle = np.concatenate([mixed[pair], word[(np.cumsum(sizes) - sizes)[alone]]])
    owner = np.concatenate([text[1:][pair], alone])
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.append(True, (np.diff(shingle) != 0) | (np.diff(owner) != 0))[: len(shingle)]
    return shingle[new], np.bincount(owner[new], minlength=len(sizes))


def _signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of `NUMBERS` 16-bit numbers for each set that isn't empty."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    values = ((shingles * _ODD) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), NUMBERS), np.uint16)
    for k, order in enumerate(_ORDERS):
        x = values * order
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        lowest = np.minimum.reduceat(x, starts) if len(starts) else x
        out[:, k] = (lowest * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values.view(np.int64)))


def _nodes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A number for each set, the same for equal sets."""
    ends = np.cumsum(counts)
    return np.array([xxhash.xxh3_64_intdigest(shingles[e - n : e].tobytes()) for e, n in zip(ends, counts)], np.uint64).view(np.int64)


def _sign(batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles, counts = shingle_sets(batch["text"])
    signature = _signatures(shingles, counts).astype(np.uint64)
    cells = np.stack([
        (signature[:, chosen] << (np.arange(4, dtype=np.uint64) * np.uint64(16))).sum(axis=1, dtype=np.uint64) * _ODD ^ salt
        for chosen, salt in zip(_CHOICES, _SALTS)
    ], axis=1)
    nibbles = (signature & np.uint64(15)).reshape(-1, NUMBERS // PACKED, PACKED)
    packed = (nibbles << (np.arange(PACKED, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64)
    full = counts > 0
    return pa.RecordBatch.from_arrays([
        batch["doc_id"], pa.array(counts.astype(np.int64)), pa.array(_nodes(shingles, counts)),
        _lists(cells.ravel(), full * cells.shape[1]), _lists(packed.ravel(), full * packed.shape[1]),
    ], ["doc_id", "n_shingles", "node", "cells", "packed"])


def _sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles, counts = shingle_sets(batch["text"])
    return pa.RecordBatch.from_arrays([pa.array(_nodes(shingles, counts)), _lists(shingles, counts)], ["node", "shingles"])


def _different(x: str, y: str) -> str:
    """SQL for how many numbers of two short signatures differ."""
    ones = int("1" * PACKED, 16)
    longs = (f"({x}[{i}] ^ {y}[{i}])" for i in range(NUMBERS // PACKED))
    return " + ".join(f"bit_count(({z} | {z} >> 1 | {z} >> 2 | {z} >> 3) & {ones}L)" for z in longs)


class _Texts:
    """Distinct sets of shingles: `nodes` (node, doc_id, packed) and the documents to read a set from again."""

    def __init__(self, docs: DataFrame, nodes: DataFrame):
        self.docs, self.nodes = docs.select("doc_id", "text"), nodes

    def sets(self, wanted: DataFrame) -> DataFrame:
        """`node, shingles` for the wanted nodes, and possibly for some others."""
        ids = self.nodes.join(wanted.select("node").distinct(), "node").select(F.col("doc_id").alias("key"))
        return possibly_in(self.docs, "doc_id", ids).mapInArrow(
            lambda batches: (_sets(block) for batch in batches for block in text_blocks(batch, BLOCK_BYTES)), "node long, shingles array<long>"
        ).groupBy("node").agg(F.any_value("shingles").alias("shingles"))

    def confirmed(self, pairs: DataFrame, percent: int) -> DataFrame:
        """The `pairs` (a, b) whose full sets share at least `percent` of a hundred."""
        pairs = settle(pairs)
        sets = settle(self.sets(pairs.selectExpr("explode(array(a, b)) AS node")))
        a, b = (sets.select(F.col("node").alias(end), F.col("shingles").alias(f"{end}_set")) for end in "ab")
        both = pairs.join(a, "a").join(b, "b").selectExpr(
            "a", "b", "size(a_set) + size(b_set) AS n", "size(array_intersect(a_set, b_set)) AS common"
        )
        return settle(both.where(f"100L * common >= {percent}L * (n - common)").select("a", "b"))


def _across(members: DataFrame, condition: str = "true") -> DataFrame:
    """Pairs (a, b) of members (cell, node, label, packed) that share a cell, not a label, and have close signatures."""
    mixed = members.groupBy("cell").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo <> hi").select("cell")
    left = members.join(mixed, "cell")
    return left.alias("x").join(left.alias("y"), F.expr(
        f"x.cell = y.cell AND x.node < y.node AND x.label <> y.label AND {condition}"
        f" AND {_different('x.packed', 'y.packed')} <= {MAX_DIFFERENT}"
    )).selectExpr("x.node AS a", "y.node AS b")


def _across_by_rarest(crowd: DataFrame, texts: _Texts, percent: int) -> DataFrame:
    """Pairs of different labels in the `crowd` (node, label, packed) whose rarest shingles allow for similar sets.

    All sets are put into one order, rarest shingle first. Two sets that share `percent` of a hundred have one in
    common among the first of each, as many as the other may lack and one more. From the first common one on, the
    rest of both sets must be long enough for all that they have to share.
    """
    members = settle(crowd.join(texts.sets(crowd), "node"))
    each = members.select("node", F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    # Shingles that nobody else has come first of all. They can't be shared, so only their number counts.
    ranked = each.join(often, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("often", "shingle"))).alias("shared"))
    first = f"size(shared) - (size(shingles) * {percent} + 99) div 100 + 1"
    filed = members.join(ranked, "node").selectExpr(
        "node", "label", "packed", "size(shingles) AS n", "size(shared) AS n_shared",
        f"posexplode(slice(shared, 1, CAST(greatest(0, {first}) AS int))) AS (place, first)",
    ).selectExpr("first.shingle AS cell", "node", "label", "packed", "n", "n_shared - place AS rest")
    return _across(filed, f"{100 + percent}L * least(x.rest, y.rest) >= {percent}L * (x.n + y.n)")


def _links(texts: _Texts, cells: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all nodes with similar sets, directly or in steps; `cells` has the rows (cell, node)."""
    shared = cells.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1")
    grid = settle(cells.join(shared, "cell"))
    company = grid.groupBy("node").agg(F.sum("members").alias("company"))
    hubs = grid.join(company, "node").groupBy("cell").agg(F.max(F.struct("company", "node")).alias("hub"))
    packed = texts.nodes.select("node", "packed")
    stars = grid.join(hubs, "cell").where("node <> hub.node").selectExpr("hub.node AS a", "node AS b").distinct()
    near = stars.join(packed.toDF("a", "a_packed"), "a").join(packed.toDF("b", "b_packed"), "b").where(
        f"{_different('a_packed', 'b_packed')} <= {MAX_DIFFERENT}"
    )
    links = texts.confirmed(near.select("a", "b"), percent)

    # Documents with the same label are known to be connected; those with different ones may be. Links lead from each
    # document to a more central one, and on from there: members of a large group end at the same few documents.
    labels = settle(links.join(company.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(
        F.max(F.struct("company", "a")).alias("hub")
    ).selectExpr("node", "hub.a AS label"))
    for _ in range(DOUBLINGS):
        labels = settle(labels.join(labels.toDF("label", "further"), "label", "left").selectExpr("node", "coalesce(further, label) AS label"))
    labelled = grid.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = labelled.groupBy("cell").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo <> hi").select("cell")
    left = settle(labelled.join(mixed, "cell").join(packed, "node").select("cell", "members", "node", "label", "packed"))
    crowd = left.where(F.col("members") > ROOMY_CELL).select("node", "label", "packed").dropDuplicates(["node"])
    pairs = _across(left.where(F.col("members") <= ROOMY_CELL).drop("members")).union(_across_by_rarest(crowd, texts, percent))
    return links.union(texts.confirmed(pairs.distinct(), percent))


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """`doc_id, n_shingles, component_id, kept` for every row of `docs` (`doc_id`, `text`, any others).

    Documents are linked when their sets of two-word shingles have at least `percent` (80 or more) of a hundred of
    all shingles of both in common; `component_id` is the lowest id that links lead to, and its document is kept.
    A text without words, or a null, has no shingles and no links. Equal sets are always linked. Rows that repeat
    an id each have a row, and so have those without id, whose component is null if nobody in it has an id. A very
    long text is worked on alone and takes about 100 bytes of memory per word.
    """
    if not SIMILAR_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {SIMILAR_PERCENT} to 100")
    fields = "n_shingles long, node long, cells array<long>, packed array<long>"
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *StructType.fromDDL(fields).fields])
    signed = settle(docs.select("doc_id", "text").mapInArrow(
        lambda batches: (_sign(block) for batch in batches for block in text_blocks(batch, BLOCK_BYTES)), schema
    ))
    sets = settle(signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("packed").alias("packed"), F.any_value("cells").alias("cells")
    ))
    links = _links(_Texts(docs, sets.drop("cells")), sets.select(F.explode("cells").alias("cell"), "node"), percent)
    labels = connected_components(links).withColumnRenamed("component", "label")
    rows = signed.where("n_shingles > 0").select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "node").alias("label")
    )
    lowest = rows.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    linked = rows.join(lowest, "label").select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the `documents` that have most of their word pairs in common."""
    return near_duplicates(read(spark, root, "documents"))

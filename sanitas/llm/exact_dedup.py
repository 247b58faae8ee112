"""Exact duplicates by exchanging compressed fingerprints instead of texts.

Each partition sends the owners of hash ranges its sorted fingerprints as Golomb-Rice codes. An owner sees
which fingerprints arrive more than once and answers each partition with a bitmap. Only the documents so
marked can have a duplicate, and only their texts are shuffled, to be compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.llm.common import SPACE, read
from sanitas.session import settle

HASH_BITS = 48
#: Fingerprints that one owner receives, about; copies within a partition are sent once.
OWNER_ROWS = 1 << 18


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted, distinct, non-negative integers as Rice parameter, unary quotients and binary remainders."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    width = max(0, int(np.log2(max(1.0, gaps.mean()))))
    unary = np.zeros(int((gaps >> width).sum()) + len(gaps), bool)
    unary[np.cumsum((gaps >> width) + 1) - 1] = True
    remainders = (gaps[:, None] >> np.arange(width)) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(remainders.astype(bool)).tobytes()


def golomb_decode(count: int, width: int, unary: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, "u1")))[:count]
    low = np.unpackbits(np.frombuffer(remainders, "u1"), count=count * width).reshape(count, width).astype(np.int64)
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << width) + (low << np.arange(width)).sum(axis=1))


MESSAGE = "owner int, part int, n int, width int, high binary, low binary"
REPLY = "owner int, part int, repeated binary"


def _messages(owners: int):
    reach = -(-(1 << HASH_BITS) // owners)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One message to each owner, with what this partition has in its range."""
        parts, hashes = [], []
        for b in batches:
            parts.append(b.column("part").to_numpy())
            hashes.append(b.column("hash").to_numpy())
        if not hashes:
            return
        parts, hashes = np.concatenate(parts), np.concatenate(hashes)
        for part in np.unique(parts):  # one, unless stored partitions were read together
            mine = np.unique(hashes[parts == part])
            to = mine // reach
            rows = []
            for owner in np.unique(to):
                values = mine[to == owner] - owner * reach
                rows.append((int(owner), int(part), len(values), *golomb_encode(values)))
            names = ["owner", "part", "n", "width", "high", "low"]
            types = [pa.int32()] * 4 + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def receive(marks: pa.Table, replies: pa.Table) -> pa.Table:
        """The documents of one partition whose fingerprint occurs again, here or elsewhere."""
        hashes = marks.column("hash").to_numpy()
        mine, where, count = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated, to = count > 1, mine // reach
        for owner, bitmap in zip(replies.column("owner").to_pylist(), replies.column("repeated").to_pylist()):
            at = np.flatnonzero(to == owner)
            repeated[at] |= np.unpackbits(np.frombuffer(bitmap, "u1"), count=len(at)).astype(bool)
        return pa.table({"doc_id": marks.column("doc_id").filter(pa.array(repeated[where]))})

    return send, receive


def _answer(messages: pa.Table) -> pa.Table:
    """An owner's bitmaps: which of each partition's fingerprints another partition has, too."""
    rows = messages.to_pylist()
    sent = [golomb_decode(r["n"], r["width"], r["high"], r["low"]) for r in rows]
    values, count = np.unique(np.concatenate(sent), return_counts=True)
    again = values[count > 1]
    bitmaps = [np.packbits(np.isin(s, again, assume_unique=True)).tobytes() for s in sent]
    return pa.table([
        pa.array([r["owner"] for r in rows], pa.int32()), pa.array([r["part"] for r in rows], pa.int32()), pa.array(bitmaps, pa.binary()),
    ], ["owner", "part", "repeated"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: `doc_id, keep_id, group_size, kept, text_sha256`.

    Texts are equal when identical after every run of ASCII white space became one space; null counts as
    empty. Of equal texts the document with the lowest id is kept, null being no id. Rows that repeat an id
    count as documents of their own and share the verdict. An empty table gives an empty result.
    """
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ")
    texts = docs.select("doc_id", plain.alias("plain"))
    marks = settle(texts.select(
        "doc_id", F.sha2("plain", 256).alias("text_sha256"),
        F.shiftrightunsigned(F.xxhash64("plain"), 64 - HASH_BITS).alias("hash"), F.spark_partition_id().alias("part"),
    ))
    send, receive = _messages(max(64, marks.count() // OWNER_ROWS))
    prints = marks.select("doc_id", "hash", "part")
    replies = prints.select("hash", "part").mapInArrow(send, MESSAGE).groupBy("owner").applyInArrow(_answer, REPLY)
    suspects = prints.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(receive, "doc_id long")
    suspects = settle(suspects.distinct())
    groups = (
        texts.join(suspects, texts.doc_id.eqNullSafe(suspects.doc_id), "left_semi")
        .groupBy("plain").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
        .select(F.sha2("plain", 256).alias("text_sha256"), "first_id", "n")
    )
    keep = F.coalesce("first_id", "doc_id")
    return marks.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of each of the `documents` when exact duplicates go."""
    return exact_duplicates(read(spark, root, "documents"))
